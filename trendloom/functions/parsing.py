"""Strict parsing of JSON documents and counters. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}
COUNTER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse text into a struct, returning null unless it is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    as the first member of an object that ends with a sentinel key hashed from the text. The
    sentinel is the second key only if the text is a single complete object.

    Returns a single-row generator, which must be a top-level expression in a ``select``. It blocks
    predicate pushdown, so each document is parsed once no matter how many fields are filtered on.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"pair":{"text":'), text, F.lit(',"'), sentinel, F.lit('":null}}')
    )
    schema = f"pair MAP<STRING, STRUCT<{fields}>>, error STRING"

    def unwrap(parsed: Column) -> Column:
        has_expected_keys = F.map_keys(parsed["pair"]) == F.array(
            F.lit("text"), sentinel
        )
        return F.when(
            parsed["error"].isNull() & has_expected_keys, parsed["pair"]["text"]
        )

    return F.explode(
        F.transform(F.array(F.from_json(wrapped, schema, STRICT_JSON_OPTIONS)), unwrap)
    )


def parse_json_integer(value: Column) -> Column:
    """Cast a VARIANT to BIGINT if it is a 64-bit JSON integer; ``"7"`` and ``7.0`` return null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def parse_counter(text: Column) -> Column:
    """Parse a counter as BIGINT, returning 0 if missing and null if not a 64-bit decimal integer."""
    return F.when(text.isNull(), 0).when(
        text.rlike(COUNTER_PATTERN), text.try_cast("bigint")
    )
