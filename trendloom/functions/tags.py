"""Column expressions for hashtags and hashtag arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Use an explicit class: Java's \w is ASCII-only, and its Unicode variant matches combining marks.
HASHTAG_PATTERN = r"#([\p{L}\p{N}_]+)"
ASCII_TAG_PATTERN = r"\A[a-zA-Z0-9_]+\z"

# Default tag for untagged records, used where every record needs a feature.
PLACEHOLDER_TAG = "none"


def extract_hashtags(text: Column) -> Column:
    """Extract tags (letters, numbers and underscores after '#'), preserving order, case and duplicates."""
    return F.regexp_extract_all(text, F.lit(HASHTAG_PATTERN), 1)


def is_ascii_tag(tag: Column) -> Column:
    """Check whether a tag contains only ASCII letters, digits and underscores."""
    return tag.rlike(ASCII_TAG_PATTERN)


def lower_case(text: Column) -> Column:
    """Lowercase Unicode text. The explicit collation makes the result independent of the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def is_untagged(tags: Column) -> Column:
    """Check whether a tag array is null, is empty or contains only nulls."""
    return F.array_max(tags).isNull()


def or_placeholder(tags: Column, placeholder: str = PLACEHOLDER_TAG) -> Column:
    """Return the tag array, or ``[placeholder]`` if it contains no tags."""
    return F.when(is_untagged(tags), F.array(F.lit(placeholder))).otherwise(tags)
