"""Find PII candidates in text and extract the features used to classify them.

Every pattern either starts only at a token boundary or uses bounded quantifiers, and repeated groups
are possessive. Matching therefore takes linear time and constant stack space on any input.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from trendloom.llm.expressions import let, prefix_scan

PII_KINDS = ("email", "ip", "card", "phone", "ssn", "iban", "secret")
CONTEXT_CHARS = 40

# Matches of these patterns are treated as definite PII if they pass `is_valid`.
STRICT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# High-recall patterns. Their matches may overlap each other and the strict matches.
CANDIDATE_PATTERNS = {
    "email": (
        r"(?<![\p{L}\d._%+-])[\p{L}\d._%+-]{1,64}+(?i: ?@ ?| ?[\[(]at[\])] ?| at )"
        r"[\p{L}\d-]{1,63}+(?:(?i:\.| ?[\[(]dot[\])] ?| dot )[\p{L}\d-]{1,63}+){1,6}+"
    ),
    "ip": (
        r"(?<![\w:])(?:\p{XDigit}{1,4}+(?::\p{XDigit}{0,4}+){1,6}:\p{XDigit}{1,4}+"
        r"|\d{1,3}(?:\[\.\]\d{1,3}){3})(?!\w)"
    ),
    "card": r"(?<!\w)\d{4}(?:\d{9,15}|(?:[ .-]\d{4}){3}|[ .-]\d{6}[ .-]\d{4,5})(?!\w)",
    "phone": (
        r"(?<!\w)(?=[\d+(])(?:0\d(?:[ .]\d\d){4}"
        r"|(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{2,4}\) ?|\d{2,4}[ .-]?)?\d{3,4}[ .-]?\d{4})(?!\w)"
    ),
    "ssn": r"(?<!\w)\d{3}[ -]?\d\d[ -]?\d{4}(?!\w)",
    "iban": r"(?<!\w)[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?!\w)",
    # Match long dot-separated segments (e.g. a JWT) as one candidate so its keyword applies to all.
    "secret": r"(?<![\w-])(?=[A-Za-z_-]*+\d)[\w-]{20,}+(?:\.[\w-]{20,}+)*+",
}

# Prefilter: every email match contains one of these, and every other kind requires a digit.
EMAIL_HINT_PATTERN = (
    r"@|(?i:[\[(](?:at|dot)[\])]| dot | at [\p{L}\d-]{1,63}+\.[\p{L}\d-])"
)

# Preceding keywords that indicate each PII kind, and keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv6|address|host|server|client",
    "card": "card|visa|mastercard|amex|credit|karte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|konto|compte|cuenta",
    "secret": "token|key|secret|password|bearer",
}
NEGATIVE_CONTEXT_KEYWORDS = (
    "order|invoice|isbn|ean|sku|part|serial|tracking|ticket|reference|version|build|commit|checksum"
    "|sha|digest|timestamp|pages|years|population|total|model|file"
)

# Features are character counts per class, plus pattern checks on the span and its context.
CHARACTER_CLASSES = (
    "(?s).",
    r"\d",
    "[A-Z]",
    "[g-zG-Z]",
    " ",
    r"\.",
    "-",
    ":",
    "_",
    "[+(]",
    r"[@\[]",
)
SHAPE_PATTERNS = (
    r"^(19|20)\d\d\D?(19|20)\d\d$|^(19|20)\d\d[01]\d[0-3]\d",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-",
    r"(?i)\bdot\b",
    "::",
    "0000",
)
WHOLE_WORD_TEMPLATE = r"(?<!\p{L})(%s)(?!\p{L})"
LEFT_CONTEXT_PATTERNS = (
    WHOLE_WORD_TEMPLATE % NEGATIVE_CONTEXT_KEYWORDS,
    r"\d[ .,/-]?$",
    "[$€£#] ?$",
    "/$",
    "[=:] ?[\"']?$",
)
RIGHT_CONTEXT_PATTERNS = (
    r"^[ .,/-]?\d",
    r"^ ?(km|kg|ms|bytes|people|usd|eur)\b",
    r"^\.\p{L}",
)


def find_matches(text: Column, patterns: Mapping[str, str]) -> Column:
    """Return the leftmost, non-overlapping matches of each pattern, with offsets and context.

    Each match is a struct of ``start`` and ``end`` in code points, ``kind``, ``value``, ``before`` and
    ``after``. Offsets are prefix sums over the text split by the pattern, since looking up each
    match in a UTF-8 string would take quadratic time.
    """

    def search(kind: str, pattern: str) -> Column:
        may_match = text.rlike(EMAIL_HINT_PATTERN if kind == "email" else "[0-9]")
        values = F.when(may_match, F.regexp_extract_all(text, F.lit(pattern), 0))
        pattern_fields = F.lit(kind).alias("kind"), F.lit(pattern).alias("pattern")
        return F.struct(*pattern_fields, values.alias("values"))

    def locate_matches(result: Column) -> Column:
        values = result["values"]

        def build_spans(gaps: Column) -> Column:
            lengths = F.transform(
                values, lambda value, i: F.length(gaps[i]) + F.length(value)
            )
            return let(
                prefix_scan(lengths, lambda acc, length: acc + length),
                lambda ends: F.transform(
                    values,
                    lambda value, i: F.struct(
                        (ends[i + 1] - F.length(value)).alias("start"),
                        ends[i + 1].alias("end"),
                        result["kind"].alias("kind"),
                        value.alias("value"),
                        F.substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS).alias(
                            "before"
                        ),
                        F.substring(gaps[i + 1], 1, CONTEXT_CHARS).alias("after"),
                    ),
                ),
            )

        return let(F.split(text, result["pattern"]), build_spans)

    results = F.array(*(search(kind, pattern) for kind, pattern in patterns.items()))
    return F.flatten(
        F.transform(
            F.filter(results, lambda result: F.size(result["values"]) > 0),
            locate_matches,
        )
    )


def is_valid(match: Column) -> Column:
    """Return whether a strict-pattern match passes the validation for its kind."""
    kind = match["kind"]
    digits = _digits(match["value"])
    octet = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return (
        F.when(kind == "ip", match["value"].rlike(rf"^(?>{octet}\.){{3}}{octet}$"))
        .when(kind == "card", F.length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(10, 15))
        .otherwise(True)
    )


def features(match: Column) -> Column:
    """Build an integer feature vector from a match's kind, format and context."""
    kind, value = match["kind"], match["value"]
    before = F.lower(match["before"])
    after = F.lower(match["after"])
    has_keyword = (
        F.when(kind == name, before.rlike(WHOLE_WORD_TEMPLATE % keywords))
        for name, keywords in CONTEXT_KEYWORDS.items()
    )
    indicators = F.array(
        *(kind == name for name in PII_KINDS),
        *(value.rlike(shape) for shape in SHAPE_PATTERNS),
        _passes_luhn(_digits(value)),
        (kind == "iban") & _passes_mod_97(value),
        F.coalesce(*has_keyword),
        *(before.rlike(pattern) for pattern in LEFT_CONTEXT_PATTERNS),
        *(after.rlike(pattern) for pattern in RIGHT_CONTEXT_PATTERNS),
    )
    counts = F.array(
        *(F.regexp_count(value, F.lit(char_class)) for char_class in CHARACTER_CLASSES),
        F.regexp_count(value, F.lit(r"\d+")),
        F.size(F.array_distinct(F.split(value, ""))),
    )
    return F.concat(indicators.cast("array<int>"), counts)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("."), 0).cast(
        "array<int>"
    )
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0


def _passes_mod_97(value: Column) -> Column:
    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")
    chars = F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0)
    numbers = F.transform(chars, lambda char: F.conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    return F.aggregate(numbers, F.lit(0), update_remainder) == 1
