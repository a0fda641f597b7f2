"""Generate synthetic labelled sentences for training the default PII detector.

Template placeholders: ``#`` is a digit, ``%`` a hex digit, ``^`` an uppercase letter, ``*`` a letter or
digit, ``&`` a URL-safe Base64 character and ``~`` a short word. No real personal data is used.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, nested_literal

# For each PII kind: context keywords, unambiguous templates, and ambiguous templates that
# count as PII only after a keyword.
PII_TEMPLATES = {
    "email": (
        ("email", "contact:", "write to", "courriel"),
        (
            "~.~@~.example",
            "é~.##@~.example",
            "~ [at] ~ [dot] org",
            "~(at)~.org",
            "~ at ~ dot com",
        ),
        ("~ at ~.org",),
    ),
    "ip": (
        ("IP", "client address", "host"),
        (
            "2001:db8:%%%%:%%:%%%%:%%%:%%%%:%%%%",
            "2001:db8::%%%%:%%",
            "fe80::%%%%",
            "1##[.]##[.]#[.]1##",
        ),
        (),
    ),
    "card": (
        ("card", "Visa", "credit card no.", "Karte"),
        ("#" * 16, *(sep.join(["####"] * 4) for sep in " -."), "3### ###### #####"),
        ("3" + "#" * 14, "4" + "#" * 12, "6" + "#" * 18),
    ),
    "phone": (
        ("call", "Tel.", "phone:", "fax", "teléfono"),
        (
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "+## ## #### ####",
            "0# ## ## ## ##",
        ),
        ("###-####", "#" * 10, "0## #### ####", "### ### ####", "1-###-###-####"),
    ),
    "ssn": (
        ("SSN", "social security number"),
        ("###-##-####",),
        ("#" * 9, "### ## ####"),
    ),
    "iban": (
        ("IBAN", "bank account", "Konto"),
        (
            "AT##" + " ####" * 4,
            "GB## ^^^^ #### #### #### ##",
            "NL##^^^^" + "#" * 10,
            "ES" + "#" * 22,
        ),
        (),
    ),
    "secret": (
        ('token = "', "api_key: ", "Bearer", "SECRET=", "password"),
        (
            "^^^^" + "*#" * 8,
            "~_" + "*" * 35 + "#",
            f"eyJ{'*' * 32}#.eyJ{'&' * 300}.{'&' * 43}",
        ),
        ("%" * 40, "%" * 32, "%" * 64, "*" * 23 + "#", "%" * 256, "&" * 499 + "#"),
    ),
}

# Hard negatives: values that resemble PII, and keywords that mark a PII-like value as non-PII.
NON_PII_TEMPLATES = (
    "19##-20##",
    "20##0#1#",
    "1#:##:##",
    "%%:%%:%%:%%:%%:%%",
    "#" * 7,
    "#" * 8,
    "#" * 12,
    "#000000000000000",
    "$#########",
    "########## bytes",
    "3." + "#" * 16,
    "0." + "#" * 9,
    "978" + "#" * 10,
    "~-~-~-~-~-20##",
    "~_~_~_~_v#_~",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "https://~.example/" + "*" * 23 + "#",
    "### #### #### ### #### ## ####",
    "~~~~~~#",
    "^^##" + "#" * 12,
    "#" * 24,
    "%" * 32 + ".png",
)
NON_PII_KEYWORDS = (
    "order",
    "invoice no.",
    "ISBN",
    "SKU",
    "part",
    "serial number",
    "tracking",
    "ticket #",
    "reference:",
    "version",
    "build",
    "commit",
    "checksum =",
    "sha",
    "timestamp",
    "total",
    "model",
    "file",
)
FILLER_WORDS = (
    "",
    "and",
    "the",
    "is",
    "was",
    "see",
    "with",
    "here",
    "und",
    "de la",
    "for",
    "~",
    "~ ~",
    "~.",
)

ALPHABETS = {
    "#": string.digits,
    "%": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
    "&": string.ascii_letters + string.digits + "-_",
}

EXAMPLES_SCHEMA = (
    "ARRAY<STRUCT<text STRING, spans ARRAY<STRUCT<start INT, end INT, kind STRING>>>>"
)


def generate_labelled_examples(
    spark: SparkSession, count: int = 3_000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate rows of ``text`` with ground-truth ``spans``; about half are hard negatives."""
    rng = random.Random(seed)
    examples = nested_literal(
        [_generate_example(rng) for _ in range(count)], EXAMPLES_SCHEMA
    )
    return spark.range(1, numPartitions=1).select(F.inline(examples))


def _generate_example(rng: random.Random) -> dict:
    kind = rng.choice(list(PII_TEMPLATES))
    keywords, unambiguous, ambiguous = PII_TEMPLATES[kind]
    hard_negatives = (
        ambiguous if kind in ("email", "ip", "iban") else unambiguous + ambiguous
    )
    is_pii, prefixes, templates = rng.choice(
        [
            (True, keywords, unambiguous + ambiguous),
            (True, keywords, ambiguous or unambiguous),
            (True, FILLER_WORDS, unambiguous),
            (False, FILLER_WORDS, ambiguous or NON_PII_TEMPLATES),
            (False, NON_PII_KEYWORDS, hard_negatives or NON_PII_TEMPLATES),
            (False, FILLER_WORDS, NON_PII_TEMPLATES),
        ]
    )
    value = _fill_template(rng.choice(templates), rng)
    prefix = rng.choice(prefixes)
    if is_pii and kind == "iban":
        value = _with_check_digits(value)
    before = _fill_template(f"~ {rng.choice(FILLER_WORDS)} ", rng) + prefix.replace(
        "~", "of"
    )
    before += (
        "" if prefix.endswith(('"', "=", " ", "#")) else rng.choice([" ", " ", " is "])
    )
    after = _fill_template(rng.choice([".", "", ", ~ ~", " ~ ~.", '" ~', "\n~"]), rng)
    span = {"start": len(before), "end": len(before) + len(value), "kind": kind}
    return {"text": before + value + after, "spans": [span] if is_pii else []}


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[0] == "~":
            return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 7)))
        return rng.choice(ALPHABETS[match[0]])

    return re.sub("[#%^*&~]", fill_placeholder, template)


def _with_check_digits(iban: str) -> str:
    rotated = f"{iban[4:]}{iban[:2]}00".replace(" ", "")
    number = int("".join(str(int(char, 36)) for char in rotated))
    return f"{iban[:2]}{98 - number % 97:02}{iban[4:]}"
