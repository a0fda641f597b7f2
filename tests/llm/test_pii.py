"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import document, documents, with_conflicting_columns
from tests.support import assert_same_rows, create_df, load, collect_rows
from trendloom.llm import boosting, pii, queries
from trendloom.llm.pii_examples import generate_labelled_examples

REDACTION_CASES = {
    "😀 Reach me on (415) 555-0132 after six.": "😀 Reach me on [PHONE] after six.",
    "Her mobile is 555-0188.": "Her mobile is [PHONE].",
    "jo [at] example [dot] net answers quickly": "[EMAIL] answers quickly",
    "Ask zoë.müller@mail.example.com today": "Ask [EMAIL] today",
    "a@b.example,c@d.example": "[EMAIL],[EMAIL]",
    "Applicant 078-05-1120 was hired.": "Applicant [SSN] was hired.",
    "Pay to GB82 WEST 1234 5698 7654 32 by Friday": "Pay to [IBAN] by Friday",
    "Charged to 4111 1111 1111 1112 twice": "Charged to [CARD] twice",
    "It came from 2001:db8::8a2e:370:7334 and 192.0.2.1.": "It came from [IP] and [IP].",
    'token = "3f786850e387550fdab836ed7e6dc881de23001b"': 'token = "[SECRET]"',
    "Dial +1 202.555.10.12 now": "Dial [PHONE] now",
}
NON_PII_TEXTS = [
    "Fixed in commit 3f786850e387550fdab836ed7e6dc881de23001b yesterday",
    "Your order 4929123456781235 has shipped",
    "See part 555-0188 in the manual",
    "The war of 1914-1918 ended at 11:00:00",
    "ISBN 9780306406158 costs $120000000",
    "Have a look at example.org",
    "Pi is 3.1415926535897932 or so",
    "",
    None,
]


@pytest.fixture(scope="module")
def detector(spark):
    return pii.default_detector(spark)


def create_documents_df(spark, texts):
    return with_conflicting_columns(
        documents(spark, [document(n, text) for n, text in enumerate(texts)])
    )


def certain(row: dict) -> list[tuple[str, int, int]]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["certain"]
    ]


def test_query_returns_all_strict_spans_and_ignores_plain_prose(spark, corpus):
    actual = collect_rows(queries.personal_data_spans(spark, corpus))
    rows = load(corpus, "documents")
    assert len(actual) == len(rows)
    for row, result in zip(rows, actual):
        spans = brute_force.find_strict_pii_spans(row["text"])
        expected = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        assert (
            result["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        for kind in brute_force.STRICT_PII_PATTERNS:
            assert result[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        assert [
            entry for entry in result["spans"].split(",") if entry in expected
        ] == expected
        assert result["spans"] == "" or re.search("[0-9@]", row["text"])


def test_strict_spans_match_reference_patterns_on_random_text(spark, detector):
    rng = random.Random(0)
    fragments = [
        *"@@...--_+ ( é😀",
        "a",
        "b.c",
        "0",
        "25",
        "255.",
        "256",
        "007.",
        "+1 ",
    ]
    fragments += ["4111111111111111", "555"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(1_500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8"]
    rows = collect_rows(
        pii.find_personal_data(create_documents_df(spark, texts), detector)
    )
    assert {span[0] for row in rows for span in certain(row)} == set(
        brute_force.STRICT_PII_PATTERNS
    )
    for row in rows:
        assert certain(row) == brute_force.find_strict_pii_spans(row["text"]), row[
            "text"
        ]


def test_classifies_ambiguous_candidates_by_format_and_context(spark, detector):
    docs = create_documents_df(spark, [*REDACTION_CASES, *NON_PII_TEXTS])
    redacted = pii.redact_personal_data(docs, detector)
    assert redacted.columns == docs.columns
    assert [row["text"] for row in collect_rows(redacted)] == [
        *REDACTION_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_fully_redacts_secrets_of_any_length(spark, detector):
    # Synthetic secrets: random characters formatted as access tokens and JWTs.
    rng = random.Random(0)

    def generate_token(
        length: int, alphabet: str = string.ascii_letters + string.digits + "-_"
    ) -> str:
        return "".join(rng.choices(alphabet, k=length))

    tokens = [generate_token(length) for length in (200, 201, 500, 5_000, 100_000)]
    tokens += [
        generate_token(512, "0123456789abcdef"),
        generate_token(500, string.ascii_letters + string.digits),
    ]
    tokens += [
        f"eyJ{generate_token(32)}9.eyJ{generate_token(length)}.{generate_token(43)}"
        for length in (70, 500, 2_000)
    ]
    templates = 'token = "%s"', "token = %s", "Authorization: Bearer %s was sent"
    docs = create_documents_df(
        spark, [template % token for template in templates for token in tokens]
    )
    redacted = [
        row["text"] for row in collect_rows(pii.redact_personal_data(docs, detector))
    ]
    assert [redacted.count(template % "[SECRET]") for template in templates] == [
        len(tokens)
    ] * len(templates)


def test_redaction_plan_has_no_python_udfs_or_shuffles(spark, given, detector, capsys):
    pii.redact_personal_data(
        spark.read.parquet(f"{given}/documents.parquet"), detector
    ).explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_long_runs_and_many_spans_do_not_overflow_or_hang(spark, detector):
    runs = ["1 " * 100_000, "7" * 200_000, "a" * 200_000 + "@", "+1" + " " * 200_000]
    texts = [*runs, "a@b" + ".c" * 100_000, "é 192.0.2.1 " * 20_000]
    rows = collect_rows(
        pii.redact_personal_data(create_documents_df(spark, texts), detector)
    )
    assert [row["text"] for row in rows] == [*runs, "[EMAIL]", "é [IP] " * 20_000]


def test_precision_and_recall_on_unseen_sentences(spark, detector):
    examples = generate_labelled_examples(spark, 1_000, seed=7).withColumnRenamed(
        "spans", "truth"
    )
    rows = collect_rows(pii.find_personal_data(examples, detector))
    outcomes = np.array([(bool(row["truth"]), bool(row["spans"])) for row in rows])
    true_positives = outcomes.all(axis=1).sum()
    assert (true_positives >= 0.93 * outcomes.sum(axis=0)).all()


def test_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(0).integers(10, size=(600, 4))
    labels = (features[:, 0] > 2) != (features[:, 1] > 5)
    trees = boosting.fit_trees(features[:400], labels[:400])
    margins = trees.margins(features[400:])
    assert ((margins > 0) == labels[400:]).all()

    rows = [{"features": row} for row in features[400:].tolist()]
    margin = trees.margin(F.col("features"))
    scored = create_df(spark, rows, "features ARRAY<INT>").withColumn("margin", margin)
    assert_same_rows(
        collect_rows(scored),
        [{**row, "margin": margin} for row, margin in zip(rows, margins)],
    )


def test_calibration_recovers_true_log_odds():
    rng = np.random.default_rng(0)
    margins = rng.normal(scale=4, size=20_000)
    labels = rng.random(len(margins)) < boosting.probability(0.5 * margins - 1)
    assert boosting.calibrate(margins, labels) == pytest.approx((0.5, -1), abs=0.06)
