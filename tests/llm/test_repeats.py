"""Tests that compare suffix-sort deduplication with a brute-force lookup of all windows."""

import hashlib
import random

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm import brute_force
from tests.llm.corpora import document, documents, random_text, with_conflicting_columns
from tests.support import assert_same_rows, load, collect_rows
from trendloom.llm import queries, repeats
from trendloom.llm.repeats import remove_repeats


def test_query_matches_brute_force_reference(spark, corpus):
    expected = [
        {
            "doc_id": row["doc_id"],
            "n_bytes": row["n_bytes"],
            "n_removed": row["n_bytes"] - len(row["kept"]),
            "n_spans": len(row["removed"]),
            "kept_sha256": hashlib.sha256(row["kept"]).hexdigest(),
        }
        for row in brute_force.remove_repeated_passages(load(corpus, "documents"), 50)
    ]
    assert_same_rows(collect_rows(queries.repeated_passages(spark, corpus)), expected)


def test_repeat_requires_full_window_match_in_one_earlier_document(spark):
    text = random_text(1, 40).replace("é", "e")
    texts = [
        text[:60],
        text[60:120],
        f"({text[:49]})",
        f"<{text[:50]}>",
        text[35:85],
        text[:120],
    ]
    rows = [
        document(n, text) for n, text in enumerate([*texts, random_text(2, 20) * 2])
    ]
    removed = {
        row["doc_id"]: row["removed"]
        for row in collect_rows(remove_repeats(documents(spark, rows)))
    }
    assert {doc_id: spans for doc_id, spans in removed.items() if spans} == {
        3: [{"start": 1, "end": 51}],
        5: [{"start": 0, "end": 120}],
    }


@pytest.mark.parametrize(
    ("window", "hot_runs"), [(1, 9), (9, 10**4), (16, 2), (50, 3), (61, 0)]
)
def test_matches_reference_with_hot_keys_skewed_blocks_and_varying_windows(
    spark, window, hot_runs
):
    rng = random.Random(window)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, 70))) for _ in range(12)
    ] + ["a" * 130, "é"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 6))) for _ in range(150)]
    rows = [document(rng.randrange(120), text) for text in texts] + [
        document(7, fragments[0] * 9)
    ] * 300
    docs = with_conflicting_columns(documents(spark, rows))
    result = remove_repeats(docs, window, block_bytes=4_000, hot_runs=hot_runs)
    assert_same_rows(
        collect_rows(result), brute_force.remove_repeated_passages(rows, window)
    )


def test_phrase_shared_by_all_documents_does_not_skew_buckets():
    phrase = "all rights are reserved by the publisher"
    texts = [
        f"{random_text(n, 2)} {phrase} {random_text(n + 9_000, 2)}"
        for n in range(2_000)
    ]
    table = pa.table(
        {"doc_id": range(len(texts)), "text": texts, "block": [0] * len(texts)}
    )
    block = repeats._Block(table, window=50, buckets=64)

    def max_bucket_fraction(hot_runs: int) -> float:
        requests = block.window_questions(
            repeats._resolve_digit_requests(block.digit_questions(), hot_runs)
        )
        sizes = pc.binary_length(requests["text"]).to_numpy()
        return sizes.max() / sizes.sum()

    assert (
        max_bucket_fraction(hot_runs=50)
        < 0.05
        < 0.2
        < max_bucket_fraction(hot_runs=10**6)
    )


def test_texts_are_shuffled_once(spark, given):
    result = remove_repeats(spark.read.parquet(f"{given}/documents.parquet"))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1
