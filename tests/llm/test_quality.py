"""Tests for the factorisation machine: scoring formula, held-out accuracy and data leakage."""

import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    document,
    documents,
    random_text,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, load, collect_rows
from trendloom.llm import quality, queries


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_query_scores_every_row(spark, corpus):
    rows = collect_rows(queries.quality_scores(spark, corpus))
    assert len(rows) == len(load(corpus, "documents"))
    for row in rows:
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        assert row["held_out"] == is_held_out(row["doc_id"])


def test_held_out_scores_are_accurate_without_label_leakage(spark, given, tmp_path):
    scores = collect_rows(queries.quality_scores(spark, given))
    predicted = {row["doc_id"]: row["predicted"] for row in scores}
    labels = load(given, "labels")
    held_out = [row for row in labels if is_held_out(row["doc_id"])]
    for label in (0, 1):
        is_correct = [
            predicted[row["doc_id"]] == label
            for row in held_out
            if row["quality"] == label
        ]
        assert np.mean(is_correct) >= 0.85

    for row in held_out:
        row["quality"] = 1 - row["quality"]
    masked_docs = [
        {**row, "lang": "xx", "source": None} for row in load(given, "documents")
    ]
    modified_corpus = write_corpus(tmp_path, documents=masked_docs[::-1], labels=labels)
    assert_same_rows(
        collect_rows(queries.quality_scores(spark, modified_corpus)), scores
    )


def test_sum_of_squares_formula_matches_pairwise_sum():
    rng = np.random.default_rng(0)
    weights, *factors = rng.normal(size=(5, quality.NUM_FEATURES))
    model = quality.FactorisationMachine(weights, np.array(factors))
    vectors = quality.vectorise_texts(
        pa.array(["One two two, 3!"]), pa.array([[-5, 8]])
    )
    entries = list(zip(vectors.features, vectors.values))
    expected = sum(weights[n] * value for n, value in entries) + sum(
        model.factors[:, a] @ model.factors[:, b] * x * y
        for (a, x), (b, y) in combinations(entries, 2)
    )
    assert model.margins(vectors)[0] == pytest.approx([expected])


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    words, sources = ["salt", "malt"], ["web", None]
    rows = [
        document(n, f"{words[n % 2]} " * 3 + random_text(n, 3), sources[n // 2 % 2])
        for n in range(600)
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    label = F.expr("int(doc_id % 2 = doc_id div 2 % 2)").alias("label")
    labels = docs.filter("doc_id < 400").select("doc_id", label)
    model = quality.fit_quality_model(docs, labels, [F.col("source")], sample_rows=300)
    scored = quality.score_quality(
        docs.filter("doc_id >= 400"), model, [F.col("source")]
    )
    assert scored.filter((F.col("score") >= 0.5).cast("int") == label).count() >= 195
