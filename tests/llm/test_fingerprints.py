"""Test sketches and containment estimates against exact shingle sets."""

import re

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import document, documents, random_text, with_conflicting_columns
from tests.support import create_df, collect_rows
from trendloom.llm.corpus import read_corpus
from trendloom.llm.fingerprints import (
    sketch_to_hex,
    containment,
    corpus_sketch_containment,
    fingerprint,
    merge,
    merge_sketches_by_group,
    sketch,
    text_containment,
    corpus_text_containment,
)

SHORT_TEXTS = [
    random_text(100 * num_words + i, num_words)
    for num_words in range(1, 36)
    for i in range(4)
]


def normalize_text(text: str | None) -> bytes:
    return " ".join(brute_force.WORD_PATTERN.findall((text or "").lower())).encode()


def shingles(text: str | None) -> set[bytes]:
    normalized = normalize_text(text)
    return (
        {normalized[i : i + 16] for i in range(max(1, len(normalized) - 15))}
        if normalized
        else set()
    )


def exact_containment(query: str, *references: str) -> float:
    normalized_refs = [normalize_text(ref) for ref in references]
    query_shingles = shingles(query)
    return sum(
        any(shingle in ref for ref in normalized_refs) for shingle in query_shingles
    ) / len(query_shingles)


def compute_text_containment(spark, pairs) -> list[float]:
    rows = [{"part": query, "whole": reference} for query, reference in pairs]
    pairs_df = create_df(spark, rows, "part STRING, whole STRING")
    containment_col = text_containment("part", "whole", sketch("part"), sketch("whole"))
    return [
        row["share"]
        for row in collect_rows(pairs_df.select(containment_col.alias("share")))
    ]


def create_documents_df(spark, texts):
    return with_conflicting_columns(
        documents(spark, [document(i, text) for i, text in enumerate(texts)])
    )


def test_sketch_keeps_all_shingle_hashes_below_threshold(spark, corpus, capsys):
    sketches_df = read_corpus(spark, corpus).select(
        "text",
        sketch("text", fraction=1).alias("all"),
        sketch("text").alias("kept"),
        sketch_to_hex(sketch("text")).alias("fingerprint"),
    )
    for row in collect_rows(sketches_df):
        assert len(row["all"]) == len(shingles(row["text"]))
        assert row["kept"] == [value for value in row["all"] if value < 2**60]
        assert row["fingerprint"] == "".join(f"{value:016X}" for value in row["kept"])
    sketches_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    passage = random_text(1, 2_000)
    other_passage = random_text(2, 2_000)
    long_text = random_text(3, 100_000)
    texts = f"{long_text} {passage}", f"{passage} {other_passage}", ""
    reference_sketch, half_overlap_sketch, empty_sketch = (
        sketch(F.lit(text)) for text in texts
    )
    result_df = spark.range(1).select(
        containment(sketch(F.lit(passage.upper())), reference_sketch),
        containment(half_overlap_sketch, reference_sketch),
        containment(reference_sketch, half_overlap_sketch),
        containment(
            half_overlap_sketch, merge(reference_sketch, sketch(F.lit(other_passage)))
        ),
        containment(empty_sketch, reference_sketch),
        containment(empty_sketch, empty_sketch),
    )
    assert list(result_df.first()) == pytest.approx(
        [1, 0.5, 0.02, 1, None, None], abs=0.06
    )
    pairs = [
        (texts[1], texts[0]),
        ("", texts[0]),
        ("", ""),
        (None, " "),
        ("word", None),
    ]
    assert compute_text_containment(spark, pairs) == pytest.approx(
        [0.5, 0, 1, 1, 0], abs=0.06
    )


def test_estimates_document_containment_in_merged_corpus_sketch(spark):
    def create_sketches_df(texts):
        return create_documents_df(spark, texts).withColumn("sketch", sketch("text"))

    reference_df = create_sketches_df(
        [random_text(1, 900), random_text(2, 900), random_text(2, 900), None]
    )
    merged_df = merge_sketches_by_group(reference_df, ["source"])
    query_df = create_sketches_df(
        [
            random_text(2, 900),
            f"{random_text(1, 900)} {random_text(3, 900)}",
            random_text(4, 900),
            None,
        ]
    )
    scores = [
        row["containment"]
        for row in collect_rows(
            corpus_sketch_containment(query_df, merged_df).orderBy("doc_id")
        )
    ]
    assert scores == pytest.approx([1, 0.5, 0, None], abs=0.1)
    results = collect_rows(
        corpus_text_containment(query_df, reference_df).orderBy("doc_id")
    )
    assert [row["containment"] for row in results] == pytest.approx(
        [1, 0.5, 0, 0], abs=0.1
    )


def test_distinct_short_texts_have_distinct_fingerprints(spark):
    sketches_df = create_documents_df(spark, SHORT_TEXTS).withColumn(
        "sketch", sketch("text")
    )
    rows = collect_rows(
        sketches_df.withColumn(
            "fingerprint", sketch_to_hex(fingerprint("text", "sketch"))
        )
    )
    assert len({row["fingerprint"] for row in rows} - {""}) == len(SHORT_TEXTS)
    empty_sketch_word_counts = [
        len(text.split()) for text, row in zip(SHORT_TEXTS, rows) if not row["sketch"]
    ]
    assert 0 < max(empty_sketch_word_counts) < 10


def test_containment_is_exact_for_short_texts(spark):
    filler, pairs = random_text(1, 300), []
    for text, other in zip(SHORT_TEXTS, SHORT_TEXTS[1:] + SHORT_TEXTS[:1]):
        references = (
            text.upper(),
            f"{filler} ({text}) {filler}",
            text[: len(text) // 2] + other,
            other,
            filler,
        )
        pairs += [(text, reference) for reference in references]
    assert compute_text_containment(spark, pairs) == pytest.approx(
        [exact_containment(*pair) for pair in pairs]
    )


def test_corpus_containment_detects_short_texts_as_duplicates_and_substrings(spark):
    references = [*SHORT_TEXTS[::4], f" {random_text(1, 50)} ".join(SHORT_TEXTS[1::4])]
    references += [text[: len(text) // 2] for text in SHORT_TEXTS[2::4]]
    result_df = corpus_text_containment(
        create_documents_df(spark, SHORT_TEXTS), create_documents_df(spark, references)
    )
    scores = [row["containment"] for row in collect_rows(result_df.orderBy("doc_id"))]
    assert scores[::4] == scores[1::4] == [1] * 35
    assert scores == pytest.approx(
        [exact_containment(text, *references) for text in SHORT_TEXTS]
    )
