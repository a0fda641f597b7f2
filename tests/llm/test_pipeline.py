"""Tests that validate each corpus pipeline stage against the previous stage's output."""

from collections import Counter

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpora import plain_ids, with_conflicting_columns
from tests.llm.test_packing import sequence_lengths
from tests.support import assert_same_rows, load, collect_rows
from trendloom.llm.corpus import read_corpus, materialize_to_parquet


def test_each_stage_handles_edge_cases_and_conflicting_columns(spark, odd_corpus):
    docs = read_corpus(spark, odd_corpus)
    expected_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        docs = materialize_to_parquet(
            stage(spark, with_conflicting_columns(docs), odd_corpus), name
        )
        stage_outputs.append(collect_rows(docs))
    filtered, deduplicated, redacted, mixed, chunks = stage_outputs

    texts = {row["text"] for row in filtered}
    assert "ha " * 3_000 not in texts and len(filtered) > 0.8 * len(
        load(odd_corpus, "documents")
    )

    assignments = brute_force.near_duplicate_groups(filtered, 80)
    representatives = {
        str(row): row
        for row, assignment in zip(filtered, assignments)
        if assignment["kept"]
    }
    assert len(representatives) < len(filtered)
    assert_same_rows(deduplicated, representatives.values())

    (changed,) = [row for row in redacted if row not in deduplicated]
    assert changed["text"] == "😀 mail [EMAIL] or [PHONE], card [CARD] from [IP]"
    assert changed["n_chars"] == len(changed["text"]) and len(redacted) == len(
        deduplicated
    )

    assert all(row in redacted for row in mixed)
    assert set(Counter(map(str, mixed)).values()) == {1, 2}

    assert max(sequence_lengths(chunks)) <= 4_096
    assert all(len(chunk["ids"]) == 4 * chunk["length"] for chunk in chunks)
    first_chunk_counts = Counter(
        (chunk["doc_id"], chunk["doc_tokens"]) for chunk in chunks if not chunk["start"]
    )
    assert first_chunk_counts == Counter(
        (row["doc_id"], len(plain_ids(row["text"])) + 1) for row in mixed
    )


def test_empty_corpus_produces_no_sequences(spark, empty_corpus, output, monkeypatch):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", "--data", empty_corpus, "--output", output]
    )
    corpus_pipeline.main()
    sequences = spark.read.parquet(output)
    assert sequences.columns == ["sequence_id", "ids", "ends"] and sequences.isEmpty()
