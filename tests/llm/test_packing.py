"""Test that sequence packing places every token exactly once and needs little padding."""

import struct
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import checksum
from tests.llm.corpora import (
    document,
    documents,
    plain_ids,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load, collect_rows
from trendloom.llm import queries
from trendloom.llm.cutting_stock import (
    build_length_classes,
    plan_patterns,
    solve_lp_relaxation,
)
from trendloom.llm.packing import assemble_sequences, chunk_documents, pack_chunks


def sequence_lengths(chunks: list[dict]) -> list[int]:
    spans_by_sequence = defaultdict(list)
    for chunk in chunks:
        spans_by_sequence[chunk["sequence_id"]].append(
            (chunk["offset"], chunk["length"])
        )
    assert sorted(spans_by_sequence) == list(range(len(spans_by_sequence)))
    totals = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        *contiguous_offsets, total = accumulate(lengths, initial=0)
        assert list(offsets) == contiguous_offsets
        totals.append(total)
    return totals


def test_packed_sequences_contain_every_token_exactly_once(spark, corpus):
    expected = []
    for row in load(corpus, "documents"):
        token_ids = [*plain_ids(row["text"]), 2]
        for start in range(0, len(token_ids), 4_096):
            chunk = token_ids[start : start + 4_096]
            metadata = {
                "doc_id": row["doc_id"],
                "start": start,
                "doc_tokens": len(token_ids),
            }
            expected.append(
                {**metadata, "length": len(chunk), "ids_crc32": checksum(chunk)}
            )

    chunks = collect_rows(queries.packed_sequences(spark, corpus))
    lengths = sequence_lengths(chunks)
    assert max(lengths, default=0) <= 4_096
    assert len(lengths) <= 1.015 * sum(lengths) / 4_096 + 1
    for chunk in chunks:
        del chunk["sequence_id"], chunk["offset"]
    assert_same_rows(chunks, expected)


def test_assembled_sequences_contain_document_tokens_followed_by_padding(spark):
    rows = [document(i, random_text(i, i)) for i in range(40)]
    packed_df = pack_chunks(
        chunk_documents(documents(spark, rows), end_id=2, capacity=64), capacity=64
    )
    sequences = {
        row["sequence_id"]: row
        for row in collect_rows(assemble_sequences(packed_df, 70_000, 64))
    }
    token_ids = {
        seq_id: struct.unpack("<64I", row["ids"]) for seq_id, row in sequences.items()
    }
    assert all(
        set(token_ids[seq_id][row["ends"][-1] :]) <= {70_000}
        for seq_id, row in sequences.items()
    )

    tokens_by_doc = defaultdict(list)
    for chunk in sorted(collect_rows(packed_df), key=lambda chunk: chunk["start"]):
        tokens_by_doc[chunk["doc_id"]] += token_ids[chunk["sequence_id"]][
            chunk["offset"] :
        ][: chunk["length"]]
    assert tokens_by_doc == {
        row["doc_id"]: [*plain_ids(row["text"]), 2] for row in rows
    }


def test_fills_sequences_exactly_with_skewed_lengths_and_duplicate_rows(spark):
    length_col = F.when(F.col("id") < 6_000, 30).otherwise(40).alias("length")
    chunks_df = spark.range(9_000).select(
        F.lit(1).alias("doc_id"), F.lit(0).alias("start"), length_col
    )
    packed_chunks = collect_rows(
        pack_chunks(with_conflicting_columns(chunks_df), capacity=100)
    )
    assert sequence_lengths(packed_chunks) == [100] * 3_000
    assert {chunk["class"] for chunk in packed_chunks} == {"extra"}
    with pytest.raises(ValueError, match="3000 pieces"):
        pack_chunks(chunks_df, capacity=35)


def test_column_generation_finds_optimum_missed_by_first_fit_decreasing():
    lengths = np.array([23, 26, 27, 51])
    counts = np.array([12, 6, 6, 6]) * 10**9
    patterns, pattern_counts = solve_lp_relaxation(lengths, counts, 100)
    assert pattern_counts.sum() == pytest.approx(9e9)
    assert pattern_counts @ patterns == pytest.approx(counts)


def test_plan_covers_billions_of_chunks_exactly_with_low_padding():
    sample = np.random.default_rng(0).lognormal(6.5, 1, 100_000).astype(int) % 4_096 + 1
    histogram = {
        length: count * 100_003 for length, count in Counter(sample.tolist()).items()
    }
    lengths, counts = build_length_classes(histogram, 256)
    plan = plan_patterns(lengths, counts, 4_096)
    assert all(pattern @ lengths <= 4_096 for pattern, _ in plan)
    assert (
        sum(pattern * num_sequences for pattern, num_sequences in plan) == counts
    ).all()
    assert (
        4_096 * sum(num_sequences for _, num_sequences in plan)
        < 1.01 * sample.sum() * 100_003
    )


def test_planning_does_not_hang_after_fork(pytestconfig):
    script = """
import subprocess
import numpy as np
from trendloom.llm.cutting_stock import plan_patterns

subprocess.run(["true"], preexec_fn=lambda: None)
plan_patterns(np.arange(1, 257) * 16, np.full(256, 10), 4096)
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=60,
    )
