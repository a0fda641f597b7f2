"""Exact round-trip tests for tokenisation, the Huffman-coded store and flat token files."""

import heapq
import struct
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given as for_all
from hypothesis import settings, strategies

from tests.llm.brute_force import checksum
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    plain_ids,
    tokenizer_file,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, load, collect_rows
from trendloom.llm import queries
from trendloom.llm.arrays import lengths_to_offsets
from trendloom.llm.huffman import (
    HuffmanCode,
    compute_code_lengths,
    read_token_store,
    write_token_store,
)
from trendloom.llm.token_files import count_tokens, write_token_files
from trendloom.llm.tokens import token_ids

END_OF_TEXT = 49_407


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_token_ids_match_full_text_encoding(spark, name):
    ids = token_ids(spark, "text", 7, tokenizer_file(name))
    for row in collect_rows(
        documents(spark, edge_case_documents()).withColumn("ids", ids)
    ):
        assert np.frombuffer(row["ids"], "<u4").tolist() == [
            *plain_ids(row["text"], name),
            7,
        ]


def test_store_query_returns_all_documents_in_order(spark, corpus):
    actual = sorted(
        collect_rows(queries.token_store_round_trip(spark, corpus)),
        key=lambda row: row["start"],
    )
    offsets = list(accumulate((row["n_tokens"] for row in actual), initial=0))
    assert [row.pop("start") for row in actual] == offsets[:-1]
    doc_ids = [-np.inf if row["doc_id"] is None else row["doc_id"] for row in actual]
    assert doc_ids == sorted(doc_ids)

    encoded = [
        (row["doc_id"], [*plain_ids(row["text"]), 1])
        for row in load(corpus, "documents")
    ]
    expected = [
        {"doc_id": doc_id, "n_tokens": len(ids), "ids_crc32": checksum(ids)}
        for doc_id, ids in encoded
    ]
    assert_same_rows(actual, expected)


def test_store_is_globally_sorted_compresses_near_entropy_and_rejects_overwrite(
    spark, output
):
    rng = np.random.default_rng(0)
    ids_by_doc = {
        int(n): (rng.zipf(1.3, n % 700) % 90_000).astype("<u4")
        for n in rng.permutation(2_000)
    }
    rows = [
        {"doc_id": doc_id, "ids": ids.tobytes() or None}
        for doc_id, ids in ids_by_doc.items()
    ]
    tokens = with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, ids BINARY")
    )
    write_token_store(tokens, output)
    decoded = {
        row["doc_id"]: row["ids"]
        for row in collect_rows(read_token_store(spark, output))
    }
    assert decoded == {doc_id: ids.tobytes() for doc_id, ids in ids_by_doc.items()}

    files = sorted(Path(output, "documents").glob("part-*"))
    stored = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 1 and stored["doc_id"].to_pylist() == list(range(2_000))
    counts = np.unique(np.concatenate(list(ids_by_doc.values())), return_counts=True)[1]
    entropy = -(counts * np.log2(counts / counts.sum())).sum()
    assert 8 * sum(map(len, stored["payload"].to_pylist())) < 1.02 * entropy
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_store(tokens, output)


@settings(deadline=None, max_examples=60, database=None)
@for_all(strategies.lists(strategies.integers(1, 10**6), min_size=2, max_size=6))
def test_length_limited_code_is_optimal_prefix_code(counts):
    def is_prefix_code(lengths) -> bool:
        return sum(2.0**-length for length in lengths) <= 1

    lengths = compute_code_lengths(np.array(counts), 3)
    candidates = filter(is_prefix_code, product([1, 2, 3], repeat=len(counts)))
    assert lengths.max() <= 3 and is_prefix_code(lengths)
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in candidates
    )


def test_cost_matches_standard_huffman_when_length_limit_is_not_binding():
    counts = np.random.default_rng(0).integers(1, 1_000, 500)
    heap, cost = sorted(counts.tolist()), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        cost += merged
    assert compute_code_lengths(counts, 24) @ counts == cost
    with pytest.raises(ValueError, match="500 ids"):
        compute_code_lengths(counts, 8)


@pytest.mark.parametrize("symbols", [1, 2, 40])
def test_block_decodes_independently_from_checkpoint(symbols):
    code_lengths = compute_code_lengths(2 ** np.arange(symbols), 24)
    code = HuffmanCode(pa.table({"token_id": np.arange(symbols), "bits": code_lengths}))
    ids = np.random.default_rng(0).integers(symbols, size=1_000).astype("<u4")
    checkpoints, payloads = code.encode(ids, lengths_to_offsets([len(ids)])).flatten()
    third_checkpoint = pa.array([[checkpoints[0][2].as_py()]])
    assert (
        code.decode(np.array([128]), third_checkpoint, payloads)[0].as_py()
        == ids[256:384].tobytes()
    )


@pytest.mark.parametrize(
    ("id_format", "block_tokens"), [("H", 1), ("H", 7), ("I", 64), ("I", 10**6)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_format, block_tokens
):
    # The bytes of the end-of-text ID (256) also appear, unaligned, across two consecutive 1s.
    doc_lengths_by_file = {
        "a b%20": [3, 0, 0, 300, 6, 1],
        "cut": [5, 13, 130],
        "endless": [40],
        "empty": [],
    }
    expected = []
    for name, lengths in doc_lengths_by_file.items():
        docs = [[1] * length + [256] for length in lengths]
        if name in ("cut", "endless"):
            docs[-1].pop()
        ids = sum(docs, [])
        (tmp_path / name).write_bytes(struct.pack(f"<{len(ids)}{id_format}", *ids))
        for doc_no, (doc, start) in enumerate(
            zip(docs, accumulate(map(len, docs), initial=0))
        ):
            location = {
                "file": f"file:{tmp_path}/{name}",
                "doc_no": doc_no,
                "start": start,
            }
            expected.append(
                {**location, "n_tokens": len(doc), "terminated": doc[-1] == 256}
            )
    token_counts = count_tokens(
        spark, str(tmp_path), 256, struct.calcsize(id_format), block_tokens
    )
    assert_same_rows(collect_rows(token_counts), expected)


def test_rejects_file_with_truncated_token_id(spark, tmp_path):
    (tmp_path / "broken").write_bytes(b"abc")
    with pytest.raises(ValueError, match="broken"):
        count_tokens(spark, str(tmp_path), 1)


def test_flat_files_preserve_document_token_counts(spark, corpus, output):
    rows = load(corpus, "documents")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)).coalesce(1),
        output,
        END_OF_TEXT,
    )
    token_counts = collect_rows(
        count_tokens(spark, output, END_OF_TEXT, block_tokens=5_000).orderBy("doc_no")
    )
    assert len(token_counts) == len(rows)
    for row, actual in zip(rows, token_counts):
        if "<|" not in (row["text"] or ""):
            assert actual["n_tokens"] == len(plain_ids(row["text"])) + 1
