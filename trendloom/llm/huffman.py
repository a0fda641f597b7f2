"""Compressed storage for token ids, using a single canonical, length-limited Huffman code.

A store is a directory with two Parquet tables. ``code`` is the codebook: the code length (``bits``)
of each ``token_id``, which fully defines a canonical code. ``documents`` has one row per document,
sorted by ascending ``doc_id`` within and across files:

- ``start`` and ``n_tokens``: the document's offset and length in the global token stream
- ``payload``: its codewords, most significant bit first, zero-padded to a byte boundary
- ``checkpoints``: the bit offset of every ``BLOCK_TOKENS``-th codeword

Each checkpoint starts an independently decodable block, so decoding is vectorized across thousands
of blocks, with one table lookup per id.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.arrays import (
    slice_by_bytes,
    sliding_uint64,
    lengths_to_offsets,
    pack_binary,
    ranges,
    run_offsets,
    slice_by_weight,
    unpack_binary,
)
from trendloom.llm.corpus import (
    materialize_to_parquet,
    estimate_num_partitions,
    write_wide_parquet,
)
from trendloom.operators.ordering import Ordering
from trendloom.sources.files import escape_glob

MAX_BITS = 20
# Caps the size of the decoding table, which needs 2**n entries for a maximum code length of n.
TABLE_BITS_LIMIT = 24
BLOCK_TOKENS = 128
BLOCKS_PER_BATCH = 8_192

CODEBOOK_SCHEMA = "token_id BIGINT, bits INT"
ENCODED_SCHEMA = "checkpoints ARRAY<BIGINT>, payload BINARY"


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths up to ``max_bits`` by package-merge (Larmore and Hirschberg, 1990)."""
    if max_bits > TABLE_BITS_LIMIT or len(counts) > 2**max_bits:
        raise ValueError(
            f"max_bits must hold {len(counts)} ids and be at most {TABLE_BITS_LIMIT}"
        )
    order = np.argsort(counts, kind="stable")
    weights, leaf_masks = counts[:0], []
    for _ in range(max_bits):
        weights = np.concatenate([counts[order], weights[:-1:2] + weights[1::2]])
        merge_order = np.argsort(weights, kind="stable")
        weights = weights[merge_order]
        leaf_masks.append(merge_order < len(counts))

    lengths = np.zeros(len(counts), np.int32)
    n_selected = max(1, 2 * len(counts) - 2)
    for is_leaf in reversed(leaf_masks):
        n_leaves = int(is_leaf[:n_selected].sum())
        lengths[order[:n_leaves]] += 1
        n_selected = 2 * (n_selected - n_leaves)
    return lengths


class HuffmanCode:
    """A canonical Huffman code built from a ``CODEBOOK_SCHEMA`` table.

    Codewords are assigned in ascending order of code length, then token id.
    """

    def __init__(self, codebook: pa.Table) -> None:
        codebook = codebook.sort_by([("bits", "ascending"), ("token_id", "ascending")])
        ids = codebook["token_id"].to_numpy()
        bits = codebook["bits"].to_numpy().astype(np.int64)
        self.longest = int(bits.max(initial=1))
        n_entries = 1 << (self.longest - bits)
        self.bits, self.words = np.zeros((2, ids.max(initial=0) + 1), np.int64)
        self.bits[ids], self.words[ids] = (
            bits,
            lengths_to_offsets(n_entries)[:-1] // n_entries,
        )
        self.id_at = np.resize(
            np.repeat(ids.astype("<u4"), n_entries), 1 << self.longest
        )
        self.bits_at = np.resize(
            np.repeat(bits.astype(np.uint8), n_entries), 1 << self.longest
        )

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
        """Encode the documents delimited by ``offsets`` in ``ids`` as ``ENCODED_SCHEMA`` structs."""
        n_tokens, bits = np.diff(offsets), self.bits[ids]
        bit_offsets = lengths_to_offsets(bits)
        byte_offsets = lengths_to_offsets((np.diff(bit_offsets[offsets]) + 7) // 8)
        positions = bit_offsets[:-1] + np.repeat(
            (8 * byte_offsets - bit_offsets[offsets])[:-1], n_tokens
        )

        # Each codeword spans at most two adjacent 32-bit words, and codewords never overlap.
        shifted = self.words[ids].view(np.uint64) << (
            64 - (positions & 31) - bits
        ).view(np.uint64)
        run_starts = run_offsets(positions >> 5)[:-1]
        word_pairs = np.bitwise_or.reduceat(shifted, run_starts)
        word_idx = positions[run_starts] >> 5
        buffer = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        buffer[word_idx] = word_pairs >> 32
        buffer[word_idx + 1] |= word_pairs.astype(np.uint32)

        n_blocks = -(-n_tokens // BLOCK_TOKENS)
        doc_starts = np.repeat(offsets[:-1], n_blocks)
        checkpoints = (
            bit_offsets[doc_starts + BLOCK_TOKENS * ranges(0, n_blocks)]
            - bit_offsets[doc_starts]
        )
        columns = (
            pa.ListArray.from_arrays(lengths_to_offsets(n_blocks), checkpoints),
            pack_binary(buffer.astype(">u4").view(np.uint8), byte_offsets),
        )
        return pa.StructArray.from_arrays(columns, ["checkpoints", "payload"])

    def decode(
        self, n_tokens: np.ndarray, checkpoints: pa.Array, payloads: pa.Array
    ) -> pa.Array:
        """Decode documents to token ids, packed as 32-bit little-endian integers."""
        data, byte_offsets = unpack_binary(payloads)
        # Partial blocks are also decoded to full length; the extra tokens are dropped below.
        windows = sliding_uint64(data, padding=BLOCK_TOKENS * self.longest // 8)
        n_blocks = -(-n_tokens // BLOCK_TOKENS)
        positions = checkpoints.flatten().to_numpy() + np.repeat(
            8 * byte_offsets[:-1], n_blocks
        )
        ids = np.empty((BLOCK_TOKENS, len(positions)), "<u4")
        for step in range(BLOCK_TOKENS):
            lookahead = windows[positions >> 3] << (positions & 7).view(np.uint64)
            table_idx = (lookahead >> (64 - self.longest)).view(np.int64)
            ids[step] = self.id_at[table_idx]
            positions += self.bits_at[table_idx]
        remaining = np.repeat(n_tokens, n_blocks) - BLOCK_TOKENS * ranges(0, n_blocks)
        return pack_binary(
            ids.T[np.arange(BLOCK_TOKENS) < remaining[:, None]],
            lengths_to_offsets(n_tokens),
        )


def write_token_store(
    tokens_df: DataFrame, path: str, id_bytes: int = 4, max_bits: int = MAX_BITS
) -> None:
    """Write ``(doc_id, ids)`` rows to a new store, with a codebook built from global token counts.

    ``ids`` holds little-endian integers of ``id_bytes`` bytes each; null is treated as empty. Null
    document ids sort first, and rows with duplicate ids are all kept, ordered by content hash. Empty
    input produces an empty store, other columns are ignored, and an existing store is never
    overwritten.
    """
    spark = tokens_df.sparkSession
    dtype = f"<u{id_bytes}"
    tokens_df = materialize_to_parquet(
        tokens_df.select(
            "doc_id",
            "ids",
            F.expr(f"zeroifnull(length(ids)) div {id_bytes}").alias("n_tokens"),
            F.xxhash64("ids").alias("content"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "tokens",
    )
    histogram = _count_ids(tokens_df, dtype).toArrow().sort_by("token_id")
    counts = histogram["uses"].to_numpy()
    codebook = pa.table(
        {
            "token_id": histogram["token_id"],
            "bits": compute_code_lengths(counts, max_bits),
        }
    )

    @F.arrow_udf(ENCODED_SCHEMA)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = HuffmanCode(codebook)
        for ids in batches:
            for chunk in slice_by_bytes(ids):
                yield codec.encode(*unpack_binary(ids[chunk], dtype))

    # Encode before sorting so that only compressed ids are shuffled.
    n_rows = tokens_df.count()
    size_bytes = int(counts @ codebook["bits"].to_numpy()) // 8
    sort_cols = ["doc_id", "content", "row"]
    ordering = Ordering(
        tokens_df,
        sort_cols,
        size=n_rows,
        tasks=estimate_num_partitions(spark, n_rows, size_bytes),
    )
    encoded_df = tokens_df.select(
        *sort_cols, "n_tokens", encode("ids").alias("encoded")
    )
    documents_df = ordering.running(
        encoded_df, sums={"stop": F.col("n_tokens")}
    ).select(
        "doc_id", F.expr("stop - n_tokens").alias("start"), "n_tokens", "encoded.*"
    )
    write_wide_parquet(documents_df, f"{path}/documents", "uncompressed")
    # Write the codebook last so that a partially written store cannot be read.
    spark.createDataFrame(codebook, CODEBOOK_SCHEMA).coalesce(1).write.parquet(
        f"{path}/code"
    )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read a store as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (32-bit little-endian integers).

    No shuffle is needed, and filters on ``doc_id`` or ``start`` are pushed down to skip row groups.
    """
    codebook = (
        spark.read.schema(CODEBOOK_SCHEMA)
        .parquet(f"{escape_glob(path)}/code")
        .toArrow()
    )

    @F.arrow_udf("binary")
    def decode(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        codec = HuffmanCode(codebook)
        for n_tokens, checkpoints, payloads in batches:
            n_tokens = n_tokens.to_numpy()
            for chunk in slice_by_weight(
                n_tokens // BLOCK_TOKENS + 1, BLOCKS_PER_BATCH
            ):
                yield codec.decode(n_tokens[chunk], checkpoints[chunk], payloads[chunk])

    return spark.read.parquet(f"{escape_glob(path)}/documents").select(
        "doc_id",
        "start",
        "n_tokens",
        decode("n_tokens", "checkpoints", "payload").alias("ids"),
    )


def _count_ids(tokens_df: DataFrame, dtype: str) -> DataFrame:
    """Count occurrences of each ``token_id`` as ``uses``, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["ids"]):
                new_counts = np.bincount(
                    unpack_binary(batch["ids"][chunk], dtype)[0], minlength=len(counts)
                )
                new_counts[: len(counts)] += counts
                counts = new_counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_partition, "token_id BIGINT, uses BIGINT"
    )
    return partial_counts_df.groupBy("token_id").agg(F.sum("uses").alias("uses"))
