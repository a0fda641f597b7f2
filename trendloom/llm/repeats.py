"""Deduplicate exact substrings across documents with a depth-limited radix sort of all suffixes.

Suffixes are sorted most significant digit first, to a depth of ``window`` bytes. Those that still
share a group at that depth are exactly the repeated windows. The leading digit is the partition key
that assigns a suffix to a bucket, and so to a task. It is the window's anchor (minimizer) rather than
its first bytes, which distributes evenly and lets a run of adjacent suffixes be shuffled as one
string. Hashes are used only for partitioning; duplicates are confirmed by comparing bytes.

Documents are partitioned into blocks once. Blocks then send two rounds of requests to the buckets:

1. Digit requests find the leading digits shared with other blocks. Single-document groups are pruned
   here, so most text is never shuffled again.
2. Window requests find the windows also present in a lower-id document. The bucket finishes the sort.

A block deduplicates digits and runs before sending them. To handle skew, the windows of a digit too
frequent for one task are repartitioned by a hash of all their bytes. Responses are flags in request
order, which a block recomputes from its text, so no positions are sent.
"""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.llm import suffixes
from trendloom.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    run_offsets,
    mix64,
    unpack_binary,
)
from trendloom.llm.corpus import text_or_empty
from trendloom.llm.suffixes import DuplicateRuns, Runs
from trendloom.session import get_shuffle_partitions

WINDOW_BYTES = 50
BLOCK_BYTES = 6 * 2**20
# Per-row overhead added to the text length when sizing blocks.
ROW_BYTES = 32
# A leading digit with more runs than this is treated as a hot key.
HOT_RUN_THRESHOLD = 16_384

ALONE, SHARED, HOT = range(3)
ON_DIGITS, ON_WINDOWS = range(2)

DIGIT_REQUEST_SCHEMA = "block INT, bucket INT, digits BINARY, runs BINARY"
WINDOW_REQUEST_SCHEMA = (
    "block INT, bucket INT, digits BINARY, counts BINARY, doc_ids BINARY, text BINARY"
)
RESPONSE_SCHEMA = "block INT, bucket INT, topic INT, flags BINARY"
CLEANED_SCHEMA = (
    "doc_id BIGINT, rows INT, n_bytes BIGINT, "
    "removed ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY"
)


def remove_repeats(
    docs: DataFrame,
    window: int = WINDOW_BYTES,
    block_bytes: int = BLOCK_BYTES,
    hot_runs: int = HOT_RUN_THRESHOLD,
) -> DataFrame:
    """Remove every substring of ``window`` bytes that also occurs in a document with a lower id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` byte ranges, and
    the ``kept`` bytes. Removal may split a multi-byte character. Substrings are matched on the original
    input and never span documents. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("a window holds at least one byte")
    blocks, buckets = _assign_blocks(docs, block_bytes)

    def build_digit_requests(rows: pa.Table) -> pa.Table:
        return _Block(rows, window, buckets).digit_questions()

    def build_window_requests(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Block(rows, window, buckets).window_questions(responses)

    def clean_block(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _Block(rows, window, buckets).cleaned(responses)

    blocks = blocks.groupBy("block")
    digit_responses = (
        blocks.applyInArrow(build_digit_requests, DIGIT_REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _resolve_digit_requests(requests, hot_runs),
            RESPONSE_SCHEMA,
        )
    )
    window_responses = (
        blocks.cogroup(digit_responses.groupBy("block"))
        .applyInArrow(build_window_requests, WINDOW_REQUEST_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(
            lambda requests: _resolve_window_requests(requests, window), RESPONSE_SCHEMA
        )
    )
    cleaned = blocks.cogroup(
        digit_responses.union(window_responses).groupBy("block")
    ).applyInArrow(clean_block, CLEANED_SCHEMA)
    return cleaned.withColumn("rows", F.explode(F.array_repeat(F.lit(0), "rows"))).drop(
        "rows"
    )


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return documents with their ``block`` and input row count (``rows``), and the number of blocks."""
    docs = docs.select(
        F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
    )
    key = F.xxhash64("doc_id", "text")
    row_size = F.length("text") + ROW_BYTES
    sizes = docs.groupBy(key).agg(
        F.sum(row_size).alias("all"), F.max(row_size).alias("one")
    )
    total_bytes, max_duplicate_bytes = sizes.agg(
        F.sum("all"), F.max(F.col("all") - F.col("one"))
    ).first()
    # Identical rows hash to one block. Deduplicating costs a shuffle, so only do it if they overflow it.
    if (max_duplicate_bytes or 0) > block_bytes:
        docs = docs.groupBy("doc_id", "text").agg(
            F.count("*").cast("int").alias("rows")
        )
    else:
        docs = docs.withColumn("rows", F.lit(1))
    n_blocks = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil((total_bytes or 0) / block_bytes),
    )
    return docs.withColumn("block", F.pmod(key, F.lit(n_blocks)).cast("int")), n_blocks


class _Block:
    """The documents in one block, sorted so that results do not depend on input row order."""

    def __init__(self, rows: pa.Table, window: int, buckets: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.window, self.buckets = window, buckets
        self.content, self.offsets = unpack_binary(self.rows["text"])
        doc_ids = self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        runs = suffixes.build_anchored_runs(self.content, self.offsets, doc_ids, window)
        digits = self._digits(runs.digits)
        self.runs = replace(runs, digits=digits)[np.argsort(digits, kind="stable")]
        self.groups = run_offsets(self.runs.digits)

    def digit_questions(self) -> pa.Table:
        digits = self.runs.digits[self.groups[:-1]]
        run_counts = np.diff(self.groups)
        run_counts = np.minimum(run_counts, np.iinfo(np.uint16).max).astype(np.uint16)
        bucket_offsets = run_offsets(digits >> 32)
        return self._questions(
            digits, bucket_offsets, runs=pack_binary(run_counts, bucket_offsets)
        )

    def window_questions(self, responses: pa.Table) -> pa.Table:
        runs, _ = self._open_runs(responses)
        (text, text_offsets), bucket_offsets = runs.text(), run_offsets(
            runs.digits >> 32
        )
        return self._questions(
            runs.digits,
            bucket_offsets,
            counts=pack_binary(runs.counts.astype(np.uint8), bucket_offsets),
            doc_ids=pack_binary(runs.doc_ids, bucket_offsets),
            text=pack_binary(text, text_offsets[bucket_offsets]),
        )

    def cleaned(self, responses: pa.Table) -> pa.Table:
        runs, dedup_steps = self._open_runs(responses)
        repeated = np.zeros(len(self.content), bool)
        repeated[runs.positions()] = _extract_flags(responses, ON_WINDOWS)
        for duplicates in reversed(dedup_steps):
            duplicates.settle(repeated)

        starts, ends = self._covered(repeated)
        boundaries = np.column_stack([starts, ends]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(self.content))
        kept_bytes = self.content[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_offsets = np.searchsorted(starts, self.offsets)
        doc_starts = np.repeat(self.offsets[:-1], np.diff(span_offsets))
        removed_spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "rows": self.rows["rows"],
                "n_bytes": np.diff(self.offsets),
                "removed": pa.ListArray.from_arrays(span_offsets, removed_spans),
                "kept": pack_binary(
                    kept_bytes,
                    self.offsets - lengths_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    def _open_runs(self, responses: pa.Table) -> tuple[Runs, list[DuplicateRuns]]:
        """Return the runs that buckets must sort, ordered by digit, and the deduplication steps applied."""
        statuses = np.repeat(_extract_flags(responses, ON_DIGITS), np.diff(self.groups))
        is_candidate = (statuses != ALONE) | suffixes.has_multiple_documents(
            self.groups, self.runs.doc_ids
        )
        dedup_steps = [DuplicateRuns(self.runs[is_candidate])]
        runs = dedup_steps[0].leaders
        if len(hot_digits := np.unique(self.runs.digits[statuses == HOT])):
            runs = runs.cut(
                np.where(np.isin(runs.digits, hot_digits), 1, suffixes.RUN_WINDOWS)
            )
            rehashed_digits = self._digits(suffixes.first_window_hashes(runs))
            digits = np.where(
                np.isin(runs.digits, hot_digits), rehashed_digits, runs.digits
            )
            dedup_steps.append(DuplicateRuns(replace(runs, digits=digits)))
            runs = dedup_steps[1].leaders
        return runs[np.argsort(runs.digits, kind="stable")], dedup_steps

    def _covered(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge repeated windows into maximal byte ranges within each document."""
        changes = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
        boundaries = np.union1d(changes, self.offsets)
        indices = np.flatnonzero(repeated[boundaries[:-1]])
        starts = boundaries[indices]
        ends = boundaries[indices + 1] + self.window - 1
        doc_indices = np.searchsorted(self.offsets, starts, "right")
        is_boundary = np.ones(len(starts) + 1, bool)
        is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        return starts[is_boundary[:-1]], ends[is_boundary[1:]]

    def _digits(self, hashes: np.ndarray) -> np.ndarray:
        """Compute leading digits: the bucket id in the upper 32 bits and hash bits in the lower 32."""
        hashes = mix64(hashes)
        return (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF

    def _questions(
        self, digits: np.ndarray, bucket_offsets: np.ndarray, **columns: pa.Array
    ) -> pa.Table:
        buckets = (digits[bucket_offsets[:-1]] >> 32).astype(np.int32)
        keys = {
            "block": np.full_like(buckets, self.rows["block"][0].as_py()),
            "bucket": buckets,
        }
        return pa.table(
            {
                **keys,
                "digits": pack_binary(digits.astype(np.uint32), bucket_offsets),
                **columns,
            }
        )


def _resolve_digit_requests(requests: pa.Table, hot_runs: int) -> pa.Table:
    digits, offsets = unpack_binary(requests["digits"], np.uint32)
    _, group_ids, block_counts = np.unique(
        digits, return_inverse=True, return_counts=True
    )
    run_counts = np.bincount(group_ids, unpack_binary(requests["runs"], np.uint16)[0])
    statuses = np.select(
        [run_counts > hot_runs, block_counts > 1], [HOT, SHARED], ALONE
    ).astype(np.uint8)
    return _build_responses(
        requests, ON_DIGITS, pack_binary(statuses[group_ids], offsets)
    )


def _resolve_window_requests(requests: pa.Table, window: int) -> pa.Table:
    text, _ = unpack_binary(requests["text"])
    counts, offsets = unpack_binary(requests["counts"])
    counts = counts.astype(np.int64)
    doc_ids, _ = unpack_binary(requests["doc_ids"], np.int64)
    digits, _ = unpack_binary(requests["digits"], np.uint32)
    runs = Runs(
        text,
        window,
        lengths_to_offsets(counts + window - 1)[:-1],
        counts,
        doc_ids,
        digits,
    )
    flags = suffixes.find_repeated_windows(runs)[runs.positions()]
    return _build_responses(
        requests, ON_WINDOWS, pack_binary(flags, lengths_to_offsets(counts)[offsets])
    )


def _build_responses(
    requests: pa.Table, request_type: int, flags: pa.Array
) -> pa.Table:
    keys = {"block": requests["block"], "bucket": requests["bucket"]}
    return pa.table(
        {**keys, "topic": np.full(len(flags), request_type, np.int32), "flags": flags}
    )


def _extract_flags(responses: pa.Table, request_type: int) -> np.ndarray:
    """Return a block's response flags for one request type, in request order."""
    return unpack_binary(
        responses.filter(pc.equal(responses["topic"], request_type)).sort_by("bucket")[
            "flags"
        ]
    )[0]
