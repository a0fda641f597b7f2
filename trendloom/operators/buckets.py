"""Bucket-based estimates of trailing window totals, computed in parallel even within one key.

For each counter, a record adds a bucket with its value and second, and buckets as old as the
window expire. One oldest-first pass then merges disjoint pairs of equal adjacent buckets, keeping the
older second. The estimate is the sum of the buckets with the newest halved. It has no error bound; see
:func:`~trendloom.operators.trailing.compress_window` for a summary with bounded error.

The algorithm is defined sequentially, but a merge doubles a value and so preserves its odd part. Merges
can therefore only occur within a *run* of records that share a non-zero odd part. Each chunk of records
is replayed locally, one counter at a time and only within runs. A chunk skips its first run and emits
it as a *boundary* (the ``border`` column), with equal values in the same second run-length encoded. A
second, small replay merges the boundaries. Bucket merges are emitted as adjustments that move amounts
from one expiry second to another, and the totals are computed with a distributed running sum.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from trendloom.functions.times import HOUR_SECONDS
from trendloom.operators.bucket_replay import ActiveBuckets, replay_counter
from trendloom.operators.ordering import Ordering
from trendloom.operators.trailing import with_window_sums, with_second
from trendloom.schemas import COUNTERS
from trendloom.session import checkpoint

CHUNK_RECORDS = 131_072

ESTIMATE_COLUMNS = tuple(f"est_{counter}" for counter in COUNTERS)
HELD_COLUMNS = tuple(f"held_{counter}" for counter in COUNTERS)
NEWEST_COLUMNS = tuple(f"newest_{counter}" for counter in COUNTERS)
PAIR_COLUMNS = tuple(f"pairs_{counter}" for counter in COUNTERS)

# Steps are (value, second, count, tick), and buckets are (value, second).
BOUNDARY_SCHEMA = (
    "STRUCT<counter INT, steps ARRAY<ARRAY<BIGINT>>, buckets ARRAY<ARRAY<BIGINT>>>"
)


class BucketState(NamedTuple):
    """Bucket state for each group.

    ``records`` holds the input rows with an even ``tick`` that increases within each group, the
    ``held_<counter>`` amounts they add to their second, and the ``newest_<counter>`` bucket after each
    row. ``corrections`` move amounts between seconds. Corrections with an odd tick instead delimit a
    range within a boundary, where the running sum of ``pairs_<counter>`` is the tick from which every
    second record merges on arrival. ``ends`` holds one ``border`` per group and counter to resume from.
    """

    records: DataFrame
    corrections: DataFrame
    ends: DataFrame


def compute_bucket_estimates(
    records: DataFrame,
    by: Sequence[str] = (),
    window_seconds: int = HOUR_SECONDS,
    chunk: int = CHUNK_RECORDS,
) -> DataFrame:
    """Compute ``est_<counter>`` and the exact ``total_<counter>`` after each record, in (second, seq) order."""
    df = with_second(records).select("seq", *by, "second", *COUNTERS)
    ordering = Ordering(df, ["second", "seq"], by)
    state = replay_merges(
        ordering.deal(df).select(df.columns), ordering, window_seconds, chunk
    )
    return compute_estimates_from_state(
        state.records, state.corrections, by, window_seconds, ordering.size
    )


def compute_estimate_error(estimates: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the maximum underestimate and mean relative error for each group and ``metric``."""
    metrics = (
        F.struct(
            F.lit(counter).alias("metric"),
            F.col(f"total_{counter}").alias("total"),
            (F.col(f"total_{counter}") - F.col(f"est_{counter}")).alias("shortfall"),
        )
        for counter in COUNTERS
    )
    relative_error = F.when(F.col("total") > 0, F.col("shortfall") / F.col("total"))
    return (
        estimates.select(*by, F.inline(F.array(*metrics)))
        .groupBy(*by, "metric")
        .agg(
            F.count("*").alias("records"),
            F.max("shortfall").alias("max_shortfall"),
            F.avg(relative_error).alias("mean_share"),
        )
    )


def replay_merges(
    df: DataFrame,
    ordering: Ordering,
    window_seconds: int = HOUR_SECONDS,
    chunk: int = CHUNK_RECORDS,
    resumed: DataFrame | None = None,
) -> BucketState:
    """Compute the bucket state for rows already partitioned by ``ordering``.

    Streaming callers pass the previous state's ``ends`` as ``resumed``. The returned ``ends`` are
    complete only when ``resumed`` is given.
    """
    by = ordering.by
    replayed = checkpoint(
        replay_chunks(df, ordering, window_seconds, chunk, resumed is not None)
    )
    is_boundary = F.col("border").isNotNull()
    boundaries = replayed.where(is_boundary).select(*by, "tick", "border")
    if resumed is not None:
        boundaries = boundaries.unionByName(resumed, allowMissingColumns=True)

    correction_cols = dict.fromkeys(
        ("second", *HELD_COLUMNS, *PAIR_COLUMNS), F.lit(None).cast("bigint")
    )
    schema = boundaries.withColumns(correction_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)
    # Including the counter distributes the work even when there are no grouping columns.
    partition_keys = [*by, F.col("border.counter")]
    merged = checkpoint(
        boundaries.repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "tick")
        .mapInArrow(
            lambda batches: _merge_chunk_boundaries(
                batches, by, window_seconds, arrow_schema
            ),
            schema,
        )
    )
    adjustments = replayed.where("tick IS NULL").select(*by, "second", *HELD_COLUMNS)
    return BucketState(
        replayed.where(F.col("tick").isNotNull() & ~is_boundary).drop("border"),
        merged.where(~is_boundary)
        .drop("border")
        .unionByName(adjustments, allowMissingColumns=True),
        merged.where(is_boundary).select(*by, "border"),
    )


def replay_chunks(
    df: DataFrame,
    ordering: Ordering,
    window_seconds: int,
    chunk: int,
    resumable: bool = False,
) -> DataFrame:
    """Replay each chunk, returning the records with state columns plus adjustment and boundary rows."""
    by = ordering.by
    sorted_df = ordering.sort_partitions(df).withColumn(
        "tick", 2 * F.monotonically_increasing_id() + 2
    )
    state_cols = dict.fromkeys(
        (*HELD_COLUMNS, *NEWEST_COLUMNS), F.lit(None).cast("bigint")
    )
    schema = sorted_df.withColumns(
        {**state_cols, "border": F.lit(None).cast(BOUNDARY_SCHEMA)}
    ).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in _iter_chunks(batches, chunk):
            yield from _replay_chunk(
                records, by, window_seconds, resumable, arrow_schema
            ).to_batches()

    return sorted_df.mapInArrow(replay_partition, schema)


def compute_estimates_from_state(
    records: DataFrame,
    corrections: DataFrame,
    by: Sequence[str],
    window_seconds: int = HOUR_SECONDS,
    size: int | None = None,
    carried: DataFrame | None = None,
) -> DataFrame:
    """Add ``est_<counter>`` and the exact ``total_<counter>`` to a bucket state's ``records``.

    ``carried`` holds the unexpired per-second sums from earlier states. Consecutive records in the
    same second may be pre-aggregated into the last one.
    """
    if carried is not None:
        records = records.unionByName(carried, allowMissingColumns=True)
    events = records.unionByName(
        corrections.where("tick IS NOT NULL"), allowMissingColumns=True
    )
    corrected = records.unionByName(corrections, allowMissingColumns=True)
    totals = with_window_sums(
        events,
        [*COUNTERS, *HELD_COLUMNS, *PAIR_COLUMNS],
        "tick",
        by,
        window_seconds,
        corrected,
        size,
    )
    estimates = {}
    for estimate_col, held_col, newest_col, pair_col in zip(
        ESTIMATE_COLUMNS, HELD_COLUMNS, NEWEST_COLUMNS, PAIR_COLUMNS
    ):
        first_merge = F.col(f"total_{pair_col}")
        is_merged = (first_merge > 0) & ((F.col("tick") - first_merge) % 4 == 0)
        newest_bucket = F.when(is_merged, 2 * F.col(newest_col)).otherwise(
            F.col(newest_col)
        )
        estimates[estimate_col] = (
            F.col(f"total_{held_col}") - newest_bucket + F.shiftright(newest_bucket, 1)
        )
    temp_cols = (
        *HELD_COLUMNS,
        *NEWEST_COLUMNS,
        *PAIR_COLUMNS,
        *(f"total_{name}" for name in HELD_COLUMNS + PAIR_COLUMNS),
    )
    return totals.where("tick % 2 = 0").withColumns(estimates).drop(*temp_cols)


def _iter_chunks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= size:
            yield buffer[:size]
            buffer = buffer[size:]
    if buffer:
        yield buffer


def _replay_chunk(
    records: pa.Table,
    by: Sequence[str],
    window_seconds: int,
    resumable: bool,
    schema: pa.Schema,
) -> pa.Table:
    is_group_start = np.zeros(len(records) + 1, bool)
    is_group_start[[0, -1]] = True
    for name in by:
        codes = (
            records[name]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
            .indices
        )
        is_group_start[1:-1] |= np.diff(codes.to_numpy()) != 0
    bounds = np.flatnonzero(is_group_start).tolist()
    group_ranges = list(zip(bounds, bounds[1:]))
    # Only a chunk's first and last groups can extend into another chunk.
    open_ranges = (
        group_ranges if resumable else sorted({group_ranges[0], group_ranges[-1]})
    )

    ticks = records["tick"].to_numpy()
    seconds = records["second"].to_numpy()
    columns = dict(zip(records.column_names, records.columns))
    extra_rows = []
    for i, counter in enumerate(COUNTERS):
        values = records[counter].to_numpy()
        merge_mask, adjustments, boundaries = replay_counter(
            values, seconds, ticks, is_group_start, open_ranges, window_seconds
        )
        columns |= {
            HELD_COLUMNS[i]: values,
            NEWEST_COLUMNS[i]: np.where(merge_mask, 2 * values, values),
        }
        extra_rows += [
            (row, {HELD_COLUMNS[i]: amount, "second": second})
            for row, amount, second in adjustments
        ]
        for (row, _), (steps, buckets) in zip(open_ranges, boundaries):
            boundary = {"counter": i, "steps": steps, "buckets": buckets}
            extra_rows.append((row, {"tick": ticks[row], "border": boundary}))

    columns["border"] = pa.nulls(len(records), schema.field("border").type)
    source_indices, entries = zip(*extra_rows)
    extra_table = pa.Table.from_pylist(list(entries), schema)
    for name in by:
        extra_table = extra_table.set_column(
            schema.get_field_index(name), name, records[name].take(list(source_indices))
        )
    return pa.concat_tables([pa.table(columns, schema), extra_table.cast(schema)])


def _merge_chunk_boundaries(
    batches: Iterable[pa.RecordBatch],
    by: Sequence[str],
    window_seconds: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    rows = (
        batch[i : i + 1].to_pylist()[0] for batch in batches for i in range(len(batch))
    )

    def get_group_and_counter(row: dict) -> tuple[dict, int]:
        return {name: row[name] for name in by}, row["border"]["counter"]

    for (group_key, counter), chunks in groupby(rows, get_group_and_counter):
        buckets, held_col, pair_col = (
            ActiveBuckets(window_seconds),
            HELD_COLUMNS[counter],
            PAIR_COLUMNS[counter],
        )
        for boundary in (chunk["border"] for chunk in chunks):
            entries = []
            for value, second, count, tick in boundary["steps"]:
                first_merge = tick + 2 * buckets.add(value, second, count)
                end = tick + 2 * count
                if first_merge < end:
                    markers = (first_merge - 1, first_merge), (end - 1, -first_merge)
                    entries += [
                        {**group_key, "second": second, "tick": t, pair_col: delta}
                        for t, delta in markers
                    ]
            buckets.extend(boundary["buckets"])
            entries += [
                {**group_key, held_col: amount, "second": second}
                for amount, second in buckets.settle()
            ]
            if entries:
                yield pa.RecordBatch.from_pylist(entries, schema)
        end = {"counter": counter, "steps": [], "buckets": list(buckets)}
        yield pa.RecordBatch.from_pylist([{**group_key, "border": end}], schema)
