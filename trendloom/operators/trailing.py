"""Trailing-window totals as of each record.

A sliding window frame would recompute the full sum for every row, in one task per key. Instead,
each value is added on arrival and subtracted on expiry, reducing the total to a running sum. This
is linear in the row count and is distributed across all tasks regardless of key skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.times import HOUR_SECONDS
from trendloom.operators.ordering import Ordering
from trendloom.schemas import COUNTERS

TOTAL_COLUMNS = tuple(f"total_{counter}" for counter in COUNTERS)


def sum_counters() -> list[Column]:
    """Return aggregate expressions for ``total_views``, ``total_likes`` and ``total_comments``."""
    return [
        F.sum(counter).alias(total) for counter, total in zip(COUNTERS, TOTAL_COLUMNS)
    ]


def with_second(records: DataFrame) -> DataFrame:
    """Add ``second``, which is ``ingest_ts`` in whole epoch seconds."""
    return records.withColumn("second", F.unix_seconds("ingest_ts"))


def sum_per_second(
    df: DataFrame, value_columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Sum ``value_columns`` per group and ``second``."""
    return df.groupBy(*by, "second").agg(
        *(F.sum(name).alias(name) for name in value_columns)
    )


def with_window_sums(
    arrivals: DataFrame,
    value_columns: Sequence[str],
    order_column: str,
    by: Sequence[str] = (),
    window_seconds: int = HOUR_SECONDS,
    expiring: DataFrame | None = None,
    estimated_rows: int | None = None,
) -> DataFrame:
    """Add ``total_<column>``: the sum over rows so far that are less than ``window_seconds`` old.

    Rows are ordered by ``second``, then ``order_column``. Rows with a null ``order_column`` are
    carried over from earlier input: they contribute to the totals but are not returned. Values
    expire based on their arrival second, unless ``expiring`` assigns them to other seconds. Pass
    ``estimated_rows`` if the approximate row count is known.
    """
    expiries = sum_per_second(
        arrivals if expiring is None else expiring, value_columns, by
    ).withColumns(
        {
            "second": F.col("second") + window_seconds,
            **{name: -F.col(name) for name in value_columns},
        }
    )
    deltas = arrivals.unionByName(expiries, allowMissingColumns=True)
    totals = Ordering(arrivals, ["second", order_column], by, estimated_rows).running(
        deltas, sums={f"total_{name}": F.col(name) for name in value_columns}
    )
    return totals.filter(F.col(order_column).isNotNull())


def compute_trailing_totals(
    records: DataFrame, by: Sequence[str] = (), window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Compute the exact record count and counter sums over each record's trailing window."""
    arrivals = with_second(records).select(
        "seq", *by, "second", F.lit(1).alias("records"), *COUNTERS
    )
    totals = with_window_sums(
        arrivals, ["records", *COUNTERS], "seq", by, window_seconds
    )
    return totals.select(
        "seq", *by, F.col("total_records").alias("records"), *TOTAL_COLUMNS
    )


def compute_batch_totals(
    batches: DataFrame, by: Sequence[str], window_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Compute exact totals at the end of each batch. ``second`` must be non-decreasing in ``batch_id``."""
    second_sums = sum_per_second(batches, COUNTERS, by)
    is_last = F.col("second") == F.max("second").over(Window.partitionBy(*by))
    totals = with_window_sums(
        second_sums.withColumn("is_last", is_last),
        COUNTERS,
        "batch_id",
        (),
        window_seconds,
    )
    return totals.filter("is_last").select(*by, *TOTAL_COLUMNS)


def get_unexpired_sums(
    df: DataFrame,
    value_columns: Sequence[str],
    by: Sequence[str],
    window_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Return :func:`sum_per_second` for each group's latest window (at most ``window_seconds`` rows each)."""
    age = F.max("second").over(Window.partitionBy(*by)) - F.col("second")
    sums_with_age = sum_per_second(df, value_columns, by).withColumn("_age", age)
    return sums_with_age.filter(F.col("_age") < window_seconds).drop("_age")


def compress_window(
    second_sums: DataFrame, by: Sequence[str], error: float
) -> DataFrame:
    """Compress per-second sums of non-negative counters to O(log(total) / error) rows per group.

    This is an exponential histogram (Datar, Gionis, Indyk and Motwani, 2002). The cumulative sum,
    taken from newest to oldest, is divided into levels a factor of ``1 + error`` apart. Values
    within one level are merged into a bucket at their latest second, so late expiry overcounts by
    less than ``error`` times the sum of newer values. That sum only grows, so the bound holds after
    any number of compressions. Each group's latest second is always retained.
    """
    newest_first = Window.partitionBy(*by, "counter").orderBy(F.desc("second"))
    cumulative_sum = F.sum("amount").over(newest_first)
    # Make levels slightly narrower than the bound allows, to leave room for floating-point error.
    level_width = math.log1p(0.99 * error)
    buckets = (
        second_sums.unpivot([*by, "second"], list(COUNTERS), "counter", "amount")
        .withColumn("upper", F.floor(F.log(cumulative_sum) / level_width))
        .withColumn(
            "lower", F.floor(F.log(cumulative_sum - F.col("amount")) / level_width)
        )
        .filter((F.col("amount") > 0) | F.col("upper").isNull())
        .groupBy(*by, "counter", "lower", "upper")
        .agg(F.max("second").alias("second"), F.sum("amount").alias("amount"))
    )
    counter_columns = {
        c: F.when(F.col("counter") == c, F.col("amount")).otherwise(0) for c in COUNTERS
    }
    return sum_per_second(buckets.withColumns(counter_columns), COUNTERS, by)
