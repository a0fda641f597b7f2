"""Tests for the operators that mitigate data skew by spreading hot keys across tasks."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, record, collect_rows
from trendloom.operators.batching import count_batches
from trendloom.operators.joins import Dimension, salted_join, assign_tiles
from trendloom.operators.ordering import Ordering
from trendloom.operators.pages import with_log_positions
from trendloom.operators.reports import CATEGORY_LOG, HASHTAG_LOG, METRICS_LOG
from trendloom.session import checkpoint, settings
from trendloom.streaming.intake import DeliverySemantics, DeliveryTracker

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where about half the rows share one key, and half of those share one time."""
    rng = random.Random(0)
    rows = [
        {
            "key": rng.choice(
                ["hot"] * 4 + [None, *(f"k{rng.randrange(500)}" for _ in range(3))]
            ),
            "time": rng.choice([50, rng.randrange(100)]),
            "seq": seq,
            "value": rng.choice([None, rng.randrange(-5, 1000)]),
        }
        for seq in rng.sample(range(-(2**61), 2**61), 8_000)
    ]
    return create_df(spark, rows, "key STRING, time BIGINT, seq BIGINT, value BIGINT")


def max_partition_fraction(df, partition_col):
    counts = [row["count"] for row in df.groupBy(partition_col).count().collect()]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_aggregates_match_window_functions(skewed, by):
    value = F.col("value")
    window = Window.partitionBy(*by).orderBy("time", "seq")
    actual_df = Ordering(skewed, ["time", "seq"], by).running(
        skewed, sums={"sum": value}, maxima={"max": value}, previous={"last": value}
    )
    expected_df = skewed.withColumns(
        {
            "sum": F.coalesce(F.sum(value).over(window), F.lit(0)),
            "max": F.max(value).over(window),
            "last": F.lag(value).over(window),
        }
    )
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_hot_key_is_spread_across_range_partitions(skewed):
    partitioned_df = Ordering(skewed, ["time", "seq"], ["key"]).with_range(skewed)
    assert max_partition_fraction(partitioned_df, "_range") < 0.08


def test_query_plan_grows_logarithmically_with_range_count(skewed, monkeypatch, capsys):
    monkeypatch.setattr("trendloom.operators.ordering.TASK_ROWS", 32)
    ordering = Ordering(skewed, ["time", "seq"], ["key"])
    ordering.running(checkpoint(skewed), sums={"number": F.lit(1)}).explain()
    assert len(ordering.cuts) == 999
    assert capsys.readouterr().out.count("CASE WHEN") == 2 * 10


@pytest.mark.parametrize(("count", "full"), [(1, 0), (24, 0), (25, 1), (51, 2)])
def test_only_last_batch_can_be_partial(spark, count, full):
    batched_df = count_batches(
        create_df(spark, (record(n**3) for n in range(count))).select("seq")
    )
    expected = [
        {
            "seq": n**3,
            "batch_id": n // 25,
            "row_no": n % 25 + 1,
            "is_full": n // 25 < full,
        }
        for n in range(count)
    ]
    assert_same_rows(collect_rows(batched_df), expected)


def test_log_positions_match_row_number_with_null_keys_duplicates_and_large_batch(
    spark,
):
    order_cols = ["load_no", "batch_id", "row_no"]
    rng = random.Random(0)
    choices = (
        [None, 0, 1],
        [None, -7, 3, 2**40],
        [None, -(2**31), -1, 0, 1, 1_023, 1_024, 2**31 - 1],
    )
    keys = [tuple(map(rng.choice, choices)) for _ in range(400)] + [
        (1, 3, n) for n in range(5_000)
    ]
    schema = "load_no BIGINT, batch_id BIGINT, row_no INT"
    df = create_df(spark, (dict(zip(order_cols, key)) for key in keys), schema)
    logs = {
        CATEGORY_LOG: df,
        HASHTAG_LOG: df.filter("load_no = 0"),
        METRICS_LOG: df.limit(0),
    }
    pages = {CATEGORY_LOG: df.filter("row_no = 4999").withColumn("line_no", F.lit(1))}

    position_cols = {
        "save_no": F.row_number().over(Window.orderBy(*order_cols)),
        "line_no": F.when(F.col("row_no") == 4_999, 1),
    }
    expected = [
        {**row, "log_name": n}
        for n in logs
        for row in collect_rows(logs[n].withColumns(position_cols))
    ]
    assert_same_rows(
        collect_rows(with_log_positions(logs, pages, order_cols)), expected
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join_and_balances_partitions(spark, skewed, how):
    right_rows = [
        {"key": key, "name": n}
        for n, key in enumerate(["hot", "hot", None, "k1", "unused"])
    ]
    right_df = create_df(spark, right_rows, "key STRING, name INT")
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(skewed, right_df, ["key"], how)
        assert_same_rows(
            collect_rows(joined_df), collect_rows(skewed.join(right_df, "key", how))
        )
        assert (
            max_partition_fraction(
                joined_df.withColumn("task", F.spark_partition_id()), "task"
            )
            < 0.3
        )


@pytest.mark.parametrize(("limit", "is_small"), [(1_000, True), (10, False)])
def test_dimension_is_broadcast_only_below_size_threshold(
    spark, skewed, limit, is_small
):
    lookup_df = create_df(
        spark, [{"key": "hot", "name": "Hot"}], "key STRING, name STRING"
    )
    dimension = Dimension(lookup_df, ["key"], broadcast_bytes=limit)
    assert dimension.is_small is is_small
    assert_same_rows(
        collect_rows(dimension.attach_to(skewed)),
        collect_rows(skewed.join(lookup_df, "key", "left")),
    )


def test_deduplication_uses_map_side_aggregation_in_jvm(spark, output, capsys):
    offsets_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 0, id) AS seq"
    )
    deduplicated_df = DeliveryTracker(
        spark, output, DeliverySemantics(repeats=True)
    ).once(offsets_df)
    seq_counts = Counter(row["seq"] for row in collect_rows(deduplicated_df))
    assert seq_counts == Counter(n for n in range(60_000) if n % 3 or not n)
    deduplicated_df.explain()
    plan = capsys.readouterr().out
    assert "partial_first" in plan and "Arrow" not in plan


def test_ordering_supports_string_and_float_sort_keys(skewed):
    df = skewed.withColumn("share", F.col("value") / 7)
    actual_df = Ordering(df, ["key", "share", "seq"]).running(
        df, sums={"number": F.lit(1)}
    )
    expected_df = df.withColumn(
        "number", F.row_number().over(Window.orderBy("key", "share", "seq"))
    )
    assert collect_rows(actual_df) == collect_rows(expected_df)


def test_every_pair_of_rows_shares_a_tile(spark):
    tile_sets = [
        set(row[0])
        for row in spark.range(60).select(assign_tiles("id", F.lit(5))).collect()
    ]
    assert all(len(tiles) == 5 for tiles in tile_sets)
    assert all(a & b for a, b in combinations(tile_sets, 2))
