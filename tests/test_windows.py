"""Tests for trailing totals, bucket estimates and window compression."""

import random

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import assert_same_rows, create_df, load, record, collect_rows
from trendloom.operators.buckets import compute_bucket_estimates, replay_chunks
from trendloom.operators.ordering import Ordering
from trendloom.operators.trailing import compress_window
from trendloom.plans import windows
from trendloom.schemas import COUNTERS
from trendloom.session import settings

# Each case lists (counter value, second) records, then the estimate and exact total after the last record.
BUCKET_TEST_CASES = {
    "the newest bucket is halved": ([(5, 0)], 2, 5),
    "unequal neighbours stay apart": ([(3, 0), (7, 1), (4, 2)], 12, 14),
    "equal neighbours merge": ([(5, 0), (5, 1)], 5, 10),
    "a record makes one pass only": ([(4, 0), (2, 1), (2, 2)], 6, 8),
    "the next record merges again": ([(4, 0), (2, 1), (2, 2), (1, 3)], 8, 9),
    "3599 seconds are inside": ([(9, 0), (4, 3599)], 11, 13),
    "3600 seconds are outside": ([(9, 0), (4, 3600)], 2, 4),
    "merged amounts expire early": ([(6, 0), (6, 3000), (1, 3600)], 0, 7),
    "expiry stops a cascade": ([(4, 0), (2, 9), (2, 10), (7, 3600)], 7, 11),
}


def expected_estimates(records, key):
    rows = []
    groups = brute_force.group_rows(
        records, key, lambda row: (brute_force.second_of(row), row["seq"])
    )
    for group in groups.values():
        seconds = [brute_force.second_of(row) for row in group]
        columns = {}
        for counter in COUNTERS:
            values = [row[counter] for row in group]
            columns[f"est_{counter}"] = brute_force.bucket_estimates(values, seconds)
            columns[f"total_{counter}"] = brute_force.trailing_sums(values, seconds)
        for row, *values in zip(group, *columns.values()):
            rows.append(
                {"seq": row["seq"], key: row[key], **dict(zip(columns, values))}
            )
    return rows


def test_bucket_estimates_match_hand_computed_cases(spark):
    events = [
        (name, *event)
        for name, (inputs, _, _) in BUCKET_TEST_CASES.items()
        for event in inputs
    ]
    records = [
        record(n, second=s, channel=name, views=v)
        for n, (name, v, s) in enumerate(events)
    ]
    rows = collect_rows(
        compute_bucket_estimates(create_df(spark, records), ["channel"]).orderBy("seq")
    )
    latest_by_case = {
        row["channel"]: (row["est_views"], row["total_views"]) for row in rows
    }
    assert latest_by_case == {
        name: test_case[1:] for name, test_case in BUCKET_TEST_CASES.items()
    }


def test_channel_estimates_match_sequential_reference(spark, data):
    actual_df = windows.channel_bucket_estimates(spark, data)
    expected = expected_estimates(load(data, "video_records"), "channel")
    assert_same_rows(
        collect_rows(actual_df),
        ({name: row[name] for name in actual_df.columns} for row in expected),
    )


def test_estimate_error_matches_sequential_reference(spark, data):
    estimates = expected_estimates(load(data, "video_records"), "category")
    expected = []
    for category, rows in brute_force.group_rows(
        estimates, "category", lambda row: row["seq"]
    ).items():
        for metric in COUNTERS:
            pairs = [(row[f"total_{metric}"], row[f"est_{metric}"]) for row in rows]
            relative_errors = [
                (total - estimate) / total for total, estimate in pairs if total
            ]
            expected.append(
                {
                    "category": category,
                    "metric": metric,
                    "records": len(rows),
                    "max_shortfall": max(total - estimate for total, estimate in pairs),
                    "mean_share": (
                        sum(relative_errors) / len(relative_errors)
                        if relative_errors
                        else None
                    ),
                }
            )
    assert_same_rows(collect_rows(windows.bucket_estimate_error(spark, data)), expected)


@pytest.mark.parametrize("chunk", [193, 300])
def test_estimates_are_independent_of_chunk_size(spark, chunk):
    """Deep merge cascades and long runs with the same odd part span chunk and Arrow batch boundaries."""
    rng = random.Random(chunk)

    def generate_counter_values():
        while True:
            yield from rng.choice(
                [
                    [3 << power for power in range(45, -1, -1)] + [3],
                    [rng.choice([1, 1, 2, 4]) for _ in range(rng.randrange(400))],
                    [rng.randrange(4) for _ in range(200)],
                    [rng.choice([0, 7])] * rng.randrange(300),
                ]
            )

    records = []
    for channel in ("a", None):
        second = 0
        for _, *values in zip(
            range(3_000),
            generate_counter_values(),
            generate_counter_values(),
            generate_counter_values(),
        ):
            second += rng.choice([0, 0, 1, 20, 150])
            counters = dict(zip(COUNTERS, values))
            records.append(
                record(len(records), second=second, channel=channel, **counters)
            )
    expected = expected_estimates(records, "channel")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        actual_df = compute_bucket_estimates(
            create_df(spark, records), ["channel"], chunk=chunk
        )
        assert_same_rows(collect_rows(actual_df.select(*expected[0])), expected)


def test_merge_cascade_continues_across_chunk_boundary(spark):
    """A run of 256 equal values ends just before a chunk boundary and finishes merging in the next chunk."""
    views = [1 if 42 <= n < 298 else 2 * n + 3 for n in range(700)]
    records = [record(n, second=10 * n, views=value) for n, value in enumerate(views)]
    expected = expected_estimates(records, "channel")
    actual_df = compute_bucket_estimates(
        create_df(spark, records), ["channel"], chunk=300
    )
    assert_same_rows(collect_rows(actual_df.select(*expected[0])), expected)


@pytest.mark.parametrize("chunk", [1, 37, 700, 10_000])
def test_bursts_of_equal_values_within_one_second_match_sequential_reference(
    spark, chunk
):
    rng, records, second = random.Random(chunk), [], 0
    while len(records) < (400 if chunk == 1 else 6_000):
        second += rng.choice([0, 1, 1_000, 1_800])
        counters = {
            "views": rng.choice([3, 6, 3 << 9, 5]),
            "likes": rng.choice([-2, 0]),
            "comments": 1,
        }
        for _ in range(rng.choice([1, 2, 3, 191, 193, 777])):
            records.append(record(len(records), second=second, **counters))
    expected = expected_estimates(records, "channel")
    actual_df = compute_bucket_estimates(
        create_df(spark, records), ["channel"], chunk=chunk
    )
    assert_same_rows(collect_rows(actual_df.select(*expected[0])), expected)


def test_constant_counter_on_hot_key_needs_one_sequential_step_per_second(spark):
    df = spark.range(400_000).selectExpr(
        "id AS seq",
        "id DIV 1000 AS second",
        "id AS views",
        "id DIV 3001 AS likes",
        "1L AS comments",
    )
    ordering = Ordering(df, ["second", "seq"])
    replayed_df = replay_chunks(ordering.deal(df), ordering, 3_600, chunk=50_000)
    steps_by_counter = replayed_df.filter("border IS NOT NULL").groupBy(
        "border.counter"
    )
    assert (
        max(
            count
            for _, count in steps_by_counter.agg(
                F.sum(F.size("border.steps"))
            ).collect()
        )
        < 400 + 1_200
    )


def test_repeated_window_compression_keeps_size_and_error_bounded(spark):
    rng = random.Random(0)
    schema = "key STRING, second BIGINT, views BIGINT, likes BIGINT, comments BIGINT"
    exact, compressed = [], []
    for start in range(0, 3_600, 900):
        new_rows = [
            {
                "key": "k",
                "second": s,
                "views": rng.randrange(999),
                "likes": s % 2,
                "comments": 0,
            }
            for s in range(start, start + 900)
        ]
        exact += new_rows
        compressed = collect_rows(
            compress_window(
                create_df(spark, compressed + new_rows, schema), ["key"], error=0.1
            )
        )
    assert len(compressed) < 300 and max(row["second"] for row in compressed) == 3_599
    for counter in COUNTERS:
        for cutoff in range(0, 3_600, 7):
            total, estimate = (
                sum(row[counter] for row in rows if row["second"] >= cutoff)
                for rows in (exact, compressed)
            )
            assert total <= estimate <= 1.1 * total
