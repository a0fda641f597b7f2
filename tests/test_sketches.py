"""Tests that Bloom filters, sketches and Laplace noise stay within their error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    data_dir,
    create_df,
    load,
    record,
    collect_rows,
)
from trendloom.operators import noise as noise_operators
from trendloom.operators.bloom import BloomFilters, select_filter_state, select_new_tags
from trendloom.operators.novelty import get_first_occurrences, deduplicate_hashtags
from trendloom.plans import hashtags, noise
from trendloom.schemas import COUNTERS
from trendloom.sources.inputs import read_table


def test_deduplicate_hashtags_preserves_order_and_case(spark):
    tag_lists = [["b", "a", None, "b"], ["b", "old", "A"], ["a"], None]
    records_df = create_df(spark, (record(n, tags) for n, tags in enumerate(tag_lists)))
    seen_df = create_df(spark, [{"hashtag": "old"}] * 2, "hashtag STRING")
    actual = collect_rows(deduplicate_hashtags(records_df, seen_df).orderBy("seq"))
    assert [row["hashtags"] for row in actual] == [["b", "a"], ["A"], [], []]


def test_bloom_filter_size_matches_standard_formula():
    bloom = BloomFilters.sized_for(17_000)
    assert (bloom.shards, bloom.bits, bloom.probes) == (3, 143_776, 10)


def test_bloom_filter_emits_only_first_occurrences_within_error_bound(spark, awkward):
    for input_dir in (awkward, data_dir("sf0.1")):
        first_by_tag = brute_force.first_occurrences(load(input_dir, "video_records"))
        actual = collect_rows(hashtags.bloom_first_seen_hashtags(spark, input_dir))
        assert_same_rows(
            actual, (first_by_tag[tag] for tag in {row["hashtag"] for row in actual})
        )
        assert len(first_by_tag) - len(actual) <= 3 + 0.001 * len(first_by_tag)


def test_saturated_bloom_filter_is_independent_of_partitioning_and_batching(spark):
    bloom = BloomFilters(shards=2, capacity=40, false_positive_rate=0.05)
    tags_df = get_first_occurrences(
        create_df(spark, (record(n, [f"t{n}", f"u{n}"]) for n in range(150)))
    )
    single_pass_df = bloom.admit(tags_df.repartition(5))
    first_df = bloom.admit(tags_df.filter("seq < 70"))
    second_df = bloom.admit(tags_df, select_filter_state(first_df))
    new_tags = collect_rows(select_new_tags(single_pass_df))
    assert 80 < len(new_tags) < 300
    assert_same_rows(
        new_tags,
        collect_rows(select_new_tags(first_df))
        + collect_rows(select_new_tags(second_df)),
    )
    assert_same_rows(
        collect_rows(select_filter_state(single_pass_df)),
        collect_rows(select_filter_state(second_df)),
    )


def test_distinct_tags_are_estimated_within_five_percent(spark, awkward):
    for input_dir in (awkward, data_dir("sf0.1")):
        counts_by_day = defaultdict(Counter)
        for row in load(input_dir, "video_records"):
            for _, tag in brute_force.get_indexed_tags(row):
                counts_by_day[row["ingest_ts"].date()][tag] += 1
        actual = collect_rows(
            hashtags.approx_distinct_hashtags(spark, input_dir).orderBy("ingest_day")
        )
        assert [row["ingest_day"] for row in actual] == sorted(counts_by_day)
        cumulative_tags = set()
        for row in actual:
            tag_counts = counts_by_day[row["ingest_day"]]
            cumulative_tags.update(tag_counts)
            assert row["uses"] == tag_counts.total()
            assert row["day_tags"] == pytest.approx(len(tag_counts), rel=0.05, abs=2)
            assert row["tags_so_far"] == pytest.approx(
                len(cumulative_tags), rel=0.05, abs=2
            )


def assert_laplace(samples):
    assert abs(np.mean(samples)) < 7 / math.sqrt(len(samples))
    assert abs(np.mean(np.abs(samples)) - 1) < 5 / math.sqrt(len(samples))


def test_batch_noise_uses_one_sample_per_batch_and_counter(spark, given):
    batch_noise = defaultdict(list)
    for row in collect_rows(noise.batch_laplace_noise(spark, given)):
        for counter in COUNTERS:
            batch_noise[row["batch_id"], counter].append(
                row[f"noisy_{counter}"] - row[counter]
            )
    assert len(batch_noise) == 3 * (len(load(given, "video_records")) // 25)
    assert all(
        len(deltas) == 25 and np.ptp(deltas) < 1e-5 for deltas in batch_noise.values()
    )
    assert len({deltas[0] for deltas in batch_noise.values()}) == len(batch_noise)
    assert_laplace([deltas[0] for deltas in batch_noise.values()])


def test_row_noise_is_laplace_and_clamped_at_zero(spark, given):
    rows = collect_rows(noise.row_laplace_noise(spark, given))
    raw, noisy = np.array(
        [(row[c], row[f"noisy_{c}"]) for row in rows for c in COUNTERS]
    ).T
    assert noisy.min() == 0
    assert_laplace((noisy - raw)[raw >= 20])
    assert abs(np.mean(noisy[raw == 0] == 0) - 0.5) < 2.5 / math.sqrt(np.sum(raw == 0))


def test_noise_depends_on_seed_but_not_partitioning(spark, awkward):
    def collect_noisy_likes(df, seed):
        return dict(
            noise_operators.add_row_noise(df, seed=seed)
            .select("seq", "noisy_likes")
            .collect()
        )

    df = read_table(spark, awkward, "video_records")
    assert (
        collect_noisy_likes(df, 1)
        == collect_noisy_likes(df.repartition(7), 1)
        != collect_noisy_likes(df, 2)
    )


def test_noisy_totals_have_expected_variance(spark, given):
    views_by_group = defaultdict(list)
    for row in load(given, "video_records"):
        views_by_group[row["ingest_ts"].date(), row["category"]].append(row["views"])
    scaled_squared_errors = []
    for row in collect_rows(noise.noisy_category_totals(spark, given)):
        raw = views_by_group.pop((row["ingest_day"], row["category"]))
        assert (row["records"], row["total_views"]) == (len(raw), sum(raw))
        deviation = (
            row["noisy_views"] - sum(raw) - sum(math.exp(-value) / 2 for value in raw)
        )
        assert abs(deviation) <= 15 + 9 * math.sqrt(len(raw))
        scaled_squared_errors.append(deviation**2 / len(raw))
    assert not views_by_group and 1 < np.mean(scaled_squared_errors) < 3
