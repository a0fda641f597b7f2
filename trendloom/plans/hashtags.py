"""Queries for first-seen, frequent and rising hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.tags import is_ascii_tag
from trendloom.jobs import stores
from trendloom.operators import hashtags, novelty
from trendloom.operators.batching import TASK_BATCH_KEYS, full_batches
from trendloom.operators.bloom import BloomFilters, select_new_tags
from trendloom.session import checkpoint, make_temp_path
from trendloom.sources.inputs import read_table, stream_table
from trendloom.streaming.hashtags import (
    BloomFirstSeen,
    ExpiringSeenHashtags,
    FirstSeenHashtags,
    FrequentHashtags,
)


def hashtag_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per tag (or placeholder) of each record, with its token and an ASCII flag."""
    tags = hashtags.occurrences(read_table(spark, data_dir, "video_records"))
    is_ascii = is_ascii_tag(F.col("hashtag")).alias("is_ascii")
    return tags.select(
        "seq", "pos", "video_id", "hashtag", "token", "is_default", is_ascii
    )


def first_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record with only the tags not seen in an earlier record or run."""
    records = read_table(spark, data_dir, "video_records").select(
        "seq", "video_id", "hashtags"
    )
    return novelty.deduplicate_hashtags(
        records, read_table(spark, data_dir, "seen_hashtags")
    )


def first_seen_tag_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's tags and tagged records before and after hashtag deduplication."""
    records = read_table(spark, data_dir, "video_records")
    return novelty.compute_deduplication_loss(
        records, read_table(spark, data_dir, "seen_hashtags")
    )


def merge_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge this run's tags into the stored set of seen tags and return the result."""
    return stores.merge_seen_hashtags(
        read_table(spark, data_dir, "video_records"),
        read_table(spark, data_dir, "seen_hashtags"),
        make_temp_path(spark, "seen"),
    )


def bloom_first_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tags with fixed-size Bloom filters. False positives may drop a few new tags."""
    records = read_table(spark, data_dir, "video_records")
    first_occurrences = checkpoint(novelty.get_first_occurrences(records, "video_id"))
    return select_new_tags(
        BloomFilters.sized_for(first_occurrences.count()).admit(first_occurrences)
    )


def hashtag_novelty_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new tags per hour and flag the hours when a single Bloom filter would be over capacity."""
    return novelty.compute_hourly_novelty(read_table(spark, data_dir, "video_records"))


def approx_distinct_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct tag counts, for sizing the Bloom filters."""
    return novelty.estimate_distinct_by_day(
        read_table(spark, data_dir, "video_records")
    )


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used ASCII tags per day."""
    return hashtags.get_trending_hashtags(read_table(spark, data_dir, "video_records"))


def rising_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top ten ASCII tags by day-over-day increase in video count."""
    return hashtags.get_rising_hashtags(read_table(spark, data_dir, "video_records"))


def category_cloud_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for all tags within each category."""
    tags = hashtags.explode_hashtags(read_table(spark, data_dir, "video_records"))
    return hashtags.cloud_weights(tags, ["category"])


def batch_hashtag_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each batch's first ten ASCII tags into the input text for a word cloud."""
    batches = full_batches(read_table(spark, data_dir, "video_records"))
    return hashtags.get_first_hashtags(batches, TASK_BATCH_KEYS).select(
        "batch_id",
        F.size("hashtags").alias("tag_count"),
        F.array_join("hashtags", " ").alias("cloud_text"),
    )


def stream_first_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first occurrence of each tag in the stream."""
    job = FirstSeenHashtags(spark, make_temp_path(spark, "first-seen"))
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()


def stream_expiring_seen_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed tags, expiring each tag's state one day after it is emitted."""
    job = ExpiringSeenHashtags(spark, make_temp_path(spark, "expiring"))
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()


def stream_bloom_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove already seen tags from streamed records, using Bloom filters seeded from earlier runs."""
    seen_hashtags = read_table(spark, data_dir, "seen_hashtags")
    job = BloomFirstSeen(spark, make_temp_path(spark, "bloom"), seen_hashtags)
    filtered = job.catch_up(stream_table(spark, data_dir, "video_records")).result()
    return filtered.select("seq", "video_id", "hashtags")


def stream_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy hitters (tags with over 0.1% of all uses), tracked with 1,000 counters."""
    job = FrequentHashtags(spark, make_temp_path(spark, "frequent"))
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()
