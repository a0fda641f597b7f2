"""Exact hashtag deduplication by first occurrence, and vocabulary growth reports.

Tag comparisons are case-sensitive. First occurrences use a grouped minimum, which is partially
aggregated before the shuffle, so very frequent tags do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.times import utc_day, utc_hour
from trendloom.operators.bloom import FILTER_CAPACITY
from trendloom.operators.hashtags import explode_hashtags

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
SKETCH_BITS = 14


def get_first_occurrences(records: DataFrame, *columns: str) -> DataFrame:
    """Return each distinct ``hashtag`` with the ``seq``, ``pos`` and ``columns`` of its first occurrence."""
    first_occurrence = F.min(F.struct("seq", "pos", *columns)).alias("first")
    return (
        explode_hashtags(records)
        .groupBy("hashtag")
        .agg(first_occurrence)
        .select("hashtag", "first.*")
    )


def filter_hashtags(records: DataFrame, allowed_tags: DataFrame) -> DataFrame:
    """Filter each record's ``hashtags`` to the distinct tags in ``allowed_tags`` for its ``seq``.

    Tag order is preserved. Records with no remaining tags are kept with an empty array.
    """
    tags_per_record = allowed_tags.groupBy("seq").agg(
        F.collect_list("hashtag").alias("_kept")
    )
    remaining_tags = F.coalesce(F.array_intersect("hashtags", "_kept"), F.array())
    joined = records.join(tags_per_record, "seq", "left")
    return joined.withColumn("hashtags", remaining_tags).select(*records.columns)


def deduplicate_hashtags(
    records: DataFrame, seen_tags: DataFrame | None = None
) -> DataFrame:
    """Keep each tag only in the first record that contains it, and drop any tag in ``seen_tags``."""
    first_occurrences = (
        explode_hashtags(records).groupBy("hashtag").agg(F.min("seq").alias("seq"))
    )
    if seen_tags is not None:
        first_occurrences = first_occurrences.join(
            seen_tags.select("hashtag").distinct(), "hashtag", "left_anti"
        )
    return filter_hashtags(records, first_occurrences)


def compute_deduplication_loss(
    records: DataFrame, seen_tags: DataFrame | None = None
) -> DataFrame:
    """Count tags and tagged records per day, before and after :func:`deduplicate_hashtags`."""
    original_tag_count = F.zeroifnull(F.array_size(F.array_compact("hashtags")))
    count_before = F.col("own_tags")
    count_after = F.size("hashtags")
    return (
        deduplicate_hashtags(
            records.withColumn("own_tags", original_tag_count), seen_tags
        )
        .groupBy(utc_day("ingest_ts").alias("ingest_day"))
        .agg(
            F.count("*").alias("records"),
            F.count_if(count_before > 0).alias("tagged_before"),
            F.count_if(count_after > 0).alias("tagged_after"),
            F.sum(count_before).alias("tags_before"),
            F.sum(count_after).alias("tags_after"),
        )
    )


def compute_hourly_novelty(
    records: DataFrame, capacity: int = FILTER_CAPACITY
) -> DataFrame:
    """Count tag uses, distinct tags and new tags per hour.

    ``over_capacity`` flags hours where the cumulative vocabulary exceeds one Bloom filter's capacity.
    """
    first_hour = F.min("hour_start").over(Window.partitionBy("hashtag"))
    return (
        explode_hashtags(records)
        .groupBy(utc_hour("ingest_ts").alias("hour_start"), "hashtag")
        .agg(F.count("*").alias("uses"))
        .withColumn("is_new", F.col("hour_start") == first_hour)
        .groupBy("hour_start")
        .agg(
            F.sum("uses").alias("uses"),
            F.count("*").alias("distinct_tags"),
            F.count_if("is_new").alias("new_tags"),
        )
        # In both windows, a partition has at most one row per hour, regardless of input size.
        .withColumn("known_tags", F.sum("new_tags").over(Window.orderBy("hour_start")))
        .withColumn("over_capacity", F.col("known_tags") > capacity)
    )


def estimate_distinct_by_day(records: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct tag counts. Only HyperLogLog sketches are shuffled."""
    cumulative_sketch = F.hll_union_agg("sketch").over(Window.orderBy("ingest_day"))
    return (
        explode_hashtags(records)
        .groupBy(utc_day("ingest_ts").alias("ingest_day"))
        .agg(
            F.count("*").alias("uses"),
            F.hll_sketch_agg("hashtag", SKETCH_BITS).alias("sketch"),
        )
        .select(
            "ingest_day",
            "uses",
            F.hll_sketch_estimate("sketch").alias("day_tags"),
            F.hll_sketch_estimate(cumulative_sketch).alias("tags_so_far"),
        )
    )
