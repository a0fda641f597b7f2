"""Hashtag occurrences, and the lists, rankings and word cloud weights derived from them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.tags import (
    is_ascii_tag,
    is_untagged,
    lower_case,
    or_placeholder,
)
from trendloom.functions.times import utc_day
from trendloom.operators.joins import salted_join
from trendloom.operators.ranking import LEADERBOARD_SIZE, top_k
from trendloom.session import checkpoint


def explode_hashtags(records: DataFrame) -> DataFrame:
    """Explode ``hashtags`` into one row per non-null ``hashtag``, with its index as ``pos``."""
    # With a non-outer explode, Catalyst adds filters that evaluate a derived array two more times.
    exploded = records.select(
        "*", F.posexplode_outer("hashtags").alias("pos", "hashtag")
    )
    return exploded.drop("hashtags").filter(F.col("hashtag").isNotNull())


def occurrences(records: DataFrame) -> DataFrame:
    """Apply :func:`explode_hashtags` and add a lowercase ``token`` for feature extraction.

    Each untagged record produces one row with the placeholder tag, flagged as ``is_default``.
    """
    tags = F.col("hashtags")
    filled = records.withColumns(
        {"is_default": is_untagged(tags), "hashtags": or_placeholder(tags)}
    )
    return explode_hashtags(filled).withColumn("token", lower_case(F.col("hashtag")))


def explode_ascii_hashtags(records: DataFrame) -> DataFrame:
    """Apply :func:`explode_hashtags`, keeping only ASCII tags and lowercasing them for rankings."""
    tags = explode_hashtags(records).filter(is_ascii_tag(F.col("hashtag")))
    return tags.withColumn("hashtag", lower_case(F.col("hashtag")))


def get_first_hashtags(
    batches: DataFrame, by: Sequence[str], k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return each batch's first ``k`` ASCII ``hashtags`` in arrival order, including duplicates."""
    record_tags = F.slice(
        F.filter(F.coalesce("hashtags", F.array()), is_ascii_tag), 1, k
    )
    sorted_records = F.sort_array(
        F.collect_list(F.struct("seq", record_tags.alias("tags")))
    )
    return batches.groupBy(*by).agg(
        F.slice(F.flatten(sorted_records["tags"]), 1, k).alias("hashtags")
    )


def cloud_text(order_by: Column | str) -> Column:
    """Aggregate a small group's ``hashtag`` values into a space-separated string in the given order."""
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order_by, "hashtag")))["hashtag"], " "
    )


def count_hashtag_uses(tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``uses`` of each non-null ``hashtag`` per group, ignoring case."""
    normalized_tags = tags.filter(F.col("hashtag").isNotNull()).withColumn(
        "hashtag", lower_case(F.col("hashtag"))
    )
    return normalized_tags.groupBy(*by, "hashtag").agg(F.count("*").alias("uses"))


def cloud_weights(tags: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``weight`` to :func:`count_hashtag_uses`: ``uses`` divided by the group's maximum."""
    tag_counts = count_hashtag_uses(tags, by)
    if not by:
        return tag_counts.withColumn(
            "weight", F.col("uses") / tag_counts.agg(F.max("uses")).scalar()
        )
    tag_counts = checkpoint(tag_counts)
    max_counts = tag_counts.groupBy(*by).agg(F.max("uses").alias("peak"))
    weight = (F.col("uses") / F.col("peak")).alias("weight")
    return salted_join(tag_counts, max_counts, by).select(*tag_counts.columns, weight)


def compute_daily_hashtag_usage(records: DataFrame) -> DataFrame:
    """Count ``uses`` and distinct ``videos`` per ASCII tag and ``ingest_day``."""
    return (
        explode_ascii_hashtags(records)
        .groupBy(utc_day("ingest_ts").alias("ingest_day"), "hashtag")
        .agg(F.count("*").alias("uses"), F.count_distinct("video_id").alias("videos"))
    )


def get_trending_hashtags(records: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the ``k`` most used ASCII tags per day."""
    ranked = top_k(
        compute_daily_hashtag_usage(records),
        [F.desc("uses"), "hashtag"],
        k,
        ["ingest_day"],
    )
    return ranked.select("ingest_day", "place", "hashtag", "uses", "videos")


def get_rising_hashtags(records: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return the ``k`` ASCII tags per day with the largest day-over-day increase in video count.

    The table's first day is excluded because it has no previous day to compare with.
    """
    tag_window = Window.partitionBy("hashtag").orderBy("ingest_day")
    is_consecutive_day = F.lag("ingest_day").over(tag_window) == F.date_sub(
        "ingest_day", 1
    )
    first_day = records.agg(utc_day(F.min("ingest_ts"))).scalar()
    gains = (
        compute_daily_hashtag_usage(records)
        .withColumn(
            "previous_videos",
            F.when(is_consecutive_day, F.lag("videos").over(tag_window)).otherwise(0),
        )
        .withColumn("gain", F.col("videos") - F.col("previous_videos"))
        .filter((F.col("gain") > 0) & (F.col("ingest_day") > first_day))
    )
    ranked = top_k(gains, [F.desc("gain"), "hashtag"], k, ["ingest_day"])
    return ranked.select(
        "ingest_day", "place", "hashtag", "videos", "previous_videos", "gain"
    )
