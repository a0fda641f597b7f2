"""Select catalog videos for ingestion and measure poll coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.times import parse_instant, utc_hour
from trendloom.operators.ranking import top_k

POLL_SIZE = 150


def get_eligible_videos(
    catalog: DataFrame, kind: str = "video", region: str = "US", language: str = "en"
) -> DataFrame:
    """Return each ``video_id`` in a market with its latest valid publication time as ``published_ts``."""
    in_market = (
        (F.col("kind") == kind)
        & (F.col("region_code") == region)
        & (F.col("lang") == language)
    )
    return (
        catalog.filter(in_market)
        .groupBy("video_id")
        .agg(F.max(parse_instant(F.col("published_at"))).alias("published_ts"))
        .filter(F.col("published_ts").isNotNull())
    )


def newest_candidates(eligible_videos: DataFrame, k: int = POLL_SIZE) -> DataFrame:
    """Return the ``k`` latest eligible videos that a poll would request, with their rank as ``place``."""
    latest_videos = top_k(eligible_videos, [F.desc("published_ts"), "video_id"], k)
    return latest_videos.select("place", "video_id", "published_ts")


def compute_poll_coverage(eligible_videos: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the eligible videos found by any poll and those missed, per publication hour."""
    found_videos = hits.select("video_id", F.lit(True).alias("is_found")).distinct()
    return (
        eligible_videos.join(found_videos, "video_id", "left")
        .groupBy(utc_hour("published_ts").alias("hour_start"))
        .agg(F.count("*").alias("eligible"), F.count("is_found").alias("found"))
        .withColumn("missed", F.col("eligible") - F.col("found"))
    )
