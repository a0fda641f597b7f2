"""Queries that rank videos and categories, or maintain the latest state of each video."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.functions.times import utc_hour
from trendloom.jobs import stores
from trendloom.operators import leaderboards
from trendloom.session import make_temp_path
from trendloom.sources.inputs import read_table

SIGHTING = (
    "place",
    "seq",
    "video_id",
    "title",
    "category",
    "likes",
    "views",
    "comments",
)


def top_videos_by_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall top ten video records by likes."""
    records = read_table(spark, data_dir, "video_records")
    return leaderboards.get_top_records(records, "likes").select(*SIGHTING)


def hourly_top_videos_by_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten video records by views for each hour."""
    records = read_table(spark, data_dir, "video_records")
    hourly = records.withColumn("hour_start", utc_hour("ingest_ts"))
    ranked = leaderboards.get_top_records(hourly, "views", by=["hour_start"])
    return ranked.select("hour_start", *SIGHTING)


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories by total views."""
    return leaderboards.compute_category_ranking(
        read_table(spark, data_dir, "video_records")
    )


def top_distinct_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten videos by current views and by current likes."""
    return leaderboards.get_top_distinct_videos(
        read_table(spark, data_dir, "video_records")
    )


def category_view_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's actual daily view gain alongside the raw sum of views over its records."""
    return leaderboards.compute_view_gains(read_table(spark, data_dir, "video_records"))


def fastest_growing_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top ten videos by views gained per hour."""
    return leaderboards.get_fastest_growing_videos(
        read_table(spark, data_dir, "video_records")
    )


def upsert_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the records in daily loads and return the stored table with the latest row per video."""
    records = read_table(spark, data_dir, "video_records")
    return stores.upsert_daily_loads(records, make_temp_path(spark, "latest"))
