"""Rankings of records, videos and categories.

Raw totals sum over all records, so a video's cumulative counter is added each time it is polled.
:func:`compute_view_gains` and :func:`get_top_distinct_videos` avoid this double counting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.times import HOUR_SECONDS, utc_day
from trendloom.operators.ordering import Ordering
from trendloom.operators.ranking import LEADERBOARD_SIZE, top_k, with_row_number
from trendloom.schemas import COUNTERS


def get_top_records(
    records: DataFrame, metric: str, k: int = LEADERBOARD_SIZE, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` records per group by ``metric``, breaking ties by earliest arrival."""
    return top_k(records, [F.desc(metric), "seq"], k, by)


def compute_category_ranking(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Rank all categories per group, returning their ``place``, ``total_views`` and ``records``."""
    totals = records.groupBy(*by, "category").agg(
        F.sum("views").alias("total_views"), F.count("*").alias("records")
    )
    return rank_categories(totals, by).select(
        *by, "category", "place", "total_views", "records"
    )


def rank_categories(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``place`` to per-category totals, ordered by descending ``total_views`` and then by name."""
    return with_row_number(
        totals, [F.desc("total_views"), F.asc_nulls_last("category")], by
    )


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each video's latest record, determined by ``ingest_ts`` then ``seq``."""
    latest = F.max_by(F.struct(*columns), F.struct("ingest_ts", "seq")).alias("latest")
    return records.groupBy("video_id").agg(latest).select("video_id", "latest.*")


def get_top_distinct_videos(
    records: DataFrame,
    metrics: Sequence[str] = ("views", "likes"),
    k: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return the top ``k`` videos per category and metric, using only each video's latest record."""
    scores = F.create_map(
        *(expr for metric in metrics for expr in (F.lit(metric), F.col(metric)))
    )
    video_scores = get_latest_records(records, "category", "title", *COUNTERS).select(
        "*", F.explode(scores).alias("metric", "score")
    )
    ranked = top_k(
        video_scores, [F.desc("score"), "video_id"], k, ["category", "metric"]
    )
    return ranked.select("category", "metric", "place", "video_id", "title", *COUNTERS)


def compute_view_gains(records: DataFrame) -> DataFrame:
    """Sum raw views and views gained since each video's previous record, per day and category."""
    snapshots = records.select(
        "video_id",
        "seq",
        "ingest_ts",
        "category",
        "views",
        F.unix_micros("ingest_ts").alias("at"),
    )
    ordering = Ordering(snapshots, ["at", "seq"], ["video_id"])
    return (
        ordering.running(snapshots, previous={"views_before": F.col("views")})
        .groupBy(utc_day("ingest_ts").alias("ingest_day"), "category")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.sum("views").alias("summed_views"),
            F.sum(F.col("views") - F.coalesce("views_before", F.lit(0))).alias(
                "gained_views"
            ),
        )
    )


def get_fastest_growing_videos(
    records: DataFrame, k: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the top ``k`` videos per category by hourly view growth from first to last record."""
    first, last = F.col("first"), F.col("last")
    gained_views = F.col("gained_views")
    span_seconds = F.col("span_seconds")
    growth = (
        records.groupBy("video_id")
        .agg(
            F.min(F.struct("ingest_ts", "seq", "views")).alias("first"),
            F.max(F.struct("ingest_ts", "seq", "views", "category")).alias("last"),
        )
        .withColumns(
            {
                "category": last["category"],
                "gained_views": last["views"] - first["views"],
                "span_seconds": F.unix_seconds(last["ingest_ts"])
                - F.unix_seconds(first["ingest_ts"]),
            }
        )
        .filter((gained_views > 0) & (span_seconds > 0))
        .withColumn("views_per_hour", float(HOUR_SECONDS) * gained_views / span_seconds)
    )
    ranked = top_k(growth, [F.desc("views_per_hour"), "video_id"], k, ["category"])
    return ranked.select(
        "category", "place", "video_id", gained_views, span_seconds, "views_per_hour"
    )
