"""The five per-batch reports and the combined archive that stores their history."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.operators.hashtags import get_first_hashtags
from trendloom.operators.leaderboards import compute_category_ranking, get_top_records
from trendloom.operators.ranking import LEADERBOARD_SIZE

# Storage names of the five logs.
METRICS_LOG = "sliding_window_metrics"
LIKES_LOG = "top_videos_by_likes"
VIEWS_LOG = "top_videos_by_views"
CATEGORY_LOG = "top_categories"
HASHTAG_LOG = "top_hashtags"

_VIDEO_COLUMNS = {
    name: name for name in ("title", "category", "likes", "views", "comments")
}

# Maps each log's value columns to their names in the combined archive.
LOG_COLUMNS = {
    METRICS_LOG: {
        "total_views": "views",
        "total_likes": "likes",
        "total_comments": "comments",
    },
    LIKES_LOG: _VIDEO_COLUMNS,
    VIEWS_LOG: _VIDEO_COLUMNS,
    CATEGORY_LOG: {"category": "category", "total_views": "views"},
    HASHTAG_LOG: {"hashtag": "hashtag"},
}

ARCHIVE_KEY = ("log_name", "batch_id", "row_no")

Reports = Mapping[str, DataFrame]


def build_batch_reports(
    batches: DataFrame, totals: DataFrame, by: Sequence[str]
) -> Reports:
    """Build each log's rows for the batches, numbered by ``row_no``. ``totals`` has one row per batch."""
    tags = get_first_hashtags(batches, by).select(
        *by, F.posexplode("hashtags").alias("pos", "hashtag")
    )
    rankings = {
        METRICS_LOG: totals.withColumn("place", F.lit(1)),
        LIKES_LOG: get_top_records(batches, "likes", by=by),
        VIEWS_LOG: get_top_records(batches, "views", by=by),
        CATEGORY_LOG: compute_category_ranking(batches, by),
        HASHTAG_LOG: tags.withColumn("place", F.col("pos") + 1),
    }
    return {
        log_name: to_log_rows(log_name, df, by) for log_name, df in rankings.items()
    }


def to_log_rows(log_name: str, ranking: DataFrame, by: Sequence[str]) -> DataFrame:
    """Project a ranking onto the given log's schema."""
    return ranking.select(*by, F.col("place").alias("row_no"), *LOG_COLUMNS[log_name])


def filter_known_logs(archive: DataFrame) -> DataFrame:
    """Return the archive rows that belong to one of the five logs."""
    return archive.filter(F.col("log_name").isin(*LOG_COLUMNS))


def split_logs(archive: DataFrame) -> Reports:
    """Split the archive into five logs, each with ``batch_id``, ``row_no`` and its own columns."""
    return {
        log_name: archive.filter(F.col("log_name") == log_name).select(
            "batch_id",
            "row_no",
            *(
                F.col(archive_col).alias(log_col)
                for log_col, archive_col in columns.items()
            ),
        )
        for log_name, columns in LOG_COLUMNS.items()
    }


def union_logs(logs: Reports) -> DataFrame:
    """Union the logs by column name, adding ``log_name`` and filling missing columns with null."""
    labelled_logs = (
        df.withColumn("log_name", F.lit(log_name)) for log_name, df in logs.items()
    )
    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_logs
    )


def combine_logs(logs: Reports) -> DataFrame:
    """Apply :func:`union_logs` using the archive's column names. The inverse of :func:`split_logs`."""
    return union_logs(
        {
            log_name: logs[log_name].withColumnsRenamed(LOG_COLUMNS[log_name])
            for log_name in logs
        }
    )


def audit_batches(archive: DataFrame) -> DataFrame:
    """Count the rows each batch wrote to each log, to detect silent failures and duplicate writes."""
    count_columns = {
        "metric_rows": METRICS_LOG,
        "likes_rows": LIKES_LOG,
        "views_rows": VIEWS_LOG,
        "category_rows": CATEGORY_LOG,
        "hashtag_rows": HASHTAG_LOG,
    }
    is_complete = (
        (F.col("metric_rows") == 1)
        & (F.col("likes_rows") == LEADERBOARD_SIZE)
        & (F.col("views_rows") == LEADERBOARD_SIZE)
        & (F.col("category_rows") >= 1)
    )
    return (
        archive.groupBy(*ARCHIVE_KEY)
        .agg(F.count("*").alias("copies"))
        .groupBy("batch_id")
        .agg(
            *(
                F.count_if(F.col("log_name") == log_name).alias(name)
                for name, log_name in count_columns.items()
            ),
            F.sum(F.col("copies") - 1).alias("repeated_rows"),
        )
        .withColumn("is_complete", is_complete)
    )
