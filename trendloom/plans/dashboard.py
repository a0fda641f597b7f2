"""Queries that supply data to the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs.dashboard import Dashboard
from trendloom.jobs.reporting import ARCHIVE_LOAD, import_archive
from trendloom.operators import pages
from trendloom.operators.hashtags import cloud_weights
from trendloom.operators.reports import CATEGORY_LOG, HASHTAG_LOG, split_logs
from trendloom.schemas import REPORT_FIELDS
from trendloom.session import checkpoint, make_temp_path
from trendloom.sources.inputs import read_table, stream_table
from trendloom.sources.result_logs import WRITE_ORDER_FIELDS, ResultLogs
from trendloom.streaming.consumer import RecordConsumer
from trendloom.streaming.dashboard import RecentResults
from trendloom.streaming.stages import run_stages


def dashboard_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest archive rows into typed logs, write their pages, and return the displayed rows."""
    recent = checkpoint(
        pages.recent_rows(read_table(spark, data_dir, "report_archive"))
    )
    output_dir = make_temp_path(spark, "dashboard")
    logs = ResultLogs(spark, f"{output_dir}/logs")
    logs.append(split_logs(recent), ARCHIVE_LOAD)
    return pages.to_archive_format(
        Dashboard(spark, f"{output_dir}/pages").refresh(logs), recent
    )


def dashboard_latest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows of each log's latest batch, flagged as stale if another log has a newer batch."""
    return pages.get_latest_batches(read_table(spark, data_dir, "report_archive"))


def dashboard_word_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word cloud weights for the ten most recently saved hashtags."""
    hashtag_log = split_logs(read_table(spark, data_dir, "report_archive"))[
        HASHTAG_LOG
    ].distinct()
    return cloud_weights(checkpoint(pages.build_page(HASHTAG_LOG, hashtag_log)))


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rows of each log, updated incrementally as results arrive."""
    job = RecentResults(spark, make_temp_path(spark, "recent"))
    return job.catch_up(stream_table(spark, data_dir, "report_archive")).result()


def stream_store_and_show_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the archived logs as ORC, append the record consumer's reports, and return all rows.

    Each row includes its position in its log's write order and, if displayed, its page line number.
    """
    output_dir = make_temp_path(spark, "store")
    logs = ResultLogs(spark, f"{output_dir}/logs", "orc")
    dashboard = Dashboard(spark, f"{output_dir}/pages")
    import_archive(read_table(spark, data_dir, "report_archive"), logs)
    consumer = RecordConsumer(
        spark, f"{output_dir}/consumer", logs=logs, followers=[dashboard.refresh]
    )
    consumer.catch_up(stream_table(spark, data_dir, "video_records"))

    is_new = (F.col("load_no") > logs.loads().index(ARCHIVE_LOAD)).alias("is_new")
    log_rows = pages.with_log_positions(
        logs.read(), dashboard.read(), list(WRITE_ORDER_FIELDS)
    )
    return log_rows.select("log_name", "save_no", is_new, "line_no", *REPORT_FIELDS)


def responses_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer, consumer and dashboard over the responses and return the category page."""
    pages_by_log = run_stages(
        read_table(spark, data_dir, "category_responses"),
        stream_table(spark, data_dir, "detail_responses"),
        make_temp_path(spark, "stages"),
    )
    return pages_by_log[CATEGORY_LOG].select(
        "line_no", "batch_id", "category", "total_views"
    )
