"""Queries that populate or audit the result logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.jobs import reporting
from trendloom.operators import reports
from trendloom.schemas import REPORT_FIELDS
from trendloom.session import make_temp_path
from trendloom.sources.inputs import read_table, stream_table
from trendloom.sources.result_logs import ResultLogs
from trendloom.streaming.consumer import ReportingConsumer, WholeConsumer


def backfill_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the five result logs from stored records, using exact trailing-hour totals."""
    logs = ResultLogs(spark, make_temp_path(spark, "logs"))
    reporting.backfill_reports(read_table(spark, data_dir, "video_records"), logs)
    return reports.combine_logs(logs.read()).select(
        "batch_id", "log_name", "row_no", *REPORT_FIELDS
    )


def continue_category_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived category log with a new run's batches appended."""
    logs = ResultLogs(spark, make_temp_path(spark, "logs"))
    first_new_batch_id = reporting.continue_category_log(
        read_table(spark, data_dir, "report_archive"),
        read_table(spark, data_dir, "video_records"),
        logs,
    )
    category_log = logs.tables[reports.CATEGORY_LOG].read()
    is_new = (F.col("batch_id") >= first_new_batch_id).alias("is_new")
    return category_log.select("batch_id", "row_no", "category", "total_views", is_new)


def result_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived batch's row count per log and whether the batch is complete."""
    return reports.audit_batches(read_table(spark, data_dir, "report_archive"))


def stream_batch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the reporting consumer and return the five result logs for each topic partition."""
    job = ReportingConsumer(spark, make_temp_path(spark, "consumer"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).result()


def stream_whole_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all analyses on each batch from the topic and return a summary per batch."""
    job = WholeConsumer(spark, make_temp_path(spark, "consumer"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).result()
