"""Pipeline of producer, consumer and dashboard, coupled only by published messages and saved logs."""

from pyspark.sql import DataFrame

from trendloom.jobs.dashboard import Dashboard
from trendloom.operators.reports import Reports
from trendloom.sources.topics import FolderTopic
from trendloom.streaming.consumer import ReportingConsumer
from trendloom.streaming.producer import Producer


def run_stages(
    category_responses: DataFrame,
    detail_stream: DataFrame,
    output: str,
    max_files: int | None = None,
) -> Reports:
    """Run each stage in order on all available input and return the dashboard reports.

    Each stage checkpoints its progress under ``output``, so the pipeline can be interrupted at any
    point and rerun, and later runs process only new responses. The consumer reads at most
    ``max_files`` published files per micro-batch.
    """
    spark = category_responses.sparkSession
    topic = FolderTopic(f"{output}/topic", max_files)
    Producer(spark, f"{output}/producer", category_responses, topic).catch_up(
        detail_stream
    )
    consumer = ReportingConsumer(spark, f"{output}/consumer")
    consumer.catch_up(topic.subscribe(spark))
    return Dashboard(spark, f"{output}/dashboard").refresh(consumer.logs)
