"""Serving tables for the dashboard: one small table per page that any front end can render."""

from functools import partial

from pyspark.sql import SparkSession

from trendloom.operators.hashtags import cloud_text, cloud_weights
from trendloom.operators.pages import build_page, get_page_size
from trendloom.operators.reports import HASHTAG_LOG, LOG_COLUMNS, Reports
from trendloom.session import run_concurrently
from trendloom.sources.result_logs import WRITE_ORDER_FIELDS, ResultLogs, get_log_schema
from trendloom.sources.tables import SnapshotTable


class Dashboard:
    """Manages a directory with one page table per log, plus the word cloud's text and weights."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.pages = {
            name: SnapshotTable(
                spark, f"{output}/{name}", f"line_no INT, {get_log_schema(name)}"
            )
            for name in LOG_COLUMNS
        }
        self.cloud_text = SnapshotTable(
            spark, f"{output}/cloud_text", "cloud_text STRING"
        )
        self.cloud_weights = SnapshotTable(
            spark,
            f"{output}/cloud_weights",
            "hashtag STRING, uses BIGINT, weight DOUBLE",
        )

    def refresh(self, logs: ResultLogs) -> Reports:
        """Rebuild, save and return the pages, reading only the tail of each log.

        A missing log produces an empty page.
        """

        def save_page(name: str) -> None:
            self.pages[name].save(
                build_page(
                    name, logs.read_end(name, get_page_size(name)), WRITE_ORDER_FIELDS
                )
            )

        run_concurrently(self.spark, [partial(save_page, name) for name in LOG_COLUMNS])
        pages = self.read()
        tags = pages[HASHTAG_LOG]
        writes = [
            partial(
                self.cloud_text.save,
                tags.agg(cloud_text("line_no").alias("cloud_text")),
            ),
            partial(self.cloud_weights.save, cloud_weights(tags)),
        ]
        run_concurrently(self.spark, writes)
        return pages

    def read(self) -> Reports:
        """Return the stored pages, keyed by log name."""
        return {name: table.read() for name, table in self.pages.items()}
