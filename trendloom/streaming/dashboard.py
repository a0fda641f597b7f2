"""Incrementally maintain the dashboard's rows, so that a page refresh does not scan the logs."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.operators.pages import recent_rows
from trendloom.schemas import REPORT_FIELDS, to_ddl
from trendloom.sources.tables import SnapshotTable
from trendloom.streaming.base import StreamJob

RECENT_ROW_SCHEMA = f"log_name STRING, recency INT, batch_id BIGINT, row_no INT, {to_ddl(REPORT_FIELDS)}"


class RecentResults(StreamJob):
    """Maintains the latest rows of each log in ``recent_rows``. Rows may arrive out of order."""

    caches_batches = False

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.recent = SnapshotTable(spark, f"{output}/recent_rows", RECENT_ROW_SCHEMA)

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        candidates_df = batch_df.unionByName(
            self.recent.read(before=epoch), allowMissingColumns=True
        )
        self.recent.save(recent_rows(candidates_df), epoch)

    def result(self) -> DataFrame:
        return self.recent.read()
