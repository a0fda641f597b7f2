"""The five append-only result logs that the analysis writes and the dashboard reads."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.reports import LOG_COLUMNS, Reports
from trendloom.schemas import REPORT_FIELDS, to_ddl
from trendloom.session import run_concurrently
from trendloom.sources.files import AtomicDirectory
from trendloom.sources.tables import AppendTable

# Batch IDs are scoped to a run and topic partition, so write order sorts by load number first.
# Logs that are not written from a topic use partition 0.
WRITE_ORDER_FIELDS = {
    "load_no": "BIGINT",
    "batch_id": "BIGINT",
    "partition_id": "BIGINT",
    "row_no": "INT",
}


def get_log_schema(name: str) -> str:
    """Return the DDL schema of a log."""
    log_fields = {
        column: REPORT_FIELDS[report_field]
        for column, report_field in LOG_COLUMNS[name].items()
    }
    return to_ddl({**WRITE_ORDER_FIELDS, **log_fields})


class ResultLogs:
    """A directory with one typed table per log, in any file format. Successive runs can share it."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.tables = {
            name: AppendTable(
                spark, f"{path}/{name}", get_log_schema(name), file_format, options
            )
            for name in LOG_COLUMNS
        }
        self._numbers = AtomicDirectory(spark, f"{path}/loads")

    def loads(self) -> list[str]:
        """Return the names of all started loads; a load's index is its ``load_no``."""
        return [name.partition("-")[2] for name in self._numbers.names()]

    def append(self, reports: Reports, load: str) -> None:
        """Append a load to each given log. Any failure raises; a retry skips completed writes."""
        loads = self.loads()
        load_no = loads.index(load) if load in loads else len(loads)
        self._numbers.mark(f"{load_no:010d}-{load}")
        writes = []
        for name, df in reports.items():
            partition_id = (
                F.col("partition_id") if "partition_id" in df.columns else F.lit(0)
            )
            df = df.withColumns(
                {"load_no": F.lit(load_no), "partition_id": partition_id}
            )
            writes.append(partial(self.tables[name].append, df, load))
        run_concurrently(self.spark, writes)

    def read(self) -> Reports:
        """Read all five logs, keyed by name. A log that was never written is empty."""
        return {name: table.read() for name, table in self.tables.items()}

    def read_end(self, name: str, num_rows: int) -> DataFrame:
        """Read enough of a log's latest loads to cover its last ``num_rows`` rows."""
        table = self.tables[name]
        loads = self.loads()
        num_loads = 1
        while True:
            tail_df = table.read_loads(filter(table.has, loads[-num_loads:]))
            if (
                num_loads >= len(loads)
                or len(tail_df.select().take(num_rows)) == num_rows
            ):
                return tail_df
            num_loads *= 4
