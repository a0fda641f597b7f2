"""Helpers for building small inputs and for comparing results."""

import os
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta, timezone
from math import isclose

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trendloom import schemas
from trendloom.session import build_session
from trendloom.sources.inputs import TABLE_SCHEMAS

START_TIME = datetime(2025, 5, 5, tzinfo=timezone.utc)

TEST_SPARK_CONF = {
    # Retry failed tasks once to mimic a cluster.
    "spark.master": "local[*,2]",
    "spark.driver.memory": "6g",
    # Test queries are too short to benefit from the optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.shuffle.partitions": "8",
    # Deliberately use a time zone with a fractional-hour UTC offset.
    "spark.sql.session.timeZone": "Asia/Kathmandu",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def get_spark_session() -> SparkSession:
    """Return the SparkSession shared by all tests."""
    spark = build_session(TEST_SPARK_CONF)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_dir(name: str) -> str:
    """Return the path of the named dataset under TEST_DATA_DIR."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def load(data_path: str, table_name: str) -> list[dict]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_path}/{table_name}.parquet").to_pylist()


def at(seconds: float) -> datetime:
    """Return the timestamp the given number of seconds after START_TIME."""
    return START_TIME + timedelta(seconds=seconds)


def record(
    seq: int, hashtags: Sequence | None = (), second: float | None = None, **overrides
) -> dict:
    """Build a video record, using defaults for any fields not specified."""
    return {
        "seq": seq,
        "ingest_ts": at(seq if second is None else second),
        "video_id": f"v{seq}",
        "title": f"Title {seq}",
        "published_at": "2025-05-04T12:00:00Z",
        "channel": "Channel",
        "description": "",
        "hashtags": None if hashtags is None else list(hashtags),
        "category": "Music",
        "views": 0,
        "likes": 0,
        "comments": 0,
        **overrides,
    }


def create_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Create an Arrow table from rows and a Spark DDL schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: str = schemas.RECORD_SCHEMA
) -> DataFrame:
    """Create a DataFrame from rows and a Spark DDL schema."""
    return spark.createDataFrame(create_arrow_table(rows, schema))


def write_tables(data_path: os.PathLike | str, **tables: Iterable[dict]) -> str:
    """Write all input tables to a data directory; omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            f"{data_path}/{name}.parquet",
        )
    return str(data_path)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(sql: str, data_path: str) -> pa.Table:
    """Run a DuckDB query against the input tables in a data directory."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_path}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_path: str) -> None:
    """Assert that a DataFrame matches a DuckDB query in column names, column order, types and rows."""
    actual = df.toArrow()
    expected = run_sql(sql, data_path)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows are equal within floating-point tolerance, ignoring row order."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(dtype: pa.DataType) -> str:
        if pa.types.is_list(dtype):
            return f"list of {format_type(dtype.value_type)}"
        return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)

    return [(field.name, format_type(field.type)) for field in table.schema]


def _sort_rows(rows: Iterable[dict]) -> list[list]:
    def normalise_timestamp(value):
        if isinstance(value, datetime) and value.tzinfo:
            return value.astimezone(timezone.utc).replace(tzinfo=None)
        return value

    def mask_floats(value):
        if isinstance(value, list):
            return [mask_floats(element) for element in value]
        return None if isinstance(value, float) else value

    normalised_rows = (
        [[name, normalise_timestamp(row[name])] for name in sorted(row)] for row in rows
    )
    return sorted(normalised_rows, key=lambda row: repr(mask_floats(row)))


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, list) and isinstance(wanted, list):
        return (
            found == wanted
            or len(found) == len(wanted)
            and all(map(_is_close, found, wanted))
        )
    return found == wanted
