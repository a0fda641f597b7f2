"""Readers for the input tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from trendloom import schemas
from trendloom.sources.files import escape_glob

TABLE_SCHEMAS = {
    "category_responses": schemas.RESPONSE_SCHEMA,
    "search_responses": schemas.RESPONSE_SCHEMA,
    "detail_responses": schemas.DETAIL_RESPONSE_SCHEMA,
    "video_catalog": schemas.CATALOG_SCHEMA,
    "topic_messages": schemas.MESSAGE_SCHEMA,
    "video_records": schemas.RECORD_SCHEMA,
    "video_labels": schemas.LABEL_SCHEMA,
    "seen_hashtags": schemas.SEEN_HASHTAG_SCHEMA,
    "report_archive": schemas.ARCHIVE_SCHEMA,
    "saved_models": schemas.MODEL_SCHEMA,
    "embeddings": schemas.EMBEDDING_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def build_file_stream_reader(
    spark: SparkSession, max_files: int | None
) -> DataStreamReader:
    """Build a stream reader limited to the ``max_files`` oldest new files per micro-batch, if set."""
    reader = spark.readStream
    return (
        reader if max_files is None else reader.option("maxFilesPerTrigger", max_files)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files: int | None = None
) -> DataFrame:
    """Read an input table as a file stream.

    Jobs sort each micro-batch themselves, so the stored table need not be sorted. With
    ``max_files``, order-sensitive jobs require the files to have landed in processing order.
    """
    reader = build_file_stream_reader(spark, max_files).schema(TABLE_SCHEMAS[name])
    # A table may be a single file or a directory, and a file stream needs a glob to support both.
    return reader.parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")


def read_records(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read video records in any file format Spark supports, failing on malformed records."""
    return (
        spark.read.schema(schemas.RECORD_SCHEMA)
        .option("mode", "FAILFAST")
        .load(path, file_format)
    )
