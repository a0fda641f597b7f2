"""Ingest raw responses and message dumps into typed tables, quarantining invalid input."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom import schemas
from trendloom.functions.numbers import checksum
from trendloom.jobs.progress import InputChangedError
from trendloom.operators.ingest import build_category_dimension, normalize_videos
from trendloom.operators.messages import decode_messages
from trendloom.operators.responses import (
    accepted,
    parse_categories,
    parse_details,
    rejected,
)
from trendloom.session import cached, checkpoint, run_concurrently
from trendloom.sources.tables import AppendTable, SnapshotTable

REJECTED_RESPONSE_SCHEMA = f"{schemas.DETAIL_RESPONSE_SCHEMA}, reject_reason STRING"
REJECTED_LINE_SCHEMA = "file STRING, payload BINARY, reject_reason STRING"


def rejected_responses(spark: SparkSession, output: str) -> AppendTable:
    """Return the quarantine table, which holds each rejected detail response's body and reject reason."""
    return AppendTable(spark, f"{output}/rejected_responses", REJECTED_RESPONSE_SCHEMA)


def build_category_table(responses: DataFrame, output: str) -> DataFrame:
    """Save the current category names to ``categories`` and return that table."""
    schema = "category_id STRING, category STRING"
    table = SnapshotTable(responses.sparkSession, f"{output}/categories", schema)
    table.save(parse_categories(responses))
    return table.read()


def quarantine_details(responses: DataFrame, output: str) -> DataFrame:
    """Quarantine new invalid detail responses and return the validation result for every response."""
    validated = checkpoint(
        parse_details(responses).select(*responses.columns, "reject_reason")
    )
    rejected_responses(responses.sparkSession, output).append_new(
        rejected(validated), schemas.ARRIVAL_COLUMNS
    )
    return validated.select("seq", "requested_id", "reject_reason")


def build_video_table(
    category_responses: DataFrame, detail_responses: DataFrame, output: str
) -> DataFrame:
    """Append new valid detail responses to ``videos``, quarantine invalid ones, and return ``videos``."""
    spark = detail_responses.sparkSession
    videos = AppendTable(spark, f"{output}/videos", schemas.RECORD_SCHEMA)
    categories = build_category_dimension(category_responses)
    with cached(parse_details(detail_responses)) as details:
        writes = [
            partial(
                videos.append_new,
                normalize_videos(details, categories),
                schemas.ARRIVAL_COLUMNS,
            ),
            partial(
                rejected_responses(spark, output).append_new,
                rejected(details),
                schemas.ARRIVAL_COLUMNS,
            ),
        ]
        run_concurrently(spark, writes)
    return videos.read()


def load_message_dump(spark: SparkSession, dump_path: str, output: str) -> DataFrame:
    """Load new JSON Lines files into ``videos`` and ``rejected_lines``, and return ``videos``.

    Each load is recorded in the ``loaded_files`` manifest before it is written, so a later run can
    resume it. Raises ``InputChangedError`` if the lines of a recorded file have changed.
    """
    videos = AppendTable(spark, f"{output}/videos", schemas.VIDEO_SCHEMA)
    rejects = AppendTable(spark, f"{output}/rejected_lines", REJECTED_LINE_SCHEMA)
    manifest = AppendTable(
        spark, f"{output}/loaded_files", "file STRING, checksum STRING"
    )
    lines = spark.read.text(dump_path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("value").cast("binary").alias("payload"),
    )
    files = checkpoint(
        lines.groupBy("file").agg(checksum(F.struct("payload")).alias("checksum"))
    )
    if (
        changed := files.join(manifest.read().toDF("file", "was"), "file")
        .filter("checksum != was")
        .first()
    ):
        raise InputChangedError(
            f"{changed.file} has changed since it was loaded into {output}"
        )
    manifest.append_new(files, ["file"])

    for load_id in manifest.loads():
        if not (videos.has(load_id) and rejects.has(load_id)):
            with cached(
                decode_messages(lines.join(manifest.read(load_id), "file", "left_semi"))
            ) as decoded:
                writes = [
                    partial(videos.append, accepted(decoded), load_id),
                    partial(rejects.append, rejected(decoded), load_id),
                ]
                run_concurrently(spark, writes)
    return videos.read()
