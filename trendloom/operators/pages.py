"""Row selection for the dashboard pages.

A page shows the latest rows of its log, which may not match the latest batch: ten rows can span
several batches or cover only the end of one. :func:`get_latest_batches` never mixes a log's batches.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendloom.operators.ordering import Ordering
from trendloom.operators.ranking import top_k, with_row_number
from trendloom.operators.reports import (
    ARCHIVE_KEY,
    CATEGORY_LOG,
    METRICS_LOG,
    Reports,
    filter_known_logs,
    combine_logs,
    union_logs,
)
from trendloom.schemas import REPORT_FIELDS
from trendloom.session import checkpoint, estimate_task_count

PAGE_SIZE = 10
ARCHIVE_ORDER = ("batch_id", "row_no")

# Batches are numbered in blocks of at most this many row numbers, so large ones do not cause skew.
BLOCK_ROWS = 1_024


def get_page_size(log_name: str) -> int:
    """Return the number of rows shown on a log's page."""
    return 1 if log_name == METRICS_LOG else PAGE_SIZE


def build_page(
    log_name: str, log: DataFrame, write_order: Sequence[str] = ARCHIVE_ORDER
) -> DataFrame:
    """Return a log's latest rows with ``line_no``, numbered newest first or, for categories, by views."""
    newest_first = [F.desc(column) for column in write_order]
    page = top_k(log, newest_first, get_page_size(log_name), name="line_no")
    if log_name == CATEGORY_LOG:
        page = with_row_number(
            page, [F.desc_nulls_last("total_views"), "line_no"], name="line_no"
        )
    return page.select("line_no", *log.columns)


def recent_rows(archive: DataFrame) -> DataFrame:
    """Return the archive rows needed by the pages, with their ``recency`` rank within each log.

    Duplicates share a dense rank, so each task keeps only one page per log before the shuffle.
    """
    recency_window = Window.partitionBy("log_name").orderBy(*map(F.desc, ARCHIVE_ORDER))
    return (
        filter_known_logs(archive)
        .withColumn("recency", F.dense_rank().over(recency_window))
        .filter(F.col("recency") <= PAGE_SIZE)
        .filter((F.col("log_name") != METRICS_LOG) | (F.col("recency") == 1))
        .select("log_name", "recency", *ARCHIVE_ORDER, *REPORT_FIELDS)
        .distinct()
    )


def to_archive_format(pages: Reports, recent_archive: DataFrame) -> DataFrame:
    """Union all pages and join each row to its report fields from :func:`recent_rows`."""
    page_rows = (
        union_logs(pages)
        .select("line_no", *ARCHIVE_KEY)
        .join(recent_archive, list(ARCHIVE_KEY))
    )
    return page_rows.select("log_name", "line_no", *ARCHIVE_ORDER, *REPORT_FIELDS)


def with_log_positions(
    logs: Reports, pages: Reports, write_order: Sequence[str]
) -> DataFrame:
    """Combine all logs, adding ``save_no`` to every row and ``line_no`` to rows shown on a page.

    The last column of ``write_order`` must be the row number within the batch. The logs are read
    twice, with one scan limited to the ordering columns.
    """
    numbered = _with_save_no(combine_logs(logs), write_order)
    join_keys = ["log_name", *write_order]
    # Safe to broadcast: at most one page of rows for each of the five logs.
    return numbered.join(
        F.broadcast(union_logs(pages).select("line_no", *join_keys)), join_keys, "left"
    )


def get_latest_batches(archive: DataFrame) -> DataFrame:
    """Return all rows of each log's latest batch, flagged ``is_stale`` if another log has a newer one."""
    latest_batch_ids = (
        filter_known_logs(archive)
        .groupBy("log_name")
        .agg(F.max("batch_id").alias("batch_id"))
        .withColumn(
            "is_stale", F.col("batch_id") < F.max("batch_id").over(Window.partitionBy())
        )
    )
    # Safe to broadcast: one row for each of the five logs.
    latest_rows = archive.join(F.broadcast(latest_batch_ids), ["log_name", "batch_id"])
    return latest_rows.select(
        "log_name", "row_no", "batch_id", "is_stale", *REPORT_FIELDS
    ).distinct()


def _with_save_no(df: DataFrame, write_order: Sequence[str]) -> DataFrame:
    """Number each log's rows from 1. Only the per-block row counts need a global ordering."""
    *batch_columns, row_no_col = write_order
    block_order = [*batch_columns, "_block"]
    block_keys = ["log_name", *block_order]
    block_rows = df.withColumn("_block", F.floor(F.col(row_no_col) / BLOCK_ROWS))
    block_sizes = checkpoint(block_rows.groupBy(*block_keys).count())
    num_blocks, num_rows = block_sizes.agg(
        F.count("*"), F.zeroifnull(F.sum("count"))
    ).first()
    ordering = Ordering(block_sizes, block_order, ["log_name"], size=num_blocks)
    cumulative_counts = ordering.running(block_sizes, sums={"end": F.col("count")})

    # Prepend an offset row to each block with the number of preceding rows. This at most doubles the row count.
    offset_rows = cumulative_counts.select(
        *block_keys, (F.col("end") - F.col("count")).alias("_before")
    )
    num_partitions = 2 * estimate_task_count(df.sparkSession, num_rows)
    block_window = Window.partitionBy(*block_keys).orderBy(
        F.asc_nulls_last("_before"), row_no_col
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        block_rows.unionByName(offset_rows, allowMissingColumns=True)
        .repartition(num_partitions, *block_keys)
        .withColumn(
            "save_no", F.sum(F.coalesce("_before", F.lit(1))).over(running_window)
        )
        .filter(F.col("_before").isNull())
        .select(*df.columns, "save_no")
    )
