"""Backfill the result logs from stored records or an archive, and export them to external sinks."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.times import utc_day
from trendloom.jobs.progress import find_missing_loads
from trendloom.operators.batching import (
    BATCH_SIZE,
    BATCH_KEYS,
    TASK_BATCH_KEYS,
    full_batches,
)
from trendloom.operators.leaderboards import compute_category_ranking
from trendloom.operators.reports import (
    CATEGORY_LOG,
    build_batch_reports,
    filter_known_logs,
    to_log_rows,
    split_logs,
)
from trendloom.operators.trailing import compute_batch_totals, with_second
from trendloom.schemas import COUNTERS
from trendloom.session import cached
from trendloom.sources.result_logs import ResultLogs
from trendloom.sources.topics import ConnectorTopic, IdempotentPublisher

ARCHIVE_LOAD = "archive"


def backfill_reports(
    records: DataFrame, logs: ResultLogs, batch_size: int = BATCH_SIZE
) -> None:
    """Write all five reports for each full batch of records, with exact trailing totals.

    Windows use arrival time, so a late record is counted from when it arrived. Reruns with
    additional records append only the new batches.
    """
    projected = with_second(records).select(
        "seq", "second", "title", "category", "hashtags", *COUNTERS
    )
    with cached(
        full_batches(projected, batch_size, maxima={"second": F.col("second")})
    ) as batches:
        for batch_filter, load_id in find_missing_loads(batches, logs.tables.values()):
            reports = build_batch_reports(
                batches, compute_batch_totals(batches, TASK_BATCH_KEYS), TASK_BATCH_KEYS
            )
            logs.append(
                {name: df.filter(batch_filter) for name, df in reports.items()}, load_id
            )


def import_archive(archive: DataFrame, logs: ResultLogs) -> None:
    """Deduplicate a finalized archive and import it into the typed logs as a single load."""
    with cached(filter_known_logs(archive).distinct()) as log_rows:
        # Materialize the cache so the five concurrent writes do not each compute it.
        log_rows.count()
        logs.append(split_logs(log_rows), ARCHIVE_LOAD)


def import_archive_by_day(archive: DataFrame, logs: ResultLogs) -> None:
    """Import complete days of an archive into the typed logs, skipping days already imported."""
    log_rows = (
        filter_known_logs(archive).distinct().withColumn("day", utc_day("saved_ts"))
    )
    # Sorting lets scans of the cache prune data for other days and logs.
    with cached(log_rows.sortWithinPartitions("day", "log_name")) as log_rows:
        for (day,) in sorted(log_rows.select("day").distinct().collect()):
            logs.append(
                split_logs(log_rows.filter(F.col("day") == day)),
                f"{ARCHIVE_LOAD}-{day}",
            )


def continue_category_log(
    archive: DataFrame,
    records: DataFrame,
    logs: ResultLogs,
    batch_size: int = BATCH_SIZE,
) -> int:
    """Import the archived category log, then append new batches numbered after all archived ones.

    Returns the first new ``batch_id``.
    """
    history = split_logs(archive)[CATEGORY_LOG].distinct()
    logs.append({CATEGORY_LOG: history}, ARCHIVE_LOAD)

    first_batch_id = archive.agg(F.coalesce(F.max("batch_id") + 1, F.lit(0))).first()[0]
    batches = full_batches(records.select("seq", "category", "views"), batch_size)
    with cached(
        batches.withColumn("batch_id", F.col("batch_id") + first_batch_id)
    ) as batches:
        for batch_filter, load_id in find_missing_loads(
            batches, [logs.tables[CATEGORY_LOG]]
        ):
            ranking = compute_category_ranking(
                batches.filter(batch_filter), TASK_BATCH_KEYS
            )
            logs.append(
                {CATEGORY_LOG: to_log_rows(CATEGORY_LOG, ranking, BATCH_KEYS)}, load_id
            )
    return first_batch_id


def export_logs(
    logs: ResultLogs, connector: str, options: Mapping[str, str], output: str
) -> None:
    """Append loads that have not been exported yet to an external sink, such as a database.

    ``{log}`` in an option value is replaced with the log name. Delivery receipts are stored under
    ``output``. A partially failed load is resent in full; rows include their key so the sink can
    deduplicate them.
    """
    for name, table in logs.tables.items():
        sink_options = {
            key: value.replace("{log}", name) for key, value in options.items()
        }
        publisher = IdempotentPublisher(
            logs.spark, ConnectorTopic(sink_options, connector), f"{output}/{name}"
        )
        pending_loads = set(table.loads()) - set(publisher.receipts.names())
        for load_id in logs.loads():
            if load_id in pending_loads:
                publisher.send(table.read(load_id), load_id)
