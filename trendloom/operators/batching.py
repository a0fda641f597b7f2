"""Count-based windows that group consecutive records into fixed-size batches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.operators.ordering import TASK, Ordering
from trendloom.session import cached, estimate_task_count

BATCH_SIZE = 25
BATCH_KEYS = ("batch_id",)

# A batch never spans tasks, so grouping the output of `full_batches` by these keys avoids a shuffle.
TASK_BATCH_KEYS = (TASK, "batch_id")

# Analyses explode each record into tags and pairs, so tasks are sized by record count, not bytes.
RECORDS_PER_TASK = 250_000


def compute_batch_id(position: Column, batch_size: int = BATCH_SIZE) -> Column:
    """Return the 0-based batch id for a 1-based record position."""
    return F.call_function("div", position - 1, F.lit(batch_size))


def count_batches(records: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Add ``batch_id``, ``row_no`` and ``is_full`` based on the global arrival order ``seq``."""
    return _number(records, batch_size, {}).drop(TASK)


def full_batches(
    records: DataFrame,
    batch_size: int = BATCH_SIZE,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the records with ``TASK_BATCH_KEYS`` and ``row_no``, excluding a trailing partial batch.

    The table is scanned twice (once for ``seq`` only) and shuffled once. Computing running
    ``maxima`` in arrival order takes one more scan of the columns they reference.
    """
    return _number(records, batch_size, maxima or {}).filter("is_full").drop("is_full")


def _number(
    records: DataFrame, batch_size: int, maxima: Mapping[str, Column]
) -> DataFrame:
    with cached(records.select("seq")) as seq_df:
        total = seq_df.count()
        num_tasks = estimate_task_count(records.sparkSession, total, RECORDS_PER_TASK)
        ordering = Ordering(seq_df, ["seq"], size=total, tasks=num_tasks)
        row_number = ordering.align(seq_df, batch_size)
    position = F.col("_number")
    return (
        ordering.running(
            records, maxima=maxima, local={"_number": row_number, TASK: F.col(TASK)}
        )
        .withColumns(
            {
                "batch_id": compute_batch_id(position, batch_size),
                "row_no": ((position - 1) % batch_size + 1).cast("int"),
                "is_full": position <= total - total % batch_size,
            }
        )
        .drop("_number")
    )
