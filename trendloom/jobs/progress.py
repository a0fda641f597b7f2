"""Progress tracking for incremental jobs over numbered batches."""

from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import checksum
from trendloom.operators.ordering import TASK
from trendloom.sources.tables import AppendTable

LOAD_NAME_PREFIX = "batches-below-"


class InputChangedError(ValueError):
    """Raised when existing output was produced from different input or settings."""


def find_missing_loads(
    batches: DataFrame, tables: Iterable[AppendTable], setting: int = 0
) -> Iterator[tuple[Column, str]]:
    """Yield a ``batch_id`` filter and load ID for each load missing from any table, oldest first.

    A load ID encodes the load's exclusive upper bound and a checksum of ``setting`` and all batches
    below that bound. Appended batches form a new load; any other change raises ``InputChangedError``.
    """
    loads_per_table = [
        {load_id for load_id in table.loads() if load_id.startswith(LOAD_NAME_PREFIX)}
        for table in tables
    ]
    loads_by_end = {
        int(load_id.removeprefix(LOAD_NAME_PREFIX).split("-")[0]): load_id
        for load_id in set().union(*loads_per_table)
    }
    stored_end = max(loads_by_end, default=0)
    batch_id = F.col("batch_id")
    row = F.struct(F.lit(setting), *batches.drop(TASK).columns)
    end, prefix_checksum, full_checksum = batches.agg(
        F.zeroifnull(F.max(batch_id) + 1),
        checksum(F.when(batch_id < stored_end, row)),
        checksum(row),
    ).first()

    if (
        loads_by_end
        and loads_by_end[stored_end]
        != f"{LOAD_NAME_PREFIX}{stored_end}-{prefix_checksum}"
    ):
        raise InputChangedError(
            f"the stored batches below {stored_end} come from other records or settings"
        )
    if end > stored_end:
        loads_by_end[end] = f"{LOAD_NAME_PREFIX}{end}-{full_checksum}"
    start = 0
    for end, load_id in sorted(loads_by_end.items()):
        if not all(load_id in load_ids for load_ids in loads_per_table):
            yield batch_id.between(start, end - 1), load_id
        start = end
