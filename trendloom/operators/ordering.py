"""Running aggregates over ordered data that is too large for a single task.

A standard window sends all rows for a key to one task, or the whole table if there is no key.
This module first splits the data into ranges of similar size, so a hot key spans many ranges.
Each range is windowed independently, and a small summary table supplies values from earlier ranges.

Range boundaries are sampled and then embedded in the plan as literals. A row's range therefore
depends only on the row: task retries are deterministic, and poor boundaries only affect performance.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import nested_literal
from trendloom.operators.ranking import top_k
from trendloom.session import TASK_ROWS, estimate_task_count

RANGES_PER_TASK = 4
MAX_RANGES = 32_768
SAMPLES_PER_RANGE = 25

# Column that holds each row's target partition ID.
TASK = "_task"


class Ordering:
    """A range-partitioned ordering on the numeric or string columns ``order``, within each ``by`` group.

    Null keys form their own group. Nulls in ``order`` sort first, which streaming jobs use to place
    carried-over state before new rows. Range boundaries are sampled from ``rows``. Pass ``size`` if
    the row count is known, and ``tasks`` if the rows are too wide to size tasks by row count alone.
    """

    def __init__(
        self,
        rows: DataFrame,
        order: Sequence[str],
        by: Sequence[str] = (),
        size: int | None = None,
        tasks: int = 1,
    ) -> None:
        self.order = list(order)
        self.by = list(by)
        self.size = size = rows.count() if size is None else size
        self.tasks = min(
            MAX_RANGES,
            max(tasks, estimate_task_count(rows.sparkSession, size, TASK_ROWS)),
        )
        self.cuts = self._sample_cuts(rows, size)

    def running(
        self,
        rows: DataFrame,
        sums: Mapping[str, Column] | None = None,
        maxima: Mapping[str, Column] | None = None,
        previous: Mapping[str, Column] | None = None,
        local: Mapping[str, Column] | None = None,
    ) -> DataFrame:
        """Add running ``sums`` and ``maxima`` (including the current row) and lagged ``previous`` values.

        ``rows`` is read twice and shuffled once, so cache it if it is expensive to compute. Without
        ``by``, the result is sorted both within and across partitions.
        ``local`` adds columns that do not depend on other ranges.
        """
        keys = ["_range", *self.by]
        range_window = Window.partitionBy(TASK, *keys).orderBy(*self.order)
        running_window = range_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        summary_window = Window.partitionBy(*self.by).orderBy("_range")
        preceding_window = summary_window.rowsBetween(Window.unboundedPreceding, -1)

        # Each result combines a partial value from the row's range with a carry from earlier ranges.
        partials, carries = dict(local or {}), {}
        results = {name: F.col(name) for name in partials}
        for name, value in (sums or {}).items():
            partial_col = f"_part_{name}"
            carry_col = f"_carry_{name}"
            partials[partial_col] = F.sum(value).over(running_window)
            carries[carry_col] = F.sum(F.sum(value)).over(preceding_window)
            results[name] = F.zeroifnull(partial_col) + F.zeroifnull(carry_col)
        for name, value in (maxima or {}).items():
            partial_col = f"_part_{name}"
            carry_col = f"_carry_{name}"
            partials[partial_col] = F.max(value).over(running_window)
            carries[carry_col] = F.max(F.max(value)).over(preceding_window)
            results[name] = F.greatest(partial_col, carry_col)
        for name, value in (previous or {}).items():
            partial_col = f"_part_{name}"
            carry_col = f"_carry_{name}"
            # Wrap in an array to distinguish a null value from a missing previous row.
            partials[partial_col] = F.lag(F.array(value)).over(range_window)
            carries[carry_col] = F.lag(
                F.array(F.max_by(value, F.struct(*self.order)))
            ).over(summary_window)
            results[name] = F.coalesce(partial_col, carry_col)[0]

        windowed = self.deal(rows).withColumns(partials)
        if carries:
            # Only a range's first and last keys can span other ranges, so this table has at most
            # two rows for each of up to MAX_RANGES ranges.
            range_summaries = (
                self.with_range(rows)
                .filter(self._touches_cut())
                .groupBy(*keys)
                .agg(*(value.alias(name) for name, value in carries.items()))
                .withColumnsRenamed({key: f"_of_{key}" for key in keys})
            )
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_of_{key}")) for key in keys
            ]
            windowed = windowed.join(
                F.broadcast(range_summaries), join_condition, "left"
            )
        return windowed.select(
            *(name for name in rows.columns if name not in results),
            *(value.alias(name) for name, value in results.items()),
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Repartition so that each partition holds consecutive ranges, adding ``_range`` and ``TASK``."""
        partition_id = F.expr(f"int(_range * {self.tasks} div {len(self.cuts) + 1})")
        return (
            self.with_range(rows)
            .withColumn(TASK, partition_id)
            .repartitionById(self.tasks, TASK)
        )

    def sort_partitions(self, partitioned_rows: DataFrame) -> DataFrame:
        """Sort the output of :meth:`deal` so that only a partition's first and last keys can span partitions."""
        group_keys = [F.xxhash64(*self.by), *self.by] if self.by else []
        return partitioned_rows.sortWithinPartitions(*group_keys, *self.order)

    def align(self, rows: DataFrame, multiple: int) -> Column:
        """Advance each range boundary until the row count before it is divisible by ``multiple``.

        Requires an ordering with no group keys or ties. Each range's row offset is then known, so the
        returned ``local`` column for :meth:`running` numbers all rows from 1 without another pass.
        """
        ranged_rows = self.with_range(rows)
        leading_rows = top_k(ranged_rows, self.order, multiple, ["_range"])
        # Include each range's row count as an extra row with place 0.
        summaries = leading_rows.select(
            "_range", "place", self._position().alias("position")
        ).unionByName(
            ranged_rows.groupBy("_range").count().withColumn("place", F.lit(0)),
            allowMissingColumns=True,
        )
        self.cuts, offsets, start, end = [], [0], 0, 0
        for _, rank, position, size in sorted(summaries.collect()):
            if not rank:
                start, end = end, end + size
            elif start and (start + rank - 1) % multiple == 0:
                self.cuts.append(position)
                offsets.append(start + rank - 1)
        range_offset = nested_literal(offsets, "ARRAY<BIGINT>")[F.col("_range")]
        return range_offset + F.row_number().over(
            Window.partitionBy(TASK, "_range").orderBy(*self.order)
        )

    def with_range(self, rows: DataFrame) -> DataFrame:
        """Add ``_range``, the number of range boundaries at or before each row.

        Uses a binary search with one projection per bit, so it stays in generated code.
        """
        ranged_rows = rows.withColumns(
            {"_position": self._position(), "_range": F.lit(0)}
        )
        dtype = f"ARRAY<{ranged_rows.schema['_position'].dataType.simpleString()}>"
        for bit in reversed(range(len(self.cuts).bit_length())):
            pivots = nested_literal(
                [
                    boundary.asDict()
                    for boundary in self.cuts[2**bit - 1 :: 2 ** (bit + 1)]
                ],
                dtype,
            )
            range_bit = F.when(
                F.get(pivots, "_range") <= F.col("_position"), 1
            ).otherwise(0)
            ranged_rows = ranged_rows.withColumn(
                "_range", F.shiftleft("_range", 1).bitwiseOR(range_bit)
            )
        return ranged_rows.drop("_position")

    def _position(self) -> Column:
        key_hash = [F.xxhash64(*self.by).alias("_key")] if self.by else []
        return F.struct(*key_hash, *self.order)

    def _touches_cut(self) -> Column:
        if not (self.by and self.cuts):
            return F.lit(bool(self.cuts))
        # A predicate on _range would be pushed down through the binary search, doubling in size each step.
        key_columns = ", ".join(f"`{name}`" for name in self.by)
        boundary_hashes = ", ".join(
            sorted({f"{boundary[0]}L" for boundary in self.cuts})
        )
        return F.expr(f"xxhash64({key_columns}) IN ({boundary_hashes})")

    def _sample_cuts(self, rows: DataFrame, size: int) -> list[Row]:
        num_ranges = min(MAX_RANGES, RANGES_PER_TASK * self.tasks)
        sample_size = min(size, num_ranges * SAMPLES_PER_RANGE)
        sample = (
            rows.select(self._position())
            .sample(sample_size / max(size, 1), seed=0)
            .collect()
        )
        positions = sorted(
            (row[0] for row in sample),
            key=lambda row: [(value is not None, value) for value in row],
        )
        return [
            positions[n * len(positions) // num_ranges]
            for n in range(1, num_ranges)
            if positions
        ]
