"""Deduplication and ordering checks applied to each micro-batch before a job processes it.

Delivered positions are stored in a bitmap, 64 per row. Deduplication is exact regardless of delay or
arrival order, needs no TTL, and distributes a hot partition across all tasks. The bitmap is looked up
only when a micro-batch contains a position at or below the high-water mark.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.session import checkpoint, run_concurrently
from trendloom.sources.tables import AppendTable, MergeTable, SnapshotTable

LOG = logging.getLogger(__name__)

BITMAP_WORD_KEYS = ["_scope", "_word"]


@dataclass(frozen=True)
class DeliverySemantics:
    """Delivery guarantees of a source. String fields are SQL expressions evaluated per row."""

    position: str = "seq"
    scope: str = "0"
    # Whether a row can be redelivered with the same scope and position.
    repeats: bool = False
    # Predicate for rows whose position must exceed all positions of earlier micro-batches in their scope.
    in_order: str = "false"


ORDERED_DELIVERY = DeliverySemantics(in_order="true")


class DeliveryTracker:
    """Tracks the positions delivered to a job, storing the state under its ``output`` directory."""

    def __init__(
        self, spark: SparkSession, output: str, delivery: DeliverySemantics
    ) -> None:
        self.spark = spark
        self.output = output
        self.delivery = delivery
        self.ends = SnapshotTable(
            spark, f"{output}/state/ends", "_scope BIGINT, _end BIGINT"
        )
        self.delivered = MergeTable(
            spark,
            f"{output}/state/delivered",
            "_scope BIGINT, _word BIGINT, _bits BIGINT",
            # Adjacent positions share a bucket, so a redelivered range touches few buckets.
            key=["_scope", "shiftright(_word, 16)"],
            combine=_merge_bitmaps,
        )

    def once(self, rows: DataFrame) -> DataFrame:
        """Deduplicate within a micro-batch. Each task deduplicates locally before the shuffle."""
        if not self.delivery.repeats:
            return rows
        return (
            self._placed(rows)
            .dropDuplicates(["_scope", "_position"])
            .select(rows.columns)
        )

    def admit(self, rows: DataFrame, epoch: int) -> DataFrame:
        """Drop rows seen in earlier micro-batches and quarantine out-of-order rows in ``out_of_order``."""
        if min(self.ends.versions(), default=epoch) >= epoch:
            return rows
        indexed_df = self._placed(rows).join(
            self.ends.read(before=epoch), "_scope", "left"
        )
        is_in_seen_range = F.coalesce(F.col("_position") <= F.col("_end"), F.lit(False))
        if indexed_df.filter(is_in_seen_range).isEmpty():
            return rows

        if self.delivery.repeats:
            bitmap_df = self.delivered.lookup(
                indexed_df.filter(is_in_seen_range).select(BITMAP_WORD_KEYS)
            )
            indexed_df = indexed_df.join(
                bitmap_df.withColumnRenamed("_bits", "_known"), BITMAP_WORD_KEYS, "left"
            )
            indexed_df = indexed_df.filter("zeroifnull(_known & _bits) = 0")
        is_out_of_order = (is_in_seen_range & F.expr(self.delivery.in_order)).alias(
            "_is_misplaced"
        )
        deduplicated_df = checkpoint(indexed_df.select(*rows.columns, is_out_of_order))

        out_of_order_df = deduplicated_df.filter("_is_misplaced").select(rows.columns)
        if count := out_of_order_df.count():
            path = f"{self.output}/out_of_order"
            AppendTable(self.spark, path, rows.schema.toNullable().toDDL()).append(
                out_of_order_df, epoch
            )
            LOG.warning(
                "%d rows came after later ones and were set aside in %s", count, path
            )
        return deduplicated_df.filter("NOT _is_misplaced").select(rows.columns)

    def record(self, rows: DataFrame, epoch: int) -> None:
        """Mark a micro-batch as delivered. Must be called after all other writes for the epoch."""
        indexed_df = self._placed(rows)
        high_water_marks_df = self.ends.read(before=epoch).union(
            indexed_df.select("_scope", "_position")
        )
        high_water_marks_df = high_water_marks_df.groupBy("_scope").agg(
            F.max("_end").alias("_end")
        )
        writes = [partial(self.ends.save, high_water_marks_df, epoch)]
        if self.delivery.repeats:
            writes.append(
                partial(self.delivered.merge, _merge_bitmaps(indexed_df), epoch)
            )
        run_concurrently(self.spark, writes)
        self.delivered.forget_history()

    def _placed(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"bigint({self.delivery.scope}) AS _scope",
            f"bigint({self.delivery.position}) AS _position",
            "shiftright(_position, 6) AS _word",
            "shiftleft(1L, int(_position & 63)) AS _bits",
        )


def _merge_bitmaps(rows: DataFrame) -> DataFrame:
    return rows.groupBy(BITMAP_WORD_KEYS).agg(F.bit_or("_bits").alias("_bits"))
