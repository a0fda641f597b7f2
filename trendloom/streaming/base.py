"""Shared streaming job logic: startup, checkpointing and deduplication of redelivered rows."""

import uuid
from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.operators.ordering import Ordering
from trendloom.session import (
    cached,
    settings,
    get_shuffle_partitions,
    estimate_task_count,
)
from trendloom.sources.files import AtomicDirectory
from trendloom.sources.tables import SnapshotTable
from trendloom.streaming.intake import DeliverySemantics, DeliveryTracker

AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


class StreamJob(ABC):
    """A streaming query that stores its checkpoint, state and results under ``output``.

    Spark replays an uncommitted micro-batch with the same epoch. To stay idempotent, a step names
    every write after its epoch and reads only the state of earlier epochs.
    Jobs that maintain tables expose the main one through ``result()``.
    """

    output_mode = "append"

    # A job with a stateless stream and a single write can leave its micro-batches uncached.
    caches_batches = True

    # Jobs that require deduplicated or ordered input declare their delivery semantics here.
    delivery: DeliverySemantics | None = None

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark = spark
        self.output = output
        self.intake = (
            DeliveryTracker(spark, output, self.delivery) if self.delivery else None
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`step`."""
        return stream

    @abstractmethod
    def step(self, batch_df: DataFrame, epoch: int) -> None:
        """Process one micro-batch."""

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, with an interval such as ``"1 minute"`` or else ``availableNow``."""
        self._require_own_checkpoint()
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .foreachBatch(self._on_batch)
        )
        query_settings = {
            "spark.sql.shuffle.partitions": str(get_shuffle_partitions(self.spark)),
            # No job emits on a watermark, so state eviction can wait for the next non-empty batch.
            "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        }
        with settings(self.spark, query_settings):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> Self:
        """Process all available data, then stop."""
        query = self.start(stream)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self

    def run_id(self) -> str:
        """Return an ID, persisted in the output directory, that distinguishes this job's loads."""
        started_dir = AtomicDirectory(self.spark, f"{self.output}/started")
        if not started_dir.names():
            started_dir.mark(uuid.uuid4().hex[:12])
        return started_dir.names()[0]

    def _on_batch(self, batch_df: DataFrame, epoch: int) -> None:
        AtomicDirectory(self.spark, self.output).mark("started")
        if not self.caches_batches:
            self.step(batch_df, epoch)
            return
        with cached(
            self.intake.once(batch_df) if self.intake else batch_df
        ) as batch_df:
            # The count also forces the state stores to commit when a replay skips all its writes.
            row_count = batch_df.count()
            if not row_count:
                return
            # Spark disables AQE for stateful streams, but the stateful operators have already run.
            stream_conf = batch_df.sparkSession.conf
            previous_aqe = stream_conf.get(AQE_ENABLED_KEY)
            stream_conf.set(AQE_ENABLED_KEY, self.spark.conf.get(AQE_ENABLED_KEY))
            try:
                self._process(
                    batch_df.coalesce(estimate_task_count(self.spark, row_count)), epoch
                )
            finally:
                stream_conf.set(AQE_ENABLED_KEY, previous_aqe)

    def _process(self, batch_df: DataFrame, epoch: int) -> None:
        accepted_df = self.intake.admit(batch_df, epoch) if self.intake else batch_df
        if accepted_df is batch_df or not accepted_df.isEmpty():
            self.step(accepted_df, epoch)
        if self.intake:
            self.intake.record(batch_df, epoch)

    def _require_own_checkpoint(self) -> None:
        """Raise if the checkpoint was lost: epochs would restart at 0 and be skipped as completed."""
        output_dir = AtomicDirectory(self.spark, self.output)
        if output_dir.has("started") and not output_dir.has("checkpoint"):
            raise RuntimeError(
                f"{self.output} has lost its checkpoint; start in a new folder"
            )


class ArrivalClock:
    """Tracks the running maximum of ``ingest_ts`` at each record.

    Unlike Spark's watermark, which advances only between micro-batches, this clock is independent
    of micro-batch boundaries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = SnapshotTable(spark, path, "ingest_ts TIMESTAMP")

    def advance(self, records: DataFrame, epoch: int) -> DataFrame:
        """Add a ``clock`` column to a micro-batch and save the clock's final value."""
        previous_df = self.table.read(before=epoch)
        max_ts = F.max("ingest_ts").alias("ingest_ts")
        self.table.save(
            records.select("ingest_ts").union(previous_df).agg(max_ts), epoch
        )
        running_max_df = Ordering(records, ["seq"]).running(
            records, maxima={"clock": F.col("ingest_ts")}
        )
        return running_max_df.withColumn(
            "clock", F.greatest("clock", previous_df.agg(max_ts).scalar())
        )
