"""Time-based and count-based window aggregations over a stream of records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.times import HOUR_SECONDS, utc_hour
from trendloom.operators.batching import BATCH_SIZE, compute_batch_id
from trendloom.operators.buckets import ESTIMATE_COLUMNS
from trendloom.operators.ordering import Ordering
from trendloom.operators.trailing import (
    TOTAL_COLUMNS,
    compress_window,
    sum_counters,
    get_unexpired_sums,
    with_window_sums,
    with_second,
)
from trendloom.schemas import COUNTER_TOTALS_SCHEMA, COUNTERS, RECORD_SCHEMA, to_ddl
from trendloom.session import cached, run_concurrently
from trendloom.sources.tables import AppendTable, MergeTable, SnapshotTable
from trendloom.streaming.base import ArrivalClock, StreamJob
from trendloom.streaming.intake import ORDERED_DELIVERY


class SlidingTotals(StreamJob):
    """Maintains sliding-window totals in ``window_totals``.

    By default every record is counted, and the state has one small entry per window. Set ``lateness``
    to add a watermark that closes windows that long after they end; later records are then dropped.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: str = "1 hour",
        slide: str = "5 minutes",
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, output)
        self.length = length
        self.slide = slide
        self.lateness = lateness
        schema = f"window_start TIMESTAMP, window_end TIMESTAMP, records BIGINT, {COUNTER_TOTALS_SCHEMA}"
        self.totals = SnapshotTable(spark, f"{output}/window_totals", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.lateness:
            stream_df = stream_df.withWatermark("ingest_ts", self.lateness)
        return (
            stream_df.groupBy(F.window("ingest_ts", self.length, self.slide))
            .agg(F.count("*").alias("records"), *sum_counters())
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
            .drop("window")
        )

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        unchanged_df = self.totals.read(before=epoch).join(
            batch_df, "window_start", "left_anti"
        )
        self.totals.save(unchanged_df.unionByName(batch_df), epoch)

    def result(self) -> DataFrame:
        return self.totals.read()


class SplitLateRecords(StreamJob):
    """Aggregates on-time records into ``hourly_totals`` and appends late ones in full to ``late_records``."""

    delivery = ORDERED_DELIVERY

    def __init__(
        self, spark: SparkSession, output: str, lateness_seconds: int = 600
    ) -> None:
        super().__init__(spark, output)
        self.lateness_seconds = lateness_seconds
        schema = f"hour_start TIMESTAMP, on_time_records BIGINT, late_records BIGINT, {COUNTER_TOTALS_SCHEMA}"
        self.totals = SnapshotTable(spark, f"{output}/hourly_totals", schema)
        self.late = AppendTable(spark, f"{output}/late_records", RECORD_SCHEMA)
        self.clock = ArrivalClock(spark, f"{output}/state/clock")

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        delay_micros = F.unix_micros("clock") - F.unix_micros("ingest_ts")
        is_late = delay_micros > self.lateness_seconds * 1_000_000
        # Sort only a narrow projection; a semi join recovers the text columns for the few late rows.
        timestamped_df = self.clock.advance(
            batch_df.select("seq", "ingest_ts", *COUNTERS), epoch
        )
        with cached(timestamped_df):
            metrics = {
                "on_time_records": (~is_late).cast("bigint"),
                "late_records": is_late.cast("bigint"),
                **{
                    t: F.when(is_late, 0).otherwise(F.col(c))
                    for t, c in zip(TOTAL_COLUMNS, COUNTERS)
                },
            }
            totals_df = (
                timestamped_df.withColumns(
                    {"hour_start": utc_hour("ingest_ts"), **metrics}
                )
                .select("hour_start", *metrics)
                .unionByName(self.totals.read(before=epoch))
                .groupBy("hour_start")
                .agg(*(F.sum(name).alias(name) for name in metrics))
            )
            self.totals.save(totals_df, epoch)
            with cached(timestamped_df.filter(is_late).select("seq")) as late_keys_df:
                # The count materializes the cache, so Spark knows its size and broadcasts it if small.
                if late_keys_df.count():
                    self.late.append(
                        batch_df.join(late_keys_df, "seq", "left_semi"), epoch
                    )

    def result(self) -> DataFrame:
        return self.totals.read()


class BoundedTrailingTotals(StreamJob):
    """Appends each record's trailing totals within its category to ``estimates``.

    Sums are exact within a micro-batch. The state between micro-batches is a histogram of
    logarithmic size, so totals can be overestimated, with a relative error of at most ``error``.
    Counters must be non-negative.
    """

    delivery = ORDERED_DELIVERY

    BY = ("category",)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        error: float = 0.1,
        seconds: int = HOUR_SECONDS,
    ) -> None:
        super().__init__(spark, output)
        self.error, self.seconds = error, seconds
        estimate_schema = f"seq BIGINT, category STRING, {to_ddl(dict.fromkeys(ESTIMATE_COLUMNS, 'BIGINT'))}"
        bucket_schema = f"category STRING, second BIGINT, {to_ddl(dict.fromkeys(COUNTERS, 'BIGINT'))}"
        self.estimates = AppendTable(spark, f"{output}/estimates", estimate_schema)
        self.histogram = SnapshotTable(
            spark, f"{output}/state/histogram", bucket_schema
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_second(stream_df).select("seq", *self.BY, "second", *COUNTERS)

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        batch_df = batch_df.unionByName(
            self.histogram.read(before=epoch), allowMissingColumns=True
        )
        timestamped_df = Ordering(batch_df, ["seq"], self.BY).running(
            batch_df, maxima={"clock": F.col("second")}
        )
        effective_second = F.when(F.col("seq").isNull(), F.col("second")).otherwise(
            F.col("clock")
        )
        with cached(
            timestamped_df.withColumn("second", effective_second).drop("clock")
        ) as events_df:
            totals_df = with_window_sums(
                events_df, COUNTERS, "seq", self.BY, self.seconds
            )
            unexpired_df = get_unexpired_sums(
                events_df, COUNTERS, self.BY, self.seconds
            )
            estimates_df = totals_df.withColumnsRenamed(
                dict(zip(TOTAL_COLUMNS, ESTIMATE_COLUMNS))
            )
            writes = [
                partial(self.estimates.append, estimates_df, epoch),
                partial(
                    self.histogram.save,
                    compress_window(unexpired_df, self.BY, self.error),
                    epoch,
                ),
            ]
            run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.estimates.read()


class ChannelBatches(StreamJob):
    """Appends a summary to ``batches`` for every ``size`` records of a channel.

    The state holds only the summary of each channel's latest batch; no records are buffered.
    """

    delivery = ORDERED_DELIVERY

    def __init__(
        self, spark: SparkSession, output: str, size: int = BATCH_SIZE
    ) -> None:
        super().__init__(spark, output)
        self.size = size
        summary_schema = f"first_seq BIGINT, last_seq BIGINT, {COUNTER_TOTALS_SCHEMA}"
        self.batches = AppendTable(
            spark,
            f"{output}/batches",
            f"channel STRING, batch_id BIGINT, {summary_schema}",
        )
        self.last_batches = MergeTable(
            spark,
            f"{output}/state/last_batches",
            f"channel STRING, position BIGINT, {summary_schema}",
            ["channel"],
            _get_latest_batch_per_channel,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "channel",
            "seq",
            F.lit(1).alias("position"),
            *(F.col("seq").alias(name) for name in ("first_seq", "last_seq")),
            *(
                F.col(counter).alias(total)
                for counter, total in zip(COUNTERS, TOTAL_COLUMNS)
            ),
        )

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        with cached(self.last_batches.lookup(batch_df.select("channel"))) as state_df:
            with cached(
                self._summarise(batch_df.unionByName(state_df, True))
            ) as summaries_df:
                is_newly_complete = (F.col("position") % self.size == 0) & (
                    F.col("arrivals") > 0
                )
                # Write the state last, so on replay either it is unchanged or all writes have completed.
                self.batches.append(summaries_df.filter(is_newly_complete), epoch)
                self.last_batches.merge(
                    _get_latest_batch_per_channel(summaries_df), epoch
                )
        self.last_batches.forget_history()

    def result(self) -> DataFrame:
        return self.batches.read()

    def _summarise(self, df: DataFrame) -> DataFrame:
        ordering = Ordering(df, ["seq"], ["channel"])
        return (
            ordering.running(df, sums={"position": F.col("position")})
            .groupBy(
                "channel",
                compute_batch_id(F.col("position"), self.size).alias("batch_id"),
            )
            .agg(
                F.count("seq").alias("arrivals"),
                F.max("position").alias("position"),
                F.min("first_seq").alias("first_seq"),
                F.max("last_seq").alias("last_seq"),
                *(F.sum(total).alias(total) for total in TOTAL_COLUMNS),
            )
        )


def _get_latest_batch_per_channel(batches: DataFrame) -> DataFrame:
    latest = F.max(F.struct("position", "first_seq", "last_seq", *TOTAL_COLUMNS)).alias(
        "last"
    )
    return batches.groupBy("channel").agg(latest).select("channel", "last.*")
