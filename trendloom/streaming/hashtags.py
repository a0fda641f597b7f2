"""Streaming jobs that detect first-seen and frequent hashtags in records ordered by ``seq``."""

import math
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendloom.functions.tags import lower_case
from trendloom.functions.times import DAY_SECONDS, period_number
from trendloom.operators.hashtags import explode_hashtags
from trendloom.operators.joins import HotKeys
from trendloom.operators.novelty import filter_hashtags
from trendloom.operators.ranking import top_k
from trendloom.schemas import RECORD_SCHEMA
from trendloom.session import cached, checkpoint, run_concurrently
from trendloom.sources.seen_tags import BloomFilterTagStore
from trendloom.sources.tables import AppendTable, SnapshotTable
from trendloom.streaming.base import ArrivalClock, StreamJob
from trendloom.streaming.intake import ORDERED_DELIVERY


def new_hashtags(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Emit each ``hashtag`` once in update mode, with ``seq``, ``pos`` and ``columns`` of its first use.

    Unlike ``dropDuplicates``, an aggregation selects the earliest row and pre-aggregates hot keys
    before the shuffle. It emits every tag updated by a micro-batch, so new tags are identified as
    those whose rows all have the same trigger timestamp.
    """
    return (
        explode_hashtags(stream_df)
        .withColumn("trigger_ts", F.current_timestamp())
        .groupBy("hashtag")
        .agg(
            F.min(F.struct("seq", "pos", *columns)).alias("first"),
            (F.min("trigger_ts") == F.max("trigger_ts")).alias("is_new"),
        )
        .filter("is_new")
        .select("hashtag", "first.*")
    )


class FirstSeenHashtags(StreamJob):
    """Appends each hashtag's first occurrence to ``new_hashtags``, with one state entry per tag."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "hashtag STRING, seq BIGINT, pos INT, video_id STRING, ingest_ts TIMESTAMP"
        )
        self.announced = AppendTable(spark, f"{output}/new_hashtags", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return new_hashtags(stream_df, "video_id", "ingest_ts")

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        self.announced.append(batch_df, epoch)

    def result(self) -> DataFrame:
        return self.announced.read()


class ExpiringSeenHashtags(StreamJob):
    """Emits a hashtag to ``announcements`` unless it was emitted less than ``ttl_seconds`` ago.

    The TTL is measured on the arrival clock, and expired tags are evicted from the state. A
    micro-batch takes one iteration for each TTL period it spans.
    """

    delivery = ORDERED_DELIVERY

    def __init__(
        self, spark: SparkSession, output: str, ttl_seconds: int = DAY_SECONDS
    ) -> None:
        super().__init__(spark, output)
        self.ttl_seconds = ttl_seconds
        schema = "seq BIGINT, pos INT, hashtag STRING, announced_ts TIMESTAMP"
        self.announced = AppendTable(spark, f"{output}/announcements", schema)
        self.remembered = SnapshotTable(spark, f"{output}/state/remembered", schema)
        self.clock = ArrivalClock(spark, f"{output}/state/clock")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "ingest_ts", "hashtags")

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        state_df = self.remembered.read(before=epoch)
        expiry = F.unix_micros("announced_ts") + self.ttl_seconds * 1_000_000
        timestamped_df = self.clock.advance(batch_df, epoch).withColumnRenamed(
            "clock", "announced_ts"
        )
        # A tag is emitted at most once per TTL period, so each period reduces to a min aggregation
        # by tag. A live micro-batch spans one or two periods.
        periods_df = timestamped_df.withColumn(
            "period", period_number("announced_ts", self.ttl_seconds)
        )
        hot_tags = HotKeys(explode_hashtags(batch_df), ["hashtag"])
        results: list[DataFrame] = []
        with cached(periods_df):
            period_ends = (
                periods_df.groupBy("period")
                .agg(F.unix_micros(F.max("announced_ts")))
                .collect()
            )
            for period, _ in sorted(period_ends):
                recent_df = reduce(DataFrame.unionByName, results[-1:], state_df)
                expiry_df = recent_df.groupBy("hashtag").agg(
                    F.max(expiry).alias("expiry")
                )
                tags_df = explode_hashtags(periods_df.filter(F.col("period") == period))
                results.append(
                    checkpoint(
                        _get_first_eligible_occurrences(
                            hot_tags.join(tags_df, expiry_df, "left")
                        )
                    )
                )

        emitted_df = reduce(DataFrame.unionByName, results)
        unexpired_df = emitted_df.unionByName(state_df).filter(
            expiry > max(period_ends)[1]
        )
        writes = [
            partial(self.announced.append, emitted_df, epoch),
            partial(self.remembered.save, unexpired_df, epoch),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        return self.announced.read()


def _get_first_eligible_occurrences(tags_df: DataFrame) -> DataFrame:
    is_eligible = F.col("expiry").isNull() | (
        F.unix_micros("announced_ts") >= F.col("expiry")
    )
    first = F.min(F.struct("seq", "pos", "announced_ts")).alias("first")
    return (
        tags_df.filter(is_eligible)
        .groupBy("hashtag")
        .agg(first)
        .select("hashtag", "first.*")
    )


class BloomFirstSeen(StreamJob):
    """Removes previously seen hashtags from records and appends the records to ``filtered_records``.

    Tags are tracked in fixed-size Bloom filters, seeded from ``seen`` on the first run. More filters
    are added as needed.
    """

    delivery = ORDERED_DELIVERY

    def __init__(
        self, spark: SparkSession, output: str, seen: DataFrame | None = None
    ) -> None:
        super().__init__(spark, output)
        self.records = AppendTable(spark, f"{output}/filtered_records", RECORD_SCHEMA)
        self.tags = BloomFilterTagStore(spark, f"{output}/state/filters")
        self.tags.start_from(seen)

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        with self.tags.new_tags(batch_df, epoch) as new_tags_df:
            self.records.append(filter_hashtags(batch_df, new_tags_df), epoch)
        self.tags.table.forget_history()

    def result(self) -> DataFrame:
        return self.records.read()


class FrequentHashtags(StreamJob):
    """Tracks heavy-hitter hashtags with ``1 / error`` counters, regardless of tag cardinality.

    Uses the mergeable Misra-Gries summary (Agarwal et al., 2012). Given N total occurrences, each
    count is underestimated by less than ``error * N``. The result therefore includes every tag with
    at least ``2 * error * N`` occurrences, and no tag with fewer than ``error * N``.
    """

    caches_batches = False

    def __init__(self, spark: SparkSession, output: str, error: float = 0.001) -> None:
        super().__init__(spark, output)
        self.error = error
        # The row with a null hashtag holds the exact total.
        self.summary = SnapshotTable(
            spark, f"{output}/summary", "hashtag STRING, uses BIGINT"
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return explode_hashtags(stream_df).select(
            lower_case(F.col("hashtag")).alias("hashtag")
        )

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        counts_df = (
            batch_df.rollup("hashtag")
            .agg(F.count("*").alias("uses"))
            .unionByName(self.summary.read(before=epoch))
            .groupBy("hashtag")
            .agg(F.sum("uses").alias("uses"))
        )
        # Keep the total row, the counters, and the next-highest count, which is subtracted from each counter.
        cutoff_rank = math.ceil(1 / self.error) + 2
        cutoff_count = F.max(
            F.when(F.col("place") == cutoff_rank, F.col("uses")).otherwise(0)
        )
        decrement = F.when(F.col("hashtag").isNull(), 0).otherwise(
            cutoff_count.over(Window.partitionBy())
        )
        top_df = top_k(
            counts_df, [F.desc("uses"), F.asc_nulls_first("hashtag")], cutoff_rank
        )
        self.summary.save(
            top_df.withColumn("uses", F.col("uses") - decrement).filter("uses > 0"),
            epoch,
        )

    def result(self) -> DataFrame:
        summary_df = self.summary.read()
        is_frequent = F.col("uses") >= self.error * F.col("total_uses")
        with_total_df = summary_df.withColumn(
            "total_uses", summary_df.agg(F.max("uses")).scalar()
        )
        return with_total_df.filter(F.col("hashtag").isNotNull() & is_frequent)
