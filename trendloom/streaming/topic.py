"""Streaming jobs that consume the video message topic and incrementally update tables and rankings."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom import schemas
from trendloom.functions.times import utc_hour
from trendloom.operators.hashtags import explode_ascii_hashtags
from trendloom.operators.leaderboards import rank_categories
from trendloom.operators.messages import MESSAGE_KEY, decode_messages
from trendloom.operators.ranking import LEADERBOARD_SIZE, top_k
from trendloom.operators.responses import accepted, rejected
from trendloom.operators.trailing import sum_counters
from trendloom.schemas import COUNTERS, UNKNOWN_CATEGORY, VIDEO_FIELDS
from trendloom.session import cached, run_concurrently
from trendloom.sources.tables import AppendTable, MergeTable, SnapshotTable
from trendloom.streaming.base import StreamJob
from trendloom.streaming.intake import DeliverySemantics

MESSAGE_DELIVERY = DeliverySemantics(
    position="msg_offset", scope="partition_id", repeats=True
)


def read_messages(stream_df: DataFrame, *columns: str) -> DataFrame:
    """Decode messages and select the message key, ``ingest_ts``, ``reject_reason`` and ``columns``."""
    reject_reason = F.coalesce(
        "reject_reason", F.when(F.col("ingest_ts").isNull(), "no_position")
    )
    return decode_messages(stream_df).select(
        *MESSAGE_KEY, "ingest_ts", reject_reason.alias("reject_reason"), *columns
    )


def rejected_messages(spark: SparkSession, output: str) -> AppendTable:
    """Return the dead-letter table of invalid messages, with their raw payload and reject reason."""
    schema = f"{schemas.MESSAGE_SCHEMA}, reject_reason STRING"
    return AppendTable(spark, f"{output}/rejected_messages", schema)


class DecodeMessages(StreamJob):
    """Decodes messages into typed ``records``, routing invalid ones to ``rejected_messages`` without failing."""

    delivery = MESSAGE_DELIVERY

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"partition_id BIGINT, msg_offset BIGINT, ingest_ts TIMESTAMP, {schemas.VIDEO_SCHEMA}"
        self.records = AppendTable(spark, f"{output}/records", schema)
        self.rejects = rejected_messages(spark, output)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return read_messages(stream_df, "payload", *VIDEO_FIELDS)

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        writes = [
            partial(self.records.append, accepted(batch_df), epoch),
            partial(self.rejects.append, rejected(batch_df), epoch),
        ]
        run_concurrently(self.spark, writes)

    def result(self) -> DataFrame:
        messages_df = self.records.read().unionByName(
            self.rejects.read(), allowMissingColumns=True
        )
        return messages_df.select(
            *MESSAGE_KEY, "ingest_ts", "reject_reason", *VIDEO_FIELDS
        )


class UpsertVideos(StreamJob):
    """Upserts each video's latest values into ``current_videos``. Late messages only add to ``sightings``."""

    delivery = MESSAGE_DELIVERY

    RECENCY = ("last_ts", *MESSAGE_KEY)
    VALUES = ("title", "channel", "category", *COUNTERS)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = (
            "video_id STRING, sightings BIGINT, last_ts TIMESTAMP, partition_id BIGINT, "
            f"msg_offset BIGINT, {schemas.to_ddl({name: VIDEO_FIELDS[name] for name in self.VALUES})}"
        )
        self.videos = MergeTable(
            spark, f"{output}/current_videos", schema, ["video_id"], self._combine
        )
        self.rejects = rejected_messages(spark, output)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return read_messages(stream_df, "payload", "video_id", *self.VALUES)

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        updates_df = accepted(batch_df).withColumns(
            {"last_ts": F.col("ingest_ts"), "sightings": F.lit(1)}
        )
        writes = [
            partial(self.videos.merge, self._combine(updates_df), epoch),
            partial(self.rejects.append, rejected(batch_df), epoch),
        ]
        run_concurrently(self.spark, writes)
        self.videos.forget_history()

    def result(self) -> DataFrame:
        return self.videos.read().select(
            "video_id", "last_ts", "sightings", *self.VALUES
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        combined_df = df.groupBy("video_id").agg(
            F.sum("sightings").alias("sightings"),
            F.max(F.struct(*self.RECENCY, *self.VALUES)).alias("latest"),
        )
        return combined_df.select("video_id", "sightings", "latest.*")


class TrendingHashtags(StreamJob):
    """Maintains each hour's top ``k`` ASCII hashtags in ``hourly_ranking``, counting all late messages."""

    delivery = MESSAGE_DELIVERY

    TAG = ["hour_start", "hashtag"]

    def __init__(
        self, spark: SparkSession, output: str, k: int = LEADERBOARD_SIZE
    ) -> None:
        super().__init__(spark, output)
        self.k = k
        schema = "hour_start TIMESTAMP, place INT, hashtag STRING, uses BIGINT"
        self.ranking = SnapshotTable(spark, f"{output}/hourly_ranking", schema)
        schema = "hour_start TIMESTAMP, hashtag STRING, uses BIGINT"
        self.counts = MergeTable(
            spark, f"{output}/state/counts", schema, self.TAG, self._latest
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return read_messages(stream_df, "hashtags")

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        tags_df = explode_ascii_hashtags(accepted(batch_df)).withColumn(
            "hour_start", utc_hour("ingest_ts")
        )
        uses_df = self.counts.lookup(tags_df.select(self.TAG)).union(
            tags_df.select(*self.TAG, F.lit(1))
        )
        with cached(
            uses_df.groupBy(self.TAG).agg(F.sum("uses").alias("uses"))
        ) as counts_df:
            # Counts only increase, so only already ranked or just updated tags can be in the top k.
            candidates_df = self._latest(
                counts_df.unionByName(self.ranking.read(before=epoch).drop("place"))
            )
            ranking_df = top_k(
                candidates_df, [F.desc("uses"), "hashtag"], self.k, ["hour_start"]
            )
            # Write the counts last, so on replay either they are unchanged or all writes have completed.
            self.ranking.save(ranking_df, epoch)
            self.counts.merge(counts_df, epoch)
        self.counts.forget_history()

    def result(self) -> DataFrame:
        return self.ranking.read()

    def _latest(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(self.TAG).agg(F.max("uses").alias("uses"))


class CategoryLeaderboard(StreamJob):
    """Maintains ``leaderboard``, which ranks all categories by their cumulative totals over the topic."""

    delivery = MESSAGE_DELIVERY

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        schema = f"category STRING, place INT, messages BIGINT, {schemas.COUNTER_TOTALS_SCHEMA}"
        self.leaderboard = SnapshotTable(spark, f"{output}/leaderboard", schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return read_messages(stream_df, "category", *COUNTERS)

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        category = F.coalesce("category", F.lit(UNKNOWN_CATEGORY)).alias("category")
        totals_df = (
            accepted(batch_df)
            .select(category, F.lit(1).alias("messages"), *COUNTERS)
            .union(self.leaderboard.read(before=epoch).drop("place"))
            .groupBy("category")
            .agg(F.sum("messages").alias("messages"), *sum_counters())
        )
        self.leaderboard.save(rank_categories(totals_df), epoch)

    def result(self) -> DataFrame:
        return self.leaderboard.read()
