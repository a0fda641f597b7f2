"""Queries that publish to, consume from or audit the video message topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators import messages
from trendloom.session import make_temp_path
from trendloom.sources.inputs import read_table, stream_table
from trendloom.sources.topics import FolderTopic
from trendloom.streaming.producer import ReplayRecords
from trendloom.streaming.topic import (
    CategoryLeaderboard,
    DecodeMessages,
    TrendingHashtags,
    UpsertVideos,
)


def publish_video_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored records as JSON messages and return each payload with its ``seq``."""
    output_path = make_temp_path(spark, "replay")
    topic = FolderTopic(f"{output_path}/topic")
    ReplayRecords(spark, output_path, topic).catch_up(
        stream_table(spark, data_dir, "video_records")
    )
    seq = F.from_json("value", "seq BIGINT")["seq"]
    return topic.read(spark).select(seq.alias("seq"), F.col("value").alias("payload"))


def topic_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redeliveries, offset gaps, rejects, full batches and pending messages per partition."""
    return messages.compute_topic_health(read_table(spark, data_dir, "topic_messages"))


def stream_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic messages and decode each into a typed record or a rejection reason."""
    job = DecodeMessages(spark, make_temp_path(spark, "decoded"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).result()


def stream_upsert_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each video's latest title and counters from the topic."""
    job = UpsertVideos(spark, make_temp_path(spark, "upsert"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).result()


def stream_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and maintain the ten most frequent ASCII hashtags per hour."""
    job = TrendingHashtags(spark, make_temp_path(spark, "trending"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).result()


def stream_category_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a cumulative category ranking over the topic's full history."""
    job = CategoryLeaderboard(spark, make_temp_path(spark, "leaderboard"))
    return job.catch_up(stream_table(spark, data_dir, "topic_messages")).result()
