"""Topics of unkeyed UTF-8 JSON messages, backed by a directory or a message broker connector."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.sources.files import AtomicDirectory, escape_glob
from trendloom.sources.inputs import build_file_stream_reader
from trendloom.sources.tables import create_empty_df


class Topic(Protocol):
    """The publish/subscribe interface used by producers and consumers."""

    def publish(self, messages: DataFrame, load: str) -> None:
        """Publish the ``value`` column as a named load."""

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Return a stream of ``partition_id``, ``msg_offset``, ``ingest_ts`` and ``payload``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as JSON Lines files. Each load is published exactly once.

    A message's ``seq`` serves as its offset, so the directory should hold a single record source.
    Subscribers read at most ``max_files`` files per micro-batch, in publish order.
    """

    path: str
    max_files: int | None = None

    def publish(self, messages: DataFrame, load: str) -> None:
        """Write the ``value`` column as a named load, unless that load already exists."""
        topic_dir = AtomicDirectory(messages.sparkSession, self.path)
        topic_dir.write_once(
            f"load={load}", messages.write.format("text"), in_order=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all published messages into a ``value`` column."""
        if not AtomicDirectory(spark, self.path).exists():
            return create_empty_df(spark, "value STRING")
        return spark.read.text(escape_glob(self.path), recursiveFileLookup=True)

    def read_as(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all published messages and deserialize them with ``schema``."""
        parsed = F.from_json("value", schema, {"mode": "FAILFAST"})
        return self.read(spark).select(F.inline(F.array(parsed)))

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the directory as one partition, using each message's ``seq`` and ``ingest_ts``.

        A line without ``seq`` gets partition -1 and a null timestamp, so consumers reject it.
        """
        AtomicDirectory(spark, self.path).create()
        lines = build_file_stream_reader(spark, self.max_files).text(
            escape_glob(self.path), recursiveFileLookup=True
        )
        metadata = F.from_json("value", "seq BIGINT, ingest_ts TIMESTAMP")
        has_offset = F.col("seq").isNotNull()
        return lines.select("value", F.inline(F.array(metadata))).select(
            F.when(has_offset, 0).otherwise(-1).cast("bigint").alias("partition_id"),
            F.coalesce("seq", F.xxhash64("value")).alias("msg_offset"),
            F.when(has_offset, F.col("ingest_ts")).alias("ingest_ts"),
            F.col("value").cast("binary").alias("payload"),
        )


@dataclass(frozen=True)
class ConnectorTopic:
    """A topic accessed through Spark's Kafka connector, or any connector with the same schema.

    Pass servers, topic names and credentials in ``options``. The Kafka sink has at-least-once
    semantics, so retrying a failed load may produce duplicate messages.
    """

    options: Mapping[str, str] = field(repr=False)
    connector: str = "kafka"

    def publish(self, messages: DataFrame, load: str) -> None:
        """Publish the ``value`` column."""
        messages.write.format(self.connector).options(**self.options).mode(
            "append"
        ).save()

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the topic with the broker's partitions, offsets and timestamps."""
        stream = spark.readStream.format(self.connector).options(**self.options).load()
        return stream.select(
            F.col("partition").cast("bigint").alias("partition_id"),
            F.col("offset").alias("msg_offset"),
            F.col("timestamp").alias("ingest_ts"),
            F.col("value").alias("payload"),
        )


class IdempotentPublisher:
    """Publishes named loads to a topic, writing a commit marker for each so that it is not resent."""

    def __init__(self, spark: SparkSession, topic: Topic, markers_path: str) -> None:
        self.topic = topic
        self.receipts = AtomicDirectory(spark, markers_path)
        # Every job numbers its loads from 0, so a sender ID prevents name collisions in the topic.
        self.sender = hashlib.sha256(self.receipts.path.encode()).hexdigest()[:12]

    def has_sent(self, load: str | int) -> bool:
        """Return whether the load has been fully published."""
        return self.receipts.has(str(load))

    def send(self, messages: DataFrame, load: str | int) -> None:
        """Publish a load, unless it already has a commit marker."""
        if not self.has_sent(load):
            self.topic.publish(messages, f"{self.sender}-{load}")
            self.receipts.mark(str(load))
