"""Streaming jobs that continuously publish records to a topic."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendloom.jobs.ingestion import rejected_responses
from trendloom.operators.ingest import (
    to_video_records,
    build_category_dimension,
    with_hashtags,
)
from trendloom.operators.messages import encode_messages
from trendloom.operators.novelty import filter_hashtags
from trendloom.operators.responses import accepted, validate_details, rejected
from trendloom.session import run_concurrently
from trendloom.sources.seen_tags import BloomFilterTagStore, ExactTagStore
from trendloom.sources.topics import IdempotentPublisher, Topic
from trendloom.streaming.base import StreamJob
from trendloom.streaming.intake import DeliverySemantics


class Producer(StreamJob):
    """Validates and enriches incoming detail responses, and publishes each hashtag once.

    Responses must arrive in ``seq`` order. Invalid ones go to ``rejected_responses`` and their tags are
    not marked as seen. On the first run, tags in ``seen`` are treated as already published. With
    ``compact``, tags are tracked only in Bloom filters, so false positives drop a few new tags.
    """

    delivery = DeliverySemantics(repeats=True, in_order="reject_reason IS NULL")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        category_responses: DataFrame,
        topic: Topic,
        seen: DataFrame | None = None,
        compact: bool = False,
    ) -> None:
        super().__init__(spark, output)
        self.categories = build_category_dimension(category_responses)
        self.publisher = IdempotentPublisher(spark, topic, f"{output}/receipts")
        self.rejects = rejected_responses(spark, output)

        exact_store = ExactTagStore(spark, f"{output}/state/tags")
        bloom_store = BloomFilterTagStore(spark, f"{output}/state/filters")
        self.tags, unused_store = (
            (bloom_store, exact_store) if compact else (exact_store, bloom_store)
        )
        if not unused_store.table.is_new():
            raise ValueError(
                f"{output} was started with compact={not compact}, and must go on so"
            )
        self.tags.start_from(seen)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_hashtags(validate_details(stream_df))

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        with self.tags.new_tags(accepted(batch_df), epoch) as new_tags_df:
            records_df = filter_hashtags(
                to_video_records(batch_df, self.categories), new_tags_df
            )
            writes = [
                partial(
                    self.publisher.send,
                    encode_messages(records_df.orderBy("seq")),
                    epoch,
                ),
                partial(self.rejects.append, rejected(batch_df), epoch),
            ]
            run_concurrently(self.spark, writes)
        self.tags.table.forget_history()


class ReplayRecords(StreamJob):
    """Publishes stored records unchanged, ordering each micro-batch by ``seq`` if ``sort`` is set."""

    caches_batches = False

    def __init__(
        self, spark: SparkSession, output: str, topic: Topic, sort: bool = False
    ) -> None:
        super().__init__(spark, output)
        self.publisher = IdempotentPublisher(spark, topic, f"{output}/receipts")
        self.sort = sort

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        self.publisher.send(
            encode_messages(batch_df.orderBy("seq") if self.sort else batch_df), epoch
        )
