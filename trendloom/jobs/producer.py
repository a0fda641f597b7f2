"""Batch producer that publishes validated video records, keeping only first-seen hashtags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom import schemas
from trendloom.operators.ingest import (
    join_poll_details,
    build_category_dimension,
    normalize_videos,
)
from trendloom.operators.messages import encode_messages
from trendloom.operators.novelty import filter_hashtags
from trendloom.operators.ordering import Ordering
from trendloom.operators.responses import (
    DETAIL_COLUMNS,
    validate_details,
    parse_search_hits,
    rejected,
)
from trendloom.session import cached, checkpoint, run_concurrently
from trendloom.sources.seen_tags import ExactTagStore
from trendloom.sources.tables import AppendTable, SnapshotTable
from trendloom.sources.topics import IdempotentPublisher, Topic

HIT_KEY = ["search_seq", "hit_pos"]
POLLED_RECORD_SCHEMA = f"search_seq BIGINT, hit_pos INT, {schemas.RECORD_SCHEMA}"
REJECTED_HIT_SCHEMA = (
    "search_seq BIGINT, hit_pos INT, requested_id STRING, reject_reason STRING"
)


class Outbox:
    """Persists each load before it is sent and records a delivery receipt afterwards.

    This ensures that a retry after a crash resends identical data.
    """

    def __init__(self, spark: SparkSession, output: str, topic: Topic) -> None:
        self.records = AppendTable(spark, f"{output}/outbox", POLLED_RECORD_SCHEMA)
        self.tags = ExactTagStore(spark, f"{output}/seen_tags")
        self.publisher = IdempotentPublisher(spark, topic, f"{output}/receipts")

    def publish(self, records: DataFrame) -> None:
        """Remove previously published tags, then persist and send the records as one load."""
        load_ids = self.records.loads()
        # Recover from a possible crash between persisting the last load and recording its tags.
        for load_id in set(load_ids) - set(self.tags.table.loads()):
            self.tags.remember(self.records.read(load_id), load_id)
        with self.tags.new_tags(records, len(load_ids)) as new_tags:
            self.records.append(filter_hashtags(records, new_tags), len(load_ids))
        self.flush()

    def flush(self) -> None:
        """Send all stored loads that have no delivery receipt, oldest first."""
        for load_id in sorted(self.records.loads(), key=int):
            if not self.publisher.has_sent(load_id):
                self.publisher.send(
                    encode_messages(self.records.read(load_id)), load_id
                )


def rejected_hits(spark: SparkSession, output: str) -> SnapshotTable:
    """Return the table of unpublished search hits and their latest reject reasons."""
    return SnapshotTable(spark, f"{output}/rejected_hits", REJECTED_HIT_SCHEMA)


def produce_from_polls(
    category_responses: DataFrame,
    search_responses: DataFrame,
    detail_responses: DataFrame,
    topic: Topic,
    output: str,
) -> None:
    """Publish a record for each search hit with a valid detail response from the same poll.

    Other hits are written to ``rejected_hits`` with a reject reason. Reruns skip published hits,
    and process new polls as well as hits whose details have since arrived.
    """
    spark = search_responses.sparkSession
    outbox = Outbox(spark, output, topic)
    rejects = rejected_hits(spark, output)

    published = outbox.records.read()
    hits = checkpoint(
        parse_search_hits(search_responses).join(published, HIT_KEY, "left_anti")
    )
    last_seq = F.coalesce(published.agg(F.max("seq")).scalar(), F.lit(0))
    numbered_hits = Ordering(hits, HIT_KEY).running(
        hits.drop("ingest_ts"), sums={"seq": F.lit(1)}
    )
    enriched_hits = join_poll_details(
        numbered_hits.withColumn("seq", F.col("seq") + last_seq),
        validate_details(detail_responses),
        ["ingest_ts", *DETAIL_COLUMNS, *schemas.COUNTERS],
    )
    with cached(enriched_hits):
        records = normalize_videos(
            enriched_hits, build_category_dimension(category_responses), HIT_KEY
        )
        processed_keys = enriched_hits.select(HIT_KEY).union(published.select(HIT_KEY))
        prior_rejects = rejects.read().join(processed_keys, HIT_KEY, "left_anti")
        writes = [
            lambda: outbox.publish(records),
            lambda: rejects.save(
                prior_rejects.union(
                    rejected(enriched_hits).select(prior_rejects.columns)
                )
            ),
        ]
        run_concurrently(spark, writes)
