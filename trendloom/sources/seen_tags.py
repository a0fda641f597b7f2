"""Exact and Bloom filter stores for deduplicating the hashtags a producer publishes."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.operators.bloom import (
    FILTER_SCHEMA,
    BloomFilters,
    select_filter_state,
    select_new_tags,
)
from trendloom.operators.novelty import get_first_occurrences
from trendloom.session import cached
from trendloom.sources.tables import MergeTable

INITIAL_LOAD_NAME = "start"


class ExactTagStore:
    """Stores every seen tag, so a new tag is never dropped as a false positive."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(
            spark, path, "hashtag STRING", ["hashtag"], lambda df: df.distinct()
        )

    def start_from(self, seen_df: DataFrame | None) -> None:
        """Seed the store with the ``hashtag`` column of earlier runs, unless already initialized."""
        if seen_df is not None and self.table.is_new():
            records = seen_df.select(
                F.lit(0).alias("seq"), F.array("hashtag").alias("hashtags")
            )
            self.remember(records, INITIAL_LOAD_NAME)

    def remember(self, records: DataFrame, load: str | int) -> None:
        """Mark the tags in a load of records as seen."""
        with self.new_tags(records, load):
            pass

    @contextmanager
    def new_tags(self, records: DataFrame, load: str | int) -> Iterator[DataFrame]:
        """Yield a load's unseen hashtags, with the ``seq`` and ``pos`` of their first occurrence.

        The tags are marked as seen only when the block exits without an error. If the load is
        redelivered, its tags are therefore either still unseen or already fully processed.
        """
        with cached(get_first_occurrences(records)) as tags_df:
            unseen_df = tags_df.join(
                self.table.lookup(tags_df.select("hashtag")), "hashtag", "left_anti"
            )
            yield unseen_df
            self.table.merge(unseen_df, load)


class BloomFilterTagStore(ExactTagStore):
    """Tracks seen tags in fixed-size Bloom filters, adding filters as they reach capacity.

    Uses about three bytes per tag. Duplicates are always detected, and false positives drop fewer
    than 0.1% of new tags, regardless of the total number of tags.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = MergeTable(
            spark, path, FILTER_SCHEMA, ["shards", "shard"], _get_latest_filters
        )

    @contextmanager
    def new_tags(self, records: DataFrame, load: str | int) -> Iterator[DataFrame]:
        with cached(get_first_occurrences(records)) as tags_df:
            fill_counts = dict(
                self.table.read().groupBy("shards").max("tags").collect()
            )
            layout = BloomFilters.with_room_for(tags_df.count(), fill_counts)
            filters = self.table.lookup(layout.needed(tags_df, fill_counts))
            with cached(layout.admit(tags_df, filters)) as updates_df:
                yield select_new_tags(updates_df)
                self.table.merge(select_filter_state(updates_df), load)


def _get_latest_filters(filters: DataFrame) -> DataFrame:
    agg_exprs = F.max("tags").alias("tags"), F.max_by("bits", "tags").alias("bits")
    return filters.groupBy("shards", "shard").agg(*agg_exprs)
