"""Approximate tag deduplication in fixed space, using sharded Bloom filters (Bloom, 1970).

Duplicates are always dropped, but a false positive may also drop a new tag. Tags are hash-partitioned
into shards, each shard has one fixed-size filter, and only distinct tags are sent to a shard.

When a stream's filters fill up, they become read-only and a new generation with at least twice as
many shards is added (Almeida et al., 2007). A lookup checks one filter per generation. Each
generation has a slightly lower fill limit than the previous one, so the combined false positive
rate stays within that of a single full filter.
"""

import math
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.sources.tables import create_empty_df

# The number of tags each filter is sized for, and its false positive rate at that capacity.
FILTER_CAPACITY = 10_000
FALSE_POSITIVE_RATE = 0.001

# Leaves headroom in each shard for hash skew and error in the estimated tag count.
TARGET_LOAD_FACTOR = 0.8

# Generation n (0-based) gets fraction * (1 - fraction) ** n of the false positive budget.
INITIAL_ERROR_FRACTION = 0.25

# A filter's generation is identified by its shard count.
FILTER_SCHEMA = "shards BIGINT, shard BIGINT, tags BIGINT, bits BINARY"
FILTER_COLUMNS = ("shards", "shard", "tags", "bits")


@dataclass(frozen=True)
class BloomFilters:
    """Configuration for a set of sharded filters. Their state is stored as ``FILTER_SCHEMA`` rows."""

    shards: int
    capacity: int = FILTER_CAPACITY
    false_positive_rate: float = FALSE_POSITIVE_RATE

    @classmethod
    def sized_for(cls, distinct_tags: int) -> "BloomFilters":
        """Return a configuration with enough default-size filters to hold ``distinct_tags`` tags."""
        return cls(
            shards=max(
                1, math.ceil(distinct_tags / (FILTER_CAPACITY * TARGET_LOAD_FACTOR))
            )
        )

    @classmethod
    def with_room_for(
        cls, num_tags: int, max_loads: Mapping[int, int]
    ) -> "BloomFilters":
        """Return the generation to add ``num_tags`` tags to, creating one if needed.

        ``max_loads`` maps each generation's shard count to the tag count of its fullest filter.
        """
        latest = cls(max(max_loads, default=1))
        if max_loads and latest._has_room(
            num_tags, max_loads[latest.shards], len(max_loads) - 1
        ):
            return latest
        candidate = cls(2 * latest.shards) if max_loads else latest
        while not candidate._has_room(num_tags, 0, len(max_loads)):
            candidate = cls(2 * candidate.shards)
        return candidate

    @property
    def bits(self) -> int:
        """The number of bits per filter."""
        return math.ceil(
            -self.capacity * math.log(self.false_positive_rate) / math.log(2) ** 2
        )

    @property
    def probes(self) -> int:
        """The number of hash functions applied to each tag."""
        return math.ceil(self.bits / self.capacity * math.log(2))

    def needed(self, tags: DataFrame, generations: Iterable[int]) -> DataFrame:
        """Return the ``shards`` and ``shard`` keys of the filters these tags map to in each generation."""
        shards = F.explode(F.lit(list(generations)).cast("array<bigint>")).alias(
            "shards"
        )
        tag_shards = tags.select(self._shard().alias("shard")).distinct()
        return tag_shards.select(shards, "shard").withColumn(
            "shard", F.expr("shard % shards")
        )

    def admit(self, tags: DataFrame, filters: DataFrame | None = None) -> DataFrame:
        """Check distinct tags against the filters and insert new ones, ordered by ``seq`` and ``pos``.

        ``filters`` may include read-only generations. The result contains both the new tags and the
        updated filters; split them with :func:`select_new_tags` and :func:`select_filter_state`.
        """
        probes = (F.xxhash64(F.lit(probe), "hashtag") for probe in range(self.probes))
        probes = F.array(*(F.pmod(probe, F.lit(self.bits)) for probe in probes))
        filters = (
            create_empty_df(tags.sparkSession, FILTER_SCHEMA)
            if filters is None
            else filters
        )
        target_shards = F.explode(F.sequence("shard", F.lit(self.shards - 1), "shards"))
        tag_shards = tags.select(self._shard().alias("shard")).distinct()
        # Explode only the filter keys, so bit arrays are copied only to the shards that need them.
        shard_mapping = filters.select(
            "shards", F.col("shard").alias("own"), target_shards.alias("shard")
        )
        filter_state = filters.withColumnRenamed("shard", "own")
        matched_filters = shard_mapping.join(tag_shards, "shard").join(
            filter_state, ["shards", "own"]
        )

        df = tags.withColumns({"shard": self._shard(), "probes": probes})
        df = df.unionByName(matched_filters.drop("own"), allowMissingColumns=True)
        return df.groupBy("shard").applyInArrow(
            lambda shard: _update_shard(shard, self),
            df.drop("probes").schema.toNullable(),
        )

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("hashtag"), F.lit(self.shards))

    def _has_room(self, num_tags: int, max_load: int, generation: int) -> bool:
        error_rate = (
            self.false_positive_rate
            * INITIAL_ERROR_FRACTION
            * (1 - INITIAL_ERROR_FRACTION) ** generation
        )
        limit = (
            -self.bits / self.probes * math.log1p(-(error_rate ** (1 / self.probes)))
        )
        # The limit is far enough below capacity that hash skew cannot overfill a filter.
        return max_load + num_tags / self.shards <= limit


def select_new_tags(admit_result: DataFrame) -> DataFrame:
    """Return the tags that :meth:`BloomFilters.admit` identified as new."""
    return admit_result.filter(F.col("bits").isNull()).drop(*FILTER_COLUMNS)


def select_filter_state(admit_result: DataFrame) -> DataFrame:
    """Return the updated filter state from :meth:`BloomFilters.admit`."""
    return admit_result.filter(F.col("bits").isNotNull()).select(*FILTER_COLUMNS)


def _update_shard(shard: pa.Table, config: BloomFilters) -> pa.Table:
    tags = shard.filter(shard["bits"].is_null())
    tags = tags.sort_by([("seq", "ascending"), ("pos", "ascending")])
    probes = (
        tags["probes"].combine_chunks().flatten().to_numpy().reshape(-1, config.probes)
    )

    is_set = np.zeros(config.bits, bool)
    count = 0
    is_seen = np.zeros(len(tags), bool)
    for state in (
        shard.filter(shard["bits"].is_valid()).select(FILTER_COLUMNS).to_pylist()
    ):
        bits = np.unpackbits(
            np.frombuffer(state["bits"], np.uint8), count=config.bits
        ).astype(bool)
        is_seen |= bits[probes].all(axis=1)
        if state["shards"] == config.shards:
            is_set, count = bits, state["tags"]

    # Inserting a rejected tag would set no new bits. A tag is therefore new if and only if it is
    # the first to probe some unset bit, which avoids a loop over the tags.
    candidates = np.flatnonzero(~is_seen)
    probed_bits, first_probe = np.unique(probes[candidates], return_index=True)
    new_indices = candidates[
        np.unique(first_probe[~is_set[probed_bits]] // config.probes)
    ]
    is_set[probed_bits] = True

    new_state = (
        [config.shards],
        shard["shard"][:1],
        [count + len(new_indices)],
        [np.packbits(is_set).tobytes()],
    )
    tables = [
        tags.drop_columns("probes").take(new_indices),
        pa.table(dict(zip(FILTER_COLUMNS, new_state))),
    ]
    return pa.concat_tables(tables, promote_options="default")
