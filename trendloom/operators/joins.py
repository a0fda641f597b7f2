"""Join utilities that handle skewed keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import nested_literal
from trendloom.session import checkpoint, get_shuffle_partitions

MAX_HOT_KEYS = 1_000
SALTS_PER_TASK = 8
BROADCAST_BYTES = 16 * 2**20


class HotKeys:
    """Skewed join keys in ``rows`` and the number of salt buckets for each.

    Up to ``MAX_HOT_KEYS`` keys are detected in a single pass using a frequent-items sketch.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]) -> None:
        self.on = list(on)
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        max_keys = min(MAX_HOT_KEYS, 4 * num_partitions)
        top_keys = F.call_function(
            "approx_top_k", F.xxhash64(*on), F.lit(max_keys), F.lit(8 * max_keys)
        )
        key_counts, total_rows = (
            rows.coalesce(num_partitions).agg(top_keys, F.count("*")).first()
        )
        self.salts = {
            key: math.ceil(SALTS_PER_TASK * num_partitions * count / total_rows)
            for key, count in key_counts
            if count * max_keys > total_rows
        }

    def is_hot(self, *columns: str) -> Column:
        """Return a predicate that is true where the values of ``columns`` match a hot key."""
        return F.xxhash64(*columns).isin(list(self.salts))

    def join(self, facts: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner or left equi-join, salting the hot keys of ``facts`` across partitions.

        The salt is a hash of the whole row, so hot-key rows should be distinct. Matching rows in
        ``other`` are replicated for every salt; all remaining rows are shuffled once as usual. AQE
        still handles any residual skew, and broadcasts ``other`` if its runtime size is small.
        """
        if how not in ("inner", "left"):
            raise ValueError(f"a salted join is inner or left, not {how}")
        if not self.salts:
            return facts.join(other, self.on, how)
        salt_counts = F.map_from_arrays(
            nested_literal(list(self.salts), "ARRAY<BIGINT>"),
            nested_literal(list(self.salts.values()), "ARRAY<INT>"),
        )
        num_salts = F.when(
            self.is_hot(*self.on), salt_counts[F.xxhash64(*self.on)]
        ).otherwise(1)
        salted = facts.withColumn("_salt", F.pmod(F.hash(*facts.columns), num_salts))
        replicated = other.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        return salted.join(replicated, [*self.on, "_salt"], how).drop("_salt")


def salted_join(
    facts: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect the :class:`HotKeys` of ``facts`` and salt them in the join; ``facts`` is read twice."""
    return HotKeys(facts, on).join(facts, other, how)


class Dimension:
    """A lookup table, checkpointed and sized once. Joins are broadcast if it is small, else salted."""

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        broadcast_bytes: int = BROADCAST_BYTES,
    ) -> None:
        self.rows = checkpoint(rows)
        self.key = list(key)
        size_bytes = self.rows.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        self.is_small = (size_bytes or 0) <= broadcast_bytes

    def attach_to(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Enrich ``facts`` with the dimension's columns using a left or inner join."""
        if self.is_small:
            return facts.join(F.broadcast(self.rows), self.key, how)
        return salted_join(facts, self.rows, self.key, how)


def assign_tiles(row_key: Column | str, num_blocks: Column) -> Column:
    """Return a row's tile ids such that any two rows in its group share at least one tile.

    The group is hash-partitioned into ``num_blocks`` blocks and a tile is an unordered pair of
    blocks, so an all-pairs comparison of any size is split into pieces that each fit in a task.
    """
    row_block = F.pmod(F.xxhash64(row_key), num_blocks)
    return F.transform(
        F.sequence(F.lit(0), num_blocks - 1),
        lambda other_block: F.least(row_block, other_block) * num_blocks
        + F.greatest(row_block, other_block),
    )
