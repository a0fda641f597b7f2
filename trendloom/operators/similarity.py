"""LSH signatures, similar pairs and clusters for the hashtag vectors in each batch.

The distance between two single-element vectors is 0 if they share a slot and ``sqrt(a^2 + b^2)``
otherwise. Similar pairs can therefore be found exactly by grouping, without the false negatives of
an LSH join. Groups never span batches, so their size is bounded regardless of the table size.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, nested_literal
from trendloom.functions.tags import PLACEHOLDER_TAG
from trendloom.operators.features import NUM_SLOTS

# Clustering defaults: LSH parameters, the distance threshold for similar pairs, and the cluster id suffix.
HASH_TABLES = 3
BUCKET_LENGTH = 2.0
DISTANCE_THRESHOLD = 1.0
CLUSTER_SUFFIX = "_cluster"


def compute_lsh_signatures(
    features: DataFrame,
    seed: int = DEFAULT_SEED,
    num_tables: int = HASH_TABLES,
    bucket_length: float = BUCKET_LENGTH,
    num_slots: int = NUM_SLOTS,
) -> DataFrame:
    """Add ``projections`` onto seeded random unit vectors, and their bucket ids as ``hashes``."""
    directions = np.random.default_rng(seed).standard_normal((num_tables, num_slots))
    directions /= np.linalg.norm(directions, axis=1, keepdims=True)
    projections = [
        F.col("tfidf")
        * nested_literal(direction.tolist(), "ARRAY<DOUBLE>")[F.col("slot")]
        for direction in directions
    ]
    hashes = [
        F.floor(projection / bucket_length).cast("int") for projection in projections
    ]
    return features.withColumns(
        {"projections": F.array(projections), "hashes": F.array(hashes)}
    )


def similar_pairs(
    features: DataFrame,
    by: Sequence[str],
    columns: Sequence[str],
    threshold: float = DISTANCE_THRESHOLD,
    distinct: bool = False,
) -> DataFrame:
    """Return each batch's ordered row pairs with ``distance`` below ``threshold``, including self pairs.

    ``columns`` are selected from both sides and suffixed with ``_a`` or ``_b``. If ``distinct`` is
    set, rows are first deduplicated on those columns and their vector.
    """
    collect = F.collect_set if distinct else F.collect_list
    a, b = F.col("a"), F.col("b")
    distance = F.when(a["slot"] == b["slot"], 0.0).otherwise(
        _orthogonal_distance(a["tfidf"], b["tfidf"])
    )
    pair_columns = [
        F.col(side)[name].alias(f"{name}_{side}") for side in "ab" for name in columns
    ]
    return (
        _with_neighbourhood(features, by, threshold)
        .groupBy(*by, "neighbourhood")
        .agg(collect(F.struct("slot", "tfidf", *columns)).alias("members"))
        .withColumn("a", F.explode("members"))
        .withColumn("b", F.explode("members"))
        .select(*by, *pair_columns, distance.alias("distance"))
        .filter(F.col("distance") < threshold)
    )


def similar_videos(
    features: DataFrame, by: Sequence[str], threshold: float = DISTANCE_THRESHOLD
) -> DataFrame:
    """Return ``video_a``, ``video_b`` and their minimum ``distance`` for videos with similar vectors."""
    vectors = features.select(*by, F.col("video_id").alias("video"), "slot", "tfidf")
    pairs = similar_pairs(vectors, by, ["video"], threshold, distinct=True)

    # Distance is symmetric, so aggregate each pair in one order and then emit both orders.
    a, b = F.col("video_a"), F.col("video_b")
    min_distances = (
        pairs.filter(a.isNull() | (a <= b))
        .groupBy(*by, a, b)
        .agg(F.min("distance").alias("least"))
    )
    pair = F.struct(a, b)
    reversed_pair = F.struct(b.alias("video_a"), a.alias("video_b"))
    ordered_pairs = F.when(a.eqNullSafe(b), F.array(pair)).otherwise(
        F.array(pair, reversed_pair)
    )
    return min_distances.select(
        *by, F.inline(ordered_pairs), F.col("least").alias("distance")
    )


def build_hashtag_clusters(tags: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the sorted ``hashtags_in_cluster`` for each ``cluster_id`` in each batch.

    A cluster is named after the first video of a similar pair and contains that video's tags. Every
    occurrence is similar to itself, so the join to the pairs would filter nothing and is skipped.
    The placeholder tag gets its own cluster. To merge videos, use :func:`find_similarity_components`.
    """
    is_placeholder = F.col("hashtag") == PLACEHOLDER_TAG
    cluster_key = F.when(is_placeholder, PLACEHOLDER_TAG).otherwise(F.col("video_id"))
    return tags.groupBy(
        *by, F.concat(cluster_key, F.lit(CLUSTER_SUFFIX)).alias("cluster_id")
    ).agg(F.sort_array(F.collect_set("hashtag")).alias("hashtags_in_cluster"))


def find_similarity_components(
    features: DataFrame, by: Sequence[str], threshold: float = DISTANCE_THRESHOLD
) -> DataFrame:
    """Label each batch's videos with the minimum video id and size of their connected component."""

    def merge_components(components: Column, linked_videos: Column) -> Column:
        overlapping = F.filter(
            components, lambda videos: F.arrays_overlap(videos, linked_videos)
        )
        disjoint = F.filter(
            components, lambda videos: ~F.arrays_overlap(videos, linked_videos)
        )
        return F.concat(
            disjoint, F.array(F.array_union(F.flatten(overlapping), linked_videos))
        )

    empty_components = F.array().cast("ARRAY<ARRAY<STRING>>")
    return (
        _with_neighbourhood(features, by, threshold)
        .groupBy(*by, "neighbourhood")
        .agg(F.collect_set("video_id").alias("linked"))
        .groupBy(*by)
        .agg(
            F.aggregate(
                F.collect_set("linked"), empty_components, merge_components
            ).alias("components")
        )
        .select(*by, F.explode("components").alias("videos"))
        .select(
            *by,
            F.explode("videos").alias("video_id"),
            F.array_min("videos").alias("component_id"),
            F.size("videos").cast("bigint").alias("component_size"),
        )
    )


def _orthogonal_distance(weight_a: Column, weight_b: Column) -> Column:
    return F.sqrt(weight_a * weight_a + weight_b * weight_b)


def _with_neighbourhood(
    features: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Add a blocking key: similar vectors share a block, and each block is connected by similar pairs.

    A slot within the threshold of any other slot is also within the threshold of the batch's
    minimum-weight slot, so all such slots go into one block.
    """
    min_weight = F.min("tfidf").over(Window.partitionBy(*by))
    in_shared_block = _orthogonal_distance(F.col("tfidf"), min_weight) < threshold
    return features.withColumn(
        "neighbourhood", F.when(in_shared_block, -1).otherwise(F.col("slot"))
    )
