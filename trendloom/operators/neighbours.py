"""Exact k-nearest-neighbour search on hashtag TF-IDF vectors, without an all-pairs comparison.

A tag's ``mass`` is its squared weight, and a video's ``mass`` is its squared norm. The cosine
similarity of two videos is the total mass of their shared tags divided by the product of their
norms. Videos are grouped into cells of bounded size and scored by matrix multiplication, and each
task emits only the top matches per video. Cells are built as follows.

* Videos that differ only in tags unique to them form a ``family`` and rank all other videos
  identically. Only the few with the smallest norms are searched; the rest reuse their results.
* Prefix filtering assigns a video to the group of each tag that could be the rarest it shares with
  a neighbour. This excludes its most frequent tags, which cannot reach the similarity threshold on
  their own (Bayardo et al., 2007).
* Members of oversized groups are first scored against one block of videos with similar tags. The
  lowest of a member's top scores is its lower bound (``floor``). Members that cannot reach their
  group's minimum lower bound are pruned from it.
* In an oversized group, the best candidates that share no further tags are the members with the
  smallest norms. Other candidates are found by recursively splitting on the next shared tag.
* If splitting would replicate more rows than a tiled comparison, the group is tiled instead.

The rare videos with too many tags to shuffle as a single row are scored with a join on tag.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.tags import lower_case
from trendloom.operators.hashtags import explode_hashtags
from trendloom.operators.joins import Dimension, salted_join, assign_tiles
from trendloom.operators.ranking import top_k
from trendloom.session import checkpoint, get_shuffle_partitions

NUM_NEIGHBOURS = 5

# Slightly below 1, so floating-point error cannot admit pairs at a distance of exactly 1.
MAX_DISTANCE = 0.999999

MAX_GROUP_VIDEOS = 1_024
POOL_VIDEOS = 128
MAX_ROW_TAGS = 1_024
MATRIX_TAGS = 2_048

# Subtracted from lower bounds, so floating-point error cannot prune candidates that tie with one.
LOWER_BOUND_TOLERANCE = 1e-9

VECTOR_COLUMNS = ["video_id", "family", "mass", "tags"]
SCORE_SCHEMA = "family STRING, neighbour_id STRING, score DOUBLE"


def find_related_videos(
    records: DataFrame,
    k: int = NUM_NEIGHBOURS,
    max_distance: float = MAX_DISTANCE,
    group_videos: int = MAX_GROUP_VIDEOS,
    row_tags: int = MAX_ROW_TAGS,
) -> DataFrame:
    """Return up to ``k`` rows of ``place``, ``neighbour_id`` and ``distance`` per tagged video.

    Each video's vector is L2-normalized and covers the lower-cased tags of all its records.
    ``group_videos`` and ``row_tags`` limit the work per task and do not affect the distances.
    """
    min_cosine = max(0.0, 1 - max_distance**2 / 2)
    postings = checkpoint(_compute_tag_weights(records))
    wide_videos = postings.groupBy("video_id").count().filter(F.col("count") > row_tags)
    if wide_videos.isEmpty():
        pairs = _search_neighbours(postings, k, min_cosine, group_videos)
    else:
        wide_flags = Dimension(
            wide_videos.select("video_id", F.lit(True).alias("is_wide")), ["video_id"]
        )
        flagged_postings = wide_flags.attach_to(postings)
        pairs = _search_neighbours(
            flagged_postings.filter(F.isnull("is_wide")), k, min_cosine, group_videos
        )
        pairs = pairs.unionByName(_join_wide_videos(flagged_postings, min_cosine))
    distance = F.sqrt(F.greatest(2 - 2 * F.col("cosine"), F.lit(0.0)))
    candidates = pairs.withColumn("distance", distance).filter(
        (F.col("distance") < max_distance)
        & (F.col("video_id") != F.col("neighbour_id"))
    )
    neighbours = top_k(candidates, ["distance", "neighbour_id"], k, ["video_id"])
    return neighbours.select("video_id", "place", "neighbour_id", "distance")


def _compute_tag_weights(records: DataFrame) -> DataFrame:
    """Return each video's distinct tags with document frequency (``videos``) and squared IDF (``mass``)."""
    total_videos = records.agg(F.count_distinct("video_id")).scalar()
    tag = lower_case(F.col("hashtag")).alias("tag")
    postings = checkpoint(explode_hashtags(records).select("video_id", tag).distinct())
    tag_weights = (
        postings.groupBy("tag")
        .agg(F.count("*").alias("videos"))
        .withColumn("mass", F.log((total_videos + 1) / (F.col("videos") + 1)) ** 2)
    )
    return salted_join(postings, tag_weights.filter(F.col("mass") > 0), ["tag"])


def _search_neighbours(
    postings: DataFrame, k: int, min_cosine: float, group_videos: int
) -> DataFrame:
    tags_by_frequency = F.sort_array(F.collect_list(F.struct("videos", "tag", "mass")))
    shared_tags = F.filter("tags", lambda tag: tag["videos"] > 1)
    vectors = checkpoint(
        postings.groupBy("video_id")
        .agg(tags_by_frequency.alias("tags"))
        .withColumns({"mass": _squared_norm(F.col("tags")), "tags": shared_tags})
        .filter(F.size("tags") > 0)
        .withColumn("family", F.md5(F.to_json("tags.tag")))
    )
    # Keep k + 1 candidates throughout, because each video also matches itself.
    representatives = top_k(vectors, ["mass", "video_id"], k + 1, ["family"]).select(
        VECTOR_COLUMNS
    )
    scores = (
        _assign_cells(representatives, k + 1, min_cosine, group_videos)
        .repartition(get_shuffle_partitions(postings.sparkSession), "cell")
        .groupBy("cell")
        .applyInArrow(lambda cell: _score_cell(cell, k + 1, min_cosine), SCORE_SCHEMA)
        .groupBy("family", "neighbour_id")
        .agg(F.max("score").alias("score"))
    )
    family_neighbours = top_k(
        scores, [F.desc("score"), "neighbour_id"], k + 1, ["family"]
    )
    return salted_join(vectors.drop("tags"), family_neighbours, ["family"]).select(
        "video_id", "neighbour_id", (F.col("score") / F.sqrt("mass")).alias("cosine")
    )


def _assign_cells(
    vectors: DataFrame, k: int, min_cosine: float, max_group_size: int
) -> DataFrame:
    """Replicate vectors so that each shares a ``cell`` with every one of its nearest neighbours.

    For each group member, ``skipped`` holds the rarer tags that are not part of the group key, and
    ``later`` holds the remaining tags it may still share. ``copies`` is its replication factor from
    splitting. ``bar`` is a lower bound on the cosine similarity that any member of the group needs,
    and ``least_mass`` is a lower bound on the members' squared norms.
    """
    members = vectors.withColumns(
        {
            "group": F.lit(0),
            "skipped": F.slice("tags", 1, 0),
            "later": F.col("tags"),
            "copies": 1 / F.size("tags"),
            "bar": F.lit(min_cosine),
            "least_mass": F.lit(0.0),
        }
    )
    cells = []

    def add_cells(df: DataFrame, *keys: Column | str) -> None:
        cells.append(df.select(F.xxhash64(*keys).alias("cell"), *VECTOR_COLUMNS))

    while True:
        members = checkpoint(_split_groups(members))
        group_sizes = _count_group_members(members)
        total_size, largest_size = (
            group_sizes.agg(F.sum("size"), F.max("size")).fillna(0).first()
        )
        pool_keys = F.lit(len(cells)), F.pmod(
            "group", F.lit(math.ceil((total_size + 1) / POOL_VIDEOS))
        )
        if largest_size <= max_group_size:
            add_cells(members, *pool_keys)
            return reduce(DataFrame.union, cells)

        is_oversized = F.col("size") > max_group_size
        if "floor" not in members.columns:
            oversized = Dimension(
                group_sizes.filter(is_oversized), ["group"]
            ).attach_to(members, "inner")
            lower_bounds = _compute_lower_bounds(
                oversized, k, min_cosine, max_group_size
            )
            members = Dimension(lower_bounds, ["video_id"]).attach_to(members)
        members = _tighten_thresholds(members, max_group_size)
        stats = _summarize_oversized_groups(
            members, _count_group_members(members).filter(is_oversized), max_group_size
        )
        members = checkpoint(Dimension(stats, ["group"]).attach_to(members))
        add_cells(members.filter(F.isnull("blocks")), *pool_keys)
        # If all members share a skipped tag, another group already covers all their pairs.
        oversized = members.filter(~F.arrays_overlap("skipped", "common"))
        to_tile = oversized.filter("is_tiled")
        add_cells(
            to_tile.withColumn(
                "tile", F.explode(assign_tiles("video_id", to_tile.blocks))
            ),
            "group",
            "tile",
        )

        to_split = oversized.filter(~F.col("is_tiled"))
        lowest_norm_members = top_k(to_split, ["mass", "video_id"], k, ["group"])
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        add_cells(to_split, "group", F.pmod(F.xxhash64("video_id"), "blocks"))
        add_cells(lowest_norm_members.withColumn("block", block_ids), "group", "block")
        members = to_split.withColumn("later", F.array_except("later", "common"))
        members = members.drop("blocks", "common", "is_tiled")


def _count_group_members(members: DataFrame) -> DataFrame:
    return members.groupBy("group").agg(F.count("*").alias("size"))


def _split_groups(members: DataFrame) -> DataFrame:
    """Assign members to a subgroup per remaining tag, pruning those that cannot reach the threshold."""
    index = F.col("index")
    subgroup_columns = {
        "group": F.xxhash64("group", "next"),
        "skipped": F.concat("skipped", F.slice("later", 1, index)),
        "later": F.slice("later", index + 2, F.size("later")),
        "copies": F.col("copies") * F.size("later"),
    }
    exploded = members.select("*", F.posexplode("later.tag").alias("index", "next"))
    return (
        exploded.withColumns(subgroup_columns)
        .drop("index", "next")
        .filter(_can_reach_threshold())
    )


def _can_reach_threshold() -> Column:
    """Check whether the upper bound on a member's cosine similarity meets the group threshold.

    The bound assumes a candidate that shares every unskipped tag and has the smallest possible norm.
    """
    max_dot_product = _squared_norm(F.col("tags")) - _squared_norm(F.col("skipped"))
    return max_dot_product**2 >= F.col("bar") ** 2 * F.col("mass") * F.greatest(
        "least_mass", max_dot_product
    )


def _compute_lower_bounds(
    oversized: DataFrame, k: int, min_cosine: float, block_size: int
) -> DataFrame:
    """Compute a lower bound on the top-k similarities of videos with ``k`` matches in one block.

    Any block gives a valid bound (``floor``). Videos are sorted by tags, so those within a block
    become more similar as the table grows.
    """

    def score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for indices in np.array_split(
                np.arange(len(batch)), max(1, len(batch) // block_size)
            ):
                yield from _score_cell(
                    pa.table(batch.take(indices)), k, min_cosine
                ).to_batches()

    # Scores are keyed by family, so treat each video as its own family.
    videos = (
        oversized.select(VECTOR_COLUMNS)
        .dropDuplicates(["video_id"])
        .withColumn("family", F.col("video_id"))
    )
    videos = checkpoint(videos)
    num_partitions = min(
        max(1, videos.count() // block_size),
        get_shuffle_partitions(videos.sparkSession),
    )
    kth_scores = (
        videos.repartitionByRange(num_partitions, "tags")
        .sortWithinPartitions("tags")
        .mapInArrow(score_blocks, SCORE_SCHEMA)
        .groupBy(F.col("family").alias("video_id"))
        .agg(F.min("score").alias("score"), F.count("*").alias("partners"))
        .filter(F.col("partners") == k)
    )
    lower_bound = F.col("score") / F.sqrt("mass") - LOWER_BOUND_TOLERANCE
    return kth_scores.join(videos, "video_id").select(
        "video_id", lower_bound.alias("floor")
    )


def _tighten_thresholds(members: DataFrame, max_group_size: int) -> DataFrame:
    """Recompute each oversized group's bounds and prune members that cannot reach its threshold."""
    bounds = (
        members.groupBy("group")
        .agg(
            F.count("*").alias("size"),
            F.min(F.greatest("floor", "bar")).alias("new_bar"),
            F.min("mass").alias("new_least_mass"),
        )
        .filter(F.col("size") > max_group_size)
    )
    updated_bounds = {
        name: F.coalesce(f"new_{name}", name) for name in ("bar", "least_mass")
    }
    updated_members = (
        Dimension(bounds, ["group"]).attach_to(members).withColumns(updated_bounds)
    )
    return updated_members.select(members.columns).filter(_can_reach_threshold())


def _summarize_oversized_groups(
    members: DataFrame, group_sizes: DataFrame, max_group_size: int
) -> DataFrame:
    """Return each oversized group's number of ``blocks``, ``common`` tags and ``is_tiled`` flag."""
    oversized = Dimension(group_sizes, ["group"]).attach_to(members, "inner")
    common_tags = (
        oversized.select(
            "group", "size", F.explode(F.concat("skipped", "later")).alias("tag")
        )
        .groupBy("group", "size", "tag")
        .count()
        .filter(F.col("count") == F.col("size"))
        .groupBy("group")
        .agg(F.collect_list("tag").alias("common"))
    )
    return (
        oversized.groupBy("group")
        .agg(
            F.ceil(F.count("*") / max_group_size).alias("blocks"),
            F.avg("copies").alias("copies"),
            F.avg(F.size("later")).alias("width"),
        )
        .join(common_tags, "group", "left")
        .withColumn("common", F.coalesce("common", F.array()))
        .withColumn(
            "split_copies", F.col("copies") * (F.col("width") - F.size("common"))
        )
        .select(
            "group",
            "blocks",
            "common",
            F.expr("blocks <= split_copies").alias("is_tiled"),
        )
    )


def _score_cell(cell: pa.Table, k: int, min_cosine: float) -> pa.Table:
    """Return each member's top ``k`` matches, scored as the dot product divided by the match's norm."""
    _, unique_idx = np.unique(cell["video_id"].to_numpy(), return_index=True)
    cell = cell.take(unique_idx)
    tag_lists = cell["tags"].combine_chunks()
    tags = tag_lists.flatten()
    row_idx = tag_lists.value_parent_indices().to_numpy()
    squared_weights = tags.field("mass").to_numpy()
    col_idx = tags.field("tag").dictionary_encode().indices.to_numpy()

    dot_products = np.zeros((len(cell), len(cell)))
    for start in range(0, col_idx.max() + 1, MATRIX_TAGS):
        in_chunk = (col_idx >= start) & (col_idx < start + MATRIX_TAGS)
        weights = np.zeros((len(cell), col_idx[in_chunk].max() + 1 - start))
        weights[row_idx[in_chunk], col_idx[in_chunk] - start] = np.sqrt(
            squared_weights[in_chunk]
        )
        dot_products += weights @ weights.T

    norms = np.sqrt(cell["mass"].to_numpy())
    scores = dot_products / norms
    query_idx, neighbour_idx = np.nonzero(scores > min_cosine * norms[:, None])
    neighbour_idx = neighbour_idx[
        np.lexsort((-scores[query_idx, neighbour_idx], query_idx))
    ]
    is_top_k = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    query_idx = query_idx[is_top_k]
    neighbour_idx = neighbour_idx[is_top_k]
    return pa.table(
        {
            "family": cell["family"].take(query_idx),
            "neighbour_id": cell["video_id"].take(neighbour_idx),
            "score": scores[query_idx, neighbour_idx],
        }
    )


def _join_wide_videos(postings: DataFrame, min_cosine: float) -> DataFrame:
    """Score pairs that include a wide video, skipping videos whose norm is too small to match one."""
    squared_norms = postings.groupBy("video_id", "is_wide").agg(
        F.sum("mass").alias("total")
    )
    min_wide_squared_norm = squared_norms.filter("is_wide").agg(F.min("total")).scalar()
    candidates = squared_norms.filter(
        F.col("total") >= min_cosine**2 * min_wide_squared_norm
    ).drop("is_wide")
    candidate_postings = checkpoint(
        Dimension(candidates, ["video_id"]).attach_to(postings, "inner")
    )
    wide_postings = candidate_postings.filter("is_wide").select(
        "tag",
        F.col("video_id").alias("neighbour_id"),
        F.col("total").alias("wide_total"),
    )
    pairs = (
        salted_join(candidate_postings, wide_postings, ["tag"])
        .groupBy("video_id", "neighbour_id", "is_wide")
        .agg(
            F.sum(F.col("mass") / F.sqrt(F.col("total") * F.col("wide_total"))).alias(
                "cosine"
            )
        )
    )
    reversed_pairs = pairs.filter(F.isnull("is_wide")).select(
        "neighbour_id", "video_id", "cosine"
    )
    return pairs.drop("is_wide").union(reversed_pairs)


def _squared_norm(tags: Column) -> Column:
    return F.aggregate(tags["mass"], F.lit(0.0), lambda acc, x: acc + x)
