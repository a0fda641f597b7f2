"""Connected components using randomised contraction (Bögeholz, Brand and Todor, 2020).

Each iteration ranks the nodes randomly and maps every node to a representative: the lowest-ranked
among itself and its neighbours. This shrinks the graph by a constant factor in expectation, so the
number of iterations is logarithmic in graph size and independent of its diameter. High-degree
nodes (hubs) rank lowest, so their neighbours are merged into them in a single iteration.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.tags import lower_case
from trendloom.operators.hashtags import explode_hashtags
from trendloom.operators.joins import HotKeys, salted_join
from trendloom.session import checkpoint

# Switch to union-find in a single task once at most this many edges remain.
MAX_RESIDUAL_EDGES = 100_000


def find_connected_components(
    edges: DataFrame, residual_edges: int = MAX_RESIDUAL_EDGES
) -> DataFrame:
    """Map each ``node`` of the undirected edges ``(a, b)`` to its ``component`` representative."""
    edges = checkpoint(edges)
    mappings: list[DataFrame] = []
    while not mappings or edges.count() > residual_edges:
        mapping, edges = _contract_graph(edges, seed=len(mappings))
        mappings.append(mapping)

    components = edges.groupBy().applyInArrow(_union_find, mappings[-1].schema)
    for mapping in reversed(mappings):
        next_mapping = components.toDF("component", "later")
        components = salted_join(mapping, next_mapping, ["component"], "left").select(
            "node", F.coalesce("later", "component").alias("component")
        )
        components = checkpoint(components)
    return components


def find_shared_tag_components(
    records: DataFrame, residual_edges: int = MAX_RESIDUAL_EDGES
) -> DataFrame:
    """Return each video's component id (minimum video id) and size, linking videos by shared tags.

    Tags are case-insensitive and modelled as nodes, so a tag on n videos needs n edges, not n^2.
    """
    video_node = F.concat(F.lit("@"), "video_id")
    tag_node = F.concat(F.lit("#"), lower_case(F.col("hashtag")))
    edges = (
        explode_hashtags(records)
        .select(video_node.alias("a"), tag_node.alias("b"))
        .distinct()
    )
    video_components = checkpoint(
        records.select("video_id", video_node.alias("node"))
        .distinct()
        .join(find_connected_components(edges, residual_edges), "node", "left")
        .select("video_id", F.coalesce("component", "node").alias("component"))
    )
    component_stats = video_components.groupBy("component").agg(
        F.min("video_id").alias("component_id"), F.count("*").alias("component_size")
    )
    return salted_join(video_components, component_stats, ["component"]).drop(
        "component"
    )


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once and return the node-to-representative mapping and remaining edges."""
    hot_keys = {endpoint: HotKeys(edges, [endpoint]) for endpoint in "ab"}

    def rank_node(endpoint: str) -> Column:
        is_hub = hot_keys["a"].is_hot(endpoint) | hot_keys["b"].is_hot(endpoint)
        rank = F.when(~is_hub, F.xxhash64(F.lit(seed), endpoint))
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("name"))

    lowest_ranked = F.least(rank_node("a"), rank_node("b")).alias("lowest")
    candidates = edges.select(F.explode(F.array("a", "b")).alias("node"), lowest_ranked)
    mapping = checkpoint(
        candidates.groupBy("node").agg(F.min("lowest")["name"].alias("component"))
    )

    # Keep the original endpoints through both joins so that rows hash to different salts.
    for endpoint in "ab":
        edges = hot_keys[endpoint].join(
            edges, mapping.toDF(endpoint, f"new_{endpoint}")
        )
    endpoints = F.least("new_a", "new_b").alias("a"), F.greatest(
        "new_a", "new_b"
    ).alias("b")
    return mapping, checkpoint(
        edges.filter("new_a != new_b").select(*endpoints).distinct()
    )


def _union_find(edges: pa.Table) -> pa.Table:
    parent: dict = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for a, b in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        parent[find_root(a)] = find_root(b)
    nodes, node_type = list(parent), edges["a"].type
    return pa.table(
        {
            "node": pa.array(nodes, node_type),
            "component": pa.array(map(find_root, nodes), node_type),
        }
    )
