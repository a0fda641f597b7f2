"""Group near-duplicate documents: banded MinHash, sequential Bayesian pruning, exact verification.

Identical texts are first deduplicated into one node. Nodes that share a band are candidates, but pairs
are never materialised. Instead, candidates are compared within *cells*, groups of bounded size. Each
cell prunes on signatures alone, joins in the text only for nodes that still have a candidate match,
and emits only the edges that merge two components.

1. Every node is assigned to one cell, along with nodes that have the same leader. This connects most
   groups, even one that holds a third of the corpus, at a cost linear in their size.
2. A bucket is unresolved if it still holds several components that have not been compared. It is split
   into blocks, and each pair of blocks is compared in a cell, unless both belong to the bucket's
   largest component.

As a result, every candidate pair is either compared or already connected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.llm.arrays import slice_by_bytes, unpack_binary
from trendloom.llm.corpus import map_groups, text_or_empty
from trendloom.llm.minhash import HASHES_PER_BAND, MinHash
from trendloom.operators.components import find_connected_components
from trendloom.operators.joins import Dimension, salted_join
from trendloom.session import checkpoint

# Approximate number of shingles per block. Each node counts as at least NODE_SHINGLES.
BLOCK_SHINGLES = 2**18
NODE_SHINGLES = 2**9
ANY_BAND = -1

CELL_ASSIGNMENT_SCHEMA = (
    "cell BIGINT, band INT, node BIGINT, component BIGINT, signature BINARY"
)
EDGE_SCHEMA = "a BIGINT, b BIGINT"


def near_duplicates(
    docs: DataFrame,
    minhash: MinHash | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    A document is represented by its set of word shingles, after lower-casing A to Z; a text shorter
    than one shingle becomes a single shingle. Documents are linked if their full sets meet the
    similarity threshold of ``minhash``. ``component_id`` is the smallest id in the connected
    component, and the document with that id is kept.

    Rows with a null or blank text or a null id are never linked and always kept. Rows that share an
    id are separate documents. Other columns are ignored, and empty input gives empty output.
    """
    return _with_components(docs, minhash or MinHash(), block_shingles).select(
        "doc_id",
        "n_shingles",
        "component_id",
        F.expr("doc_id <=> component_id").alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash | None = None) -> DataFrame:
    """Keep one row, with all its columns, from each group found by :func:`near_duplicates`.

    The row with the smallest id is kept, and ties are broken arbitrarily.
    """
    key_cols = ["doc_id", "digest"]
    grouped = _with_components(docs, minhash or MinHash(), BLOCK_SHINGLES)
    members = checkpoint(
        grouped.filter("component IS NOT NULL").groupBy("component", *key_cols).count()
    )
    leaders = members.groupBy("component").agg(
        F.min(F.struct(*key_cols)).alias("leader")
    )
    is_leader = F.struct(*key_cols) == F.col("leader")
    duplicates = salted_join(members, leaders, ["component"]).filter(
        ~is_leader | (F.col("count") > 1)
    )
    duplicates = Dimension(
        duplicates.select(*key_cols, is_leader.alias("once")), key_cols
    )

    flagged = duplicates.attach_to(
        docs.select(F.struct("*").alias("row"), "doc_id", _text_digest())
    )
    deduplicated = flagged.filter("once IS NULL").select("row")
    if not duplicates.rows.filter("once").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("once").dropDuplicates(key_cols).select("row")
        )
    return deduplicated.select("row.*")


def _with_components(
    docs: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return each row's id, digest, shingle count, ``component_id`` and, if linkable, ``component``."""

    @F.arrow_udf("n_shingles BIGINT, signature BINARY")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in slice_by_bytes(texts):
                yield minhash.sign(texts[chunk])

    signatures = docs.select(
        "doc_id", _text_digest(), compute_signatures("text").alias("signed")
    )
    signatures = checkpoint(signatures.select("doc_id", "digest", "signed.*"))
    nodes = checkpoint(
        signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest", "n_shingles", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    labels = _find_components(docs, nodes, minhash, block_shingles)
    labelled = checkpoint(
        _relabel_components(
            nodes.selectExpr("digest", "doc_id", "node AS component"), labels
        )
    )
    min_doc_ids = labelled.groupBy("component").agg(F.min("doc_id").alias("least"))
    by_digest = salted_join(labelled, min_doc_ids, ["component"]).select(
        "digest", "component", "least"
    )

    has_id = F.col("doc_id").isNotNull()
    return salted_join(
        signatures.drop("signature"), by_digest, ["digest"], "left"
    ).select(
        "doc_id",
        "digest",
        "n_shingles",
        F.when(has_id, F.col("component")).alias("component"),
        F.when(has_id, F.coalesce("least", "doc_id")).alias("component_id"),
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that shares a band with another node."""
    members = checkpoint(_find_candidate_buckets(nodes, minhash))
    primary_cells, first_pass_cells = _assign_leader_cells(members, block_shingles)
    candidates = checkpoint(nodes.join(primary_cells, "node", "left_semi"))

    node_lookup = Dimension(
        candidates.select("doc_id", "node", F.col("digest").alias("wanted")), ["doc_id"]
    )
    texts = node_lookup.attach_to(docs.select("doc_id", "text"), "inner").filter(
        _text_digest() == F.col("wanted")
    )
    texts = checkpoint(texts.select("node", "text").dropDuplicates(["node"]))

    def compute_components(cells: DataFrame) -> DataFrame:
        assignments = cells.join(candidates, "node").select(
            "cell", "band", "node", "component", "signature"
        )
        filtered = map_groups(
            assignments,
            "cell",
            lambda cell: _filter_by_signature(cell, minhash),
            CELL_ASSIGNMENT_SCHEMA,
        )
        return find_connected_components(
            map_groups(
                filtered.join(texts, "node"),
                "cell",
                lambda cell: _verify_candidates(cell, minhash),
                EDGE_SCHEMA,
            )
        )

    primary_cells = checkpoint(
        _relabel_components(primary_cells, compute_components(first_pass_cells))
    )
    second_pass_cells = _assign_unresolved_bucket_cells(
        members.join(primary_cells, "node"), block_shingles
    )
    return _relabel_components(
        primary_cells, compute_components(second_pass_cells)
    ).select("node", "component")


def _find_candidate_buckets(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return members of multi-node buckets, with bucket size (``crowd``) and smallest node (``leader``)."""
    bands = (
        F.substring("signature", i * HASHES_PER_BAND + 1, HASHES_PER_BAND)
        for i in range(minhash.bands)
    )
    members = nodes.select(
        "*", F.posexplode(F.array(*bands)).alias("band", "hashes")
    ).select(
        "node",
        "band",
        F.xxhash64("hashes").alias("bucket"),
        F.greatest("n_shingles", F.lit(NODE_SHINGLES)).alias("weight"),
    )
    buckets = members.groupBy("band", "bucket").agg(
        F.count("*").alias("crowd"), F.min("node").alias("leader")
    )
    return salted_join(members, buckets.filter("crowd > 1"), ["band", "bucket"])


def _assign_leader_cells(
    members: DataFrame, block_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Group nodes by their smallest leader; return each node's primary cell and all cell assignments.

    Two nodes are replicated to all of a leader's cells to connect them: the leader, and the node with
    the largest total bucket size, which is the most likely to be the original of the others.
    """
    node_leaders = checkpoint(
        members.groupBy("node").agg(
            F.min("leader").alias("leader"),
            F.max("weight").alias("weight"),
            F.sum("crowd").alias("crowd"),
        )
    )
    leader_groups = node_leaders.groupBy("leader").agg(
        F.ceil(F.sum("weight") / block_shingles).alias("blocks"),
        F.max(F.struct("crowd", "node"))["node"].alias("centre"),
    )
    cell_id = F.xxhash64("leader", F.pmod(F.xxhash64("node"), "blocks")).alias("cell")
    primary_cells = checkpoint(
        salted_join(node_leaders, leader_groups, ["leader"]).select(cell_id, "node")
    )
    replicas = leader_groups.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    ).select(
        F.xxhash64("leader", "block").alias("cell"),
        F.explode(F.array("leader", "centre")).alias("node"),
    )
    initial_component = {"component": F.col("node")}
    assignments = (
        primary_cells.union(replicas).distinct().withColumn("band", F.lit(ANY_BAND))
    )
    return primary_cells.withColumns(initial_component), assignments.withColumns(
        initial_component
    )


def _assign_unresolved_bucket_cells(
    members: DataFrame, block_shingles: int
) -> DataFrame:
    """Assign cells that cover every pair of bucket members not already compared or connected."""
    bucket_cols = ["band", "bucket"]
    component_stats = members.groupBy(*bucket_cols, "component").agg(
        F.sum("weight").alias("weight"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    unresolved_buckets = (
        component_stats.groupBy(*bucket_cols)
        .agg(
            (F.min("low") != F.max("high")).alias("is_scattered"),
            F.max(F.struct("weight", "component"))["component"].alias("largest"),
            F.ceil(F.max("weight") / block_shingles).alias("large_blocks"),
            F.ceil((F.sum("weight") - F.max("weight")) / block_shingles).alias(
                "small_blocks"
            ),
        )
        .filter("is_scattered AND small_blocks > 0")
    )

    # The blocks of the largest component are numbered after those of all other components.
    in_largest = F.col("component") == F.col("largest")
    small_blocks = F.col("small_blocks")
    large_blocks = F.col("large_blocks")
    node_hash = F.xxhash64("node")
    block = F.when(
        in_largest, small_blocks + F.pmod(node_hash, large_blocks)
    ).otherwise(F.pmod(node_hash, small_blocks))
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(in_largest, small_blocks).otherwise(small_blocks + large_blocks) - 1,
    )
    cell_id = F.xxhash64(
        *bucket_cols, F.least("own", "partner"), F.greatest("own", "partner")
    )
    return (
        salted_join(members, unresolved_buckets, bucket_cols)
        .select(
            *bucket_cols,
            "node",
            "component",
            block.alias("own"),
            F.explode(paired_blocks).alias("partner"),
        )
        .filter("own != partner")
        .select(cell_id.alias("cell"), "band", "node", "component")
    )


def _filter_by_signature(cell: pa.Table, minhash: MinHash) -> pa.Table:
    """Keep the rows that pass signature pruning against a row from another component."""
    signatures, components, band = _unpack_cell(cell)
    has_match = np.zeros(len(cell), bool)
    for row in range(len(cell)):
        if not has_match[row]:
            candidates = np.flatnonzero(components != components[row])
            candidates = minhash.survivors(signatures, row, candidates, band)
            has_match[candidates], has_match[row] = True, len(candidates) > 0
    return cell.filter(has_match)


def _verify_candidates(cell: pa.Table, minhash: MinHash) -> pa.Table:
    """Verify the cell's candidates on full shingle sets and return one edge per merged component."""
    signatures, components, band = _unpack_cell(cell)
    shingle_sets = minhash.shingle_sets(cell["text"].combine_chunks())
    labels = components.copy()
    rows = np.arange(len(cell))
    for row in rows[:-1]:
        candidates = np.flatnonzero((labels != labels[row]) & (rows > row))
        if len(candidates) and len(
            candidates := minhash.survivors(signatures, row, candidates, band)
        ):
            labels[np.isin(labels, labels[shingle_sets.similar(row, candidates)])] = (
                labels[row]
            )
    first_rows = np.unique(components, return_index=True)[1]
    relabelled_rows = first_rows[labels[first_rows] != components[first_rows]]
    return pa.table({"a": components[relabelled_rows], "b": labels[relabelled_rows]})


def _unpack_cell(cell: pa.Table) -> tuple[np.ndarray, np.ndarray, int]:
    signatures = unpack_binary(cell["signature"])[0].reshape(len(cell), -1)
    return signatures, cell["component"].to_numpy(), cell["band"][0].as_py()


def _relabel_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each row's ``component`` with its new label, if ``labels`` has one."""
    joined = df.join(labels.toDF("component", "name"), "component", "left")
    return joined.withColumn("component", F.coalesce("name", "component")).drop("name")


def _text_digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")
