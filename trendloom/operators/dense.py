"""Euclidean similarity self-join of dense vectors using p-stable LSH (Datar et al., 2004).

Vectors are hashed into cells in several hash tables. Only vectors sharing a cell are compared,
using matrix multiplication within a task, and only pairs below the distance threshold are emitted.
Hash keys lengthen with the input size to keep cells small, and tables are added to maintain recall.
Identical vectors are deduplicated and oversized cells are split into tiles, so task size is
independent of cluster size. Cells are grouped into bundles, and each vector is shuffled once per
bundle along with its cell ids in that bundle. A task loads one bounded-size bundle at a time and
streams its output pairs in batches.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED
from trendloom.operators.joins import Dimension, salted_join, assign_tiles
from trendloom.operators.similarity import DISTANCE_THRESHOLD
from trendloom.session import checkpoint, get_shuffle_partitions

RECALL = 0.99
TUNING_VECTORS = 128

# Shuffling a vector costs on the order of a thousand comparisons. Smaller cells would reduce
# comparisons but require so many more hash tables that the search would be slower overall.
CELL_VECTORS = 4_096
BLOCK_VECTORS = 8_192
STRIP_VECTORS = 128
BUNDLE_VALUES = 2**24

# Other per-task memory limits: vector-to-cell assignments, buffered candidate pairs, and the
# vector elements gathered to compute their exact distances.
BUNDLE_VISITS = 2**20
PENDING_PAIRS = 2**16
BATCH_VALUES = 2**18

# The width of a hash bucket, in units of the distance threshold.
BUCKET_WIDTH = 3.0


@dataclass(frozen=True)
class HashLayout:
    """LSH parameters: the number of tables, hashes per key and cells per table."""

    tables: int
    hashes: int
    cells: int

    @classmethod
    def tuned(cls, size: int, distances: np.ndarray, recall: float) -> "HashLayout":
        """Tune a layout for ``size`` vectors from sample distances in units of the threshold."""
        far_distances = distances[distances > 1]
        far_collision_prob = (
            np.mean([_collision_probability(d) for d in far_distances])
            if len(far_distances)
            else 0.5
        )
        target_cells = max(2, math.ceil(size / CELL_VECTORS))
        num_hashes = math.ceil(
            math.log(target_cells) / -math.log(max(far_collision_prob, 1e-9))
        )
        num_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-_collision_probability(1.0) ** num_hashes)
        )
        return cls(num_tables, num_hashes, cells=8 * target_cells)


def find_dense_similar_pairs(
    embeddings: DataFrame,
    dimensions: int,
    threshold: float = DISTANCE_THRESHOLD,
    recall: float = RECALL,
    seed: int = DEFAULT_SEED,
    block: int = BLOCK_VECTORS,
) -> DataFrame:
    """Return ordered pairs ``(vec_a, vec_b)`` closer than ``threshold``, with their exact ``distance``.

    Only rows whose ``embedding`` has ``dimensions`` finite elements are included. Self pairs and
    identical vectors are always found; any other close pair has probability at least ``recall``.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_embeddings = embeddings.filter(
        (F.size("embedding") == dimensions) & is_finite
    ).select("vec_id", "embedding", F.unhex(F.md5(F.to_json("embedding"))).alias("key"))
    valid_embeddings = checkpoint(valid_embeddings)
    unique_vectors = checkpoint(
        valid_embeddings.select("key", "embedding").dropDuplicates(["key"])
    )

    close_pairs = _find_close_pairs(
        unique_vectors, dimensions, threshold, recall, seed, block
    )
    directions = (
        F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ("ab", "ba")
    )
    pairs = close_pairs.select(F.inline(F.array(*directions)), "distance").union(
        unique_vectors.select("key", "key", F.lit(0.0))
    )
    for side in "ab":
        vector_ids = valid_embeddings.select(
            F.col("key").alias(side), F.col("vec_id").alias(f"vec_{side}")
        )
        pairs = salted_join(vector_ids, pairs, [side])
    return pairs.select("vec_a", "vec_b", "distance")


def _find_close_pairs(
    vectors: DataFrame,
    dimensions: int,
    threshold: float,
    recall: float,
    seed: int,
    block: int,
) -> DataFrame:
    num_vectors = vectors.count()
    layout = HashLayout.tuned(
        num_vectors, _sample_distances(vectors, num_vectors) / threshold, recall
    )

    @F.arrow_udf("ARRAY<BIGINT>")
    def assign_cells(embedding: pa.Array) -> pa.Array:
        return _hash_to_cells(
            _to_matrix(embedding, dimensions) / threshold, layout, seed
        )

    def compare(bundle: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _compare_bundle(bundle, dimensions, threshold)

    hashed_vectors = checkpoint(vectors.withColumn("cells", assign_cells("embedding")))
    assignments = hashed_vectors.select("key", F.explode("cells").alias("cell"))
    cell_sizes = (
        assignments.groupBy("cell")
        .count()
        .withColumn("blocks", F.ceil(F.col("count") / block))
    )
    oversized_cells = Dimension(cell_sizes.filter(F.col("blocks") > 1), ["cell"])
    num_extra_assignments = (
        oversized_cells.rows.agg(F.sum(F.col("count") * (F.col("blocks") - 1))).first()[
            0
        ]
        or 0
    )
    if num_extra_assignments:
        hashed_vectors = _with_tiles(
            hashed_vectors, oversized_cells.attach_to(assignments)
        )

    num_partitions = get_shuffle_partitions(vectors.sparkSession)
    num_bundles = max(
        num_partitions,
        _estimate_bundle_count(
            num_vectors, dimensions, num_vectors * layout.tables + num_extra_assignments
        ),
    )
    return (
        _bundled(hashed_vectors, num_bundles)
        .withColumn("task", F.pmod("bundle", F.lit(num_partitions)).cast("int"))
        .repartitionById(num_partitions, "task")
        .groupBy("task", "bundle")
        .applyInArrow(compare, "a BINARY, b BINARY, distance DOUBLE")
        .groupBy("a", "b")
        .agg(F.min("distance").alias("distance"))
    )


def _with_tiles(placed: DataFrame, assignments: DataFrame) -> DataFrame:
    """Replace each vector's ``cells`` with its tile ids; a cell with null ``blocks`` is one tile."""
    tiles = assign_tiles("key", F.coalesce("blocks", F.lit(1)))
    tile_ids = F.transform(
        tiles, lambda tile: F.shiftrightunsigned(F.xxhash64("cell", tile), 1)
    )
    cells = assignments.groupBy("key").agg(
        F.flatten(F.collect_list(tile_ids)).alias("cells")
    )
    return placed.drop("cells").join(cells, "key")


def _estimate_bundle_count(size: int, dimensions: int, num_assignments: int) -> int:
    """Estimate the bundle count that keeps ``size`` vectors and their assignments within limits."""
    # A bundle stores each vector once, so if all vectors fit in one, only the assignment limit applies.
    bundles_for_values = (
        num_assignments * dimensions / BUNDLE_VALUES
        if size * dimensions > BUNDLE_VALUES
        else 0
    )
    return math.ceil(max(bundles_for_values, num_assignments / BUNDLE_VISITS))


def _bundled(placed: DataFrame, count: int) -> DataFrame:
    """Group cells into ``count`` bundles and emit a row per vector and bundle with its ``cells``."""
    bundles = F.array_distinct(F.transform("cells", lambda cell: cell % count))
    bundle_cells = F.filter("cells", lambda cell: cell % count == F.col("bundle"))
    replicated = placed.withColumn("bundle", F.explode(bundles))
    return replicated.select("key", "embedding", "bundle", bundle_cells.alias("cells"))


def _sample_distances(vectors: DataFrame, size: int) -> np.ndarray:
    """Return pairwise distances for a small hash-based sample, used for tuning and not filtering."""
    is_sampled = F.pmod(F.xxhash64("key"), F.lit(max(size, 1))) < TUNING_VECTORS
    sample = np.array(
        [row.embedding for row in sorted(vectors.filter(is_sampled).collect())]
    )
    first, second = np.triu_indices(len(sample), 1)
    return np.linalg.norm(sample[first] - sample[second], axis=-1).reshape(-1)


def _collision_probability(distance: float) -> float:
    """Return the single-hash collision probability at ``distance``, in units of the threshold."""
    ratio = BUCKET_WIDTH / distance
    boundary_correction = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - boundary_correction


def _to_matrix(embedding: pa.ListArray, dimensions: int) -> np.ndarray:
    return embedding.flatten().to_numpy().astype(np.float64).reshape(-1, dimensions)


def _hash_to_cells(points: np.ndarray, layout: HashLayout, seed: int) -> pa.ListArray:
    rng = np.random.default_rng(seed)
    cells = np.empty((len(points), layout.tables), dtype=np.int64)
    for table in range(layout.tables):
        projections = rng.standard_normal((points.shape[1], layout.hashes))
        buckets = np.floor(
            points @ projections / BUCKET_WIDTH + rng.random(layout.hashes)
        )
        multipliers = rng.integers(2**64, size=layout.hashes, dtype=np.uint64)
        keys = (buckets % 2**32).astype(np.uint64) @ multipliers >> 32
        cells[:, table] = table * layout.cells + keys % layout.cells
    offsets = np.arange(len(points) + 1, dtype=np.int32) * layout.tables
    return pa.ListArray.from_arrays(offsets, cells.ravel())


def _compare_bundle(
    bundle: Iterator[pa.RecordBatch], dimensions: int, threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield the distinct close pairs that share a cell in the bundle, with the smaller key first."""
    keys, points, rows, cells = _read_bundle(bundle, dimensions)
    ranks = pc.rank(keys).to_numpy()
    batch_size = math.ceil(BATCH_VALUES / dimensions)
    for pairs in _generate_candidate_pairs(points, rows, cells, threshold):
        pairs = np.where(ranks[pairs[0]] < ranks[pairs[1]], pairs, pairs[::-1])
        for start in range(0, pairs.shape[1], batch_size):
            first, second = pairs[:, start : start + batch_size]
            diffs = np.subtract(points[first], points[second], dtype=np.float64)
            distance = np.sqrt(sum(diff**2 for diff in diffs.T))
            batch = {
                "a": keys.take(first),
                "b": keys.take(second),
                "distance": distance,
            }
            yield pa.record_batch(batch).filter(distance < threshold)


def _read_bundle(
    bundle: Iterator[pa.RecordBatch], dimensions: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return a bundle's keys, unmodified vectors, and assignment rows and cells sorted by (row, cell)."""
    # Grow the buffer in place; concatenating batches at the end would hold every vector twice.
    buffer = bytearray()
    keys = []
    cells = []
    lengths = []
    for batch in bundle:
        values = batch["embedding"].flatten().to_numpy()
        buffer += values.data
        # Copy these columns, since a view would keep the whole batch in memory.
        keys.append(pa.concat_arrays([batch["key"]]))
        cells.append(batch["cells"].flatten().to_numpy().copy())
        lengths.append(batch["cells"].value_lengths().to_numpy())
    points = np.frombuffer(buffer, values.dtype).reshape(-1, dimensions)
    rows = np.repeat(np.arange(len(points)), np.concatenate(lengths))
    cells = np.concatenate(cells)
    return pa.concat_arrays(keys), points, rows, cells[np.lexsort((cells, rows))]


def _generate_candidate_pairs(
    points: np.ndarray, rows: np.ndarray, cells: np.ndarray, threshold: float
) -> Iterator[np.ndarray]:
    """Yield candidate row pairs in bounded batches, emitting each only for its first shared cell."""
    previous_cells = np.where(np.diff(rows, prepend=-1) == 0, np.roll(cells, 1), -1)
    order = np.argsort(cells, kind="stable")
    pending, num_pending = [], 0
    for cell_assignments in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
        for candidates in _prefilter_pairs(
            points[rows[cell_assignments]].astype(np.float64, copy=False), threshold
        ):
            assignment_pairs = cell_assignments[candidates]
            pending.append(
                rows[
                    assignment_pairs[
                        :, ~_share_earlier_cell(previous_cells, *assignment_pairs)
                    ]
                ]
            )
            num_pending += pending[-1].shape[1]
            if num_pending >= PENDING_PAIRS:
                yield np.hstack(pending)
                pending, num_pending = [], 0
    if num_pending:
        yield np.hstack(pending)


def _share_earlier_cell(
    previous: np.ndarray, first: np.ndarray, second: np.ndarray
) -> np.ndarray:
    """Check whether the rows of each same-cell assignment pair also share a cell with a lower id.

    ``previous`` holds each assignment's next lower cell id for the same row, or -1. Both rows'
    cells are scanned in descending order until they match or either row is exhausted.
    """
    shares_cell = np.zeros(len(first), bool)
    unresolved = np.arange(len(first))
    while len(unresolved):
        a, b = previous[first], previous[second]
        has_more = np.minimum(a, b) >= 0
        shares_cell[unresolved] = has_more & (a == b)
        should_continue = has_more & (a != b)
        unresolved = unresolved[should_continue]
        first = (first - (a > b))[should_continue]
        second = (second - (b > a))[should_continue]
    return shares_cell


def _prefilter_pairs(points: np.ndarray, threshold: float) -> Iterator[np.ndarray]:
    """Yield candidate index pairs i < j in chunks, using ``|a|^2 + |b|^2 - 2 * dot(a, b)``.

    This form of the squared distance is fast but loses precision, so a tolerance is applied.
    """
    squared_norms = (points * points).sum(axis=1) * (1 - 1e-12)
    ones = np.ones(len(points))
    right = np.column_stack([points, ones, squared_norms])
    for start in range(0, len(points), STRIP_VECTORS):
        chunk = slice(start, start + STRIP_VECTORS)
        left = np.column_stack([-2 * points[chunk], squared_norms[chunk], ones[chunk]])
        is_candidate = left @ right[start:].T <= threshold**2
        pairs = start + np.array(
            np.divmod(np.flatnonzero(is_candidate), len(points) - start)
        )
        yield pairs[:, pairs[0] < pairs[1]]
