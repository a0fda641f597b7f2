"""Nearest neighbours by inner product, using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

A vector's hash code is its sign bits under rotations learned by iterative quantisation (Gong and
Lazebnik, 2011). Codes are split into m substrings, each with its own hash table. Two codes less than
m * (d + 1) bits apart differ by at most d bits in some substring, so probing every table to radius d
retrieves all such codes.

A query widens its Hamming radius until a vector as close as its k-th best would fall inside with the
target probability, and the candidates are reranked on the original floats. Recall therefore holds on
any data, while the speedup depends on how much closer the neighbours are than the other vectors.

The index is hash-partitioned by id into shards of bounded size, which also spreads out duplicate
vectors. Each tile, a pair of one shard and one query block, is searched in its own task.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, uniform
from trendloom.llm.arrays import lengths_to_offsets, pack_binary, ranges, unpack_binary
from trendloom.llm.corpus import bottom_k_sample
from trendloom.session import MAX_TASKS, checkpoint

SUBSTRINGS = 12
SUBSTRING_BITS = 12
CODE_BITS = SUBSTRINGS * SUBSTRING_BITS
# Sentinel distance for a row that no probe has retrieved yet.
UNSEEN = np.iinfo(np.uint8).max

SAMPLE_ROWS = 4_096
ROTATION_STEPS = 20
SHARD_ROWS = 16_384
BLOCK_QUERIES = 4_096

# For norms between this value and its inverse, float32 products neither overflow nor underflow.
SAFE_LENGTH = 1e12

FOUND = "query_id BIGINT, vec_id BIGINT, score DOUBLE"


@dataclass(frozen=True)
class HashIndex:
    """The ``vec_id``, ``embedding`` and ``code`` of each valid row, and the projection used for hashing."""

    rows: DataFrame
    size: int
    projection: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        shard_rows: int = SHARD_ROWS,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` has the same columns as the indexed table and is cleaned the same way. A query never
        matches its own id. The score is the inner product in double precision; ties go to the smaller
        id. A true neighbour is found with a probability of about ``recall`` or more.
        """
        projection = self.projection
        radii = _hamming_radii(recall)

        def search_shard(
            shard: pa.Table, block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            index = _Shard(shard, len(projection))
            vectors = _to_matrix(block["embedding"], len(projection))
            for query in zip(
                block["vec_id"].to_numpy(),
                vectors,
                _compute_hash_codes(vectors, projection),
            ):
                yield index.nearest(*query, k, radii)

        return self._best_of_tiles(queries, k, shard_rows, search_shard)

    def exact_search(
        self, queries: DataFrame, k: int, shard_rows: int = SHARD_ROWS
    ) -> DataFrame:
        """Run the brute-force equivalent of :meth:`search`, used as ground truth to measure recall."""
        dim = len(self.projection)

        def search_shard(
            shard: pa.Table, block: pa.Table
        ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            ids = shard["vec_id"].to_numpy()
            vectors = _to_matrix(shard["embedding"], dim)
            for query_id, vector in zip(
                block["vec_id"].to_numpy(), _to_matrix(block["embedding"], dim)
            ):
                yield _top_k(
                    ids[ids != query_id], _scores(vectors, vector)[ids != query_id], k
                )

        return self._best_of_tiles(queries, k, shard_rows, search_shard)

    def measure_recall(self, queries: DataFrame, k: int, recall: float = 0.97) -> float:
        """Return the fraction of true neighbours that :meth:`search` finds, or 1 if there are none."""
        join_keys = ["query_id", "vec_id"]
        retrieved = self.search(queries, k, recall).select(
            *join_keys, F.lit(1.0).alias("found")
        )
        joined = self.exact_search(queries, k).join(retrieved, join_keys, "left")
        return joined.agg(F.coalesce(F.avg(F.zeroifnull("found")), F.lit(1.0))).first()[
            0
        ]

    def _best_of_tiles(
        self, queries: DataFrame, k: int, shard_rows: int, search_shard: Callable
    ) -> DataFrame:
        queries = checkpoint(_filter_valid_vectors(queries))
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_shards = max(1, math.ceil(self.size / shard_rows))
        num_blocks = max(
            math.ceil(queries.count() / BLOCK_QUERIES),
            math.ceil(parallelism / num_shards),
        )

        def replicate_to_tiles(
            df: DataFrame, is_query: bool, first_tile: Column, count: int, step: int
        ) -> DataFrame:
            tiles = F.sequence(first_tile, first_tile + (count - 1) * step, F.lit(step))
            return df.withColumn("is_query", F.lit(is_query)).withColumn(
                "tile", F.explode(tiles)
            )

        def search_tile(tile: pa.Table) -> pa.Table:
            is_query = tile["is_query"].to_numpy()
            shard = tile.filter(~is_query)
            block = tile.filter(is_query)
            results = list(search_shard(shard, block))
            return pa.table(
                {
                    "query_id": np.repeat(
                        block["vec_id"].to_numpy(), [len(ids) for ids, _ in results]
                    ),
                    "vec_id": np.concatenate(
                        [np.zeros(0, np.int64), *(ids for ids, _ in results)]
                    ),
                    "score": np.concatenate(
                        [np.zeros(0), *(scores for _, scores in results)]
                    ),
                }
            )

        id_hash = F.hash("vec_id")
        index_tiles = replicate_to_tiles(
            self.rows,
            False,
            F.pmod(id_hash, F.lit(num_shards)) * num_blocks,
            num_blocks,
            1,
        )
        query_tiles = replicate_to_tiles(
            queries, True, F.pmod(id_hash, F.lit(num_blocks)), num_shards, num_blocks
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (
            index_tiles.unionByName(query_tiles, allowMissingColumns=True)
            .repartitionById(min(MAX_TASKS, num_shards * num_blocks), "tile")
            .groupBy("tile")
            .applyInArrow(search_tile, FOUND)
            .select(
                "query_id",
                F.row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(F.col("rank") <= k)
        )


def build_index(
    vectors: DataFrame, sample_rows: int = SAMPLE_ROWS, seed: int = DEFAULT_SEED
) -> HashIndex:
    """Index all ``(vec_id, embedding)`` rows, using rotations learned from at most ``sample_rows`` rows.

    Rows with a null id are dropped, as are vectors that are null, empty or zero, or that contain a null
    or non-finite component. Duplicate ids keep their smallest vector. Shorter vectors are zero-padded.
    Other columns are ignored, and an empty index returns no results.
    """
    valid_vectors = checkpoint(_filter_valid_vectors(vectors))
    num_rows, dim = valid_vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = bottom_k_sample(
        valid_vectors, uniform(seed, "rotation", "vec_id"), sample_rows, num_rows
    ).toArrow()
    projection = learn_projection(_to_matrix(sample["embedding"], dim), seed)

    @F.arrow_udf("binary")
    def encode(embeddings: pa.Array) -> pa.Array:
        codes = _compute_hash_codes(_to_matrix(embeddings, dim), projection)
        return pack_binary(codes.ravel(), SUBSTRINGS * np.arange(len(codes) + 1))

    return HashIndex(
        checkpoint(valid_vectors.withColumn("code", encode("embedding"))),
        num_rows,
        projection,
    )


def learn_projection(sample: np.ndarray, seed: int) -> np.ndarray:
    """Learn a projection with one column per bit by iterative quantisation of the normalised sample.

    A code longer than the vector dimension uses several rotations, each randomly initialised.
    """
    rng = np.random.default_rng(seed)
    dim = sample.shape[1]
    normalised = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    normalised -= normalised.sum(axis=0) / max(1, len(sample))
    rotations = []
    for bit_offset in range(0, CODE_BITS, dim):
        rotation = np.linalg.qr(
            rng.normal(size=(dim, min(dim, CODE_BITS - bit_offset)))
        ).Q
        for _ in range(ROTATION_STEPS):
            # A small multiple of the previous rotation determines the axes the sample does not span.
            cross_covariance = (
                normalised.T @ np.sign(normalised @ rotation) + 1e-6 * rotation
            )
            u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
            rotation = u @ vt
        rotations.append(rotation)
    return np.hstack(rotations)


class SubstringTables:
    """One hash table per code substring, mapping each substring value to its row indices."""

    def __init__(self, codes: np.ndarray) -> None:
        self._words = np.ascontiguousarray(codes.view(np.uint64).T)
        self._tables = np.arange(SUBSTRINGS) << SUBSTRING_BITS
        slots = (codes + self._tables).ravel()
        rows = np.argsort(slots, kind="stable") // SUBSTRINGS
        # Probing accesses these arrays randomly, so a smaller memory footprint makes it faster.
        self._rows = rows.astype(np.min_scalar_type(len(codes)))
        self._counts = np.bincount(slots, minlength=SUBSTRINGS << SUBSTRING_BITS)
        self._starts = lengths_to_offsets(self._counts)
        popcounts = np.bitwise_count(np.arange(2**SUBSTRING_BITS))
        self._flips = [
            np.flatnonzero(popcounts == num_bits)
            for num_bits in range(SUBSTRING_BITS + 1)
        ]

    def rings(
        self, code: np.ndarray, reach: Callable[[], int] = lambda: CODE_BITS
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield increasing Hamming radii, each with its newly covered rows and their distances.

        ``reach`` is called before each step to get the maximum radius still needed.
        """
        query_slots = (code + self._tables)[:, None]
        query_words = code.view(np.uint64)[:, None]
        distances = np.full(self._words.shape[1], UNSEEN, np.uint8)
        for num_bits, flip_masks in enumerate(self._flips):
            # Each table probed with this many flipped bits widens the radius by one.
            min_distance = SUBSTRINGS * num_bits
            radius = min(min_distance + SUBSTRINGS - 1, reach())
            if radius < min_distance:
                return
            is_hit = self._probe(
                (query_slots[: radius - min_distance + 1] ^ flip_masks).ravel()
            )
            new_rows = np.flatnonzero(is_hit & (distances == UNSEEN))
            differing_bits = np.bitwise_count(
                self._words.take(new_rows, axis=1) ^ query_words
            )
            distances[new_rows] = differing_bits.sum(axis=0, dtype=np.uint8)
            rows = np.flatnonzero((distances >= min_distance) & (distances <= radius))
            yield radius, rows, distances[rows]

    def _probe(self, slots: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the rows stored in any of ``slots``."""
        is_hit = np.zeros(self._words.shape[1], bool)
        entries = ranges(self._starts.take(slots), self._counts.take(slots))
        is_hit[self._rows.take(entries).astype(np.intp)] = True
        return is_hit


class _Shard:
    def __init__(self, rows: pa.Table, dim: int) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.vectors = _to_matrix(rows["embedding"], dim)
        self.longest = np.linalg.norm(self.vectors, axis=1).max(initial=0)
        if rows["embedding"].type.value_type == pa.float32():
            self.vectors = self.vectors.astype(np.float32)
        self.tables = SubstringTables(
            unpack_binary(rows["code"], np.uint16)[0].reshape(-1, SUBSTRINGS)
        )

    def nearest(
        self,
        query_id: int,
        vector: np.ndarray,
        code: np.ndarray,
        k: int,
        radii: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        ids, scores, max_radius = self.ids[:0], np.zeros(0), CODE_BITS
        query_norm = np.linalg.norm(vector)
        max_score = max(self.longest * query_norm, np.finfo(float).tiny)
        for _, rows, _ in self.tables.rings(code, reach=lambda: max_radius):
            if not len(rows):
                continue
            # Keep k + 1 candidates, since one may be the query itself.
            rows = self._contenders(rows, vector, query_norm, k + 1)
            rows = rows[self.ids[rows] != query_id]
            new_scores = _scores(self.vectors[rows].astype(float, copy=False), vector)
            ids, scores = _top_k(
                np.append(ids, self.ids[rows]), np.append(scores, new_scores), k
            )
            if len(ids) == k and scores[-1] > 0:
                # No vector in the shard at a wider angle can beat the k-th best, regardless of its norm.
                max_angle = math.acos(min(1.0, scores[-1] / max_score))
                max_radius = int(radii[math.ceil(math.degrees(max_angle))])
        return ids, scores

    def _contenders(
        self, rows: np.ndarray, vector: np.ndarray, length: float, k: int
    ) -> np.ndarray:
        """Return the rows that could be in the top ``k``, using inner products in the stored precision."""
        is_safe = all(
            1 / SAFE_LENGTH < norm < SAFE_LENGTH for norm in (self.longest, length)
        )
        if len(rows) <= k or not is_safe:
            return rows
        approx_scores = self.vectors.take(rows, axis=0) @ vector.astype(
            self.vectors.dtype
        )
        # Upper bound on the rounding error between an approximate score and the final one.
        max_error = (
            (len(vector) + 2)
            * np.finfo(approx_scores.dtype).eps
            * self.longest
            * length
        )
        return rows[
            approx_scores >= np.partition(approx_scores, -k)[-k] - 2 * max_error
        ]


def _hamming_radii(recall: float) -> np.ndarray:
    """Return, per angle in degrees, the Hamming radius that covers a vector with probability ``recall``."""
    bits = np.arange(CODE_BITS + 1)
    flip_prob = np.arange(181)[:, None] / 180
    binomial_coeffs = np.array(
        [math.comb(CODE_BITS, n) for n in range(CODE_BITS + 1)], float
    )
    cdf = np.cumsum(
        binomial_coeffs * flip_prob**bits * (1 - flip_prob) ** (CODE_BITS - bits),
        axis=1,
    )
    return (cdf < recall).sum(axis=1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
    vec_id = F.col("vec_id").cast("long").alias("vec_id")
    return valid_vectors.groupBy(vec_id).agg(F.min("embedding").alias("embedding"))


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert embeddings to a matrix of doubles, truncating or zero-padding each row to ``dim``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=dim)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :dim]


def _compute_hash_codes(vectors: np.ndarray, projection: np.ndarray) -> np.ndarray:
    signs = (vectors @ projection > 0).reshape(-1, SUBSTRINGS, SUBSTRING_BITS)
    return (signs @ (1 << np.arange(SUBSTRING_BITS))).astype(np.uint16)


def _scores(vectors: np.ndarray, vector: np.ndarray) -> np.ndarray:
    # A matrix product may round differently from row to row, giving duplicate vectors unequal scores.
    return np.einsum("ij,j->i", vectors, vector)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(ids) > k:
        is_candidate = scores >= np.partition(scores, -k)[-k]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
