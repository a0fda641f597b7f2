"""Test multi-index hashing against a full scan of the hash codes and vectors."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import create_df, load, collect_rows
from trendloom.llm import nearest, queries
from trendloom.llm.arrays import ranges
from trendloom.llm.corpus import TABLE_SCHEMAS


def embeddings(spark, vectors):
    rows = [
        {"vec_id": i, "embedding": list(vector)} for i, vector in enumerate(vectors)
    ]
    return with_conflicting_columns(create_df(spark, rows, TABLE_SCHEMAS["embeddings"]))


def search_shard(vectors, k):
    """Return the first vector's top-k ids and scores from one shard of all vectors, with no Hamming radius limit."""
    projection = nearest.learn_projection(np.zeros((0, vectors.shape[1])), seed=1)
    codes = nearest._compute_hash_codes(vectors, projection)
    columns = {
        "vec_id": range(len(codes)),
        "embedding": list(vectors),
        "code": list(map(bytes, codes)),
    }
    shard = nearest._Shard(pa.table(columns), len(projection))
    return shard.nearest(
        0, vectors[0].astype(float), codes[0], k, np.full(181, nearest.CODE_BITS)
    )


def test_nearest_embeddings_ranks_by_exact_score_with_high_recall(spark, corpus):
    vectors = {}
    for row in load(corpus, "embeddings"):
        vector = np.array(row["embedding"] or [], float)
        if row["vec_id"] is not None and np.isfinite(vector).all() and vector.any():
            vectors[row["vec_id"]] = np.pad(vector, (0, 64 - len(vector)))
    results_by_query = defaultdict(list)
    for row in collect_rows(queries.nearest_embeddings(spark, corpus).orderBy("rank")):
        results_by_query[row["query_id"]].append(row)
    assert results_by_query.keys() == {vec_id for vec_id in vectors if vec_id % 20 == 0}

    hits = 0
    for query_id, rows in results_by_query.items():
        scores = {
            vec_id: (vector * vectors[query_id]).sum()
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        ranking = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        ids = [row["vec_id"] for row in rows]
        assert [row["rank"] for row in rows] == list(range(1, 21))
        assert ids == sorted(set(ids), key=ranking.index)
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[vec_id] for vec_id in ids], rel=1e-12
        )
        hits += len(set(ids) & set(ranking[:20]))
    assert hits >= 0.95 * 20 * len(results_by_query)


def test_probing_retrieves_exactly_the_codes_within_each_hamming_radius():
    rng = np.random.default_rng(0)
    bit_flips = rng.random(
        (3_000, nearest.SUBSTRINGS, nearest.SUBSTRING_BITS)
    ) < rng.random((3_000, 1, 1))
    query_code = rng.integers(
        2**nearest.SUBSTRING_BITS, size=nearest.SUBSTRINGS
    ).astype(np.uint16)
    codes = query_code ^ (bit_flips @ (1 << np.arange(nearest.SUBSTRING_BITS))).astype(
        np.uint16
    )
    true_distances = bit_flips.sum(axis=(1, 2))
    retrieved = []
    for radius, row_indices, distances in nearest.SubstringTables(codes).rings(
        query_code
    ):
        retrieved += row_indices.tolist()
        assert (distances == true_distances[row_indices]).all()
        assert sorted(retrieved) == np.flatnonzero(true_distances <= radius).tolist()
    assert len(retrieved) == len(codes)


@pytest.mark.parametrize("reach", [0, 5, 11, 12, 40, 66, 144])
def test_probes_one_additional_table_per_radius_increment(monkeypatch, reach):
    def spy_ranges(starts, counts):
        probe_counts.append(len(starts))
        return ranges(starts, counts)

    # Row n is at Hamming distance n, with the differing bits spread as evenly as possible across
    # substrings, so it is the last code at that distance to be found.
    table_indices = np.arange(nearest.SUBSTRINGS)
    probe_counts = []
    substring_distances = (
        np.arange(nearest.CODE_BITS + 1)[:, None] + table_indices[::-1]
    ) // nearest.SUBSTRINGS
    codes = (2**substring_distances - 1).astype(np.uint16)
    monkeypatch.setattr(nearest, "ranges", spy_ranges)
    probe_results = nearest.SubstringTables(codes).rings(codes[0], lambda: reach)
    assert [i for _, row_indices, _ in probe_results for i in row_indices] == list(
        range(reach + 1)
    )
    expected_counts = (
        math.comb(nearest.SUBSTRING_BITS, radius // nearest.SUBSTRINGS)
        for radius in range(reach + 1)
    )
    assert sum(probe_counts) == sum(expected_counts)


def test_only_top_candidates_are_scored_in_double_precision(monkeypatch):
    def spy_scores(vectors, vector):
        scored_counts.append(len(vectors))
        return vectors @ vector

    scored_counts = []
    monkeypatch.setattr(nearest, "_scores", spy_scores)
    ids, _ = search_shard(
        np.random.default_rng(0).normal(size=(4_000, 64)).astype(np.float32), k=5
    )
    assert len(ids) == 5 and sum(scored_counts) < 100


@pytest.mark.parametrize("precision", [np.float32, np.float64])
@pytest.mark.parametrize("scale", [1e-30, 1e-9, 1, 1e9, 1e30])
def test_rounding_preserves_top_k_among_duplicates_and_near_duplicates(
    precision, scale
):
    rng = np.random.default_rng(0)
    jitter = 1 + np.finfo(precision).eps * rng.integers(-1, 2, (300, 64))
    vectors = np.tile(scale * rng.normal(size=64) * jitter, (2, 1)).astype(precision)
    exact_scores = nearest._scores(vectors.astype(float), vectors[0].astype(float))
    expected_ids = sorted(range(1, len(vectors)), key=lambda i: (-exact_scores[i], i))[
        :9
    ]
    ids, scores = search_shard(vectors, k=9)
    assert (
        ids.tolist() == expected_ids
        and scores.tolist() == exact_scores[expected_ids].tolist()
    )


def test_learned_rotation_is_orthogonal_and_quantises_better_than_random():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(12, 32))[rng.integers(12, size=600)] + rng.normal(
        0, 0.2, (600, 32)
    )
    learned_rotation, random_rotation = (
        nearest.learn_projection(vectors, 1)[:, :32] for vectors in (sample, sample[:0])
    )
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(32), abs=1e-9)
    assert (
        np.abs(sample @ learned_rotation).sum()
        > 1.1 * np.abs(sample @ random_rotation).sum()
    )


def test_search_handles_sharding_ties_and_heavily_duplicated_vector(spark):
    vectors = np.random.default_rng(0).normal(size=(1_500, 200)) + 0.5
    vectors[::3] = vectors[0]
    index = nearest.build_index(embeddings(spark, vectors))
    query_df = index.rows.filter("vec_id < 60")
    results = collect_rows(index.search(query_df, k=5, shard_rows=200).orderBy("rank"))
    assert [row["vec_id"] for row in results if row["query_id"] == 6] == [
        0,
        3,
        9,
        12,
        15,
    ]
    assert index.measure_recall(query_df, k=10) >= 0.95


def test_search_returns_all_candidates_when_fewer_than_k_including_negative_scores(
    spark,
):
    embeddings_df = embeddings(spark, [[1.0, 0.0], [-1.0, 0.0], [0.0, 2.0]])
    result_df = (
        nearest.build_index(embeddings_df)
        .search(embeddings_df.filter("vec_id = 0"), k=20)
        .orderBy("rank")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (0, 1, 2, 0.0),
        (0, 2, 1, -1.0),
    ]


def test_search_ignores_invalid_rows_and_deduplicates_ids(spark):
    invalid_rows = [
        (None, [9.0, 9.0]),
        (4, None),
        (5, []),
        (6, [0.0]),
        (7, [9.0, None]),
        (8, [math.nan]),
    ]
    valid_rows = [
        (0, [1.0, 1.0]),
        (1, [5.0, 5.0]),
        (1, [1.0, 2.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0]),
    ]
    rows = (
        {"vec_id": vec_id, "embedding": vector}
        for vec_id, vector in invalid_rows + valid_rows
    )
    rows = create_df(spark, rows, TABLE_SCHEMAS["embeddings"])
    result_df = (
        nearest.build_index(rows)
        .search(rows.filter("vec_id % 4 = 0"), k=2)
        .orderBy("rank")
    )
    assert [tuple(row) for row in result_df.collect()] == [
        (0, 1, 1, 3.0),
        (0, 2, 2, 2.0),
    ]
    assert nearest.build_index(rows.limit(0)).search(rows, k=2).isEmpty()
