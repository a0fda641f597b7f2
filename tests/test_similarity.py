"""Tests for TF-IDF features, LSH signatures, connected components and nearest-neighbour search."""

import itertools
import math
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests import brute_force
from tests.support import assert_same_rows, create_df, load, record, collect_rows
from trendloom import schemas
from trendloom.operators import dense
from trendloom.operators.components import find_shared_tag_components
from trendloom.operators.dense import find_dense_similar_pairs
from trendloom.operators.features import compute_batch_tfidf
from trendloom.operators.neighbours import find_related_videos
from trendloom.operators.similarity import (
    build_hashtag_clusters,
    similar_videos,
    find_similarity_components,
)
from trendloom.plans import similarity
from trendloom.session import settings
from trendloom.sources.inputs import read_table


def test_small_batch_matches_hand_computed_values(spark):
    tags_by_seq = {1: ["MUSIC", "b"], 2: ["music"], 3: [], 4: ["none"]}
    features_df = compute_batch_tfidf(
        create_df(spark, (record(n, tags) for n, tags in tags_by_seq.items())),
        ["channel"],
    )
    weights = {
        row["token"]: (row["slot"], row["tfidf"]) for row in collect_rows(features_df)
    }
    assert weights["music"] == (70, pytest.approx(math.log(2)))
    assert weights["none"] == (31, pytest.approx(math.log(2)))
    assert weights["b"][1] == pytest.approx(math.log(3))

    pairs = collect_rows(
        similar_videos(features_df, ["channel"]).filter("video_a = 'v1'")
    )
    cross_slot_distance = pytest.approx(math.sqrt(2) * math.log(2))
    distances = {row["video_b"]: row["distance"] for row in pairs}
    assert distances == {
        "v1": 0,
        "v2": 0,
        "v3": cross_slot_distance,
        "v4": cross_slot_distance,
    }

    assert dict(build_hashtag_clusters(features_df, []).collect()) == {
        "v1_cluster": ["MUSIC", "b"],
        "v2_cluster": ["music"],
        "none_cluster": ["none"],
    }
    for threshold, expected_ids in [(1.0, ["v1"] * 4), (0.9, ["v1", "v1", "v3", "v3"])]:
        components_df = find_similarity_components(
            features_df, ["channel"], threshold
        ).orderBy("video_id")
        assert [
            row["component_id"] for row in collect_rows(components_df)
        ] == expected_ids


@pytest.mark.parametrize("threshold", [1.0, 2.0])
def test_video_pairs_match_brute_force_with_null_ids_duplicates_and_missing_tags(
    spark, threshold
):
    rng = random.Random(0)
    vocabulary = ["a", "A", "a", "b", "c", "", None]
    tag_lists = [
        None,
        [],
        [None],
        *(rng.choices(vocabulary, k=rng.randrange(4)) for _ in range(60)),
    ]
    video_ids = [None, "", "v1", "v2", "v3"]
    channels = [None, *"stuvwxyz"]
    records = [
        record(n, tags, video_id=rng.choice(video_ids), channel=rng.choice(channels))
        for n, tags in enumerate(tag_lists)
    ]
    features_df = compute_batch_tfidf(
        create_df(spark, records + records[:20]), ["channel"]
    )

    expected = {}
    for a, b in itertools.product(collect_rows(features_df), repeat=2):
        key = a["channel"], a["video_id"], b["video_id"]
        distance = 0.0 if a["slot"] == b["slot"] else math.hypot(a["tfidf"], b["tfidf"])
        if a["channel"] == b["channel"] and distance < expected.get(key, threshold):
            expected[key] = distance
    actual = similar_videos(features_df, ["channel"], threshold).collect()
    assert len(actual) == len(expected)
    assert {row[:3]: row.distance for row in actual} == pytest.approx(expected)
    assert similar_videos(features_df.limit(0), ["channel"], threshold).isEmpty()


def test_lsh_signatures_are_bucketed_projections_onto_unit_vectors(spark, given):
    rows = collect_rows(similarity.hashtag_lsh_signatures(spark, given))
    weights = brute_force.one_hot_tfidf([row["slot"] for row in rows]).sum(axis=1)
    assert [row["tfidf"] for row in rows] == pytest.approx(weights)
    assert all(
        row["hashes"] == [math.floor(p / 2) for p in row["projections"]] for row in rows
    )
    slot_coefficients = {
        (row["slot"], *(p / row["tfidf"] for p in row["projections"])) for row in rows
    }
    directions = np.array(sorted(slot_coefficients))[:, 1:].T
    assert directions.shape == (3, 100)
    assert np.linalg.norm(directions, axis=1) == pytest.approx(1)
    assert np.abs(directions @ directions.T - np.eye(3)).max() < 0.5


def test_tag_components_match_flood_fill(spark, data):
    expected = brute_force.tag_components(load(data, "video_records"))
    assert_same_rows(
        collect_rows(similarity.shared_tag_components(spark, data)), expected
    )


def test_graph_contraction_alone_resolves_long_chain_and_star(spark):
    chain_records = [record(n, [f"link{n}", f"LINK{n + 1}"]) for n in range(150)]
    star_records = [record(n, ["hub"]) for n in range(200, 300)]
    records = [
        *chain_records,
        *star_records,
        record(400, ["v1"]),
        record(401),
        record(402, None),
    ]
    result_df = find_shared_tag_components(create_df(spark, records), residual_edges=0)
    assert_same_rows(collect_rows(result_df), brute_force.tag_components(records))


def assert_exact_neighbours(result_df, records):
    rows_by_video = brute_force.group_rows(
        collect_rows(result_df), "video_id", lambda row: row["place"]
    )
    for video_id, distances in brute_force.neighbour_distances(records).items():
        rows = rows_by_video.pop(video_id, [])
        actual_distances = pytest.approx([row["distance"] for row in rows], abs=1e-6)
        assert sorted(distances.values())[:5] == actual_distances
        assert [distances.pop(row["neighbour_id"]) for row in rows] == actual_distances
        assert [row["place"] for row in rows] == list(range(1, len(rows) + 1))
    assert not rows_by_video


def test_related_videos_are_exact_nearest_neighbours(spark, data):
    assert_exact_neighbours(
        similarity.related_videos(spark, data), load(data, "video_records")
    )


@pytest.mark.parametrize("group_videos", [6, 40])
def test_related_videos_are_exact_with_skewed_tags(spark, group_videos):
    rng = random.Random(group_videos)

    def sample_skewed_tags(count):
        return [f"t{int(rng.paretovariate(0.7)) % 60}" for _ in range(count)]

    boilerplate_tags = [f"b{n}" for n in range(9)]
    tag_lists = [sample_skewed_tags(rng.randrange(6)) for _ in range(500)]
    tag_lists += [["t1", "t5", "copy"]] * 300
    tag_lists += [
        [*boilerplate_tags, f"own{n}", *sample_skewed_tags(1)] for n in range(100)
    ]
    tag_lists += [rng.sample(boilerplate_tags, 5) for _ in range(60)]
    tag_lists += [
        [f"w{n}" for n in rng.sample(range(22), size)] for size in range(10, 21)
    ]
    records = [record(n, [*tags, "everywhere"]) for n, tags in enumerate(tag_lists)]
    result_df = find_related_videos(
        create_df(spark, records), group_videos=group_videos, row_tags=15
    )
    assert_exact_neighbours(result_df, records)


def test_related_videos_are_exact_with_lower_bound_pruning(spark):
    rng = random.Random(0)
    vocabulary = [f"t{n}" for n in range(14)]
    tag_lists = [rng.sample(vocabulary, 7) for _ in range(500)]
    tag_lists += [[*rng.sample(vocabulary, 9), f"own{n}"] for n in range(2)]
    records = [record(n, tags) for n, tags in enumerate(tag_lists)]
    assert_exact_neighbours(
        find_related_videos(create_df(spark, records), group_videos=30), records
    )


def assert_close_pairs(result_df, embeddings, dimensions, min_recall):
    valid_vectors = {
        row["vec_id"]: vector
        for row in embeddings
        if len(vector := np.array(row["embedding"] or [], np.float32)) == dimensions
        and np.isfinite(vector).all()
    }
    vec_ids = list(valid_vectors)
    points = np.array(list(valid_vectors.values()), float)
    expected = {}
    for vec_id, point in zip(vec_ids, points):
        distances = np.linalg.norm(points - point, axis=1)
        expected.update(
            {(vec_id, vec_ids[n]): distances[n] for n in np.flatnonzero(distances < 1)}
        )
    rows = collect_rows(result_df)
    actual = {(row["vec_a"], row["vec_b"]): row["distance"] for row in rows}
    assert len(actual) == len(rows) and all((b, a) in actual for a, b in actual)
    assert np.allclose(
        list(actual.values()), [expected[pair] for pair in actual], rtol=0, atol=1e-12
    )
    missed_distances = [expected[pair] for pair in expected.keys() - actual.keys()]
    assert all(missed_distances) and len(missed_distances) <= (1 - min_recall) * sum(
        map(bool, expected.values())
    )


def test_dense_pairs_are_correct_and_symmetric_with_high_recall(spark, data):
    assert_close_pairs(
        similarity.dense_similar_pairs(spark, data), load(data, "embeddings"), 64, 0.95
    )


def test_dense_recall_is_high_just_below_distance_threshold(spark):
    rng = np.random.default_rng(0)
    points, offsets = rng.normal(size=(2, 1_500, 16))
    points = np.vstack(
        [points, points + 0.999 * offsets / np.linalg.norm(offsets, axis=1)[:, None]]
    )
    rows = [
        {"vec_id": n, "embedding": point} for n, point in enumerate(points.tolist())
    ]
    assert_close_pairs(
        find_dense_similar_pairs(create_df(spark, rows, schemas.EMBEDDING_SCHEMA), 16),
        rows,
        16,
        0.97,
    )


def test_dense_pairs_are_independent_of_tiling_and_partitioning(spark, awkward):
    embeddings_df = read_table(spark, awkward, "embeddings")
    tiled_df = find_dense_similar_pairs(embeddings_df.repartition(5), 64, block=30)
    assert_same_rows(
        collect_rows(tiled_df),
        collect_rows(find_dense_similar_pairs(embeddings_df, 64)),
    )


def make_bundle_batches(points, cells):
    columns = {
        "key": [b"%d" % index for index in range(len(points))],
        "embedding": pa.ListArray.from_arrays(
            np.arange(len(points) + 1) * 64, points.ravel()
        ),
        "cells": cells,
    }
    return iter(pa.table(columns).to_batches(10_000))


def profile_bundle_comparison(batches):
    """Return a bundle's pair count and the peak bytes Python and NumPy allocate to find the pairs."""
    tracemalloc.start()
    try:
        pair_count = sum(map(len, dense._compare_bundle(batches, 64, 1.0)))
        return pair_count, tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_dense_peak_memory_does_not_grow_with_pair_count():
    points = (
        np.random.default_rng(0).normal(scale=0.01, size=(2_000, 64)).astype(np.float32)
    )
    pair_count, peak_bytes = profile_bundle_comparison(
        make_bundle_batches(points, [[0]] * 2_000)
    )
    assert pair_count == math.comb(2_000, 2) and peak_bytes < 48 * 2**20


def test_dense_bundle_keeps_single_copy_of_vectors_in_memory():
    points = np.random.default_rng(0).normal(size=(100_000, 64)).astype(np.float32)
    pair_count, peak_bytes = profile_bundle_comparison(
        make_bundle_batches(points, [[index // 100] for index in range(100_000)])
    )
    assert pair_count == 0 and peak_bytes < 1.5 * points.nbytes


def test_dense_bundle_deduplicates_pairs_across_shared_cells():
    rng = np.random.default_rng(0)
    cells = [rng.permutation(30)[: rng.integers(1, 9)].tolist() for _ in range(600)]
    batches = make_bundle_batches(rng.normal(scale=0.01, size=(600, 64)), cells)
    actual = pa.Table.from_batches(dense._compare_bundle(batches, 64, 1.0)).to_pydict()
    expected = [
        tuple(sorted([b"%d" % a, b"%d" % b]))
        for a, b in itertools.combinations(range(600), 2)
        if set(cells[a]) & set(cells[b])
    ]
    assert sorted(zip(actual["a"], actual["b"])) == sorted(expected)


def test_dense_bundles_stay_small_when_cells_are_tiled(spark, monkeypatch):
    points = np.random.default_rng(0).normal(scale=0.01, size=(400, 16))
    rows = [
        {"vec_id": n, "embedding": point} for n, point in enumerate(points.tolist())
    ]
    original_bundled = dense._bundled
    bundle_sizes = []

    def record_bundle_sizes(assignments_df, count):
        bundled_df = original_bundled(assignments_df, count)
        bundle_sizes.extend(
            row["count"] for row in bundled_df.groupBy("bundle").count().collect()
        )
        return bundled_df

    monkeypatch.setattr(dense, "BUNDLE_VALUES", 100 * 16)
    monkeypatch.setattr(dense, "_bundled", record_bundle_sizes)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "32"}):
        pairs_df = find_dense_similar_pairs(
            create_df(spark, rows, schemas.EMBEDDING_SCHEMA), 16, block=20
        )
        assert_close_pairs(pairs_df, rows, 16, 1.0)
    assert np.median(bundle_sizes) <= 1.5 * 100
