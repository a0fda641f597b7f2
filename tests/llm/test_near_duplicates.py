"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import (
    document,
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, load, collect_rows
from trendloom.llm import near_duplicates as grouping
from trendloom.llm import queries
from trendloom.llm.arrays import unpack_binary
from trendloom.llm.minhash import MinHash, fewest_matches


def test_near_duplicate_groups_match_brute_force(spark, corpus):
    expected = brute_force.near_duplicate_groups(load(corpus, "documents"), 85)
    assert_same_rows(
        collect_rows(queries.near_duplicate_groups(spark, corpus)), expected
    )


def test_finds_all_matches_near_threshold_when_buckets_span_many_cells(spark):
    base_text = random_text(1, 200)
    edit_chain = [random_text(2, 200)]
    for seed in range(40):
        edit_chain.append(replace_random_words(edit_chain[-1], seed, 2 + seed % 3))
    words = random_text(3, 104).split()
    borderline = [" ".join(words[:n]) for n in (104, 89)] + [" ".join(words[16:])]
    texts = [
        *edit_chain,
        *borderline,
        *(replace_random_words(base_text, seed, 1 + seed % 4) for seed in range(80)),
    ]
    random.Random(0).shuffle(texts)
    rows = [document(i, text) for i, text in enumerate(texts)]

    expected = brute_force.near_duplicate_groups(rows, 85)
    assert 10 < sum(row["kept"] for row in expected) < len(rows) - 40
    result_df = grouping.near_duplicates(
        documents(spark, rows), MinHash(85), block_shingles=4_000
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_drop_near_duplicates_keeps_one_row_per_group_and_all_columns(spark):
    rows = edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = grouping.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns

    assignments = brute_force.near_duplicate_groups(rows, 80)
    expected = {
        str(row): row
        for row, assignment in zip(rows, assignments)
        if assignment["kept"]
    }
    assert_same_rows(collect_rows(deduplicated_df.select(*rows[0])), expected.values())


def test_skewed_bucket_has_bounded_cell_size_and_linear_work(spark):
    members_df = spark.range(20_000).select(
        F.col("id").alias("node"),
        *(
            F.lit(0).cast("long").alias(name)
            for name in ("band", "bucket", "leader", "crowd")
        ),
        F.lit(1_000).alias("weight"),
    )
    nodes_df, leader_cells_df = grouping._assign_leader_cells(members_df, 100_000)
    components_df = nodes_df.withColumn("component", F.least("node", F.lit(3)))
    unresolved_cells_df = grouping._assign_unresolved_bucket_cells(
        members_df.join(components_df, "node"), 100_000
    )
    for cells_df in (leader_cells_df, unresolved_cells_df):
        max_cell_size, total_rows = (
            cells_df.groupBy("cell").count().agg(F.max("count"), F.sum("count")).first()
        )
        assert max_cell_size < 160 and total_rows < 21_000


def test_pruning_keeps_similar_pairs_and_drops_lsh_candidates_far_below_threshold():
    minhash = MinHash(85)
    base_text = random_text(1, 400)
    texts = [
        base_text,
        *(replace_random_words(base_text, i, 6) for i in range(200)),
        *(replace_random_words(base_text, i, 28) for i in range(200)),
    ]
    minhash_output = minhash.sign(pa.array(texts))
    signatures = unpack_binary(minhash_output.field("signature"))[0].reshape(
        len(texts), -1
    )
    has_band_match = (
        (signatures == signatures[0])
        .reshape(len(texts), minhash.bands, -1)
        .all(axis=2)
        .any(axis=1)
    )
    assert has_band_match[201:].sum() > 20
    assert minhash.survivors(
        signatures, 0, np.arange(1, len(texts)), -1
    ).tolist() == list(range(1, 201))


@pytest.mark.parametrize("hashes", [32, 128])
def test_fewest_matches_agrees_with_posterior_threshold(hashes):
    similarity = np.linspace(0, 1, 200_001)

    def compute_posterior(matches: int) -> float:
        density = similarity**matches * (1 - similarity) ** (hashes - matches)
        return density[similarity >= 0.85].sum() / density.sum()

    min_matches = fewest_matches(hashes, 0.85, 1e-5)
    assert compute_posterior(min_matches - 1) < 1e-5 <= compute_posterior(min_matches)
