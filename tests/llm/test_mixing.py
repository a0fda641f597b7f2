"""Test source targets against iterative redistribution, and budget fitting against exhaustive subset search."""

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.llm.corpora import documents, edge_case_documents, with_conflicting_columns
from tests.support import assert_same_rows, load, collect_rows
from trendloom.llm import queries
from trendloom.llm.mixing import expand_copies, fit_budget, mix_sources, named_weights


def test_source_mix_meets_every_source_target(spark, corpus):
    rows, sizes = load(corpus, "documents"), Counter()
    for row in rows:
        row["size"] = len(brute_force.WORD_PATTERN.findall(row["text"] or ""))
        sizes[row["source"]] += row["size"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = brute_force.source_targets(
        sizes, dict(zip(sorted_sources, cycle([5, 2, 1]))), 1.5, 2
    )

    mixed_df = queries.source_mix(spark, corpus)
    expected = [
        {
            "doc_id": row["doc_id"],
            "size": row["size"],
            "source_size": sizes[row["source"]],
            "target": float(targets[row["source"]]),
        }
        for row in rows
    ]
    assert_same_rows(
        collect_rows(mixed_df.select("doc_id", "size", "source_size", "target")),
        expected,
    )

    sampled_sizes = Counter()
    for row in collect_rows(mixed_df):
        assert row["taken"] in (0, row["size"], 2 * row["size"])
        sampled_sizes[row["source"]] += row["taken"]
    for source, target in targets.items():
        subset_sum_bits = 1
        for row in rows:
            subset_sum_bits |= subset_sum_bits << row["size"] * (
                row["source"] == source
            )
        budget = target % sizes[source] if sizes[source] else 0
        min_error = min(
            abs(total - budget)
            for total, bit in enumerate(f"{subset_sum_bits:b}"[::-1])
            if bit == "1"
        )
        assert abs(sampled_sizes[source] - target) <= min_error + 1


@pytest.mark.parametrize("seed", range(20))
def test_fit_budget_finds_closest_subset_sum(seed):
    rng = random.Random(seed)
    sizes = np.array(sorted(rng.sample(range(200), 5)))
    counts = np.array([rng.randint(1, 5) for _ in sizes])
    budget = rng.randint(0, sizes @ counts)
    selected_counts = fit_budget(sizes, counts, budget, seed)
    min_error = min(
        abs(sizes @ candidate - budget)
        for candidate in product(*(range(n + 1) for n in counts))
    )
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(sizes @ selected_counts - budget) == min_error


def test_fit_budget_meets_large_budget_exactly_and_samples_lengths_uniformly():
    sizes = np.arange(1, 20_001)
    counts = 10**10 // sizes
    budget = int(sizes @ counts) * 3 // 10
    selected_counts = fit_budget(sizes, counts, budget, seed=1)
    assert sizes @ selected_counts == budget
    assert selected_counts / counts == pytest.approx(0.3, abs=1e-3)


def test_sampling_with_skewed_lengths_depends_on_seed_not_partitioning(spark):
    docs = spark.range(9_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 3 > 0, "web").alias("source")
    )

    def sample_documents(df, seed):
        mixed_df = mix_sources(
            df, named_weights({"web": 3, None: 1}), 0.5, size=F.lit(10), seed=seed
        )
        return {
            (row["doc_id"], row["source"])
            for row in collect_rows(expand_copies(mixed_df))
        }

    baseline = sample_documents(docs, 1)
    assert Counter(source for _, source in baseline) == {"web": 3_375, None: 1_125}
    assert (
        baseline
        == sample_documents(docs.repartition(5), 1)
        != sample_documents(docs, 2)
    )


def test_preserves_extra_columns_and_overwrites_output_columns(spark):
    docs = with_conflicting_columns(documents(spark, edge_case_documents()))
    rows = collect_rows(
        mix_sources(docs, named_weights({"books": 1}), scale=9, max_epochs=3)
    )
    assert len(rows) == len(edge_case_documents())
    assert {(row["rank"], row["a.b"], row["row"]) for row in rows} == {("extra",) * 3}
    assert all(row["copies"] == 3 * (row["source"] == "books") for row in rows)
