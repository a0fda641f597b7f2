"""Mix sources to target weights with whole documents, as a subset-sum problem.

Each source is first repeated for as many full epochs as fit in its target. The remaining budget is
filled with one extra copy of some documents. Documents of equal length are interchangeable here, so
the solver runs on each source's length histogram and returns a quota per length. A source of n words
has fewer than sqrt(2n) distinct lengths, so even the largest histogram is small. A seeded ranking,
which splits skewed lengths across tasks, then selects the documents.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED
from trendloom.llm.corpus import (
    WORD_PATTERN,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from trendloom.operators.joins import Dimension
from trendloom.operators.ordering import Ordering
from trendloom.session import checkpoint, get_shuffle_partitions

# Approximate budget left to the knapsack solver; the rest is allocated proportionally across lengths.
KNAPSACK_BUDGET = 2**16

QUOTA_SCHEMA = "source STRING, size BIGINT, source_size BIGINT, target DOUBLE, epochs BIGINT, extra BIGINT"


def word_count() -> Column:
    """Return the number of words in ``text``."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, falling back to ``default``."""
    cases = (
        F.when(F.col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[source_index % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    scale: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute how many ``copies`` of each row to include in the mix.

    A total of ``scale`` times the corpus size is split across sources by ``weight``, an expression
    over a table with one row per ``source`` and its ``source_size``. Targets are capped at
    ``max_epochs`` times the source size, and the excess is redistributed to the other sources.
    ``size`` is the document length and defaults to the word count.

    Adds ``size``, ``source_size``, ``target`` and ``copies``, replacing columns of those names. Null is
    treated as a separate source. A null text has size 0, and such documents get one copy per full
    epoch of their source. Duplicate rows are separate documents, and empty input gives empty output.
    The result is deterministic.
    """
    size = word_count() if size is None else F.greatest(size, F.lit(0))
    sized_docs = checkpoint(
        nest_columns(
            docs,
            source=F.col("source").cast("string"),
            size=size.cast("long"),
            draw=F.xxhash64(F.lit(seed), "doc_id"),
            number=F.monotonically_increasing_id(),
        )
    )
    histogram = checkpoint(sized_docs.groupBy("source", "size").count())
    sources = histogram.groupBy("source").agg(
        F.sum(F.expr("size * count")).alias("source_size")
    )
    targets = source_targets(sources.withColumn("weight", weight), scale, max_epochs)

    def compute_source_quotas(target: pa.Table, source_histogram: pa.Table) -> pa.Table:
        return _compute_quotas(
            target.to_pylist()[0], source_histogram.sort_by("size"), seed
        )

    quotas = (
        targets.groupBy("source")
        .cogroup(histogram.groupBy("source"))
        .applyInArrow(compute_source_quotas, QUOTA_SCHEMA)
    )
    # A struct key makes the join null-safe, so a null source still matches.
    join_key = F.struct("source", "size")
    quotas = Dimension(
        quotas.withColumn("cell", join_key).drop("source", "size"), ["cell"]
    )

    num_tasks = get_shuffle_partitions(docs.sparkSession)
    ordering = Ordering(
        sized_docs, ["draw", "number"], by=["source", "size"], tasks=num_tasks
    )
    ranked = ordering.running(sized_docs, sums={"rank": F.lit(1)})
    copies = F.col("epochs") + (F.col("rank") <= F.col("extra")).cast("long")
    with_copies = quotas.attach_to(ranked.withColumn("cell", join_key)).withColumn(
        "copies", copies
    )
    return unnest_columns(with_copies, "size", "source_size", "target", "copies")


def expand_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a 1-based ``copy`` index."""
    copy_index = F.explode(F.sequence(F.lit(1), "copies"))
    return mixed.filter("copies > 0").withColumn("copy", copy_index)


def source_targets(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target``, iteratively redistributing the excess from capped sources."""
    sources = checkpoint(sources.withColumn("weight", F.greatest("weight", F.lit(0.0))))
    weight = F.col("weight")
    cap = F.col("source_size") * max_epochs
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > cap
        remaining_budget = scale * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_size_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_size_per_weight is None or next_size_per_weight <= size_per_weight:
            return sources.withColumn("target", F.least(weight * size_per_weight, cap))
        size_per_weight = next_size_per_weight


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the document count for each of the ascending ``sizes``, with a total closest to ``budget``."""
    selected = np.zeros_like(counts)
    total_size = int(sizes @ counts)
    carry = 0
    bulk_budget = max(0, budget - KNAPSACK_BUDGET)
    # Allocate the bulk budget proportionally, carrying the rounding remainder over to shorter lengths.
    for i in np.flatnonzero(sizes)[::-1]:
        size, count = int(sizes[i]), int(counts[i])
        carry += size * count * bulk_budget
        selected[i] = min(count, carry // (size * total_size))
        carry -= int(selected[i]) * size * total_size
    return selected + _solve_bounded_knapsack(
        sizes, counts - selected, budget - int(sizes @ selected), seed
    )


def _solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve the bounded knapsack problem, splitting each length's count into power-of-two items."""
    # The item that first reached each sum. Sums above twice the budget can never be the closest.
    backpointers = np.full(2 * budget + 1, -1, np.int32)
    backpointers[0], items = 0, []
    for i in np.random.default_rng(seed).permutation(np.flatnonzero(sizes)):
        remaining_count, quantity = int(counts[i]), 1
        while remaining_count and backpointers[budget] < 0:
            quantity = min(quantity, remaining_count)
            step = quantity * int(sizes[i])
            backpointers[step:][
                (backpointers[:-step] >= 0) & (backpointers[step:] < 0)
            ] = len(items)
            items.append((i, quantity))
            remaining_count = remaining_count - quantity
            quantity = 2 * quantity

    reachable_sums = np.flatnonzero(backpointers >= 0)
    selected = np.zeros_like(counts)
    remaining_sum = reachable_sums[np.argmin(abs(reachable_sums - budget))]
    while remaining_sum:
        i, quantity = items[backpointers[remaining_sum]]
        selected[i] += quantity
        remaining_sum -= quantity * sizes[i]
    return selected


def _compute_quotas(source: dict, histogram: pa.Table, seed: int) -> pa.Table:
    sizes = histogram["size"].to_numpy()
    counts = histogram["count"].to_numpy()
    epochs, budget = divmod(round(source["target"]), max(1, source["source_size"]))
    source_fields = {
        "source_size": source["source_size"],
        "target": source["target"],
        "epochs": epochs,
    }
    return pa.table(
        {
            "source": histogram["source"],
            "size": sizes,
            **{
                name: np.full(len(sizes), value)
                for name, value in source_fields.items()
            },
            "extra": fit_budget(sizes, counts, budget, seed),
        }
    )
