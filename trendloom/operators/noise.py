"""Laplace noise for counter columns.

This perturbs values but provides no privacy guarantee: there is no sensitivity bound or privacy
budget, and anyone who knows the seed can remove the noise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, random_laplace
from trendloom.functions.times import utc_day
from trendloom.schemas import COUNTERS

NOISE_SCALE = 1.0


def add_batch_noise(
    batches: DataFrame,
    by: Sequence[str],
    scale: float = NOISE_SCALE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``noisy_<counter>`` using one noise sample per batch and counter, without clamping."""
    return batches.withColumns(
        {
            f"noisy_{c}": F.col(c) + random_laplace(scale, seed, f"batch {c}", *by)
            for c in COUNTERS
        }
    )


def add_row_noise(
    records: DataFrame, scale: float = NOISE_SCALE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``noisy_<counter>`` using one noise sample per record and counter, clamping negatives to 0."""
    noisy_counters = {
        c: F.col(c) + random_laplace(scale, seed, f"row {c}", "seq") for c in COUNTERS
    }
    return records.withColumns(
        {
            f"noisy_{c}": F.greatest(value, F.lit(0.0))
            for c, value in noisy_counters.items()
        }
    )


def compute_noisy_category_totals(
    records: DataFrame, scale: float = NOISE_SCALE, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute noisy and actual view totals per day and category."""
    return (
        add_row_noise(records, scale, seed)
        .groupBy(utc_day("ingest_ts").alias("ingest_day"), "category")
        .agg(
            F.count("*").alias("records"),
            F.sum("views").alias("total_views"),
            F.sum("noisy_views").alias("noisy_views"),
        )
    )
