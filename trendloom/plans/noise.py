"""Queries that add Laplace noise to the counters. They provide no privacy guarantee."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.operators import noise
from trendloom.operators.batching import BATCH_KEYS, full_batches
from trendloom.schemas import COUNTERS
from trendloom.sources.inputs import read_table


def batch_laplace_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add Laplace noise to the counters, drawing one sample per batch and counter."""
    batches = full_batches(read_table(spark, data_dir, "video_records"))
    return noise.add_batch_noise(
        batches.select("batch_id", "seq", *COUNTERS), BATCH_KEYS
    )


def row_laplace_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add independent Laplace noise to each counter value and clamp negative results to zero."""
    return noise.add_row_noise(
        read_table(spark, data_dir, "video_records").select("seq", *COUNTERS)
    )


def noisy_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare noisy and true daily view totals per category to show the loss of accuracy."""
    return noise.compute_noisy_category_totals(
        read_table(spark, data_dir, "video_records")
    )
