"""Queries over count-based and time-based windows."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.operators import batching, buckets, trailing
from trendloom.session import make_temp_path
from trendloom.sources.inputs import read_table, stream_table
from trendloom.streaming.windows import (
    BoundedTrailingTotals,
    ChannelBatches,
    SlidingTotals,
    SplitLateRecords,
)


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign records to batches of 25 in global arrival order and number each batch's rows."""
    return batching.count_batches(
        read_table(spark, data_dir, "video_records").select("seq")
    )


def trailing_hour_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trailing-hour totals across all channels as of each record."""
    return trailing.compute_trailing_totals(
        read_table(spark, data_dir, "video_records")
    )


def channel_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact trailing-hour totals per channel as of each record."""
    return trailing.compute_trailing_totals(
        read_table(spark, data_dir, "video_records"), ["channel"]
    )


def channel_bucket_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bucket estimates of the trailing-hour totals per channel as of each record."""
    estimates = buckets.compute_bucket_estimates(
        read_table(spark, data_dir, "video_records"), ["channel"]
    )
    return estimates.select("seq", "channel", *buckets.ESTIMATE_COLUMNS)


def bucket_estimate_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much the buckets underestimate the exact totals, by category and counter."""
    estimates = buckets.compute_bucket_estimates(
        read_table(spark, data_dir, "video_records"), ["category"]
    )
    return buckets.compute_estimate_error(estimates, ["category"])


def stream_channel_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each full batch of 25 streamed records per channel."""
    job = ChannelBatches(spark, make_temp_path(spark, "channel-batches"))
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()


def stream_sliding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals over one-hour sliding windows with a five-minute slide interval."""
    job = SlidingTotals(spark, make_temp_path(spark, "sliding"))
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()


def stream_split_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split off records more than ten minutes late and compute hourly totals from the rest."""
    job = SplitLateRecords(spark, make_temp_path(spark, "late"))
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()


def stream_bounded_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate trailing-hour category totals per record to within 10%, using logarithmic state."""
    job = BoundedTrailingTotals(spark, make_temp_path(spark, "bounded"))
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()
