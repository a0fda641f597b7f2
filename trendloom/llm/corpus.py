"""Corpus table schemas and shared helpers, including column passthrough for the operators."""

import math
from collections.abc import Callable, Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.llm.arrays import run_offsets
from trendloom.session import (
    MAX_TASKS,
    make_temp_path,
    get_shuffle_partitions,
    estimate_task_count,
)
from trendloom.sources.files import escape_glob

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TASK_BYTES = 64 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table from ``data_dir`` with its declared schema.

    Embeddings use the file's schema instead, to preserve their precision.
    """
    reader = (
        spark.read if name == "embeddings" else spark.read.schema(TABLE_SCHEMAS[name])
    )
    return reader.parquet(f"{escape_glob(data_dir)}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def nest_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in columns.items())
    )


def unnest_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Undo :func:`nest_columns` and add ``result_cols``, replacing input columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def materialize_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared temporary directory and read it back.

    Unlike a checkpoint, the result supports column pruning, which benefits wide rows.
    """
    spark = df.sparkSession
    path = make_temp_path(spark, purpose)
    write_wide_parquet(df, path, "zstd")
    return spark.read.schema(df.schema).parquet(escape_glob(path))


def write_wide_parquet(df: DataFrame, path: str, compression: str) -> None:
    """Write Parquet with small row groups, since writers and readers each buffer one in memory."""
    df.write.option("parquet.block.size", 16 * 2**20).parquet(
        path, compression=compression
    )


def bottom_k_sample(
    df: DataFrame, sample_key: Column, k: int, n_rows: int
) -> DataFrame:
    """Sample up to ``k`` of ``n_rows`` rows, taking those with the lowest uniform ``sample_key``.

    A prefilter keeps the amount of data sent to a single task from growing with the input size.
    """
    return df.filter(sample_key * n_rows <= 2 * k).orderBy(sample_key).limit(k)


def estimate_num_partitions(spark: SparkSession, n_rows: int, size_bytes: int) -> int:
    """Estimate the number of partitions from the row count and total size in bytes."""
    partitions_by_size = max(
        math.ceil(size_bytes / TASK_BYTES),
        min(get_shuffle_partitions(spark), size_bytes // 2**20),
    )
    return min(MAX_TASKS, max(estimate_task_count(spark, n_rows), partitions_by_size))


def map_groups(
    df: DataFrame, key: str, kernel: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Group by the integer column ``key`` and apply ``kernel`` to each group.

    Like ``applyInArrow``, but sends groups to Python in batches, which suits many small groups.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            *groups, last_group = (
                table[start:stop]
                for start, stop in pairwise(run_offsets(table[key].to_numpy()))
            )
            if groups:
                yield from pa.concat_tables(
                    map(kernel, groups)
                ).combine_chunks().to_batches()
            pending_batches = last_group.to_batches()
        if pending_batches:
            yield from kernel(pa.Table.from_batches(pending_batches)).to_batches()

    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )
