"""Tests for idempotent writes and failure handling in append, snapshot and merge tables."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from trendloom.session import make_temp_path, run_concurrently, get_checkpoint_dir
from trendloom.sources.tables import AppendTable, MergeTable, SnapshotTable

SCHEMA = "key BIGINT, total BIGINT"


def rows(spark, num_keys, total=1):
    return spark.range(num_keys).select(
        F.col("id").alias("key"), F.lit(total).alias("total")
    )


def create_failing_df(spark):
    """Return a DataFrame whose evaluation fails only in the last task."""
    total = F.when(F.col("key") < 99, 1).otherwise(F.raise_error("disk on fire"))
    return rows(spark, 100).withColumn("total", total)


def read_sorted_rows(table, **options):
    return sorted(map(tuple, table.read(**options).collect()))


def create_sum_merge_table(spark, path, **options):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("total").alias("total"))

    return MergeTable(spark, path, SCHEMA, ["key"], sum_by_key, **options)


def test_unwritten_tables_are_empty_with_declared_schema(spark, output):
    tables = AppendTable(spark, output, SCHEMA), SnapshotTable(spark, output, SCHEMA)
    for table in (*tables, create_sum_merge_table(spark, output)):
        assert read_sorted_rows(table) == []
        assert table.read().dtypes == [("key", "bigint"), ("total", "bigint")]


def test_append_is_idempotent_per_load(spark, output):
    for load_id in ("a", "b", "a"):
        AppendTable(spark, output, SCHEMA).append(rows(spark, 1), load_id)
    table = AppendTable(spark, output, SCHEMA)
    assert (table.loads(), read_sorted_rows(table)) == (["a", "b"], [(0, 1), (0, 1)])
    assert read_sorted_rows(table, load="b") == [(0, 1)]


def test_failed_append_is_atomic_and_retryable(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    with pytest.raises(PySparkException, match="disk on fire"):
        table.append(create_failing_df(spark), "a")
    assert read_sorted_rows(table) == []
    table.append(rows(spark, 1), "a")
    assert read_sorted_rows(table) == [(0, 1)]


@pytest.mark.parametrize("load", ["../elsewhere", "a/b", "a*", "10:00"])
def test_append_rejects_load_names_with_path_or_glob_characters(spark, output, load):
    with pytest.raises(ValueError, match="name"):
        AppendTable(spark, output, SCHEMA).append(rows(spark, 1), load)


def test_table_path_may_contain_glob_characters(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/run [1]", SCHEMA)
    table.append(rows(spark, 1), "a")
    assert read_sorted_rows(table) == [(0, 1)]


def test_reads_latest_snapshot_before_given_epoch(spark, output):
    table = SnapshotTable(spark, output, SCHEMA)
    for epoch in (2, 10):
        table.save(rows(spark, 1, epoch), epoch)
    assert read_sorted_rows(table) == [(0, 10)]
    assert read_sorted_rows(table, before=10) == [(0, 2)]
    assert read_sorted_rows(table, before=2) == []


def test_snapshot_retention_deletes_only_versions_from_current_run(spark, output):
    SnapshotTable(spark, output, SCHEMA).save(rows(spark, 1))
    table = SnapshotTable(spark, output, SCHEMA)
    for _ in range(5):
        table.save(rows(spark, 1))
    assert table.versions() == [0, 3, 4, 5]


def test_merge_upserts_idempotently_across_compactions(spark, output):
    table = create_sum_merge_table(spark, output, fan_in=2)
    for load_id, num_keys in [
        ("a-1", 1),
        ("b", 2),
        ("a-1", 1),
        ("c", 3),
        ("d", 1),
        ("b", 2),
    ]:
        table.merge(rows(spark, num_keys), load_id)
    assert table.loads() == ["a-1", "b", "c", "d"]
    assert read_sorted_rows(table) == [(0, 4), (1, 2), (2, 1)]
    table.compact()
    table.forget_history()
    assert read_sorted_rows(table) == [(0, 4), (1, 2), (2, 1)]
    assert table.loads() == ["c", "d"]


def test_compaction_rewrites_older_loads_less_often_and_lookups_prune_buckets(
    spark, output
):
    table = create_sum_merge_table(spark, output, fan_in=2, bucket_bytes=4_000)
    table.merge(rows(spark, 10_000), 0)
    full_rewrites = []
    for load_id in range(1, 7):
        files_before = set(table.read().inputFiles())
        table.merge(rows(spark, load_id).coalesce(1), load_id)
        full_rewrites.append(files_before.isdisjoint(table.read().inputFiles()))
    assert full_rewrites == [True, False, True, False, False, False]

    matched_df = table.lookup(
        spark.sql("SELECT explode(array(2L, 2, 77, -1, NULL)) AS key")
    )
    assert sorted(map(tuple, matched_df.collect())) == [(2, 5), (77, 1)]
    assert len(matched_df.inputFiles()) <= 6 < 16 <= len(table.read().inputFiles())


def test_append_new_skips_existing_keys(spark, output):
    table = AppendTable(spark, output, SCHEMA)
    for num_keys in (1, 3, 2):
        table.append_new(rows(spark, num_keys, total=num_keys), ["key"])
    assert (table.loads(), read_sorted_rows(table)) == (
        ["0", "1"],
        [(0, 1), (1, 3), (2, 3)],
    )


def test_failed_merge_leaves_table_unchanged(spark, output):
    table = create_sum_merge_table(spark, output)
    table.merge(rows(spark, 1), "a")
    with pytest.raises(PySparkException, match="disk on fire"):
        table.merge(create_failing_df(spark), "b")
    assert (table.loads(), read_sorted_rows(table)) == (["a"], [(0, 1)])


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]


def test_temp_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = make_temp_path(spark, "job")
    second_path = make_temp_path(spark, "job")
    assert first_path != second_path and Path(first_path).parent == Path(
        get_checkpoint_dir(spark)
    )


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
