"""Regression tests for the physical plan properties that affect scalability."""

import re

import pytest

from trendloom.jobs.analysis import ClusteringJob
from trendloom.jobs.dashboard import Dashboard
from trendloom.jobs.reporting import import_archive
from trendloom.operators.attribution import score_records_by_top_hashtag
from trendloom.operators.batching import TASK_BATCH_KEYS, full_batches
from trendloom.operators.pages import with_log_positions
from trendloom.operators.reports import METRICS_LOG
from trendloom.plans.registry import QUERIES
from trendloom.sources.inputs import read_table, stream_table
from trendloom.sources.models import get_latest_model
from trendloom.sources.result_logs import WRITE_ORDER_FIELDS, ResultLogs
from trendloom.streaming.consumer import RecordConsumer


@pytest.fixture
def plan_of(spark, given, capsys):
    def explain_query(name):
        QUERIES[name](spark, given).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def get_scanned_columns(plan):
    return set(re.findall(r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", plan))))


def with_read_counter(df, rows_read):
    """Return the rows unchanged, adding the row count to an accumulator on every read."""

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


@pytest.mark.parametrize(
    ("name", "columns", "shuffles"),
    [
        ("top_categories", {"category", "views"}, 2),
        ("hashtag_occurrences", {"seq", "video_id", "hashtags"}, 0),
        ("row_laplace_noise", {"seq", "views", "likes", "comments"}, 0),
        ("linear_attributions", {"seq", "hashtags"}, 0),
        ("hashtag_lsh_signatures", {"seq", "hashtags"}, 0),
        ("extract_hashtags", {"seq", "body"}, 1),
        ("count_batches", {"seq"}, 1),
        ("batch_laplace_noise", {"seq", "views", "likes", "comments"}, 1),
        ("batch_hashtag_tfidf", {"seq", "hashtags"}, 1),
        ("batch_similar_pairs", {"seq", "video_id", "hashtags"}, 1),
        ("batch_similarity_components", {"seq", "video_id", "hashtags"}, 1),
        ("explain_first_occurrences", {"seq", "hashtags"}, 1),
    ],
)
def test_query_prunes_columns_limits_shuffles_and_runs_in_jvm(
    plan_of, name, columns, shuffles
):
    plan = plan_of(name)
    assert get_scanned_columns(plan) == columns
    assert operators(plan).count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", " ".join(operators(plan)))


def test_scoring_does_not_shuffle(spark, given, capsys):
    model = get_latest_model(read_table(spark, given, "saved_models"))
    score_records_by_top_hashtag(
        read_table(spark, given, "video_records"), model
    ).explain("formatted")
    assert "Exchange" not in operators(capsys.readouterr().out)


def test_batching_scans_input_twice(spark, given):
    records_df = read_table(spark, given, "video_records")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    full_batches(records_df.mapInArrow(count_rows, records_df.schema)).write.save(
        format="noop", mode="append"
    )
    assert rows_read.value == 2 * records_df.count()


def test_with_log_positions_scans_logs_twice(spark, given, tmp_path):
    logs = ResultLogs(spark, f"{tmp_path}/logs")
    rows_read = spark.sparkContext.accumulator(0)
    import_archive(read_table(spark, given, "report_archive"), logs)
    instrumented_logs = {
        name: with_read_counter(df, rows_read) for name, df in logs.read().items()
    }
    numbered_df = with_log_positions(
        instrumented_logs,
        Dashboard(spark, f"{tmp_path}/pages").read(),
        list(WRITE_ORDER_FIELDS),
    )
    row_count = len(numbered_df.collect())
    assert rows_read.value == 2 * row_count > 0


def test_archive_is_scanned_once_before_logs_are_written(spark, given, output):
    archive_df = read_table(spark, given, "report_archive")
    rows_read = spark.sparkContext.accumulator(0)
    logs = ResultLogs(spark, output)
    rows_read_before_append = []
    logs.append = lambda reports, load_id: rows_read_before_append.append(
        rows_read.value
    )
    import_archive(with_read_counter(archive_df, rows_read), logs)
    assert rows_read_before_append == [archive_df.count()]


def test_saving_metrics_does_not_reaggregate_records(spark, awkward, output, capsys):
    job = RecordConsumer(spark, output)
    job.logs.append = lambda reports, load_id: reports[METRICS_LOG].explain("formatted")
    job.catch_up(stream_table(spark, awkward, "video_records"))
    plan = capsys.readouterr().out
    assert "Window" in operators(plan) and "max_by" not in plan


def test_features_are_materialized_before_pairs_and_clusters_are_written(
    spark, given, output
):
    batches_df = full_batches(read_table(spark, given, "video_records"))
    job = ClusteringJob(spark, output)
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_before_append = []
    job.pairs.append = job.clusters.append = (
        lambda df, load_id: rows_read_before_append.append(rows_read.value)
    )
    job.add(with_read_counter(batches_df, rows_read), 0)
    assert rows_read_before_append == 2 * [batches_df.count()]


def test_video_pairs_reuse_feature_sort_order(spark, given, output, capsys):
    job = ClusteringJob(spark, output)
    job.pairs.append = lambda df, load_id: df.explain()
    job.add(full_batches(read_table(spark, given, "video_records")), 0, TASK_BATCH_KEYS)
    plan_above_cache, _ = capsys.readouterr().out.split("InMemoryTableScan")
    assert re.findall(r"\b(Sort|Exchange|HashAggregate)\b", plan_above_cache) == 2 * [
        "HashAggregate"
    ]


def test_market_filters_are_pushed_down(plan_of):
    pushed_filters = re.search("PushedFilters: .*", plan_of("newest_candidates"))[0]
    assert all(
        f"EqualTo({operands})" in pushed_filters
        for operands in ("kind,video", "region_code,US", "lang,en")
    )


def test_top_k_limit_is_applied_before_shuffle(plan_of):
    assert "TakeOrderedAndProject" in operators(plan_of("top_videos_by_likes"))
    plan_operators = operators(plan_of("hourly_top_videos_by_views"))
    assert plan_operators.index("WindowGroupLimit") < plan_operators.index("Exchange")


def test_json_parsing_and_regex_extraction_run_once_per_body(plan_of):
    # The second from_json call only parses rejected payloads.
    assert plan_of("topic_health_report").count("from_json") == 2
    plan = plan_of("extract_hashtags")
    assert plan.count("from_json") == plan.count("regexp_extract_all") == 1
