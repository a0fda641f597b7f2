"""Tests for the output and idempotency of batch jobs."""

from pathlib import Path

import pytest
from pyspark import TaskContext

from tests import samples
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    load,
    record,
    collect_rows,
    run_sql,
)
from trendloom import schemas
from trendloom.jobs import analysis, ingestion, producer, reporting, stores, training
from trendloom.jobs.dashboard import Dashboard
from trendloom.jobs.progress import InputChangedError
from trendloom.operators.reports import (
    CATEGORY_LOG,
    HASHTAG_LOG,
    LOG_COLUMNS,
    combine_logs,
)
from trendloom.plans import (
    hashtags_sql,
    ingest_sql,
    leaderboards_sql,
    reports_sql,
    similarity_sql,
)
from trendloom.plans.dashboard_sql import DASHBOARD_PAGES, DASHBOARD_WORD_CLOUD
from trendloom.sources.inputs import read_table
from trendloom.sources.result_logs import WRITE_ORDER_FIELDS, ResultLogs
from trendloom.sources.topics import FolderTopic


@pytest.fixture
def records(spark, awkward):
    return read_table(spark, awkward, "video_records")


@pytest.fixture
def early_records(records):
    return records.filter("seq < 200000000")


@pytest.fixture
def archive(spark, awkward):
    return read_table(spark, awkward, "report_archive")


def get_part_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("part-*")}


def test_rejected_responses_are_quarantined_with_body_and_reason(
    spark, awkward, tmp_path
):
    details_df = read_table(spark, awkward, "detail_responses")
    categories_df = read_table(spark, awkward, "category_responses")
    ingestion.quarantine_details(details_df, f"{tmp_path}/checked")
    ingestion.build_video_table(categories_df, details_df, f"{tmp_path}/built")
    responses_by_seq = {row["seq"]: row for row in load(awkward, "detail_responses")}
    validation_results = run_sql(ingest_sql.VALIDATE_VIDEO_DETAILS, awkward).to_pylist()
    expected = [
        {**responses_by_seq[row["seq"]], **row}
        for row in validation_results
        if row["reject_reason"]
    ]
    assert len({row["reject_reason"] for row in expected}) == 6
    for name in ("checked", "built"):
        quarantine_table = ingestion.rejected_responses(spark, f"{tmp_path}/{name}")
        assert_same_rows(collect_rows(quarantine_table.read()), expected)


def test_dump_load_quarantines_only_invalid_lines(spark, tmp_path, output):
    # The invalid lines are synthetic test data.
    valid_line = (
        b'{"video_id": "v", "hashtags": [], "views": 1, "likes": 2, "comments": 3}'
    )
    invalid_lines = {
        b'{"video_id": "v': "bad_payload",
        b"\xff": "bad_payload",
        b"{}": "no_video_id",
    }
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    (dump_dir / "lines.json").write_bytes(
        b"\n".join([valid_line, *invalid_lines, valid_line])
    )
    for _ in range(2):
        videos_df = ingestion.load_message_dump(spark, str(dump_dir), output)
    assert [(row["hashtags"], row["title"]) for row in collect_rows(videos_df)] == [
        ([], None)
    ] * 2
    rejected_df = spark.read.parquet(f"{output}/rejected_lines").select(
        "payload", "reject_reason"
    )
    assert sorted(tuple(row.values()) for row in collect_rows(rejected_df)) == sorted(
        invalid_lines.items()
    )


def test_producer_resumes_after_publish_failure(spark, tmp_path, output):
    class UnreachableTopic:
        def publish(self, messages, load_id):
            raise ConnectionError("no broker")

    def run_producer(topic, searches, details):
        producer.produce_from_polls(
            create_df(spark, [], schemas.RESPONSE_SCHEMA),
            create_df(spark, searches, schemas.RESPONSE_SCHEMA),
            create_df(spark, details, schemas.DETAIL_RESPONSE_SCHEMA),
            topic,
            output,
        )

    topic = FolderTopic(f"{tmp_path}/topic")
    searches = [
        samples.search_response(1, "a", None, "slow", "lost"),
        samples.search_response(2, "a"),
    ]
    details = [
        samples.detail_response(1, 1, "a", description="#x #y"),
        samples.detail_response(2, 2, "a", description="#x #z #new"),
        samples.detail_response(3, 1, "slow", description="#y #z"),
    ]
    with pytest.raises(ConnectionError):
        run_producer(UnreachableTopic(), searches[:1], details[:1])
    run_producer(topic, searches, details)
    run_producer(topic, searches, details)

    published_df = (
        topic.read_as(spark, producer.POLLED_RECORD_SCHEMA)
        .orderBy("seq")
        .select("video_id", "hashtags")
    )
    assert list(map(tuple, published_df.collect())) == [
        ("a", ["x", "y"]),
        ("slow", ["z"]),
        ("a", ["new"]),
    ]
    rejected_df = (
        producer.rejected_hits(spark, output)
        .read()
        .select("requested_id", "reject_reason")
    )
    assert list(map(tuple, rejected_df.collect())) == [("lost", "no_response")]


def test_merge_seen_hashtags_is_idempotent(
    spark, awkward, records, early_records, output
):
    seen_df = read_table(spark, awkward, "seen_hashtags")
    stores.merge_seen_hashtags(early_records, seen_df, output)
    stores.merge_seen_hashtags(records, seen_df, output)
    mtimes_before = get_part_file_mtimes(output)
    result_df = stores.merge_seen_hashtags(records, seen_df, output)
    assert get_part_file_mtimes(output) == mtimes_before
    assert_matches_sql(result_df, hashtags_sql.MERGE_SEEN_HASHTAGS, awkward)


def test_daily_upsert_handles_out_of_order_partial_and_duplicate_loads(
    awkward, records, early_records, output
):
    stores.upsert_daily_loads(
        records.filter("ingest_ts >= '2025-05-08T00:00:00Z'"), output
    )
    stores.upsert_daily_loads(early_records, output)
    stores.upsert_daily_loads(records, output)
    mtimes_before = get_part_file_mtimes(output)
    result_df = stores.upsert_daily_loads(records, output)
    assert get_part_file_mtimes(output) == mtimes_before
    assert_matches_sql(result_df, leaderboards_sql.UPSERT_LATEST_VIDEOS, awkward)


def test_merge_handles_seq_reset_and_late_records(spark, tmp_path):
    empty_seen_df = create_df(spark, [], schemas.SEEN_HASHTAG_SCHEMA)
    first, late, last = (record(seq, [f"t{seq}"], video_id="v") for seq in (10, 20, 30))
    after_reset = record(10, ["t10", "again"], second=99, video_id="v")
    for rows in ([first, last], [first, late, last], [after_reset]):
        tags_df = stores.merge_seen_hashtags(
            create_df(spark, rows), empty_seen_df, f"{tmp_path}/tags"
        )
        videos_df = stores.upsert_daily_loads(
            create_df(spark, rows), f"{tmp_path}/videos"
        )
    assert dict(tags_df.select("hashtag", "uses").collect()) == {
        "t10": 2,
        "t20": 1,
        "t30": 1,
        "again": 1,
    }
    assert [
        tuple(row) for row in videos_df.select("sightings", "last_seq").collect()
    ] == [(4, 10)]


@pytest.mark.parametrize(
    ("job", "key"),
    [(analysis.cluster_records, "cluster_id"), (analysis.explain_records, "seq")],
)
def test_analysis_appends_new_batches_and_rejects_changed_input(
    spark, output, job, key
):
    records_df = create_df(spark, (record(seq, [f"t{seq % 3}"]) for seq in range(100)))
    job(records_df.filter("seq < 50"), output)
    keys = job(records_df, output).select("batch_id", key).collect()
    assert len(set(keys)) == len(keys) == 100 and {
        batch_id for batch_id, _ in keys
    } == {0, 1, 2, 3}

    mtimes_before = get_part_file_mtimes(output)
    job(records_df, output)
    with pytest.raises(InputChangedError):
        job(records_df, output, seed=7)
    with pytest.raises(InputChangedError):
        job(records_df.withColumn("seq", records_df.seq + 100), output)
    assert get_part_file_mtimes(output) == mtimes_before


def test_partially_failed_load_is_completed_before_next_load(
    spark, awkward, records, output
):
    def failing_append(df, load_id):
        raise OSError("disk full")

    failing_logs = ResultLogs(spark, output)
    logs = ResultLogs(spark, output)
    failing_logs.tables[CATEGORY_LOG].append = failing_append
    with pytest.raises(OSError, match="disk full"):
        reporting.backfill_reports(records.filter("seq < 200000000"), failing_logs)
    reporting.backfill_reports(records, logs)
    result_df = combine_logs(logs.read()).select(
        "batch_id", "log_name", "row_no", *schemas.REPORT_FIELDS
    )
    assert_matches_sql(result_df, reports_sql.BACKFILL_BATCH_REPORTS, awkward)


def test_video_table_ingests_new_responses(spark, awkward, output):
    details_df = read_table(spark, awkward, "detail_responses")
    categories_df = read_table(spark, awkward, "category_responses")
    for input_df in (details_df.filter("seq % 2 = 0"), details_df, details_df):
        videos_df = ingestion.build_video_table(categories_df, input_df, output)
    assert_matches_sql(videos_df, ingest_sql.NORMALIZE_VIDEOS, awkward)


def test_dump_load_accepts_new_files_and_rejects_modified_files(
    spark, tmp_path, output
):
    line = '{"video_id": "v", "views": 1, "likes": 2, "comments": 3}\n'
    dump_dir = tmp_path / "dump"
    dump_dir.mkdir()
    for expected_count, name in enumerate(["first", "second"], 1):
        (dump_dir / name).write_text(line)
        assert (
            ingestion.load_message_dump(spark, str(dump_dir), output).count()
            == expected_count
        )
    (dump_dir / "first").write_text(line * 2)
    with pytest.raises(InputChangedError, match="first"):
        ingestion.load_message_dump(spark, str(dump_dir), output)


def test_files_scanned_per_refresh_do_not_grow_with_load_count(spark, output):
    logs, input_files = ResultLogs(spark, output), {}
    tags_df = spark.range(3, numPartitions=1).selectExpr(
        "0 batch_id", "int(id) row_no", "'a' hashtag"
    )
    for load_count in range(1, 101):
        logs.append(
            {HASHTAG_LOG: tags_df} if load_count <= 10 or load_count > 90 else {},
            f"run-{load_count}",
        )
        if load_count in (10, 100):
            input_files[load_count] = logs.read_end(HASHTAG_LOG, 10).inputFiles()
    assert len(input_files[10]) == len(input_files[100]) == 4
    assert any("run-100" in name for name in input_files[100])


def test_backfill_appends_only_new_batches(
    spark, awkward, records, early_records, output
):
    logs = ResultLogs(spark, output)
    for input_df in (early_records, records, records):
        reporting.backfill_reports(input_df, logs)
    result_df = combine_logs(logs.read()).select(
        "batch_id", "log_name", "row_no", *schemas.REPORT_FIELDS
    )
    assert_matches_sql(result_df, reports_sql.BACKFILL_BATCH_REPORTS, awkward)


def test_backfill_output_is_unaffected_by_task_retries(spark, awkward, records, output):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")

    logs = ResultLogs(spark, output)
    reporting.backfill_reports(
        records.mapInArrow(fail_on_first_attempt, records.schema), logs
    )
    result_df = combine_logs(logs.read()).select(
        "batch_id", "log_name", "row_no", *schemas.REPORT_FIELDS
    )
    assert_matches_sql(result_df, reports_sql.BACKFILL_BATCH_REPORTS, awkward)


def test_continue_category_log_preserves_history(
    spark, awkward, archive, records, early_records, output
):
    logs = ResultLogs(spark, output)
    assert reporting.continue_category_log(archive, early_records, logs) == 401
    mtimes_before = get_part_file_mtimes(output)
    for _ in range(2):
        reporting.continue_category_log(archive, records, logs)
    assert mtimes_before.items() < get_part_file_mtimes(output).items()
    result_df = logs.read()[CATEGORY_LOG].select(
        "batch_id", "row_no", "category", "total_views"
    )
    sql = f"SELECT * EXCLUDE (is_new) FROM ({reports_sql.CONTINUE_CATEGORY_LOG})"
    assert_matches_sql(result_df, sql, awkward)


def test_daily_archive_import_writes_typed_logs_idempotently(
    spark, awkward, archive, output
):
    logs = ResultLogs(spark, output)
    for _ in range(2):
        reporting.import_archive_by_day(archive, logs)
    archive_keys = {
        (r["log_name"], r["batch_id"], r["row_no"])
        for r in load(awkward, "report_archive")
    }
    for name, log_df in logs.read().items():
        assert log_df.columns == [*WRITE_ORDER_FIELDS, *LOG_COLUMNS[name]]
        assert log_df.count() == sum(key[0] == name for key in archive_keys)
        assert logs.tables[name].loads() == ["archive-2025-05-05", "archive-2025-05-06"]


def test_dashboard_is_empty_until_logs_are_imported(
    spark, awkward, archive, tmp_path, output
):
    logs = ResultLogs(spark, f"{tmp_path}/logs")
    dashboard = Dashboard(spark, output)
    assert all(page_df.isEmpty() for page_df in dashboard.refresh(logs).values())
    assert dashboard.cloud_text.read().first()[0] == ""

    reporting.import_archive(archive, logs)
    rows = run_sql(f"FROM ({DASHBOARD_PAGES}) ORDER BY line_no", awkward).to_pylist()
    for name, page_df in dashboard.refresh(logs).items():
        column_map = LOG_COLUMNS[name]
        expected = [
            {c: row[column_map[c]] for c in column_map}
            for row in rows
            if row["log_name"] == name
        ]
        assert (
            collect_rows(
                page_df.orderBy("line_no").drop("line_no", *WRITE_ORDER_FIELDS)
            )
            == expected
        )
    words = [
        row["hashtag"]
        for row in rows
        if row["log_name"] == HASHTAG_LOG and row["hashtag"]
    ]
    assert dashboard.cloud_text.read().first()[0] == " ".join(words)
    assert_matches_sql(dashboard.cloud_weights.read(), DASHBOARD_WORD_CLOUD, awkward)


def test_clustering_stores_signatures_and_video_pairs(spark, awkward, records, output):
    analysis.cluster_records(records, output)
    job = analysis.ClusteringJob(spark, output)
    signatures_df = (
        job.signatures.read()
        .filter("size(hashes) = 3")
        .drop("video_id", "title", "hashes")
    )
    assert_matches_sql(signatures_df, similarity_sql.BATCH_HASHTAG_TFIDF, awkward)
    pairs_sql = f"""
        SELECT batch_id, video_a, video_b, min(distance) AS distance
        FROM ({similarity_sql.BATCH_SIMILAR_PAIRS}) GROUP BY ALL
    """
    assert_matches_sql(job.pairs.read(), pairs_sql, awkward)


def test_saved_idf_weights_match_feature_vectors(spark, records, output):
    vectors = collect_rows(training.build_video_features(records, output))
    idf = spark.read.parquet(f"{output}/idf").first().idf
    term_counts = [
        value / weight for row in vectors for value, weight in zip(row["features"], idf)
    ]
    assert len(idf) == 100 and term_counts == pytest.approx(
        [round(count) for count in term_counts]
    )
