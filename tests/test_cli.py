"""Tests for the CLI commands and the topics that connect them."""

import json

import pyarrow.parquet as pq
import pytest

from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    load,
    collect_rows,
)
from trendloom.cli import main
from trendloom.jobs.dashboard import Dashboard
from trendloom.operators.reports import CATEGORY_LOG
from trendloom.plans import dashboard_sql, ingest_sql, leaderboards_sql, similarity_sql
from trendloom.schemas import RECORD_SCHEMA
from trendloom.sources.inputs import TABLE_SCHEMAS
from trendloom.sources.result_logs import ResultLogs
from trendloom.sources.topics import ConnectorTopic, FolderTopic
from trendloom.streaming.consumer import ReportingConsumer
from trendloom.streaming.topic import DecodeMessages


def run(command):
    main(command.split())


def test_stages_process_new_files_incrementally(spark, awkward, tmp_path, output):
    def write_input_file(table, rows, filename):
        (tmp_path / f"{table}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            create_arrow_table(rows, TABLE_SCHEMAS[table]),
            tmp_path / f"{table}.parquet" / filename,
        )

    details = sorted(load(awkward, "detail_responses"), key=lambda row: row["seq"])
    write_input_file("category_responses", load(awkward, "category_responses"), "all")
    for filename, rows in {
        "early": details[:90],
        "later": details[80:],
        "nothing": [],
    }.items():
        write_input_file("detail_responses", rows, filename)
        run(f"stages --data {tmp_path} --output {output}")
    page = Dashboard(spark, f"{output}/dashboard").read()[CATEGORY_LOG]
    actual = page.select("line_no", "batch_id", "category", "total_views")
    assert_matches_sql(actual, dashboard_sql.RESPONSES_TO_DASHBOARD, awkward)


def test_consumes_connector_topic_by_partition_and_offset(
    spark, awkward, tmp_path, output
):
    messages = spark.read.parquet(f"{awkward}/topic_messages.parquet")
    messages.toDF("partition", "offset", "timestamp", "value").write.parquet(
        f"{tmp_path}/broker"
    )
    spark.conf.set("spark.sql.streaming.schemaInference", "true")
    topic_args = f"--connector parquet --topic-option path={tmp_path}/broker"
    sink_args = (
        f"--pages {tmp_path}/pages --export json --option path={tmp_path}/store/{{log}}"
    )
    run(f"consume --reports-only {topic_args} --output {output} {sink_args}")
    expected = brute_force.build_consumer_logs(load(awkward, "topic_messages"))
    assert_same_rows(collect_rows(ReportingConsumer(spark, output).result()), expected)
    categories = [row for row in expected if row["log_name"] == CATEGORY_LOG]
    assert spark.read.json(f"{tmp_path}/store/{CATEGORY_LOG}").count() == len(
        categories
    )
    assert Dashboard(spark, f"{tmp_path}/pages").read()[CATEGORY_LOG].count() == 10


def test_publishes_each_load_to_connector_once(spark, awkward, tmp_path, output):
    topic_args = f"--connector text --topic-option path={tmp_path}/broker"
    for _ in range(2):
        run(f"produce-stream --data {awkward} {topic_args} --output {output}")
    published = FolderTopic(f"{tmp_path}/broker").read_as(spark, RECORD_SCHEMA)
    assert_matches_sql(published, ingest_sql.STREAM_INGEST_AND_PUBLISH, awkward)


def test_connector_repr_does_not_leak_options():
    # This is a dummy password.
    assert "hunter2" not in repr(ConnectorTopic({"kafka.ssl.key.password": "hunter2"}))


def test_rejects_folder_topic_messages_without_position(spark, tmp_path, output):
    video = {"video_id": "v", "views": 1, "likes": 1, "comments": 1}
    valid_message = {**video, "seq": 4, "ingest_ts": "2025-05-05T00:00:00Z"}
    messages = [valid_message, {**video, "seq": 5}, video, "ping"]
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic" / "lines").write_text("\n".join(map(json.dumps, messages)))
    job = DecodeMessages(spark, output).catch_up(
        FolderTopic(f"{tmp_path}/topic").subscribe(spark)
    )
    assert [row["msg_offset"] for row in collect_rows(job.records.read())] == [4]
    reasons = sorted(row["reject_reason"] for row in collect_rows(job.rejects.read()))
    assert reasons == ["bad_payload", "no_position", "no_position"]


def test_produced_messages_round_trip_through_load_dump(
    spark, awkward, tmp_path, output
):
    run(
        f"produce --data {awkward} --topic-folder {tmp_path}/topic --output {tmp_path}/producer"
    )
    run(f"load-dump --dump {tmp_path}/topic --output {output}")
    sql = f"SELECT * EXCLUDE (search_seq, hit_pos) FROM ({ingest_sql.INGEST_AND_PUBLISH_VIDEOS})"
    assert_matches_sql(
        spark.read.parquet(f"{output}/videos").drop("load"), sql, awkward
    )


def test_replayed_json_can_be_clustered(spark, awkward, tmp_path, output):
    run(
        f"replay --data {awkward} --topic-folder {tmp_path}/topic --output {tmp_path}/replay"
    )
    run(f"cluster --records {tmp_path}/topic --format json --output {output} --seed 3")
    clusters = spark.read.parquet(f"{output}/clusters").drop("load")
    assert_matches_sql(clusters, similarity_sql.BATCH_HASHTAG_CLUSTERS, awkward)


def test_backfill_feeds_dashboard_and_exports(spark, awkward, tmp_path, output, capsys):
    run(f"backfill --records {awkward}/video_records.parquet --output {tmp_path}/logs")
    run(f"dashboard --logs {tmp_path}/logs --output {output}")
    stdout = capsys.readouterr().out
    assert "top_videos_by_views" in stdout and "5000000000" in stdout

    sink_args = f"--connector orc --option path={tmp_path}/store/{{log}}"
    for _ in range(2):
        run(f"export --logs {tmp_path}/logs {sink_args} --output {tmp_path}/receipts")
    for name, log in ResultLogs(spark, f"{tmp_path}/logs").read().items():
        assert_same_rows(
            collect_rows(spark.read.orc(f"{tmp_path}/store/{name}")), collect_rows(log)
        )


def test_query_writes_output_and_rejects_overwrite(spark, awkward, output):
    run(f"query top_categories --data {awkward} --output {output}")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        run(f"query top_videos_by_likes --data {awkward} --output {output}")
    assert_matches_sql(
        spark.read.parquet(output), leaderboards_sql.TOP_CATEGORIES, awkward
    )
