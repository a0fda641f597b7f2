"""Tests for streaming jobs with uneven micro-batches, failures before commit and restarts."""

import json
from collections import Counter
from datetime import datetime
from itertools import accumulate, pairwise
from operator import itemgetter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    at,
    create_df,
    load,
    record,
    collect_rows,
    run_sql,
    write_tables,
)
from trendloom.jobs.dashboard import Dashboard
from trendloom.jobs.reporting import import_archive
from trendloom.operators.messages import encode_messages
from trendloom.operators.pages import with_log_positions
from trendloom.operators.reports import (
    CATEGORY_LOG,
    LOG_COLUMNS,
    METRICS_LOG,
    VIEWS_LOG,
)
from trendloom.plans import (
    dashboard,
    dashboard_sql,
    hashtags,
    hashtags_sql,
    ingest,
    ingest_sql,
    models_sql,
    reports,
    similarity_sql,
    topic,
    topic_sql,
    windows,
    windows_sql,
)
from trendloom.plans.shared_sql import SAVED_ROWS_CTE
from trendloom.schemas import COUNTERS, RECORD_SCHEMA, REPORT_FIELDS
from trendloom.sources.files import AtomicDirectory
from trendloom.sources.inputs import TABLE_SCHEMAS, read_table, stream_table
from trendloom.sources.models import get_latest_model
from trendloom.sources.result_logs import WRITE_ORDER_FIELDS, ResultLogs
from trendloom.sources.topics import FolderTopic
from trendloom.streaming.consumer import (
    RecordConsumer,
    ReportingConsumer,
    WholeConsumer,
)
from trendloom.streaming.dashboard import RecentResults
from trendloom.streaming.hashtags import (
    BloomFirstSeen,
    ExpiringSeenHashtags,
    FirstSeenHashtags,
    FrequentHashtags,
)
from trendloom.streaming.intake import DeliverySemantics, DeliveryTracker
from trendloom.streaming.outcomes import HitOutcomes, union_search_and_detail_responses
from trendloom.streaming.producer import Producer, ReplayRecords
from trendloom.streaming.scoring import ScoreVideos
from trendloom.streaming.topic import (
    CategoryLeaderboard,
    DecodeMessages,
    TrendingHashtags,
    UpsertVideos,
)
from trendloom.streaming.windows import (
    BoundedTrailingTotals,
    ChannelBatches,
    SlidingTotals,
    SplitLateRecords,
)


class IncrementalSource:
    """A streaming input table that is written one Parquet file at a time."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder
        self.table = table
        self.files = folder / f"{table}.parquet"
        self.files.mkdir()

    def land(self, rows):
        path = self.files / f"part-{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(
            create_arrow_table(reversed(rows), TABLE_SCHEMAS[self.table]), path
        )
        return stream_table(self.spark, str(self.folder), self.table)


def cut(rows, sort_key=None, redelivered=0):
    """Split rows into three uneven batches, each overlapping the previous one by ``redelivered`` rows."""
    rows = sorted(rows, key=itemgetter(sort_key)) if sort_key else rows
    boundaries = [0, int(0.43 * len(rows)), int(0.47 * len(rows)), len(rows)]
    return [
        rows[max(0, start - redelivered) : end] for start, end in pairwise(boundaries)
    ]


@pytest.fixture
def interrupted(spark, tmp_path, output):
    """Return a runner that restarts the job for each batch and fails the second run just before commit."""

    def run(job_type, table, batches, *job_args):
        class FailingJob(job_type):
            def step(self, rows, epoch):
                super().step(rows, epoch)
                raise RuntimeError("power cut")

        source = IncrementalSource(spark, tmp_path, table)
        for batch_index, batch in enumerate(batches):
            stream = source.land(batch)
            if batch_index == 1:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    FailingJob(spark, output, *job_args).catch_up(stream)
            else:
                job_type(spark, output, *job_args).catch_up(stream)
        return job_type(spark, output, *job_args)

    return run


@pytest.mark.parametrize(
    ("job_type", "table", "order", "sql"),
    [
        (
            FirstSeenHashtags,
            "video_records",
            "seq",
            hashtags_sql.STREAM_FIRST_SEEN_HASHTAGS,
        ),
        (
            ExpiringSeenHashtags,
            "video_records",
            "seq",
            hashtags_sql.STREAM_EXPIRING_SEEN_HASHTAGS,
        ),
        (ChannelBatches, "video_records", "seq", windows_sql.STREAM_CHANNEL_BATCHES),
        (
            SplitLateRecords,
            "video_records",
            "seq",
            windows_sql.STREAM_SPLIT_LATE_RECORDS,
        ),
        (SlidingTotals, "video_records", None, windows_sql.STREAM_SLIDING_TOTALS),
        (DecodeMessages, "topic_messages", None, topic_sql.STREAM_DECODE_MESSAGES),
        (UpsertVideos, "topic_messages", None, topic_sql.STREAM_UPSERT_VIDEOS),
        (TrendingHashtags, "topic_messages", None, topic_sql.STREAM_TRENDING_HASHTAGS),
        (
            CategoryLeaderboard,
            "topic_messages",
            None,
            topic_sql.STREAM_CATEGORY_LEADERBOARD,
        ),
        (RecentResults, "report_archive", None, dashboard_sql.STREAM_DASHBOARD_REFRESH),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_results_match_sql_after_failure_and_restart(
    interrupted, awkward, job_type, table, order, sql
):
    job = interrupted(job_type, table, cut(load(awkward, table), order))
    assert_matches_sql(job.result(), sql, awkward)


def test_scores_match_sql_after_failure_and_restart(spark, interrupted, awkward):
    model = get_latest_model(read_table(spark, awkward, "saved_models"))
    job = interrupted(
        ScoreVideos, "video_records", cut(load(awkward, "video_records")), model
    )
    assert_matches_sql(job.result(), models_sql.STREAM_SCORE_VIDEOS, awkward)


def test_producer_publishes_each_record_and_tag_exactly_once(
    spark, interrupted, awkward, tmp_path
):
    responses = load(awkward, "detail_responses")
    sink = FolderTopic(f"{tmp_path}/topic")
    categories_df = read_table(spark, awkward, "category_responses")
    job = interrupted(
        Producer, "detail_responses", cut(responses, "seq", 9), categories_df, sink
    )
    assert_matches_sql(
        sink.read_as(spark, RECORD_SCHEMA),
        ingest_sql.STREAM_INGEST_AND_PUBLISH,
        awkward,
    )
    published_seqs = {
        row["seq"] for row in collect_rows(sink.read_as(spark, RECORD_SCHEMA))
    }
    expected_rejects = {
        row["seq"]: row for row in responses if row["seq"] not in published_seqs
    }
    assert_same_rows(
        collect_rows(job.rejects.read().drop("reject_reason")),
        expected_rejects.values(),
    )


def parsed(payload):
    video = json.loads(payload)
    return {**video, "ingest_ts": datetime.fromisoformat(video["ingest_ts"])}


def test_published_messages_round_trip_to_records(spark, data):
    rows = collect_rows(topic.publish_video_messages(spark, data))
    assert all(parsed(row["payload"])["seq"] == row["seq"] for row in rows)
    assert_same_rows(
        (parsed(row["payload"]) for row in rows), load(data, "video_records")
    )


def test_replay_publishes_each_record_exactly_once(
    spark, interrupted, awkward, tmp_path
):
    records = load(awkward, "video_records")
    sink = FolderTopic(f"{tmp_path}/topic")
    interrupted(ReplayRecords, "video_records", cut(records), sink)
    assert_same_rows(
        (parsed(row["value"]) for row in collect_rows(sink.read(spark))), records
    )


def test_late_records_are_stored_unchanged(interrupted):
    late_record = record(4, ["a", None], second=399.999999, description="whole")
    batches = [
        [record(1, second=1_000)],
        [record(2, second=400)],
        [record(3, second=500), late_record],
    ]
    assert collect_rows(
        interrupted(SplitLateRecords, "video_records", batches).late.read()
    ) == [late_record]


def test_seen_tags_expire_after_ttl(interrupted):
    batches = [
        [record(1, ["a", "b"], second=0), record(2, ["a", "c"], second=99.999999)],
        [record(3, [], second=100)],
        [record(4, ["c", "a", "a"], second=7)],
    ]
    job = interrupted(ExpiringSeenHashtags, "video_records", batches, 100)
    reemitted_row = {"seq": 4, "pos": 1, "hashtag": "a", "announced_ts": at(100)}
    assert collect_rows(job.result().filter("seq > 2")) == [reemitted_row]
    assert sorted(row["hashtag"] for row in collect_rows(job.remembered.read())) == [
        "a",
        "c",
    ]


def test_watermark_closes_old_windows(interrupted):
    batches = [
        [record(1, second=0), record(2, second=9_000)],
        [record(3, second=9_001)],
    ]
    batches += [[record(4, second=1), record(5, second=8_000)]]
    job = interrupted(
        SlidingTotals, "video_records", batches, "1 hour", "1 hour", "10 minutes"
    )
    counts = {row["window_start"]: row["records"] for row in collect_rows(job.result())}
    assert counts == {at(0): 1, at(7_200): 3}


def assert_only_new_tags(result_df, input_dir):
    records = load(input_dir, "video_records")
    seen_tags = {row["hashtag"] for row in load(input_dir, "seen_hashtags")}
    first_by_tag = brute_force.first_occurrences(records)
    expected = [
        (first["seq"], tag)
        for tag, first in first_by_tag.items()
        if tag not in seen_tags
    ]
    rows = collect_rows(result_df.orderBy("seq"))
    actual = [(row["seq"], tag) for row in rows for tag in row["hashtags"]]
    false_positives = set(expected) - set(actual)
    assert [row["seq"] for row in rows] == sorted(row["seq"] for row in records)
    assert actual == [entry for entry in expected if entry not in false_positives]
    assert len(false_positives) <= 3 + 0.001 * len(expected)


def test_bloom_filters_remove_seen_tags(spark, given):
    assert_only_new_tags(hashtags.stream_bloom_first_seen(spark, given), given)


def test_bloom_filters_scale_out_with_fixed_size_and_bounded_error(
    spark, interrupted, tmp_path
):
    records = [
        record(n, [f"t{m}" for m in (n // 2, *range(50 * n, 50 * n + 50))])
        for n in range(1_300)
    ]
    seen_rows = [{"hashtag": f"t{n}"} for n in range(0, 9_000, 3)]
    (tmp_path / "whole").mkdir()
    input_dir = write_tables(
        tmp_path / "whole", video_records=records, seen_hashtags=seen_rows
    )
    batches = [
        records[:80],
        records[80:300],
        records[300:340],
        records[340:700],
        records[700:],
    ]
    job = interrupted(
        BloomFirstSeen,
        "video_records",
        batches,
        read_table(spark, input_dir, "seen_hashtags"),
    )
    assert_only_new_tags(job.result(), input_dir)

    filters = collect_rows(job.tags.table.read())
    assert len({row["shards"] for row in filters}) >= 3
    assert all(
        len(row["bits"]) == 143_776 // 8 and row["tags"] <= 10_000 for row in filters
    )


def test_compact_producer_bootstraps_from_seen_tags_and_rejects_mode_change(
    spark, interrupted, data, tmp_path, output
):
    seen_df = read_table(spark, data, "seen_hashtags")
    sink = FolderTopic(f"{tmp_path}/topic")
    categories_df = read_table(spark, data, "category_responses")
    batches = cut(load(data, "detail_responses"), "seq", 9)
    interrupted(
        Producer, "detail_responses", batches, categories_df, sink, seen_df, True
    )

    unseen_tags_expr = "[tag FOR tag IN hashtags IF NOT list_contains(earlier, tag)]"
    sql = f"""
        SELECT * EXCLUDE (ingest_ts, earlier) REPLACE ({unseen_tags_expr} AS hashtags)
        FROM ({ingest_sql.STREAM_INGEST_AND_PUBLISH}), (SELECT list(hashtag) earlier FROM seen_hashtags)
    """
    assert_matches_sql(sink.read_as(spark, RECORD_SCHEMA).drop("ingest_ts"), sql, data)
    assert_matches_sql(ingest.stream_bounded_memory_producer(spark, data), sql, data)
    with pytest.raises(ValueError, match="compact=True"):
        Producer(spark, output, categories_df, sink)


def test_hit_outcomes_resolve_regardless_of_arrival_order(
    spark, awkward, tmp_path, output
):
    sources = [
        IncrementalSource(spark, tmp_path, name)
        for name in ("search_responses", "detail_responses")
    ]
    searches, details = (
        cut(load(awkward, source.table), redelivered=3) for source in sources
    )
    waiting_fractions = []
    for batches in [
        (searches[0], []),
        (searches[1], details[2]),
        (searches[2], details[0] + details[1]),
    ]:
        stream = union_search_and_detail_responses(
            *(source.land(batch) for source, batch in zip(sources, batches))
        )
        outcomes_df = HitOutcomes(spark, output).catch_up(stream).result()
        waiting_fractions.append(
            outcomes_df.filter("outcome = 'waiting'").count() / outcomes_df.count()
        )
    assert waiting_fractions[0] == 1 and waiting_fractions[2] < 0.5
    assert_matches_sql(outcomes_df, ingest_sql.STREAM_HIT_OUTCOMES, awkward)


def test_delivery_tracker_detects_redeliveries_with_compact_state(spark, output):
    tracker = DeliveryTracker(
        spark, output, DeliverySemantics(scope="seq > 0", repeats=True)
    )
    offsets_df = spark.range(-3_200, 3_200).toDF("seq")
    tracker.record(offsets_df.filter("seq NOT IN (-65, 63)"), 0)
    assert tracker.delivered.read().count() == 101
    new_df = tracker.admit(offsets_df.union(spark.range(2**62, 2**62 + 1)), 1)
    assert sorted(row["seq"] for row in collect_rows(new_df)) == [-65, 63, 2**62]


def test_out_of_order_records_are_quarantined_and_batches_do_not_overlap(
    spark, tmp_path, output, caplog
):
    source = IncrementalSource(spark, tmp_path, "video_records")
    for seqs in (range(0, 50, 2), range(1, 99, 2)):
        source.land([record(seq) for seq in seqs])
    job = ChannelBatches(spark, output).catch_up(
        stream_table(spark, str(tmp_path), source.table, 1)
    )
    assert dict(job.result().select("first_seq", "last_seq").collect()) == {
        0: 48,
        49: 97,
    }
    assert spark.read.parquet(f"{output}/out_of_order").count() == 24
    assert "24 rows came after later ones" in caplog.text


def test_folder_topic_reads_one_file_per_batch_in_publish_order(
    spark, tmp_path, output
):
    sink = FolderTopic(f"{tmp_path}/topic", max_files=1)
    records_df = create_df(spark, (record(seq) for seq in range(60)))
    sink.publish(encode_messages(records_df.repartitionByRange(5, "seq")), "all")
    job = DecodeMessages(spark, output).catch_up(sink.subscribe(spark))
    batches = [
        sorted(row["msg_offset"] for row in collect_rows(job.records.read(n)))
        for n in range(5)
    ]
    assert sum(batches, []) == list(range(60))
    assert job.intake.ends.versions() == [2, 3, 4]


def expected_store(input_dir):
    messages = [
        {"partition_id": 0, "msg_offset": row["seq"], "ingest_ts": row.pop("ingest_ts")}
        | {"payload": json.dumps(row).encode()}
        for row in load(input_dir, "video_records")
    ]
    saved_rows = run_sql(
        f"WITH {SAVED_ROWS_CTE} SELECT *, false AS is_new FROM saved", input_dir
    ).to_pylist()
    saved_rows += [
        {**row, "is_new": True} for row in brute_force.build_consumer_logs(messages)
    ]
    expected = []
    logs = brute_force.group_rows(
        saved_rows, "log_name", itemgetter("is_new", "batch_id", "row_no")
    )
    for name, log in logs.items():
        defaults = {"log_name": name, "line_no": None, **dict.fromkeys(REPORT_FIELDS)}
        log_cols = ("is_new", *LOG_COLUMNS[name].values())
        rows = [
            {**defaults, "save_no": n, **{c: row[c] for c in log_cols}}
            for n, row in enumerate(log, 1)
        ]
        page_rows = rows[::-1][: 1 if name == METRICS_LOG else 10]
        if name == CATEGORY_LOG:
            page_rows.sort(key=lambda row: (row["views"] is None, -(row["views"] or 0)))
        for line_no, row in enumerate(page_rows, 1):
            row["line_no"] = line_no
        expected += rows
    return expected


def test_new_run_appends_to_external_store_and_refreshes_dashboard(spark, given):
    actual_df = dashboard.stream_store_and_show_reports(spark, given)
    assert_same_rows(collect_rows(actual_df), expected_store(given))


def test_external_store_and_dashboard_recover_after_failure(
    spark, interrupted, awkward, tmp_path
):
    logs = ResultLogs(spark, f"{tmp_path}/store", "json", {"compression": "gzip"})
    pages = Dashboard(spark, f"{tmp_path}/pages")
    import_archive(read_table(spark, awkward, "report_archive"), logs)
    batches = cut(load(awkward, "video_records"), "seq")
    interrupted(RecordConsumer, "video_records", batches, 25, logs, [pages.refresh])
    expected = expected_store(awkward)
    actual_df = with_log_positions(logs.read(), pages.read(), list(WRITE_ORDER_FIELDS))
    actual_df = actual_df.withColumn("is_new", actual_df.load_no > 0)
    assert_same_rows(collect_rows(actual_df.select(*expected[0])), expected)


def assert_frequent_tag_bounds(result_df, records, error_rate):
    counts = Counter(
        tag.lower() for row in records for _, tag in brute_force.get_indexed_tags(row)
    )
    max_error = error_rate * counts.total()
    rows = collect_rows(result_df)
    assert {row["total_uses"] for row in rows} == {counts.total()}
    assert {tag for tag in counts if counts[tag] >= 2 * max_error} <= {
        row["hashtag"] for row in rows
    }
    assert all(
        max_error <= row["uses"] <= counts[row["hashtag"]] <= row["uses"] + max_error
        for row in rows
    )


def test_frequent_tag_counts_are_within_error_bounds(spark, data):
    assert_frequent_tag_bounds(
        hashtags.stream_frequent_hashtags(spark, data),
        load(data, "video_records"),
        0.001,
    )


def test_frequent_tag_state_is_bounded(interrupted, given):
    records = load(given, "video_records")
    job = interrupted(FrequentHashtags, "video_records", cut(records), 0.01)
    assert_frequent_tag_bounds(job.result(), records, 0.01)
    assert job.summary.read().count() <= 101


def assert_within_ten_percent(result_df, records):
    actual_by_seq = {row["seq"]: row for row in collect_rows(result_df)}
    assert result_df.count() == len(records)
    for rows in brute_force.group_rows(records, "category", itemgetter("seq")).values():
        running_max_seconds = list(accumulate(map(brute_force.second_of, rows), max))
        for counter in COUNTERS:
            totals = brute_force.trailing_sums(
                [row[counter] for row in rows], running_max_seconds
            )
            for row, total in zip(rows, totals):
                assert (
                    total <= actual_by_seq[row["seq"]][f"est_{counter}"] <= 1.1 * total
                )


def test_bounded_totals_are_within_ten_percent(spark, data):
    result_df = windows.stream_bounded_trailing_totals(spark, data)
    assert_within_ten_percent(result_df, load(data, "video_records"))


def test_bounded_totals_keep_state_small(interrupted):
    busy_records = [
        record(n, second=3 * n - 900 * (n % 7 == 0), views=n % 90, likes=1)
        for n in range(3_000)
    ]
    # In this category, a record whose counters are all zero sets the maximum event time.
    idle_events = [(-1, 9_000, 0), (5_000, 0, 8), (5_001, 12_599, 1)]
    records = busy_records + [
        record(n, second=s, views=v, category="Idle") for n, s, v in idle_events
    ]
    job = interrupted(BoundedTrailingTotals, "video_records", cut(records, "seq"))
    assert_within_ten_percent(job.result(), records)
    assert job.histogram.read().count() < 250


def test_consumer_matches_sequential_reference(spark, given):
    expected = brute_force.build_consumer_logs(load(given, "topic_messages"))
    assert_same_rows(collect_rows(reports.stream_batch_reports(spark, given)), expected)


def test_full_consumer_preserves_buckets_and_partial_batches_across_restarts(
    spark, interrupted, awkward, output
):
    messages = load(awkward, "topic_messages")
    job = interrupted(WholeConsumer, "topic_messages", cut(messages, "msg_offset", 30))
    expected = brute_force.build_consumer_logs(messages)
    assert_same_rows(collect_rows(ReportingConsumer(spark, output).result()), expected)

    summaries = collect_rows(job.result())
    assert_same_rows(
        summaries, collect_rows(reports.stream_whole_consumer(spark, awkward))
    )
    assert len(summaries) == len(
        {(row["partition_id"], row["batch_id"]) for row in expected}
    )
    assert all(
        row["tags"] >= 25 and row["clusters"] and row["base_value"] is not None
        for row in summaries
    )

    valid_offsets = {
        video["msg_offset"] for video in brute_force.parse_valid_videos(messages)
    }
    expected_rejects = {
        row["msg_offset"]: row
        for row in messages
        if row["msg_offset"] not in valid_offsets
    }
    assert_same_rows(
        collect_rows(job.rejects.read().drop("reject_reason")),
        expected_rejects.values(),
    )


def test_full_consumer_partition_results_match_batch_analysis(
    spark, awkward, tmp_path, output
):
    videos = brute_force.parse_valid_videos(load(awkward, "topic_messages"))
    records = [
        {**video, "seq": video["msg_offset"]}
        for video in videos
        if video["partition_id"] == 1
    ]
    reference_dir = write_tables(tmp_path, video_records=records)
    job = WholeConsumer(spark, output).catch_up(
        stream_table(spark, awkward, "topic_messages")
    )

    def read_partition(table):
        return table.read().filter("partition_id = 1").drop("partition_id")

    features_df = read_partition(job.clustering.signatures).drop(
        "video_id", "title", "hashes"
    )
    assert_matches_sql(features_df, similarity_sql.BATCH_HASHTAG_TFIDF, reference_dir)
    clusters_df = read_partition(job.clustering.clusters)
    assert_matches_sql(
        clusters_df, similarity_sql.BATCH_HASHTAG_CLUSTERS, reference_dir
    )
    attributions = collect_rows(read_partition(job.explaining.attributions))
    assert len(attributions) == features_df.count()
    for rows in brute_force.group_rows(
        attributions, "batch_id", itemgetter("seq", "pos")
    ).values():
        x = brute_force.one_hot_tfidf([row["slot"] for row in rows])
        weights, intercept = brute_force.fit_logistic_regression(
            x, [row["label"] for row in rows]
        )
        assert [row["margin"] for row in rows] == pytest.approx(
            list(intercept + x @ weights), abs=1e-6
        )


def test_restart_without_checkpoint_raises(spark, awkward, output):
    AtomicDirectory(spark, output).mark("started")
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        FirstSeenHashtags(spark, output).start(
            stream_table(spark, awkward, "video_records")
        )


def test_write_error_fails_batch_and_restart_completes_it(spark, awkward, output):
    def fail_append(rows, load):
        raise OSError("disk full")

    job = ReportingConsumer(spark, output, 3)
    stream = stream_table(spark, awkward, "topic_messages")
    job.logs.tables[VIEWS_LOG].append = fail_append
    with pytest.raises(StreamingQueryException, match="disk full"):
        job.catch_up(stream)
    actual_df = ReportingConsumer(spark, output, 3).catch_up(stream).result()
    assert_same_rows(
        collect_rows(actual_df),
        brute_force.build_consumer_logs(load(awkward, "topic_messages"), 3),
    )
