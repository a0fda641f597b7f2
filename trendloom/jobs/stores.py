"""Current-state tables with one row per hashtag or video, and the upserts that maintain them."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.numbers import checksum
from trendloom.functions.times import utc_day
from trendloom.operators.hashtags import explode_hashtags
from trendloom.schemas import ARRIVAL_COLUMNS, COUNTERS, VIDEO_FIELDS, to_ddl
from trendloom.session import cached
from trendloom.sources.tables import AppendTable, MergeTable

MERGED_RECORD_SCHEMA = "seq BIGINT, ingest_ts TIMESTAMP, load STRING"
SEEN_TAG_SCHEMA = (
    "hashtag STRING, first_ts TIMESTAMP, last_ts TIMESTAMP, uses BIGINT, is_new BOOLEAN"
)

CURRENT_VALUE_COLUMNS = ("title", "channel", "hashtags", "category", *COUNTERS)
CURRENT_VIDEO_SCHEMA = (
    "video_id STRING, last_seq BIGINT, first_ts TIMESTAMP, last_ts TIMESTAMP, sightings BIGINT, "
    + to_ddl({name: VIDEO_FIELDS[name] for name in CURRENT_VALUE_COLUMNS})
)


def seen_tag_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table of seen hashtags."""
    return MergeTable(
        spark, f"{output}/seen_hashtags", SEEN_TAG_SCHEMA, ["hashtag"], _aggregate_tags
    )


def current_video_table(spark: SparkSession, output: str) -> MergeTable:
    """Return the table holding the latest record for each video."""
    return MergeTable(
        spark,
        f"{output}/current_videos",
        CURRENT_VIDEO_SCHEMA,
        ["video_id"],
        _aggregate_videos,
    )


def merge_seen_hashtags(
    records: DataFrame, initial_tags: DataFrame, output: str
) -> DataFrame:
    """Upsert the records' tags into the seen hashtags table, which is seeded from ``initial_tags``.

    Records are identified by ``seq`` and ``ingest_ts``, and each is merged exactly once across runs.
    """

    def with_tag_stats(
        tags: DataFrame, timestamp_col: str, use_count: int, is_new: bool
    ) -> DataFrame:
        timestamps = dict.fromkeys(("first_ts", "last_ts"), F.col(timestamp_col))
        return tags.withColumns(
            {**timestamps, "uses": F.lit(use_count), "is_new": F.lit(is_new)}
        )

    def aggregate_by_load(new_records: DataFrame) -> DataFrame:
        return _aggregate_tags(
            with_tag_stats(explode_hashtags(new_records), "ingest_ts", 1, True),
            ["load"],
        )

    table = seen_tag_table(records.sparkSession, output)
    initial_load_id = (
        f"start-{initial_tags.agg(checksum(F.struct('hashtag', 'seen_ts'))).first()[0]}"
    )
    table.merge(
        _aggregate_tags(with_tag_stats(initial_tags, "seen_ts", 0, False)),
        initial_load_id,
    )
    _merge_loads(table, records.withColumn("load", F.lit("records")), aggregate_by_load)
    return table.read()


def upsert_daily_loads(records: DataFrame, output: str) -> DataFrame:
    """Upsert the records into the current videos table, one UTC day at a time.

    Daily loads may be out of order, partial or replayed; each record is merged exactly once.
    """

    def aggregate_by_load(new_records: DataFrame) -> DataFrame:
        timestamps = dict.fromkeys(("first_ts", "last_ts"), F.col("ingest_ts"))
        rows = new_records.withColumns(
            {**timestamps, "last_seq": F.col("seq"), "sightings": F.lit(1)}
        )
        return _aggregate_videos(rows, ["load"])

    table = current_video_table(records.sparkSession, output)
    _merge_loads(
        table,
        records.withColumn("load", utc_day("ingest_ts").cast("string")),
        aggregate_by_load,
    )
    return table.read()


def _merge_loads(
    table: MergeTable,
    records: DataFrame,
    aggregate_by_load: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge unprocessed records into the table, one ``load`` at a time.

    Record keys and their load IDs are first written to a write-ahead log next to the table. A key
    counts as processed only once its merge has committed, so the next run completes a partial one.
    """
    spark = records.sparkSession
    join_keys = list(ARRIVAL_COLUMNS)
    arrival_log = AppendTable(
        spark, f"{table.folder.path}_arrivals", MERGED_RECORD_SCHEMA
    )
    run_id = len(arrival_log.loads())
    if run_id:
        is_merged = F.col("load").isin(table.loads())
        records = records.join(
            arrival_log.read().filter(is_merged), join_keys, "left_anti"
        )
    records = records.withColumn("load", F.concat("load", F.lit(f"@{run_id}")))

    with cached(aggregate_by_load(records)) as updates:
        load_ids = sorted(
            load_id for (load_id,) in updates.select("load").distinct().collect()
        )
        if load_ids:
            arrival_log.append(records, run_id)
        for load_id in load_ids:
            table.merge(updates.filter(F.col("load") == load_id), load_id)


def _aggregate_tags(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    return rows.groupBy(*by, "hashtag").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("uses").alias("uses"),
        F.bool_and("is_new").alias("is_new"),
    )


def _aggregate_videos(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    aggregated = rows.groupBy(*by, "video_id").agg(
        F.min("first_ts").alias("first_ts"),
        F.sum("sightings").alias("sightings"),
        F.max(F.struct("last_ts", "last_seq", *CURRENT_VALUE_COLUMNS)).alias("latest"),
    )
    return aggregated.select(*by, "video_id", "first_ts", "sightings", "latest.*")
