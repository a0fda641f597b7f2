"""Ingestion queries, from the raw API responses and the catalog through to the published messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom import schemas
from trendloom.functions import tags
from trendloom.jobs import ingestion, producer
from trendloom.operators import catalog, ingest, responses
from trendloom.operators.hashtags import explode_hashtags
from trendloom.session import make_temp_path
from trendloom.sources.inputs import read_table, stream_table
from trendloom.sources.topics import FolderTopic
from trendloom.streaming.outcomes import HitOutcomes, union_search_and_detail_responses
from trendloom.streaming.producer import Producer


def category_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category dimension table with the latest name for each category id."""
    raw_responses = read_table(spark, data_dir, "category_responses")
    return ingestion.build_category_table(
        raw_responses, make_temp_path(spark, "categories")
    )


def search_hit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per video in each poll, with its position in the response."""
    return responses.parse_search_hits(read_table(spark, data_dir, "search_responses"))


def video_detail_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the first item of each detail response into raw, unvalidated string columns."""
    details = responses.parse_details(read_table(spark, data_dir, "detail_responses"))
    return details.filter("has_item").select(
        "seq", "ingest_ts", *responses.DETAIL_COLUMNS
    )


def extract_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract hashtags in any script from each raw description, with their position among its tags."""
    details = responses.validate_details(
        read_table(spark, data_dir, "detail_responses")
    )
    extracted = details.select(
        "seq", tags.extract_hashtags(F.col("description")).alias("hashtags")
    )
    return explode_hashtags(extracted.distinct())


def validate_video_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail response's reject reason, if any, and quarantine the invalid responses."""
    raw_responses = read_table(spark, data_dir, "detail_responses")
    return ingestion.quarantine_details(
        raw_responses, make_temp_path(spark, "quarantine")
    )


def normalize_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed video table, with category names, numeric counters and all hashtags."""
    return ingestion.build_video_table(
        read_table(spark, data_dir, "category_responses"),
        read_table(spark, data_dir, "detail_responses"),
        make_temp_path(spark, "videos"),
    )


def hits_with_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search hit to its video's latest valid details from any poll."""
    details = responses.validate_details(
        read_table(spark, data_dir, "detail_responses")
    )
    columns = ["title", "channel", "views"]
    enriched_hits = ingest.join_latest_details(
        search_hit_rows(spark, data_dir), details, columns
    )
    return enriched_hits.select(
        "search_seq", "hit_pos", "video_id", "detail_seq", *columns
    )


def poll_yield_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, answered and accepted hits per poll, to identify wasted API calls."""
    polls = read_table(spark, data_dir, "search_responses")
    details = responses.validate_details(
        read_table(spark, data_dir, "detail_responses")
    )
    return ingest.compute_poll_yield(polls, responses.parse_search_hits(polls), details)


def newest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 150 newest English videos for the US, matching what a single poll requests."""
    eligible = catalog.get_eligible_videos(read_table(spark, data_dir, "video_catalog"))
    return catalog.newest_candidates(eligible)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the eligible videos found and missed by the single-page polls, by publication hour."""
    eligible = catalog.get_eligible_videos(read_table(spark, data_dir, "video_catalog"))
    return catalog.compute_poll_coverage(eligible, search_hit_rows(spark, data_dir))


def ingest_and_publish_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer over the raw poll responses and return the published messages."""
    output_dir = make_temp_path(spark, "producer")
    topic = FolderTopic(f"{output_dir}/topic")
    producer.produce_from_polls(
        read_table(spark, data_dir, "category_responses"),
        read_table(spark, data_dir, "search_responses"),
        read_table(spark, data_dir, "detail_responses"),
        topic,
        output_dir,
    )
    published = topic.read_as(spark, producer.POLLED_RECORD_SCHEMA)
    return published.select(*producer.HIT_KEY, *schemas.VIDEO_FIELDS)


def stream_ingest_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming producer over the detail responses and return the published messages."""
    output_dir = make_temp_path(spark, "producer")
    topic = FolderTopic(f"{output_dir}/topic")
    job = Producer(
        spark, output_dir, read_table(spark, data_dir, "category_responses"), topic
    )
    job.catch_up(stream_table(spark, data_dir, "detail_responses"))
    return topic.read_as(spark, schemas.RECORD_SCHEMA)


def stream_bounded_memory_producer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer with Bloom filters seeded from earlier runs' tags and return its messages."""
    output_dir = make_temp_path(spark, "producer")
    topic = FolderTopic(f"{output_dir}/topic")
    seen_hashtags = read_table(spark, data_dir, "seen_hashtags")
    categories = read_table(spark, data_dir, "category_responses")
    job = Producer(spark, output_dir, categories, topic, seen_hashtags, compact=True)
    job.catch_up(stream_table(spark, data_dir, "detail_responses"))
    return topic.read_as(spark, schemas.RECORD_SCHEMA).drop("ingest_ts")


def stream_hit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each search hit's outcome (accepted, rejected or waiting) as responses arrive."""
    streams = (
        stream_table(spark, data_dir, name)
        for name in ("search_responses", "detail_responses")
    )
    job = HitOutcomes(spark, make_temp_path(spark, "outcomes"))
    return job.catch_up(union_search_and_detail_responses(*streams)).result()
