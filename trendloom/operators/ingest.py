"""Transform parsed responses into video records and compute polling metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.tags import extract_hashtags
from trendloom.operators.joins import Dimension, salted_join
from trendloom.operators.responses import accepted, parse_categories
from trendloom.schemas import RECORD_FIELDS, UNKNOWN_CATEGORY


def build_category_dimension(category_responses: DataFrame) -> Dimension:
    """Build a checkpointed lookup table of category names keyed by ``category_id``."""
    return Dimension(parse_categories(category_responses), ["category_id"])


def with_hashtags(details: DataFrame) -> DataFrame:
    """Replace a null ``description`` with an empty string and extract all its ``hashtags``."""
    description = F.coalesce("description", F.lit(""))
    return details.withColumns(
        {"description": description, "hashtags": extract_hashtags(description)}
    )


def normalize_videos(
    details: DataFrame, categories: Dimension, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Convert accepted details to video records with all hashtags, with ``passthrough_cols`` first."""
    return to_video_records(with_hashtags(details), categories, passthrough_cols)


def to_video_records(
    details: DataFrame, categories: Dimension, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Build video records as :func:`normalize_videos` does, from details that already have hashtags."""
    return (
        categories.attach_to(accepted(details))
        .withColumn("category", F.coalesce("category", F.lit(UNKNOWN_CATEGORY)))
        .select(*passthrough_cols, *RECORD_FIELDS)
    )


def join_latest_details(
    hits: DataFrame, details: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Enrich each hit with ``detail_seq`` and ``columns`` from its video's latest accepted response.

    Hits on videos without an accepted response are dropped.
    """
    latest_details = _get_latest_details(
        accepted(details), ["requested_id"], ["seq", *columns]
    )
    renamed = latest_details.withColumnsRenamed(
        {"requested_id": "video_id", "seq": "detail_seq"}
    )
    return salted_join(hits, renamed, ["video_id"])


def join_poll_details(
    hits: DataFrame, details: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Enrich each hit with ``columns`` and ``reject_reason`` from its latest response in the same poll.

    ``video_id`` is renamed to ``requested_id``. Unmatched hits are rejected with ``no_response``.
    Each poll is a single response body, so the join has no hot keys.
    """
    join_keys = ["search_seq", "requested_id"]
    responses = _get_latest_details(
        details, join_keys, ["reject_reason", *columns]
    ).withColumn("_found", F.lit(True))
    reject_reason = F.when(F.col("_found"), F.col("reject_reason")).otherwise(
        "no_response"
    )
    return (
        hits.withColumnRenamed("video_id", "requested_id")
        .join(responses, join_keys, "left")
        .withColumn("reject_reason", reject_reason)
        .drop("_found")
    )


def compute_poll_yield(
    polls: DataFrame, hits: DataFrame, details: DataFrame
) -> DataFrame:
    """Count each poll's hits and its distinct, new, answered and accepted videos."""
    hit_counts = hits.groupBy("search_seq", "video_id").agg(F.count("*").alias("hits"))
    poll_stats = (
        join_poll_details(hit_counts, details, [])
        .groupBy("search_seq")
        .agg(
            F.sum("hits").alias("hits"),
            F.count("*").alias("videos"),
            F.count_if(~F.col("reject_reason").eqNullSafe("no_response")).alias(
                "answered"
            ),
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        )
    )
    new_video_counts = (
        hit_counts.groupBy("video_id")
        .agg(F.min("search_seq").alias("search_seq"))
        .groupBy("search_seq")
        .agg(F.count("*").alias("new_videos"))
    )
    return (
        polls.select(F.col("seq").alias("search_seq"))
        .distinct()
        .join(poll_stats, "search_seq", "left")
        .join(new_video_counts, "search_seq", "left")
        .select("search_seq", "hits", "videos", "new_videos", "answered", "accepted")
        .fillna(0)
    )


def _get_latest_details(
    details: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    latest = F.max_by(F.struct(*columns), "seq").alias("newest")
    return details.groupBy(*by).agg(latest).select(*by, "newest.*")
