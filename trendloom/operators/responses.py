"""Parsing and flattening of raw API responses.

Rows with the same ``seq`` are duplicates and count once. JSON nulls are treated as missing fields,
and an unparseable body yields no items. Deduplication runs after parsing, so only the fields a
query uses are shuffled, never the raw bodies.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.parsing import parse_json_object, parse_counter

# Schemas of the fields read from the three types of response body.
CATEGORY_BODY_SCHEMA = "items ARRAY<STRUCT<id STRING, snippet STRUCT<title STRING>>>"
SEARCH_BODY_SCHEMA = "items ARRAY<STRUCT<id STRUCT<videoId STRING>>>"
DETAIL_BODY_SCHEMA = """items ARRAY<STRUCT<
    id STRING,
    snippet STRUCT<
        title STRING, publishedAt STRING, channelTitle STRING, description STRING, categoryId STRING
    >,
    statistics STRUCT<viewCount STRING, likeCount STRING, commentCount STRING>
>>"""

# Maps each raw video column to its source field in a detail item.
DETAIL_COLUMNS = {
    "video_id": "id",
    "title": "snippet.title",
    "published_at": "snippet.publishedAt",
    "channel": "snippet.channelTitle",
    "description": "snippet.description",
    "category_id": "snippet.categoryId",
    "view_count": "statistics.viewCount",
    "like_count": "statistics.likeCount",
    "comment_count": "statistics.commentCount",
}
REQUIRED_COLUMNS = ("video_id", "title", "published_at", "channel")
RAW_COUNTER_COLUMNS = {
    "views": "view_count",
    "likes": "like_count",
    "comments": "comment_count",
}


def parse_categories(responses: DataFrame) -> DataFrame:
    """Return the latest ``category`` name for each ``category_id``, by ``seq`` and then position."""
    return (
        _explode_items(responses, CATEGORY_BODY_SCHEMA)
        .filter(F.col("item.id").isNotNull() & F.col("item.snippet.title").isNotNull())
        .groupBy(F.col("item.id").alias("category_id"))
        .agg(F.max_by("item.snippet.title", F.struct("seq", "pos")).alias("category"))
    )


def parse_search_hits(responses: DataFrame) -> DataFrame:
    """Return ``search_seq``, ``hit_pos``, ``ingest_ts`` and ``video_id`` for each video search hit."""
    return (
        _explode_items(responses, SEARCH_BODY_SCHEMA)
        .select(
            F.col("seq").alias("search_seq"),
            F.col("pos").alias("hit_pos"),
            "ingest_ts",
            F.col("item.id.videoId").alias("video_id"),
        )
        .filter(F.col("video_id").isNotNull())
        .distinct()
    )


def parse_details(responses: DataFrame) -> DataFrame:
    """Apply :func:`validate_details` and deduplicate the responses by ``seq``."""
    return validate_details(responses).dropDuplicates(["seq"])


def validate_details(responses: DataFrame) -> DataFrame:
    """Flatten and validate the first item of each detail response, in batch or streaming mode.

    Adds the raw ``DETAIL_COLUMNS``, the numeric counters, ``has_item``, and ``reject_reason``,
    which is null if the response yields a record. Only rejected responses keep their ``body``.
    """
    raw_columns = {
        name: F.col(f"item.{field_path}") for name, field_path in DETAIL_COLUMNS.items()
    }
    counters = {
        name: parse_counter(raw_columns[raw_name])
        for name, raw_name in RAW_COUNTER_COLUMNS.items()
    }
    reject_reason = (
        F.when(F.col("parsed").isNull(), "bad_json")
        .when(F.col("item").isNull(), "no_item")
        .when(F.col("item.snippet").isNull(), "no_snippet")
        .when(F.col("item.statistics").isNull(), "no_statistics")
        .when(_any_null(*REQUIRED_COLUMNS), "missing_field")
        .when(_any_null(*counters), "bad_counter")
    )
    return (
        responses.withColumn(
            "parsed", parse_json_object(F.col("body"), DETAIL_BODY_SCHEMA)
        )
        .withColumn("item", F.get("parsed.items", 0))
        .withColumns({**raw_columns, **counters, "has_item": F.col("item").isNotNull()})
        .withColumn("reject_reason", reject_reason)
        .withColumn("body", F.when(F.col("reject_reason").isNotNull(), F.col("body")))
        .drop("parsed", "item")
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a ``reject_reason``."""
    return df.filter(F.col("reject_reason").isNull())


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a ``reject_reason``."""
    return df.filter(F.col("reject_reason").isNotNull())


def _explode_items(responses: DataFrame, body_schema: str) -> DataFrame:
    parsed = responses.withColumn(
        "parsed", parse_json_object(F.col("body"), body_schema)
    )
    return parsed.select(
        "seq", "ingest_ts", F.posexplode("parsed.items").alias("pos", "item")
    )


def _any_null(*columns: str) -> Column:
    return reduce(or_, map(F.isnull, columns))
