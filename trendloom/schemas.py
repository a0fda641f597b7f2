"""Explicit schemas. Schema inference is never used, so an all-null column keeps its type."""

COUNTERS = ("views", "likes", "comments")
COUNTER_TOTALS_SCHEMA = "total_views BIGINT, total_likes BIGINT, total_comments BIGINT"

# One snapshot of a video. Videos are polled repeatedly, so video_id is not a unique key.
VIDEO_FIELDS = {
    "video_id": "STRING",
    "title": "STRING",
    "published_at": "STRING",
    "channel": "STRING",
    "description": "STRING",
    "hashtags": "ARRAY<STRING>",
    "category": "STRING",
    "views": "BIGINT",
    "likes": "BIGINT",
    "comments": "BIGINT",
}

UNKNOWN_CATEGORY = "Unknown"


def to_ddl(fields: dict[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to data types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


VIDEO_SCHEMA = to_ddl(VIDEO_FIELDS)

# A snapshot with its arrival sequence number (unique, not contiguous) and ingestion timestamp.
RECORD_FIELDS = {"seq": "BIGINT", "ingest_ts": "TIMESTAMP", **VIDEO_FIELDS}
RECORD_SCHEMA = to_ddl(RECORD_FIELDS)

# Composite key for a record or response. It stays unique even if a new run restarts seq.
ARRIVAL_COLUMNS = ("seq", "ingest_ts")

RESPONSE_SCHEMA = "seq BIGINT, ingest_ts TIMESTAMP, body STRING"

DETAIL_RESPONSE_SCHEMA = "seq BIGINT, ingest_ts TIMESTAMP, search_seq BIGINT, requested_id STRING, body STRING"

CATALOG_SCHEMA = (
    "video_id STRING, kind STRING, region_code STRING, lang STRING, published_at STRING, "
    "title STRING, channel STRING"
)

MESSAGE_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, ingest_ts TIMESTAMP, payload BINARY"
)

LABEL_SCHEMA = "video_id STRING, trended INT"

SEEN_HASHTAG_SCHEMA = "hashtag STRING, seen_ts TIMESTAMP"

# Value columns of the table that combines the five result logs.
REPORT_FIELDS = {
    "title": "STRING",
    "category": "STRING",
    "hashtag": "STRING",
    "views": "BIGINT",
    "likes": "BIGINT",
    "comments": "BIGINT",
}
ARCHIVE_SCHEMA = f"batch_id BIGINT, log_name STRING, row_no INT, saved_ts TIMESTAMP, {to_ddl(REPORT_FIELDS)}"

MODEL_SCHEMA = (
    "model_id BIGINT, saved_ts TIMESTAMP, intercept DOUBLE, "
    "weights ARRAY<DOUBLE>, idf ARRAY<DOUBLE>, means ARRAY<DOUBLE>"
)

EMBEDDING_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"
