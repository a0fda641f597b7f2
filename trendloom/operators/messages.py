"""JSON serialization and deserialization of video records, for batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.parsing import parse_json_integer, parse_json_object
from trendloom.operators.batching import BATCH_SIZE
from trendloom.schemas import COUNTERS, VIDEO_FIELDS, to_ddl

MESSAGE_KEY = ("partition_id", "msg_offset")

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# Parse counters as VARIANT to distinguish a counter of the wrong type from a malformed payload.
PAYLOAD_SCHEMA = to_ddl({**VIDEO_FIELDS, **dict.fromkeys(COUNTERS, "VARIANT")})
# VARIANT rejects some valid JSON, so payloads that fail are parsed again without their counters.
NON_COUNTER_SCHEMA = to_ddl(
    {name: dtype for name, dtype in VIDEO_FIELDS.items() if name not in COUNTERS}
)


def encode_messages(records: DataFrame) -> DataFrame:
    """Serialize each row as single-line JSON in a ``value`` column, including null fields."""
    return records.select(F.to_json(F.struct("*"), JSON_OPTIONS).alias("value"))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the binary ``payload`` into video columns and add ``reject_reason``.

    The reason is ``bad_payload``, ``no_video_id``, ``bad_counter``, or null for a valid message.
    Rejected messages keep their payload and have null video columns. Valid messages have
    populated video columns and a null payload.
    """
    json_text = F.col("payload").cast("string")
    parsed_fields = {name: F.col("parsed")[name] for name in VIDEO_FIELDS}
    counters = {name: parse_json_integer(parsed_fields[name]) for name in COUNTERS}
    video_columns = {**parsed_fields, **{name: F.col(name) for name in COUNTERS}}
    invalid_views, invalid_likes, invalid_comments = map(F.isnull, COUNTERS)
    reject_reason = (
        F.when(
            F.isnull("parsed") & F.isnull("reread") | ~F.is_valid_utf8(json_text),
            "bad_payload",
        )
        .when(F.coalesce("parsed.video_id", "reread.video_id").isNull(), "no_video_id")
        .when(invalid_views | invalid_likes | invalid_comments, "bad_counter")
    )
    is_valid = F.col("reject_reason").isNull()
    return (
        messages.withColumn("parsed", parse_json_object(json_text, PAYLOAD_SCHEMA))
        .withColumn(
            "reread",
            parse_json_object(
                F.when(F.isnull("parsed"), json_text), NON_COUNTER_SCHEMA
            ),
        )
        .withColumns(counters)
        .withColumn("reject_reason", reject_reason)
        .select(
            *(name for name in messages.columns if name != "payload"),
            F.when(~is_valid, F.col("payload")).alias("payload"),
            "reject_reason",
            *(
                F.when(is_valid, value).alias(name)
                for name, value in video_columns.items()
            ),
        )
    )


def compute_topic_health(
    messages: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Summarize each partition's deliveries, offset gaps, rejects, full batches and pending messages."""
    valid_count = F.col("messages") - F.col("rejected")
    offset_span = F.col("last_offset") - F.col("first_offset") + 1
    return (
        decode_messages(messages)
        .groupBy(*MESSAGE_KEY)
        .agg(F.count("*").alias("copies"), F.count("reject_reason").alias("bad_copies"))
        .groupBy("partition_id")
        .agg(
            F.sum("copies").alias("deliveries"),
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(F.col("bad_copies") > 0).alias("rejected"),
        )
        .select(
            "partition_id",
            "deliveries",
            "messages",
            "first_offset",
            "last_offset",
            (offset_span - F.col("messages")).alias("missing_offsets"),
            "rejected",
            F.call_function("div", valid_count, F.lit(batch_size)).alias(
                "full_batches"
            ),
            (valid_count % batch_size).alias("waiting"),
        )
    )
