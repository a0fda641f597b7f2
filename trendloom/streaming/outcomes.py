"""Outcome tracking for search hits, where search and detail responses arrive independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.functions.parsing import parse_json_object
from trendloom.operators.responses import SEARCH_BODY_SCHEMA, validate_details
from trendloom.sources.tables import MergeTable
from trendloom.streaming.base import StreamJob
from trendloom.streaming.intake import DeliverySemantics

CALL_KEYS = ["search_seq", "video_id"]
CALL_STATE_SCHEMA = (
    "search_seq BIGINT, video_id STRING, hit_positions ARRAY<INT>, attempts BIGINT, "
    "answer STRUCT<seq BIGINT, is_accepted BOOLEAN>"
)


def union_search_and_detail_responses(
    search_responses: DataFrame, detail_responses: DataFrame
) -> DataFrame:
    """Union search and detail responses into the input stream for :class:`HitOutcomes`."""
    search_df = search_responses.withColumn(
        "parsed", parse_json_object(F.col("body"), SEARCH_BODY_SCHEMA)
    ).selectExpr(
        "false AS is_answer",
        "seq",
        "seq AS search_seq",
        "parsed.items.id.videoId AS video_ids",
    )
    detail_df = validate_details(detail_responses).selectExpr(
        "true AS is_answer",
        "seq",
        "search_seq",
        "array(requested_id) AS video_ids",
        "struct(seq, reject_reason IS NULL AS is_accepted) AS answer",
    )
    return search_df.unionByName(detail_df, allowMissingColumns=True)


class HitOutcomes(StreamJob):
    """Maintains ``calls``: the hit positions and latest detail response for each search and video.

    Both response types upsert into the same row, so neither side needs buffering or a timeout.
    """

    delivery = DeliverySemantics(scope="is_answer", repeats=True)

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.calls = MergeTable(
            spark, f"{output}/calls", CALL_STATE_SCHEMA, CALL_KEYS, _combine
        )

    def step(self, rows: DataFrame, epoch: int) -> None:
        exploded_df = rows.select(
            "*", F.posexplode("video_ids").alias("pos", "video_id")
        )
        is_detail = F.col("is_answer")
        updates_df = exploded_df.filter("video_id IS NOT NULL").withColumns(
            {
                "hit_positions": F.when(~is_detail, F.array("pos")),
                "attempts": is_detail.cast("bigint"),
            }
        )
        self.calls.merge(_combine(updates_df), epoch)
        self.calls.forget_history()

    def result(self) -> DataFrame:
        """Return each hit as ``accepted`` or ``rejected`` by its latest detail response, else ``waiting``."""
        outcome = (
            F.when(F.col("attempts") == 0, "waiting")
            .when(F.col("answer.is_accepted"), "accepted")
            .otherwise("rejected")
        )
        return self.calls.read().select(
            "search_seq",
            F.explode("hit_positions").alias("hit_pos"),
            "video_id",
            "attempts",
            F.col("answer.seq").alias("detail_seq"),
            outcome.alias("outcome"),
        )


def _combine(rows: DataFrame) -> DataFrame:
    # All positions for a key come from one response body, so the collected list stays small.
    return rows.groupBy(CALL_KEYS).agg(
        F.flatten(F.collect_list("hit_positions")).alias("hit_positions"),
        F.sum("attempts").alias("attempts"),
        F.max("answer").alias("answer"),
    )
