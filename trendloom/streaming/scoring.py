"""Streaming job that scores records with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.operators.attribution import score_records_by_top_hashtag
from trendloom.operators.logistic import LinearModel
from trendloom.sources.tables import AppendTable
from trendloom.streaming.base import StreamJob

SCORE_SCHEMA = "seq BIGINT, video_id STRING, hashtag STRING, slot INT, margin DOUBLE, probability DOUBLE"


class ScoreVideos(StreamJob):
    """Appends each record's top-scoring hashtag and its probability to ``scores``. The job is stateless."""

    caches_batches = False

    def __init__(self, spark: SparkSession, output: str, model: LinearModel) -> None:
        super().__init__(spark, output)
        self.model = model
        self.scores = AppendTable(spark, f"{output}/scores", SCORE_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("seq", "video_id", "hashtags")

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        self.scores.append(score_records_by_top_hashtag(batch_df, self.model), epoch)

    def result(self) -> DataFrame:
        return self.scores.read()
