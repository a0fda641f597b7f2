"""Queries that train, apply and explain linear models on hashtag features."""

from pyspark.sql import DataFrame, SparkSession

from trendloom.jobs import analysis, training
from trendloom.operators import attribution, validation
from trendloom.operators.batching import TASK_BATCH_KEYS, full_batches
from trendloom.operators.logistic import LinearModel
from trendloom.operators.ordering import TASK
from trendloom.session import make_temp_path
from trendloom.sources.inputs import read_table, stream_table
from trendloom.sources.models import get_latest_model
from trendloom.streaming.scoring import ScoreVideos


def fit_hashtag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on hashtag occurrences with their videos' labels and return each slot's weight."""
    return training.train_hashtag_model(
        read_table(spark, data_dir, "video_records"),
        read_table(spark, data_dir, "video_labels"),
        make_temp_path(spark, "model"),
    )


def random_label_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on random labels to show how large each slot's weight can get by chance."""
    records = read_table(spark, data_dir, "video_records")
    return training.train_random_baseline(records, make_temp_path(spark, "baseline"))


def predict_trending_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on labelled videos' tags and views, then predict each video's trending probability."""
    return training.train_and_score_videos(
        read_table(spark, data_dir, "video_records"),
        read_table(spark, data_dir, "video_labels"),
        make_temp_path(spark, "predictions"),
    )


def explain_video_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's top three features by absolute contribution to its trending score."""
    return training.train_and_explain_videos(
        read_table(spark, data_dir, "video_records"),
        read_table(spark, data_dir, "video_labels"),
        make_temp_path(spark, "reasons"),
    )


def cross_validate_trending_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation and return log loss, accuracy and ROC AUC per fold."""
    records = read_table(spark, data_dir, "video_records")
    return validation.cross_validate(
        records, read_table(spark, data_dir, "video_labels")
    )


def batch_fit_and_explain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per batch and return the attribution for each hashtag occurrence."""
    records = read_table(spark, data_dir, "video_records")
    return analysis.explain_records(records, make_temp_path(spark, "explanations"))


def linear_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the latest model's output per occurrence into a base value and contributions."""
    records = read_table(spark, data_dir, "video_records")
    return attribution.attribution_vectors(records, _load_latest_model(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest model's features by mean absolute contribution over the records."""
    records = read_table(spark, data_dir, "video_records")
    return attribution.feature_importance(records, _load_latest_model(spark, data_dir))


def explain_first_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest model's per-feature contributions for the first tag of each batch."""
    model = _load_latest_model(spark, data_dir)
    first_records = full_batches(read_table(spark, data_dir, "video_records")).filter(
        "row_no = 1"
    )
    first_slots = attribution.first_tag_slots(
        first_records, TASK_BATCH_KEYS, model.slots
    )
    steps = attribution.compute_force_plot_steps(
        first_slots.withColumns(model.columns()), TASK_BATCH_KEYS
    )
    return steps.drop("base_value", TASK)


def stream_score_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each streamed record with the latest model and report its highest-scoring tag."""
    job = ScoreVideos(
        spark, make_temp_path(spark, "scores"), _load_latest_model(spark, data_dir)
    )
    return job.catch_up(stream_table(spark, data_dir, "video_records")).result()


def _load_latest_model(spark: SparkSession, data_dir: str) -> LinearModel:
    return get_latest_model(read_table(spark, data_dir, "saved_models"))
