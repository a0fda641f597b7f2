"""Batch jobs for feature engineering and model training over a full table of records."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, nested_literal, sigmoid
from trendloom.operators.attribution import get_top_contributions
from trendloom.operators.features import (
    assemble_features,
    fit_idf,
    hash_occurrences,
    compute_video_term_frequencies,
)
from trendloom.operators.logistic import (
    LinearModel,
    fit_slot_models,
    fit_vector_model,
    with_random_labels,
    explode_slot_weights,
    build_labelled_video_slots,
)
from trendloom.schemas import COUNTERS
from trendloom.session import cached, checkpoint
from trendloom.sources.models import ModelStore, model_from_row
from trendloom.sources.tables import SnapshotTable, create_empty_df

LOG_VIEWS = "log_views"
REASON_SCHEMA = (
    "video_id STRING, place INT, feature STRING, feature_value DOUBLE, phi DOUBLE, "
    "base_value DOUBLE, margin DOUBLE"
)


def build_video_features(records: DataFrame, output: str) -> DataFrame:
    """Write each video's tag TF-IDF and counters to ``features``, and the IDF weights to ``idf``."""
    spark = records.sparkSession
    features_table = SnapshotTable(
        spark, f"{output}/features", "video_id STRING, features ARRAY<DOUBLE>"
    )
    idf_table = SnapshotTable(spark, f"{output}/idf", "idf ARRAY<DOUBLE>")
    with cached(compute_video_term_frequencies(records)) as videos_df:
        idf = fit_idf(videos_df)
        features_df = assemble_features(videos_df, idf, COUNTERS)
        features_table.save(
            features_df.withColumn("features", vector_to_array(F.col("features")))
        )
    single_row_df = spark.range(1, numPartitions=1)
    idf_table.save(
        single_row_df.select(nested_literal(idf.tolist(), "ARRAY<DOUBLE>").alias("idf"))
    )
    return features_table.read()


def train_hashtag_model(
    records: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Train on all tag occurrences, labelled by video, save to ``models``, and return the weights."""
    labelled_df = build_labelled_video_slots(hash_occurrences(records), labels)
    model_df = checkpoint(fit_slot_models(labelled_df, uses="uses"))
    model_row = model_df.first()
    if model_row.weights is not None:
        ModelStore(records.sparkSession, f"{output}/models").save(
            model_from_row(model_row)
        )
    return explode_slot_weights(model_df)


def train_random_baseline(
    records: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write a random label per tag occurrence to ``labels``, train on them, and return the weights."""
    schema = "seq BIGINT, pos INT, slot INT, label INT"
    labels_table = SnapshotTable(records.sparkSession, f"{output}/labels", schema)
    labels_table.save(
        with_random_labels(hash_occurrences(records), ["seq", "pos"], seed)
    )
    return explode_slot_weights(fit_slot_models(labels_table.read()))


def train_and_score_videos(
    records: DataFrame, labels: DataFrame, output: str
) -> DataFrame:
    """Train a trending classifier on tags and views, and write each video's probability to ``scores``.

    The model is saved to ``video_models``; its last weight is the coefficient of ``ln(1 + views)``.
    If either class is missing, no model is trained and all probabilities are null.
    """
    schema = "video_id STRING, trended INT, probability DOUBLE"
    scores_table = SnapshotTable(records.sparkSession, f"{output}/scores", schema)
    with _train_with_cached_videos(records, labels, output) as (features_df, model):
        margin = (
            model.margin(F.col("features")) if model else F.lit(None).cast("double")
        )
        scores_table.save(features_df.withColumn("probability", sigmoid(margin)))
    return scores_table.read()


def train_and_explain_videos(
    records: DataFrame, labels: DataFrame, output: str, k: int = 3
) -> DataFrame:
    """Train the video model and write each video's top ``k`` feature contributions to ``reasons``."""
    reasons_table = SnapshotTable(
        records.sparkSession, f"{output}/reasons", REASON_SCHEMA
    )
    with _train_with_cached_videos(records, labels, output) as (features_df, model):
        if model:
            reasons_table.save(
                get_top_contributions(features_df, model, [LOG_VIEWS], k)
            )
        else:
            reasons_table.save(create_empty_df(records.sparkSession, REASON_SCHEMA))
    return reasons_table.read()


@contextmanager
def _train_with_cached_videos(
    records: DataFrame, labels: DataFrame, output: str
) -> Iterator[tuple[DataFrame, LinearModel | None]]:
    """Train and save the video model, keeping the videos cached while the caller applies it."""
    videos_df = compute_video_term_frequencies(records).select(
        "video_id", "tf", F.log1p("views").alias(LOG_VIEWS)
    )
    with cached(videos_df.join(labels, "video_id", "left")) as labelled_df:
        idf = fit_idf(labelled_df)
        features_df = assemble_features(labelled_df, idf, [LOG_VIEWS])
        model = fit_vector_model(features_df, "trended", idf)
        if model:
            ModelStore(records.sparkSession, f"{output}/video_models").save(model)
        yield features_df, model
