"""L2-regularised logistic regression on hashtag features.

The objective is the summed logistic loss plus ``|w|^2 / (2c)``. Features are not rescaled and the
intercept is not penalised.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import DEFAULT_SEED, random_bit, nested_literal
from trendloom.operators.features import NUM_SLOTS, compute_idf_weights

INVERSE_REGULARIZATION = 1.0
MAX_ITERATIONS = 1_000
TOLERANCE = 1e-8

FITTED_FIELDS = (
    "examples ARRAY<BIGINT>, positives ARRAY<BIGINT>, idf ARRAY<DOUBLE>, means ARRAY<DOUBLE>, "
    "weights ARRAY<DOUBLE>, intercept DOUBLE, base_value DOUBLE"
)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted linear model with the IDF weights and feature means for scoring and explanation."""

    intercept: float
    weights: np.ndarray
    idf: np.ndarray
    means: np.ndarray

    @property
    def slots(self) -> int:
        """The number of slots that tags must be hashed to."""
        return len(self.idf)

    def columns(self) -> dict[str, Column]:
        """Return the model as literal columns, named to match :func:`fit_slot_models`."""
        return {
            "idf": nested_literal(self.idf.tolist(), "ARRAY<DOUBLE>"),
            "means": nested_literal(self.means.tolist(), "ARRAY<DOUBLE>"),
            "weights": nested_literal(self.weights.tolist(), "ARRAY<DOUBLE>"),
            "intercept": F.lit(float(self.intercept)),
            "base_value": F.lit(float(self.intercept + self.weights @ self.means)),
        }

    def margin(self, features: Column) -> Column:
        """Compute the log-odds for a feature vector column."""
        terms = F.zip_with(
            vector_to_array(features), self.columns()["weights"], lambda x, w: x * w
        )
        return F.aggregate(
            terms, F.lit(float(self.intercept)), lambda acc, term: acc + term
        )


def with_random_labels(
    tags: DataFrame, key_cols: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add an independent, uniformly random binary ``label`` per key as a no-signal baseline."""
    return tags.withColumn("label", random_bit(seed, "label", *key_cols))


def build_labelled_video_slots(tags: DataFrame, labels: DataFrame) -> DataFrame:
    """Count ``uses`` per video and slot, and join the video's ``label`` (null if unlabelled).

    Aggregating before the join limits each video to one row per slot, however often it was polled.
    """
    slot_counts = tags.groupBy("video_id", "slot").agg(F.count("*").alias("uses"))
    return slot_counts.join(
        labels.select("video_id", F.col("trended").alias("label")), "video_id", "left"
    )


def fit_slot_models(
    labelled: DataFrame,
    by: Sequence[str] = (),
    uses: str | None = None,
    slots: int = NUM_SLOTS,
    c: float = INVERSE_REGULARIZATION,
) -> DataFrame:
    """Fit one model per group from occurrences with a ``label``, as a row of ``FITTED_FIELDS``.

    All occurrences in a slot have the same vector, so three counts per slot are sufficient
    statistics for the loss: one aggregation replaces an iterative solver's passes over the data.
    ``uses`` names a column of frequency weights. Rows labelled neither 0 nor 1 contribute only to
    ``idf``. The weights, intercept and base value are null unless both classes are present.
    """
    row_weight = F.col(uses) if uses else F.lit(1)
    label = F.col("label")
    counts = F.struct(
        "slot",
        F.sum(row_weight).alias("occurrences"),
        F.sum(F.when(label.isin(0, 1), row_weight).otherwise(0)).alias("examples"),
        F.sum(F.when(label == 1, row_weight).otherwise(0)).alias("positives"),
    )

    @F.arrow_udf(FITTED_FIELDS)
    def fit(groups: pa.Array) -> pa.Array:
        return _fit_group_models(groups, slots, c)

    return (
        labelled.groupBy(*by, "slot")
        .agg(counts.alias("counts"))
        .groupBy(*by)
        .agg(F.collect_list("counts").alias("counts"))
        .select(*by, F.inline(F.array(fit("counts"))))
    )


def explode_slot_weights(models: DataFrame) -> DataFrame:
    """Explode a fitted model into one row per slot."""
    slot = F.col("slot")
    return models.select("*", F.posexplode("examples").alias("slot", "in_slot")).select(
        slot,
        F.col("in_slot").alias("examples"),
        F.col("positives")[slot].alias("positives"),
        F.col("weights")[slot].alias("weight"),
        "intercept",
    )


def fit_vector_model(
    df: DataFrame, label_col: str, idf: np.ndarray, c: float = INVERSE_REGULARIZATION
) -> LinearModel | None:
    """Fit an MLlib model on ``features`` of rows labelled 0 or 1; return None if a class is missing."""
    examples = df.filter(F.col(label_col).isin(0, 1)).select("features", label_col)
    num_examples, num_positives = examples.agg(
        F.count("*"), F.count_if(F.col(label_col) == 1)
    ).first()
    if not 0 < num_positives < num_examples:
        return None
    model = LogisticRegression(
        labelCol=label_col,
        regParam=1 / (c * num_examples),
        standardization=False,
        maxIter=MAX_ITERATIONS,
    ).fit(examples)
    means = examples.agg(Summarizer.mean(F.col("features"))).first()[0]
    return LinearModel(
        model.intercept, model.coefficients.toArray(), idf, means.toArray()
    )


def _fit_group_models(groups: pa.ListArray, slots: int, c: float) -> pa.StructArray:
    """Fit all groups in an Arrow batch at once, vectorised over (group, slot) matrices."""
    entries = groups.flatten()
    indices = groups.value_parent_indices().to_numpy(), entries.field("slot").to_numpy()
    occurrences, examples, positives = counts = np.zeros(
        (3, len(groups), slots), dtype=np.int64
    )
    for matrix, name in zip(counts, ("occurrences", "examples", "positives")):
        matrix[indices] = entries.field(name).to_numpy()

    idf = compute_idf_weights(occurrences.sum(axis=1, keepdims=True), occurrences)
    means = idf * examples / np.maximum(examples.sum(axis=1, keepdims=True), 1)
    has_both_classes = (positives.sum(axis=1) > 0) & (
        positives.sum(axis=1) < examples.sum(axis=1)
    )
    weights = np.zeros_like(idf)
    intercept = np.zeros(len(groups))
    weights[has_both_classes], intercept[has_both_classes] = _solve_newton(
        idf[has_both_classes],
        examples[has_both_classes],
        positives[has_both_classes],
        c,
    )

    def to_list_array(matrix: np.ndarray, mask: pa.Array | None = None) -> pa.ListArray:
        offsets = np.arange(len(matrix) + 1, dtype=np.int32) * slots
        return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)

    fields = {
        "examples": to_list_array(examples),
        "positives": to_list_array(positives),
        "idf": to_list_array(idf),
        "means": to_list_array(means),
        "weights": to_list_array(weights, pa.array(~has_both_classes)),
        "intercept": pa.array(intercept, mask=~has_both_classes),
        "base_value": pa.array(
            intercept + (weights * means).sum(axis=1), mask=~has_both_classes
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def _solve_newton(
    x: np.ndarray, examples: np.ndarray, positives: np.ndarray, c: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a batch of models using the damped Newton method.

    Weights are coupled only through the intercept, so eliminating it solves each step in linear
    time. Damping by ``log(1 + d) / d``, where d is the largest margin change, always decreases
    the logistic loss (Sun and Tran-Dinh, 2019), so no line search is needed.
    """

    def sum_over_slots(matrix: np.ndarray) -> np.ndarray:
        return matrix.sum(axis=1, keepdims=True)

    weights = np.zeros_like(x)
    intercept = np.log(sum_over_slots(positives) / sum_over_slots(examples - positives))
    for _ in range(MAX_ITERATIONS):
        probability = 1 / (1 + np.exp(-intercept - weights * x))
        residual = examples * probability - positives
        curvature = examples * probability * (1 - probability)
        gradient = x * residual + weights / c
        hessian_diag = x * x * curvature + 1 / c
        intercept_step = sum_over_slots(
            residual - x * curvature * gradient / hessian_diag
        ) / sum_over_slots(curvature / (c * hessian_diag))
        weight_step = (gradient - x * curvature * intercept_step) / hessian_diag
        max_change = (np.abs(intercept_step) + np.abs(x * weight_step)).max(
            axis=1, keepdims=True
        )
        if (max_change < TOLERANCE).all():
            break
        damping = np.where(
            max_change < TOLERANCE,
            0,
            np.log1p(max_change) / np.maximum(max_change, TOLERANCE),
        )
        weights -= damping * weight_step
        intercept -= damping * intercept_step
    return weights, intercept[:, 0]
