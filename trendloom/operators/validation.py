"""Cross-validation of the trending model, fitting all folds in shared passes over the data.

Each pass sums every model's loss, gradient and Hessian over the videos. Newton's method needs about
eight passes, whereas a separate quasi-Newton fit per fold would take hundreds in total.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendloom.functions.numbers import nested_literal
from trendloom.operators.features import (
    NUM_SLOTS,
    compute_idf_weights,
    compute_video_term_frequencies,
)
from trendloom.operators.logistic import INVERSE_REGULARIZATION, MAX_ITERATIONS
from trendloom.operators.ordering import Ordering
from trendloom.session import cached, checkpoint

NUM_FOLDS = 5
# Convergence tolerance: stop when a step would reduce the loss by less than this fraction.
MIN_IMPROVEMENT = 1e-12

# A video's features are its slot counts, followed by ln(1 + views) and a constant 1 for the intercept.
NUM_INPUTS = NUM_SLOTS + 2


def cross_validate(
    records: DataFrame, labels: DataFrame, num_folds: int = NUM_FOLDS
) -> DataFrame:
    """Assign labelled videos to folds round-robin by id and return :func:`compute_fold_metrics`.

    Each fold is scored by a model whose weights and IDF are both fitted on the other folds only.
    """
    features = F.concat(
        vector_to_array(F.col("tf")), F.array(F.log1p("views"), F.lit(1.0))
    )
    labelled = compute_video_term_frequencies(records).join(
        labels.filter("trended IN (0, 1)"), "video_id"
    )
    with cached(labelled.select("video_id", "trended", "tf", "views")) as labelled:
        numbered = Ordering(labelled, ["video_id"]).running(
            labelled, sums={"number": F.lit(1)}
        )
        fold = ((F.col("number") - 1) % num_folds).cast("int")
        videos = checkpoint(
            numbered.select(fold.alias("fold"), "trended", features.alias("inputs"))
        )

    weights = nested_literal(_fit_folds(videos, num_folds), "ARRAY<ARRAY<DOUBLE>>")[
        F.col("fold")
    ]
    terms = F.zip_with("inputs", weights, lambda value, weight: value * weight)
    margin = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    return compute_fold_metrics(
        videos.select("fold", F.col("trended").alias("label"), margin.alias("margin"))
    )


def compute_fold_metrics(scored: DataFrame) -> DataFrame:
    """Compute video and positive counts, ``log_loss``, ``accuracy`` and exact ROC ``auc`` per ``fold``.

    ``scored`` has a ``label`` and the predicted log-odds as ``margin``, null if there was no model.
    AUC uses a running sum over the distinct margins, so a fold of any size is spread over all tasks.
    """
    positives = F.col("ones")
    negatives = F.col("zeros")
    margin = F.col("margin")
    label_counts = F.sum("label").alias("ones"), F.sum(1 - F.col("label")).alias(
        "zeros"
    )
    margin_counts = checkpoint(scored.groupBy("fold", "margin").agg(*label_counts))
    ranked = Ordering(margin_counts, ["margin"], ["fold"]).running(
        margin_counts, sums={"zeros_so_far": negatives}
    )

    num_videos = F.sum(positives + negatives)
    negative_class_loss = F.log1p(F.exp(-F.abs(margin))) + (margin + F.abs(margin)) / 2
    num_correct = F.when(margin > 0, positives).when(margin <= 0, negatives)
    negatives_below = F.when(margin.isNotNull(), F.col("zeros_so_far") - negatives / 2)
    return ranked.groupBy("fold").agg(
        num_videos.alias("videos"),
        F.sum(positives).alias("positives"),
        (
            F.sum((positives + negatives) * negative_class_loss - positives * margin)
            / num_videos
        ).alias("log_loss"),
        (F.sum(num_correct) / num_videos).alias("accuracy"),
        F.try_divide(
            F.sum(positives * negatives_below),
            F.sum(positives).cast("double") * F.sum(negatives),
        ).alias("auc"),
    )


def _fit_folds(videos: DataFrame, num_folds: int) -> list[list[float] | None]:
    """Return each fold's weights for the unscaled features, or None if its training set lacks a class."""
    entries = videos.select(
        "fold", F.posexplode(F.array_append("inputs", F.col("trended") * 1.0))
    )
    fold_counts = np.zeros((num_folds, NUM_INPUTS + 1))
    for fold, index, count in (
        entries.filter("col != 0").groupBy("fold", "pos").count().collect()
    ):
        fold_counts[fold, index] = count
    train_counts = fold_counts.sum(axis=0) - fold_counts
    num_examples, num_positives = train_counts[:, -2:].T
    trainable_folds = np.flatnonzero(
        (0 < num_positives) & (num_positives < num_examples)
    )

    scales = np.ones((len(trainable_folds), NUM_INPUTS))
    scales[:, :NUM_SLOTS] = compute_idf_weights(
        num_examples[trainable_folds, None], train_counts[trainable_folds, :NUM_SLOTS]
    )
    fold_weights = (
        dict(
            zip(
                trainable_folds, _solve_newton(videos, trainable_folds, scales).tolist()
            )
        )
        if len(trainable_folds)
        else {}
    )
    return [fold_weights.get(fold) for fold in range(num_folds)]


def _solve_newton(
    videos: DataFrame, held_out_folds: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    penalty = np.append(np.full(NUM_INPUTS - 1, 1 / INVERSE_REGULARIZATION), 0)
    best_weights, step = np.zeros((2, *scales.shape))
    best_loss = np.full(len(scales), np.inf)
    for _ in range(MAX_ITERATIONS):
        trial_weights = best_weights - step
        loss, gradient, hessian = _sum_derivatives(
            videos, held_out_folds, trial_weights * scales
        )
        loss = loss + (penalty * trial_weights**2).sum(axis=1) / 2
        gradient = gradient * scales + penalty * trial_weights
        hessian = hessian * scales[:, :, None] * scales[:, None, :] + np.diag(penalty)

        # Backtrack by halving the step of any model whose loss increased.
        improved = loss <= best_loss * (1 + MIN_IMPROVEMENT)
        best_weights[improved], best_loss[improved], step = (
            trial_weights[improved],
            loss[improved],
            step / 2,
        )
        step[improved] = np.linalg.solve(
            hessian[improved], gradient[improved, :, None]
        )[:, :, 0]
        if (
            improved.all()
            and ((step * gradient).sum(axis=1) <= MIN_IMPROVEMENT * loss).all()
        ):
            break
    return (best_weights - step) * scales


def _sum_derivatives(
    videos: DataFrame, held_out_folds: np.ndarray, weights: np.ndarray
) -> list[np.ndarray]:
    """Sum each model's loss, gradient and Hessian over the videos outside its held-out fold."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(weights), NUM_INPUTS + 2, NUM_INPUTS))
        for batch in batches:
            features = batch["inputs"].flatten().to_numpy().reshape(-1, NUM_INPUTS)
            for model_sums, fold, model_weights in zip(sums, held_out_folds, weights):
                train_mask = batch["fold"].to_numpy() != fold
                x = features[train_mask]
                labels = batch["trended"].to_numpy()[train_mask]
                margins = x @ model_weights
                probabilities = (1 + np.tanh(margins / 2)) / 2
                model_sums[0, 0] += (np.logaddexp(0, margins) - labels * margins).sum()
                model_sums[1] += (probabilities - labels) @ x
                model_sums[2:] += (x.T * probabilities * (1 - probabilities)) @ x
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    cell_sums = (
        videos.mapInArrow(compute_partial_sums, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
    )
    indices, values = (column.to_numpy() for column in cell_sums.toArrow().columns)
    totals = np.zeros((len(weights), NUM_INPUTS + 2, NUM_INPUTS))
    totals.flat[indices] = values
    return [totals[:, 0, 0], totals[:, 1], totals[:, 2:]]
