"""Test fitted models against a dense Newton solver and attributions against their formula."""

import numpy as np
import pytest

from tests import brute_force
from tests.support import create_df, load, record, collect_rows, run_sql
from trendloom import schemas
from trendloom.jobs import analysis, training
from trendloom.operators.logistic import fit_slot_models
from trendloom.operators.validation import cross_validate
from trendloom.plans import models
from trendloom.plans.shared_sql import HASHED_CTE, LATEST_RECORDS_CTE, RECORDS_CTE
from trendloom.plans.similarity_sql import VIDEO_FEATURE_VECTORS
from trendloom.sources.inputs import read_table
from trendloom.sources.models import ModelStore


def load_occurrences(data_dir):
    sql = (
        f"WITH {RECORDS_CTE}, {HASHED_CTE} SELECT seq, pos, video_id, slot FROM hashed"
    )
    return run_sql(sql, data_dir).to_pylist()


def load_labels(data_dir):
    return {row["video_id"]: row["trended"] for row in load(data_dir, "video_labels")}


def assert_optimal_weights(result_df, slots, labels):
    is_labeled = np.array([label in (0, 1) for label in labels])
    x = brute_force.one_hot_tfidf(slots)[is_labeled]
    y = np.array(labels)[is_labeled].astype(int)
    labeled_slots = np.array(slots)[is_labeled]
    weights, intercept = brute_force.fit_logistic_regression(x, y)
    actual = result_df.orderBy("slot").toArrow().to_pydict()
    assert actual["slot"] == list(range(100))
    assert actual["examples"] == np.bincount(labeled_slots, minlength=100).tolist()
    assert (
        actual["positives"]
        == np.bincount(labeled_slots[y == 1], minlength=100).tolist()
    )
    assert actual["weight"] == pytest.approx(weights, abs=1e-6)
    assert actual["intercept"] == pytest.approx([intercept] * 100, abs=1e-6)
    return x, weights


def test_hashtag_model_is_optimal_and_can_be_reloaded(spark, data, output):
    tags = load_occurrences(data)
    labels = load_labels(data)
    result_df = training.train_hashtag_model(
        read_table(spark, data, "video_records"),
        read_table(spark, data, "video_labels"),
        output,
    )
    x, weights = assert_optimal_weights(
        result_df,
        [tag["slot"] for tag in tags],
        [labels.get(tag["video_id"]) for tag in tags],
    )
    saved_model = ModelStore(spark, f"{output}/models").load()
    assert saved_model.weights == pytest.approx(weights, abs=1e-6)
    assert saved_model.means == pytest.approx(x.mean(axis=0))
    assert saved_model.idf[x.any(axis=0)] == pytest.approx(x.max(axis=0)[x.any(axis=0)])


def test_random_baseline_stores_unbiased_labels_and_fits_optimal_weights(
    spark, data, output
):
    result_df = training.train_random_baseline(
        read_table(spark, data, "video_records"), output
    )
    saved_labels = collect_rows(spark.read.parquet(f"{output}/labels"))
    assert len(saved_labels) == len(load_occurrences(data))
    assert_optimal_weights(
        result_df,
        [row["slot"] for row in saved_labels],
        [row["label"] for row in saved_labels],
    )
    rows = collect_rows(result_df)
    assert all(
        abs(r["positives"] - r["examples"] / 2) <= 3 * r["examples"] ** 0.5
        for r in rows
    )
    assert rows == collect_rows(models.random_label_baseline(spark, data))


def test_single_class_produces_no_model(spark, output):
    records_df = create_df(spark, [record(1, ["a"]), record(2, ["b"])])
    labels_df = create_df(
        spark, [{"video_id": "v1", "trended": 1}], schemas.LABEL_SCHEMA
    )
    slots = collect_rows(training.train_hashtag_model(records_df, labels_df, output))
    assert {(row["weight"], row["intercept"]) for row in slots} == {(None, None)}
    scores_df = training.train_and_score_videos(records_df, labels_df, output)
    assert sorted(map(tuple, scores_df.collect())) == [
        ("v1", 1, None),
        ("v2", None, None),
    ]
    with pytest.raises(LookupError):
        ModelStore(spark, f"{output}/models").load()


def test_fit_converges_on_large_separable_counts(spark):
    counts = [(0, 1, 10**11), (1, 0, 3 * 10**11), (2, 0, 5), (2, 1, 1), (3, 1, 1)]
    counts_df = spark.createDataFrame(counts, "slot INT, label INT, uses BIGINT")
    model = fit_slot_models(counts_df, uses="uses", slots=4).first()
    weights = np.array(model.weights)
    idf = np.array(model.idf)
    residuals = (
        model.examples / (1 + np.exp(-model.intercept - weights * idf))
        - model.positives
    )
    assert np.abs([*(idf * residuals + weights), residuals.sum()]).max() < 1e-3


def fit_reference_video_model(data_dir):
    videos = run_sql(VIDEO_FEATURE_VECTORS, data_dir).to_pydict()
    labels = load_labels(data_dir)
    x = np.array(videos["features"])[:, :101]
    x[:, 100] = np.log1p(x[:, 100])
    y = np.array([labels.get(video_id) for video_id in videos["video_id"]], float)
    return (
        videos["video_id"],
        x,
        *brute_force.fit_logistic_regression(x[y <= 1], y[y <= 1]),
    )


def test_video_explanations_report_largest_contributions(spark, awkward):
    video_ids, x, weights, intercept = fit_reference_video_model(awkward)
    feature_names = [*(f"feature_{slot}" for slot in range(100)), "log_views"]
    rows = collect_rows(models.explain_video_predictions(spark, awkward))
    rows_by_video = brute_force.group_rows(rows, "video_id", lambda row: row["place"])
    labels = load_labels(awkward)
    feature_means = x[[labels.get(video_id) in (0, 1) for video_id in video_ids]].mean(
        axis=0
    )
    for video_id, values, phi in zip(video_ids, x, weights * (x - feature_means)):
        magnitudes = [abs(row["phi"]) for row in rows_by_video[video_id]]
        assert magnitudes == pytest.approx(np.sort(np.abs(phi))[:-4:-1], abs=0.01)
        for row in rows_by_video[video_id]:
            index = feature_names.index(row["feature"])
            expected = (
                values[index],
                phi[index],
                intercept + values @ weights,
                phi.sum(),
            )
            actual = (
                row["feature_value"],
                row["phi"],
                row["margin"],
                row["margin"] - row["base_value"],
            )
            assert actual == pytest.approx(expected, abs=0.01)


def test_video_probabilities_match_reference_model(spark, data, output):
    video_ids, x, weights, intercept = fit_reference_video_model(data)
    expected = dict(zip(video_ids, 1 / (1 + np.exp(-intercept - x @ weights))))
    labels = load_labels(data)

    scores_df = training.train_and_score_videos(
        read_table(spark, data, "video_records"),
        read_table(spark, data, "video_labels"),
        output,
    )
    rows = collect_rows(scores_df)
    assert {r["video_id"]: r["probability"] for r in rows} == pytest.approx(
        expected, abs=0.002
    )
    assert all(row["trended"] == labels.get(row["video_id"]) for row in rows)
    saved_model = ModelStore(spark, f"{output}/video_models").load()
    assert saved_model.weights == pytest.approx(weights, abs=0.01)


def test_cross_validation_metrics_match_reference_on_held_out_folds(spark, data):
    sql = f"""
        WITH {LATEST_RECORDS_CTE}, {HASHED_CTE} SELECT video_id, views, list(slot) slots FROM hashed GROUP BY ALL
    """
    labels = load_labels(data)
    videos = sorted(run_sql(sql, data).to_pylist(), key=lambda row: row["video_id"])
    videos = [row for row in videos if labels.get(row["video_id"]) in (0, 1)]
    term_counts = np.array([np.bincount(row["slots"], minlength=100) for row in videos])
    y = np.array([labels[row["video_id"]] for row in videos])

    fold_metrics = collect_rows(
        models.cross_validate_trending_model(spark, data).orderBy("fold")
    )
    assert len(fold_metrics) == 5
    for fold, row in enumerate(fold_metrics):
        test_mask = np.arange(len(y)) % 5 == fold
        idf = np.log(
            ((~test_mask).sum() + 1) / ((term_counts[~test_mask] > 0).sum(axis=0) + 1)
        )
        x = np.column_stack(
            [term_counts * idf, np.log1p([video["views"] for video in videos])]
        )
        weights, intercept = brute_force.fit_logistic_regression(
            x[~test_mask], y[~test_mask]
        )
        p = 1 / (1 + np.exp(-intercept - (x[test_mask] * weights).sum(axis=1)))
        is_positive = y[test_mask] == 1
        concordance = (np.sign(p[is_positive, None] - p[~is_positive]) + 1) / 2
        expected = {
            "fold": fold,
            "videos": test_mask.sum(),
            "positives": is_positive.sum(),
            "log_loss": -np.log(np.where(is_positive, p, 1 - p)).mean(),
            "accuracy": ((p > 0.5) == is_positive).mean(),
            "auc": concordance.mean() if concordance.size else None,
        }
        assert row == pytest.approx(expected, abs=1e-6)


def test_fold_metrics_are_null_for_single_class_training_set(spark):
    labels = [{"video_id": f"v{n}", "trended": int(n == 1)} for n in (1, 2, 3)]
    records_df = create_df(spark, (record(n) for n in (1, 2, 3, 4)))
    result_df = cross_validate(
        records_df, create_df(spark, labels, schemas.LABEL_SCHEMA)
    ).orderBy("fold")
    zero_margin_metrics = (1, 0, pytest.approx(np.log(2)), 1.0, None)
    expected = [
        (0, 1, 1, None, None, None),
        (1, *zero_margin_metrics),
        (2, *zero_margin_metrics),
    ]
    assert list(map(tuple, result_df.collect())) == expected


def test_per_batch_model_summary_and_explanation_match_reference(spark, data, output):
    result_df = analysis.explain_records(
        read_table(spark, data, "video_records"), output
    )
    job = analysis.AttributionJob(spark, output)
    batches = brute_force.group_rows(
        collect_rows(result_df), "batch_id", lambda row: (row["seq"], row["pos"])
    )
    summaries, first_explanations = (
        brute_force.group_rows(
            collect_rows(table.read()), "batch_id", lambda row: row["slot"]
        )
        for table in (job.summaries, job.firsts)
    )
    assert sorted(batches) == list(range(len(load(data, "video_records")) // 25))
    for batch_id, rows in batches.items():
        slots = [row["slot"] for row in rows]
        x = brute_force.one_hot_tfidf(slots)
        weights, intercept = brute_force.fit_logistic_regression(
            x, np.array([row["label"] for row in rows])
        )
        margins = intercept + x @ weights
        phi = weights * (x - x.mean(axis=0))
        last_step = [max(first_explanations[batch_id], key=lambda row: row["step_no"])]
        expected = [
            (rows, "margin", margins),
            (rows, "base_value", margins.mean()),
            (rows, "phi", phi[range(len(rows)), slots]),
            (summaries[batch_id], "mean_abs_phi", np.abs(phi).mean(axis=0)),
            (summaries[batch_id], "min_phi", phi.min(axis=0)),
            (summaries[batch_id], "max_phi", phi.max(axis=0)),
            (first_explanations[batch_id], "phi", phi[0]),
            (last_step, "running_value", margins[0]),
        ]
        for table, column, values in expected:
            np.testing.assert_allclose(
                [row[column] for row in table], values, atol=1e-6
            )


def test_batch_labels_are_deterministic_per_seed(spark, awkward, tmp_path):
    def collect_labels(result_df):
        return {
            (row["seq"], row["pos"]): row["label"] for row in collect_rows(result_df)
        }

    records_df = read_table(spark, awkward, "video_records").repartition(3)
    default_labels = collect_labels(models.batch_fit_and_explain(spark, awkward))
    assert default_labels == collect_labels(
        analysis.explain_records(records_df, f"{tmp_path}/same")
    )
    assert default_labels != collect_labels(
        analysis.explain_records(records_df, f"{tmp_path}/other", seed=7)
    )
    assert 0.42 < np.mean(list(default_labels.values())) < 0.58
