"""Clustering and feature attribution for batches of records, shared with the streaming consumer.

Batches are grouped by key rather than looped over, so each step processes all batches of a load at once.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trendloom.functions.numbers import DEFAULT_SEED
from trendloom.jobs.progress import find_missing_loads
from trendloom.operators.attribution import (
    attribution_summary,
    compute_force_plot_steps,
    first_tag_slots,
    with_margin,
)
from trendloom.operators.batching import BATCH_KEYS, TASK_BATCH_KEYS, full_batches
from trendloom.operators.features import (
    NUM_SLOTS,
    compute_batch_tfidf,
    hash_occurrences,
)
from trendloom.operators.logistic import (
    FITTED_FIELDS,
    fit_slot_models,
    with_random_labels,
)
from trendloom.operators.similarity import (
    build_hashtag_clusters,
    compute_lsh_signatures,
    similar_videos,
)
from trendloom.schemas import to_ddl
from trendloom.session import cached, run_concurrently
from trendloom.sources.tables import AppendTable

SIGNATURE_SCHEMA = (
    "seq BIGINT, pos INT, video_id STRING, title STRING, hashtag STRING, slot INT, tfidf DOUBLE, "
    "hashes ARRAY<INT>"
)
VIDEO_PAIR_SCHEMA = "video_a STRING, video_b STRING, distance DOUBLE"
CLUSTER_SCHEMA = "cluster_id STRING, hashtags_in_cluster ARRAY<STRING>"
ATTRIBUTION_SCHEMA = "seq BIGINT, pos INT, slot INT, label INT, margin DOUBLE, base_value DOUBLE, phi DOUBLE"
SUMMARY_SCHEMA = (
    "slot INT, feature STRING, place INT, "
    "mean_phi DOUBLE, min_phi DOUBLE, max_phi DOUBLE, mean_abs_phi DOUBLE"
)
EXPLANATION_SCHEMA = (
    "slot INT, seq BIGINT, step_no INT, feature_value DOUBLE, phi DOUBLE, running_value DOUBLE, "
    "base_value DOUBLE"
)


def create_batch_table(
    spark: SparkSession, path: str, by: Sequence[str], fields: str
) -> AppendTable:
    """Create an append-only table whose schema starts with the batch key columns."""
    return AppendTable(spark, path, f"{to_ddl(dict.fromkeys(by, 'BIGINT'))}, {fields}")


class ClusteringJob:
    """Writes each batch's ``signatures``, ``similar_videos`` and ``clusters``."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        by: Sequence[str] = BATCH_KEYS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        self.spark, self.by, self.seed = spark, by, seed
        self.signatures = create_batch_table(
            spark, f"{output}/signatures", by, SIGNATURE_SCHEMA
        )
        self.pairs = create_batch_table(
            spark, f"{output}/similar_videos", by, VIDEO_PAIR_SCHEMA
        )
        self.clusters = create_batch_table(
            spark, f"{output}/clusters", by, CLUSTER_SCHEMA
        )

    def add(
        self, batches: DataFrame, load_id: str | int, by: Sequence[str] = ()
    ) -> None:
        """Cluster a load of full batches. ``by`` may extend the batch key with partitioning columns."""
        by = list(by or self.by)
        projected = batches.select(*by, "seq", "video_id", "title", "hashtags")
        with cached(
            compute_batch_tfidf(projected, by).drop("token", "is_default")
        ) as features:
            # Run this write first to materialize the cache; concurrent writes would each compute it.
            self.signatures.append(compute_lsh_signatures(features, self.seed), load_id)
            writes = [
                partial(self.pairs.append, similar_videos(features, by), load_id),
                partial(
                    self.clusters.append, build_hashtag_clusters(features, by), load_id
                ),
            ]
            run_concurrently(self.spark, writes)


class AttributionJob:
    """Fits a model per batch on random labels, giving a chance baseline for feature attributions.

    Writes the ``models``, per-occurrence ``attributions``, a per-feature ``attribution_summary``,
    and a per-feature explanation of each batch's ``first_occurrence``.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        by: Sequence[str] = BATCH_KEYS,
        seed: int = DEFAULT_SEED,
    ) -> None:
        self.spark = spark
        self.by = list(by)
        self.seed = seed
        self.models = create_batch_table(spark, f"{output}/models", by, FITTED_FIELDS)
        self.attributions = create_batch_table(
            spark, f"{output}/attributions", by, ATTRIBUTION_SCHEMA
        )
        self.summaries = create_batch_table(
            spark, f"{output}/attribution_summary", by, SUMMARY_SCHEMA
        )
        self.firsts = create_batch_table(
            spark, f"{output}/first_occurrence", by, EXPLANATION_SCHEMA
        )

    def add(
        self, batches: DataFrame, load_id: str | int, by: Sequence[str] = ()
    ) -> None:
        """Fit models and write attributions for a load of full batches.

        Arguments match :meth:`ClusteringJob.add`. Cache ``batches``, as it is read several times.
        """
        by = list(by or self.by)
        labelled = with_random_labels(
            hash_occurrences(batches), [*self.by, "seq", "pos"], self.seed
        )
        with cached(fit_slot_models(labelled, by)) as models:
            first_occurrences = first_tag_slots(batches, by, NUM_SLOTS).join(models, by)
            writes = [
                partial(self.models.append, models, load_id),
                partial(
                    self.attributions.append,
                    with_margin(labelled.join(models, by)),
                    load_id,
                ),
                partial(
                    self.summaries.append, attribution_summary(models, by), load_id
                ),
                partial(
                    self.firsts.append,
                    compute_force_plot_steps(first_occurrences, by),
                    load_id,
                ),
            ]
            run_concurrently(self.spark, writes)


def cluster_records(
    records: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run :class:`ClusteringJob` on full batches missing from ``output`` and return all clusters."""
    job = ClusteringJob(records.sparkSession, output, seed=seed)
    with cached(
        full_batches(records.select("seq", "video_id", "title", "hashtags"))
    ) as batches:
        for batch_filter, load_id in find_missing_loads(
            batches, [job.signatures, job.pairs, job.clusters], seed
        ):
            job.add(batches.filter(batch_filter), load_id, TASK_BATCH_KEYS)
    return job.clusters.read()


def explain_records(
    records: DataFrame, output: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Run :class:`AttributionJob` on full batches missing from ``output`` and return all attributions."""
    job = AttributionJob(records.sparkSession, output, seed=seed)
    tables = [job.models, job.attributions, job.summaries, job.firsts]
    with cached(full_batches(records.select("seq", "hashtags"))) as batches:
        for batch_filter, load_id in find_missing_loads(batches, tables, seed):
            job.add(batches.filter(batch_filter), load_id, TASK_BATCH_KEYS)
    return job.attributions.read()
