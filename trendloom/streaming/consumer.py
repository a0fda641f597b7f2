"""Consumers that split each topic partition into fixed-size batches and report on each batch."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendloom.functions.numbers import DEFAULT_SEED
from trendloom.jobs.analysis import ClusteringJob, AttributionJob, create_batch_table
from trendloom.operators.batching import BATCH_SIZE, compute_batch_id
from trendloom.operators.buckets import (
    BOUNDARY_SCHEMA,
    ESTIMATE_COLUMNS,
    HELD_COLUMNS,
    NEWEST_COLUMNS,
    compute_estimates_from_state,
    replay_merges,
)
from trendloom.operators.noise import add_batch_noise
from trendloom.operators.ordering import Ordering
from trendloom.operators.reports import (
    CATEGORY_LOG,
    METRICS_LOG,
    build_batch_reports,
    combine_logs,
)
from trendloom.operators.responses import accepted, rejected
from trendloom.operators.trailing import TOTAL_COLUMNS, get_unexpired_sums, with_second
from trendloom.schemas import COUNTERS, REPORT_FIELDS, VIDEO_FIELDS, to_ddl
from trendloom.session import cached, checkpoint, run_concurrently
from trendloom.sources.result_logs import ResultLogs
from trendloom.sources.tables import SnapshotTable
from trendloom.streaming.base import StreamJob
from trendloom.streaming.intake import DeliverySemantics
from trendloom.streaming.topic import MESSAGE_DELIVERY, read_messages, rejected_messages

PARTITION_KEYS = ["partition_id"]
BATCH_KEYS = ["partition_id", "batch_id"]
ANALYSIS_COLUMNS = ("video_id", "title", "category", "hashtags", *COUNTERS)

PROGRESS_SCHEMA = "partition_id BIGINT, position BIGINT, second BIGINT"
OPEN_BUCKETS_SCHEMA = f"partition_id BIGINT, border {BOUNDARY_SCHEMA}"
WINDOW_SCHEMA = to_ddl(
    dict.fromkeys(("partition_id", "second", *COUNTERS, *HELD_COLUMNS), "BIGINT")
)
PENDING_RECORDS_SCHEMA = "partition_id BIGINT, batch_id BIGINT, seq BIGINT, " + to_ddl(
    {name: VIDEO_FIELDS[name] for name in ANALYSIS_COLUMNS}
)
NOISY_COUNTERS_SCHEMA = (
    "seq BIGINT, noisy_views DOUBLE, noisy_likes DOUBLE, noisy_comments DOUBLE"
)

ResultLogsCallback = Callable[[ResultLogs], object]


class ReportingConsumer(StreamJob):
    """Saves the trailing-hour estimate and four leaderboards of each batch to ``logs``.

    The caller may supply logs that already contain results. Each callback in ``followers`` is
    invoked with the logs at startup and after every save, for example to refresh a dashboard or
    run an export. A callback failure fails the micro-batch.

    Messages must arrive in offset order within a partition. Per-partition state consists of its
    progress, open buckets, per-second sums for the trailing hour, and the pending records of its
    incomplete batch. In all tables, ``seq`` is the message offset.
    """

    delivery = replace(MESSAGE_DELIVERY, in_order="reject_reason IS NULL")

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        batch_size: int = BATCH_SIZE,
        logs: ResultLogs | None = None,
        followers: Sequence[ResultLogsCallback] = (),
    ) -> None:
        super().__init__(spark, output)
        self.batch_size = batch_size
        self.followers = followers
        self.logs = logs or ResultLogs(spark, f"{output}/logs")
        self.rejects = rejected_messages(spark, output)
        self.progress = SnapshotTable(
            spark, f"{output}/state/progress", PROGRESS_SCHEMA
        )
        self.buckets = SnapshotTable(
            spark, f"{output}/state/buckets", OPEN_BUCKETS_SCHEMA
        )
        self.window = SnapshotTable(spark, f"{output}/state/window", WINDOW_SCHEMA)
        self.waiting = SnapshotTable(
            spark, f"{output}/state/waiting", PENDING_RECORDS_SCHEMA
        )

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        self._notify()
        return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return read_messages(stream, "payload", *ANALYSIS_COLUMNS)

    def step(self, batch_df: DataFrame, epoch: int) -> None:
        ordering, numbered_df = self._number(accepted(batch_df), epoch)
        incoming_df = numbered_df.filter(F.col("seq").isNotNull())
        progress_aggs = (F.max(name).alias(name) for name in ("position", "second"))
        with cached(self._gather(incoming_df, epoch)) as records:
            full_batches = records.filter("is_full")
            writes = [
                partial(self._save_reports, full_batches, incoming_df, ordering, epoch),
                *self.analyses(full_batches, epoch),
                partial(self.rejects.append, rejected(batch_df), epoch),
                partial(self.waiting.save, records.filter(~F.col("is_full")), epoch),
                partial(
                    self.progress.save,
                    numbered_df.groupBy(PARTITION_KEYS).agg(*progress_aggs),
                    epoch,
                ),
            ]
            run_concurrently(self.spark, writes)

    def analyses(self, full_batches: DataFrame, epoch: int) -> list[Callable[[], None]]:
        """Return additional writes to run on the batches completed by this micro-batch."""
        return []

    def result(self) -> DataFrame:
        return combine_logs(self.logs.read()).select(
            *BATCH_KEYS, "log_name", "row_no", *REPORT_FIELDS
        )

    def _notify(self) -> None:
        for callback in self.followers:
            callback(self.logs)

    def _number(self, valid_df: DataFrame, epoch: int) -> tuple[Ordering, DataFrame]:
        """Resume each partition's running count and clock. Its state row (null ``seq``) sorts first."""
        records = with_second(valid_df).select(
            "partition_id",
            F.col("msg_offset").alias("seq"),
            F.lit(1).alias("position"),
            "second",
            *ANALYSIS_COLUMNS,
        )
        combined_df = self.progress.read(before=epoch).unionByName(
            records, allowMissingColumns=True
        )
        ordering = Ordering(combined_df, ["seq"], PARTITION_KEYS)
        position = F.col("position")
        second = F.col("second")
        numbered_df = ordering.running(
            combined_df, sums={"position": position}, maxima={"second": second}
        )
        numbered_df = numbered_df.withColumn(
            "batch_id", compute_batch_id(position, self.batch_size)
        )
        return ordering, checkpoint(numbered_df)

    def _gather(self, incoming_df: DataFrame, epoch: int) -> DataFrame:
        """Union pending and new records, partition by batch and flag complete batches as ``is_full``."""
        pending_df = self.waiting.read(before=epoch)
        record_count = F.count("*").over(Window.partitionBy(*BATCH_KEYS))
        records = pending_df.union(incoming_df.select(pending_df.columns))
        return records.withColumn("is_full", record_count == self.batch_size)

    def _save_reports(
        self,
        full_batches: DataFrame,
        incoming_df: DataFrame,
        ordering: Ordering,
        epoch: int,
    ) -> None:
        counters = incoming_df.drop("video_id", "title", "category", "hashtags")
        merge_result = replay_merges(
            counters, ordering, resumed=self.buckets.read(before=epoch)
        )
        window_state = self.window.read(before=epoch)

        # Only the end of a batch is reported, so pre-aggregate by batch and second for the running sum.
        partial_sums = merge_result.records.groupBy(*BATCH_KEYS, "second").agg(
            *(F.sum(name).alias(name) for name in COUNTERS + HELD_COLUMNS),
            *(
                F.max_by(name, "tick").alias(name)
                for name in ("tick", "position", *NEWEST_COLUMNS)
            ),
        )
        # Downstream queries need different rows or columns, so checkpoint to avoid re-aggregating.
        partial_sums = checkpoint(partial_sums)
        window_entries = window_state.union(partial_sums.select(window_state.columns))
        window_entries = window_entries.unionByName(
            merge_result.corrections, allowMissingColumns=True
        )

        def save_logs() -> None:
            estimates = compute_estimates_from_state(
                partial_sums,
                merge_result.corrections,
                PARTITION_KEYS,
                size=ordering.size,
                carried=window_state,
            )
            totals = estimates.filter(F.col("position") % self.batch_size == 0).select(
                *BATCH_KEYS,
                *(
                    F.col(estimate).alias(total)
                    for estimate, total in zip(ESTIMATE_COLUMNS, TOTAL_COLUMNS)
                ),
            )
            self.logs.append(
                build_batch_reports(full_batches, totals, BATCH_KEYS),
                f"{self.run_id()}-{epoch}",
            )
            self._notify()

        writes = [
            save_logs,
            partial(
                self.window.save,
                get_unexpired_sums(
                    window_entries, COUNTERS + HELD_COLUMNS, PARTITION_KEYS
                ),
                epoch,
            ),
            partial(self.buckets.save, merge_result.ends, epoch),
        ]
        run_concurrently(self.spark, writes)


class RecordConsumer(ReportingConsumer):
    """Builds the same reports from a stream of typed records, as one partition ordered by ``seq``."""

    delivery = DeliverySemantics(position="msg_offset", in_order="true")

    def prepare(self, stream: DataFrame) -> DataFrame:
        reject_exprs = "string(NULL) AS reject_reason", "binary(NULL) AS payload"
        metadata_exprs = "0L AS partition_id", "seq AS msg_offset", "ingest_ts"
        return stream.selectExpr(*metadata_exprs, *reject_exprs, *ANALYSIS_COLUMNS)


class WholeConsumer(ReportingConsumer):
    """Also saves each batch's noisy counters, signatures, pairs, clusters, model and explanations.

    ``result()`` summarizes these tables in one row per batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        batch_size: int = BATCH_SIZE,
        logs: ResultLogs | None = None,
        followers: Sequence[ResultLogsCallback] = (),
        seed: int = DEFAULT_SEED,
    ) -> None:
        super().__init__(spark, output, batch_size, logs, followers)
        self.seed = seed
        self.noisy = create_batch_table(
            spark, f"{output}/noisy_counters", BATCH_KEYS, NOISY_COUNTERS_SCHEMA
        )
        self.clustering = ClusteringJob(spark, output, BATCH_KEYS, seed)
        self.explaining = AttributionJob(spark, output, BATCH_KEYS, seed)

    def analyses(self, full_batches: DataFrame, epoch: int) -> list[Callable[[], None]]:
        return [
            partial(self.explaining.add, full_batches, epoch),
            partial(self.clustering.add, full_batches, epoch),
            partial(
                self.noisy.append,
                add_batch_noise(full_batches, BATCH_KEYS, seed=self.seed),
                epoch,
            ),
        ]

    def result(self) -> DataFrame:
        logs = self.logs.read()
        noisy_sums = (
            F.sum(f"noisy_{name}").alias(f"noisy_{name}") for name in COUNTERS
        )
        pair_count = F.count_if(F.col("video_a") < F.col("video_b")).alias(
            "similar_pairs"
        )
        top_category_df = logs[CATEGORY_LOG].filter("row_no = 1")
        top_feature_df = self.explaining.summaries.read().filter(
            "place = 1 AND mean_abs_phi > 0"
        )
        metric_dfs = [
            top_category_df.select(
                *BATCH_KEYS, F.col("category").alias("top_category")
            ),
            self.noisy.read().groupBy(*BATCH_KEYS).agg(*noisy_sums),
            self.clustering.signatures.read()
            .groupBy(*BATCH_KEYS)
            .agg(F.count("*").alias("tags")),
            self.clustering.pairs.read().groupBy(*BATCH_KEYS).agg(pair_count),
            self.clustering.clusters.read()
            .groupBy(*BATCH_KEYS)
            .agg(F.count("*").alias("clusters")),
            self.explaining.models.read().select(
                *BATCH_KEYS, "intercept", "base_value"
            ),
            top_feature_df.select(*BATCH_KEYS, F.col("feature").alias("top_feature")),
        ]
        summary_df = logs[METRICS_LOG].select(*BATCH_KEYS, *TOTAL_COLUMNS)
        for metric_df in metric_dfs:
            summary_df = summary_df.join(metric_df, BATCH_KEYS, "left")
        return summary_df
