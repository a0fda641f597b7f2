"""File-backed tables with idempotent writes: each write is named and applied at most once.

Each table supports a single writer and any number of readers. A table that was never written
reads as empty, and a failed write raises and leaves the table unchanged.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendloom.sources.files import AtomicDirectory, escape_glob

MAX_RETAINED_SNAPSHOTS = 3
COMPACTION_FAN_IN = 8
BUCKET_BYTES = 32 * 2**20
MAX_BUCKETS = 2**15


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    empty_df = spark.range(0).filter(F.lit(False))
    return empty_df.select(F.inline(F.lit(None).cast(f"ARRAY<STRUCT<{schema}>>")))


class StoredTable:
    """A directory of data files with a declared schema, stored as Parquet by default."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.file_format = file_format
        self.options = options or {}
        self.folder = AtomicDirectory(spark, path)

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(create_empty_df(self.spark, self.schema).schema)

    def _write(self, name: str, df: DataFrame) -> None:
        writer = (
            self._conformed(df).write.format(self.file_format).options(**self.options)
        )
        self.folder.write_once(name, writer)

    def _read(self, names: Sequence[str]) -> DataFrame:
        return self._scan([self.folder.path_of(name) for name in names])

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).options(
            recursiveFileLookup=True, **self.options
        )
        return reader.load([escape_glob(path) for path in paths], self.file_format)


class AppendTable(StoredTable):
    """An append-only table made of named loads."""

    def append(self, df: DataFrame, load: str | int) -> None:
        """Append a load. This is a no-op if a load with the same name already exists."""
        self._write(f"load={load}", df)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append any rows whose ``key`` is not yet in the table as the next numbered load."""
        load_no = len(self.loads())
        if load_no:
            df = df.join(self.read(), list(key), "left_anti")
        if not (load_no and df.isEmpty()):
            self.append(df, load_no)

    def has(self, load: str | int) -> bool:
        """Return whether a load has been appended."""
        return self.folder.has(f"load={load}")

    def loads(self) -> list[str]:
        """Return the names of all appended loads."""
        return [name.removeprefix("load=") for name in self.folder.names()]

    def read(self, load: str | int | None = None) -> DataFrame:
        """Read the whole table, or only the given load."""
        if load is not None:
            return self.read_loads([load])
        return self._scan([self.folder.path] if self.folder.exists() else [])

    def read_loads(self, loads: Iterable[str | int]) -> DataFrame:
        """Read the given loads."""
        return self._read([f"load={load}" for load in loads])


class SnapshotTable(StoredTable):
    """A small table stored as versioned full snapshots, such as a ranking or streaming state."""

    def versions(self) -> list[int]:
        """Return the stored versions, oldest first."""
        return sorted(
            int(name.removeprefix("version=")) for name in self.folder.names()
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version, or the latest below ``before`` to support micro-batch replay."""
        versions = [v for v in self.versions() if before is None or v < before]
        return self._read([f"version={version}" for version in versions[-1:]])

    def save(self, df: DataFrame, version: int | None = None) -> None:
        """Save a version (the next by default) and delete expired ones written by this instance."""
        if version is None:
            version = max(self.versions(), default=-1) + 1
        self._write(f"version={version}", df)
        for expired_version in self.versions()[:-MAX_RETAINED_SNAPSHOTS]:
            self.folder.discard_own(f"version={expired_version}")


class Part(NamedTuple):
    """A :class:`MergeTable` subdirectory holding the merged loads ``first`` through ``last``."""

    first: int
    last: int
    buckets: int = 1
    load: str = ""

    @property
    def name(self) -> str:
        return f"{self.first:010d}-{self.last:010d}-{self.buckets}-{self.load}"


class MergeTable(StoredTable):
    """A large merge-on-read table that supports upserts and exposes one row per key.

    ``combine`` reduces rows to one per key and must be associative and commutative. Each load is
    stored as a separate part and merged with the others on read. Once ``fan_in`` parts cover the
    same number of loads they are compacted into one, so write amplification is logarithmic.
    Compaction buckets large parts by a hash of ``key``, a list of SQL expressions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
        fan_in: int = COMPACTION_FAN_IN,
        bucket_bytes: int = BUCKET_BYTES,
    ) -> None:
        super().__init__(spark, path, schema)
        self.key, self.combine = key, combine
        self.fan_in = fan_in
        self.bucket_bytes = bucket_bytes

    def is_new(self) -> bool:
        """Return True if no load has been merged yet."""
        return not self.folder.names()

    def loads(self) -> list[str]:
        """Return the names of the loads merged so far."""
        return [part.load for part in self._parts() if part.load]

    def merge(self, df: DataFrame, load: str | int) -> None:
        """Upsert a load with one row per key, unless a load with that name was already merged."""
        parts = self._parts()
        if any(part.load == str(load) for part in parts):
            return
        load_no = max((part.last for part in parts), default=-1) + 1
        active_parts = [
            *_get_active_parts(parts),
            Part(load_no, load_no, load=str(load)),
        ]
        self._write(active_parts[-1].name, df)

        span = 1
        while (load_no + 1) % (span * self.fan_in) == 0:
            span *= self.fan_in
        self._fold([part for part in active_parts if part.first > load_no - span])

    def compact(self) -> None:
        """Compact all parts into one, so that reads need no shuffle."""
        self._fold(_get_active_parts(self._parts()))

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        active_parts = _get_active_parts(self._parts())
        df = self._read([part.name for part in active_parts])
        return self._combined(df) if len(active_parts) > 1 else df

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Look up current rows by key, with bucket pruning. Key types must match the table schema."""
        active_parts = _get_active_parts(self._parts())
        max_buckets = max((part.buckets for part in active_parts), default=1)
        bucket_ids = (
            keys_df.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        paths = [
            self.folder.path_of(part.name) for part in active_parts if part.buckets == 1
        ]
        for part in active_parts:
            if part.buckets > 1:
                part_dir = AtomicDirectory(self.spark, self.folder.path_of(part.name))
                requested = {
                    f"bucket={bucket % part.buckets}" for (bucket,) in bucket_ids
                }
                paths += map(part_dir.path_of, requested.intersection(part_dir.names()))

        requested = keys_df.select(
            F.struct(*keys_df.columns).alias("_wanted")
        ).distinct()
        join_condition = F.struct(*keys_df.columns) == F.col("_wanted")
        return self._combined(
            self._scan(paths).join(requested, join_condition, "left_semi")
        )

    def forget_history(self) -> None:
        """Delete parts written by this instance that were superseded before the latest compaction.

        Their load names are removed too. This is safe for streams, which only replay the latest load.
        """
        parts = self._parts()
        last_compaction = max((part.last for part in parts if not part.load), default=0)
        candidates = [
            part for part in parts if part.load or part.last < last_compaction
        ]
        for obsolete_part in set(candidates) - set(_get_active_parts(candidates)):
            self.folder.discard_own(obsolete_part.name)

    def _fold(self, parts: Sequence[Part]) -> None:
        total_bytes = sum(self.folder.size_of(part.name) for part in parts)
        num_buckets = min(
            MAX_BUCKETS, 1 << (total_bytes // self.bucket_bytes).bit_length()
        )
        if len(parts) > 1 or parts and num_buckets > parts[0].buckets == 1:
            compacted_part = Part(parts[0].first, parts[-1].last, num_buckets)
            df = self._combined(self._read([part.name for part in parts]))
            writer = df.write
            if num_buckets > 1:
                bucketed_df = df.withColumn(
                    "bucket", self._bucket(num_buckets)
                ).repartition("bucket")
                writer = bucketed_df.write.partitionBy("bucket")
            self.folder.write_once(compacted_part.name, writer.format(self.file_format))

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._conformed(self.combine(df))

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(*map(F.expr, self.key)), F.lit(num_buckets))

    def _parts(self) -> list[Part]:
        fields = (name.split("-", 3) for name in self.folder.names())
        return [
            Part(int(first), int(last), int(buckets), load)
            for first, last, buckets, load in fields
        ]


def _get_active_parts(parts: Iterable[Part]) -> list[Part]:
    """Return the parts not compacted into another of the given parts, oldest first."""
    active_parts: list[Part] = []
    for part in sorted(parts, key=lambda part: (part.first, -part.last, -part.buckets)):
        if not active_parts or part.first > active_parts[-1].last:
            active_parts.append(part)
    return active_parts
