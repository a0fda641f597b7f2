"""Atomic directory writes on any Hadoop file system that supports atomic rename."""

import re
import uuid

from pyspark.sql import DataFrameWriter, SparkSession

SAFE_NAME = re.compile(r"\w[\w.=@+-]*")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", str(path))


class AtomicDirectory:
    """A directory whose subdirectories are written atomically and never overwritten."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._written: set[str] = set()

    def path_of(self, name: str) -> str:
        """Validate a subdirectory name and return its full path."""
        if not SAFE_NAME.fullmatch(name):
            raise ValueError(
                f"a name may hold only letters, digits and _.=@+-, unlike {name!r}"
            )
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._root)

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._make(self._root)

    def has(self, name: str) -> bool:
        """Return whether the named subdirectory exists."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """Return the sorted names of the committed subdirectories."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to fetch a long listing in a single Py4J call.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._files.listStatus(self._root)
        )
        listing = self._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
        child_names = f",{listing}".split(f",{self._files.makeQualified(self._root)}/")[
            1:
        ]
        if len(child_names) != len(paths):
            child_names = [path.getName() for path in paths]
        return sorted(name for name in child_names if not name.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        """Return the size of a subdirectory in bytes."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def mark(self, name: str) -> None:
        """Create an empty subdirectory as a marker."""
        self._make(self._child(name))

    def write_once(
        self, name: str, writer: DataFrameWriter, in_order: bool = False
    ) -> None:
        """Write a subdirectory with ``writer``, unless it already exists.

        Files are written to a hidden staging directory that is then renamed, so a failed or
        interrupted write exposes no partial output and is safe to retry. With ``in_order``,
        modification times are set in partition order, since file streams read the oldest file first.
        """
        if self.has(name):
            return
        staging = f"_staging-{uuid.uuid4().hex}"
        self._written.add(staging)
        try:
            writer.save(self.path_of(staging))
            if in_order:
                self._date_by_name(staging)
            if self.has(name) or not self._files.rename(
                self._child(staging), self._child(name)
            ):
                raise OSError(
                    f"could not publish {self.path_of(name)}; is another writer running?"
                )
        finally:
            self.discard_own(staging)
        self._written.add(name)

    def discard_own(self, name: str) -> None:
        """Delete a subdirectory only if this instance wrote it."""
        if name in self._written:
            self._files.delete(self._child(name), True)
            self._written.remove(name)

    def _date_by_name(self, name: str) -> None:
        statuses = self._files.listStatus(self._child(name))
        min_mtime = min(status.getModificationTime() for status in statuses)
        for i, path in enumerate(
            sorted((status.getPath() for status in statuses), key=str)
        ):
            self._files.setTimes(path, min_mtime + i, -1)

    def _make(self, hadoop_path) -> None:
        if not self._files.mkdirs(hadoop_path):
            raise OSError(f"could not create {hadoop_path}")

    def _child(self, name: str):
        return self._hadoop_path(self.path_of(name))
