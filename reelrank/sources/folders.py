"""Directory operations on any Hadoop-compatible file system, such as HDFS or local disk."""

from __future__ import annotations

import uuid
from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory that may not exist yet. Its ``path`` is fully qualified for use in any session."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self.spark = spark
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __truediv__(self, name: str | int) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def make(self) -> None:
        self._files.mkdirs(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        entries = self._files.listStatus(self._location) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def count_numbered(self) -> int:
        """Count consecutive entries 0, 1, 2, ... by exponential search, avoiding a listing."""

        def is_missing(index: int) -> bool:
            return not (self / index).exists()

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_missing
        )

    def publish(self, df: DataFrame, subfolder: str = "") -> None:
        """Atomically write ``df`` as Parquet to this directory, which must not exist yet.

        The files are written to a staging directory that Spark's readers ignore, which is then
        renamed. Like streaming checkpoints, this relies on atomic renames.
        """
        staging_dir = self._hidden_sibling("attempt")
        df.write.parquet((staging_dir / subfolder).path)
        staging_dir._rename(self)

    def set_aside(self) -> Folder:
        """Move the directory to a hidden backup location, freeing its path for reuse."""
        backup_dir = self._hidden_sibling(f"earlier-{self._location.getName()}")
        self._rename(backup_dir)
        return backup_dir

    def _hidden_sibling(self, prefix: str) -> Folder:
        parent = self._location.getParent().toString()
        return Folder(self.spark, f"{parent}/_{prefix}-{uuid.uuid4().hex}")

    def _rename(self, target: Folder) -> None:
        if target.exists() or not self._files.rename(self._location, target._location):
            raise OSError(f"cannot rename {self.path} to {target.path}")
