"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Compresses JSON and free text to about half the size produced by Spark's default codec.
COMPRESSION = "zstd"


class StorageFolder:
    """A directory in shared storage. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._system.exists(self._at(name))

    def make(self, name: str) -> None:
        self._system.mkdirs(self._at(name))

    def size(self, name: str) -> int:
        return self._system.getContentSummary(self._at(name)).getLength()

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names in a subdirectory, or an empty list if it does not exist."""
        return sorted(entry.getPath().getName() for entry in self._entries(name))

    def partitions(self, column: str, name: str = "") -> list[str]:
        """Return the sorted partition values of the `column=value` entries in a subdirectory."""
        return [
            entry.removeprefix(f"{column}=")
            for entry in self.names(name)
            if entry.startswith(f"{column}=")
        ]

    def release_in_order(self, staging_dir: str, name: str) -> None:
        """Publish range-partitioned output to streaming readers, with file modification times set in partition order.

        A rate-limited stream reads the oldest files first, but write tasks can finish in any order.
        """
        files = {
            entry.getPath().getName(): entry for entry in self._entries(staging_dir)
        }
        matches = {file: re.match(r"part-(\d+)-.*[-.]c(\d+)\.", file) for file in files}
        parts = sorted(
            (int(match[1]), int(match[2]), file)
            for file, match in matches.items()
            if match
        )
        min_mtime = min(files[file].getModificationTime() for *_, file in parts)
        for offset, (*_, file) in enumerate(parts):
            self._system.setTimes(files[file].getPath(), min_mtime + offset, -1)
        self._system.mkdirs(self._at(name).getParent())
        if self.exists(name) or not self._system.rename(
            self._at(staging_dir), self._at(name)
        ):
            raise FileExistsError(
                f"Could not release {self / name}; is another job writing there?"
            )

    @contextmanager
    def staging(self, df: DataFrame, name: str) -> Iterator[DataFrame]:
        """Stage `df` in a subdirectory and yield the staged copy, which is deleted on success and kept on failure."""
        df.write.parquet(self / name, mode="overwrite", compression=COMPRESSION)
        yield df.sparkSession.read.schema(df.schema).parquet(self / name)
        self._system.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self / name)

    def _entries(self, name: str) -> list:
        entries = self._system.listStatus(self._at(name)) if self.exists(name) else []
        return [entries[index] for index in range(len(entries))]
