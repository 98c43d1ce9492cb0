"""Utilities for directories, marker files and metadata files on the cluster's configured file system."""

import re
import uuid
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parquet_table_ref(path: str, subdirs: Sequence[str] = ()) -> str:
    """Return a SQL table reference to a Parquet path or selected subdirectories. Every query lists the files again."""
    pattern = escape_glob(path) + (f"/{{{','.join(subdirs)}}}" if subdirs else "")
    return "parquet.`{}`".format(pattern.replace("`", "``"))


def read_parquet_folders(
    spark: SparkSession, schema: StructType, paths: Sequence[str]
) -> DataFrame:
    """Read Parquet directories. With no paths, return an empty relation that the optimizer can prune from joins."""
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    return (
        spark.range(1)
        .select(lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


class HadoopFiles:
    """Wrapper for the Hadoop FileSystem operations that Spark's readers and writers do not expose."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is a directory."""
        return self._system.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Qualify a path with Spark's default scheme and working directory, so it resolves identically on executors."""
        return self._system.makeQualified(self._path(path)).toString()

    def names(self, pattern: str) -> list[str]:
        """Return the names of the files and directories that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._system.globStatus(self._path(pattern)) or []
        ]

    def folders_holding(self, root: str, marker: str) -> list[str]:
        """Return the sorted names of the subdirectories of ``root`` that contain the marker file."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(root)}/*/{marker}")) or []
        )
        return sorted(status.getPath().getParent().getName() for status in statuses)

    def create(self, path: str, text: str = "") -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a small file if absent and return whether it was created. Only one concurrent caller wins.

        The content is written to a temporary file and then renamed. The cluster's file system must atomically reject
        the rename if the target exists, as HDFS does. A local rename would overwrite the target, so local disks use a
        hard link instead, even when a mount table exposes them under another scheme.
        """
        target_path = self._system.makeQualified(self._path(path))
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        self.create(temp_path.toString(), text)
        try:
            resolved_uri = self._system.resolvePath(temp_path).toUri()
            if resolved_uri.getScheme() != "file":
                return not self._system.exists(target_path) and self._system.rename(
                    temp_path, target_path
                )
            Path(resolved_uri.getPath()).with_name(target_path.getName()).hardlink_to(
                resolved_uri.getPath()
            )
            return True
        except FileExistsError:
            return False
        finally:
            self._system.delete(temp_path, False)

    def read(self, path: str) -> str:
        """Read a small text file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
