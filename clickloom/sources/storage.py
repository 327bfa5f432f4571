"""Path utilities, write helpers and output validation for any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from itertools import combinations, product

from pyspark.sql import DataFrame, SparkSession

from clickloom.plans.shaping import create_local_df

# One or more paths or glob patterns.
Paths = str | Sequence[str]

SCHEME_AND_HOST = r"^[^/]*:(//[^/]*)?"


class HadoopPath:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(jvm_path)
        self.uri: str = self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all the folder's contents."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the folder's direct children, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def matches(self) -> dict[str, int]:
        """Expand this path as a glob pattern and map each match to its non-recursive size."""
        return {
            entry.getPath().toString(): entry.getLen()
            for entry in self._fs.globStatus(self._path) or ()
        }

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = HadoopPath(
            self._spark,
            f"{self._path.getParent().toString()}/.draft-{uuid.uuid4().hex}",
        )._path
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)

    def move_to(self, path: str) -> None:
        """Move the file or folder to ``path``, which must not already exist."""
        target = HadoopPath(self._spark, path)
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"{self.uri} cannot be moved to {target.uri}")

    def remove(self) -> None:
        """Recursively delete the path. Use only on paths that the caller chose and wrote in this run."""
        self._fs.delete(self._path, True)


def literally(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_paths(spark: SparkSession, paths: Paths) -> list[str]:
    """Resolve paths to sorted, distinct URIs. A path that does not exist is treated as a glob pattern."""
    resolved_uris = set()
    for path in [paths] if isinstance(paths, str) else paths:
        location = HadoopPath(spark, path)
        matches = [location.uri] if location.exists() else list(location.matches())
        if not matches:
            raise FileNotFoundError(location.uri)
        resolved_uris.update(matches)
    return sorted(resolved_uris)


def save_mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def subfolder(folder: str | None, name: str) -> str | None:
    """Return ``folder/name``, or ``None`` if ``folder`` is ``None``."""
    return folder and f"{folder}/{name}"


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist yet."""
    if not HadoopPath(spark, path).exists():
        return create_local_df(spark, [], schema)
    return spark.read.schema(schema).parquet(path)


def write_table(
    df: DataFrame,
    path: str,
    *partition_by: str,
    replace: bool = False,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as Parquet and read it back, preserving column types even if it is empty."""
    df.write.options(**options or {}).partitionBy(*partition_by).parquet(
        path, mode=save_mode(replace)
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    The rebalance hint produces one file per small partition while splitting large ones across tasks.
    """
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")


def check_outputs(
    spark: SparkSession,
    outputs: Sequence[str | None],
    replace: bool,
    inputs: Sequence[Paths | None] = (),
) -> None:
    """Fail fast if ``check_no_path_overlap`` fails, or if an output exists and ``replace`` is false."""
    check_no_path_overlap(spark, outputs, inputs)
    for path in filter(None, outputs):
        if not replace and HadoopPath(spark, path).exists():
            raise FileExistsError(f"{path} exists and replacing it was not asked for")


def check_no_path_overlap(
    spark: SparkSession, outputs: Sequence[str | None], inputs: Sequence[Paths | None]
) -> None:
    """Raise if an input is missing, or if an output path overlaps an input or another output."""
    targets = [HadoopPath(spark, path) for path in outputs if path]
    sources = [
        HadoopPath(spark, path)
        for paths in inputs
        if paths
        for path in resolve_paths(spark, paths)
    ]
    for target, other in (*combinations(targets, 2), *product(targets, sources)):
        shorter_uri, longer_uri = sorted(
            (target.uri.rstrip("/") + "/", other.uri.rstrip("/") + "/"), key=len
        )
        if longer_uri.startswith(shorter_uri):
            raise ValueError(f"the output {target.uri} overlaps {other.uri}")
