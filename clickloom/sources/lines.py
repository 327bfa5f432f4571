"""Read numbered lines from folders of text files, or from tables loaded from such folders.

Both sources produce rows with ``file_name``, the path relative to the folder, and ``line_id``, which
increases by file name and then by line number. Jobs accept either source.
"""

from __future__ import annotations

import posixpath
import re
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    url_decode,
)

from clickloom.plans.shaping import create_local_df
from clickloom.sources.checked import ValidationResult
from clickloom.sources.storage import (
    SCHEME_AND_HOST,
    HadoopPath,
    Paths,
    literally,
    resolve_paths,
)

LINE_IDS_PER_FILE = 10**12

# Metadata created by writers and file systems: commit markers, temporary folders and checksums.
_METADATA_FILE_PATTERN = re.compile(
    r"_(SUCCESS|temporary|logs|(common_|spark_)?metadata|(started|committed)_.*)|\..*\.crc"
)

LineValidator = Callable[[DataFrame], ValidationResult]


class TextFile(NamedTuple):
    name: str
    size: int


def filter_top_level_files(lines: DataFrame) -> DataFrame:
    """Keep only lines from top-level files, excluding subfolders."""
    return lines.filter(~col("file_name").contains("/"))


class LineFiles:
    """Text files listed in a manifest. The last twelve digits of a ``line_id`` are the line number within the file.

    The manifest maps each logical file to its ordered part files, so a file may have been written
    by many tasks. ``line_end`` is the line separator; by default LF, CR and CRLF are all accepted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Paths,
        manifest: Mapping[str, Sequence[TextFile]],
        line_end: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._manifest = manifest
        self._line_end = line_end

    def files(self) -> list[TextFile]:
        """List the files, sorted by name in code-point order."""
        return sorted(
            TextFile(name, sum(part.size for part in parts))
            for name, parts in self._manifest.items()
        )

    def read(self, files: Sequence[TextFile] | None = None) -> DataFrame:
        """Read each ``line`` with its sort keys: ``path``, ``split`` and ``position``."""
        selected_files = self.files() if files is None else files
        paths = [
            literally(part.name)
            for file in selected_files
            for part in self._manifest[file.name]
        ]
        return self.spark.read.text(paths, lineSep=self._line_end).select(
            url_decode(replace("_metadata.file_path", lit("+"), lit("%2B"))).alias(
                "path"
            ),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("position"),
            col("value").alias("line"),
        )

    @contextmanager
    def checked(
        self, validator: LineValidator, files: Sequence[TextFile] | None = None
    ) -> Iterator[ValidationResult]:
        """Read, validate and number the lines of ``files`` (all files by default) in a single scan."""
        with validator(self.read(files)).cached() as result:
            yield result.with_rows(self._numbered(result.rows))

    def _numbered(self, lines: DataFrame) -> DataFrame:
        """Assign exact line ids regardless of how Spark split the files, collecting only one row per split."""
        parts_by_path = {
            _strip_scheme_and_host(part.name): (name, part_index)
            for name, parts in self._manifest.items()
            for part_index, part in enumerate(parts)
        }
        splits = (
            lines.groupBy("path", "split")
            .agg(F.min("position"), F.count("*"))
            .collect()
        )
        splits.sort(
            key=lambda row: (
                parts_by_path[_strip_scheme_and_host(row["path"])],
                row["split"],
            )
        )
        first_ids = {
            file.name: rank * LINE_IDS_PER_FILE + 1
            for rank, file in enumerate(self.files())
        }
        lines_seen, offsets = Counter(), []
        for path, split, first_position, count in splits:
            name, _ = parts_by_path[_strip_scheme_and_host(path)]
            offsets.append(
                (path, split, name, first_ids[name] + lines_seen[name] - first_position)
            )
            lines_seen[name] += count
        offsets = create_local_df(
            self.spark,
            offsets,
            "path string, split bigint, file_name string, shift bigint",
        )
        numbered_df = lines.join(offsets, ["path", "split"]).withColumn(
            "line_id", col("position") + col("shift")
        )
        return numbered_df.drop("path", "split", "position", "shift")


class LineFolder(LineFiles):
    """The non-empty text files in one or more folders or glob patterns, read in place.

    File names are relative to the folders' common parent. Spark cannot read files whose names
    start with ``_`` or ``.``, so an error is raised if such a file contains data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: Paths,
        subfolders: bool = False,
        line_end: str | None = None,
    ) -> None:
        folders = resolve_paths(spark, path)
        roots = set(map(_strip_scheme_and_host, folders))
        if len(roots) < len(folders):
            raise ValueError(
                f"folders on different hosts must differ in their paths too: {folders}"
            )
        parent, manifest = posixpath.commonpath(roots), {}
        for file in _list_files(spark, folders):
            file_path = _strip_scheme_and_host(file.name)
            if subfolders or roots & {file_path, posixpath.dirname(file_path)}:
                manifest[file_path.removeprefix(parent).lstrip("/")] = [file]
        for folder in {
            *folders,
            *(posixpath.dirname(file.name) for [file] in manifest.values()),
        }:
            if any(
                f"{_strip_scheme_and_host(folder)}/".startswith(f"{root}/")
                for root in roots
            ):
                _check_no_hidden_data(spark, folder, subfolders)
        super().__init__(spark, folders, manifest, line_end)


class LineTable:
    """A folder of text files loaded into a table with the columns ``line_id, file_name, line``."""

    path = None

    def __init__(self, lines: DataFrame, subfolders: bool = False) -> None:
        self.spark = lines.sparkSession
        self._lines = lines if subfolders else filter_top_level_files(lines)

    def files(self) -> list[TextFile]:
        """List the files with their text size in bytes, sorted by name in code-point order."""
        sizes = self._lines.groupBy("file_name").agg(F.sum(octet_length("line") + 1))
        return sorted(TextFile(*row) for row in sizes.collect())

    @contextmanager
    def checked(
        self, validator: LineValidator, files: Sequence[TextFile] | None = None
    ) -> Iterator[ValidationResult]:
        """Validate the lines of ``files`` (all files by default) in a single scan."""
        lines = self._lines
        if files is not None:
            lines = lines.join(
                create_local_df(self.spark, files, "file_name string, size bigint"),
                "file_name",
                "semi",
            )
        with validator(lines).cached() as result:
            yield result


LineSource = LineFiles | LineTable


def resolve_line_source(
    spark: SparkSession, source: LineSource | Paths, subfolders: bool = False
) -> LineSource:
    """Wrap paths in a ``LineFolder``, or return an existing line source unchanged."""
    return (
        source
        if isinstance(source, LineSource)
        else LineFolder(spark, source, subfolders)
    )


def _list_files(spark: SparkSession, folders: Sequence[str]) -> list[TextFile]:
    """Recursively list the full path and size of every non-hidden, non-empty file, sorted by path."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    listing = (
        reader.load(list(map(literally, folders))).select("path", "length").collect()
    )
    return sorted({TextFile(path, size) for path, size in listing if size})


def _check_no_hidden_data(spark: SparkSession, folder: str, subfolders: bool) -> None:
    for path in HadoopPath(spark, f"{literally(folder)}/[_.]*").matches():
        hidden_path = HadoopPath(spark, path)
        if (
            not _METADATA_FILE_PATTERN.fullmatch(posixpath.basename(path))
            and (subfolders or hidden_path.is_file())
            and hidden_path.size()
        ):
            raise ValueError(
                f"{path} holds data, but Spark reads no name that starts with '_' or '.'"
            )


def _strip_scheme_and_host(uri: str) -> str:
    return re.sub(SCHEME_AND_HOST, "", uri)
