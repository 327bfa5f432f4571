"""Versioned tables with atomic commits, so an interrupted writer never exposes a partial version."""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clickloom.sources.storage import HadoopPath

# Number of parts merged at a time at each compaction level.
_FAN_IN = 8

# Table root -> data folder -> version number, for commits made in this process by writers with ``keep`` set.
_LOCALLY_PUBLISHED: defaultdict[str, dict[str, int]] = defaultdict(dict)


@dataclass(frozen=True)
class Version:
    """A published table snapshot. ``notes`` holds the writer's progress metadata."""

    number: int
    rows: DataFrame
    notes: dict[str, Any]


class VersionedTable:
    """A table of Parquet folders under ``root/data``, visible only once committed to ``root/published``.

    Data is first written to a new folder, then referenced by a small commit record. The same record
    stores progress metadata, keeping it consistent with the data. Concurrent writers are not supported.

    ``keep`` is the number of versions to retain. Older ones are deleted if this process published
    them, even through an earlier instance. Files from other processes are never deleted; use
    ``superseded`` to list them.
    """

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None) -> None:
        if keep is not None and keep < 1:
            raise ValueError(f"keep must be at least 1, not {keep}")
        self.spark = spark
        self.root = root
        self._keep = keep

    def numbers(self) -> list[int]:
        """List the published version numbers, oldest first."""
        names = HadoopPath(self.spark, f"{self.root}/published").names()
        return sorted(int(name) for name in names if name.isdigit())

    def version(self, version: int) -> Version:
        record = self._record(version)
        return Version(
            version,
            self._read(
                _get_data_folders(record), StructType.fromJson(record["schema"])
            ),
            record["notes"],
        )

    def latest(self) -> Version | None:
        versions = self.numbers()
        return self.version(versions[-1]) if versions else None

    def write_draft(self, df: DataFrame) -> str:
        """Stage ``df`` in a new, uncommitted folder and return its path relative to the table root."""
        folder = f"data/{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        return folder

    def publish(self, df: DataFrame, **notes: Any) -> Version:
        """Commit ``df`` as the next version, numbered from 1. It may be derived from an earlier version."""
        return self._commit(max(self.numbers(), default=0) + 1, [], df, notes)

    def append(
        self, df: DataFrame, merge: Callable[[DataFrame], DataFrame], **notes: Any
    ) -> Version:
        """Commit a version that adds ``df`` to the latest version's parts, writing only the new rows.

        Every eighth version compacts the last eight parts into one using ``merge``, and compacted
        parts are merged the same way. Part count and write amplification grow only logarithmically.
        """
        version = max(self.numbers(), default=0) + 1
        base_folders = (
            _get_data_folders(self._record(version - 1)) if version > 1 else []
        )
        level_count = version
        folders_to_compact = []
        while level_count % _FAN_IN == 0:
            base_folders, folders_to_compact, level_count = (
                base_folders[: 1 - _FAN_IN],
                base_folders[1 - _FAN_IN :] + folders_to_compact,
                level_count // _FAN_IN,
            )
        if folders_to_compact:
            df = merge(self._read(folders_to_compact, df.schema).unionByName(df))
        return self._commit(version, base_folders, df, notes)

    def superseded(self, keep: int) -> list[str]:
        """List commit records and data folders unused by the last ``keep`` versions, for a cleanup job to delete."""
        versions = self.numbers()
        expired_versions = versions[: -max(keep, 1)]
        live_folders = {
            folder
            for version in versions[len(expired_versions) :]
            for folder in _get_data_folders(self._record(version))
        }
        stale_folders = {
            folder
            for version in expired_versions
            for folder in _get_data_folders(self._record(version))
        } - live_folders
        return [
            *map(self._record_path, expired_versions),
            *(f"{self.root}/{folder}" for folder in sorted(stale_folders)),
        ]

    def _commit(
        self,
        version: int,
        base_folders: Sequence[str],
        df: DataFrame,
        notes: dict[str, Any],
    ) -> Version:
        folder = self.write_draft(df)
        record = {
            "folder": folder,
            "earlier": base_folders,
            "schema": df.schema.jsonValue(),
            "notes": notes,
        }
        HadoopPath(self.spark, self._record_path(version)).create_text(
            json.dumps(record)
        )
        if self._keep:
            _LOCALLY_PUBLISHED[self.root][folder] = version
            self._free_before(version - self._keep + 1)
        return self.version(version)

    def _free_before(self, min_retained_version: int) -> None:
        owned_folders = _LOCALLY_PUBLISHED[self.root]
        versions = self.numbers()
        for folder, version in owned_folders.items():
            if (
                version < min_retained_version
                and version in versions
                and self._record(version)["folder"] == folder
            ):
                HadoopPath(self.spark, self._record_path(version)).remove()
                versions.remove(version)
        for folder, version in list(owned_folders.items()):
            # Every version references a part until it is compacted, so checking the next remaining one is enough.
            next_version = min(
                (other for other in versions if other >= version), default=None
            )
            if version < min_retained_version and folder not in _get_data_folders(
                self._record(next_version)
            ):
                HadoopPath(self.spark, f"{self.root}/{folder}").remove()
                del owned_folders[folder]

    def _read(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.root}/{folder}" for folder in folders)
        )

    def _record(self, version: int) -> dict[str, Any]:
        return json.loads(
            HadoopPath(self.spark, self._record_path(version)).read_text()
        )

    def _record_path(self, version: int) -> str:
        return f"{self.root}/published/{version:08d}"


def _get_data_folders(record: dict[str, Any]) -> list[str]:
    return [*record.get("earlier", ()), record["folder"]]
