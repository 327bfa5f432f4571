"""Validation results for parsed input, where each row is either accepted or rejected with a reason."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, raise_error, struct, to_json, when

from clickloom.plans.lineage import cached
from clickloom.sources.storage import overwrite_partitions, save_mode


class InvalidInputError(ValueError):
    """Raised when a job encounters an invalid row and no quarantine path is configured."""


@dataclass(frozen=True)
class ValidationResult:
    """Validated rows with a ``reason`` column that is null for valid rows.

    The ``parsed`` columns apply only to valid rows, and the ``evidence`` columns only to invalid rows.
    """

    rows: DataFrame
    parsed: tuple[str, ...] = ()
    evidence: tuple[str, ...] = ()

    def with_rows(self, rows: DataFrame) -> ValidationResult:
        return ValidationResult(rows, self.parsed, self.evidence)

    def accepted(self, strict: bool = False) -> DataFrame:
        """Return the valid rows. In strict mode, evaluating the result fails on the first invalid row."""
        is_valid = col("reason").isNull()
        if strict:
            message = concat(
                lit("invalid input: "), to_json(struct("reason", *self.evidence))
            )
            is_valid = when(is_valid, True).otherwise(raise_error(message))
        return self.rows.filter(is_valid).drop("reason", *self.evidence)

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their original content and rejection reason."""
        return self.rows.filter(col("reason").isNotNull()).drop(*self.parsed)

    @contextmanager
    def cached(self) -> Iterator[ValidationResult]:
        """Cache the result so valid and invalid rows are parsed only once. The raw text of valid rows is not cached."""
        is_invalid = col("reason").isNotNull()
        with cached(
            self.rows.withColumns(
                {name: when(is_invalid, col(name)) for name in self.evidence}
            )
        ) as rows:
            yield self.with_rows(rows)

    def set_aside(
        self, quarantine: str | None, overwrite: bool = False, by: Sequence[str] = ()
    ) -> DataFrame:
        """Write the invalid rows to a quarantine table and return the valid ones.

        Rows are never dropped silently: without a quarantine path, an invalid row raises
        ``InvalidInputError``. With ``by``, the table is partitioned and only the affected partitions
        are overwritten, so reruns are idempotent. Set ``overwrite`` to replace the entire table.
        """
        if quarantine is None:
            if invalid_row := self.rejected().first():
                raise InvalidInputError(
                    f"invalid input and no quarantine: {invalid_row.asDict()}"
                )
        elif by and not overwrite:
            overwrite_partitions(self.rejected(), quarantine, *by)
        else:
            self.rejected().hint("rebalance", *by).write.partitionBy(*by).parquet(
                quarantine, mode=save_mode(overwrite)
            )
        return self.accepted()
