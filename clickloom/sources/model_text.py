"""Text format for models: one ``id w z n`` line per feature.

As a DataFrame, a model has one row per ``feature_id``, with the weight ``w`` (32-bit), the adjusted
gradient sum ``z`` and the sum of squared gradients ``n``. After averaging, ``w`` can no longer be
derived from the two sums, so all three are stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    isnull,
    max_by,
    regexp_extract,
    split,
    struct,
    when,
)

from clickloom.functions.numbers import DECIMAL_PATTERN, INTEGER, is_finite, matches
from clickloom.plans.shaping import evaluate_once
from clickloom.sources.checked import ValidationResult
from clickloom.sources.lines import LineFolder
from clickloom.sources.storage import save_mode

STATE_COLUMNS = ("w", "z", "n")
MODEL_COLUMNS = ("feature_id", *STATE_COLUMNS)
MODEL_SCHEMA = "feature_id bigint, w float, z double, n double"
MAX_MODEL_FILES = 100

_PADDING = r"[\x00- ]*+"
_STATE_LINE_PATTERN = rf"\A{_PADDING}({INTEGER} {DECIMAL_PATTERN} {DECIMAL_PATTERN} {DECIMAL_PATTERN})(?: |{_PADDING}\z)"


def validate_states(states: DataFrame) -> ValidationResult:
    """Reject typed states that training cannot resume from, with the reason ``not finite`` or ``negative n``."""
    return ValidationResult(states.withColumn("reason", _state_rejection_reason()))


def check_model_lines(lines: DataFrame) -> ValidationResult:
    """Parse and validate the ``line`` column, ignoring surrounding padding and tokens after the fourth.

    Invalid lines are rejected with the reason ``blank``, ``unreadable``, ``not finite`` or ``negative n``.
    """
    tokens = split(regexp_extract("line", _STATE_LINE_PATTERN, 1), " ")
    fields = {
        "feature_id": get("tokens", 0).try_cast("bigint"),
        "w": get("tokens", 1).try_cast("float"),
        "z": get("tokens", 2).try_cast("double"),
        "n": get("tokens", 3).try_cast("double"),
    }
    parse_error = when(matches(col("line"), _PADDING), "blank").otherwise("unreadable")
    reason = when(isnull("feature_id"), parse_error).otherwise(
        _state_rejection_reason()
    )
    parsed_df = (
        lines.withColumn("tokens", tokens)
        .withColumns(fields)
        .withColumn("reason", reason)
    )
    return ValidationResult(
        evaluate_once(parsed_df.drop("tokens"), *MODEL_COLUMNS, "reason"),
        MODEL_COLUMNS,
        ("line",),
    )


def deduplicate_states(
    states: DataFrame, order_by: Column | str = "line_id"
) -> DataFrame:
    """Keep the last state read for each feature, so that a patch file overrides earlier files."""
    return states.groupBy("feature_id").agg(
        *(max_by(name, order_by).alias(name) for name in STATE_COLUMNS)
    )


def read_model(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read a model from a folder of text files. If ``strict`` is false, invalid lines are dropped."""
    states = check_model_lines(
        LineFolder(spark, folder, subfolders=True).read()
    ).accepted(strict)
    return deduplicate_states(states, struct("path", "split", "position"))


def write_model(
    model: DataFrame,
    folder: str,
    replace: bool = False,
    max_files: int = MAX_MODEL_FILES,
) -> None:
    """Write every feature, including zero weights, with enough precision for an exact round trip."""
    model.select(concat_ws(" ", *MODEL_COLUMNS)).coalesce(max_files).write.mode(
        save_mode(replace)
    ).text(folder)


def _state_rejection_reason() -> Column:
    all_finite = is_finite(col("w")) & is_finite(col("z")) & is_finite(col("n"))
    return when(all_finite, when(col("n") < 0, "negative n")).otherwise("not finite")
