"""Text format for sparse samples: ``label id:value id:value ...``, separated by single spaces.

In a DataFrame, a sample is a ``label`` of 0 or 1 and two arrays of equal length, ``ids`` (64-bit) and
``vals`` (32-bit). Unlike a map, an MLlib vector or the ``libsvm`` source, arrays preserve feature
order, duplicate ids and negative ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    lit,
    nvl,
    rtrim,
    size,
    split,
    substring_index,
    transform,
    when,
    zip_with,
)

from clickloom.functions.numbers import DECIMAL_PATTERN, INTEGER, is_finite, matches
from clickloom.plans.shaping import evaluate_once
from clickloom.sources.checked import ValidationResult
from clickloom.sources.lines import LineFolder
from clickloom.sources.storage import Paths, save_mode

SAMPLE_COLUMNS = ("label", "ids", "vals")

_FEATURE_PATTERN = f"{INTEGER}:{DECIMAL_PATTERN}(?::[^ ]*+)?+"
# Matches valid lines whose numbers are too short to overflow. These skip per-token validation.
_FAST_PATH_PATTERN = (
    r"[01](?: -?+[0-8]?[0-9]{1,18}+:-?+[0-9]{1,30}+(?:\.[0-9]++)?+)*+ *+"
)


def check_sample_lines(lines: DataFrame) -> ValidationResult:
    """Parse and validate the ``line`` column, ignoring trailing spaces and anything from a token's second colon on.

    Invalid lines are rejected with the reason ``blank``, ``label`` or ``feature``. ``bad_token``
    holds the 1-based position of the first invalid token.
    """
    parsed_df = reduce(DataFrame.withColumns, _parsing_steps(), lines).drop(
        "tokens", "features"
    )
    return ValidationResult(
        evaluate_once(parsed_df, *SAMPLE_COLUMNS, "reason", "bad_token"),
        SAMPLE_COLUMNS,
        ("line", "bad_token"),
    )


def read_samples(spark: SparkSession, folder: Paths, strict: bool = True) -> DataFrame:
    """Read samples from the folders' top-level files. If ``strict`` is false, invalid lines are dropped."""
    return check_sample_lines(LineFolder(spark, folder).read().select("line")).accepted(
        strict
    )


def write_samples(
    samples: DataFrame, folder: str, replace: bool = False, by: Sequence[str] = ()
) -> None:
    """Write one line per sample, partitioned by the ``by`` columns. Values round-trip exactly."""
    features = zip_with(
        "ids", "vals", lambda feature_id, value: concat_ws(":", feature_id, value)
    )
    lines = samples.select(*by, concat_ws(" ", "label", features))
    lines.write.partitionBy(*by).mode(save_mode(replace)).text(folder)


@cache
def _parsing_steps() -> tuple[dict[str, Column], ...]:
    line = col("line")
    tokens = col("tokens")
    bad_token = col("bad_token")
    is_blank = nvl(rtrim(line), lit("")) == ""
    first_invalid_position = array_position(
        transform(tokens, _is_valid_token), False
    ).cast("int")
    return (
        {"tokens": split(rtrim(line), " ")},
        {
            "features": F.slice(tokens, 2, size(tokens)),
            "bad_token": when(
                ~matches(line, _FAST_PATH_PATTERN) & ~is_blank, first_invalid_position
            ),
        },
        {
            "label": line.startswith("1").cast("int"),
            "ids": transform("features", _parse_feature_id),
            "vals": transform("features", _parse_feature_value),
            "reason": when(bad_token == 1, "label")
            .when(bad_token > 1, "feature")
            .when(is_blank, "blank"),
        },
    )


def _parse_feature_id(token: Column) -> Column:
    return substring_index(token, ":", 1).try_cast("bigint")


def _parse_feature_value(token: Column) -> Column:
    return substring_index(substring_index(token, ":", 2), ":", -1).try_cast("float")


def _is_valid_token(token: Column, place: Column) -> Column:
    is_feature = (
        matches(token, _FEATURE_PATTERN)
        & _parse_feature_id(token).isNotNull()
        & is_finite(_parse_feature_value(token))
    )
    return when(place == 0, token.isin("0", "1")).otherwise(is_feature)
