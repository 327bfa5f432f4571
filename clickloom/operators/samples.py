"""Build samples from impressions and prepare them for training. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Collection
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from clickloom.functions.calendar import day_or_undated, is_valid_date
from clickloom.functions.features import BIAS_ID, is_excluded, slot_of
from clickloom.functions.hashing import hashed_id
from clickloom.plans.shaping import evaluate_once
from clickloom.settings import DEFAULT_RULES, Exclusion, SampleRules
from clickloom.sources.checked import ValidationResult
from clickloom.sources.impression_log import SIDES, validate_log
from clickloom.sources.sample_text import SAMPLE_COLUMNS


def label_from_action(action: Column, rules: SampleRules = DEFAULT_RULES) -> Column:
    """Return 1 if the action exactly matches a positive action code, otherwise 0 (including for null)."""
    return when(action.isin(*rules.light_actions, *rules.deep_actions), 1).otherwise(0)


def position_feature(pos: Column, rules: SampleRules = DEFAULT_RULES) -> Column:
    """Build the ``key, id, value`` feature entry for a display position, hashed as a raw string."""
    key = concat(lit(rules.position_prefix), pos)
    feature_id = hashed_id(key, rules.position_seed, rules.position_buckets)
    return struct(
        key.alias("key"), feature_id.alias("id"), lit(1.0).cast("float").alias("value")
    )


def drop_excluded_entries(entries: Column | str, exclusion: Exclusion) -> Column:
    return F.filter(entries, lambda entry: ~is_excluded(entry.key, exclusion))


@cache
def sample_entries(rules: SampleRules = DEFAULT_RULES) -> Column:
    """Concatenate a validated log row's feature entries: item, user, then position if enabled and non-null."""
    feature_arrays = [
        drop_excluded_entries("item", rules.item_exclusion),
        drop_excluded_entries("user", rules.user_exclusion),
    ]
    if rules.with_position:
        pos = col("pos")
        feature_arrays.append(
            when(pos.isNotNull(), array(position_feature(pos, rules))).otherwise(
                array()
            )
        )
    return concat(*feature_arrays)


def build_samples(
    log: DataFrame, rules: SampleRules = DEFAULT_RULES
) -> ValidationResult:
    """Build one sample per valid log row, preserving the row's other columns."""
    return assemble_samples(validate_log(log), rules)


def assemble_samples(
    log: ValidationResult, rules: SampleRules = DEFAULT_RULES
) -> ValidationResult:
    """Replace the parsed feature arrays of a validated log with ``label``, ``ids`` and ``vals``."""
    sample_exprs = {
        "label": label_from_action(col("action_type"), rules),
        "ids": col("kept.id"),
        "vals": col("kept.value"),
    }
    samples = (
        log.rows.withColumn("kept", sample_entries(rules))
        .withColumns(sample_exprs)
        .drop("kept", *SIDES)
    )
    return ValidationResult(
        evaluate_once(samples, "ids", "vals"), SAMPLE_COLUMNS, log.evidence
    )


def build_daily_samples(
    log: DataFrame, rules: SampleRules = DEFAULT_RULES
) -> ValidationResult:
    """Run ``build_samples``, then reject rows with invalid dates using ``validate_days``."""
    return validate_days(build_samples(log, rules))


def validate_days(log: ValidationResult) -> ValidationResult:
    """Reject rows whose ``dt`` is not a valid date, in addition to those already rejected.

    The added ``day`` column equals ``dt`` for valid dates and is ``undated`` otherwise.
    """
    dt = col("dt")
    reason = when(is_valid_date(dt), col("reason")).otherwise("no proper day")
    return log.with_rows(
        log.rows.withColumns({"day": day_or_undated(dt), "reason": reason})
    )


def oversample_deep_actions(
    samples: DataFrame, factor: int, rules: SampleRules = DEFAULT_RULES
) -> DataFrame:
    """Emit deep-action samples ``factor`` times and all others once, numbering the copies in ``copy_no``."""
    if factor < 1:
        raise ValueError(f"the factor must be at least 1, not {factor}")
    num_copies = when(col("action_type").isin(*rules.deep_actions), factor).otherwise(1)
    return samples.withColumn("copy_no", explode(sequence(lit(1), num_copies)))


def drop_slots(samples: DataFrame, slots: Collection[int]) -> DataFrame:
    """Remove the features in ``slots``. Samples with no remaining features are retained."""
    if not slots:
        return samples

    def is_retained(feature_id: Column) -> Column:
        return ~slot_of(feature_id).isin(sorted(slots))

    ids = col("ids")
    with_filtered_values = samples.withColumn(
        "vals", F.filter("vals", lambda _, index: is_retained(ids[index]))
    )
    return with_filtered_values.withColumn("ids", F.filter(ids, is_retained))


def add_bias(samples: DataFrame) -> DataFrame:
    """Prepend the bias feature (id 0, value 1). Training and scoring already do this when ``has_bias`` is set."""
    bias = {"ids": lit(BIAS_ID).cast("bigint"), "vals": lit(1.0).cast("float")}
    return samples.withColumns(
        {name: concat(array(value), name) for name, value in bias.items()}
    )
