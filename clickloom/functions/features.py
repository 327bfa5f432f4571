"""Expressions over feature ids and keys."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    lit,
    shiftright,
    substring_index,
)

from clickloom.settings import Exclusion

BIAS_ID = 0


def slot_of(feature_id: Column | str) -> Column:
    """Return the feature's slot (group): the high 32 bits of its id, negative for negative ids."""
    return shiftright(feature_id, 32)


def feature_family(key: Column) -> Column:
    """Return the part of a feature key before the first ``#``, or the whole key if there is none."""
    return substring_index(key, "#", 1)


def is_excluded(key: Column, exclusion: Exclusion) -> Column:
    """Return whether the feature key matches the exclusion rule and should be dropped from samples."""
    excluded = reduce(or_, map(key.startswith, exclusion.prefixes), lit(False))
    if exclusion.suffixes:
        excluded &= reduce(or_, map(key.endswith, exclusion.suffixes))
    return excluded


def ordered_sum(values: Column | str) -> Column:
    """Sum an array from left to right in double precision."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def join_with_spaces(values: Column) -> Column:
    """Format a numeric array as a space-separated string."""
    return array_join(values.cast("array<string>"), " ")
