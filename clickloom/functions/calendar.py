"""Time-zone-independent expressions for log dates and hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    hour,
    lit,
    lpad,
    make_dt_interval,
    replace,
    try_to_date,
    when,
)

from clickloom.functions.numbers import matches

UNDATED = "undated"


def is_valid_date(text: Column) -> Column:
    """Return whether the text is a valid date in strict ``yyyy-MM-dd`` format. Never null."""
    return text.try_cast("date").isNotNull() & matches(
        text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    )


def day_or_undated(text: Column) -> Column:
    """Return the day's partition value, mapping invalid dates to ``UNDATED`` to avoid extra partitions."""
    return when(is_valid_date(text), text).otherwise(UNDATED)


def date_to_int(day: Column) -> Column:
    """Convert a valid date string to the ``yyyyMMdd`` integer used to number daily batches."""
    return replace(day, lit("-")).try_cast("int")


def int_to_date(date_int: Column) -> Column:
    return try_to_date(lpad(date_int.cast("string"), 8, "0"), "yyyyMMdd").cast("string")


def hour_start(moment: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which converts through the session time zone."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(moment)
    )
