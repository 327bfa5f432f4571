"""Let-bindings for intermediate values within a column expression."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if the body references it repeatedly."""
    return transform(array(value), lambda bound: body(bound))[0]
