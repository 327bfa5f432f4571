"""Parsing of the JSON feature lists in the impression log."""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    contains,
    forall,
    from_json,
    lit,
    map_keys,
    schema_of_variant,
    struct,
    substring,
    transform,
    when,
)

from clickloom.functions.binding import let
from clickloom.functions.numbers import is_finite, parse_decimal, parse_integer

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomized to avoid collisions with input data.
_END_MARKER = secrets.token_hex(8)


def parse_feature_list(text: Column) -> Column:
    """Parse a feature list into ``array<struct<key, id, value>>``, or return null if it is invalid.

    A valid list is a JSON array of objects that each have a string ``key``, a 64-bit integer
    ``id`` and a ``value`` that is finite in single precision. Both numbers may be quoted.

    Nearly all lists contain unquoted numbers, which Spark parses directly. The rest fall back to a
    slower second parse that validates each field.
    """
    return coalesce(_parse_fast_path(text), _parse_field_by_field(text))


def _parse_fast_path(text: Column) -> Column:
    def is_fast_path_entry(entry: Column) -> Column:
        return _is_valid_entry(entry) & _is_unambiguous_string(entry.key)

    entries = _parse_json_array(text, "key: string, id: bigint, value: float")
    return let(entries, lambda parsed: when(forall(parsed, is_fast_path_entry), parsed))


def _parse_field_by_field(text: Column) -> Column:
    def parse_entry(entry: Column) -> Column:
        return struct(
            when(
                schema_of_variant(entry.key) == "STRING", entry.key.cast("string")
            ).alias("key"),
            parse_integer(entry.id).alias("id"),
            parse_decimal(entry.value, "float").alias("value"),
        )

    entries = transform(
        _parse_json_array(text, "key: variant, id: string, value: string"), parse_entry
    )
    return let(entries, lambda parsed: when(forall(parsed, _is_valid_entry), parsed))


def _parse_json_array(text: Column, element_schema: str) -> Column:
    """Parse a JSON array of objects.

    At the top level, ``from_json`` accepts a single object as an array and ignores trailing text.
    Wrapping the input in an object with a required end marker rejects both cases.
    """
    wrapped_json = concat(lit('{"list":'), text, lit(f',"{_END_MARKER}":null}}'))
    parsed = from_json(
        wrapped_json,
        f"map<string, array<struct<{element_schema}>>>",
        _STRICT_JSON_OPTIONS,
    )
    return let(
        parsed,
        lambda wrapper: when(
            map_keys(wrapper) == lit(["list", _END_MARKER]), wrapper["list"]
        ),
    )


def _is_valid_entry(entry: Column) -> Column:
    return entry.key.isNotNull() & entry.id.isNotNull() & is_finite(entry.value)


def _is_unambiguous_string(key: Column) -> Column:
    """Return whether the key can only be a JSON string, as ``from_json`` also coerces other types to strings."""
    return ~contains(lit('-0123456789[{"'), substring(key, 1, 1)) & ~key.isin(
        "true", "false"
    )
