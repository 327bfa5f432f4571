"""Deduplicate passages across a corpus by hashing sliding windows of lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_repeat,
    btrim,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    flatten,
    get,
    greatest,
    inline_outer,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from clickloom.functions.binding import let
from clickloom.llm.corpus import sanitize_text
from clickloom.llm.groups import join_group_aggregates

_TRIM_CHARS = " \t\r\f\v"


def find_duplicate_spans(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return the line ranges of duplicate windows per affected document, excluding first occurrences.

    ``document`` is a struct of the id and a text hash. ``spans`` holds merged, zero-based line ranges
    from ``start`` (inclusive) to ``end`` (exclusive). Only 128-bit hashes and positions are
    shuffled, and a very frequent window is spread across all tasks to avoid skew.
    """
    if window_size < 1:
        raise ValueError("a window needs at least one line")
    windows = docs.select(
        _document_key().alias("document"),
        _hash_line_windows(sanitize_text(), window_size).alias("windows"),
    )
    occurrences = windows.select("document", inline_outer("windows"))
    position = struct("document", "start")
    aggs = {"first": F.min(position), "times": count("*")}
    duplicates = join_group_aggregates(
        occurrences, "digest", aggs, ["document", "start"], having=col("times") > 1
    )
    return (
        duplicates.filter(position != col("first"))
        .groupBy("document")
        .agg(sort_array(collect_set(struct("start", "end"))).alias("covered"))
        .select("document", _merged(col("covered")).alias("spans"))
    )


def deduplicate_lines(docs: DataFrame, window_size: int = 3) -> DataFrame:
    """Return all rows with duplicate lines removed from ``text`` and counted in ``removed_lines``.

    A window is ``window_size`` consecutive non-blank lines, ignoring leading and trailing whitespace.
    Its first occurrence by ``doc_id`` and position is kept; lines covered by later occurrences are
    removed, along with the blank lines between them. Text that is null or shorter than a window is
    unchanged, and text with every line removed becomes empty. Null ids sort first. Rows with the same
    id and text count as one document and get the same result; different texts sharing an id are
    ordered by hash. Other columns pass through, except that an existing ``removed_lines`` is replaced.
    """
    keyed_docs = docs.select(
        struct("*").alias("row"), _document_key().alias("document")
    )
    joined = keyed_docs.join(
        find_duplicate_spans(docs, window_size), "document", "left"
    )
    spans = col("spans")
    text = when(spans.isNull(), col("row.text")).otherwise(
        _remove_spans(sanitize_text("row.text"), spans)
    )
    num_removed = aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    updated_cols = {"text": text, "removed_lines": coalesce(num_removed, lit(0))}
    original_cols = {name: col("row")[name] for name in docs.columns}
    return joined.select(
        *(value.alias(name) for name, value in (original_cols | updated_cols).items())
    )


def _document_key() -> Column:
    return struct("doc_id", xxhash64(sanitize_text()).alias("version"))


def _hash_line_windows(text: Column, width: int) -> Column:
    """Return an array with the ``digest`` and line range of each sliding window."""

    def trim_and_index(line: Column, index: Column) -> Column:
        return struct(btrim(line, lit(_TRIM_CHARS)).alias("line"), index.alias("at"))

    def hash_windows(lines: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            window_lines = [lines[index + offset]["line"] for offset in range(width)]
            hashes = (
                xxhash64(lit(half), *window_lines).alias(half)
                for half in ("high", "low")
            )
            end = lines[index + width - 1]["at"] + 1
            return struct(
                struct(*hashes).alias("digest"),
                first_line["at"].alias("start"),
                end.alias("end"),
            )

        return transform(
            F.slice(lines, 1, greatest(size(lines) - width + 1, lit(0))), hash_window
        )

    return let(
        F.filter(
            transform(split(text, "\n"), trim_and_index), lambda x: x["line"] != ""
        ),
        hash_windows,
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    start_spans = F.filter(
        spans, lambda span, index: has_gap(get(spans, index - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, index: has_gap(span, get(spans, index + 1))
    )
    return zip_with(
        start_spans,
        end_spans,
        lambda a, b: struct(a["start"].alias("start"), b["end"].alias("end")),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def build_mask_segment(span: Column, index: Column) -> Column:
        gap = span["start"] - coalesce(get(spans, index - 1)["end"], lit(0))
        return concat(
            array_repeat(lit(True), gap),
            array_repeat(lit(False), span["end"] - span["start"]),
        )

    def filter_lines(keep_mask: Column) -> Column:
        return F.filter(
            split(text, "\n"),
            lambda _, index: coalesce(get(keep_mask, index), lit(True)),
        )

    return array_join(
        let(flatten(transform(spans, build_mask_segment)), filter_lines), "\n"
    )
