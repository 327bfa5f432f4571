import random
import re

from pyspark.sql.functions import lit

from clickloom.llm import queries, queries_sql
from clickloom.llm.line_dedup import deduplicate_lines, find_duplicate_spans
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    make_text,
)


def reference_dedup(texts):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (i, stripped)
            for i, line in enumerate(lines)
            if (stripped := line.strip(" \t\r\f\v"))
        ]
        for (first, a), (_, b), (last, c) in zip(
            non_blank, non_blank[1:], non_blank[2:]
        ):
            if (a, b, c) in seen:
                removed.update(range(first, last + 1))
            seen.add((a, b, c))
        yield doc_id, text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        ), len(removed)


def test_matches_sequential_reference(spark, many_partitions):
    rng = random.Random(0)
    lines = ["a", "b", "ab", " a\r", "c", "d", "e", "f", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(120)]
    long_text = make_text(1, 60_000, 2)
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"new\n{long_text}\nend",
        "z\n" * 20_000,
        *["h\no\nt"] * 300,
    ]
    assert_same_rows(
        deduplicate_lines(make_documents_df(spark, enumerate(texts))),
        reference_dedup(texts),
    )


def test_merges_overlapping_and_adjacent_windows(spark):
    docs = make_documents_df(
        spark,
        [
            (1, "a\nb\nc\nd"),
            (2, "x\ny\nz"),
            (3, "own\na\nb\nc\nd\nx\ny\nz\nown\nb\nc\nd"),
        ],
    )
    [row] = find_duplicate_spans(docs).collect()
    assert (row.document.doc_id, row.spans) == (3, [(1, 8), (9, 12)])


def test_handles_edge_case_inputs(spark):
    text = "a\nb\nc"
    docs = make_documents_df(
        spark,
        [(None, text), (None, text), (1, text), (1, text), (1, "other"), (2, None)],
    )
    docs = docs.withColumns(
        {name: lit(7) for name in ("spans", "row", "document", "removed_lines")}
    )
    expected = (
        [(None, text, 0)] * 2 + [(1, "", 3)] * 2 + [(1, "other", 0), (2, None, 0)]
    )
    assert_same_rows(
        deduplicate_lines(docs),
        [
            (doc_id, deduped, 7, 7, 7, num_removed)
            for doc_id, deduped, num_removed in expected
        ],
    )
    assert deduplicate_lines(docs.limit(0)).count() == 0


def test_query_matches_sql_without_python_udfs(spark, tables):
    result = queries.deduplicated_texts(spark, tables)
    assert not re.search("Python|Arrow|Window", get_executed_plan(result))
    assert_matches_sql(result, queries_sql.DEDUPLICATED_TEXTS, tables)
