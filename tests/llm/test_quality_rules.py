import random
import re
from collections import Counter

from pyspark.sql.functions import lit, raise_error

from clickloom.llm import queries, queries_sql
from clickloom.llm.quality_rules import (
    BASE_COUNTS,
    STANDARD_RULES,
    Rule,
    RuleProfile,
    drop_low_quality,
    apply_quality_rules,
    order_rules,
    plan_cascade,
    profile_rules,
)
from tests.comparing import get_executed_plan
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    make_text,
)

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_short": make_text(1, 49),
    "repeated_phrases": " ".join([make_text(2, 30, 30)] * 3),
    "symbols": make_text(3).replace(" ", "## "),
    "capitals": make_text(4).upper(),
    "digits": " ".join(map(str, range(1000, 1100))),
    "word_length": make_text(5, 700).replace(" ", ""),
    "repeated_lines": make_text(6, 200, 200) + "\nagain" * 9,
}


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a", "b", "é#", " ", " ", "\n", "\t"], k=rng.randrange(90))
        )
        for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "ab c d a bc d",
        make_text(1, 100_000) + " x y z" * 20_000,
    ]
    actual = apply_quality_rules(
        make_documents_df(spark, enumerate(texts)), STANDARD_RULES, BASE_COUNTS
    ).collect()
    assert [row[1:6] for row in sorted(actual)] == [
        reference_counts(text or "") for text in texts
    ]


def test_each_rule_rejects_expected_document_regardless_of_order(spark):
    docs_df = make_documents_df(
        spark,
        enumerate([*LOW_QUALITY_TEXTS.values(), make_text(7, 50), make_text(8, 3000)]),
    )
    for cascade in (STANDARD_RULES, STANDARD_RULES[::-1]):
        assert [
            row.rejected_by
            for row in sorted(apply_quality_rules(docs_df, cascade).collect())
        ] == [*LOW_QUALITY_TEXTS, None, None]


def test_cascade_short_circuits_after_rejection(spark):
    raising_rule = Rule("trap", lambda doc: raise_error(doc.text).isNull())
    assert (
        drop_low_quality(
            make_documents_df(spark, [(1, "short"), (2, None)]),
            [STANDARD_RULES[0], raising_rule],
        ).count()
        == 0
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    measurements = {
        "slow": (10, range(50)),
        "quick": (1, range(20)),
        "echo": (1.1, range(20)),
        "rare": (2, [90, 91]),
    }
    profiles = [
        RuleProfile(Rule(name, None), cost, frozenset(rejected))
        for name, (cost, rejected) in measurements.items()
    ]
    assert [rule.name for rule in order_rules(profiles)] == [
        "quick",
        "slow",
        "rare",
        "echo",
    ]


def test_selectivity_is_measured_on_a_bounded_sample(spark):
    docs_df = make_documents_df(
        spark, [(i, "short" if i % 2 else make_text(i, 60)) for i in range(600)]
    )
    too_short_profile, symbols_profile = profile_rules(
        docs_df, [STANDARD_RULES[0], STANDARD_RULES[2]], sample_size=100
    )
    assert (
        25 <= len(too_short_profile.rejected) <= 75
        and not symbols_profile.rejected
        and too_short_profile.seconds > 0
    )


def test_quality_rules_handle_edge_cases(spark):
    valid_text = make_text(1)
    docs_df = make_documents_df(
        spark, [(1, valid_text), (1, valid_text), (None, valid_text), (2, None)]
    )
    docs_df = docs_df.withColumns(
        {name: lit("mine") for name in ("words", "verdict", "kept", "row", "n_words")}
    )
    filtered_df = drop_low_quality(docs_df, plan_cascade(docs_df))
    assert filtered_df.columns == docs_df.columns and Counter(
        row.doc_id for row in filtered_df.collect()
    ) == {1: 2, None: 1}
    assert (
        apply_quality_rules(
            docs_df.limit(0), plan_cascade(docs_df.limit(0)), BASE_COUNTS
        ).count()
        == 0
    )


def test_query_matches_sql_without_python_udfs_or_shuffle(spark, tables):
    result_df = queries.quality_rule_results(spark, tables)
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(result_df))
    assert_matches_sql(result_df, queries_sql.QUALITY_RULE_RESULTS, tables)
