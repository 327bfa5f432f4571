"""Toxicity filter tests. All insults and their obfuscated variants are synthetic."""

import math

import pytest
from pyspark.sql.functions import lit

from clickloom.llm import queries
from clickloom.llm.kernels.lexicon import AhoCorasickMatcher
from clickloom.llm.toxicity import (
    DEFAULT_LEXICON,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from clickloom.plans.shaping import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    holdout_recall_by_class,
    make_text,
)

TERMS = ["idiot*", "loser", "trash", "scum", "shut up"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("IDIOT! idiots, what an idiotic loser", ["idiot*"] * 3 + ["loser"]),
        (
            "1d10t l053r 1oser tr@$h $cum id!ot",
            ["idiot*", "loser", "loser", "trash", "scum", "idiot*"],
        ),
        ("іdіоt ΤRΑSΗ ｓｃｕｍ lo​ser", ["idiot*", "trash", "scum", "loser"]),
        ("loser$$$ scum!! trash%%%", ["loser", "scum", "trash"]),
        ("Shut\n  up.", ["shut up"]),
        ("closer losers trashy scumble shut upstairs", []),
        ("the trash can is idiot-proof, you trash", ["trash"]),
        ("trash cannot", ["trash"]),
        ("", []),
    ],
)
def test_matcher_detects_obfuscated_terms_and_respects_allowlist(text, expected):
    term_indices, _ = AhoCorasickMatcher(TERMS, ["trash can", "idiot proof"]).match(
        text
    )
    assert [TERMS[i] for i in term_indices] == expected


def test_scores_use_length_normalised_weights_on_edge_cases(spark):
    lexicon = Lexicon({"loser": 2.0, "scum": 5.0}, bias=-3.0)
    rows = [
        (1, "loser scum"),
        (1, "loser scum"),
        (None, "loser"),
        (2, "loser " + "word " * 99_969),
        (3, None),
    ]
    docs_df = make_documents_df(spark, rows).withColumns(
        {"score": lit("mine"), "found": lit("mine")}
    )
    rates = [(1, 700 / 32, 2, 2)] * 2 + [
        (None, 200 / 31, 1, 1),
        (2, 0.002, 1, 99_970),
        (3, 0, 0, 0),
    ]
    expected = [
        (doc_id, 1 / (1 + math.exp(3 - rate)), *counts)
        for doc_id, rate, *counts in rates
    ]
    assert_same_rows(score_toxicity(docs_df, lexicon), expected)
    assert_same_rows(
        drop_toxic(docs_df, lexicon, 0.3), [(*row, "mine", "mine") for row in rows[3:]]
    )
    assert drop_toxic(
        make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), Lexicon({}), 0.3
    ).count() == len(EDGE_CASE_TEXTS)
    assert score_toxicity(docs_df.limit(0), lexicon).collect() == []


def test_learned_stem_matches_unseen_word_forms(spark):
    texts = [
        make_text(i, 80)
        + f" zorbl{make_text(-i, 1)} zorbl{make_text(str(i), 1)}" * (i % 5 == 0)
        for i in range(100)
    ]
    labels_df = create_local_df(
        spark, [(i, int(i % 5 == 0)) for i in range(70)], "doc_id bigint, toxic int"
    )
    docs_df = make_documents_df(spark, enumerate(texts))
    lexicon = learn_lexicon(docs_df, labels_df)
    assert {row.doc_id for row in drop_toxic(docs_df, lexicon, 0.3).collect()} == {
        i for i in range(100) if i % 5
    }
    assert learn_lexicon(docs_df.coalesce(1), labels_df) == lexicon
    assert (
        learn_lexicon(docs_df, labels_df.filter("toxic = 0"))
        == learn_lexicon(docs_df.limit(0), labels_df)
        == DEFAULT_LEXICON
    )


def test_holdout_recall(spark, tables):
    assert (
        min(
            holdout_recall_by_class(
                queries.toxicity_scores(spark, tables).collect(), tables, "toxic"
            )
        )
        >= 0.9
    )
