"""Builders for small test corpora. All data is synthetic."""

import random

import duckdb
import pyarrow.parquet as pq

from clickloom.plans.shaping import create_local_df
from tests.comparing import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n",
    "x",
    "two words",
    "tab\tform\x0cfeed\x0bvertical\r\nreturn",
    "naïve café 日本語のテキスト 🙂🙂  no break line",
    "it's   they'll  \n\n  'tis <|endoftext|> 12,345.6 \x00 nul  ",
    "é   è   x \x85 y\x1c z",
]


def make_text(seed, num_words=120, words_per_line=12):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("bdfgkmnprtaeiou", k=rng.randint(3, 8)))
        for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line])
        for i in range(0, num_words, words_per_line)
    )


def replace_random_words(text, num_replacements, seed):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = f"changed{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, rows, num_partitions=3):
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )


def read_table_rows(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def assert_matches_sql(result, sql, tables_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tables_dir}/{name}.parquet'"
            )
        expected = connection.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(result, expected.fetchall())


def holdout_recall_by_class(predictions, tables_dir, label_column):
    """Return the recall on held-out documents for labels 0 and 1."""
    labels = {
        row["doc_id"]: row[label_column]
        for row in read_table_rows(tables_dir, "labels")
    }
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in predictions
        if row.held_out and row.doc_id in labels
    ]
    return [
        pairs.count((label, label))
        / sum(true_label == label for true_label, _ in pairs)
        for label in (0, 1)
    ]
