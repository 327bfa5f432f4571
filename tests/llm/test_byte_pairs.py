import hashlib
import struct

import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from clickloom.llm import queries
from clickloom.llm.byte_pairs import (
    ByteCodec,
    decode_documents,
    encode_documents,
    read_ranks,
    serialise_model,
    get_tokenizer_path,
)
from clickloom.llm.kernels.tokens import (
    SPLIT_PATTERN,
    get_model_tokens,
    build_sentencepiece_encoder,
)
from clickloom.plans.shaping import create_local_df
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.making import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text,
    read_table_rows,
)

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from(" \n\t\r\x0b\x1c\x85\xa0 　'stdlre1.é日🙂\x00A"), max_size=30
)


def make_reference_encoder(tokens):
    ranks = {token: rank for rank, token in enumerate(tokens)}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_serialised_model_uses_ranks_as_token_ids():
    tokens = [bytes([value]) for value in range(256)] + [b"ab", b" ab", b"xyz"]
    model = serialise_model(tokens)
    assert get_model_tokens(model) == tokens
    assert (
        sentencepiece.SentencePieceProcessor(model_proto=model).get_score(257) == -257
    )
    assert build_sentencepiece_encoder(model, tokens).encode(
        pa.array(["xyz abab"])
    ).to_pylist() == [[258, 257, 256]]
    with pytest.raises(ValueError, match="every single byte"):
        serialise_model(tokens[1:])


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken(name):
    tokens = read_ranks(get_tokenizer_path(name))
    encoder = build_sentencepiece_encoder(serialise_model(tokens), tokens)
    reference_encode = make_reference_encoder(tokens)

    @settings(max_examples=200, deadline=None, database=None, derandomize=True)
    @given(
        st.lists(
            EDGE_CASE_TEXT_STRATEGY | st.text(st.characters(max_codepoint=0x52F)),
            min_size=1,
            max_size=6,
        )
    )
    def check(texts):
        assert encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist() == list(
            map(reference_encode, texts)
        )

    check()


def test_edge_case_rows_round_trip(spark):
    path = get_tokenizer_path("byte_bpe_50k.tiktoken")
    codec = ByteCodec(spark, path)
    reference_encode = make_reference_encoder(read_ranks(path))
    texts = [*EDGE_CASE_TEXTS, make_text(1, 50_000), "a" * 5000, " " * 5000]
    docs = make_documents_df(
        spark, [*enumerate(texts), (None, "x"), (None, "x")]
    ).withColumn("ids", lit("mine"))
    docs = docs.withColumn("both", codec.round_trip(col("text")))
    rows = decode_documents(encode_documents(docs, codec), codec).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        assert (
            (row.ids, row.decoded)
            == row.both
            == (reference_encode(row.text or ""), (row.text or "").encode())
        )
    assert (
        decode_documents(encode_documents(docs.limit(0), codec), codec).collect() == []
    )

    token_ids_df = create_local_df(
        spark, [(None,), ([],), ([64, None],), ([64],)], "ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in decode_documents(token_ids_df, codec).collect()] == [
        b"",
        b"",
        None,
        b"a",
    ]


def test_query_hashes_token_ids_and_decoded_bytes(spark, tables):
    reference_encode = make_reference_encoder(
        read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    )

    def compute_count_and_digests(text):
        ids = reference_encode(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"] or ""))
        for row in read_table_rows(tables, "documents")
    ]
    result = queries.token_round_trip(spark, tables)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    assert_same_rows(result, expected)
