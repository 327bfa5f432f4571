"""Byte-level BPE encoding and decoding using a sentencepiece model built from a ranks file, without training.

sentencepiece merges the highest-scoring adjacent pair, leftmost first. Mapping each byte to one
character and scoring each token by its negative rank reproduces the merge order of the ranks
file. Decoding maps the characters of each id's piece back to bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from clickloom.llm.corpus import sanitize_text
from clickloom.llm.kernels.tokens import (
    bytes_to_piece,
    decode_all,
    encode_all,
    get_model_tokens,
    build_sentencepiece_encoder,
)

# Field numbers and enum values of sentencepiece's ModelProto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _VOCAB_SIZE, _UNK_ID = 3, 4, 40
_NORMALIZER_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5
_BPE, _UNKNOWN = 2, 2

_MAX_VOCABULARY_BYTES = 64 * 2**20


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, raising ``ValueError`` if it is too large to broadcast."""
    if Path(path).stat().st_size > _MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


def read_ranks(path: str) -> list[bytes]:
    """Parse a file of ``base64 rank`` lines and return its tokens in rank order."""
    lines = (
        line.split() for line in read_vocabulary(path).splitlines() if line.strip()
    )
    ranked_tokens = sorted(
        (int(rank), base64.b64decode(token)) for token, rank in lines
    )
    if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
        raise ValueError(f"the ranks in {path} do not count up from 0")
    return [token for _, token in ranked_tokens]


def serialise_model(tokens: Sequence[bytes]) -> bytes:
    """Serialise a sentencepiece BPE model with identity normalisation, using each token's rank as its id."""
    if not {bytes([value]) for value in range(256)} <= set(tokens):
        raise ValueError("a byte-level vocabulary needs a token for every single byte")
    pieces = [
        {_PIECE_TEXT: bytes_to_piece(token), _PIECE_SCORE: -float(rank)}
        for rank, token in enumerate(tokens)
    ]
    pieces.append({_PIECE_TEXT: "<unk>", _PIECE_TYPE: _UNKNOWN})
    specs = {
        _TRAINER_SPEC: {
            _MODEL_TYPE: _BPE,
            _VOCAB_SIZE: len(pieces),
            _UNK_ID: len(tokens),
        },
        _NORMALIZER_SPEC: {
            _NORMALIZER_NAME: "identity",
            _ADD_DUMMY_PREFIX: False,
            _REMOVE_EXTRA_WHITESPACES: False,
            _ESCAPE_WHITESPACES: False,
        },
    }
    return b"".join(
        _encode_protobuf_message({_PIECES: piece}) for piece in pieces
    ) + _encode_protobuf_message(specs)


class ByteCodec:
    """Encodes text columns to token ids and decodes them to bytes. Only the driver reads the ranks file."""

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        model = serialise_model(read_ranks(ranks_path))
        self._shared = spark.sparkContext.broadcast((model, get_model_tokens(model)))

    def encode(self, text: Column) -> Column:
        """Encode text to token ids, without special tokens. Null text produces an empty array."""
        broadcast_model = self._shared

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return encode_all(
                build_sentencepiece_encoder(*broadcast_model.value), batches
            )

        return encode(coalesce(text, lit("")))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes, which may end mid-character. A null array produces empty bytes."""
        broadcast_model = self._shared

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(broadcast_model.value[1], pa.binary())
            return (
                decode_all(tokens, ids.fill_null([]) if ids.null_count else ids)
                for ids in batches
            )

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode text in a single Python worker, returning a struct of ``ids`` and ``decoded`` bytes."""
        broadcast_model = self._shared

        @arrow_udf("ids array<int>, decoded binary")
        def with_decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = pa.array(broadcast_model.value[1], pa.binary())
            return (
                pa.StructArray.from_arrays(
                    [ids, decode_all(tokens, ids)], ["ids", "decoded"]
                )
                for ids in batches
            )

        return with_decoded(self.encode(text))


def encode_documents(docs_df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add or replace an ``ids`` column with the token ids of each document's full text.

    Null or empty text produces an empty array. Rows are encoded independently, without a shuffle.
    """
    return docs_df.withColumn("ids", codec.encode(sanitize_text()))


def decode_documents(encoded_df: DataFrame, codec: ByteCodec) -> DataFrame:
    """Add or replace a ``decoded`` column with the bytes decoded from ``ids``.

    An array containing a null id decodes to null. An out-of-vocabulary id fails the job.
    """
    return encoded_df.withColumn("decoded", codec.decode(col("ids")))


def _encode_protobuf_message(fields: dict) -> bytes:
    """Encode integer, float, string and nested message fields in the protobuf wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            payload = (
                value.encode()
                if isinstance(value, str)
                else _encode_protobuf_message(value)
            )
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
