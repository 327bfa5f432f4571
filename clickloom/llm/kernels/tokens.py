"""Byte-level BPE tokenisation over Arrow arrays. Each distinct word is encoded once and cached."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
import tokenizers

from clickloom.llm.kernels.texts import lengths_to_offsets, slice_by_bytes

# Pre-tokenisation pattern for byte-level BPE vocabularies: no token crosses a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 8 * 2**20
_MAX_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 500
_BYTE_CODEPOINT_OFFSET = 0x100

WordEncoder = Callable[[Sequence[str]], np.ndarray]


def bytes_to_piece(data: bytes) -> str:
    """Map each byte to one Unicode letter that is unaffected by normalisation and whitespace rules."""
    return (
        (np.frombuffer(data, np.uint8).astype("<u2") + _BYTE_CODEPOINT_OFFSET)
        .tobytes()
        .decode("utf-16-le")
    )


def piece_to_bytes(piece: str) -> bytes:
    return piece.encode("utf-16-le")[::2]


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts, with their leading spaces, and each text's offset into those words.

    A pre-token always ends before a space that follows a visible character. Splitting only after
    visible ASCII and two-byte letters is enough to make most words repeat.
    """
    texts = texts.cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
    prev_bytes = data[spaces - 1]
    after_letter = (data[spaces - 2] >= 0xC3) & (prev_bytes >= 0x80)
    split_points = (
        spaces[((prev_bytes > 0x20) & (prev_bytes < 0x7F)) | after_letter] + offsets[0]
    )
    boundaries = np.insert(
        split_points, np.searchsorted(split_points, offsets), offsets
    )
    words = pa.Array.from_buffers(
        pa.large_string(),
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), data_buffer],
    )
    return words, np.searchsorted(boundaries, offsets)


def _merge_adjacent_words(words: Sequence[str]) -> list[str]:
    """Concatenate adjacent words that meet at a pre-token boundary, since long strings encode faster."""
    runs = []
    for word in filter(None, words):
        if not runs or word[0] != " " or runs[-1][-1][-1].isspace():
            runs.append([])
        runs[-1].append(word)
    return list(map("".join, runs))


class TextEncoder:
    """Encodes texts with a word encoder, keeping token ids in a size-bounded per-word cache."""

    def __init__(self, encode_words: WordEncoder, token_sizes: np.ndarray) -> None:
        self._encode_words = encode_words
        self._token_sizes = token_sizes
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words, text_offsets = split_at_spaces(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_new(dict_encoded.dictionary[num_cached:])]
        )
        ids = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(ids.offsets.take(text_offsets), ids.values)

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode uncached words. Tokens cover the input exactly, so byte lengths give the word boundaries."""
        batches = batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        ids = np.concatenate(
            [
                np.empty(0, np.int32),
                *(
                    self._encode_words(_merge_adjacent_words(batch))
                    for batch in batches
                ),
            ]
        )
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]),
            lengths_to_offsets(pc.binary_length(words).to_numpy()),
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def get_model_tokens(model: bytes) -> list[bytes]:
    """Return the bytes of each token id in a byte-mapped sentencepiece model, except the final unknown piece."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    return [
        piece_to_bytes(piece)
        for piece in processor.id_to_piece(list(range(processor.unk_id())))
    ]


def build_sentencepiece_encoder(model: bytes, tokens: Sequence[bytes]) -> TextEncoder:
    """Build an encoder that passes each byte-mapped pre-token to a sentencepiece model."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    pretokenize = regex.compile(SPLIT_PATTERN).findall
    # A pre-token that is itself in the vocabulary is one token, even if no sequence of merges produces it.
    token_to_ids = {token: [rank] for rank, token in enumerate(tokens)}

    def encode_words(words: Sequence[str]) -> np.ndarray:
        parts = [part.encode() for word in words for part in pretokenize(word)]
        mapped = bytes_to_piece(b"".join(parts))
        ends = np.cumsum([len(part) for part in parts], dtype=int).tolist()
        bpe_ids = processor.encode(
            [mapped[end - len(part) : end] for part, end in zip(parts, ends)],
            num_threads=1,
        )
        return np.fromiter(
            chain.from_iterable(map(token_to_ids.get, parts, bpe_ids)), np.int32
        )

    return TextEncoder(encode_words, np.array([len(token) for token in tokens]))


def build_tokenizers_encoder(tokenizer_json: str) -> TextEncoder:
    """Build an encoder from a byte-level ``tokenizers`` definition. Special tokens are encoded as plain text."""
    # Spark runs a task per core already; the library's own threads would only compete with them.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_words(words: Sequence[str]) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    token_sizes = [
        len(tokenizer.id_to_token(token_id) or "")
        for token_id in range(tokenizer.get_vocab_size())
    ]
    return TextEncoder(encode_words, np.array(token_sizes))


def encode_all(
    encoder: TextEncoder, columns: Iterator[pa.Array]
) -> Iterator[pa.ListArray]:
    return (
        encoder.encode(texts[row_slice])
        for texts in columns
        for row_slice in slice_by_bytes(texts, _SLICE_BYTES)
    )


def decode_all(tokens: pa.Array, ids: pa.ListArray) -> pa.Array:
    """Decode each list of token ids to bytes. An out-of-vocabulary id raises an error."""
    decoded = []
    for start in range(0, len(ids), 256):
        batch = ids[start : start + 256]
        offsets = lengths_to_offsets(pc.list_value_length(batch).to_numpy()).astype(
            np.int32
        )
        decoded.append(
            pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens.take(batch.flatten())), b""
            )
        )
    return pa.concat_arrays(decoded)


def tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    eos_id: int,
    chunk_size: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Tokenise each document, append EOS and split into fixed-size chunks. Only the first chunk may be shorter."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            encoded = encoder.encode(batch["text"][row_slice])
            ends = np.cumsum(pc.list_value_length(encoded).to_numpy())
            ids_with_eos = np.insert(encoded.flatten().to_numpy(), ends, eos_id).astype(
                "<i4"
            )
            documents = np.split(ids_with_eos, ends + np.arange(1, len(ends) + 1))
            rows = []
            for doc_id, ids in zip(batch["doc_id"][row_slice].to_pylist(), documents):
                for chunk_index, end in enumerate(
                    range((len(ids) - 1) % chunk_size + 1, len(ids) + 1, chunk_size)
                ):
                    chunk = ids[max(end - chunk_size, 0) : end]
                    rows.append(
                        (
                            doc_id,
                            chunk_index,
                            end - len(chunk),
                            len(chunk),
                            zlib.crc32(chunk),
                            chunk,
                        )
                    )
            yield pa.record_batch(list(zip(*rows))[: len(schema)], schema)
