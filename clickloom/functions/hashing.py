"""MurmurHash3 (x86, 32-bit) as a column expression.

Spark's built-in ``hash`` has a fixed seed and treats the last one to three bytes differently from the
reference algorithm, so it cannot reproduce the ids that serving systems compute.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    decode,
    lit,
    sequence,
    shiftleft,
    shiftright,
    substring,
    when,
)

from clickloom.functions.binding import let

_LOW_32_BITS = 0xFFFFFFFF


def murmur3(text: Column, seed: int) -> Column:
    """Return the unsigned hash of the text's UTF-8 bytes as a bigint, or null for null input."""
    # Decoding as Latin-1 maps each byte to one character whose code point is the byte's value.
    return let(
        decode(text.cast("binary"), "ISO-8859-1"), lambda data: _hash_bytes(data, seed)
    )


def hashed_id(text: Column, seed: int, num_buckets: int) -> Column:
    """Map a categorical value to a feature id using the hashing trick."""
    return murmur3(text, seed) % num_buckets


def _hash_bytes(data: Column, seed: int) -> Column:
    length = F.length(data)

    def mix_block(state: Column, offset: Column) -> Column:
        scrambled = _multiply_uint32(
            _rotate_left(
                _multiply_uint32(_read_uint32_le(data, offset), 0xCC9E2D51), 15
            ),
            0x1B873593,
        )
        return let(
            state.bitwiseXOR(scrambled),
            lambda mixed: when(offset + 4 > length, mixed).otherwise(
                _to_uint32(_rotate_left(mixed, 13) * 5 + 0xE6546B64)
            ),
        )

    def finalize(state: Column) -> Column:
        state = _multiply_uint32(_fold(state.bitwiseXOR(length), 16), 0x85EBCA6B)
        return _fold(_multiply_uint32(_fold(state, 13), 0xC2B2AE35), 16)

    offsets = sequence(lit(0), length, lit(4))
    return aggregate(
        offsets, lit(seed & _LOW_32_BITS).cast("bigint"), mix_block, finalize
    )


def _read_uint32_le(data: Column, offset: Column) -> Column:
    """Read four bytes as a little-endian unsigned integer, zero-padding past the end of the data."""
    return sum(
        F.ascii(substring(data, offset + i + 1, 1)).cast("bigint") * 256**i
        for i in range(4)
    )


def _to_uint32(word: Column) -> Column:
    return word.bitwiseAND(_LOW_32_BITS)


def _multiply_uint32(word: Column, factor: int) -> Column:
    """Multiply modulo 2^32. The factor is converted to its signed form to avoid bigint overflow."""
    return _to_uint32(word * (factor - 2**32 if factor >= 2**31 else factor))


def _rotate_left(word: Column, bits: int) -> Column:
    return let(
        word,
        lambda w: _to_uint32(shiftleft(w, bits)).bitwiseOR(shiftright(w, 32 - bits)),
    )


def _fold(word: Column, bits: int) -> Column:
    return let(word, lambda w: w.bitwiseXOR(shiftright(w, bits)))
