import random
import struct
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from clickloom.functions.calendar import (
    date_to_int,
    int_to_date,
    day_or_undated,
    hour_start,
)
from clickloom.functions.feature_lists import parse_feature_list
from clickloom.functions.features import is_excluded, slot_of
from clickloom.functions.hashing import murmur3
from clickloom.functions.numbers import parse_decimal, parse_integer
from clickloom.plans.shaping import create_local_df
from clickloom.settings import DEFAULT_RULES, Exclusion


@pytest.fixture(params=[True, False], ids=["ansi", "legacy"])
def apply(request, spark, set_conf):
    """Return a helper that maps each input to a column function's result. Runs with ANSI mode on and off."""
    set_conf("spark.sql.ansi.enabled", request.param)

    def evaluate(column_fn, inputs, sql_type="string"):
        df = create_local_df(spark, zip(inputs), f"input {sql_type}").repartition(2)
        return dict(df.select("input", column_fn(col("input"))).collect())

    return evaluate


def reference_murmur3(data: bytes, seed: int) -> int:
    def rotate_left(word, bits):
        return (word << bits | word >> 32 - bits) % 2**32

    def scramble(word):
        return rotate_left(word * 0xCC9E2D51 % 2**32, 15) * 0x1B873593 % 2**32

    aligned_length, state = len(data) // 4 * 4, seed
    for (word,) in struct.iter_unpack("<I", data[:aligned_length]):
        state = (rotate_left(state ^ scramble(word), 13) * 5 + 0xE6546B64) % 2**32
    state ^= scramble(int.from_bytes(data[aligned_length:], "little")) ^ len(data)
    for bits, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> bits) * factor % 2**32
    return state


def test_murmur3_matches_known_position_hashes(apply):
    expected = {
        "POS#": 1636031743,
        "POS#0": 3378711523,
        "POS#1": 15917725,
        "POS#2": 345525156,
        "POS#10": 2159024715,
        "POS#100": 531769179,
        "POS#1000": 905710394,
        "POS#首": 4154398150,
        None: None,
    }
    assert apply(lambda text: murmur3(text, 12345), expected) == expected


def test_murmur3_matches_reference_on_random_text(apply):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("a 0\0\n\x7fé首😀", k=length))
        for length in [*range(40), 3000]
    ]
    expected = {text: reference_murmur3(text.encode(), 2**32 - 1) for text in texts}
    assert apply(lambda text: murmur3(text, -1), texts) == expected


def test_integer_parsing_is_strict(apply):
    valid = {
        "+7": 7,
        "-0": 0,
        "007": 7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid = [
        "",
        " 1",
        "1\n",
        "1.0",
        "1e3",
        "1L",
        "٣",
        "9223372036854775808",
        "--1",
        None,
    ]
    assert apply(parse_integer, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_decimal_parsing_is_strict(apply):
    valid = {
        "1": 1.0,
        "-2.5": -2.5,
        "+1E-5": 1e-5,
        "1e999": float("inf"),
        "4.9E-324": 5e-324,
    }
    invalid = [
        "",
        "1.",
        ".5",
        "1e",
        "1f",
        "1d",
        "0x1p3",
        "NaN",
        "Infinity",
        "1,5",
        " 1",
    ]
    expected = valid | dict.fromkeys(invalid)
    assert apply(lambda text: parse_decimal(text, "double"), expected) == expected


def test_parses_valid_feature_lists(apply):
    expected = {
        "[]": [],
        ' [ {"value" : 1e2 ,\n"id":-9223372036854775808, "key":"a"} ]\t': [
            ("a", -(2**63), 100.0)
        ],
        '[{"key":"a","id":9007199254740993,"value":-3}]': [("a", 2**53 + 1, -3.0)],
        '[{"key":"a","id":"+15","value":"2.5"},{"key":"a","id":15,"value":0}]': [
            ("a", 15, 2.5),
            ("a", 15, 0.0),
        ],
        r'[{"key":"A\"\\\/😀","id":0,"value":1}]': [('A"\\/😀', 0, 1.0)],
        '[{"more":{"id":"x","key":[1]},"key":"a]","id":1,"value":1,"ID":null}]': [
            ("a]", 1, 1.0)
        ],
        '[{"key":"12","id":1,"value":1},{"key":"true","id":2,"value":1}]': [
            ("12", 1, 1.0),
            ("true", 2, 1.0),
        ],
        '[{"key":"","id":1,"value":1e-60},{"key":"{}","id":2,"value":1}]': [
            ("", 1, 0.0),
            ("{}", 2, 1.0),
        ],
    }
    assert apply(parse_feature_list, expected) == expected


def test_invalid_feature_lists_parse_to_null(apply):
    # Synthetic, deliberately malformed JSON.
    entry = '{"key":"a","id":1,"value":1}'
    invalid_lists = [
        None,
        "",
        " ",
        "null",
        "oops",
        "7",
        '"[]"',
        entry,
        f"[{entry}",
        f"[{entry}] x",
        f"[{entry}]]",
        "[][]",
    ]
    invalid_lists += [
        "[],[]",
        "[],null]",
        f"[{entry},]",
        f"[{entry},null]",
        f"[[{entry}]]",
        "[1]",
        '[""]',
        "[{}]",
    ]
    invalid_lists += [
        f"[{entry}]".replace('"', "'"),
        f"[{entry}]".replace("key", "Key"),
        '[{"key":"a","id":1}]',
    ]
    invalid_lists += ['[],"clickloom: end of list":null} junk', '[],"":null}']
    invalid_keys = ("12", "-1.5", "true", "null", "[]", "{}", '"\t"', "1e999")
    invalid_ids = (
        "1.0",
        "1e3",
        '"1.0"',
        '" 1"',
        '""',
        "true",
        "null",
        "01",
        "[1]",
        "9223372036854775808",
    )
    invalid_values = (
        "NaN",
        '"NaN"',
        '"Infinity"',
        "1e39",
        '"1e39"',
        '"1f"',
        '""',
        "true",
        "null",
        "{}",
    )
    texts = [
        *invalid_lists,
        *(f'[{{"key":{key},"id":1,"value":1}}]' for key in invalid_keys),
        *(
            f'[{entry},{{"key":"a","id":{feature_id},"value":1}}]'
            for feature_id in invalid_ids
        ),
        *(
            f'[{{"key":"a","id":1,"value":{value}}},{entry}]'
            for value in invalid_values
        ),
    ]
    assert {
        text: parsed
        for text, parsed in apply(parse_feature_list, texts).items()
        if parsed is not None
    } == {}


def test_exclusions_match_exactly(apply):
    included_keys = [
        "CITY#a",
        "SHOP#CTR",
        "city#a_CTR",
        " CITY#a_CTR",
        "CITY#a_CTR ",
        "CITY#a_ctr",
        "PRICE#3",
        "",
    ]
    excluded_keys = ["CITY#a_CTR", "CITY#CVR"]
    actual = apply(
        lambda key: is_excluded(key, DEFAULT_RULES.item_exclusion),
        included_keys + excluded_keys,
    )
    assert actual == dict.fromkeys(included_keys, False) | dict.fromkeys(
        excluded_keys, True
    )
    assert not any(
        apply(
            lambda key: is_excluded(key, Exclusion()), included_keys + excluded_keys
        ).values()
    )


def test_slot_of_preserves_sign(apply):
    expected = {
        7: 0,
        2**32 - 1: 0,
        2**32: 1,
        -1: -1,
        -(2**32) - 1: -2,
        2**63 - 1: 2**31 - 1,
    }
    assert apply(slot_of, expected, "bigint") == expected


def test_accepts_only_valid_yyyy_mm_dd_dates(apply):
    valid = ["2024-02-29", "2025-03-01", "0001-01-01", "1582-10-10", "9999-12-31"]
    invalid = [
        "2025-02-29",
        "2025-3-1",
        "2025/03/01",
        "20250301",
        " 2025-03-01",
        "2025-03-01\n",
        "0000-01-01",
        "",
        None,
    ]
    assert apply(day_or_undated, valid + invalid) == dict(
        zip(valid, valid)
    ) | dict.fromkeys(invalid, "undated")
    assert apply(lambda day: int_to_date(date_to_int(day)), valid) == dict(
        zip(valid, valid)
    )


def test_hour_start_ignores_session_time_zone(apply):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 59, 59, 999999)
    expected = {
        dst_gap_timestamp: datetime(2025, 3, 9, 2),
        datetime(1960, 1, 1, 5): datetime(1960, 1, 1, 5),
    }
    assert apply(hour_start, expected, "timestamp_ntz") == expected
