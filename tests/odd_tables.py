"""Small versions of the standard tables, made up mostly of edge cases. All rows, valid or malformed, are synthetic."""

import math
import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from clickloom.sources.tables import SCHEMAS
from tests.building import SLOT_SIZE, make_feature_json, make_impression

_ARROW_TYPES = {
    "string": pa.string(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

_FIRST_POSITION_ID = 15917725
_IDS = [
    0,
    1,
    -1,
    SLOT_SIZE,
    SLOT_SIZE + 1,
    2 * SLOT_SIZE,
    -(2**63),
    2**63 - 1,
    _FIRST_POSITION_ID,
]
_KEYS = [
    "ITEM#a",
    "ITEM#B",
    "ITEM#￿",
    "ITEM#😀",
    "CITY#xCTR",
    "CITY#x",
    "LONG#",
    " LONG#",
    "POS#1",
    "",
    "#",
    "12",
]
_DAYS = [
    None,
    "",
    "undated",
    "2025-3-8",
    "2025-02-30",
    "2024-02-29",
    "2025-03-07",
    "2025-03-08",
    "2025-03-14",
]
_TIMESTAMPS = [
    None,
    datetime(1999, 12, 31, 23, 59, 59),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 11),
]


def write_tables(output_dir, rows_by_table):
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            {
                field: _ARROW_TYPES[sql_type]
                for field, sql_type in map(str.split, ddl.split(","))
            }
        )
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_rows():
    rng = random.Random(1)

    def sample_values(*options):
        return tuple(map(rng.choice, options))

    def generate_features():
        entries = (
            sample_values(_KEYS, _IDS, [0, 1, -2.5, "1e3"])
            for _ in range(rng.randrange(5))
        )
        return (
            make_feature_json(*entries)
            if rng.random() > 0.05
            else rng.choice([None, "", "null", "{}", "[1]"])
        )

    def generate_lines():
        for line_id in range(-300, 900, 4):
            tokens = (
                "{}:{}".format(
                    *sample_values(_IDS, ["1", "0", "-0.0", "25e-1", "-3", "999"])
                )
                for _ in range(line_id % 5)
            )
            line = (
                " ".join([rng.choice("001"), *tokens])
                if rng.random() > 0.1
                else rng.choice(["", "1  1:1", "é"])
            )
            yield line_id, rng.choice(["part", "part", "old/part"]), line

    impressions = [
        make_impression(
            *sample_values([None, "", "a", "A"], [None, "", "1", "首"]),
            generate_features(),
            generate_features(),
            *other_fields,
        )
        for other_fields in (
            sample_values([None, "", "1", "2", "3"], _DAYS, _TIMESTAMPS)
            for _ in range(400)
        )
    ]
    rare_features_row = make_impression(
        item=make_feature_json(("OLD#", 77, 0), ("CITY#CVR", 78, 1)), dt="2025-03-13"
    )
    empty_features_row = make_impression(dt="2025-03-20")
    invalid_json_row = make_impression(item="[", dt="2025-03-25")

    state_options = (
        [0.0, -0.0, 1e-45, 0.5, -0.5],
        [5e-324, 1.0, -3.0, -3.0, math.inf],
        [0.0, 2.0, 2.0, 1e300, -1.0],
    )
    model_lines = [
        "{} {} {} {}".format(*sample_values(_IDS[:-2], *state_options))
        for _ in range(30)
    ] + ["77 1 1 1", "78 1 1 1"]
    shard_states = [
        (feature_id, shard, *sample_values(*state_options, [0, 1, 1, 2, -1]))
        for feature_id in _IDS
        for shard in (0, -1, 2**40)
    ]
    scores = [None, math.nan, -1.0, -0.0, 0.0, 5e-324, 0.25, 0.5, 1.0]
    return {
        "impression_log": [
            *impressions,
            *impressions[:30],
            rare_features_row,
            empty_features_row,
            invalid_json_row,
        ],
        "train_lines": generate_lines(),
        "holdout_lines": generate_lines(),
        "model_lines": [
            (line_id, "part", line) for line_id, line in enumerate(model_lines)
        ],
        "candidate_model": [
            (feature_id, *sample_values(*state_options)) for feature_id in _IDS
        ],
        "shard_states": shard_states + shard_states[::2],
        "served_scores": [
            sample_values(
                [None, "", *"abcdefgh"], [None], _TIMESTAMPS, scores, [None, 0, 1, 2]
            )
            for _ in range(150)
        ],
        "blocked_slots": [(0,), (0,), (-(2**31),), (2**40,)],
    }
