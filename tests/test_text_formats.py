"""Tests for the sample, model, settings, blocklist and metrics file formats. The malformed lines are synthetic."""

import gzip
import math
import random
import struct

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from clickloom.plans.shaping import create_local_df
from clickloom.settings import STANDARD_SETTINGS, Settings, Sharding
from clickloom.sources import small_files
from clickloom.sources.model_text import check_model_lines, read_model, write_model
from clickloom.sources.sample_text import (
    check_sample_lines,
    read_samples,
    write_samples,
)
from tests import plain
from tests.building import (
    read_output_lines,
    make_model_df,
    list_part_files,
    make_random_samples,
    make_samples_df,
    write_files,
)
from tests.comparing import assert_same_rows


def create_lines_df(spark, lines):
    return create_local_df(spark, zip(lines, lines), "text string, line string")


def generate_finite_numbers(struct_format, count):
    rng = random.Random(struct_format)
    numbers = (
        struct.unpack(struct_format, rng.randbytes(struct.calcsize(struct_format)))[0]
        for _ in range(2 * count)
    )
    return list(filter(math.isfinite, numbers))[:count]


def test_valid_sample_lines(spark):
    expected = {
        "1 4294967297:0.5 -1:2 0:1": (1, [4294967297, -1, 0], [0.5, 2.0, 1.0]),
        "1 5:1 5:0": (1, [5, 5], [1.0, 0.0]),
        "0": (0, [], []),
        "0   ": (0, [], []),
        "1 7:1:9:x +8:25e-2: ": (1, [7, 8], [1.0, 0.25]),
        "0" + " 3:1" * 50_000: (0, [3] * 50_000, [1.0] * 50_000),
    }
    samples_df = check_sample_lines(create_lines_df(spark, list(expected))).accepted(
        strict=True
    )
    assert {
        row.text: (row.label, row.ids, row.vals) for row in samples_df.collect()
    } == expected


def test_invalid_sample_lines(spark):
    expected = {
        **dict.fromkeys(["", "   ", None], ("blank", None)),
        **dict.fromkeys(
            ["\t", " 1 2:1", "1.0 2:1", "-1 2:1", "01", "2 x", "1\t2:1", "1\n"],
            ("label", 1),
        ),
        **dict.fromkeys(
            ["1 2", "1  2:1", "1 2:", "1 :1", "1 2::1", "1 2:nan", "1 2:1f", "1 2:1\t"],
            ("feature", 2),
        ),
        **dict.fromkeys(
            ["0 1:1 9223372036854775808:1 x", "0 1:1 2:1e39", "0 1:1 2.0:1"],
            ("feature", 3),
        ),
    }
    validation = check_sample_lines(create_lines_df(spark, list(expected)))
    assert {
        row.line: (row.reason, row.bad_token) for row in validation.rejected().collect()
    } == expected
    assert validation.accepted().isEmpty()


def test_sample_text_round_trip_is_lossless(spark, tmp_path):
    extreme_sample = plain.Sample(
        -1, 1, list(enumerate(generate_finite_numbers("f", 3000), start=-(2**63)))
    )
    samples_df = make_samples_df(
        spark, [*make_random_samples(200), extreme_sample]
    ).drop("line_id")
    write_samples(samples_df, f"{tmp_path}/samples")
    assert_same_rows(read_samples(spark, f"{tmp_path}/samples"), samples_df.collect())
    with pytest.raises(AnalysisException, match="already exists"):
        write_samples(samples_df, f"{tmp_path}/samples")


def test_read_samples_is_strict_by_default(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": ["1 1:1", "1 2"]})
    assert read_samples(spark, input_dir, strict=False).count() == 1
    with pytest.raises(SparkRuntimeException, match='"line":"1 2"'):
        read_samples(spark, input_dir).count()


def test_reads_gzip_files_and_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.gz").write_bytes(gzip.compress(b"1 1:1\n"))
    (tmp_path / "b").write_bytes(b"0 2:1\r\n0 3:1")
    assert sorted(row.ids for row in read_samples(spark, str(tmp_path)).collect()) == [
        [1],
        [2],
        [3],
    ]


def test_model_line_validation(spark):
    expected = {
        **dict.fromkeys(
            ["2 0.0 0.25 1.0E-5", " \t\x002 1 1 -0.0\r", "2 1 1 1 extra  tokens"]
        ),
        **dict.fromkeys(["", " \t"], "blank"),
        **dict.fromkeys(["id w z n", "2,1,1,1", "2 1 1", "2  1 1 1"], "unreadable"),
        **dict.fromkeys(["2 NaN 1 1", "2.0 1 1 1", "2 1 1 1\tx"], "unreadable"),
        **dict.fromkeys(["2 1e39 1 1", "2 1 -1e309 1"], "not finite"),
        "2 1 1 -1e-300": "negative n",
    }
    rows = check_model_lines(create_lines_df(spark, list(expected))).rows.collect()
    assert {row.line: row.reason for row in rows} == expected


def test_read_model_keeps_last_valid_line_per_feature(spark, tmp_path, set_conf):
    set_conf("spark.sql.files.maxPartitionBytes", 256)
    files = {
        "part 1": [
            "1 1 1 1",
            "2 1 1 1",
            "3 1 1 1",
            *(f"4 0 {z} 0" for z in range(100)),
        ],
        "part!1": ["1 0 2 0.5", "2 NaN 2 2", "3 2 2 2"],
        "part^1": ["3 3 3 3"],
    }
    model_df = read_model(spark, write_files(tmp_path, files), strict=False)
    assert sorted(model_df.collect()) == [
        (1, 0, 2, 0.5),
        (2, 1, 1, 1),
        (3, 3, 3, 3),
        (4, 0, 99, 0),
    ]


def test_model_text_round_trip_is_lossless(spark, tmp_path):
    doubles = [
        5e-324,
        1.7976931348623157e308,
        2e23,
        *generate_finite_numbers("d", 2000),
    ]
    states = zip(
        [0.0, *generate_finite_numbers("f", 2000)], doubles, map(abs, reversed(doubles))
    )
    model = dict(enumerate(states, start=2**63 - 5000))
    write_model(
        make_model_df(spark, model).repartition(12), f"{tmp_path}/model", max_files=5
    )
    assert len(list_part_files(tmp_path)) == 5
    assert (
        plain.rows_to_model(read_model(spark, f"{tmp_path}/model").collect()) == model
    )


def test_settings_files(spark, tmp_path):
    files = {
        "standard": [
            "alpha=0.15",
            "beta=1.0",
            "lambda1=1.0",
            "hasBias=true",
            "reCheck=false",
            "numIterations=1",
        ],
        "loose": [
            "# a comment",
            "",
            "reCheck = TRUE",
            "  numIterations=2",
            "numIterations=3",
        ],
        "misspelt": ["alhpa=0.1"],
    }
    write_files(tmp_path, files)
    assert small_files.read_settings(spark, f"{tmp_path}/standard") == STANDARD_SETTINGS
    assert small_files.read_settings(spark, f"{tmp_path}/loose") == Settings(
        reconcile=True, epochs=3
    )
    with pytest.raises(ValueError, match="alhpa"):
        small_files.read_settings(spark, f"{tmp_path}/misspelt")

    settings = Settings(0.05, 2, 1e-7, 0, has_bias=False, epochs=4)
    small_files.write_settings(spark, settings, f"{tmp_path}/written")
    assert small_files.read_settings(spark, f"{tmp_path}/written") == settings


@pytest.mark.parametrize(
    "field",
    [
        {"alpha": 0},
        {"beta": -1},
        {"lambda1": math.nan},
        {"lambda2": math.inf},
        {"epochs": 0},
    ],
)
def test_invalid_settings_are_rejected(field):
    with pytest.raises(ValueError, match=next(iter(field))):
        Settings(**field)


def test_shard_count_scales_with_batch_size():
    assert [
        Sharding().count(num_samples) for num_samples in (0, 40_000, 40_001, 10**9)
    ] == [4, 4, 5, 10**5]
    assert Sharding(shards=2).count(10**9) == 2


def test_blocklist_files(spark, tmp_path):
    write_files(tmp_path, {"slots": [" 22", "-1200000003 ", "", "22"]})
    slots = small_files.read_blocklist(spark, f"{tmp_path}/slots")
    small_files.write_blocklist(spark, slots, f"{tmp_path}/written")
    assert read_output_lines(tmp_path / "written") == ["-1200000003", "22"]


def test_metrics_file_has_three_lines_in_order(spark, tmp_path):
    small_files.write_metrics(
        spark,
        {"mae_compat": 0.35, "oe_compat": 3.125, "auc": None},
        f"{tmp_path}/metrics",
    )
    assert len(list_part_files(tmp_path)) == 1
    assert read_output_lines(tmp_path) == ["NaN", "3.125", "0.35"]
