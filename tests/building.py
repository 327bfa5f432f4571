"""Builders for small test inputs. All data is synthetic."""

import json
import random
from pathlib import Path

from clickloom.plans.shaping import create_local_df
from clickloom.sources.impression_log import LOG_SCHEMA
from clickloom.sources.model_text import MODEL_SCHEMA
from tests import plain

SLOT_SIZE = 2**32


def make_feature_json(*entries):
    return json.dumps(
        [
            {"key": key, "id": feature_id, "value": value}
            for key, feature_id, value in entries
        ]
    )


def make_impression(
    request_id="r",
    pos=None,
    item="[]",
    user="[]",
    action="1",
    dt="2025-03-01",
    loaded_at=None,
):
    return request_id, pos, item, user, action, dt, loaded_at


def make_log_df(spark, rows):
    return create_local_df(spark, rows, LOG_SCHEMA)


def make_samples_df(spark, samples):
    rows = (
        (s.line_id, s.label, [i for i, _ in s.features], [x for _, x in s.features])
        for s in samples
    )
    return create_local_df(
        spark, rows, "line_id bigint, label int, ids array<bigint>, vals array<float>"
    )


def make_model_df(spark, model):
    return create_local_df(spark, plain.model_to_rows(model), MODEL_SCHEMA)


def make_random_samples(count, seed=0):
    """Generate learnable samples covering empty features, duplicate and negative ids, id 0, and zero and large values."""
    rng = random.Random(seed)
    ids = [
        0,
        1,
        2,
        -1,
        -SLOT_SIZE - 5,
        2**63 - 1,
        *(slot * SLOT_SIZE + offset for slot in (1, 2, 3) for offset in range(6)),
    ]
    values = [1.0, 1.0, 1.0, 0.0, -0.5, plain.to_float32(0.3), 2.0, 40.0]
    samples = []
    for line_id in range(count):
        features = [
            (rng.choice(ids), rng.choice(values)) for _ in range(rng.randrange(7))
        ]
        has_positive_feature = any(
            SLOT_SIZE <= feature_id < SLOT_SIZE + 3 for feature_id, _ in features
        )
        samples.append(
            plain.Sample(
                line_id,
                int(rng.random() < (0.85 if has_positive_feature else 0.15)),
                features,
            )
        )
    return samples


def line_of(sample):
    return " ".join(
        [str(sample.label), *(f"{feature_id}:{x}" for feature_id, x in sample.features)]
    )


def write_files(folder: Path, files) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("".join(f"{line}\n" for line in lines))
    return str(folder)


def list_part_files(folder) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def read_output_lines(folder) -> list[str]:
    return [
        line
        for path in list_part_files(folder)
        for line in path.read_text().splitlines()
    ]
