"""I/O for a run's small text files: settings, slot blocklist and metrics."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from configparser import ConfigParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trim

from clickloom.plans.shaping import create_local_df
from clickloom.settings import Settings
from clickloom.sources.storage import HadoopPath, save_mode

# Maps each settings file key to its Settings field.
SETTING_KEYS = {
    "alpha": "alpha",
    "beta": "beta",
    "lambda1": "lambda1",
    "lambda2": "lambda2",
    "hasBias": "has_bias",
    "reCheck": "reconcile",
    "numIterations": "epochs",
}

# Metrics written to a metrics file, one per line in this order.
REPORTED_METRICS = ("auc", "oe_compat", "mae_compat")


def read_settings(spark: SparkSession, path: str) -> Settings:
    """Read settings from ``key=value`` lines. Missing keys use their defaults; unknown keys raise an error."""
    parser = ConfigParser(interpolation=None, strict=False)
    parser.optionxform = str
    parser.read_file(
        ["[settings]", *(row.value.strip() for row in spark.read.text(path).collect())]
    )
    if unknown_keys := set(parser["settings"]) - set(SETTING_KEYS):
        raise ValueError(
            f"unknown settings in {HadoopPath(spark, path).uri}: {sorted(unknown_keys)}"
        )

    getters = {float: parser.getfloat, bool: parser.getboolean, int: parser.getint}
    keys_by_field = {SETTING_KEYS[key]: key for key in parser["settings"]}
    return Settings(
        **{
            name: getters[type(getattr(Settings, name))]("settings", key)
            for name, key in keys_by_field.items()
        }
    )


def write_settings(
    spark: SparkSession, settings: Settings, folder: str, replace: bool = False
) -> None:
    lines = (
        f"{key}={str(getattr(settings, name)).lower()}"
        for key, name in SETTING_KEYS.items()
    )
    _write_one_file(spark, lines, folder, replace)


def collect_blocked_slots(blocklist: DataFrame) -> frozenset[int]:
    """Collect the distinct ``slot`` values. The blocklist is configuration, so it does not grow with the data."""
    return frozenset(row.slot for row in blocklist.select("slot").distinct().collect())


def read_blocklist(spark: SparkSession, path: str) -> frozenset[int]:
    """Read blocked slots from a text file with one integer per line."""
    lines = spark.read.text(path).filter(trim("value") != "")
    return frozenset(int(row.value) for row in lines.collect())


def write_blocklist(
    spark: SparkSession, slots: Iterable[int], folder: str, replace: bool = False
) -> None:
    _write_one_file(spark, map(str, sorted(slots)), folder, replace)


def write_metrics(
    spark: SparkSession,
    metrics: Mapping[str, float | None],
    folder: str,
    replace: bool = False,
) -> None:
    """Write AUC, observed/expected ratio and calibration error, one value per line, using NaN if undefined."""
    lines = (
        "NaN" if metrics[name] is None else repr(metrics[name])
        for name in REPORTED_METRICS
    )
    _write_one_file(spark, lines, folder, replace)


def _write_one_file(
    spark: SparkSession, lines: Iterable[str], folder: str, replace: bool
) -> None:
    create_local_df(spark, zip(lines), "value string").coalesce(1).write.mode(
        save_mode(replace)
    ).text(folder)
