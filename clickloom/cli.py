"""Command-line interface: run ``python -m clickloom <job> ...`` directly or through ``spark-submit``."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from clickloom.jobs.daily import backfill_model_versions, run_daily_pipeline
from clickloom.jobs.evaluation import evaluate_model, score_impressions
from clickloom.jobs.sample_table import SampleTable
from clickloom.jobs.samples import export_samples
from clickloom.jobs.training import TrainingReport, train_and_evaluate
from clickloom.jobs.validation import cross_validate, evaluate_by_week
from clickloom.session import HIVE_CATALOG_CONFIG, build_session
from clickloom.settings import STANDARD_SETTINGS, Sharding, Training
from clickloom.sources.impression_log import read_log
from clickloom.sources.small_files import read_blocklist, read_settings
from clickloom.sources.versions import VersionedTable

JobReport = dict[str, object]
Job = Callable[[SparkSession, Namespace], JobReport]

# Argument definitions shared by all subcommands.
_CLI_ARGUMENTS = {
    "log": {"help": "the impression log: a Parquet path or a catalog table"},
    "day": {"help": "a day, written yyyy-MM-dd"},
    "train": {"help": "folder of training sample files"},
    "test": {
        "nargs": "+",
        "help": "folders of held-out sample files, or glob patterns for them",
    },
    "model": {"help": "folder of a saved model"},
    "output": {"help": "folder to write"},
    "--day-column": {
        "default": "dt",
        "help": "the log's column that holds the day (default: dt)",
    },
    "--hive": {
        "action": "store_true",
        "help": "look the log's table up in the Hive metastore of hive-site.xml",
    },
    "--days": {
        "nargs": "+",
        "help": "rebuild these days, whether or not they have new rows",
    },
    "--factor": {
        "type": int,
        "default": 1,
        "help": "copies of each deep action's sample (default: 1)",
    },
    "--folds": {
        "type": int,
        "default": 5,
        "help": "number of folds that the files are dealt to (default: 5)",
    },
    "--settings": {
        "help": "file of key=value learning settings (default: the standard settings)"
    },
    "--blocklist": {"help": "file of slots to leave out of training, one per line"},
    "--start-model": {"help": "folder of a model to continue (default: start empty)"},
    "--seed": {
        "type": int,
        "default": Sharding.seed,
        "help": "seed of the random shards and order",
    },
    "--samples-per-shard": {
        "type": int,
        "default": Sharding.samples_per_shard,
        "help": "target size of a shard",
    },
    "--files-per-batch": {
        "type": int,
        "default": 1,
        "help": "most files in a batch (default: 1)",
    },
    "--max-batch-bytes": {
        "type": int,
        "help": "close a batch once it holds this many bytes",
    },
    "--versions": {
        "help": "folder for a model version per batch, from which a stopped run resumes"
    },
    "--test": {
        "nargs": "+",
        "help": "folders or glob patterns of held-out sample files (default: no evaluation)",
    },
    "--metrics": {"help": "folder for the metrics file; goes with --test"},
    "--no-bias": {
        "action": "store_true",
        "help": "the model was trained without the bias feature",
    },
    "--quarantine": {"help": "folder for invalid input (default: fail on it)"},
    "--replace": {
        "action": "store_true",
        "help": "replace existing outputs instead of refusing them",
    },
}
_READ_OPTIONS = ("--day-column", "--hive")
_BASE_TRAINING_OPTIONS = ("--settings", "--blocklist", "--seed", "--samples-per-shard")
_TRAINING_OPTIONS = (*_BASE_TRAINING_OPTIONS, "--start-model")
_WRITE_OPTIONS = ("--quarantine", "--replace")


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON."""
    options = _build_parser().parse_args(argv)
    catalog_config = HIVE_CATALOG_CONFIG if getattr(options, "hive", False) else None
    print(
        json.dumps(
            options.job(
                SparkSession.getActiveSession()
                or build_session(options=catalog_config),
                options,
            )
        )
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="clickloom", description="Click prediction on Spark.")
    subparsers = parser.add_subparsers(required=True, title="jobs")

    def add_job(name: str, job: Job, *arguments: str) -> None:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for argument in arguments:
            subparser.add_argument(argument, **_CLI_ARGUMENTS[argument])

    batching = ("--files-per-batch", "--max-batch-bytes", "--versions")
    add_job(
        "samples",
        _samples,
        "log",
        "day",
        "output",
        *_READ_OPTIONS,
        "--factor",
        *_WRITE_OPTIONS,
    )
    add_job(
        "sample-table", _run_sample_table, "log", "output", *_READ_OPTIONS, "--days"
    )
    add_job(
        "train",
        _run_train,
        "train",
        "output",
        *_TRAINING_OPTIONS,
        *batching,
        "--test",
        "--metrics",
        *_WRITE_OPTIONS,
    )
    add_job(
        "evaluate",
        _run_evaluate,
        "model",
        "test",
        "output",
        "--no-bias",
        *_WRITE_OPTIONS,
    )
    add_job(
        "evaluate-weeks",
        _run_evaluate_weeks,
        "log",
        "model",
        "output",
        *_READ_OPTIONS,
        "--no-bias",
        *_WRITE_OPTIONS,
    )
    add_job(
        "cross-validate",
        _run_cross_validate,
        "train",
        "output",
        "--folds",
        *_BASE_TRAINING_OPTIONS,
        *_WRITE_OPTIONS,
    )
    add_job(
        "score",
        _run_score,
        "log",
        "model",
        "output",
        *_READ_OPTIONS,
        "--no-bias",
        *_WRITE_OPTIONS,
    )
    add_job(
        "daily",
        _run_daily,
        "log",
        "day",
        "test",
        "output",
        *_READ_OPTIONS,
        *_TRAINING_OPTIONS,
    )
    add_job(
        "catch-up",
        _run_backfill,
        "log",
        "output",
        *_READ_OPTIONS,
        *_TRAINING_OPTIONS,
        "--quarantine",
    )
    return parser


def _samples(spark: SparkSession, options: Namespace) -> JobReport:
    """Export one day of the log as sample text files."""
    log = _load_log(spark, options)
    return export_samples(
        log,
        options.day,
        options.output,
        factor=options.factor,
        **_get_write_options(options),
    )._asdict()


def _run_sample_table(spark: SparkSession, options: Namespace) -> JobReport:
    """Build the typed daily sample table, or refresh it incrementally from the log."""
    table = SampleTable(spark, options.output)
    log = _load_log(spark, options)
    return {
        "days_written": (
            table.backfill(log, options.days) if options.days else table.refresh(log)
        )
    }


def _run_train(spark: SparkSession, options: Namespace) -> JobReport:
    """Train a model on a folder of sample files, save it, and optionally evaluate it."""
    report, metrics = train_and_evaluate(
        spark,
        options.train,
        options.output,
        _build_training_config(
            spark,
            options,
            files_per_batch=options.files_per_batch,
            max_batch_bytes=options.max_batch_bytes,
        ),
        start_model=options.start_model,
        test=options.test,
        result_folder=options.metrics,
        versions=options.versions and VersionedTable(spark, options.versions, keep=2),
        **_get_write_options(options),
    )
    return _summarize_training(report) | {"metrics": metrics and metrics.asDict()}


def _run_evaluate(spark: SparkSession, options: Namespace) -> JobReport:
    """Evaluate a saved model on held-out samples and write the metrics file."""
    paths = (options.model, options.test, options.output)
    return evaluate_model(
        spark, *paths, has_bias=not options.no_bias, **_get_write_options(options)
    ).asDict()


def _run_evaluate_weeks(spark: SparkSession, options: Namespace) -> JobReport:
    """Export samples for each day of the log, and evaluate a saved model per week and overall."""
    read_options = {"has_bias": not options.no_bias, "day_column": options.day_column}
    results = evaluate_by_week(
        spark,
        options.log,
        options.model,
        options.output,
        **read_options,
        **_get_write_options(options),
    )
    return {"test_sets": [row.asDict() for row in results.collect()]}


def _run_cross_validate(spark: SparkSession, options: Namespace) -> JobReport:
    """Run k-fold cross-validation over the training files and write all scores."""
    training_config = _build_training_config(spark, options)
    results = cross_validate(
        spark,
        options.train,
        options.output,
        options.folds,
        training_config,
        **_get_write_options(options),
    )
    return {"folds": [row.asDict() for row in results.collect()]}


def _run_score(spark: SparkSession, options: Namespace) -> JobReport:
    """Score the whole log with a saved model and write a table partitioned by day."""
    log = _load_log(spark, options)
    has_bias = not options.no_bias
    scores = score_impressions(
        log,
        options.model,
        options.output,
        has_bias=has_bias,
        **_get_write_options(options),
    )
    return {"scored_rows": scores.count()}


def _run_daily(spark: SparkSession, options: Namespace) -> JobReport:
    """Build one day's samples, incrementally train a model on them, then save and evaluate it."""
    log = _load_log(spark, options)
    training_config = _build_training_config(spark, options)
    report = run_daily_pipeline(
        log,
        options.day,
        options.start_model,
        options.test,
        options.output,
        training_config,
    )
    return (
        report.export._asdict()
        | _summarize_training(report.training)
        | {"metrics": report.metrics.asDict()}
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> JobReport:
    """Train on each day of the log after the latest model version."""
    versions = VersionedTable(spark, options.output)
    log = _load_log(spark, options)
    training_config = _build_training_config(spark, options)
    model = backfill_model_versions(
        log,
        versions,
        training_config,
        start_model=options.start_model,
        quarantine=options.quarantine,
    )
    return {"versions": len(versions.numbers()), "model_features": model.count()}


def _load_log(spark: SparkSession, options: Namespace) -> DataFrame:
    return read_log(spark, options.log, options.day_column)


def _build_training_config(
    spark: SparkSession, options: Namespace, **batching: int | None
) -> Training:
    return Training(
        (
            read_settings(spark, options.settings)
            if options.settings
            else STANDARD_SETTINGS
        ),
        Sharding(options.seed, options.samples_per_shard),
        read_blocklist(spark, options.blocklist) if options.blocklist else frozenset(),
        **batching,
    )


def _get_write_options(options: Namespace) -> dict[str, object]:
    return {"quarantine": options.quarantine, "replace": options.replace}


def _summarize_training(report: TrainingReport) -> JobReport:
    return {
        "batches": report.batches,
        "train_samples": report.samples,
        "model_features": report.model.count(),
    }
