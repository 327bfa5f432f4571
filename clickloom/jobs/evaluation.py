"""Jobs that evaluate a saved model on held-out samples or use it to score the log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from clickloom.functions.calendar import day_or_undated
from clickloom.jobs.models import ModelSource, get_source_paths, load_model
from clickloom.operators.metrics import metrics
from clickloom.operators.samples import build_samples
from clickloom.operators.scoring import Scorer
from clickloom.plans.lineage import ScratchSpace
from clickloom.settings import DEFAULT_RULES, SampleRules
from clickloom.sources.checked import ValidationResult
from clickloom.sources.lines import LineSource, resolve_line_source
from clickloom.sources.sample_text import SAMPLE_COLUMNS, check_sample_lines
from clickloom.sources.small_files import write_metrics
from clickloom.sources.storage import Paths, check_outputs, subfolder, write_table


def evaluate_model(
    spark: SparkSession,
    model: ModelSource,
    test: LineSource | Paths,
    result_folder: str,
    *,
    has_bias: bool = True,
    quarantine: str | None = None,
    replace: bool = False,
) -> Row:
    """Score held-out samples, write the three-line metrics file and return all metrics.

    Multiple test folders or glob matches are evaluated as a single combined dataset.
    """
    check_outputs(
        spark,
        [result_folder, quarantine],
        replace,
        inputs=[get_source_paths(model), get_source_paths(test)],
    )
    with ScratchSpace(spark) as scratch, resolve_line_source(spark, test).checked(
        check_sample_lines
    ) as lines:
        weights = load_model(model, scratch, subfolder(quarantine, "model"), replace)
        return evaluate_lines(
            weights,
            lines,
            result_folder,
            has_bias=has_bias,
            quarantine=quarantine,
            replace=replace,
        )


def evaluate_lines(
    model: DataFrame,
    lines: ValidationResult,
    result_folder: str,
    *,
    has_bias: bool,
    quarantine: str | None,
    replace: bool,
) -> Row:
    """Evaluate an already loaded model on validated sample lines. See ``evaluate_model``."""
    samples = lines.set_aside(subfolder(quarantine, "samples"), replace)
    with Scorer.of(model, has_bias) as scorer:
        [metrics_row] = metrics(scorer.score(samples.select(*SAMPLE_COLUMNS))).collect()
    write_metrics(model.sparkSession, metrics_row.asDict(), result_folder, replace)
    return metrics_row


def score_impressions(
    log: DataFrame,
    model: ModelSource,
    table_path: str,
    *,
    has_bias: bool = True,
    quarantine: str | None = None,
    rules: SampleRules = DEFAULT_RULES,
    replace: bool = False,
) -> DataFrame:
    """Score every valid log row, write the scores to a table partitioned by ``day``, and return that table."""
    check_outputs(
        log.sparkSession,
        [table_path, quarantine],
        replace,
        inputs=[get_source_paths(model)],
    )
    with ScratchSpace(log.sparkSession) as scratch, build_samples(
        log, rules
    ).cached() as validated:
        with Scorer.of(
            load_model(model, scratch, subfolder(quarantine, "model"), replace),
            has_bias,
        ) as scorer:
            predictions = score_daily_samples(
                validated.set_aside(subfolder(quarantine, "log"), replace), scorer
            )
            return write_table(
                predictions.hint("rebalance", "day"), table_path, "day", replace=replace
            )


def score_daily_samples(
    samples: DataFrame, scorer: Scorer, carry: Sequence[str] = ()
) -> DataFrame:
    """Score samples from the log, keeping the impression keys and the passthrough columns in ``carry``."""
    scored = scorer.score(samples).select(
        "request_id", "pos", "dt", "label", "p", *carry
    )
    return scored.withColumn("day", day_or_undated(col("dt")))
