"""Jobs that tune hyperparameters, the epoch count or the blocklist by holdout AUC and write the best result."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import explode

from clickloom.functions.features import slot_of
from clickloom.operators.batches import Batch, store_batch
from clickloom.operators.evaluation import evaluate_variants
from clickloom.operators.models import union_variants, select_variant
from clickloom.operators.training import (
    Variant,
    fit_variants,
    fit_weights,
    partition_batch,
    train_epoch,
)
from clickloom.plans.lineage import ScratchSpace
from clickloom.plans.shaping import create_local_df
from clickloom.settings import SHUFFLED_SHARDING, STANDARD_SETTINGS, Settings, Sharding
from clickloom.sources.model_text import write_model
from clickloom.sources.sample_text import SAMPLE_COLUMNS
from clickloom.sources.small_files import write_blocklist, write_settings
from clickloom.sources.storage import check_outputs

# Each variant in a pass adds one copy of the shard state to task memory.
_VARIANTS_PER_PASS = 32

_MAX_CANDIDATES = 100_000

# Maps each column of the config table to its Settings field.
_CONFIG_COLUMNS = {
    "alpha": "alpha",
    "beta": "beta",
    "lambda1": "lambda1",
    "lambda2": "lambda2",
    "has_bias": "has_bias",
    "re_check": "reconcile",
    "num_iterations": "epochs",
}


class Trial(NamedTuple):
    """A trained model, still in scratch space, with its size and holdout AUC."""

    model: DataFrame
    model_features: int
    nonzero: int
    auc: float | None

    @property
    def merit(self) -> float:
        """Sort key that ranks trials by AUC, with an undefined AUC ranked lowest."""
        return -1.0 if self.auc is None else self.auc


def sweep_settings(
    configs: DataFrame,
    train: DataFrame,
    holdout: DataFrame,
    folder: str,
    *,
    sharding: Sharding = SHUFFLED_SHARDING,
    replace: bool = False,
) -> DataFrame:
    """Train one model per row of ``configs`` and write the best to ``folder/model`` and ``folder/settings``.

    Null settings use their defaults, invalid configs are reported but not trained, and duplicate configs
    are trained once. Models share training passes over the samples.
    """
    spark = train.sparkSession
    check_outputs(spark, [folder], replace)
    settings_by_id = {
        row.config_id: _parse_settings(row)
        for row in sorted(configs.collect(), key=lambda r: r.config_id)
    }
    unique_settings = sorted(
        dict.fromkeys(filter(None, settings_by_id.values())),
        key=lambda settings: -settings.epochs,
    )

    with ScratchSpace(spark) as scratch:
        batch = store_batch(train, scratch)
        test = scratch.store(holdout.select(*SAMPLE_COLUMNS))
        trials = dict(
            zip(
                unique_settings,
                _run_trials(
                    batch, test, map(Variant, unique_settings), sharding, scratch
                ),
            )
        )
        scored_ids = [
            key
            for key, settings in settings_by_id.items()
            if settings and trials[settings].auc is not None
        ]
        best_id = max(
            scored_ids, key=lambda key: trials[settings_by_id[key]].auc, default=None
        )
        if best_id is not None:
            write_model(
                trials[settings_by_id[best_id]].model, f"{folder}/model", replace
            )
            write_settings(
                spark, settings_by_id[best_id], f"{folder}/settings", replace
            )

    rows = (
        (
            key,
            settings is not None,
            *(trials[settings][1:] if settings else (None, None, None)),
            key == best_id,
        )
        for key, settings in settings_by_id.items()
    )
    schema = "config_id bigint, valid boolean, model_features bigint, nonzero bigint, auc double, best boolean"
    return create_local_df(spark, rows, schema)


def train_with_early_stopping(
    train: DataFrame,
    holdout: DataFrame,
    folder: str,
    *,
    settings: Settings = STANDARD_SETTINGS,
    sharding: Sharding = SHUFFLED_SHARDING,
    max_epochs: int = 10,
    min_gain: float = 0.001,
    replace: bool = False,
) -> DataFrame:
    """Train while each epoch improves holdout AUC by at least ``min_gain``, then write the best epoch's model."""
    spark = train.sparkSession
    check_outputs(spark, [folder], replace)
    trials: list[Trial] = []
    with ScratchSpace(spark) as scratch:
        batch, test = store_batch(train, scratch), scratch.store(
            holdout.select(*SAMPLE_COLUMNS)
        )
        batch, model = partition_batch(batch, sharding, scratch), None
        for epoch in range(1, max_epochs + 1):
            model = scratch.store(train_epoch(batch, model, settings, sharding, epoch))
            trials += assess_variants(
                test, union_variants([model]), [settings.has_bias]
            )
            if epoch > 1 and trials[-1].merit - trials[-2].merit < min_gain:
                break
        best_trial = max(trials, key=lambda trial: trial.merit)
        write_model(best_trial.model, folder, replace)

    rows = (
        (epoch, *trial[1:], trial is best_trial)
        for epoch, trial in enumerate(trials, start=1)
    )
    return create_local_df(
        spark,
        rows,
        "epoch int, model_features bigint, nonzero bigint, auc double, kept boolean",
    )


def search_blocklist(
    train: DataFrame,
    holdout: DataFrame,
    folder: str,
    *,
    settings: Settings = STANDARD_SETTINGS,
    sharding: Sharding = SHUFFLED_SHARDING,
    max_slots: int = 3,
    replace: bool = False,
) -> DataFrame:
    """Run backward elimination, at each step blocking the slot whose removal gives the best retrained AUC.

    The candidates in a step share training passes over the samples. Writes the blocklist from the
    step with the highest AUC, which may be the empty blocklist from step 0.
    """
    spark = train.sparkSession
    check_outputs(spark, [folder], replace)
    with ScratchSpace(spark) as scratch:
        batch, test = store_batch(train, scratch), scratch.store(
            holdout.select(*SAMPLE_COLUMNS)
        )
        slots = (
            batch.samples.select(explode("ids").alias("id"))
            .select(slot_of("id").alias("slot"))
            .distinct()
        )
        slots = scratch.store(slots)
        if (count := slots.count()) > _MAX_CANDIDATES:
            raise ValueError(
                f"{count} slots are too many to retrain without each; are ids hashed over all 64 bits?"
            )
        candidates = sorted(row.slot for row in slots.collect())
        batch = partition_batch(
            batch, sharding, scratch, min(len(candidates) + 1, _VARIANTS_PER_PASS)
        )

        def run_ablations(
            candidate_slots: list[int | None], blocked_slots: list[int]
        ) -> Iterator[Trial]:
            variants = (Variant(settings, slot) for slot in candidate_slots)
            return _run_trials(
                batch.without_slots(blocked_slots),
                test,
                variants,
                sharding,
                scratch,
                fit_weights,
            )

        # Train the baseline model (no blocked slots) together with the first candidates.
        trials = run_ablations([None, *candidates], [])
        step_trials, blocked_slots = [next(trials)], []
        while candidates and len(blocked_slots) < max_slots:
            slot, trial = max(zip(candidates, trials), key=lambda pair: pair[1].merit)
            step_trials.append(trial)
            blocked_slots.append(slot)
            candidates.remove(slot)
            trials = run_ablations(candidates, blocked_slots)

    best_step = max(range(len(step_trials)), key=lambda step: step_trials[step].merit)
    write_blocklist(spark, blocked_slots[:best_step], folder, replace)
    slot_by_step = [None, *blocked_slots]
    rows = (
        (step, slot_by_step[step], trial.model_features, trial.auc)
        for step, trial in enumerate(step_trials)
    )
    return create_local_df(
        spark, rows, "step int, slot bigint, model_features bigint, auc double"
    )


def assess_variants(
    test: DataFrame, models: DataFrame, has_bias: list[bool]
) -> list[Trial]:
    """Evaluate the models on ``test`` and return one trial per variant, in variant order."""
    results = sorted(
        evaluate_variants(test, models, has_bias).collect(), key=lambda row: row.variant
    )
    return [
        Trial(
            select_variant(models, row.variant),
            row.model_features,
            row.nonzero,
            row.auc,
        )
        for row in results
    ]


def _run_trials(
    batch: Batch,
    test: DataFrame,
    variants: Iterable[Variant],
    sharding: Sharding,
    scratch: ScratchSpace,
    fit_fn: Callable[
        [Batch, Sequence[Variant], Sharding, ScratchSpace], DataFrame
    ] = fit_variants,
) -> Iterator[Trial]:
    """Lazily train and evaluate variants in groups of up to ``_VARIANTS_PER_PASS``."""
    for group in batched(variants, _VARIANTS_PER_PASS):
        models = fit_fn(batch, group, sharding, scratch)
        yield from assess_variants(
            test, models, [variant.settings.has_bias for variant in group]
        )


def _parse_settings(config: Row) -> Settings | None:
    overrides = {
        field: config[column]
        for column, field in _CONFIG_COLUMNS.items()
        if config[column] is not None
    }
    try:
        return Settings(**overrides)
    except ValueError:
        return None
