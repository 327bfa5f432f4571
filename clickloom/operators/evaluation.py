"""Model evaluation on held-out samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count_if,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    max_by,
    nvl,
    posexplode,
    sqrt,
    stack,
    struct,
    transform,
    try_divide,
    when,
)

from clickloom.functions.features import ordered_sum, slot_of
from clickloom.functions.logistic import clamp_margin, sigmoid
from clickloom.operators.metrics import (
    compute_auc,
    metric_sums,
    metrics,
    pair_count,
    with_outcomes_above,
)
from clickloom.operators.models import union_variants, model_sizes
from clickloom.operators.samples import add_bias
from clickloom.operators.scoring import score, score_variants, with_products
from clickloom.plans.lineage import reliable_checkpoint
from clickloom.plans.shaping import create_local_df

# The confidence interval uses a normal approximation, which needs this many samples of each label.
MIN_SAMPLES_PER_LABEL = 50
_Z_95 = 1.96


def evaluate(
    samples: DataFrame, model: DataFrame, has_bias: bool = True, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all metrics for a model in one scoring pass."""
    return metrics(
        score(samples.select(*by, "label", "ids", "vals"), model, has_bias), by
    )


def evaluate_variants(
    samples: DataFrame, models: DataFrame, has_bias: Sequence[bool]
) -> DataFrame:
    """Compute the size and metrics of each variant in one scoring pass.

    Returns one row per entry of ``has_bias``, even if the model is empty or there are no samples.
    """
    scored = score_variants(samples.select("label", "ids", "vals"), models, has_bias)
    variant_metrics = metrics(
        scored.select("label", posexplode("scores").alias("variant", "p")),
        by=["variant"],
    )
    variants = create_local_df(
        samples.sparkSession, zip(range(len(has_bias))), "variant int"
    )
    report = variants.join(model_sizes(models, by=["variant"]), "variant", "left").join(
        variant_metrics, "variant", "left"
    )
    return report.fillna(0, ["model_features", "nonzero", "samples", "positives"])


def compare_models(samples: DataFrame, **models: DataFrame) -> DataFrame:
    """Report each named ``model``'s size and metrics on the same samples. Flag the first with the highest AUC as ``best``."""
    variants = union_variants(
        model.select("feature_id", "w") for model in models.values()
    )
    report = evaluate_variants(samples, variants, [True] * len(models))
    variant = col("variant")
    aggregated = report.agg(
        collect_list(struct("*")).alias("rows"),
        max_by(variant, struct("auc", -variant)).alias("winner"),
    )
    model_columns = {
        "model": lit(list(models))[variant],
        "best": variant == col("winner"),
    }
    return (
        aggregated.select(inline("rows"), "winner")
        .withColumns(model_columns)
        .drop("winner")
    )


def ablate_slots(samples: DataFrame, model: DataFrame) -> DataFrame:
    """For each slot in the samples, compute the exact AUC and log loss over all samples with that slot removed.

    Dropping a slot only affects the samples that contain it, giving count *deltas* of -1 at the baseline
    (full) score and +1 at the ablated score. The number of concordant pairs is bilinear in the label counts,
    so it decomposes into baseline-baseline, delta-delta and cross terms. The number of rows
    to sort therefore scales with the number of features, not with samples times slots.
    """
    counts = reliable_checkpoint(_slot_ablation_deltas(samples, model))
    baseline = counts.filter(isnull("slot"))
    deltas = counts.filter(isnotnull("slot"))
    baseline_sums = (
        metric_sums(baseline)
        .select("positives", "negatives", "half_wins", "loss")
        .fillna(0)
        .first()
    )

    # A positive outranks the total negatives minus those above it; the total cancels between the -1 and +1 deltas.
    negative_term = pair_count(col("negatives"), col("half_positives_above"))
    positive_term = pair_count(-col("positives"), col("half_negatives_above"))
    cross_terms = (
        with_outcomes_above(deltas, baseline, spread_by=["slot"])
        .groupBy("slot")
        .agg(
            F.sum("affected").alias("affected_samples"),
            F.sum(negative_term + positive_term).alias("mixed_half_wins"),
        )
    )
    half_wins = lit(baseline_sums.half_wins)
    loss = lit(baseline_sums.loss)
    sample_count = lit(baseline_sums.positives + baseline_sums.negatives)
    ablated_half_wins = half_wins + col("mixed_half_wins") + col("half_wins")
    return cross_terms.join(metric_sums(deltas, by=["slot"]), "slot").select(
        "slot",
        "affected_samples",
        compute_auc(half_wins, baseline_sums.positives, baseline_sums.negatives).alias(
            "auc_full"
        ),
        compute_auc(
            ablated_half_wins, baseline_sums.positives, baseline_sums.negatives
        ).alias("auc_without"),
        try_divide(loss, sample_count).alias("log_loss_full"),
        try_divide(loss + col("loss"), sample_count).alias("log_loss_without"),
    )


def compute_auc_gain(
    samples: DataFrame, saved_model: DataFrame, candidate_model: DataFrame
) -> DataFrame:
    """Compute both models' exact AUC and a 95% confidence interval for the candidate's gain (DeLong et al., 1988).

    A sample's *placement value* is the fraction of opposite-label samples against which it is ranked
    correctly. The variance of the gain is derived from the placement differences, so no pairs are materialized.
    """
    variants = union_variants(
        model.select("feature_id", "w") for model in (saved_model, candidate_model)
    )
    scored = score_variants(
        samples.select("label", "ids", "vals"), variants, [True, True]
    )
    label = col("label")
    frequency = col("count")
    scores = col("scores")
    placements = joint_counts = reliable_checkpoint(
        scored.groupBy(
            label, scores[0].alias("saved"), scores[1].alias("candidate")
        ).count()
    )

    for model, other_model in (("saved", "candidate"), ("candidate", "saved")):
        counts = joint_counts.groupBy(col(model).alias("p")).agg(
            F.sum(frequency * (1 - label)).alias("negatives"),
            F.sum(frequency * label).alias("positives"),
        )
        # Unnormalized placement value. For positives it is offset by a constant, which cancels between the two models.
        placement = when(label == 1, -col("half_negatives_above")).otherwise(
            col("half_positives_above")
        )
        ranked = with_outcomes_above(
            placements.withColumn("p", col(model)), counts, spread_by=[other_model]
        )
        placements = ranked.select(
            *placements.columns, placement.alias(f"{model}_standing")
        )

    def sum_for_label(label_value: int, term: Column) -> Column:
        return F.sum(when(label == label_value, term))

    def variance_of_mean(label_value: int) -> Column:
        diff = (col("candidate_standing") - col("saved_standing")).cast("double")
        count = sum_for_label(label_value, frequency)
        sum_sq_dev = (
            sum_for_label(label_value, frequency * diff * diff)
            - sum_for_label(label_value, frequency * diff) ** 2 / count
        )
        return (
            try_divide(F.abs(sum_sq_dev) / count, count - 1)
            / (2 * sum_for_label(1 - label_value, frequency)) ** 2
        )

    negatives = sum_for_label(0, frequency)
    positives = sum_for_label(1, frequency)
    saved_auc, candidate_auc = (
        compute_auc(
            sum_for_label(0, pair_count(frequency, col(f"{model}_standing"))),
            positives,
            negatives,
        )
        for model in ("saved", "candidate")
    )
    std_error = sqrt(variance_of_mean(0) + variance_of_mean(1))
    margin_of_error = when(
        (negatives >= MIN_SAMPLES_PER_LABEL) & (positives >= MIN_SAMPLES_PER_LABEL),
        _Z_95 * std_error,
    )
    return placements.agg(
        saved_auc.alias("saved_auc"),
        candidate_auc.alias("candidate_auc"),
        (candidate_auc - saved_auc - margin_of_error).alias("low"),
        (candidate_auc - saved_auc + margin_of_error).alias("high"),
    )


def _slot_ablation_deltas(samples: DataFrame, model: DataFrame) -> DataFrame:
    """Return signed label counts by ``slot`` and score. Rows with a null slot hold the baseline counts."""

    def to_probability(products: Column) -> Column:
        return sigmoid(clamp_margin(ordered_sum(products)))

    slots = col("slots")
    products = col("products")

    def score_without(slot: Column) -> Column:
        remaining = F.filter(products, lambda _, i: nvl(slots[i] != slot, lit(True)))
        return struct(slot.alias("slot"), to_probability(remaining).alias("entered"))

    # The bias has a null slot and is never dropped, so ablating the null slot yields the baseline score.
    feature_slots = transform(
        "ids", lambda feature_id, i: when(i > 0, slot_of(feature_id))
    )
    rescored = (
        with_products(add_bias(samples.select("label", "ids", "vals")), model)
        .withColumn("slots", feature_slots)
        .withColumns(
            {
                "left": to_probability(products),
                "options": transform(array_distinct(slots), score_without),
            }
        )
        .select("label", "left", inline_outer("options"))
    )
    sign, label = col("sign"), col("label")
    signed_scores = stack(lit(2), "entered", lit(1), "left", lit(-1)).alias("p", "sign")
    return (
        rescored.select("slot", label, signed_scores)
        .filter(isnotnull("slot") | (sign == 1))
        .groupBy("slot", "p")
        .agg(
            F.sum(sign * (1 - label)).alias("negatives"),
            F.sum(sign * label).alias("positives"),
            count_if(sign == 1).alias("affected"),
        )
    )
