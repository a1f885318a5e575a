"""Evaluate and calibrate forecasts against realised price moves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline.cluster import broadcast_if_small, checkpoint
from strikeline.config import FeatureConfig
from strikeline.functions.calls import is_probability
from strikeline.operators.bars import bar_series
from strikeline.operators.frames import lead
from strikeline.operators.scans import RunningSum
from strikeline.operators.series import Series
from strikeline.sources.schemas import BAR_KEY

_MAX_NEWTON_PASSES = 200


def with_outcome(
    scores: DataFrame, bars: DataFrame, horizon: int = FeatureConfig.horizon_bars
) -> DataFrame:
    """Keep valid scores with a known outcome and add ``target``: 1 if the close rose over ``horizon`` bars, else 0."""
    closes = (
        bar_series(bars)
        .with_frames(later=lead("close", horizon))
        .df.where(F.col("later").isNotNull())
    )
    outcomes = closes.select(
        *BAR_KEY, (F.col("later") > F.col("close")).cast("int").alias("target")
    )
    return scores.where(is_probability()).join(outcomes, list(BAR_KEY))


def count_outcomes_by_probability(
    labelled_scores: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count positive (``ups``) and negative (``downs``) ``target`` values per key and ``prob_up``."""
    ups = F.sum("target")
    return labelled_scores.groupBy(*keys, "prob_up").agg(
        ups.alias("ups"), (F.count("*") - ups).alias("downs")
    )


def outcome_weighted_mean(if_up: Column, if_down: Column) -> Column:
    """Return the mean of an outcome-dependent value, weighted by the ``ups`` and ``downs`` counts."""
    return F.sum(F.col("ups") * if_up + F.col("downs") * if_down) / F.sum(
        F.col("ups") + F.col("downs")
    )


def aggregate_with_auc(
    outcome_counts: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate outcome counts per key and add the exact ``auc``, which is null if only one class is present.

    Each positive outranks the negatives at lower probabilities and ties with those at its own, so a running count
    replaces pairwise comparison. ``outcome_counts`` is read more than once.
    """
    ups = F.col("ups").cast("double")
    downs = F.col("downs")
    cumulative_counts = (
        Series.of(outcome_counts, keys, ["prob_up"])
        .with_scans(downs_so_far=RunningSum(downs))
        .df
    )
    auc = F.try_divide(
        F.sum(ups * (F.col("downs_so_far") - downs / 2)), F.sum(ups) * F.sum(downs)
    )
    return cumulative_counts.groupBy(*keys).agg(*aggregates, auc.alias("auc"))


def quality_by_desk(
    labelled_scores: DataFrame, min_probability: float = 1e-6
) -> DataFrame:
    """Compute base rate, Brier score, log loss and AUC per desk, plus an overall row with null ``desk_id``."""
    desk_counts = checkpoint(
        count_outcomes_by_probability(labelled_scores, ["desk_id"])
    )
    overall_counts = desk_counts.groupBy("prob_up").agg(
        F.sum("ups").alias("ups"), F.sum("downs").alias("downs")
    )
    prob_up = F.col("prob_up")
    prob_down = 1.0 - F.col("prob_up")
    log_losses = (
        -F.log(F.greatest(prob, F.lit(min_probability)))
        for prob in (prob_up, prob_down)
    )
    return aggregate_with_auc(
        desk_counts.unionByName(overall_counts, allowMissingColumns=True),
        ["desk_id"],
        F.sum(F.col("ups") + F.col("downs")).alias("n_scores"),
        outcome_weighted_mean(F.lit(1), F.lit(0)).alias("base_rate"),
        outcome_weighted_mean(prob_down * prob_down, prob_up * prob_up).alias("brier"),
        outcome_weighted_mean(*log_losses).alias("log_loss"),
    )


def calibration_bins(labelled_scores: DataFrame, n_bins: int = 20) -> DataFrame:
    """Compute the mean predicted probability and the observed positive rate per desk and probability bin."""
    bin_index = F.least(F.floor(F.col("prob_up") * n_bins), F.lit(n_bins - 1)).cast(
        "int"
    )
    return labelled_scores.groupBy("desk_id", bin_index.alias("bin")).agg(
        F.count("*").alias("n_scores"),
        F.sum("target").alias("n_up"),
        F.avg("prob_up").alias("mean_prob"),
        F.avg("target").alias("up_rate"),
    )


def sweep_noise_band(
    labelled_scores: DataFrame, half_widths: Sequence[int] = range(11)
) -> DataFrame:
    """Compute signal coverage and hit rate per desk and noise band half-width (percentage points around 50%)."""
    prob_up = F.col("prob_up")
    is_up = F.col("target") == 1
    thresholds = F.col("half_width") + 50, 50 - F.col("half_width")
    is_hit = F.when(prob_up >= thresholds[0] / 100, is_up).when(
        prob_up <= thresholds[1] / 100, ~is_up
    )
    scores_by_width = labelled_scores.withColumn(
        "half_width", F.explode(F.lit(list(half_widths)))
    ).withColumn("hit", is_hit)
    return scores_by_width.groupBy("desk_id", "half_width").agg(
        F.count("hit").alias("n_calls"),
        F.count_if("hit").alias("n_hits"),
        (F.count("hit") / F.count("*")).alias("coverage"),
        F.try_divide(F.count_if("hit"), F.count("hit")).alias("hit_rate"),
    )


def fit_recalibration(
    labelled_scores: DataFrame, clip: float = 0.01, tolerance: float = 1e-4
) -> DataFrame:
    """Fit a Platt scaling ``intercept`` and ``slope`` to each desk's predicted log-odds (Platt 1999).

    Minimises the total log loss plus half the squared L2 norm of the coefficients. Each iteration takes one Newton
    step for all desks using partial aggregation, so no desk's forecasts are shuffled to a single task. Convergence
    is quadratic, so the remaining error is about the square of the final step, which is within ``tolerance``.
    """
    clipped = labelled_scores.withColumn(
        "prob_up", F.least(F.greatest("prob_up", F.lit(clip)), F.lit(1.0 - clip))
    )
    log_odds = F.log(F.col("prob_up") / (1.0 - F.col("prob_up")))
    outcome_counts = checkpoint(
        count_outcomes_by_probability(clipped, ["desk_id"]).select(
            "desk_id", log_odds.alias("x"), "ups", "downs"
        )
    )

    initial_state = dict.fromkeys(
        ("intercept", "slope", "intercept_step", "slope_step"), F.lit(0.0)
    )
    counts_with_state = outcome_counts.withColumns(
        {**initial_state, "objective": F.lit(float("inf"))}
    )
    is_unconverged = F.hypot("intercept_step", "slope_step") > tolerance
    for _ in range(_MAX_NEWTON_PASSES):
        fits = checkpoint(_newton_step(counts_with_state))
        n_desks, n_unconverged = fits.agg(
            F.count("*"), F.count_if(is_unconverged)
        ).first()
        if not n_unconverged:
            return fits.select("desk_id", "n_scores", "intercept", "slope", "log_loss")
        counts_with_state = outcome_counts.join(
            broadcast_if_small(fits, n_desks), "desk_id"
        )
    raise ArithmeticError(
        f"the recalibration of {n_unconverged} desks did not converge"
    )


def _newton_step(counts_with_state: DataFrame) -> DataFrame:
    """Apply one Newton update per desk, or backtrack by half if the previous step increased the objective."""
    state_columns = (
        "desk_id",
        "intercept",
        "slope",
        "intercept_step",
        "slope_step",
        "objective",
    )
    loss_and_derivatives = (
        counts_with_state.selectExpr(
            "*", "ups + downs AS n", "intercept + slope * x AS z"
        )
        .selectExpr("*", "1 / (1 + exp(-z)) AS p")
        .selectExpr("*", "n * p - ups AS excess", "n * p * (1 - p) AS weight")
        .groupBy(*state_columns)
        .agg(
            F.expr("sum(n) AS n_scores"),
            F.expr("sum(n * (greatest(z, 0) + log1p(exp(-abs(z)))) - ups * z) AS loss"),
            F.expr("sum(excess) + intercept AS g0"),
            F.expr("sum(excess * x) + slope AS g1"),
            F.expr("sum(weight) + 1 AS h00"),
            F.expr("sum(weight * x) AS h01"),
            F.expr("sum(weight * x * x) + 1 AS h11"),
        )
    )
    steps = loss_and_derivatives.selectExpr(
        "*",
        "loss + (intercept * intercept + slope * slope) / 2 AS reached",
        "reached > objective * (1 + 1e-10) AS worse",
        "if(worse, intercept_step / 2, (h01 * g1 - h11 * g0) / (h00 * h11 - h01 * h01)) AS step0",
        "if(worse, slope_step / 2, (h01 * g0 - h00 * g1) / (h00 * h11 - h01 * h01)) AS step1",
    )
    return steps.selectExpr(
        "desk_id",
        "n_scores",
        "intercept + if(worse, -step0, step0) AS intercept",
        "slope + if(worse, -step1, step1) AS slope",
        "(loss + (g0 - intercept) * step0 + (g1 - slope) * step1) / n_scores AS log_loss",
        "step0 AS intercept_step",
        "step1 AS slope_step",
        "least(reached, objective) AS objective",
    )
