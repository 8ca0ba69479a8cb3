"""Out-of-time evaluation of the late-risk model."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.functions.delivery import APPROVED, DELIVERED
from order_insights.functions.times import time_literal
from order_insights.modeling.model import INPUT_BINS, fit_model
from order_insights.operators.ordering import with_running_totals, with_rank
from order_insights.operators.rates import compute_late_rates
from order_insights.operators.shaping import stack_rows, union_all
from order_insights.session import run_in_parallel

HOLDOUT_START = date(2024, 7, 1)

LABEL_KNOWN_AT = "label_known_at"


def with_label_time(history: DataFrame) -> DataFrame:
    """Add ``label_known_at``, the later of approval and delivery, for time-based splits."""
    return history.withColumn(LABEL_KNOWN_AT, F.greatest(APPROVED, DELIVERED))


def is_label_known_before(cutoff: date) -> Column:
    """Return whether the label was available before ``cutoff``, and so is safe to train on."""
    return F.col(LABEL_KNOWN_AT) < time_literal(cutoff)


def is_approved_on_or_after(cutoff: date) -> Column:
    """Return whether the order was approved on or after ``cutoff``."""
    return F.col(APPROVED) >= time_literal(cutoff)


def score_holdout(history: DataFrame, cutoff: date = HOLDOUT_START) -> DataFrame:
    """Train on labels known before ``cutoff`` and score the orders approved on or after it."""
    model = fit_model(history.filter(is_label_known_before(cutoff)))
    return model.score(history.filter(is_approved_on_or_after(cutoff)))


def quality(scored: DataFrame, *keys: str) -> DataFrame:
    """Compute classification metrics for ``late_probability`` against ``is_late`` per group.

    Late orders are rare, so compare ``accuracy`` with ``baseline_accuracy``, the accuracy of always
    predicting on time. ROC AUC is exact, and null unless both classes are present.
    """
    probability, late, on_time = map(F.col, ("late_probability", "late", "on_time"))
    counts = scored.groupBy(*keys, probability).agg(
        F.count_if(F.col("is_late") == 1).alias("late"),
        F.count_if(F.col("is_late") == 0).alias("on_time"),
    )
    cumulative = with_running_totals(
        counts, keys, [probability], {"on_time_so_far": on_time}
    )
    n_orders = F.sum(late + on_time)
    concordant_pairs = F.sum(late * (F.col("on_time_so_far") - on_time / 2))
    n_correct = F.sum(F.when(probability >= 0.5, late).otherwise(on_time))
    squared_error = F.sum(late * (1 - probability) ** 2 + on_time * probability**2)
    return cumulative.groupBy(*keys).agg(
        F.zeroifnull(n_orders).alias("test_orders"),
        F.zeroifnull(F.sum(late)).alias("test_late"),
        (F.sum(on_time) / n_orders).alias("baseline_accuracy"),
        (n_correct / n_orders).alias("accuracy"),
        F.try_divide(concordant_pairs, F.sum(late) * 1.0 * F.sum(on_time)).alias(
            "roc_auc"
        ),
        (squared_error / n_orders).alias("brier"),
    )


def compute_calibration(scored: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and observed late rates per risk quantile, where 1 is the lowest risk."""
    probability = F.col("late_probability")
    orders = scored.select("order_id", "is_late", probability)
    ranked = with_rank(orders, [], [probability, "order_id"], "place")
    risk_bin = F.ceil(F.col("place") * n_bins / F.col("place_total")).cast("int")
    binned = ranked.withColumn("risk_group", risk_bin)
    return compute_late_rates(
        binned, "risk_group", taxa_predicted=100 * F.avg(probability)
    )


def compute_feature_drift(
    history: DataFrame, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Measure per-feature drift between orders approved on or after ``cutoff`` and earlier ones.

    Uses the population stability index (PSI); retrain the model at about 0.25 or above.
    Bin counts are smoothed by adding 0.5 in both periods, so PSI stays finite for empty bins.
    """
    bins = [
        (name, F.expr(bin_expr).cast("string")) for name, bin_expr in INPUT_BINS.items()
    ]
    is_recent = is_approved_on_or_after(cutoff)
    counts = (
        history.select(APPROVED, stack_rows(["feature", "bin"], bins))
        .groupBy("feature", "bin")
        .agg(
            F.count_if(~is_recent).alias("earlier"),
            F.count_if(is_recent).alias("recent"),
        )
    )
    earlier = F.col("earlier") + 0.5
    recent = F.col("recent") + 0.5
    # Differences in bin proportions sum to zero, so the log ratio can use unnormalized counts.
    log_ratio = F.log(recent / earlier)
    psi = F.sum(recent * log_ratio) / F.sum(recent) - F.sum(
        earlier * log_ratio
    ) / F.sum(earlier)
    return counts.groupBy("feature").agg(
        F.sum("earlier").alias("earlier_orders"),
        F.sum("recent").alias("recent_orders"),
        F.when(F.least(F.sum("earlier"), F.sum("recent")) > 0, psi).alias(
            "stability_index"
        ),
    )


def quarterly_backtest(history: DataFrame, year: int) -> DataFrame:
    """For each quarter of ``year``, train on labels known before it and evaluate on its orders.

    ``roc_auc`` and ``brier`` are null unless the training and test sets each contain both classes.
    """
    starts = [date(year, month, 1) for month in (1, 4, 7, 10)]
    orders = history.withColumn("quarter_start", F.trunc(APPROVED, "quarter"))

    def score_quarter(start: date) -> DataFrame:
        model = fit_model(history.filter(is_label_known_before(start)))
        scored = model.score(orders.filter(F.col("quarter_start") == start))
        return scored.select("quarter_start", "is_late", "late_probability")

    test_metrics = quality(
        union_all(run_in_parallel(score_quarter, starts)), "quarter_start"
    )
    train_flags = stack_rows(
        ["quarter_start", "known"],
        [(day, is_label_known_before(day)) for day in starts],
    )
    train_counts = (
        history.select("is_late", train_flags)
        .groupBy("quarter_start")
        .agg(
            F.count_if("known").alias("train_orders"),
            F.count_if(F.col("known") & (F.col("is_late") == 1)).alias("train_late"),
        )
    )
    train_has_both_classes = F.col("train_late").between(1, F.col("train_orders") - 1)
    is_valid_fold = train_has_both_classes & F.col("roc_auc").isNotNull()
    return test_metrics.join(train_counts, "quarter_start").select(
        "quarter_start",
        "train_orders",
        "test_orders",
        "test_late",
        "baseline_accuracy",
        *(
            F.when(is_valid_fold, F.col(name)).alias(name)
            for name in ("roc_auc", "brier")
        ),
    )
