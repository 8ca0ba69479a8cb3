"""Estimate the effects of two crossed factors, such as state and seller, on one outcome.

The model is ``outcome = mean + group effect + control effect``, fitted by ridge regression. Given
the group effects, each control effect has a closed form, so the controls are eliminated and the
reduced system is solved by preconditioned conjugate gradients. Unlike alternating between the two
factors, this does not slow down as the groups get larger. All vectors are DataFrames; only a few
scalar aggregates per iteration are collected to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.errors import ConvergenceError
from order_insights.operators.joins import join_lookup
from order_insights.sources.storage import materialize, releases_scratch

MAX_ITERATIONS = 200

# Floor for the relative tolerance: levels closer to zero get the same absolute precision as this one.
MIN_LEVEL = 1e-6


@releases_scratch
def adjusted_levels(
    rows: DataFrame,
    group: str,
    control: str,
    outcome: str,
    penalty: float,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return ``n_rows`` and the ``observed`` and ``adjusted`` mean outcome for each ``group``.

    ``adjusted`` is the overall mean plus the group effect, within a relative ``tolerance`` of the
    solution that minimizes the squared errors plus ``penalty`` times the sum of squared effects.
    Rows with a missing group, control or outcome are dropped.
    """
    cell_totals_df = materialize(
        rows.select(group, control, outcome)
        .toDF("group", "control", "outcome")
        .dropna()
        .groupBy("group", "control")
        .agg(
            F.count("*").alias("n_rows"), F.sum("outcome").cast("double").alias("total")
        )
    )
    overall_mean = (
        cell_totals_df.agg(F.sum("total") / F.sum("n_rows")).first()[0] or 0.0
    )
    n_rows = F.col("n_rows")

    centred_df = _with_control_residuals(
        cell_totals_df, F.col("total") - overall_mean * n_rows, penalty
    )
    state_df = centred_df.groupBy("group").agg(
        F.sum(n_rows).alias("n_rows"),
        (F.sum("total") / F.sum(n_rows)).alias("observed"),
        F.lit(overall_mean).alias("adjusted"),
        F.sum("left").alias("residual"),
        (penalty + F.sum(n_rows * (1 - n_rows / F.col("control_weight")))).alias(
            "diagonal"
        ),
    )
    residual, direction, matvec_product = map(F.col, ("residual", "direction", "image"))
    diagonal = F.col("diagonal")
    state_df = materialize(state_df.withColumn("direction", residual / diagonal))

    for _ in range(MAX_ITERATIONS):
        preconditioned_norm_sq, residual_norm_sq, min_abs_level = state_df.agg(
            F.sum(residual * residual / diagonal),
            F.sum(residual * residual),
            F.min(F.abs("adjusted")),
        ).first()
        # All eigenvalues are at least the penalty, so residual norm / penalty bounds each level's error.
        if not preconditioned_norm_sq or math.sqrt(
            residual_norm_sq
        ) / penalty <= tolerance * max(min_abs_level, MIN_LEVEL):
            return state_df.select(
                F.col("group").alias(group), "n_rows", "observed", "adjusted"
            )
        if "last_size" in state_df.columns:
            next_direction = (
                residual / diagonal
                + preconditioned_norm_sq / F.col("last_size") * direction
            )
            state_df = state_df.withColumn("direction", next_direction)
        state_df = materialize(
            _with_matvec_product(state_df.drop("image"), cell_totals_df, penalty)
        )
        step_size = (
            preconditioned_norm_sq
            / state_df.agg(F.sum(direction * matvec_product)).first()[0]
        )
        state_df = state_df.withColumns(
            {
                "adjusted": F.col("adjusted") + step_size * direction,
                "residual": residual - step_size * matvec_product,
                "last_size": F.lit(preconditioned_norm_sq),
            }
        )
    raise ConvergenceError(
        f"The effects of {group} have not settled after {MAX_ITERATIONS} steps"
    )


def _with_matvec_product(
    state_df: DataFrame, cell_totals_df: DataFrame, penalty: float
) -> DataFrame:
    """Add ``image``, the product of the reduced system's matrix and ``direction``."""
    directions_df = join_lookup(
        cell_totals_df, state_df.select("group", "direction"), "group"
    )
    residuals_df = _with_control_residuals(
        directions_df, F.col("n_rows") * F.col("direction"), penalty
    )
    group_totals_df = residuals_df.groupBy("group").agg(F.sum("left").alias("image"))
    joined_df = state_df.join(group_totals_df, "group")
    return joined_df.withColumn("image", F.col("image") + penalty * F.col("direction"))


def _with_control_residuals(
    cell_totals_df: DataFrame, amount: Column, penalty: float
) -> DataFrame:
    """Add ``left``, the residual of each cell's ``amount`` after subtracting the control effect."""
    control_weight = F.sum("n_rows") + penalty
    control_effects_df = cell_totals_df.groupBy("control").agg(
        control_weight.alias("control_weight"),
        (F.sum(amount) / control_weight).alias("control_effect"),
    )
    return join_lookup(cell_totals_df, control_effects_df, "control").withColumn(
        "left", amount - F.col("n_rows") * F.col("control_effect")
    )
