"""Logistic regression model of late delivery, using only features known at payment approval.

The fitted model is a small table of named coefficients, so it is interpretable, can be saved in
full, and can be applied with plain column expressions. Any row can be scored: null, out-of-range
and unseen values all produce a probability.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from order_insights.errors import DataError
from order_insights.modeling.regression import Regression, level_effect
from order_insights.operators.rollups import ITEM_MEASURES
from order_insights.operators.shaping import create_literal_df, stack_rows
from order_insights.sources.storage import (
    Path,
    materialize,
    releases_scratch,
    require_input,
)
from order_insights.sources.tables import write_table

# Precision of the zero-mean normal prior on each coefficient (L2 regularization). It does not scale
# with the data, so it stabilizes small training sets and has little effect on large ones.
PRIOR_PRECISION = 4.0

# Fitting usually takes a few iterations, and fails if it has not converged within this limit.
MAX_ITERATIONS = 1000

_MODEL_SCHEMA = "factor string, term string, level string, mean double, weight double, baseline double"


class Term(NamedTuple):
    """A model term: a Spark SQL expression over the features, and the risk factor it belongs to."""

    factor: str
    sql: str


def _shortfall_sql(threshold_days: int, scale: int) -> str:
    """Build SQL for a hinge term: the scaled shortfall of ``promised_days`` below the threshold."""
    return f"({threshold_days} - least(greatest(coalesce(rint(promised_days), 14), 0), {threshold_days})) / {scale}"


def _log2_bucket_sql(amount: str) -> str:
    """Build SQL for the log2 bucket of ``amount``; 0 if it is null, negative or infinite."""
    return (
        f"IF({amount} > 0 AND {amount} < double('inf'), rint(log2(1d + {amount})), 0)"
    )


NUMERIC_TERMS = {
    "days_past_estimate": Term("promised_days", _log2_bucket_sql("-promised_days")),
    "short_of_4_days": Term("promised_days", _shortfall_sql(4, 1)),
    "short_of_7_days": Term("promised_days", _shortfall_sql(7, 2)),
    "short_of_12_days": Term("promised_days", _shortfall_sql(12, 4)),
    "short_of_45_days": Term("promised_days", _shortfall_sql(45, 10)),
    "days_beyond_45": Term("promised_days", _log2_bucket_sql("promised_days - 45")),
    "items": Term("order_size", _log2_bucket_sql("item_count")),
    "several_sellers": Term("order_size", "IF(seller_count > 1, 1d, 0d)"),
    "price": Term("order_value", _log2_bucket_sql("total_price")),
    "freight": Term("order_value", _log2_bucket_sql("total_freight")),
}
CATEGORICAL_TERMS = {
    "purchase_month": Term("purchase_month", "CAST(purchase_month AS STRING)"),
    "customer_state": Term("customer_state", "customer_state"),
}
TERMS = NUMERIC_TERMS | CATEGORICAL_TERMS
FACTORS = tuple(dict.fromkeys(term.factor for term in TERMS.values()))

# The model's input features, each mapped to the open-ended bins used for drift monitoring.
INPUT_BINS = {
    "promised_days": "try_cast(rint(promised_days) AS BIGINT)",
    **{name: term.sql for name, term in CATEGORICAL_TERMS.items()},
    **{measure: _log2_bucket_sql(measure) for measure in ITEM_MEASURES},
}
INPUTS = tuple(INPUT_BINS)


class Coefficient(NamedTuple):
    """The coefficient of a numeric ``term``, or of one ``level`` of a categorical term."""

    factor: str
    term: str
    level: str | None
    mean: float
    weight: float = 0.0


@dataclass(frozen=True)
class LateRiskModel:
    """A fitted model: the baseline log-odds of the average training order, and the coefficients."""

    baseline: float
    coefficients: Sequence[Coefficient]

    def contributions(self) -> dict[str, Column]:
        """Return each factor's contribution to an order's log-odds, relative to the baseline."""
        totals = {factor: F.lit(0.0) for factor in FACTORS}
        sorted_coefs = sorted(
            self.coefficients, key=lambda coef: (coef.factor, coef.term, -coef.mean)
        )
        for (factor, term), group in groupby(
            sorted_coefs, lambda coef: (coef.factor, coef.term)
        ):
            totals[factor] += _centred_effect(F.expr(TERMS[term].sql), list(group))
        return totals

    def score(self, orders: DataFrame) -> DataFrame:
        """Add ``late_probability`` to ``orders``, which must have the ``INPUTS`` columns."""
        log_odds = sum(self.contributions().values(), self.baseline)
        return orders.withColumn("late_probability", 1 / (1 + F.exp(-log_odds)))

    def save(self, spark: SparkSession, path: Path) -> None:
        """Write the model as a Parquet table, overwriting any existing one."""
        rows = [(*coefficient, self.baseline) for coefficient in self.coefficients]
        write_table(create_literal_df(spark, _MODEL_SCHEMA, rows), path)

    @classmethod
    def load(cls, spark: SparkSession, path: Path) -> LateRiskModel:
        """Load a model written by ``save``."""
        model_df = spark.read.schema(_MODEL_SCHEMA).parquet(require_input(spark, path))
        rows = model_df.dropna(subset="baseline").collect()
        if not rows:
            raise DataError(f"{path} holds no model")
        for row in rows:
            if row.term not in TERMS or row.factor != TERMS[row.term].factor:
                raise DataError(
                    f"The model at {path} has the unknown term {row.term!r}"
                )
        return cls(rows[0].baseline, [Coefficient(*row[:-1]) for row in rows])


@releases_scratch
def fit_model(
    history: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> LateRiskModel:
    """Fit the model on orders with the ``INPUTS`` columns and the ``is_late`` label.

    Every term has low cardinality, so the orders are scanned once and counted per combination of
    values. The solver iterates only over these counts, whose number plateaus as the history grows.
    Each categorical level gets a coefficient, which the prior shrinks for rare levels. Raises
    ``ConvergenceError`` if the fit has not converged within ``max_iterations``.
    """
    term_cols = [F.expr(term.sql).alias(name) for name, term in TERMS.items()]
    counts_df = history.groupBy("is_late", *term_cols).agg(
        F.count("*").cast("double").alias("orders")
    )
    training_df = materialize(counts_df)

    order_count = F.col("orders")
    amounts = [(name, None, order_count * F.col(name)) for name in NUMERIC_TERMS]
    amounts += [(name, F.col(name), order_count) for name in CATEGORICAL_TERMS]
    amounts += [
        ("all", None, order_count),
        ("late", None, order_count * F.col("is_late")),
    ]
    unpivoted_df = training_df.select(stack_rows(["term", "level", "amount"], amounts))
    total_rows = unpivoted_df.groupBy("term", "level").sum("amount").collect()
    totals = {(term, level): total for term, level, total in total_rows}
    n_orders, n_late = (totals.get((name, None), 0) for name in ("all", "late"))
    levels = {
        name: sorted(
            level for term, level in totals if term == name and level is not None
        )
        for name in CATEGORICAL_TERMS
    }
    initial_coefs = [
        Coefficient(
            term.factor, name, level, totals.get((name, level), 0) / max(n_orders, 1)
        )
        for name, term in TERMS.items()
        for level in levels.get(name, [None])
    ]

    # Add one pseudo-observation per label (an average order with weight 0.5), so that the fit stays
    # defined when one or both labels are missing.
    term_means = [coef.mean for coef in initial_coefs[: len(NUMERIC_TERMS)]] + [
        None
    ] * len(levels)
    prior_df = create_literal_df(
        training_df.sparkSession,
        training_df.schema,
        [(y, *term_means, 0.5) for y in (0, 1)],
    )
    regression = Regression(
        "is_late", "orders", list(NUMERIC_TERMS), levels, PRIOR_PRECISION
    )
    initial_intercept = math.log((n_late + 0.5) / (n_orders - n_late + 0.5))
    intercept, *weights = regression.fit(
        training_df.union(prior_df), initial_intercept, max_iterations
    )
    fitted_coefs = [
        coef._replace(weight=w) for coef, w in zip(initial_coefs, weights, strict=True)
    ]
    return LateRiskModel(
        intercept + sum(coef.mean * coef.weight for coef in fitted_coefs), fitted_coefs
    )


def _centred_effect(value: Column, coefficients: Sequence[Coefficient]) -> Column:
    mean_effect = sum(coef.mean * coef.weight for coef in coefficients)
    if coefficients[0].level is None:
        return value * coefficients[0].weight - mean_effect
    return (
        level_effect(value, {coef.level: coef.weight for coef in coefficients})
        - mean_effect
    )
