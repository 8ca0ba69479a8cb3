"""Explain late-delivery risk with odds ratios and per-factor contributions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.modeling.model import FACTORS, LateRiskModel
from order_insights.operators.shaping import create_literal_df
from order_insights.sources.storage import materialize, releases_scratch


@releases_scratch
def odds_ratios(
    history: DataFrame, inputs: Sequence[str], penalty: float = 0.005
) -> DataFrame:
    """Compute the late-delivery odds ratio for a one-standard-deviation increase in each feature.

    The logistic regression minimises mean log loss plus ``penalty`` times the squared L2 norm of
    the coefficients. Nulls are treated as 0. The result is empty unless both classes are present.
    """
    spark = history.sparkSession
    schema = "term string, odds_ratio double"
    feature_cols = [
        F.zeroifnull(F.col(name).cast("double")).alias(name) for name in inputs
    ]
    train_df = materialize(history.select("is_late", *feature_cols))
    late_rate, means, stddevs = train_df.agg(
        F.avg("is_late"),
        F.array(*map(F.avg, inputs)),
        F.array(*map(F.stddev_samp, inputs)),
    ).first()
    if late_rate in (None, 0, 1):
        return create_literal_df(spark, schema)

    standardised = [
        (F.col(name) - mean) / stddev if 0 < stddev < math.inf else F.lit(0.0)
        for name, mean, stddev in zip(inputs, means, stddevs)
    ]
    # Double the penalty because Spark scales the L2 term by regParam / 2.
    estimator = LogisticRegression(
        labelCol="is_late", regParam=2 * penalty, standardization=False, tol=1e-10
    )
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(F.array(*standardised)))
    )
    coefficients = [*zip(inputs, model.coefficients), ("intercept", model.intercept)]
    return create_literal_df(
        spark, schema, [(term, math.exp(value)) for term, value in coefficients]
    )


def explain(orders: DataFrame, model: LateRiskModel) -> DataFrame:
    """Rank risk factors per order (``scope="order"``) and across orders (``scope="overall"``).

    Per order, ``contribution`` is the factor's effect on the log-odds of late delivery relative to
    the average training order. The model is additive, so contributions sum to the total log-odds
    difference. Overall, it is the factor's mean absolute contribution.
    """
    factor_cols = [col.alias(factor) for factor, col in model.contributions().items()]
    contributions = materialize(
        model.score(orders).select("order_id", "late_probability", *factor_cols)
    )
    overall = contributions.agg(
        F.lit(None).cast("string").alias("order_id"),
        F.avg("late_probability").alias("late_probability"),
        *(F.avg(F.abs(factor)).alias(factor) for factor in FACTORS),
    ).dropna(subset="late_probability")
    return _rank_contributions(contributions, "order").unionByName(
        _rank_contributions(overall, "overall")
    )


def _rank_contributions(contributions: DataFrame, scope: str) -> DataFrame:
    def build_factor_struct(factor: str) -> Column:
        return F.struct(
            F.col(factor).alias("contribution"), F.lit(factor).alias("factor")
        )

    sorted_factors = F.sort_array(
        F.array(*map(build_factor_struct, FACTORS)), asc=False
    )
    return contributions.select(
        "order_id",
        "late_probability",
        F.posexplode(sorted_factors).alias("place", "entry"),
    ).select(
        F.lit(scope).alias("scope"),
        "order_id",
        "late_probability",
        (F.col("place") + 1).alias("factor_rank"),
        "entry.factor",
        "entry.contribution",
    )
