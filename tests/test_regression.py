"""Tests that the logistic regression fit satisfies the first-order optimality condition."""

import numpy as np
import pytest

from order_insights.modeling.regression import Regression
from tests.support import make_df

LEVELS = {"none": [], "few": ["a", "b"], "many": [str(level) for level in range(40)]}
ROW_SCHEMA = (
    "y int, n double, x double, twin double, none string, few string, many string"
)


@pytest.mark.parametrize("start", [0.0, 4.0], ids=["near", "overshooting"])
def test_penalised_loss_gradient_is_zero_at_fitted_coefficients(spark, start):
    rng = np.random.default_rng(0)
    x = rng.normal(size=600)
    weights = rng.integers(1, 9, 600).astype(float)
    few, many = (rng.choice([*LEVELS[name], None], 600) for name in ("few", "many"))
    labels = (rng.logistic(size=600) < x + (few == "a")).astype(int)
    columns = [labels, weights, x, x, np.full(600, None), few, many]
    df = make_df(spark, ROW_SCHEMA, list(zip(*(column.tolist() for column in columns))))
    coefs = np.array(
        Regression("y", "n", ["x", "twin"], LEVELS, 4.0).fit(df, start, 30)
    )

    indicators = [few == level for level in LEVELS["few"]]
    indicators += [many == level for level in LEVELS["many"]]
    design_matrix = np.column_stack([np.ones(600), x, x, *indicators])
    residuals = weights * (1 / (1 + np.exp(-design_matrix @ coefs)) - labels)
    np.testing.assert_allclose(
        design_matrix.T @ residuals + np.r_[0, 4 * coefs[1:]], 0, atol=0.01
    )
    assert coefs[1] == pytest.approx(coefs[2]) and 0.3 < coefs[1] < 0.8
