"""Logistic regression with a normal prior, fitted with Newton's method.

Spark ML's quasi-Newton solver needs many dozens of passes for collinear terms, and its Newton
solver limits the number of levels. Here each pass is a single aggregation that computes the loss,
gradient and Hessian per combination of levels, and a few passes are enough. The data collected to
the driver scales with the number of levels, like the model itself, and not with the row count.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from order_insights.errors import ConvergenceError

# The fit has converged once a step's predicted relative loss reduction is within this tolerance.
TOLERANCE = 1e-6


@dataclass(frozen=True)
class Regression:
    """Logistic regression of the 0/1 column ``label`` on ``numeric`` and categorical columns.

    ``weight`` is the sample weight column, and ``levels`` maps categorical columns to their levels.
    The coefficients are the intercept, one per numeric column, and one per non-null level. All but
    the intercept have a zero-mean prior with the given ``precision``. Put the highest-cardinality
    column last, as the cost is only linear in the number of levels of the last column.
    """

    label: str
    weight: str
    numeric: Sequence[str]
    levels: Mapping[str, Sequence[str]]
    precision: float

    def fit(
        self, df: DataFrame, initial_intercept: float, max_iterations: int
    ) -> list[float]:
        """Return the MAP coefficients, starting from ``initial_intercept`` and zero weights."""
        coefficients = np.zeros(self._bounds[-1])
        coefficients[0] = initial_intercept
        best_loss = np.inf
        step = np.zeros_like(coefficients)
        for _ in range(max_iterations):
            loss, gradient, next_step = self._examine(df, coefficients - step)
            if loss > best_loss:
                step /= 2
                continue
            coefficients = coefficients - step
            best_loss = loss
            step = next_step
            if gradient @ step / 2 <= TOLERANCE * loss:
                return (coefficients - step).tolist()
        raise ConvergenceError(
            f"The model has not converged after {max_iterations} iterations"
        )

    @property
    def _bounds(self) -> np.ndarray:
        """The start offset of each categorical column's coefficients, then the total length."""
        return np.cumsum([1 + len(self.numeric), *map(len, self.levels.values())])

    def _examine(
        self, df: DataFrame, coefficients: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the loss and gradient at ``coefficients``, and the Newton step to subtract."""
        offsets = self._bounds
        n_numeric_terms = 1 + len(self.numeric)
        n_dense = offsets[-2] if self.levels else n_numeric_terms
        prior_precision = np.r_[0, np.full(len(coefficients) - 1, self.precision)]
        gradient = prior_precision * coefficients
        diagonal = prior_precision.copy()
        loss = gradient @ coefficients / 2
        hessian_cols = np.zeros((len(coefficients), n_dense))
        level_indices = [
            {level: index for index, level in enumerate(levels, start)}
            for start, levels in zip(offsets, self.levels.values())
        ]
        for *levels, term_index, group_loss, group_gradient, hessian_row in self._sums(
            df, coefficients
        ):
            gradient[term_index] += group_gradient
            hessian_cols[term_index, :n_numeric_terms] += hessian_row
            # Within a group, the indicator of each active level equals the intercept term.
            if term_index == 0:
                loss += group_loss
                active_indices = [
                    lookup[level]
                    for lookup, level in zip(level_indices, levels)
                    if level in lookup
                ]
                gradient[active_indices] += group_gradient
                diagonal[active_indices] += hessian_row[0]
                hessian_cols[active_indices, :n_numeric_terms] += hessian_row
                for i, index in enumerate(active_indices):
                    hessian_cols[index, active_indices[:i]] += hessian_row[0]
        return loss, gradient, _solve(hessian_cols, diagonal, gradient)

    def _sums(self, df: DataFrame, coefficients: np.ndarray) -> list:
        """Collect the loss, gradient and Hessian row per combination of levels and numeric term."""
        numeric_coefs, *categorical_coefs, _ = (
            part.tolist() for part in np.split(coefficients, self._bounds)
        )
        terms = ["1d", *self.numeric]
        values_sql = f"array({', '.join(terms)})"
        # An array keeps the weights out of Spark's generated code, so every pass can reuse that code.
        weights_sql = f"array({', '.join(f'{weight!r}d' for weight in numeric_coefs)})"
        products_sql = f"zip_with({values_sql}, {weights_sql}, (a, b) -> a * b)"
        log_odds = F.expr(f"aggregate({products_sql}, 0d, (a, b) -> a + b)")
        for (name, levels), level_coefs in zip(self.levels.items(), categorical_coefs):
            log_odds += level_effect(F.col(name), dict(zip(levels, level_coefs)))
        scored_df = df.withColumn("_odds", log_odds).selectExpr(
            "*",
            "1 / (1 + exp(-_odds)) AS _chance",
            f"greatest(_odds, 0) + log1p(exp(-abs(_odds))) - {self.label} * _odds AS _loss",
        )
        exploded_df = scored_df.selectExpr(
            "*", f"posexplode({values_sql}) AS (_term, _value)"
        )
        hessian_factor_sql = f"{self.weight} * _chance * (1 - _chance) * _value"
        sums_df = exploded_df.groupBy(*self.levels, "_term").agg(
            F.expr(f"sum({self.weight} * _loss) AS loss"),
            F.expr(f"sum({self.weight} * (_chance - {self.label}) * _value) AS slope"),
            F.expr(
                f"array({', '.join(f'sum({hessian_factor_sql} * {term})' for term in terms)}) AS curvature"
            ),
        )
        return sums_df.collect()


def level_effect(value: Column, effects: Mapping[str, float]) -> Column:
    """Look up the effect of the level ``value``, defaulting to zero for null or unseen levels."""
    if not effects:
        return F.lit(0.0)
    effect_map = F.from_json(F.lit(json.dumps(effects)), "map<string, double>")
    return F.coalesce(F.try_element_at(effect_map, value), F.lit(0.0))


def _solve(
    hessian_cols: np.ndarray, diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve a symmetric linear system using the Schur complement.

    The matrix is ``diagonal`` plus a symmetric matrix whose lower triangle is nonzero only in its
    leading columns, ``hessian_cols``.
    """
    n_dense = hessian_cols.shape[1]
    top_left = np.tril(hessian_cols[:n_dense])
    bottom_left = hessian_cols[n_dense:]
    scaled_top_right = bottom_left.T / diagonal[n_dense:]
    schur_complement = (
        top_left
        + np.tril(top_left, -1).T
        + np.diag(diagonal[:n_dense])
        - scaled_top_right @ bottom_left
    )
    dense_solution = np.linalg.solve(
        schur_complement, rhs[:n_dense] - scaled_top_right @ rhs[n_dense:]
    )
    return np.r_[
        dense_solution,
        (rhs[n_dense:] - bottom_left @ dense_solution) / diagonal[n_dense:],
    ]
