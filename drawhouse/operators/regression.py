"""Single-pass ordinary least squares regression.

Spark computes the Gram matrix of the terms, and only that small system is solved on the driver.
Unlike MLlib's solver, this one detects the terms collinear with earlier ones and drops only those.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from drawhouse.functions.literals import literal
from drawhouse.operators.frames import evaluate_once, aggregate_by

# A column is collinear if other columns leave at most this share of its sum of squares unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model. Terms dropped from the fit have a coefficient of None."""

    terms: Mapping[str, str]
    coefficients: Mapping[str, float | None]
    row_qtty: int
    r_squared: float | None

    def prediction(self) -> str:
        """Return a SQL expression for the fitted value."""
        products = (
            f"{literal(coefficient or 0.0)} * cast({self.terms[name]} AS double)"
            for name, coefficient in self.coefficients.items()
        )
        return f"({' + '.join(products)})"


def fit_least_squares(
    df: DataFrame, target: str, terms: Mapping[str, str]
) -> LinearModel:
    """Regress `target` on an intercept and the named SQL expressions. All must be non-null."""
    terms = {"intercept": "1", **terms}
    gram = _compute_gram_matrix(df, [*terms.values(), target])

    def regress(col_index: int, predictors: list[int]) -> tuple[np.ndarray, float]:
        weights = np.linalg.solve(
            gram[np.ix_(predictors, predictors)], gram[predictors, col_index]
        )
        return (
            weights,
            gram[col_index, col_index] - weights @ gram[predictors, col_index],
        )

    def is_linearly_independent(col_index: int, predictors: list[int]) -> bool:
        return (
            regress(col_index, predictors)[1]
            > _COLLINEARITY_TOLERANCE * gram[col_index, col_index]
        )

    selected_indices: list[int] = []
    for col_index in range(len(terms)):
        if is_linearly_independent(col_index, selected_indices):
            selected_indices.append(col_index)

    weights, rss = regress(len(terms), selected_indices)
    weights_by_index = dict(zip(selected_indices, weights.tolist()))
    r_squared = None
    if is_linearly_independent(len(terms), selected_indices[:1]):
        r_squared = float(
            1 - max(rss, 0) / regress(len(terms), selected_indices[:1])[1]
        )
    coefficients = {
        name: weights_by_index.get(col_index) for col_index, name in enumerate(terms)
    }
    return LinearModel(terms, coefficients, int(gram[0, 0]), r_squared)


def _compute_gram_matrix(df: DataFrame, columns: list[str]) -> np.ndarray:
    vector_expr = (
        f"array({', '.join(f'cast({column} AS double)' for column in columns)})"
    )
    vectors_df = evaluate_once(df, vector=vector_expr)
    entries_df = vectors_df.selectExpr("vector", "posexplode(vector) AS (i, x)")
    sum_exprs = ", ".join(f"sum(x * vector[{j}])" for j in range(len(columns)))
    gram = np.zeros((len(columns), len(columns)))
    for row in aggregate_by(entries_df, "i", products=f"array({sum_exprs})").collect():
        gram[row.i] = row.products
    return gram
