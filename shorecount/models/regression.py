"""Cross-validated least squares in one pass over the data.

Spark sums the feature cross-products per fold. Each fold's model is then solved from the sums of
the other folds, so no row is ever predicted by a model trained on its own tract.
"""

from collections.abc import Callable, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shorecount.domain import AREA_WIDTHS
from shorecount.functions.templates import (
    array_from_template,
    literal,
    sum_from_template,
)

FOLDS = 5

# Solves for coefficients, given X'X, X'y and the number of rows.
Solver = Callable[[np.ndarray, np.ndarray, int], np.ndarray]


def with_fold(df: DataFrame) -> DataFrame:
    """Assign a ``fold`` by tract, since neighbouring block groups are correlated."""
    code_point_sum = sum_from_template(
        "ascii(substr(geoid, {at}, 1))", at=range(1, AREA_WIDTHS["tract"] + 1)
    )
    return df.withColumn("fold", expr(f"{code_point_sum} % {FOLDS}"))


def least_squares(gram: np.ndarray, moment: np.ndarray, count: int) -> np.ndarray:
    """Solve ordinary least squares, choosing the minimum-norm solution if there are several."""
    return np.linalg.lstsq(gram, moment, rcond=1e-12)[0]


def ridge(gram: np.ndarray, moment: np.ndarray, count: int) -> np.ndarray:
    """Solve ridge regression with a penalty weighted as one row, to stabilise small samples."""
    return least_squares(gram + np.diag(np.diag(gram)) / count, moment, count)


def non_negative(gram: np.ndarray, moment: np.ndarray, count: int) -> np.ndarray:
    """Solve non-negative least squares by exhaustive subset search. Only suits a few features."""
    candidates = [np.zeros(len(moment))]
    for size in range(1, len(moment) + 1):
        for subset in map(list, combinations(range(len(moment)), size)):
            coefficients = np.zeros(len(moment))
            coefficients[subset] = least_squares(
                gram[np.ix_(subset, subset)], moment[subset], count
            )
            if (coefficients >= 0).all():
                candidates.append(coefficients)
    return min(candidates, key=lambda beta: beta @ gram @ beta - 2 * beta @ moment)


def cross_fit(
    df: DataFrame, features: Sequence[str], target: str, solver: Solver
) -> Column:
    """Return an array column of out-of-fold coefficients; null if no other fold has training rows.

    Features and target are SQL expressions. Rows where any of them is null are excluded from
    training.
    """
    terms = np.array([f"double({term})" for term in (*features, target)])
    row_idx, col_idx = np.triu_indices(len(terms))
    fold_stats = (
        df.filter(" AND ".join(f"{term} IS NOT NULL" for term in terms))
        .groupBy("fold")
        .agg(
            F.count("*").alias("examples"),
            array_from_template(
                "sum({a} * {b})", a=terms[row_idx], b=terms[col_idx]
            ).alias("products"),
        )
        .collect()
    )
    coefficient_exprs = []
    for fold in range(FOLDS):
        train_stats = sorted(row for row in fold_stats if row.fold != fold)
        if not train_stats:
            coefficient_exprs.append("CAST(NULL AS array<double>)")
            continue
        products = np.zeros((len(terms), len(terms)))
        products[row_idx, col_idx] = products[col_idx, row_idx] = np.sum(
            [row.products for row in train_stats], axis=0
        )
        coefficients = solver(
            products[:-1, :-1],
            products[:-1, -1],
            sum(row.examples for row in train_stats),
        )
        coefficient_exprs.append(f"array({', '.join(map(literal, coefficients))})")
    return array_from_template("{array}", array=coefficient_exprs)[col("fold")]


def predict(features: Sequence[str]) -> str:
    """Return SQL for the dot product of the features and the ``coefficients`` array column."""
    return sum_from_template(
        "coefficients[{at}] * ({feature})", at=range(len(features)), feature=features
    )
