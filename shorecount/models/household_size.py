"""Predict persons per housing unit from the age of a block group's homes."""

import numpy as np
from pyspark.sql import DataFrame

from shorecount.domain import BASE_YEAR, COUNTED_VINTAGES
from shorecount.functions.templates import expand_template
from shorecount.models.regression import cross_fit, least_squares, predict, with_fold
from shorecount.operators.population.census import household_size
from shorecount.operators.population.vintages import with_stock
from shorecount.session import checkpoint


def predict_household_size(block_groups: DataFrame) -> DataFrame:
    """Return ``geoid, fold, pphu, predicted`` for fully surveyed ``build_block_groups`` rows.

    The model fits one household size per vintage and weights these by the block group's vintage
    shares. Block groups without a census household size also get a prediction.
    """
    total_col = f"stock_{BASE_YEAR}"
    features_df = checkpoint(
        with_fold(household_size(with_stock(block_groups)))
        .filter(f"{total_col} > 0")
        .selectExpr(
            "geoid",
            "fold",
            "pphu",
            *expand_template(
                "estimate_{vintage} / " + total_col + " AS {vintage}",
                vintage=COUNTED_VINTAGES,
            ),
        )
    )
    coefficients = cross_fit(
        features_df, COUNTED_VINTAGES, "pphu", _solve_with_shrinkage
    )
    return features_df.withColumn("coefficients", coefficients).selectExpr(
        "geoid", "fold", "pphu", f"{predict(COUNTED_VINTAGES)} AS predicted"
    )


def _solve_with_shrinkage(
    gram: np.ndarray, moment: np.ndarray, count: int
) -> np.ndarray:
    """Fit with one pseudo-observation of the mean size per vintage, to stabilise rare vintages."""
    mean_size = moment.sum() / count
    return least_squares(gram + np.eye(len(moment)), moment + mean_size, count)
