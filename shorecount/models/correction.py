"""Residual correction for the backcast, trained on block groups with known historical counts.

Each feature is the change in the estimate from relaxing one backcast assumption. The model learns a
weight for each change, so without a training signal it leaves the backcast unchanged.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr

from shorecount.domain import BASE_YEAR, CENSUS_YEARS
from shorecount.functions.templates import (
    array_from_template,
    case_from_template,
    for_each,
    expand_template,
)
from shorecount.models.regression import cross_fit, predict, ridge, with_fold
from shorecount.operators.tables.joins import join_parent
from shorecount.session import checkpoint

# Alternatives to ``stock * pphu`` as weights for allocating a county's population.
_WEIGHTS = {
    # Census housing counts are more accurate than the survey's.
    "counted_homes": "counted_stock * pphu",
    # Historical household sizes varied less than today's, or followed a different pattern.
    "equal_households": "counted_stock",
    # Group quarters, such as barracks and dormitories, also had residents in the past.
    "with_quarters": "stock * pphu + group_quarters",
    # Some newer homes replaced older ones.
    "todays_people": "housing * pphu",
}

# Alternative estimates that are not raked to the county totals.
_UNRAKED = {
    "own_homes": "counted_stock * pphu",
    "own_count": f"backcast * try_divide(county_count, p{BASE_YEAR})",
}

_FEATURES = [*_WEIGHTS, *_UNRAKED]


def cross_validate_correction(
    estimates: DataFrame, observed_counts: DataFrame
) -> DataFrame:
    """Return out-of-fold predictions as ``geoid, year, fold, observed, backcast, corrected``."""
    observed = observed_counts.selectExpr(
        "geoid", "year", "population AS observed"
    ).dropna()
    block_groups = estimates.select(
        *(
            "geoid",
            "fips",
            "housing",
            "pphu",
            "group_quarters",
            "county_count",
            f"p{BASE_YEAR}",
        ),
        *expand_template("stock_{year}", year=CENSUS_YEARS),
        *expand_template("population_{year}", year=CENSUS_YEARS),
    )
    features_df = checkpoint(
        with_fold(_build_features(checkpoint(block_groups), observed))
    )
    coefficients = cross_fit(features_df, _FEATURES, "observed - backcast", ridge)
    corrected_expr = (
        f"greatest(backcast + nvl({predict(_FEATURES)}, 0), 0) AS corrected"
    )
    return features_df.withColumn("coefficients", coefficients).selectExpr(
        "geoid", "year", "fold", "observed", "backcast", corrected_expr
    )


def _build_features(estimates: DataFrame, observed: DataFrame) -> DataFrame:
    estimates_by_year = estimates.withColumn(
        "year", explode(array_from_template("{year}", year=CENSUS_YEARS))
    )
    county_rates = (
        _with_alternative_estimates(estimates_by_year)
        .groupBy("fips", "year")
        .agg(
            *for_each(
                "try_divide(sum(backcast), sum({name})) AS {name}_rate", name=_WEIGHTS
            )
        )
    )
    labelled = _with_alternative_estimates(estimates.join(observed, "geoid"))
    return join_parent(labelled, county_rates, ["fips", "year"]).selectExpr(
        "geoid",
        "year",
        "observed",
        "backcast",
        *expand_template(
            "nvl({name} * {name}_rate - backcast, 0) AS {name}", name=_WEIGHTS
        ),
        *expand_template("nvl({name} - backcast, 0) AS {name}", name=_UNRAKED),
    )


def _with_alternative_estimates(df: DataFrame) -> DataFrame:
    """Add the ``backcast`` for each row's year, plus the alternative weights and estimates."""
    coverage = f"nvl(try_divide(housing, stock_{BASE_YEAR}), 1)"
    return (
        df.withColumn(
            "backcast", case_from_template("population_{year}", year=CENSUS_YEARS)
        )
        .filter("backcast IS NOT NULL")
        .withColumn("stock", case_from_template("stock_{year}", year=CENSUS_YEARS))
        .withColumn("counted_stock", expr(f"stock * {coverage}"))
        .withColumns(
            {name: expr(formula) for name, formula in (_WEIGHTS | _UNRAKED).items()}
        )
    )
