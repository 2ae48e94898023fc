"""Extrapolate block group population trends and scale them to county projections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shorecount.domain import BASE_YEAR, CENSUS_YEARS
from shorecount.functions.numeric import least_squares_slope
from shorecount.functions.templates import for_each
from shorecount.operators.population.backcast import unpivot_years
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import union_all
from shorecount.session import checkpoint


def project(
    estimates: DataFrame,
    controls: DataFrame,
    years: Sequence[int] = CENSUS_YEARS,
    keep: Sequence[str] = (),
    checkpointed: bool = False,
) -> DataFrame:
    """Return ``geoid, fips, year, trend, population`` for each future year with a county control.

    The trend is fitted to the backcast ``estimates`` for ``years`` and extrapolated from the latest
    year. Growth is linear; decline is exponential so that population never goes negative.
    ``keep`` lists extra columns of ``estimates`` to pass through. The fitted trends are read twice,
    so they are checkpointed here unless the caller has already ``checkpointed`` the estimates.
    """
    base_year = max(years)
    log_estimates = estimates.select(
        "*", *for_each("ln(population_{year}) AS log_{year}", year=years)
    )
    trend_params = log_estimates.select(
        "geoid",
        "fips",
        *keep,
        col(f"population_{base_year}").alias("base"),
        least_squares_slope({year: f"population_{year}" for year in years}).alias(
            "slope"
        ),
        least_squares_slope({year: f"log_{year}" for year in years}).alias("rate"),
    )
    horizon_sql = f"(year - {base_year})"
    trend = expr(
        f"if(slope >= 0, base + slope * {horizon_sql}, base * exp(rate * {horizon_sql}))"
    )
    trend_params = trend_params if checkpointed else checkpoint(trend_params)
    return controlled_trends(trend_params, controls, trend, base_year).selectExpr(
        "geoid", "fips", "year", "trend", "trend * scale AS population", *keep
    )


def controlled_trends(
    units: DataFrame, controls: DataFrame, trend: Column, base_year: int = BASE_YEAR
) -> DataFrame:
    """Evaluate each block group's ``trend`` for each of its county's projection years.

    ``scale`` is the factor that makes a county-year's trends sum to its control total. The trend is
    evaluated twice, for the sums and for the output, to avoid shuffling the per-year rows.
    Checkpoint ``units`` before calling.
    """

    def evaluate_trend(county_years: DataFrame) -> DataFrame:
        return join_parent(units, county_years, ["fips"], "inner").withColumn(
            "trend", trend
        )

    future_controls = controls.filter(col("year") > base_year).withColumnRenamed(
        "population", "control"
    )
    scale = expr("try_divide(max(control), sum(trend)) AS scale")
    return evaluate_trend(
        evaluate_trend(future_controls).groupBy("fips", "year").agg(scale)
    )


def population_series(estimates: DataFrame, controls: DataFrame) -> DataFrame:
    """Union a checkpointed backcast with its projection and add each year's ``basis``."""
    projected = project(estimates, controls, checkpointed=True)
    combined = union_all(unpivot_years(estimates, "housing", "population"), projected)
    return with_basis(combined).select(
        "geoid", "fips", "year", "basis", "housing", "population"
    )


def with_basis(rows: DataFrame) -> DataFrame:
    """Add ``basis``, the source of each year's population: backcast, census or projection."""
    basis_sql = f"""
        CASE WHEN year < {BASE_YEAR} THEN 'backcast'
             WHEN year = {BASE_YEAR} THEN 'census'
             ELSE 'projection' END
    """
    return rows.withColumn("basis", expr(basis_sql))
