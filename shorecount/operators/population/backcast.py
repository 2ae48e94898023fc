"""Backcast block group housing and population to past census years from current housing vintages.

For a block group whose county had ``h`` housing units and population ``p`` in a census year::

    housing    = stock * h / (the county's stock)
    seed       = housing * (p / h) * pphu / (the county's pphu in the base year)
    population = seed * p / (the county's sum of seeds)

Only ``stock`` and ``pphu`` vary within a county. Every other factor, including the sum of seeds,
is derived from two county sums per census year. Both scaling steps therefore share one aggregation
and one join on a table with one row per block group.
"""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shorecount.domain import BASE_YEAR, CENSUS_YEARS
from shorecount.functions.aggregates import sum_strict
from shorecount.functions.numeric import safe_ratio
from shorecount.functions.templates import for_each
from shorecount.operators.population.census import long_census, household_size
from shorecount.operators.population.vintages import (
    POINT_ESTIMATE,
    UPPER_ESTIMATE,
    long_survey,
    with_stock,
)
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import to_long, to_wide

# Backcast variants, mapping each column suffix to the housing estimate used as input.
POINT = {"": POINT_ESTIMATE}
UPPER = {"": UPPER_ESTIMATE}
POINT_AND_UPPER = {"": POINT_ESTIMATE, "_moe": UPPER_ESTIMATE}


@dataclass(frozen=True)
class SourcePrefixes:
    """Column prefixes that select a variant's inputs when rows hold multiple editions of a source."""

    survey: str = ""
    census: str = ""
    totals: str = ""


def build_block_groups(
    survey: DataFrame, census_long: DataFrame, margins: bool = False
) -> DataFrame:
    """Pivot the long survey and census tables to one row per block group found in either."""
    return to_wide(long_survey(survey, margins), long_census(census_long))


def backcast(
    units: DataFrame,
    totals: DataFrame,
    variants: Mapping[str, str] = POINT,
    years: Sequence[int] = CENSUS_YEARS,
    base_year: int = BASE_YEAR,
    editions: Mapping[str, SourcePrefixes] | None = None,
) -> DataFrame:
    """Add backcast columns to the output of ``build_block_groups``, using ``county_totals``.

    Each step adds ``<step>_<year>`` columns: ``stock``, ``county_stock``, ``housing``, ``seed``,
    ``population`` and ``county_population``. Spark prunes any that are unused downstream.
    The base-year population is the unscaled census count. Undefined values are null.
    All variants share a single join, even if they use different source ``editions``.
    """
    editions = editions or dict.fromkeys(variants, SourcePrefixes())
    backcast_years = [year for year in years if year != base_year]
    agg_exprs = []
    for census_prefix in sorted({prefixes.census for prefixes in editions.values()}):
        units = household_size(units, census_prefix)
        agg_exprs.append(
            F.sum(f"{census_prefix}population").alias(f"{census_prefix}county_count")
        )
    weight_template = "stock{at} * {census}pphu"
    for suffix, prefixes in editions.items():
        units = with_stock(units, variants[suffix], f"stock{suffix}", years)
        agg_exprs += _county_stocks(suffix, years, prefixes)
        agg_exprs += _per_year_columns(
            "sum(" + weight_template + ") AS county_weight{at}",
            suffix,
            backcast_years,
            prefixes,
        )

    counties = units.groupBy("fips").agg(*agg_exprs).join(totals, "fips", "left")
    for suffix, prefixes in editions.items():
        counties = _with_factors(counties, suffix, years, prefixes)
        counties = _with_population_rates(
            counties, suffix, backcast_years, base_year, prefixes
        )

    estimates = join_parent(units, counties, ["fips"])
    for suffix, prefixes in editions.items():
        estimates = estimates.select(
            "*",
            *_per_year_columns("stock{at} * factor{at} AS housing{at}", suffix, years),
            *_per_year_columns(
                weight_template + " * seed_rate{at} AS seed{at}",
                suffix,
                backcast_years,
                prefixes,
            ),
            *_per_year_columns(
                weight_template + " * raked_rate{at} AS population{at}",
                suffix,
                backcast_years,
                prefixes,
            ),
            *_per_year_columns(
                "{census}population AS population{at}", suffix, [base_year], prefixes
            ),
        )
    return estimates


def unpivot_years(
    wide_df: DataFrame, *measures: str, years: Sequence[int] = CENSUS_YEARS
) -> DataFrame:
    """Unpivot ``<measure>_<year>`` columns into rows of ``geoid, fips, year, *measures``."""
    column_templates = {measure: measure + "_{year}" for measure in measures}
    return to_long(wide_df, ["geoid", "fips"], {"year": years}, **column_templates)


def to_published_layout(estimates: DataFrame) -> DataFrame:
    """Convert to the published file's schema: ``geoid, fips, p1940fin`` to ``p2010fin``."""
    return estimates.select(
        "geoid", "fips", *_per_year_columns("population{at} AS p{year}fin")
    )


def implied_household_size(estimates: DataFrame) -> DataFrame:
    """Compute the backcast's implied persons per housing unit by block group and census year."""
    long_df = unpivot_years(estimates, "population", "housing")
    return long_df.withColumn("pphu", safe_ratio("population", "housing"))


def housing_factors(surveyed_housing: DataFrame, totals: DataFrame) -> DataFrame:
    """Compute the factors that scale each surveyed county's stock to its census housing counts."""
    return to_long(
        _county_factors(with_stock(surveyed_housing), totals),
        ["fips"],
        {"year": CENSUS_YEARS},
        county_stock="county_stock_{year}",
        control_housing="h{year}",
        factor="factor_{year}",
    )


def housing_backcast(surveyed_housing: DataFrame, totals: DataFrame) -> DataFrame:
    """Backcast ``survey_units`` housing by census year. Unlike population, it needs no base-year count."""
    stocks = with_stock(surveyed_housing)
    stocks_with_factors = join_parent(stocks, _county_factors(stocks, totals), ["fips"])
    return to_long(
        stocks_with_factors,
        ["geoid", "fips"],
        {"year": CENSUS_YEARS},
        housing="stock_{year} * factor_{year}",
    )


def _per_year_columns(
    template: str,
    suffix: str = "",
    years: Sequence[int] = CENSUS_YEARS,
    prefixes: SourcePrefixes = SourcePrefixes(),
) -> list[Column]:
    """Expand ``template`` into one column per year, replacing ``{at}`` with ``<suffix>_<year>``.

    ``{census}`` and ``{totals}`` are replaced with the corresponding source prefixes.
    """
    prefix_args = {
        source: [prefix] * len(years) for source, prefix in asdict(prefixes).items()
    }
    return for_each(
        template, year=years, at=[f"{suffix}_{year}" for year in years], **prefix_args
    )


def _county_stocks(
    suffix: str = "",
    years: Sequence[int] = CENSUS_YEARS,
    prefixes: SourcePrefixes = SourcePrefixes(),
) -> list[Column]:
    """Build yearly stock sums over surveyed block groups; a null in any of them makes the sum null."""
    stock_cols = [f"stock{suffix}_{year}" for year in years]
    surveyed_col = f"{prefixes.survey}surveyed"
    return [
        sum_strict(name, where=surveyed_col).alias(f"county_{name}")
        for name in stock_cols
    ]


def _with_factors(
    counties: DataFrame,
    suffix: str = "",
    years: Sequence[int] = CENSUS_YEARS,
    prefixes: SourcePrefixes = SourcePrefixes(),
) -> DataFrame:
    factor_template = "try_divide({totals}h{year}, county_stock{at}) AS factor{at}"
    return counties.select(
        "*", *_per_year_columns(factor_template, suffix, years, prefixes)
    )


def _county_factors(stocks: DataFrame, totals: DataFrame) -> DataFrame:
    return _with_factors(
        stocks.groupBy("fips").agg(*_county_stocks()).join(totals, "fips", "left")
    )


def _with_population_rates(
    counties: DataFrame,
    suffix: str,
    backcast_years: Sequence[int],
    base_year: int,
    prefixes: SourcePrefixes,
) -> DataFrame:
    """Add population per unit of ``stock * pphu``, before and after raking to the county total."""
    base_pphu = safe_ratio(
        f"{prefixes.totals}p{base_year}", f"{prefixes.totals}h{base_year}"
    )
    counties = counties.withColumn("county_pphu", base_pphu)
    for template in (
        "factor{at} * try_divide(try_divide({totals}p{year}, {totals}h{year}), county_pphu)"
        " AS seed_rate{at}",
        "seed_rate{at} * try_divide({totals}p{year}, seed_rate{at} * county_weight{at})"
        " AS raked_rate{at}",
        "raked_rate{at} * county_weight{at} AS county_population{at}",
    ):
        counties = counties.select(
            "*", *_per_year_columns(template, suffix, backcast_years, prefixes)
        )
    base_population = col(f"{prefixes.census}county_count")
    return counties.withColumn(
        f"county_population{suffix}_{base_year}", base_population
    )
