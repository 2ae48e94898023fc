"""Flood exposure by scenario year, using historical and projected populations."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from shorecount.domain import BASE_YEAR, CENSUS_YEARS, PLANNING_LEVEL_FT, SCENARIOS
from shorecount.functions.templates import (
    case_from_template,
    for_each,
    expand_template,
    literal,
    sum_from_template,
)
from shorecount.operators.flooding.exposure import with_exposure
from shorecount.operators.flooding.layers import land_loss_share_sql
from shorecount.operators.tables.reshape import roll_up, to_long

Scenarios = Mapping[int, int]

_TIERS = ("inundated", "direct", "indirect")


def explode_scenarios(df: DataFrame, scenarios: Scenarios = SCENARIOS) -> DataFrame:
    """Explode each row into one row per scenario, adding ``year`` and ``level_ft``."""
    return to_long(
        df, ["*"], {"year": list(scenarios), "level_ft": list(scenarios.values())}
    )


def county_exposure(exposure: DataFrame, *extra_cols: str) -> DataFrame:
    """Sum ``extra_cols`` and the exposure tiers by county and year; all-null inputs sum to null."""
    sum_exprs = for_each("sum({name}) AS {name}", name=[*extra_cols, *_TIERS])
    return exposure.groupBy("fips", "year", "level_ft").agg(*sum_exprs)


def coast_rollup(exposure: DataFrame) -> DataFrame:
    """Roll up exposure tiers and grid/outline block group counts by county, state and nation."""
    return roll_up(
        exposure,
        ["county", "state"],
        ["year", "level_ft"],
        expr("count_if(gridded) AS grid_units"),
        expr("count_if(NOT gridded) AS outline_units"),
        *for_each("sum({tier}) AS {tier}", tier=_TIERS),
    )


def undercount_rollup(exposure: DataFrame) -> DataFrame:
    """Compute the share of exposed people missed by inundation alone, by county, state and nation.

    Block groups with any null tier are excluded so that all three tiers cover the same areas.
    """
    rollup = roll_up(
        exposure.dropna(subset=list(_TIERS)),
        ["county", "state"],
        ["year", "level_ft"],
        count("*").alias("units"),
        *for_each("sum({tier}) AS {tier}", tier=_TIERS),
    )
    return rollup.withColumn(
        "missed_share", expr("1 - try_divide(inundated, indirect)")
    )


def onset_years(
    coastal_units: DataFrame, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Find each block group's first scenario year of tidal flooding, any land loss and 50% loss."""

    def first_year_sql(level_template: str, condition: str) -> str:
        loss_exprs = [
            land_loss_share_sql(level_template.format(level=level_ft))
            for level_ft in scenarios.values()
        ]
        year_exprs = expand_template(
            "if({loss} " + condition + ", {year}, NULL)",
            loss=loss_exprs,
            year=scenarios,
        )
        return f"array_min(array({', '.join(year_exprs)}))"

    return coastal_units.selectExpr(
        "geoid",
        "fips",
        first_year_sql("try_add({level}, tide_ft)", "> 0") + " AS tidal_year",
        first_year_sql("{level}", "> 0") + " AS inundation_year",
        first_year_sql("{level}", ">= 0.5") + " AS half_lost_year",
    )


def historical_exposure(
    coastal_units: DataFrame, estimates: DataFrame, level_ft: int = PLANNING_LEVEL_FT
) -> DataFrame:
    """Compute the backcast population exposed to a fixed sea level rise, by county and census year."""
    populations = estimates.select(
        "geoid", *expand_template("population_{year}", year=CENSUS_YEARS)
    )
    long_df = to_long(
        coastal_units.join(populations, "geoid", "left"),
        ["fips", "dry_area", "tide_ft", f"{level_ft} AS level_ft"],
        {"year": CENSUS_YEARS},
        population="population_{year}",
    )
    return county_exposure(with_exposure(long_df), "population").drop("level_ft")


def projected_exposure(
    coastal_units: DataFrame, projections: DataFrame, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Compute county exposure using the projected population for each scenario year.

    ``coastal_units`` holds land area, tide and the census population, which is used for the base year.
    """
    scenario_df = with_projected_population(coastal_units, projections, scenarios)
    return county_exposure(with_exposure(scenario_df), "population")


def with_projected_population(
    coastal_units: DataFrame, projections: DataFrame, scenarios: Scenarios = SCENARIOS
) -> DataFrame:
    """Explode rows by scenario, replacing the census population with the year's interpolated value."""
    scenario_weights = [decade_weights(year) for year in scenarios]
    decades = sorted(set().union(*scenario_weights) - {BASE_YEAR})
    if decades:
        grouped = projections.filter(col("year").isin(decades)).groupBy("geoid")
        pivot_exprs = for_each(
            "max(population) FILTER (WHERE year = {year}) AS in_{year}", year=decades
        )
        coastal_units = coastal_units.join(grouped.agg(*pivot_exprs), "geoid", "left")
    weighted_sums = [
        sum_from_template(
            "{share} * in_{decade}",
            decade=weights,
            share=map(literal, weights.values()),
        )
        for weights in scenario_weights
    ]
    scenario_df = explode_scenarios(
        coastal_units.withColumnRenamed("population", f"in_{BASE_YEAR}"), scenarios
    )
    return scenario_df.withColumn(
        "population", case_from_template("{blend}", year=scenarios, blend=weighted_sums)
    )


def decade_weights(year: int) -> dict[int, float]:
    """Return linear interpolation weights for the decades on either side of ``year``."""
    decade, offset = year - year % 10, year % 10
    return (
        {decade: (10 - offset) / 10, decade + 10: offset / 10}
        if offset
        else {decade: 1.0}
    )
