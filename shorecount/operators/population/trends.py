"""Geographic rollups and decade-over-decade growth of the back-cast population."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from shorecount.domain import CENSUS_YEARS
from shorecount.functions.numeric import snap_to_zero
from shorecount.functions.templates import for_each
from shorecount.operators.tables.reshape import roll_up, to_long


def population_rollup(estimates: DataFrame) -> DataFrame:
    """Roll up population and missing block groups to tract, county, state and nation per census."""
    areas = roll_up(
        estimates,
        ["tract", "county", "state"],
        [],
        count("*").alias("units"),
        *for_each("count(population_{year}) AS known_{year}", year=CENSUS_YEARS),
        *for_each("sum(population_{year}) AS people_{year}", year=CENSUS_YEARS),
    )
    return to_long(
        areas,
        ["area_type", "area_code"],
        {"year": CENSUS_YEARS},
        units="units",
        missing_units="units - known_{year}",
        population="people_{year}",
    )


def population_growth(estimates: DataFrame) -> DataFrame:
    """Compute each block group's growth between censuses and its share of the county population."""
    decades = to_long(
        estimates,
        ["geoid", "fips"],
        {"year": CENSUS_YEARS[1:], "start": CENSUS_YEARS[:-1]},
        population="population_{year}",
        earlier="population_{start}",
        county_population="county_population_{year}",
    )
    return decades.withColumn(
        "growth", snap_to_zero(expr("population - earlier"))
    ).selectExpr(
        "geoid",
        "fips",
        "year",
        "population",
        "growth",
        "try_divide(100 * growth, earlier) AS growth_pct",
        "try_divide(population, county_population) AS county_share",
    )
