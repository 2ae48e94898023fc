"""Base-year census counts by block group and census totals by county."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shorecount.domain import BASE_YEAR, CENSUS_VARIABLES, CENSUS_YEARS, TOTAL_COLUMNS
from shorecount.functions.numeric import safe_ratio
from shorecount.functions.templates import for_each
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import LongTable, to_long, to_wide


def long_census(census_long: DataFrame) -> LongTable:
    """Wrap census data in a ``LongTable`` that pivots to ``housing, population, group_quarters``."""
    return LongTable(census_long, "counted", CENSUS_VARIABLES, {"value": "{label}"})


def census_units(census_long: DataFrame) -> DataFrame:
    """Pivot to one row per block group: ``geoid, fips, housing, population, group_quarters``."""
    return to_wide(long_census(census_long)).drop("counted")


def counted_population(census_long: DataFrame) -> DataFrame:
    """Filter to the population variable and return ``geoid, fips, population`` per block group."""
    population_vars = {
        code: name for code, name in CENSUS_VARIABLES.items() if name == "population"
    }
    population_long = census_long.filter(col("variable").isin(*population_vars))
    return to_wide(
        LongTable(population_long, "counted", population_vars, {"value": "{label}"})
    ).drop("counted")


def household_size(census: DataFrame, prefix: str = "") -> DataFrame:
    """Add ``pphu`` (persons per housing unit), excluding the group quarters population.

    ``prefix`` applies to both the input and output column names.
    """
    household_population = expr(f"{prefix}population - {prefix}group_quarters")
    return census.withColumn(
        f"{prefix}pphu", safe_ratio(household_population, f"{prefix}housing")
    )


def county_totals(county_history: DataFrame) -> DataFrame:
    """Select ``h1940`` to ``p2010`` for each county, filling missing totals with 0."""
    return county_history.select("fips", *TOTAL_COLUMNS).fillna(0.0)


def totals_by_year(totals: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot county totals to ``fips, year, housing, population``, followed by ``extra_cols``."""
    long_df = to_long(
        totals,
        ["fips", *extra_cols],
        {"year": CENSUS_YEARS},
        housing="h{year}",
        population="p{year}",
    )
    return long_df.select("fips", "year", "housing", "population", *extra_cols)


def totals_from_rows(long_df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Pivot county totals to wide format for ``years``; the inverse of ``totals_by_year``.

    Null totals become 0, and years with no row are null. Conflicting rows fail the job.
    """
    min_template, max_template = (
        agg + "(nvl({name}, 0)) FILTER (WHERE year = {year})" for agg in ("min", "max")
    )
    error_sql = "raise_error(concat('conflicting totals for county ', fips))"
    pivot_exprs = for_each(
        f"if({min_template} != {max_template}, {error_sql}, {min_template}) AS {{name[0]}}{{year}}",
        name=[name for name in ("housing", "population") for _ in years],
        year=[*years, *years],
    )
    return long_df.groupBy("fips").agg(*pivot_exprs)


def county_household_size(totals: DataFrame) -> DataFrame:
    """Compute persons per housing unit by county and census year, including group quarters."""
    return totals_by_year(totals).withColumn(
        "pphu", safe_ratio("population", "housing")
    )


def relative_household_size(
    census: DataFrame, totals: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute the ratio of block group to county persons per housing unit in the base year."""
    county_pphu = safe_ratio(f"p{base_year}", f"h{base_year}").alias("county_pphu")
    household_sizes = join_parent(
        household_size(census), totals.select("fips", county_pphu), ["fips"]
    )
    return household_sizes.select(
        "geoid",
        "fips",
        "pphu",
        "county_pphu",
        safe_ratio("pphu", "county_pphu").alias("ratio"),
    )
