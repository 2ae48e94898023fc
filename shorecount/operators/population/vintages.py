"""Reshape and aggregate survey housing estimates by vintage (decade built)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from shorecount.domain import (
    CENSUS_YEARS,
    COUNTED_VINTAGES,
    NEWEST_VINTAGE,
    SURVEY_VARIABLES,
    TOTAL_VARIABLE,
    VINTAGES,
)
from shorecount.functions.aggregates import sum_skip_missing, sum_strict
from shorecount.functions.codes import parent_key, vintage_label
from shorecount.functions.templates import for_each, sum_from_template
from shorecount.operators.tables.reshape import LongTable, to_long, to_wide

# SQL templates for a vintage's housing estimate in a ``survey_units`` row.
POINT_ESTIMATE = "estimate_{vintage}"
UPPER_ESTIMATE = "(estimate_{vintage} + moe_{vintage})"


def long_survey(survey: DataFrame, margins: bool = False) -> LongTable:
    """Prepare the survey for pivoting to ``estimate_<vintage>`` and optionally ``moe_<vintage>``."""
    measures = ["estimate", "moe"] if margins else ["estimate"]
    column_templates = {measure: measure + "_{label}" for measure in measures}
    return LongTable(survey, "surveyed", SURVEY_VARIABLES, column_templates)


def survey_units(survey: DataFrame, margins: bool = False) -> DataFrame:
    """Pivot the survey to one row per block group, with estimates and optional margins of error."""
    return to_wide(long_survey(survey, margins))


def vintage_before(year: int) -> str:
    """Return the vintage label for the decade preceding a census year."""
    return f"a{year - 1}"


def with_stock(
    homes: DataFrame,
    estimate_template: str = POINT_ESTIMATE,
    prefix: str = "stock",
    years: Sequence[int] = CENSUS_YEARS,
) -> DataFrame:
    """Add ``<prefix>_<year>``: the cumulative count of existing homes built before each census.

    A null vintage makes the stock null for its census year and all later ones.
    """
    stock_exprs = [
        f"{sum_from_template(estimate_template, vintage=map(vintage_before, years[:count]))} AS {prefix}_{year}"
        for count, year in enumerate(years, start=1)
    ]
    return homes.selectExpr("*", *stock_exprs)


def cumulative_stock(homes: DataFrame) -> DataFrame:
    """Return homes ``built`` in the prior decade and total ``stock`` per block group and census."""
    labels = {"year": CENSUS_YEARS, "vintage": COUNTED_VINTAGES}
    unpivoted = to_long(
        with_stock(homes),
        ["geoid", "fips"],
        labels,
        built=POINT_ESTIMATE,
        stock="stock_{year}",
    )
    return unpivoted.drop("vintage")


def county_vintage_totals(homes: DataFrame) -> DataFrame:
    """Aggregate homes by county and vintage, with both null-skipping and null-propagating sums."""
    unpivoted = to_long(
        homes,
        ["fips"],
        {"vintage": COUNTED_VINTAGES},
        homes=POINT_ESTIMATE,
        upper=UPPER_ESTIMATE,
    )
    return unpivoted.groupBy("fips", "vintage").agg(
        expr("count(*) AS units"),
        expr("count_if(homes IS NULL) AS missing_units"),
        sum_skip_missing("homes").alias("known_homes"),
        sum_strict("homes").alias("strict_homes"),
        sum_strict("upper").alias("strict_upper"),
    )


def pivot_vintages(survey: DataFrame, value: Column) -> DataFrame:
    """Pivot to the published schema: ``geoid, fips, totala, a1939`` to ``a2019``, and ``clash``.

    Unrecognised variables map to the newest vintage. If several variables in a block group map to
    it, ``clash`` is true and the column is null rather than their sum or an arbitrary value.
    """
    recoded = survey.select(
        "geoid",
        "variable",
        vintage_label(col("variable")).alias("vintage"),
        value.alias("value"),
    )
    newest_hash_sql = f"if(vintage = '{NEWEST_VINTAGE}', xxhash64(variable), NULL)"
    labels = (SURVEY_VARIABLES[TOTAL_VARIABLE], *VINTAGES)
    pivoted = recoded.groupBy("geoid").agg(
        *for_each(
            "max(value) FILTER (WHERE vintage = '{label}') AS {label}", label=labels
        ),
        expr(f"NOT min({newest_hash_sql}) <=> max({newest_hash_sql})").alias("clash"),
    )
    return pivoted.select(
        "geoid", parent_key("geoid").alias("fips"), *labels, "clash"
    ).withColumn(NEWEST_VINTAGE, expr(f"if(clash, NULL, {NEWEST_VINTAGE})"))
