"""Data quality checks for backcast inputs and outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shorecount.domain import BASE_YEAR, CENSUS_YEARS, SURVEY_VARIABLES, TOTAL_VARIABLE
from shorecount.functions.codes import parent_key
from shorecount.functions.templates import for_each
from shorecount.operators.tables.reshape import to_long, union_all


def control_total_audit(populations: DataFrame, controls: DataFrame) -> DataFrame:
    """Reconcile county-year sums with control totals. Both inputs need a ``population`` column."""
    verdict_sql = """
        CASE WHEN control_population IS NULL THEN 'no_control'
             WHEN unit_sum IS NULL THEN 'no_estimate'
             WHEN gap = 0 THEN 'balanced'
             ELSE 'off' END
    """
    controls = controls.selectExpr("fips", "year", "population AS control_population")
    return (
        populations.groupBy("fips", "year")
        .agg(F.sum("population").alias("unit_sum"))
        .join(controls, ["fips", "year"], "left")
        .withColumn("gap", expr("round(unit_sum - control_population, 2)"))
        .withColumn("verdict", expr(verdict_sql))
    )


def gap_reasons(estimates: DataFrame) -> DataFrame:
    """Return the first matching reason code for each null population in the backcast."""
    long_df = to_long(
        estimates,
        ["geoid", "fips", "surveyed", "pphu", f"h{BASE_YEAR}", f"p{BASE_YEAR}"],
        {"year": CENSUS_YEARS},
        population="population_{year}",
        county_stock="county_stock_{year}",
        h="h{year}",
        p="p{year}",
    )
    reason_sql = f"""
        CASE WHEN year = {BASE_YEAR} THEN 'not_counted'
             WHEN h IS NULL THEN 'no_controls'
             WHEN 0 IN (h, p, h{BASE_YEAR}, p{BASE_YEAR}) THEN 'zero_control'
             WHEN NOT surveyed THEN 'not_surveyed'
             WHEN county_stock IS NULL THEN 'missing_vintage'
             WHEN county_stock = 0 THEN 'no_stock'
             WHEN pphu IS NULL THEN 'no_household_size'
             ELSE 'zero_seed_sum' END AS reason
    """
    return long_df.filter("population IS NULL").selectExpr(
        "geoid", "fips", "year", reason_sql
    )


def survey_quality(survey: DataFrame) -> DataFrame:
    """Count duplicate, unknown, missing, inconsistent and unreliable survey values per county."""
    deduplicated = (
        survey.groupBy("geoid", "variable", "estimate", "moe")
        .agg(count("*").alias("copies"))
        .withColumn("expected", col("variable").isin(*SURVEY_VARIABLES))
    )
    missing_sql = f"{len(SURVEY_VARIABLES)} - count(estimate) FILTER (WHERE expected)"
    total_sql = f"sum(estimate) FILTER (WHERE variable = '{TOTAL_VARIABLE}')"
    component_sum_sql = (
        f"sum(estimate) FILTER (WHERE expected AND variable != '{TOTAL_VARIABLE}')"
    )
    checks = {
        "repeated_rows": "sum(copies - 1)",
        "unknown_rows": "count_if(NOT expected)",
        "missing_estimates": missing_sql,
        "total_mismatches": f"if({missing_sql} = 0 AND {total_sql} != {component_sum_sql}, 1, 0)",
        "unreliable_estimates": "count_if(expected AND moe > estimate AND estimate > 0)",
    }
    return (
        deduplicated.groupBy("geoid")
        .agg(*for_each("{count} AS {name}", count=checks.values(), name=checks))
        .groupBy(parent_key("geoid").alias("fips"))
        .agg(count("*").alias("units"), *for_each("sum({name}) AS {name}", name=checks))
    )


def input_coverage(
    counties: DataFrame,
    county_history: DataFrame,
    tides: DataFrame,
    census_long: DataFrame,
    survey: DataFrame,
    cells: DataFrame,
) -> DataFrame:
    """Report which inputs cover each county, with matched and unmatched block group counts.

    The tables are unioned and aggregated rather than joined, so partial aggregation reduces each
    partition to its distinct keys before the shuffle.
    """
    units = union_all(
        census_long.selectExpr("geoid", "true AS counted"),
        survey.selectExpr("geoid", "true AS surveyed"),
        cells.filter("geoid IS NOT NULL").selectExpr("geoid", "true AS gridded"),
    )
    flag_template = "nvl(max({flag}), false) AS {flag}"
    units = units.groupBy("geoid").agg(
        *for_each(flag_template, flag=["counted", "surveyed", "gridded"])
    )
    coverage_flags = union_all(
        units.withColumn("fips", parent_key("geoid")),
        counties.selectExpr("fips", "true AS listed"),
        county_history.selectExpr("fips", "true AS has_history"),
        tides.selectExpr("fips", "tide_ft IS NOT NULL AS has_tide"),
    )
    return coverage_flags.groupBy("fips").agg(
        *for_each(flag_template, flag=["listed", "has_history", "has_tide"]),
        expr("count_if(counted AND surveyed) AS matched_units"),
        expr("count_if(counted AND NOT surveyed) AS census_only_units"),
        expr("count_if(surveyed AND NOT counted) AS survey_only_units"),
        expr("count_if(gridded) AS grid_units"),
        expr("count_if(gridded AND NOT counted) AS uncounted_grid_units"),
    )
