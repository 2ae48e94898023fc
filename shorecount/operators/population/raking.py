"""Rake small-area estimates so that they sum to known group control totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shorecount.domain import BASE_YEAR, TOTAL_VARIABLE
from shorecount.functions.aggregates import sum_skip_missing
from shorecount.functions.codes import parent_key
from shorecount.functions.numeric import safe_ratio
from shorecount.operators.tables.joins import join_parent


def rake(
    df: DataFrame, controls: DataFrame, group_keys: Sequence[str], value_col: str
) -> DataFrame:
    """Scale each group's values to its control total, adding ``factor`` and ``raked`` columns.

    ``controls`` has one row per group with a ``control`` column. Nulls stay null and are excluded
    from the sum. If a group has no control total or sums to 0, all of its results are null.
    """
    group_sums = df.groupBy(*group_keys).agg(
        sum_skip_missing(value_col).alias("group_sum")
    )
    factors = group_sums.join(controls, list(group_keys), "left").select(
        *group_keys, safe_ratio("control", "group_sum").alias("factor")
    )
    return join_parent(df, factors, group_keys).withColumn(
        "raked", expr(f"{value_col} * factor")
    )


def rake_surveyed_homes(survey: DataFrame, totals: DataFrame) -> DataFrame:
    """Rake block group survey housing estimates to the county's base-year housing count."""
    housing = (
        survey.filter(col("variable") == TOTAL_VARIABLE)
        .select("geoid", parent_key("geoid").alias("fips"), "estimate")
        .distinct()
    )
    return rake(
        housing,
        totals.selectExpr("fips", f"h{BASE_YEAR} AS control"),
        ["fips"],
        "estimate",
    )


def rake_cells(cells: DataFrame, census: DataFrame) -> DataFrame:
    """Rake grid cells to block group census counts, returning ``cell_id, geoid, population``.

    Cells are weighted by modelled population, or by area if the block group's modelled total is 0.
    """
    assigned_cells = cells.filter("geoid IS NOT NULL").fillna(0.0, ["population"])
    rates = (
        assigned_cells.groupBy("geoid")
        .agg(F.sum("population").alias("modelled"), F.sum("area").alias("land"))
        .join(census, "geoid", "left")
        .selectExpr(
            "geoid",
            "modelled = 0 AS by_area",
            "try_divide(population, if(modelled = 0, land, modelled)) AS rate",
        )
    )
    # A shuffle hash join holds one partition of rates per task and streams the cells without a sort.
    return join_parent(
        assigned_cells, rates.hint("shuffle_hash"), ["geoid"]
    ).selectExpr(
        "cell_id", "geoid", "rate * if(by_area, area, population) AS population"
    )
