"""Population exposure to sea level rise, estimated from each block group's land loss.

Given a block group population ``P``, a water level ``s`` and the county's highest tide ``t``::

    inundated = P * loss(s)                     below the future high-water mark
    direct    = P * loss(s + t)                 reached by the highest tide
    indirect  = P if loss(s + t) > 0, else 0    living where some land floods

Each tier includes the one above it. ``disjoint_tiers`` makes them mutually exclusive.
The functions here take a ``land`` table from ``dry_land`` or from the polygon overlay.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, row_number, try_add, zeroifnull

from shorecount.domain import PLANNING_LEVEL_FT, TIERS, VINTAGES, WATER_LEVELS_FT
from shorecount.functions.codes import parent_key, label_position
from shorecount.functions.numeric import snap_to_zero
from shorecount.operators.flooding.layers import (
    explode_water_levels,
    land_loss_share_sql,
)
from shorecount.operators.population.vintages import POINT_ESTIMATE, UPPER_ESTIMATE
from shorecount.operators.tables.joins import join_parent
from shorecount.operators.tables.reshape import to_long


def with_population(land: DataFrame, census: DataFrame) -> DataFrame:
    """Add each block group's census ``population``, null if it has no census record."""
    return land.join(census.select("geoid", "population"), "geoid", "left")


def with_tide(land: DataFrame, tides: DataFrame) -> DataFrame:
    """Add the ``tide_ft`` of each block group's county, null if it is unknown."""
    return join_parent(land, tides, ["fips"])


def with_inundation(land: DataFrame) -> DataFrame:
    """Add ``loss`` and ``inundated`` to a land table with ``population`` and ``level_ft``."""
    loss = land_loss_share_sql("level_ft")
    return land.selectExpr("*", f"{loss} AS loss", f"population * {loss} AS inundated")


def with_exposure(land: DataFrame) -> DataFrame:
    """Add all three tiers to a land table with ``population``, ``tide_ft`` and ``level_ft``."""
    tidal_loss = land_loss_share_sql("tide_level_ft")
    return (
        with_inundation(land)
        .withColumn("tide_level_ft", try_add("level_ft", "tide_ft"))
        .selectExpr(
            "*",
            f"{tidal_loss} > 0 AS affected",
            f"population * {tidal_loss} AS direct",
            f"population * int({tidal_loss} > 0) AS indirect",
        )
    )


def unpivot_tiers(exposure: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot the three tier columns to rows of ``exposure, tier_rank, people``, keeping nulls."""
    labels = {"exposure": TIERS, "source": [tier.lower() for tier in TIERS]}
    rank = label_position(col("exposure"), TIERS).alias("tier_rank")
    unpivoted = to_long(exposure, keys, labels, people="{source}")
    return unpivoted.select(*keys, "exposure", rank, "people")


def disjoint_tiers(exposure: DataFrame) -> DataFrame:
    """Count exposed people per block group and level, each in their most severe tier only."""
    disjoint = exposure.withColumns(
        {"direct": expr("direct - inundated"), "indirect": expr("indirect - direct")}
    )
    return unpivot_tiers(disjoint, ["geoid", "fips", "level_ft"])


def stack_tiers(tiers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each tier's bounds in a stacked bar chart, with the most severe tier at the bottom."""
    stack_window = Window.partitionBy(*keys).orderBy(desc("tier_rank"))
    preceding_total = F.sum("people").over(
        stack_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return tiers.withColumn("stack_low", zeroifnull(preceding_total)).withColumn(
        "stack_high", expr("stack_low + nvl(people, 0)")
    )


def undefined_exposure(exposure: DataFrame) -> DataFrame:
    """Return the scenario rows that have a null tier, with a ``reason`` naming the missing input."""
    reason_sql = """
        CASE WHEN population IS NULL THEN 'no_population'
             WHEN dry_area[0] = 0 THEN 'no_dry_land'
             WHEN tide_ft IS NULL THEN 'no_tide'
             ELSE 'no_flood_layer' END AS reason
    """
    undefined = exposure.filter("inundated IS NULL OR direct IS NULL")
    return undefined.selectExpr("geoid", "fips", "year", "level_ft", reason_sql)


def hotspots(
    land: DataFrame, level_ft: int = PLANNING_LEVEL_FT, top_n: int = 20
) -> DataFrame:
    """Return the ``top_n`` block groups per state by inundated population at ``level_ft``.

    Spark applies the limit in each task before the shuffle, which avoids a full sort per state.
    """
    rank_window = Window.partitionBy("state_code").orderBy(
        F.round("inundated", 4).desc(), "geoid"
    )
    return (
        with_inundation(land.withColumn("level_ft", lit(level_ft)))
        .filter("inundated > 0")
        .withColumn("state_code", parent_key("geoid", "state"))
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("state_code", "place", "geoid", "loss", "inundated")
    )


def compare_inundation_weightings(land: DataFrame) -> DataFrame:
    """Compare the inundated population under area weighting and gridded population weighting."""
    weighted_cols = [
        snap_to_zero(
            expr(f"population * {land_loss_share_sql('level_ft', dry_col)}")
        ).alias(name)
        for name, dry_col in (("by_area", "dry_area"), ("by_cells", "dry_people"))
    ]
    return explode_water_levels(land).select(
        "geoid", "fips", "level_ft", *weighted_cols
    )


def exposed_housing(land: DataFrame, housing: DataFrame) -> DataFrame:
    """Sum inundated homes by county, water level and vintage, from ``survey_units`` with margins."""
    vintages = to_long(
        land.join(housing.drop("fips"), "geoid", "left"),
        ["fips", "dry_area"],
        {"vintage": VINTAGES},
        homes=POINT_ESTIMATE,
        upper=UPPER_ESTIMATE,
    )
    return (
        explode_water_levels(vintages, WATER_LEVELS_FT[1:])
        .withColumn("loss", expr(land_loss_share_sql("level_ft")))
        .groupBy("fips", "level_ft", "vintage")
        .agg(
            expr("sum(homes * loss) AS homes"), expr("sum(upper * loss) AS homes_upper")
        )
    )
