"""Overlay of flood layers on the land grid.

The layers have one row per cell and level, often with duplicates. They are aggregated to one
bitmask per cell before joining the grid, so a single one-to-one join covers all levels.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, explode, expr, lead, lit

from shorecount.domain import METRES_PER_FOOT, WATER_LEVELS_FT
from shorecount.functions.aggregates import sum_skip_missing
from shorecount.functions.codes import parent_key
from shorecount.functions.templates import (
    array_from_template,
    for_each,
    literal,
    sum_from_template,
)
from shorecount.operators.tables.joins import choose_join_hint
from shorecount.operators.tables.reshape import latest_per_key, roll_up, union_all
from shorecount.session import checkpoint, stored

# Each row holds only a few numbers, so this is about 50 MB when broadcast.
_MOST_BROADCAST_RUNS = 500_000


def flooded_at(level_ft: int | str) -> str:
    """Return a SQL predicate for whether the ``levels`` bitmask is set at exactly this level."""
    return f"(getbit(levels, {level_ft}) = 1)"


def flood_masks(
    flooded: DataFrame, levels: Sequence[int] = WATER_LEVELS_FT
) -> DataFrame:
    """Return one row per cell flooded at any of ``levels``, with a bitmask of its flooded levels."""
    selected_layers = _filter_levels(flooded, levels)
    return selected_layers.groupBy("cell_id").agg(
        expr("bit_or(shiftleft(1, level_ft)) AS levels")
    )


def with_flood_mask(
    cells: DataFrame,
    flooded: DataFrame,
    levels: Sequence[int] = WATER_LEVELS_FT,
    hashed: bool = False,
) -> DataFrame:
    """Add the ``levels`` bitmask to every cell. Layer rows for unknown cells are ignored.

    If ``hashed``, use a shuffle hash join: each task holds only its partition of the masks, and the
    cells are streamed without sorting.
    """
    masks = flood_masks(flooded, levels)
    if hashed:
        masks = masks.hint("shuffle_hash")
    return cells.join(masks, "cell_id", "left").fillna(0, ["levels"])


def with_packed_flood_mask(
    cells: DataFrame, flooded: DataFrame, levels: Sequence[int]
) -> DataFrame:
    """Return the same rows as ``with_flood_mask``, for a grid about to be shuffled into tiles.

    The layers are bit-packed into one word per level and run of 64 ids, so much larger layers can
    be broadcast. Above the broadcast limit each run is shuffled whole, keeping rows compressible.
    """
    run_id = expr("cell_id >> 6")
    bit_index = "int(cell_id & 63)"
    word_template = (
        f"bit_or(shiftleft(bigint(level_ft = {{level}}), {bit_index})) AS wet_{{level}}"
    )
    levels = sorted(set(levels))
    runs = _filter_levels(flooded, levels).groupBy(run_id.alias("id_run"))
    runs = stored(runs.agg(*for_each(word_template, level=levels)), "runs")
    runs = runs.hint(choose_join_hint(runs, _MOST_BROADCAST_RUNS, "shuffle_hash"))
    mask = sum_from_template(
        f"shiftleft(getbit(nvl(wet_{{level}}, 0L), {bit_index}), {{level}})",
        level=levels,
    )
    joined = cells.withColumn("id_run", run_id).join(runs, "id_run", "left")
    return joined.select(*cells.columns, expr(mask).alias("levels"))


def _filter_levels(flooded: DataFrame, levels: Sequence[int]) -> DataFrame:
    unknown_levels = set(levels) - set(WATER_LEVELS_FT)
    if unknown_levels:
        raise ValueError(f"there is no flood layer for {sorted(unknown_levels)} ft")
    return flooded.filter(col("level_ft").isin(*levels))


def assigned_cells(cells: DataFrame) -> DataFrame:
    """Filter to cells assigned to a block group and add the county ``fips``."""
    return cells.filter("geoid IS NOT NULL").withColumn("fips", parent_key("geoid"))


def explode_water_levels(
    rows: DataFrame, levels: Sequence[int] = WATER_LEVELS_FT
) -> DataFrame:
    """Explode each row into one row per water level, adding ``level_ft``."""
    return rows.withColumn(
        "level_ft", explode(array_from_template("{level}", level=levels))
    )


def dry_land(cells: DataFrame, flooded: DataFrame, hashed: bool = False) -> DataFrame:
    """Return ``dry_cells, dry_area, dry_people`` per block group, as arrays indexed by level."""
    flood_predicates = [flooded_at(level) for level in WATER_LEVELS_FT]
    totals = (
        with_flood_mask(assigned_cells(cells), flooded, hashed=hashed)
        .groupBy("geoid")
        .agg(
            array_from_template("count_if(NOT {wet})", wet=flood_predicates).alias(
                "dry_cells"
            ),
            array_from_template("sum(if({wet}, 0, area))", wet=flood_predicates).alias(
                "dry_area"
            ),
            array_from_template(
                "sum(if({wet}, 0, nvl(population, 0)))", wet=flood_predicates
            ).alias("dry_people"),
        )
    )
    return totals.withColumn("fips", parent_key("geoid"))


def land_from_rows(dry_areas: DataFrame) -> DataFrame:
    """Pivot rows of ``geoid, level_ft, dry_area`` to the ``dry_land`` schema, with areas only."""
    areas = array_from_template(
        "max(dry_area) FILTER (WHERE level_ft = {level})", level=WATER_LEVELS_FT
    )
    land = dry_areas.groupBy("geoid").agg(areas.alias("dry_area"))
    return land.withColumn("fips", parent_key("geoid"))


def merge_land_sources(grid_land: DataFrame, polygon_land: DataFrame) -> DataFrame:
    """Union both sources of ``dry_area`` and deduplicate by block group, preferring the grid."""
    sources = [
        land.select(
            "geoid", "fips", lit(land is grid_land).alias("gridded"), "dry_area"
        )
        for land in (grid_land, polygon_land)
    ]
    return latest_per_key(union_all(*sources), ["geoid"], ["gridded"])


def land_loss_share_sql(level_ft: int | str, dry_col: str = "dry_area") -> str:
    """Return SQL for the share of today's dry land that is lost at ``level_ft``.

    The share is null if there is no dry land today or the level has no flood layer.
    """
    return f"(1 - try_divide(get({dry_col}, {level_ft}), {dry_col}[0]))"


def dry_land_area(land: DataFrame) -> DataFrame:
    """Return the dry cell count and dry area in square metres per block group and level."""
    return explode_water_levels(land).selectExpr(
        "geoid",
        "fips",
        "level_ft",
        "dry_cells[level_ft] AS dry_cells",
        "dry_area[level_ft] AS dry_area",
    )


def land_loss(land: DataFrame) -> DataFrame:
    """Compute the share of today's dry land that each block group loses at each level."""
    return explode_water_levels(land).selectExpr(
        "geoid",
        "fips",
        "level_ft",
        "dry_area[0] AS base_area",
        f"{land_loss_share_sql('level_ft')} AS loss",
    )


def flooded_units(cells: DataFrame, flooded: DataFrame) -> DataFrame:
    """Count distinct flooded cells, block groups and tracts per level, by state and overall.

    The geographies are nested, so rolling up the masks gives exact counts with only small shuffles.
    """
    template_args = {
        "level": WATER_LEVELS_FT,
        "wet": [flooded_at(level) for level in WATER_LEVELS_FT],
    }
    tract_counts = (
        assigned_cells(cells)
        .join(flood_masks(flooded), "cell_id")
        .groupBy("geoid")
        .agg(*for_each("count_if({wet}) AS cells_{level}", **template_args))
        .groupBy(parent_key("geoid", "tract").alias("geoid"))
        .agg(
            array_from_template("sum(cells_{level})", **template_args).alias("cells"),
            array_from_template("count_if(cells_{level} > 0)", **template_args).alias(
                "units"
            ),
        )
    )
    totals = roll_up(
        explode_water_levels(tract_counts).filter("cells[level_ft] > 0"),
        ["state"],
        ["level_ft"],
        expr("sum(cells[level_ft]) AS cell_count"),
        expr("sum(units[level_ft]) AS unit_count"),
        expr("count(*) AS tract_count"),
    )
    return totals.drop("area_type").withColumnRenamed("area_code", "state_code")


def compare_low_land_to_layers(cells: DataFrame, flooded: DataFrame) -> DataFrame:
    """Count cells and people per county and level that are low-lying, in the flood layer, or both.

    Low-lying land that isn't in the layer has no connection to the sea.
    """
    level_heights_m = [literal(METRES_PER_FOOT * level) for level in WATER_LEVELS_FT]
    levels_below = " + ".join(
        f"int(elevation_m > {height})" for height in level_heights_m
    )
    measured_cells = assigned_cells(cells).filter(
        "elevation_m IS NOT NULL AND NOT isnan(elevation_m)"
    )
    pre_aggregated = (
        with_flood_mask(measured_cells, flooded)
        .groupBy("fips", "levels", expr(f"{levels_below} AS low_from"))
        .agg(count("*").alias("cells"), sum_skip_missing("population").alias("people"))
    )
    is_low = "(level_ft >= low_from)"
    in_layer = flooded_at("level_ft")
    categories = {
        "kind": ["both", "low_only", "listed_only"],
        "rule": [
            f"{is_low} AND {in_layer}",
            f"{is_low} AND NOT {in_layer}",
            f"{in_layer} AND NOT {is_low}",
        ],
    }
    return (
        explode_water_levels(pre_aggregated)
        .groupBy("fips", "level_ft")
        .agg(
            *for_each("sum(if({rule}, cells, 0)) AS {kind}_cells", **categories),
            *for_each("sum(if({rule}, people, 0)) AS {kind}_people", **categories),
        )
    )


def audit_layers(cells: DataFrame, flooded: DataFrame) -> DataFrame:
    """Audit each layer for duplicates, orphan or unassigned cells, and nesting violations."""
    next_level = lead("level_ft").over(
        Window.partitionBy("cell_id").orderBy("level_ft")
    )
    layer_stats = checkpoint(
        flooded.groupBy("cell_id", "level_ft")
        .agg(count("*").alias("listings"))
        .withColumn("next_level", next_level)
        .join(
            cells.selectExpr("cell_id", "geoid IS NULL AS unassigned"),
            "cell_id",
            "left",
        )
        .groupBy("level_ft")
        .agg(
            expr("sum(listings) AS listed_rows"),
            expr("count(*) AS listed_cells"),
            expr("count_if(unassigned IS NULL) AS orphan_cells"),
            expr("count_if(unassigned) AS unassigned_cells"),
            expr("count_if(NOT next_level <=> level_ft + 1L) AS dropped"),
        )
    )
    # A cell present in one layer but missing from the next counts against the higher layer.
    violations = layer_stats.selectExpr(
        "try_add(level_ft, 1) AS level_ft", "dropped AS unnested_cells"
    )
    return layer_stats.drop("dropped").join(violations, "level_ft", "left").fillna(0)
