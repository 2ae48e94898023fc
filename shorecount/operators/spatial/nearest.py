"""Exact nearest-site search for each group of grid cells, with no distance limit.

Cells and sites are aggregated into a pyramid of bounding boxes, each with up to 16 children. The
search starts at the root box and descends through a series of joins. Every side of a box touches a
cell, which gives an upper bound on each group's distance, and box pairs beyond that bound are
pruned. The joins therefore carry only candidates near a group's nearest shore, and the number of
joins is logarithmic in the grid's width.

Every join has an explicit strategy hint. Stored boxes are so compact that Spark would otherwise
broadcast millions of them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit

from shorecount.functions.templates import for_each, expand_template, sum_from_template
from shorecount.operators.tables.joins import choose_join_hint, join_parent
from shorecount.operators.tables.reshape import union_all
from shorecount.session import stored

_LEVEL_BITS = 2

# Per-axis distances between two boxes: minimum, between facing edges, and maximum.
_MIN_AXIS_DISTANCE = (
    "greatest(own_box.{a}0 - site_box.{a}1, site_box.{a}0 - own_box.{a}1, 0)"
)
_FACING_EDGE_DISTANCE = (
    "least(abs(own_box.{a}0 - site_box.{a}1), abs(site_box.{a}0 - own_box.{a}1))"
)
_MAX_AXIS_DISTANCE = (
    "greatest(own_box.{a}1 - site_box.{a}0, site_box.{a}1 - own_box.{a}0)"
)


def nearest_sites(cells: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the nearest ``site`` and its ``distance`` in grid steps for each cell ``label``.

    Both inputs have ``label, grid_x, grid_y``. Distance is measured between the closest cell-site
    pair, and ties are broken by the lowest site label. The result is empty if there are no sites.
    """
    tagged_inputs = [
        df.select("label", "grid_x", "grid_y", lit(is_site).alias("is_site")).dropna()
        for is_site, df in ((False, cells), (True, sites))
    ]
    points = stored(union_all(*tagged_inputs), "points")
    extent = points.agg(
        *for_each("nvl({end}(grid_{a}), 0)", end=["min", "max"] * 2, a="xxyy")
    )
    min_x, max_x, min_y, max_y = extent.first()
    extent_bits = max(max_x - min_x, max_y - min_y, 1).bit_length()
    levels = -(-extent_bits // _LEVEL_BITS)
    # Squared distances are compared exactly and can overflow 64 bits only on the widest grids.
    number = "bigint" if extent_bits < 32 else "decimal(10, 0)"

    points = points.selectExpr(
        "label",
        "is_site",
        *expand_template(
            "bigint(grid_{a}) - {origin} AS {a}0", a="xy", origin=[min_x, min_y]
        ),
    ).selectExpr("*", "x0 AS x1", "y0 AS y1")
    pyramid = stored(
        _build_bounding_boxes(
            _build_bounding_boxes(points, [1]), list(range(1, levels + 1))
        ),
        "pyramid",
    )
    pairs = pyramid.filter(f"NOT is_site AND level = {levels}").selectExpr(
        "label", "0L AS own_block", "0L AS site_block", "NULL AS bound"
    )
    for level in range(levels - 1, 0, -1):
        candidates = stored(
            _descend(pairs, pyramid.filter(f"level = {level}"), level, number), "pairs"
        )
        upper_bounds = candidates.groupBy("label").agg(F.min("reach").alias("bound"))
        pairs = join_parent(candidates, upper_bounds.hint("merge"), ["label"])
        pairs = pairs.filter("gap <= bound").select(
            "label", "own_block", "site_block", "bound"
        )
    nearest = expr("min(struct(gap, site)) AS nearest")
    return (
        _descend(pairs, _filter_candidate_points(points, pairs), 0, number)
        .groupBy("label")
        .agg(nearest)
        .selectExpr("label", "nearest.site", "sqrt(nearest.gap) AS distance")
    )


def _block(level: int | str) -> str:
    """Return SQL for the ID of the block that contains a box at the given level."""
    shift = f"{_LEVEL_BITS} * {level}"
    return f"shiftleft(shiftright(x0, {shift}), 32) | shiftright(y0, {shift})"


def _build_bounding_boxes(finer: DataFrame, levels: list[int]) -> DataFrame:
    """Build bounding boxes for each level and block: one per cell label and one for all sites."""
    return (
        finer.withColumn("level", explode(lit(levels)))
        .withColumn("label", expr("if(is_site, NULL, label)"))
        .groupBy("label", "is_site", "level", expr(_block("level")).alias("block"))
        .agg(
            *for_each("min({name}) AS {name}", name=["x0", "y0"]),
            *for_each("max({name}) AS {name}", name=["x1", "y1"]),
        )
        .drop("block")
    )


def _filter_candidate_points(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep only points in the leaf blocks referenced by ``pairs``, to avoid sorting the rest."""
    paired_blocks = pairs.select(
        explode(array("own_block", "site_block")).alias("block")
    )
    blocks = stored(paired_blocks.distinct(), "blocks")
    blocks = blocks.hint(choose_join_hint(blocks, otherwise="shuffle_hash"))
    return points.join(blocks, expr(_block(1)) == col("block"), "left_semi")


def _descend(pairs: DataFrame, boxes: DataFrame, level: int, number: str) -> DataFrame:
    """Expand ``pairs`` into pairs of child ``boxes``, pruning those beyond the distance bound.

    ``gap`` and ``reach`` are lower and upper bounds on the squared distance of their closest cells.
    """
    cell_boxes, site_boxes = (
        boxes.filter(col("is_site") == (side == "site")).selectExpr(
            f"label AS {label_alias}",
            f"{_block(level + 1)} AS {side}_block",
            f"{_block(level)} AS {side}_next",
            f"struct(x0, x1, y0, y1) AS {side}_box",
        )
        for side, label_alias in (("own", "label"), ("site", "site"))
    )

    def squared_distance_sql(x_template: str, y_template: str) -> str:
        distances = x_template.format(a="x"), y_template.format(a="y")
        return sum_from_template(
            "{d} * {d}", d=[f"CAST({distance} AS {number})" for distance in distances]
        )

    lower_bound = squared_distance_sql(_MIN_AXIS_DISTANCE, _MIN_AXIS_DISTANCE)
    expanded_pairs = join_parent(
        pairs, cell_boxes.hint("merge"), ["label", "own_block"], "inner"
    )
    return (
        join_parent(expanded_pairs, site_boxes.hint("merge"), ["site_block"], "inner")
        .filter(f"({lower_bound} > bound) IS NOT TRUE")
        .selectExpr(
            "label",
            "site",
            "own_next AS own_block",
            "site_next AS site_block",
            f"{lower_bound} AS gap",
            f"least({squared_distance_sql(_FACING_EDGE_DISTANCE, _MAX_AXIS_DISTANCE)}, {squared_distance_sql(_MAX_AXIS_DISTANCE, _FACING_EDGE_DISTANCE)}) AS reach",
        )
    )
