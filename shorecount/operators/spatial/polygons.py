"""Convert outlines to an edge table and to scanline runs of the grid points they enclose.

A polygon's interior is defined by the even-odd rule, so ring orientation and order do not matter.
This allows each edge to be processed as an independent row.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lead, row_number, xxhash64

from shorecount.domain import WATER_LEVELS_FT
from shorecount.functions.templates import literal

# Rings with at least three vertices after dropping those with a null coordinate.
_USABLE_RINGS = """
    filter(
        transform(rings, ring -> filter(ring, p -> p.x IS NOT NULL AND p.y IS NOT NULL)),
        ring -> size(ring) >= 3
    )
"""
_NEXT_VERTICES = "concat(slice(ring, 2, size(ring)), slice(ring, 1, 1))"


def empty_outlines(outlines: DataFrame) -> DataFrame:
    """Return outlines that enclose no area, with the reason in ``problem``."""
    # Under the even-odd rule, a polygon is empty if and only if its collinear edges cancel, i.e.
    # an even number of edges of each slope end at each vertex. Their hashes then XOR to zero.
    slope = "try_divide(b.y - a.y, b.x - a.x)"
    edge_hash = f"(a, b) -> xxhash64(a.x, a.y, {slope}) ^ xxhash64(b.x, b.y, {slope})"
    has_area = f"""
        (aggregate(
            flatten(transform({_USABLE_RINGS}, ring -> zip_with(ring, {_NEXT_VERTICES}, {edge_hash}))),
            0L, (so_far, edge) -> so_far ^ edge) != 0)
    """
    problem = f"""
        CASE WHEN rings IS NULL OR size(rings) = 0 THEN 'no_rings'
             WHEN size({_USABLE_RINGS}) = 0 THEN 'too_few_points'
             ELSE 'no_area' END AS problem
    """
    empty = outlines.filter(f"{has_area} IS NOT TRUE")
    return empty.selectExpr("outline_id", "layer", "geoid", "level_ft", problem)


def land_and_water(outlines: DataFrame) -> DataFrame:
    """Select block group outlines (only ``geoid`` set) and flood outlines (only ``level_ft`` set)."""
    levels = ", ".join(map(str, WATER_LEVELS_FT))
    return outlines.selectExpr(
        "outline_id",
        "if(layer = 'block_group', geoid, NULL) AS geoid",
        f"if(layer = 'flood' AND level_ft IN ({levels}), level_ft, NULL) AS level_ft",
        "rings",
    ).filter("geoid IS NOT NULL OR level_ft IS NOT NULL")


def polygon_edges(polygons: DataFrame) -> DataFrame:
    """Deduplicate polygons and explode them into upward edges from ``(x0, y0)`` to ``(x1, y1)``."""
    edges = (
        polygons.groupBy(
            xxhash64("rings").alias("digest"), "geoid", "level_ft", "rings"
        )
        .agg(F.min("outline_id").alias("outline_id"))
        .selectExpr("* EXCEPT (digest, rings)", f"explode({_USABLE_RINGS}) AS ring")
        .selectExpr(
            "* EXCEPT (ring)", f"inline(arrays_zip(ring, {_NEXT_VERTICES})) AS (a, b)"
        )
        .selectExpr(
            "* EXCEPT (a, b)", "a.x AS x0", "a.y AS y0", "b.x AS x1", "b.y AS y1"
        )
    )
    return orient_edges(edges, "y")


def orient_edges(edges: DataFrame, axis: str) -> DataFrame:
    """Swap endpoints where needed so that every edge ascends along ``axis``."""
    swaps = {"x0": "x1", "y0": "y1", "x1": "x0", "y1": "y0"}
    return edges.withColumns(
        {
            name: expr(f"if({axis}0 <= {axis}1, {name}, {opposite})")
            for name, opposite in swaps.items()
        }
    )


def axis_intersection_sql(axis: str, position: str) -> str:
    """Return SQL for the other coordinate of an edge's intersection with ``axis = position``."""
    other_axis = "x" if axis == "y" else "y"
    return f"({other_axis}0 + try_divide(({position} - {axis}0) * ({other_axis}1 - {other_axis}0), {axis}1 - {axis}0))"


def next_grid_line_sql(value: str, spacing: str, offset: str = "0") -> str:
    """Return SQL for the first grid line index ``n`` where ``n * spacing + offset >= value``."""
    floor_index = f"floor({value} / {spacing})"
    return f"({floor_index} + int({value} > {floor_index} * {spacing} + {offset}))"


def scanline_runs(
    edges: DataFrame, spacing_m: float, offset_m: float = 0.0
) -> DataFrame:
    """Return the grid points inside each polygon as half-open ``[start, stop)`` runs per ``line``.

    A point on an edge is treated as just to its right, or just above it if the edge is horizontal.
    """
    spacing = literal(spacing_m)
    offset = literal(offset_m)
    first_line, stop_line, start = (
        next_grid_line_sql(value, spacing, offset) for value in ("y0", "y1", "x")
    )
    crossings = (
        edges.filter(f"{first_line} < {stop_line}")
        .withColumn("line", expr(f"explode(sequence({first_line}, {stop_line} - 1))"))
        .withColumn(
            "x", expr(axis_intersection_sql("y", f"line * {spacing} + {offset}"))
        )
        .selectExpr("outline_id", "geoid", "level_ft", "line", f"{start} AS start")
    )
    # From left to right, scanline crossings alternate between entering and leaving the polygon.
    scanline_window = Window.partitionBy("outline_id", "line").orderBy("start")
    paired_crossings = crossings.withColumns(
        {
            "stop": lead("start").over(scanline_window),
            "turn": row_number().over(scanline_window),
        }
    )
    return paired_crossings.filter("turn % 2 = 1 AND start < stop").drop("turn")
