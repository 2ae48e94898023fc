"""Square grid tiles with a one-cell overlap, so that adjacent cells always share a tile."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

TILE_KEYS = ("tile_x", "tile_y")

# Selects the first column of an 8x8 tile bitmask, which stores one row per byte.
_FIRST_COLUMN_MASK = 0x0101010101010101


def assign_overlapping_tiles(cells: DataFrame, tile_bits: int) -> DataFrame:
    """Assign cells to overlapping tiles of side ``2 ** tile_bits``.

    Each tile's first column and row are replicated to the preceding tiles and flagged as ``lent``.
    """
    x = f"grid_x >> {tile_bits}"
    y = f"grid_y >> {tile_bits}"
    offset_mask = 2**tile_bits - 1
    tiled = cells.selectExpr(
        "*",
        f"""stack(3, true, {x}, {y}, false,
                     (grid_x & {offset_mask}) = 0, ({x}) - 1, {y}, true,
                     (grid_y & {offset_mask}) = 0, {x}, ({y}) - 1, true)
            AS (wanted, tile_x, tile_y, lent)""",
    )
    return tiled.filter("wanted").drop("wanted")


def find_adjacent_geoids(cells: DataFrame) -> DataFrame:
    """Return the distinct geoid pairs ``low < high`` whose cells share at least one edge.

    Each geoid's cells are aggregated into one bitmask per 8x8 tile before any shuffle. Two geoids
    are adjacent if one's mask, shifted by a cell along either axis, intersects the other's.
    """
    masks = (
        cells.select("geoid", "grid_x", "grid_y")
        .dropna()
        .groupBy("geoid", expr("grid_x >> 3 AS tile_x"), expr("grid_y >> 3 AS tile_y"))
        .agg(expr("bit_or(shiftleft(1L, 8 * (grid_y & 7) + (grid_x & 7))) AS mask"))
    )
    shifted_masks = masks.selectExpr(
        "geoid AS other",
        f"""stack(3, tile_x, tile_y, ((mask << 1) & ~{_FIRST_COLUMN_MASK}) | (mask << 8),
                     tile_x + 1, tile_y, (mask >>> 7) & {_FIRST_COLUMN_MASK},
                     tile_x, tile_y + 1, mask >>> 56)
            AS (tile_x, tile_y, moved)""",
    )
    return (
        shifted_masks.filter("moved != 0")
        .join(masks.hint("merge"), list(TILE_KEYS))
        .filter("geoid != other AND (mask & moved) != 0")
        .selectExpr("least(geoid, other) AS low", "greatest(geoid, other) AS high")
        .distinct()
    )
