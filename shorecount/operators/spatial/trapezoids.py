"""Exact land, dry land and intersection areas within one tile, by trapezoidal decomposition.

The tile is split into horizontal slabs at every vertex and edge intersection. Edges keep their
order within a slab, so the region between two adjacent edges is a trapezoid that lies entirely
inside or outside each polygon.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shorecount.domain import WATER_LEVELS_FT
from shorecount.operators.tables.arrow import factorize, to_matrix

_AREAS = ["total", *(f"dry_{level}" for level in WATER_LEVELS_FT)]
AREA_SCHEMA = "geoid string, " + ", ".join(f"{name} double" for name in _AREAS)
OVERLAP_SCHEMA = "source_geoid string, target_geoid string, area double"

# Prefixes that identify which of the two boundary sets a geoid belongs to.
SOURCE, TARGET = "S", "T"

# Trapezoid areas are rounded to multiples of this many square metres so that they sum exactly.
# The same dry land therefore has an identical area at different water levels.
_COORDINATE_PRECISION = 2.0**-24

# Dense tiles are processed in bands of at most this many edge segments.
_PIECES_PER_BAND = 500_000


def measure_tile(tile: pa.Table) -> pa.Table:
    """Compute each block group's total area and dry area per level in a tile of closed outlines."""
    geoids = tile["geoid"].unique()
    areas = np.zeros((len(_AREAS), len(geoids)))
    if geoids.null_count < len(geoids):
        edges = to_matrix(tile, ["x0", "y0", "x1", "y1"])
        edges -= np.tile(edges[0, :2], 2)
        polygon_ids = factorize(tile["outline_id"])
        shape_ids = factorize(tile["geoid"])
        level = tile["level_ft"].fill_null(-1).to_numpy()
        for edge_ids, gap_areas in _sweep_slabs(edges, np.unique(edges[:, 1::2])):
            areas += _sum_areas(
                gap_areas,
                polygon_ids[edge_ids],
                shape_ids[edge_ids],
                level[edge_ids],
                len(geoids),
            )
    return pa.table({"geoid": geoids, **dict(zip(_AREAS, areas))}).drop_null()


def measure_overlaps(tile: pa.Table) -> pa.Table:
    """Compute source-target intersection areas in a tile. A pair may span multiple rows."""
    prefixed_geoids = tile["geoid"].unique()
    polygon_ids = factorize(tile["outline_id"])
    shape_ids = factorize(tile["geoid"]).astype(np.int64)
    is_source = pc.starts_with(tile["geoid"], SOURCE).to_numpy()
    pairs = [np.empty(0, np.int64)]
    areas = [np.empty(0)]
    if is_source.any() and not is_source.all():
        edges = to_matrix(tile, ["x0", "y0", "x1", "y1"])
        edges -= np.tile(edges[0, :2], 2)
        for edge_ids, gap_areas in _sweep_slabs(edges, np.unique(edges[:, 1::2])):
            signs, edge_shapes, cum_area = (
                _crossing_signs(polygon_ids[edge_ids]),
                shape_ids[edge_ids],
                np.append(0, np.cumsum(gap_areas)),
            )
            intervals = (
                _find_covered_intervals(signs, edge_shapes, mask)
                for mask in (is_source[edge_ids], ~is_source[edge_ids])
            )
            source, target = _find_overlapping_intervals(*intervals)
            left = np.maximum(source[0], target[0])
            right = np.minimum(source[1], target[1])
            pair_keys = (
                edge_shapes[source[0]] * len(prefixed_geoids) + edge_shapes[target[0]]
            )
            unique_keys, inverse = np.unique(pair_keys, return_inverse=True)
            pairs.append(unique_keys)
            areas.append(np.bincount(inverse, cum_area[right] - cum_area[left]))
    geoids = pc.utf8_slice_codeunits(prefixed_geoids, 1)
    source, target = map(
        geoids.take, np.divmod(np.concatenate(pairs), len(prefixed_geoids))
    )
    return pa.table(
        {"source_geoid": source, "target_geoid": target, "area": np.concatenate(areas)}
    )


def _find_overlapping_intervals(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs of overlapping intervals, i.e. those where one starts inside the other."""

    def find_starts_within(
        outer: np.ndarray, inner: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inner = inner[:, np.argsort(inner[0])]
        start, stop = np.searchsorted(inner[0], outer)
        counts = stop - start
        indices = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - stop, counts)
        return np.repeat(outer, counts, axis=1), inner[:, indices]

    matches = zip(
        find_starts_within(sources, targets),
        reversed(find_starts_within(targets, sources)),
    )
    return tuple(map(np.hstack, matches))


def _sweep_slabs(
    edges: np.ndarray, y_bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edge indices, left to right within each slab, and the area of the gap after each."""
    while True:
        start, stop = (np.searchsorted(y_bounds[:-1], y) for y in edges[:, 1::2].T)
        if (stop - start).sum() > _PIECES_PER_BAND and len(y_bounds) > 2:
            yield from _sweep_slabs(edges, y_bounds[: len(y_bounds) // 2 + 1])
            y_bounds = y_bounds[len(y_bounds) // 2 :]
            continue
        edge_ids, slab_ids, bottom_dx, top_dx = _slice_edges(
            edges, y_bounds, start, stop
        )
        # The last edge of a slab has no gap after it.
        height = np.where(np.diff(slab_ids) == 0, np.diff(y_bounds)[slab_ids[:-1]], 0)
        # Adjacent edges intersect inside a slab if their order is reversed at its top or bottom.
        intersects = (
            np.minimum(bottom_dx, top_dx) * height < -_COORDINATE_PRECISION
        ) & (bottom_dx != top_dx)
        fraction = bottom_dx[intersects] / (bottom_dx - top_dx)[intersects]
        refined_bounds = np.union1d(
            y_bounds,
            y_bounds[slab_ids[:-1][intersects]]
            + height[intersects] * fraction.clip(0, 1),
        )
        if len(refined_bounds) == len(y_bounds):
            gap_areas = np.maximum(bottom_dx + top_dx, 0) / 2 * height
            yield edge_ids, np.rint(
                gap_areas / _COORDINATE_PRECISION
            ) * _COORDINATE_PRECISION
            return
        y_bounds = refined_bounds


def _slice_edges(
    edges: np.ndarray, y_bounds: np.ndarray, first: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Split each edge into one segment per slab in ``[first, after)`` and sort the segments.

    Returns each segment's edge and slab indices, and its horizontal distance to the next segment
    at the bottom and top of the slab.
    """
    counts = after - first
    edge_ids = np.repeat(np.arange(len(edges)), counts)
    slab_ids = np.arange(len(edge_ids)) - np.repeat(np.cumsum(counts) - after, counts)
    x0, y0, x1, y1 = edges[edge_ids].T
    dx_dy = (x1 - x0) / (y1 - y0)
    bottom_x = x0 + (y_bounds[slab_ids] - y0) * dx_dy
    top_x = x0 + (y_bounds[slab_ids + 1] - y0) * dx_dy
    order = np.lexsort((bottom_x + top_x, slab_ids))
    return (
        edge_ids[order],
        slab_ids[order],
        np.diff(bottom_x[order]),
        np.diff(top_x[order]),
    )


def _sum_areas(
    gap_areas: np.ndarray,
    polygon_ids: np.ndarray,
    shape_ids: np.ndarray,
    level: np.ndarray,
    num_shapes: int,
) -> np.ndarray:
    """Sum the trapezoids inside each shape: total area first, then dry area per water level."""
    signs = _crossing_signs(polygon_ids)
    left, right = _find_covered_intervals(signs, shape_ids, level < 0)
    dry_masks = [
        np.cumsum(signs * (level == level_ft))[:-1] == 0 for level_ft in WATER_LEVELS_FT
    ]
    areas = []
    for mask in (True, *dry_masks):
        cum_area = np.concatenate([[0], np.cumsum(gap_areas * mask)])
        areas.append(
            np.bincount(shape_ids[left], cum_area[right] - cum_area[left], num_shapes)
        )
    return np.array(areas)


def _crossing_signs(polygon_ids: np.ndarray) -> np.ndarray:
    """Return 1 for a polygon's entry edges and -1 for its exit edges, which alternate in a slab."""
    signs = np.ones(len(polygon_ids), int)
    signs[np.argsort(polygon_ids, kind="stable")[1::2]] = -1
    return signs


def _find_covered_intervals(
    step: np.ndarray, shape_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Return the left and right edge indices of intervals inside any shape selected by ``mask``."""
    edges = np.flatnonzero(mask)
    edges = edges[np.argsort(shape_ids[edges], kind="stable")]
    inside = np.flatnonzero(np.cumsum(step[edges]) > 0)
    return np.stack([edges[inside], edges[inside + 1]])
