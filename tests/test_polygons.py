"""Overlay and rasterisation tests using known areas, dense sampling and exact arithmetic."""

from collections import defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shorecount.operators.spatial import overlay as overlay_module
from shorecount.operators.spatial import trapezoids
from shorecount.operators.spatial.overlay import overlay
from shorecount.operators.spatial.polygons import empty_outlines
from shorecount.operators.spatial.raster import rasterize
from shorecount.queries import flooding
from tests.builders import make_census_rows
from tests.support import assert_same_rows, read_rows, table, write_tables


def box(left, bottom, right, top):
    return [(left, bottom), (right, bottom), (right, top), (left, top)]


def make_outline_rows(polygons):
    """Build outline rows from ``(label, rings)`` pairs; a label is a geoid or a water level."""
    return [
        (
            (n, "block_group", label, None, rings)
            if isinstance(label, str)
            else (n, "flood", None, label, rings)
        )
        for n, (label, rings) in enumerate(polygons)
    ]


def read_polygons(data_dir):
    return [
        (label, [[(p["x"], p["y"]) for p in ring or [] if p] for ring in rings or []])
        for _, layer, geoid, level, rings in read_rows(data_dir, "outlines")
        if (label := geoid if layer == "block_group" else level) is not None
    ]


def make_self_intersecting_polygons(seed, step):
    """Generate overlapping, self-intersecting polygons with vertices on multiples of ``step``."""
    rng = np.random.default_rng(seed)

    def make_ring():
        vertices = rng.uniform(-600, 600, (rng.integers(3, 9), 2))
        return list(map(tuple, (vertices / step).round() * step))

    polygons = [
        (label, [make_ring(), make_ring()])
        for label in [*"aabcc", 0, 1, 1, 2, 4, 4, 5, 6]
    ]
    return polygons + polygons[::3]


def get_edges(rings):
    rings = [[point for point in ring if None not in point] for ring in rings]
    return [
        (*a, *b)
        for ring in rings
        if len(ring) > 2
        for a, b in zip(ring, ring[1:] + ring[:1])
    ]


def covers(rings, xs, ys):
    """Return an even-odd point-in-polygon mask, counting edges at or left of each grid point."""
    x0, y0, x1, y1 = np.reshape(get_edges(rings), (-1, 4)).T
    inside = np.zeros((len(ys), len(xs)), bool)
    if len(x0) and x0.min() <= xs[-1] and x0.max() >= xs[0]:
        for row, y in enumerate(ys):
            spans_y = (y0 <= y) != (y1 <= y)
            crossings = (
                x0[spans_y]
                + (y - y0[spans_y]) * (x1 - x0)[spans_y] / (y1 - y0)[spans_y]
            )
            inside[row] = np.searchsorted(np.sort(crossings), xs, side="right") % 2
    return inside


def union_covers(polygons, target_label, xs, ys):
    masks = [
        covers(rings, xs, ys) for label, rings in polygons if label == target_label
    ]
    return np.any([np.zeros((len(ys), len(xs)), bool), *masks], axis=0)


def bounds(polygons, geoid):
    points = [
        edge[:2]
        for label, rings in polygons
        if label == geoid
        for edge in get_edges(rings)
    ]
    return np.min(points or [(0, 0)], axis=0), np.max(points or [(0, 0)], axis=0)


def estimate_areas(polygons, geoid):
    """Estimate a block group's total area and dry area per level by sampling a dense grid."""
    low, high = bounds(polygons, geoid)
    xs, ys = (
        np.linspace(low[i], high[i], 2 * n + 1)[1::2] for i, n in enumerate([1500, 500])
    )
    land = union_covers(polygons, geoid, xs, ys)
    masks = [
        land,
        *(land & ~union_covers(polygons, level, xs, ys) for level in range(6)),
    ]
    return [mask.mean() * np.prod(high - low) for mask in masks]


@pytest.mark.parametrize("tile_m", [4096.0, 100.0, 37.3])
def test_overlay_matches_known_areas(spark, tile_m):
    polygons = [
        ("holed", [box(-200, -200, 200, 200), box(-100, -100, 100, 100)[::-1]]),
        ("pieces", [box(1000, 0, 1200, 100)]),
        ("pieces", [box(1100, 0, 1300, 100), [(5, 5), (None, 1), (9, 9)]]),
        ("pieces", [box(1000, 0, 1200, 100)]),
        ("bowtie", [[(2000, 0), (2200, 200), (2200, 0), (2000, 200)]]),
        ("sliver", [box(3000, 0.01, 3500, 0.02)]),
        ("nothing", None),
        (1, [box(-300, -300, 0, 300)]),
        (1, [box(-150, -300, 0, 300)[::-1]]),
        (2, [[(-200, -200), (200, -200), (200, 200)]]),
        (3, [box(1200, 100, 2100, 200)]),
        (4, [box(-999, -999, 3999, 999), box(1000, 0, 1050, 50)]),
        (6, [box(-999, -999, 3999, 999)]),
    ]
    expected = {
        "holed": [120_000, 120_000, 60_000, 60_000, 120_000, 0, 120_000],
        "pieces": [30_000, 30_000, 30_000, 30_000, 30_000, 2500, 30_000],
        "bowtie": [20_000, 20_000, 20_000, 20_000, 15_000, 0, 20_000],
        "sliver": [5, 5, 5, 5, 5, 0, 5],
        "nothing": [0] * 7,
    }
    rows = overlay(
        table(spark, "outlines", make_outline_rows(polygons)), tile_m
    ).collect()
    actual = {row.geoid: [row.total_area, *row.dry_area] for row in rows}
    assert actual == {geoid: pytest.approx(areas) for geoid, areas in expected.items()}
    assert all(row.total_area == row.dry_area[0] == row.dry_area[5] for row in rows)


@pytest.mark.parametrize(("seed", "step"), [(1, 0.01), (2, 128)])
def test_overlay_handles_self_intersections_regardless_of_tiling(spark, seed, step):
    polygons = make_self_intersecting_polygons(seed, step)
    outlines = table(spark, "outlines", make_outline_rows(polygons))
    coarse, fine = (
        sorted(overlay(outlines, tile_m).collect()) for tile_m in (4096.0, 128.0)
    )
    subdivided = sorted(overlay(outlines, edges_per_task=3).collect())
    assert [row.geoid for row in fine] == ["a", "b", "c"]
    for row, *others in zip(coarse, fine, subdivided, strict=True):
        areas = [row.total_area, *row.dry_area]
        for other in others:
            assert areas == pytest.approx([other.total_area, *other.dry_area], abs=1e-3)
        assert areas == pytest.approx(
            estimate_areas(polygons, row.geoid), abs=0.002 * areas[0]
        )


def test_overlay_matches_estimated_areas_on_sample_data(spark, tiny_dir):
    polygons = read_polygons(tiny_dir)
    rows_by_geoid = defaultdict(list)
    for row in flooding.overlay_dry_land(spark, tiny_dir).orderBy("level_ft").collect():
        rows_by_geoid[row.geoid].append(row)
    assert set(rows_by_geoid) == {
        label for label, _ in polygons if isinstance(label, str)
    }
    for geoid, rows in rows_by_geoid.items():
        total, dry = rows[0].total_area, [row.dry_area for row in rows]
        assert [total, *dry] == pytest.approx(
            estimate_areas(polygons, geoid), abs=0.002 * total
        )
        assert [row.loss for row in rows] == [
            1 - area / dry[0] if dry[0] else None for area in dry
        ]


def test_splitting_dense_tile_into_bands_preserves_areas(monkeypatch):
    edges = [
        dict(
            zip(
                ["x0", "y0", "x1", "y1"],
                edge if edge[1] < edge[3] else edge[2:] + edge[:2],
            )
        )
        | {"outline_id": outline_id, "geoid": geoid, "level_ft": level}
        for outline_id, _, geoid, level, rings in make_outline_rows(
            make_self_intersecting_polygons(3, 0.01)
        )
        for edge in get_edges(rings)
    ]
    single_pass = trapezoids.measure_tile(pa.Table.from_pylist(edges)).to_pylist()
    monkeypatch.setattr(trapezoids, "_PIECES_PER_BAND", 2000)
    banded = trapezoids.measure_tile(pa.Table.from_pylist(edges)).to_pylist()
    assert banded == [pytest.approx(row) for row in single_pass]


def test_empty_outlines_are_reported(spark):
    shapes = [None, [], [None, [(0, 0), (1, 1), (None, 2)]], [[(0, 0), (1, 1), (3, 3)]]]
    rows = make_outline_rows(
        [("a", rings) for rings in [*shapes, [[], box(0, 0, 1, 1)]]]
    )
    problems = empty_outlines(table(spark, "outlines", rows)).select(
        "outline_id", "problem"
    )
    expected = ["no_rings", "no_rings", "too_few_points", "no_area"]
    assert_same_rows(problems, list(enumerate(expected)))


def test_rings_that_cancel_under_the_even_odd_rule_are_reported(spark):
    square = box(0, 0, 100, 100)
    halves = [box(0, 0, 40, 100), box(40, 0, 100, 100)[::-1]]
    empty = [
        [square, square],
        [[(0, 0), (100, 0), (100, 100), (100, 0)]],
        [square, *halves],
    ]
    filled = [[square] * 3, [square, halves[0]], [[(0, 0), (9, 9), (9, 0), (0, 9)]]]
    rows = table(
        spark, "outlines", make_outline_rows([("a", rings) for rings in empty + filled])
    )
    actual = empty_outlines(rows).select("outline_id", "problem")
    assert_same_rows(actual, [(n, "no_area") for n in range(3)])


@pytest.mark.parametrize("turned", [False, True], ids=["east-west", "north-south"])
def test_dense_shoreline_is_split_into_bounded_partitions_with_land(
    spark, monkeypatch, turned
):
    def validate_and_measure(partition):
        if len(partition) > 6000 or partition["geoid"].null_count == len(partition):
            raise ValueError("a part is too large or has no land")
        return original_measure(partition)

    original_measure = trapezoids.measure_tile
    monkeypatch.setattr(overlay_module, "measure_tile", validate_and_measure)
    shore = [(10 + n / 10, 1000 + 2 * (n % 2)) for n in range(40_001)] + [
        (4010, 10),
        (10, 10),
    ]
    shapes = [("a", shore), (1, box(-50_000, -50_000, 2010, 50_000))]
    polygons = [
        (label, [[p[::-1] if turned else p for p in ring]]) for label, ring in shapes
    ]
    (row,) = overlay(
        table(spark, "outlines", make_outline_rows(polygons)), 4096.0, 6000
    ).collect()
    assert [row.total_area, *row.dry_area[:2]] == pytest.approx(
        [4000 * 991] * 2 + [2000 * 991]
    )


def test_computes_exposure_timeline_from_outlines(spark, tmp_path):
    water = [(level, [box(-10, -10, 20 * level, 110)]) for level in range(6)]
    land = [("01001a", [box(0, 0, 100, 100)]), ("01001b", [box(500, 0, 600, 100)])]
    data_dir = write_tables(
        tmp_path,
        outlines=make_outline_rows(land + water),
        census_long=make_census_rows("01001a", 1, 50)
        + make_census_rows("01001b", 1, 70),
        tides=[("01001", 1)],
    )
    rows = flooding.outline_exposure_timeline(spark, data_dir).drop("fips", "year")
    assert_same_rows(
        rows, [(level, 10 * level, 10 * level + 10, 50) for level in range(4)]
    )


@pytest.mark.parametrize(("seed", "step"), [(4, 0.01), (5, 50)])
def test_rasterize_breaks_edge_ties_by_offsetting_centre_right_and_up(
    spark, seed, step
):
    def is_inside(edges, x, y):
        crossings = (
            x0 + (y - y0) * (x1 - x0) / (y1 - y0)
            for x0, y0, x1, y1 in edges
            if (y0 < y) != (y1 < y)
        )
        return sum(crossing < x for crossing in crossings) % 2

    polygons = make_self_intersecting_polygons(seed, step)
    expected = []
    exact = [
        (label, [tuple(map(Fraction, edge)) for edge in get_edges(rings)])
        for label, rings in polygons
    ]
    for column, row in product(range(-7, 7), repeat=2):
        x = 100 * column + 50 + Fraction(1, 10**20)
        y = 100 * row + 50 + Fraction(1, 10**40)
        labels = {label for label, edges in exact if is_inside(edges, x, y)}
        geoids = labels & set("abc")
        levels = labels & set(range(6))
        if geoids:
            expected.append(
                (column, row, min(geoids), min(levels, default=None), len(levels))
            )
    assert_same_rows(
        rasterize(table(spark, "outlines", make_outline_rows(polygons))), expected
    )


def test_rasterize_handles_runs_spanning_full_bitmask_words(spark):
    polygons = [("a", [box(-20_000, 0, 19_200, 100)]), (2, [box(-6400, 0, 6500, 100)])]
    expected = [
        (x, 0, "a", *((2, 1) if -64 <= x < 65 else (None, 0))) for x in range(-200, 192)
    ]
    assert_same_rows(
        rasterize(table(spark, "outlines", make_outline_rows(polygons))), expected
    )


def test_rasterize_matches_reference_on_damaged_data(spark, damaged_dir):
    polygons, cells = read_polygons(damaged_dir), {}
    for geoid in sorted(
        {label for label, _ in polygons if isinstance(label, str)}, reverse=True
    ):
        low, high = bounds(polygons, geoid)
        columns, rows = (
            np.arange(low[i] // 100, high[i] // 100 + 1, dtype=int) for i in (0, 1)
        )
        xs, ys = 100 * columns + 50, 100 * rows + 50
        water = np.array([union_covers(polygons, level, xs, ys) for level in range(6)])
        for row, column in np.argwhere(union_covers(polygons, geoid, xs, ys)):
            levels = np.flatnonzero(water[:, row, column])
            cells[columns[column], rows[row]] = (
                geoid,
                min(levels, default=None),
                len(levels),
            )
    expected = [(*coord, *values) for coord, values in cells.items()]
    assert_same_rows(flooding.rasterize_outlines(spark, damaged_dir), expected)
