"""Counts moved between boundaries, checked by hand and against clipping convex polygons."""

from itertools import product

import numpy as np
import pytest

from shorecount.operators.spatial.crosswalk import area_crosswalk, deduplicate_counts
from shorecount.plans.boundaries import move_counts
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import read_published
from tests.support import assert_same_rows, table, write_tables
from tests.test_polygons import box, make_outline_rows


def cross(a, b):
    return a[0] * b[1] - a[1] * b[0]


def clipped_area(ring, clip_ring):
    """Return the intersection area of two convex rings. Both must be counterclockwise."""
    for start, end in zip(clip_ring, np.roll(clip_ring, -1, 0)):
        clipped = []
        for p, q in zip(ring, [*ring[1:], *ring[:1]]):
            p_side, q_side = (cross(end - start, point - start) for point in (p, q))
            clipped += [p] if p_side >= 0 else []
            clipped += (
                [p + (q - p) * p_side / (p_side - q_side)]
                if p_side * q_side < 0
                else []
            )
        ring = clipped
    return sum(map(cross, ring, [*ring[1:], *ring[:1]])) / 2


def make_boundary_rows(polygons):
    return [
        (polygon_id, geoid, rings) for polygon_id, (geoid, rings) in enumerate(polygons)
    ]


def test_counts_are_allocated_or_reported_and_rerun_overwrites_output(spark, tmp_path):
    west = [box(0, 0, 100, 100), box(0, 0, 50, 50)]
    east = [box(100, 0, 200, 100)[::-1]]
    targets = [
        ("west", west),
        ("east", east),
        ("east", east),
        ("east", [box(150, 0, 300, 100)]),
    ]
    sources = [
        ("west", west),
        ("astride", [box(50, 50, 250, 150)]),
        ("uncounted", [box(290, 0, 300, 10)]),
        ("sliver", [box(299.5, 99, 400, 200)]),
        ("in the hole", [box(0, 0, 50, 50)]),
        ("empty", None),
        (None, [box(0, 0, 300, 100)]),
    ]
    counts = [
        ("west", 10),
        ("west", 10),
        ("astride", 400),
        ("sliver", 7),
        ("undrawn", 3),
    ]
    outlines_with_flood = make_outline_rows([*targets, (0, west)])
    tables = {
        "outlines": outlines_with_flood,
        "source_outlines": make_boundary_rows(sources),
    }
    output = f"{tmp_path}/output"
    for run, source_counts in enumerate(([("west", 99)], counts)):
        data_dir = write_tables(
            tmp_path / str(run), **tables, source_counts=source_counts
        )
        move_counts(Inputs(spark, data_dir), output)

    expected = {
        "crosswalk": [
            ("west", "west", 7500, 1, 10, 110),
            ("astride", "west", 2500, 0.25, 100, 110),
            ("astride", "east", 7500, 0.75, 300, 300),
            ("uncounted", "east", 100, 1, None, 300),
        ],
        "moved_counts": [("west", 110, 2, 0), ("east", 300, 2, 1)],
        "reports/unreached_sources": [
            ("sliver", 7, "no_target"),
            ("in the hole", None, "no_target"),
            ("empty", None, "no_target"),
            ("undrawn", 3, "no_boundary"),
        ],
    }
    for name, rows in expected.items():
        assert_same_rows(read_published(spark, f"{output}/{name}"), rows)


@pytest.mark.parametrize(
    "options", [{}, {"tile_m": 70.0}, {"edges_per_task": 60}], ids=str
)
def test_crosswalk_matches_convex_polygon_clipping(spark, options):
    rng = np.random.default_rng(2)

    def make_convex_ring():
        angles = np.sort(rng.uniform(0, 2 * np.pi, 7))
        circle = np.column_stack([np.cos(angles), np.sin(angles)])
        return rng.uniform(-500, 500, 2) + rng.uniform(50, 400) * circle

    layers = [{f"unit {n}": make_convex_ring() for n in range(16)} for _ in "st"]
    areas = {
        (s, t): clipped_area(layers[0][s], layers[1][t]) for s, t in product(*layers)
    }
    areas = {pair: area for pair, area in areas.items() if area >= 1}
    expected = [
        (
            source,
            target,
            area,
            area / sum(a for (s, _), a in areas.items() if s == source),
        )
        for (source, target), area in areas.items()
    ]
    layer_rows = (
        make_boundary_rows((name, [list(map(tuple, r))]) for name, r in layer.items())
        for layer in layers
    )
    actual = area_crosswalk(
        *(table(spark, "source_outlines", rows) for rows in layer_rows), **options
    )
    for row, expected_row in zip(
        sorted(actual.collect()), sorted(expected), strict=True
    ):
        assert tuple(row) == pytest.approx(expected_row, abs=1e-4)


def test_keeps_one_square_metre_overlap_and_returns_empty_without_targets(spark):
    sources = table(
        spark,
        "source_outlines",
        make_boundary_rows([("a", [box(-9.1, -9.3, 0.9, 0.7)])]),
    )
    targets = table(
        spark, "source_outlines", make_boundary_rows([("b", [box(-0.1, -0.3, 9, 9)])])
    )
    assert [row.weight for row in area_crosswalk(sources, targets).collect()] == [1]
    assert area_crosswalk(sources, targets.limit(0)).isEmpty()


def test_deduplicate_counts_raises_on_conflict(spark):
    with pytest.raises(Exception, match="conflicting counts for geoid a"):
        deduplicate_counts(
            table(spark, "source_counts", [("a", 1), ("a", 2)])
        ).collect()
