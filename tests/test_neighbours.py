"""Tests for block group adjacency, checked against a brute-force scan of neighbouring cells."""

from itertools import product

import numpy as np

from shorecount.operators.spatial.tiles import find_adjacent_geoids
from tests.support import assert_same_rows, table

CELLS_SCHEMA = "geoid string, grid_x int, grid_y int"


def test_finds_neighbours_across_tile_borders_without_wraparound(spark):
    rng = np.random.default_rng(3)
    axis = [-(2**31), 1 - 2**31, *range(-18, 18), 2**31 - 2, 2**31 - 1]
    coords = [coord for coord in product(axis, repeat=2) if rng.random() < 0.7]
    geoids = {coord: str(rng.integers(300)) for coord in coords}
    expected_pairs = {
        tuple(sorted([geoid, geoids[neighbour]]))
        for (x, y), geoid in geoids.items()
        for neighbour in [(x + 1, y), (x, y + 1)]
        if geoids.get(neighbour, geoid) != geoid
    }
    cells = table(
        spark, CELLS_SCHEMA, [(geoid, *coord) for coord, geoid in geoids.items()]
    )
    assert_same_rows(find_adjacent_geoids(cells), list(expected_pairs))


def test_cells_are_partially_aggregated_before_shuffle_or_sort(spark, final_plan):
    cells = spark.range(10_000).selectExpr(
        "string(id DIV 5000) AS geoid",
        "int(id % 100) AS grid_x",
        "int(id DIV 100) AS grid_y",
    )
    actual = find_adjacent_geoids(cells)
    scans = [
        stage for stage in final_plan(actual).split("- Exchange") if "Range (" in stage
    ]
    assert scans and all(
        "partial_bit_or" in stage.split("Range (")[0] for stage in scans
    )
    assert_same_rows(actual, [("0", "1")])
