"""Tests for grid connectivity and distance against flood fill and brute-force references."""

from collections import defaultdict, namedtuple

import numpy as np
import pytest

from shorecount.operators.flooding import connectivity
from shorecount.operators.spatial.distance import with_distance
from shorecount.operators.spatial.graph import connected_components
from tests.support import assert_same_rows, timestamp_at, read_rows, table

Cell = namedtuple("Cell", "id geoid x y area elevation people")


def flood_fill(nodes, get_neighbours):
    """Yield each connected component of ``nodes`` as a list."""
    unvisited = set(nodes)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component += discovered
        yield component


def find_regions(cells):
    cell_by_coord = {(cell.x, cell.y): cell for cell in cells}
    offsets = [(1, 0), (-1, 0), (0, 1), (0, -1)]
    for component in flood_fill(
        cell_by_coord, lambda p: [(p[0] + dx, p[1] + dy) for dx, dy in offsets]
    ):
        yield [cell_by_coord[coord] for coord in component]


def people(cells):
    return sum(cell.people or 0 for cell in cells)


def make_synthetic_coast():
    """Build cell and flood rows for a random four-tile patch, a long creek and the int32 limits."""
    rng = np.random.default_rng(4)
    patch_coords = [
        (x, y) for x in range(-30, 30) for y in range(-30, 30) if rng.random() < 0.95
    ]
    creek_coords = [(x, 511 + x // 5 % 2) for x in range(-700, 700)]
    creek_coords += [(x, 512 - x // 5 % 2) for x in range(-700, 700, 5)]
    int_min, int_max = -(2**31), 2**31 - 1
    boundary_coords = [
        (int_min, int_min),
        (int_max, int_max),
        (int_max - 1, int_max),
        (int_min, int_max),
    ]
    coords = patch_coords + creek_coords + boundary_coords
    cells, flooded = [], [(-5, 3, timestamp_at(0))]
    for i, (cell_id, (x, y)) in enumerate(zip(rng.permutation(len(coords)), coords)):
        geoid = [None, "01001a", "01001b", "02001a"][rng.integers(4)]
        elevation_m = [11.0, 10.0, None, np.nan][
            rng.choice(4, p=[0.02, 0.9, 0.04, 0.04])
        ]
        cells.append(
            (cell_id, geoid, x, y, cell_id % 7, elevation_m, cell_id % 3 or None)
        )
        flood_probs = {0: 0.15, 3: 0.5} if i < len(patch_coords) else {3: 1}
        flooded += [
            (cell_id, level, timestamp_at(0))
            for level in flood_probs
            if rng.random() < flood_probs[level]
        ]
    return cells, flooded + flooded[::4]


@pytest.fixture(scope="module", params=["made_up", "sample", "dry"])
def coast(request, spark, damaged_dir):
    """Return the (cells, flooded) DataFrames, the Cell records and flooded cell IDs by level."""
    cells, flooded = make_synthetic_coast()
    if request.param == "sample":
        cells, flooded = read_rows(damaged_dir, "cells"), read_rows(
            damaged_dir, "flooded"
        )
    if request.param == "dry":
        flooded = []
    flooded_ids = {
        level: {row[0] for row in flooded if row[1] == level} for level in (0, 3)
    }
    tables = table(spark, "cells", cells), table(spark, "flooded", flooded)
    return tables, [Cell(*cell) for cell in cells], flooded_ids


def test_flood_patches(coast):
    tables, cells, flooded_ids = coast
    expected = []
    for patch in find_regions(
        cell
        for cell in cells
        if cell.id in flooded_ids[3] and cell.id not in flooded_ids[0]
    ):
        geoids = {cell.geoid for cell in patch} - {None}
        totals = len(patch), sum(cell.area for cell in patch), people(patch)
        expected.append(
            (min(patch).id, *totals, len(geoids), len({geoid[:5] for geoid in geoids}))
        )
    assert_same_rows(connectivity.flood_patches(*tables), expected)


def test_stranded_population(coast):
    tables, cells, flooded_ids = coast

    def find_stranded_ids(level):
        dry_regions = find_regions(
            cell for cell in cells if cell.id not in flooded_ids[level]
        )
        low_regions = (
            region
            for region in dry_regions
            if not any((cell.elevation or 0) > 10 for cell in region)
        )
        return {cell.id for region in low_regions for cell in region}

    stranded_ids = find_stranded_ids(3)
    baseline_unsafe_ids = find_stranded_ids(0) | flooded_ids[0]
    stranded_by_county = defaultdict(list)
    for cell in cells:
        if cell.geoid:
            stranded_by_county[cell.geoid[:5]] += [cell] * (cell.id in stranded_ids)
    expected = [
        (
            fips,
            len(stranded),
            people(stranded),
            people(c for c in stranded if c.id not in baseline_unsafe_ids),
        )
        for fips, stranded in stranded_by_county.items()
    ]
    assert_same_rows(connectivity.stranded_population(*tables), expected)


def test_connected_components_across_multiple_partitions(spark):
    rng = np.random.default_rng(5)
    chain = rng.permutation(150) - 75
    edges = [*zip(chain, chain[1:]), *rng.integers(100, 300, (120, 2))]
    edges += [(1000, leaf) for leaf in range(900, 1100)]
    edges = [(min(edge), max(edge)) for edge in edges if edge[0] != edge[1]]
    neighbours = defaultdict(set)
    for low, high in edges:
        neighbours[low].add(high)
        neighbours[high].add(low)
    components = flood_fill(neighbours, neighbours.get)
    expected = [
        (node, min(component)) for component in components for node in component
    ]
    actual_df = connected_components(
        table(spark, "low bigint, high bigint", edges), links_per_task=40
    )
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("reach", [0, 10, 16])
def test_distance_to_nearest_target_cell(spark, reach):
    coords = np.array([(x, y) for x in range(-70, 70) for y in range(-20, 20)])
    targets = np.random.default_rng(6).choice(coords, 6)
    distances = (
        np.abs(coords[:, None] - targets).max(axis=2).min(axis=1).clip(max=reach + 1)
    )
    assert len(set(distances)) == reach + 2
    schema = "grid_x int, grid_y int"
    actual_df = with_distance(
        table(spark, schema, coords), table(spark, schema, targets), reach
    )
    assert_same_rows(
        actual_df, [(*coord, distance) for coord, distance in zip(coords, distances)]
    )
