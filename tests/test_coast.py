"""Tests for coast-wide exposure from grid and polygon inputs, and for sea connectivity."""

import heapq
import re

import numpy as np
import pytest

from shorecount.errors import SetupError
from shorecount.operators.flooding import layers
from shorecount.operators.spatial import crests
from shorecount.operators.spatial.crests import with_minimax_height
from shorecount.operators.spatial.tiles import find_adjacent_geoids
from shorecount.plans.exposure import coast_exposure, gridded_land
from shorecount.queries import flooding, steps
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import read_published
from tests.builders import make_census_rows
from tests.support import assert_same_rows, timestamp_at, read_rows, table, write_tables
from tests.test_polygons import box, make_outline_rows

TERRAIN_SCHEMA = "grid_x int, grid_y int, height double, source boolean"


@pytest.fixture(scope="module")
def coast(tmp_path_factory):
    """Write a grid county, a polygon county, and one with both that stays dry only on the grid."""
    land = [("02001a", [box(0, 0, 10, 10)]), ("02002a", [box(0, 10, 2, 20)])]
    populations = {"01001a": 100, "02001a": 1000, "02002a": 7}
    return write_tables(
        tmp_path_factory.mktemp("coast"),
        cells=[
            (n, geoid, n, 0, 50, 1, 1)
            for n, geoid in enumerate(["01001a"] * 2 + ["02002a"])
        ],
        flooded=[(0, level, timestamp_at(0)) for level in (3, 4, 5)],
        outlines=make_outline_rows(
            land + [(level, [box(-1, -1, level, 30)]) for level in range(6)]
        ),
        census_long=[
            row
            for geoid, n in populations.items()
            for row in make_census_rows(geoid, 1, n)
        ],
        tides=[("01001", 1), ("02001", 1)],
    )


def test_coast_exposure_counts_population_exactly_once(spark, coast, tmp_path):
    actual = coast_exposure(Inputs(spark, coast), str(tmp_path), {2100: 3})
    assert_same_rows(
        actual.drop("year", "level_ft"),
        [
            ("county", "01001", 1, 0, 50, 50, 100),
            ("county", "02001", 0, 1, 300, 400, 1000),
            ("county", "02002", 1, 0, 0, None, None),
            ("state", "01", 1, 0, 50, 50, 100),
            ("state", "02", 1, 1, 300, 400, 1000),
            ("nation", "all", 2, 1, 350, 450, 1100),
        ],
    )
    undefined = read_published(spark, f"{tmp_path}/reports/undefined_coast_exposure")
    assert_same_rows(undefined.select("geoid", "reason"), [("02002a", "no_tide")])


def test_national_stacks_and_dry_land_include_grid_and_polygon_counties(spark, coast):
    tiers = {
        2010: (0, 100, 1000),
        2058: (100, 200, 1000),
        2082: (200, 350, 1100),
        2100: (350, 450, 1100),
    }
    expected_stacks = [
        (
            year,
            name,
            3 - n,
            populations[n],
            sum(populations[:n]),
            sum(populations[: n + 1]),
        )
        for year, populations in tiers.items()
        for n, name in enumerate(["Inundated", "Direct", "Indirect"])
    ]
    assert_same_rows(steps.national_stacks(spark, coast), expected_stacks)
    dry_areas = {
        "01001": [100, 100, 100, 50],
        "02001": [100, 90, 80, 70],
        "02002": [50] * 4,
    }
    expected_land = [
        (fips, year, n, dry_areas[fips][n])
        for fips in dry_areas
        for n, year in enumerate(tiers)
    ]
    assert_same_rows(steps.scenario_dry_land(spark, coast), expected_land)


def test_gridded_land_rejects_precomputed_dry_land(spark, coast):
    with pytest.raises(SetupError, match="needs the grid"):
        gridded_land(Inputs(spark, coast, {"dry_land": "anywhere"}))


def priority_flood(heights, sources):
    minimax_heights = {}
    queue = sorted((heights[coord], coord) for coord in sources)
    while queue:
        height, (x, y) = heapq.heappop(queue)
        if (x, y) not in minimax_heights:
            minimax_heights[x, y] = height
            for coord in heights.keys() & {
                (x + 1, y),
                (x - 1, y),
                (x, y + 1),
                (x, y - 1),
            }:
                heapq.heappush(queue, (max(height, heights[coord]), coord))
    return minimax_heights


def test_minimax_heights_match_priority_flood_across_tile_levels(spark):
    rng = np.random.default_rng(8)
    coords = [
        (x, y) for x in range(-40, 30) for y in range(-20, 50) if rng.random() < 0.8
    ]
    heights = {
        coord: int(rng.integers(-2, 30)) for coord in coords if rng.random() < 0.88
    }
    sources = set(list(heights)[::900])
    rows = [(*coord, heights.get(coord), coord in sources) for coord in coords]
    minimax_heights = priority_flood(heights, sources)
    assert 0.5 * len(heights) < len(minimax_heights) < len(heights)
    actual = with_minimax_height(
        table(spark, TERRAIN_SCHEMA, rows), tile_bits=2, links_per_task=300
    )
    assert_same_rows(actual, [(*row, minimax_heights.get(row[:2])) for row in rows])
    assert with_minimax_height(table(spark, TERRAIN_SCHEMA, [])).count() == 0


def test_axis_aligned_coast_shrinks_at_each_recursion_level(spark, monkeypatch):
    calls, original_resolve = [], crests._resolve
    monkeypatch.setattr(
        crests, "_resolve", lambda *a: calls.append(a) or original_resolve(*a)
    )
    rows = [(x, 0, x % 7, x == 0) for x in range(200)]
    actual = with_minimax_height(
        table(spark, TERRAIN_SCHEMA, rows), tile_bits=2, links_per_task=50
    )
    assert len(calls) == 3
    assert_same_rows(actual, [(*row, min(row[0], 6)) for row in rows])


def test_sea_reach_matches_priority_flood_on_sample_data(spark, damaged_dir):
    cells = read_rows(damaged_dir, "cells")
    sea_ids = {
        cell_id for cell_id, level, _ in read_rows(damaged_dir, "flooded") if level == 0
    }
    heights = {row[2:4]: 0 if row[0] in sea_ids else row[5] for row in cells}
    heights = {
        coord: h for coord, h in heights.items() if h is not None and not np.isnan(h)
    }
    minimax_heights = priority_flood(
        heights, [row[2:4] for row in cells if row[0] in sea_ids]
    )
    expected_by_coord = {
        coord: (h, h > heights[coord]) for coord, h in minimax_heights.items()
    }
    expected = [
        (*row[:2], *expected_by_coord.get(row[2:4], (None, None))) for row in cells
    ]
    assert_same_rows(flooding.sea_reach_heights(spark, damaged_dir), expected)


def test_sea_lookup_avoids_grid_shuffle_and_resolved_cells_skip_final_join(
    spark, tmp_path, settings, monkeypatch, final_plan
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tile_dfs, original_stored = [], crests.stored
    monkeypatch.setattr(
        crests, "stored", lambda *a: tile_dfs.append(a[0]) or original_stored(*a)
    )
    cells = [(x, "a", x, 1, 1, 300 - x, 0) for x in range(300)]
    data_dir = write_tables(tmp_path, cells=cells, flooded=[(0, 0, timestamp_at(0))])
    actual = flooding.sea_reach_heights(spark, data_dir)
    assert re.findall(
        r"- Exchange hashpartitioning\((\w+)", final_plan(tile_dfs[0])
    ) == ["tile_x"]
    assert re.search(r"Filter .*NOT \(via#", final_plan(actual))
    assert_same_rows(actual, [(x, "a", 299 if x else 0, x > 1) for x in range(300)])


@pytest.mark.parametrize("most", [0, 1000])
def test_packed_flood_mask_matches_unpacked_with_and_without_broadcast(
    spark, monkeypatch, most
):
    monkeypatch.setattr(layers, "_MOST_BROADCAST_RUNS", most)
    rng = np.random.default_rng(5)
    ids = [-(2**63), *range(-130, 130), 2**63 - 1]
    cells = table(spark, "cell_id bigint", [(n,) for n in [*ids, 5000]])
    flood_rows = [
        (n, int(level), timestamp_at(0))
        for n in [*ids, 131]
        for level in rng.integers(-1, 7, 4)
    ]
    flooded = table(spark, "flooded", flood_rows)
    expected = layers.with_flood_mask(cells, flooded, [0, 3])
    assert_same_rows(layers.with_packed_flood_mask(cells, flooded, [0, 3, 0]), expected)


def test_adjacency_requires_shared_edge_not_corner(spark):
    cells = [
        ("a", -1, -1),
        ("b", 0, -1),
        ("c", 0, 0),
        ("c", 1, 0),
        (None, 2, 0),
        ("d", 3, 0),
    ]
    actual = find_adjacent_geoids(
        table(spark, "geoid string, grid_x int, grid_y int", [*cells, ("e", 4, 1)])
    )
    assert_same_rows(actual, [("a", "b"), ("b", "c")])
