"""Routes to high ground, checked by hand and against Dijkstra's algorithm on the whole grid."""

import heapq
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from shorecount.operators.flooding import connectivity
from shorecount.operators.spatial.halos import Tiling
from shorecount.operators.tables.arrow import repartition_across_tasks
from shorecount.plans import exposure
from shorecount.queries import flooding
from shorecount.sources.inputs import Inputs
from tests.support import assert_same_rows, timestamp_at, read_rows, table, write_tables


def dijkstra_detours(cells, flooded):
    def compute_distances(level):
        flooded_ids = {cell_id for cell_id, level_ft, _ in flooded if level_ft == level}
        dry_cells = {
            (x, y): height
            for cell_id, _, x, y, _, height, _ in cells
            if cell_id not in flooded_ids
        }
        distances = {}
        heap = sorted(
            (0, *coord) for coord in dry_cells if (dry_cells[coord] or 0) > 10
        )
        while heap:
            distance, x, y = heapq.heappop(heap)
            if (x, y) in distances:
                continue
            distances[x, y] = distance
            for dx, dy in product((-1, 0, 1), repeat=2):
                if (x + dx, y + dy) in dry_cells and (
                    (x + dx, y) in dry_cells or (x, y + dy) in dry_cells
                ):
                    heapq.heappush(
                        heap, (distance + (141 if dx and dy else 100), x + dx, y + dy)
                    )
        return {coord: distances.get(coord) for coord in dry_cells}

    baseline = compute_distances(0)
    after_rise = compute_distances(3)
    ids_by_coord = {cell[2:4]: cell[:2] for cell in cells}
    rows = [
        (*ids_by_coord[coord], baseline.get(coord), after_rise[coord])
        for coord in after_rise
    ]
    return [(*row, None if None in row[2:] else row[3] - row[2]) for row in rows]


def parse_ascii_grid(*lines, west=0, south=0):
    """Parse an ASCII grid into rows for the cells and flooded tables.

    Symbols: high ground (H), low ground (.), flooded at 3 ft (~), flooded at 0 ft (o), and
    high ground flooded at 3 ft (X).
    """
    symbols = [
        (x, y, s)
        for y, line in enumerate(lines)
        for x, s in enumerate(line)
        if s != " "
    ]
    cells = [
        (n, "01001", west + x, south + y, 1, 11 if symbol in "HX" else float("nan"), 1)
        for n, (x, y, symbol) in enumerate(symbols)
    ]
    flooded = [
        (n, 0 if s == "o" else 3, timestamp_at(0))
        for n, (*_, s) in enumerate(symbols)
        if s in "~oX"
    ]
    return cells, flooded


def compute_detours(spark, cells, flooded, **options):
    tables = table(spark, "cells", cells), table(spark, "flooded", flooded)
    return connectivity.escape_detours(*tables, **options)


def test_detours_handle_flooded_routes_diagonals_and_non_nested_layers(spark, tmp_path):
    cells, flooded = parse_ascii_grid("H~. .X Ho.", "...~      ", "   .      ")
    inputs = Inputs(spark, write_tables(tmp_path, cells=cells, flooded=flooded))
    distances = {0: (0, 0, 0), 2: (200, 282, 82), 3: (100, None, None), 5: (0, 0, 0)}
    distances |= {
        6: (None, 100, None),
        7: (None, 200, None),
        8: (100, 100, 0),
        9: (141, 141, 0),
    }
    distances |= {10: (241, 241, 0), 12: (382, None, None)}
    expected = [(cell_id, "01001", *row) for cell_id, row in distances.items()]
    assert_same_rows(exposure.escape_detours(inputs, f"{tmp_path}/out"), expected)


def test_sample_detours_match_dijkstra_and_stranded_cell_count(spark, sample_dir):
    result_df = flooding.escape_detours(spark, sample_dir)
    assert_same_rows(
        result_df,
        dijkstra_detours(*(read_rows(sample_dir, n) for n in ("cells", "flooded"))),
    )
    stranded_df = (
        flooding.stranded_population(spark, sample_dir).groupBy().sum("stranded_cells")
    )
    assert (
        result_df.filter("route_m IS NULL AND geoid IS NOT NULL").count()
        == stranded_df.first()[0]
        > 0
    )


@pytest.mark.parametrize("tiling", [Tiling(16, 1), Tiling(5, 7)], ids=str)
def test_detours_match_dijkstra_on_random_multi_tile_grid(spark, tiling):
    symbols = np.random.default_rng(5).choice(
        [*".~o H"], (48, 48), p=[0.66, 0.2, 0.04, 0.097, 0.003]
    )
    cells, flooded = parse_ascii_grid(*map("".join, symbols), west=-20, south=-(2**31))
    expected = dijkstra_detours(cells, flooded)
    assert max(row[3] or 0 for row in expected) > 3000
    assert_same_rows(compute_detours(spark, cells, flooded, tiling=tiling), expected)


def test_route_can_reenter_tile_multiple_times(spark):
    switchbacks = ["~" * 17 + ".", "." * 18, "." + "~" * 17, "." * 18]
    cells, flooded = parse_ascii_grid("H" + "." * 17, *switchbacks, west=2**31 - 18)
    result_df = compute_detours(spark, cells, flooded, tiling=Tiling(12, 2))
    assert_same_rows(result_df, dijkstra_detours(cells, flooded))


def test_tiles_are_repartitioned_across_all_tasks_after_halo_join(spark):
    halos_df = spark.range(640).groupBy(expr("id % 64 AS id")).count()
    repartitioned_df = repartition_across_tasks(
        spark.range(64, numPartitions=1).join(halos_df.hint("merge"), "id")
    )
    assert len(set(repartitioned_df.select(spark_partition_id()).collect())) == 8


@pytest.mark.parametrize("lines", [(), ("..",)])
def test_detours_handle_empty_grid_and_no_high_ground(spark, lines):
    assert_same_rows(
        compute_detours(spark, *parse_ascii_grid(*lines)),
        dijkstra_detours(*parse_ascii_grid(*lines)),
    )
