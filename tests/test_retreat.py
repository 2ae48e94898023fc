"""Moves away from drowned land, checked by hand, against every plan and by seeking savings."""

from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shorecount.operators.flooding import retreat
from shorecount.operators.spatial import transport
from shorecount.operators.spatial.simplex import UNMATCHED, solve_transport
from shorecount.plans.retreat import retreat_projection
from shorecount.queries import flooding, flooding_sql
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import read_published
from tests.support import assert_same_rows, run_sql, table

POINTS = st.lists(st.builds(complex, st.integers(0, 3), st.integers(0, 3)), max_size=6)


def total_transport_cost(plan, origins, destinations):
    return sum(
        v * abs(origins[i] - destinations[j])
        for i, j, v in plan
        if UNMATCHED not in (i, j)
    )


@given(POINTS, POINTS)
@settings(deadline=None)
def test_transport_cost_matches_brute_force_assignment(sources, sinks):
    smaller, larger = sorted((sources, sinks), key=len)
    min_cost = min(
        sum(abs(a - b) for a, b in zip(smaller, perm)) for perm in permutations(larger)
    )
    (origins, supply), (dests, demand) = (
        np.unique(p, return_counts=True) for p in (sources, sinks)
    )
    plan = solve_transport(origins, supply, dests, demand)
    assert sum(v for i, j, v in plan if UNMATCHED not in (i, j)) == pytest.approx(
        len(smaller)
    )
    assert total_transport_cost(plan, origins, dests) == pytest.approx(min_cost)


@pytest.mark.parametrize("room", [0.3, 3])
def test_large_transport_plan_has_no_negative_cost_cycle(room):
    rng = np.random.default_rng(4)
    origins, dests = (rng.random(n) + 1j * rng.random(n) for n in (70, 90))
    supply = rng.exponential(1, 70)
    demand = rng.exponential(room, 90)
    flows = np.zeros((71, 91))
    for i, j, amount in solve_transport(origins, supply, dests, demand):
        flows[i, j] = amount
    assert flows[:-1].sum(axis=1) == pytest.approx(supply, abs=1e-8)
    assert flows[:, :-1].sum(axis=0) == pytest.approx(demand, abs=1e-8)
    assert flows[:-1, :-1].sum() == pytest.approx(min(supply.sum(), demand.sum()))

    costs = np.pad(abs(origins[:, None] - dests), (0, 1))
    swap_costs = (costs[:, None] - np.where(flows > 0, costs, -np.inf)).min(axis=2)
    for via in range(len(swap_costs)):
        swap_costs = np.minimum(
            swap_costs, swap_costs[:, via, None] + swap_costs[via] + 1e-12
        )
    assert swap_costs.diagonal().min() > -1e-7


def test_large_groups_use_bounded_partitions_and_stay_near_optimal(spark, monkeypatch):
    original_replan = transport._replan_part
    max_moves = 600

    def replan_with_limit(moves):
        if len(moves) > max_moves:
            raise MemoryError("too many moves in one task")
        return original_replan(moves)

    monkeypatch.setattr(transport, "_replan_part", replan_with_limit)
    rng = np.random.default_rng(9)
    points = rng.uniform(-300, 300, 700) + 1j * rng.uniform(0, 100, 700)
    coastal = points.imag < rng.uniform(0, 70, 700)
    sizes = rng.exponential(100, 700)
    groups = {
        capacity: np.where(coastal, sizes, -sizes * capacity / 10)
        for capacity in (3, 8)
    }
    rows = [
        (g, n, p.real, p.imag, groups[g][n])
        for g in groups
        for n, p in enumerate(points)
    ]
    locations = table(
        spark, "group int, place int, x double, y double, surplus double", rows
    )
    actual = transport.plan_min_cost_moves(locations, max_moves).toPandas()
    for group, surplus in groups.items():
        moves = actual[actual.group == group]
        endpoints = moves.origin, moves.destination
        outflow, inflow = (
            np.bincount(endpoint, moves.amount, 700) for endpoint in endpoints
        )
        assert (outflow <= surplus.clip(0) + 1e-6).all() and (
            inflow <= (-surplus).clip(0) + 1e-6
        ).all()
        assert outflow.sum() == pytest.approx(
            min(surplus[coastal].sum(), -surplus[~coastal].sum())
        )
        optimal = solve_transport(
            points[coastal], surplus[coastal], points[~coastal], -surplus[~coastal]
        )
        cost_ratio = (
            moves.amount
            @ moves.distance
            / total_transport_cost(optimal, points[coastal], points[~coastal])
        )
        assert 1 - 1e-9 < cost_ratio < 1.01


def test_moves_use_local_capacity_first_and_stay_within_county(spark):
    rows = [
        ("a", "01001", 100, 60, 0, 0),
        ("b", "01001", 80, 0, 30, 40),
        ("c", "01001", 40, 40, 300, 400),
        ("d", "01002", 900, 0, 1, 1),
    ]
    schema = "geoid string, fips string, population double, displaced double, x double, y double"
    locations = table(spark, schema, rows).selectExpr(
        "*", "2100 AS year", "(population - displaced) / 4 AS room"
    )
    moves = retreat.plan_moves(locations)
    assert_same_rows(
        moves, [("01001", 2100, "a", "a", 10, 0), ("01001", 2100, "a", "b", 20, 5)]
    )
    expected = [
        ("a", 30, 10, 100, 30, 50),
        ("b", 0, 20, 0, 0, 100),
        ("c", 0, 0, 0, 40, 0),
        ("d", 0, 0, 0, 0, 900),
    ]
    actual = retreat.apply_moves(locations, moves)
    assert_same_rows(actual.select("geoid", *actual.columns[-5:]), expected)


def test_retreat_conserves_population_and_minimises_distance_on_damaged_data(
    spark, damaged_dir
):
    actual = flooding.retreat_projection(spark, damaged_dir).toArrow()
    expected = run_sql(damaged_dir, flooding_sql.DISPLACEMENT)
    assert_same_rows(actual.select(range(6)), expected.drop_columns(["x_km", "y_km"]))
    rows = actual.to_pandas().merge(
        expected.select(["geoid", "year", "x_km", "y_km"]).to_pandas()
    )
    for _, county in rows.groupby(["fips", "year"]):
        points = (county.x_km + 1j * county.y_km).to_numpy()
        plan = solve_transport(points, county.displaced, points, county.room)
        moved = min(county.displaced.sum(), county.room.sum())
        sums = [county[name].sum() for name in ("moved_out", "moved_in", "person_km")]
        assert sums == pytest.approx(
            [moved, moved, total_transport_cost(plan, points, points)], abs=1e-4
        )
        assert (county.residents + county.unplaced).sum() == pytest.approx(
            county.population.sum()
        )
    assert rows.person_km.sum() > 0


def test_rerun_with_zero_capacity_overwrites_published_moves(spark, tiny_dir, tmp_path):
    for share in (0.25, 0):
        rows = retreat_projection(
            Inputs(spark, tiny_dir), str(tmp_path), {2010: 3}, share
        )
        assert read_published(spark, f"{tmp_path}/retreat_moves").isEmpty() == (
            share == 0
        )
    assert rows.where("abs(unplaced - displaced) > 1e-6").isEmpty()
