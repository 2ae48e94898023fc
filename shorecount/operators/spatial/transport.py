"""Minimum-cost transport: move as much of each group's surplus as fits, minimising total distance.

A plan is a table of moves, where unshipped supply and unused capacity have a null endpoint. Any
subset can be re-solved independently without changing what each place sends or receives, and doing
so never increases the total distance. A group that fits in one task is solved optimally.

Larger groups use a multilevel scheme, starting from an exact solution between clusters of places.
Clusters are then split level by level. At each level, nearby moves are re-solved with varying
partition boundaries until convergence. Amounts are exact and the total distance is near-optimal.
"""

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright, struct

from shorecount.functions.templates import literal, sum_from_template
from shorecount.operators.spatial.simplex import TOLERANCE, UNMATCHED, solve_transport
from shorecount.operators.tables.arrow import factorize, repartition_across_tasks
from shorecount.operators.tables.joins import attach_group_totals, join_parent
from shorecount.operators.tables.quantiles import with_running_weight
from shorecount.operators.tables.reshape import union_all
from shorecount.session import stored

_ENDPOINT_FILTERS = {"origin": "surplus > 0", "destination": "surplus < 0"}
_ROUTE = [
    "group",
    *(end + suffix for end in _ENDPOINT_FILTERS for suffix in ("", "_x", "_y")),
]
_DISTANCE = "hypot(origin_x - destination_x, origin_y - destination_y)"

# Each cluster contains 2 ** 2 members from the next finer level.
_LEVEL_BITS = 2

# A level has converged once a sweep reduces no group's total distance by more than this fraction.
_MIN_SWEEP_IMPROVEMENT = 5e-4

# Partition boundaries rotate by the golden angle between sweeps, so no orientation repeats.
_GOLDEN_ANGLE = math.pi * (3 - math.sqrt(5))

# Limits each task's distance matrix to 128 MB.
PLACES_PER_TASK = 8000

# Subproblems are re-solved many times, so they are smaller than the task limit by this factor.
_PARTS_PER_TASK = 4


def plan_min_cost_moves(
    places: DataFrame, places_per_task: int = PLACES_PER_TASK
) -> DataFrame:
    """Plan the moves within each group as rows of ``group, origin, destination, amount, distance``.

    ``places`` has columns ``group, place, x, y, surplus``, with coordinates in grid units. A
    negative surplus is spare capacity. The result is deterministic.
    """
    places = stored(places.filter(F.abs("surplus") >= TOLERANCE), "places")
    endpoint_counts = [
        F.expr(f"count_if({predicate}) AS {end}s")
        for end, predicate in _ENDPOINT_FILTERS.items()
    ]
    places = attach_group_totals(places, ["group"], *endpoint_counts)
    places = places.filter("origins > 0 AND destinations > 0")
    group_size = F.expr("origins + destinations")
    plans = [_replan(_build_no_move_plan(places.filter(group_size <= places_per_task)))]
    max_group_size = places.agg(F.max(group_size)).first()[0] or 0
    if max_group_size > places_per_task:
        levels = math.ceil(math.log2(max_group_size / places_per_task) / _LEVEL_BITS)
        part_size = max(places_per_task // _PARTS_PER_TASK, 2)
        plans.append(
            _solve_multilevel(
                places.filter(group_size > places_per_task), levels, part_size
            )
        )
    moves = union_all(*plans).filter("origin IS NOT NULL AND destination IS NOT NULL")
    return moves.selectExpr(
        "group", *_ENDPOINT_FILTERS, "amount", f"{_DISTANCE} AS distance"
    )


def _build_no_move_plan(places: DataFrame) -> DataFrame:
    """Build the initial plan, in which all supply and capacity is unmatched."""
    sides = [
        places.filter(predicate).selectExpr(
            "group", *_endpoint_aliases(end), "abs(surplus) AS amount"
        )
        for end, predicate in _ENDPOINT_FILTERS.items()
    ]
    return union_all(*sides).withColumn("part", lit(0))


def _endpoint_aliases(end: str) -> list[str]:
    return [f"place AS {end}", f"x AS {end}_x", f"y AS {end}_y"]


def _replan(moves: DataFrame) -> DataFrame:
    schema = moves.select(*_ROUTE, "amount").schema
    subproblems = repartition_across_tasks(moves, "group", "part").groupBy(
        "group", "part"
    )
    return subproblems.applyInArrow(_replan_part, schema)


def _replan_part(moves: pa.Table) -> pa.Table:
    endpoint_tables, solver_args = [], []
    for end in _ENDPOINT_FILTERS:
        rows = moves.filter(moves[end].is_valid())
        rows = rows.sort_by([(end, "ascending"), ("amount", "ascending")])
        place_ids = factorize(rows[end])
        endpoints = rows.select([end, f"{end}_x", f"{end}_y"]).take(
            np.unique(place_ids, True)[1]
        )
        endpoint_tables.append(endpoints)
        solver_args.append(
            endpoints[f"{end}_x"].to_numpy() + 1j * endpoints[f"{end}_y"].to_numpy()
        )
        solver_args.append(np.bincount(place_ids, rows["amount"]))
    *endpoint_indices, amounts = map(np.array, zip(*solve_transport(*solver_args)))
    columns = [moves["group"].take(np.zeros(len(amounts), int))]
    for endpoints, indices in zip(endpoint_tables, endpoint_indices):
        columns += endpoints.take(pa.array(indices, mask=indices == UNMATCHED)).columns
    return pa.table([*columns, amounts], [*_ROUTE, "amount"])


def _solve_multilevel(places: DataFrame, levels: int, most: int) -> DataFrame:
    """Solve, from coarse to fine, groups that need ``levels`` of clustering to fit in one task."""
    flagged = places.withColumn("sends", col("surplus") > 0)
    ranked = stored(
        _with_z_order_rank(flagged, ["group", "sends"], "x", "y", 0.0, ["place"]),
        "places",
    )
    indexed = ranked.selectExpr("group", "sends", "rank AS place", "x", "y", "surplus")
    angles = (step * _GOLDEN_ANGLE for step in count(1))
    moves = _replan(_build_no_move_plan(_cluster_places(indexed, levels)))
    for level in reversed(range(levels)):
        finer = _cluster_places(indexed, level) if level else indexed
        for end in _ENDPOINT_FILTERS:
            moves = _refine_moves(
                stored(_split(moves, finer, end), "moves"), end, next(angles), most
            )
        moves = _refine_until_converged(moves, angles, most)
    for end, predicate in _ENDPOINT_FILTERS.items():
        place_lookup = ranked.filter(predicate).selectExpr(
            "group", f"rank AS {end}", "place"
        )
        moves = join_parent(moves, place_lookup, ["group", end], "inner")
        moves = moves.drop(end).withColumnRenamed("place", end)
    return moves


def _with_z_order_rank(
    rows: DataFrame, keys: list[str], x: str, y: str, turn: float, tiebreakers: list
) -> DataFrame:
    """Add a zero-based ``rank`` per group along a Z-order curve rotated by ``turn`` radians."""
    cos = literal(math.cos(turn))
    sin = literal(math.sin(turn))
    rotated = {
        "u": f"floor({cos} * {x} + {sin} * {y})",
        "v": f"floor({cos} * {y} - {sin} * {x})",
    }
    z_index = sum_from_template(
        "shiftleft(2L * getbit(u, {bit}) + getbit(v, {bit}), 2 * {bit})", bit=range(31)
    )
    rows = rows.withColumns({name: F.expr(expr) for name, expr in rotated.items()})
    rows = rows.withColumns(
        {"value": struct(F.expr(z_index), *tiebreakers), "weight": lit(1)}
    )
    return with_running_weight(rows, keys).withColumn("rank", col("running_weight") - 1)


def _deterministic_sum(value: str) -> Column:
    """Sum as decimals so that the result does not depend on row order."""
    return F.expr(f"double(sum(CAST({value} AS decimal(38, 12))))")


def _cluster_places(places: DataFrame, level: int) -> DataFrame:
    """Aggregate places that are consecutive in Z-order into clusters at their weighted centroid."""
    surplus = _deterministic_sum("surplus")
    centroid = [
        (_deterministic_sum(f"{axis} * surplus") / surplus).alias(axis) for axis in "xy"
    ]
    cluster = shiftright("place", _LEVEL_BITS * level).alias("place")
    return places.groupBy("group", "sends", cluster).agg(
        *centroid, surplus.alias("surplus")
    )


def _split(moves: DataFrame, finer: DataFrame, end: str) -> DataFrame:
    """Split each move across the members of its ``end`` cluster, in proportion to their surplus."""
    members = finer.filter(_ENDPOINT_FILTERS[end]).withColumn(
        "cluster", shiftright("place", _LEVEL_BITS)
    )
    cluster_total = _deterministic_sum("surplus").alias("whole")
    members = attach_group_totals(
        members, ["group", "cluster"], cluster_total
    ).selectExpr(
        "group", "cluster", *_endpoint_aliases(end), "surplus / whole AS share"
    )
    coarse = moves.withColumnRenamed(end, "cluster").drop(f"{end}_x", f"{end}_y")
    split = join_parent(coarse, members, ["group", "cluster"])
    return split.selectExpr(*_ROUTE, "amount * nvl(share, 1) AS amount")


def _refine_moves(moves: DataFrame, end: str, turn: float, most: int) -> DataFrame:
    """Sort moves by the Z-order of their ``end`` and re-solve them in chunks of up to ``most``."""
    routes = moves.groupBy(*_ROUTE).agg(_deterministic_sum("amount").alias("amount"))
    x, y = (
        f"coalesce({end}_{axis}, origin_{axis}, destination_{axis})" for axis in "xy"
    )
    ranked = _with_z_order_rank(routes, ["group"], x, y, turn, list(_ENDPOINT_FILTERS))
    return stored(
        _replan(ranked.withColumn("part", F.expr(f"rank DIV {most}"))), "moves"
    )


def _refine_until_converged(
    moves: DataFrame, turns: Iterator[float], most: int
) -> DataFrame:
    def compute_costs(plan: DataFrame, alias: str) -> DataFrame:
        return plan.groupBy("group").agg(
            _deterministic_sum(f"amount * {_DISTANCE}").alias(alias)
        )

    while True:
        previous_costs = compute_costs(moves, "before")
        for end in _ENDPOINT_FILTERS:
            moves = _refine_moves(moves, end, next(turns), most)
        improved = col("after") < (1 - _MIN_SWEEP_IMPROVEMENT) * col("before")
        if (
            previous_costs.join(compute_costs(moves, "after"), "group")
            .filter(improved)
            .isEmpty()
        ):
            return moves
