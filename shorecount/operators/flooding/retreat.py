"""Coastal retreat: relocate inundated people to the nearest spare capacity in their county."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, greatest, lit

from shorecount.domain import CELL_M
from shorecount.functions.numeric import snap_to_zero
from shorecount.operators.flooding.exposure import with_inundation
from shorecount.operators.spatial.transport import PLACES_PER_TASK, plan_min_cost_moves
from shorecount.operators.tables.reshape import union_all

# A block group's capacity for relocated people, as a share of its non-inundated population.
SPARE_CAPACITY_SHARE = 0.25


def block_group_centroids(cells: DataFrame) -> DataFrame:
    """Compute each block group's centroid ``x, y`` as the mean grid position of its cells."""
    return cells.groupBy("geoid").agg(
        avg("grid_x").alias("x"), avg("grid_y").alias("y")
    )


def displacement(
    scenarios: DataFrame, capacity_share: float = SPARE_CAPACITY_SHARE
) -> DataFrame:
    """Compute the ``displaced`` population and spare capacity (``room``) of each block group.

    ``scenarios`` is a land table with a population for each scenario. Rows with an unknown
    population or land loss are dropped.
    """
    return (
        with_inundation(scenarios)
        .filter("inundated IS NOT NULL")
        .selectExpr(
            "geoid", "fips", "year", "population", "greatest(inundated, 0) AS displaced"
        )
        .withColumn(
            "room", greatest(capacity_share * expr("population - displaced"), lit(0.0))
        )
    )


def plan_moves(
    block_groups: DataFrame, places_per_task: int = PLACES_PER_TASK
) -> DataFrame:
    """Return ``fips, year, origin, destination, people, km`` for a ``displacement`` with centroids.

    Relocates as many people as capacity allows while minimising total distance. Allocating a block
    group's capacity to its own displaced people first preserves optimality: any other use of that
    capacity can be exchanged for a shorter move.
    """
    internal_moves = block_groups.selectExpr(
        "fips",
        "year",
        "geoid AS origin",
        "geoid AS destination",
        "least(displaced, room) AS people",
        "0D AS km",
    )
    surpluses = block_groups.selectExpr(
        "struct(fips, year) AS group",
        "geoid AS place",
        "x",
        "y",
        "displaced - room AS surplus",
    )
    external_moves = plan_min_cost_moves(surpluses, places_per_task).selectExpr(
        "group.*",
        "origin",
        "destination",
        "amount AS people",
        f"distance * {CELL_M} / 1000 AS km",
    )
    return union_all(internal_moves.filter("people > 0"), external_moves)


def apply_moves(block_groups: DataFrame, moves: DataFrame) -> DataFrame:
    """Add each block group's move totals, ``unplaced`` population and final ``residents``."""
    endpoint_flows = moves.selectExpr(
        "year",
        """stack(2, origin, people, 0D, people * km, destination, 0D, people, 0D)
           AS (geoid, sent, taken, travelled)""",
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("sent", "taken", "travelled")]
    return (
        block_groups.join(
            endpoint_flows.groupBy("geoid", "year").agg(*agg_exprs),
            ["geoid", "year"],
            "left",
        )
        .selectExpr(
            "geoid",
            "fips",
            "year",
            "population",
            "displaced",
            "room",
            "least(nvl(sent, 0), displaced) AS moved_out",
            "least(nvl(taken, 0), room) AS moved_in",
            "nvl(travelled, 0) AS person_km",
        )
        .withColumn("unplaced", snap_to_zero(expr("displaced - moved_out")))
        .withColumn("residents", expr("population - displaced + moved_in"))
    )
