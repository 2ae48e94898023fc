"""Population projection in which all residents of inundated land relocate."""

from pyspark.sql import DataFrame

from shorecount.domain import SCENARIOS
from shorecount.errors import SetupError
from shorecount.operators.flooding import retreat, timeline
from shorecount.operators.population.projection import project
from shorecount.plans.exposure import gridded_land, land_with_population
from shorecount.plans.population import coastal_backcast
from shorecount.session import checkpoint, stored
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish


def retreat_projection(
    inputs: Inputs,
    output: str,
    scenarios: timeline.Scenarios = SCENARIOS,
    room_share: float = retreat.SPARE_CAPACITY_SHARE,
) -> DataFrame:
    """Publish displaced residents' moves and the resulting population for each scenario year."""
    if room_share < 0:
        raise SetupError("the share of room can't be negative")
    coastal_land = checkpoint(
        land_with_population(inputs, gridded_land(inputs)).drop(
            "dry_cells", "dry_people"
        )
    )
    projections = project(
        coastal_backcast(inputs, coastal_land), inputs.read("future_controls")
    )
    population = timeline.with_projected_population(
        coastal_land, projections, scenarios
    )
    centroids = retreat.block_group_centroids(inputs.read("cells"))
    displacement = stored(
        retreat.displacement(population, room_share).join(centroids, "geoid"), "places"
    )
    moves = publish(retreat.plan_moves(displacement), f"{output}/retreat_moves")
    return publish(
        retreat.apply_moves(displacement, moves), f"{output}/retreat_projection"
    )
