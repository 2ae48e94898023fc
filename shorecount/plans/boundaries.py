"""Jobs that reallocate counts from other boundaries to the constant block-group boundaries."""

from pyspark.sql import DataFrame

from shorecount.operators.spatial import crosswalk
from shorecount.operators.spatial.overlay import TILE_M
from shorecount.operators.tables.joins import join_parent
from shorecount.plans.reports import publish_report
from shorecount.session import checkpoint
from shorecount.sources.inputs import Inputs
from shorecount.sources.store import publish


def block_group_outlines(inputs: Inputs) -> DataFrame:
    """Read the polygons of the constant block-group boundaries."""
    return inputs.read("outlines").filter("layer = 'block_group'")


def move_counts(inputs: Inputs, output: str, tile_m: float = TILE_M) -> DataFrame:
    """Publish the crosswalk from source_outlines to block groups, and reallocate source_counts."""
    sources, counts = map(inputs.read, ("source_outlines", "source_counts"))
    return publish_crosswalk(
        sources, block_group_outlines(inputs), counts, output, tile_m
    )


def publish_crosswalk(
    sources: DataFrame,
    targets: DataFrame,
    counts: DataFrame,
    output: str,
    tile_m: float = TILE_M,
) -> DataFrame:
    """Publish the ``crosswalk`` and ``moved_counts`` tables for any two sets of boundaries.

    ``counts`` holds ``people`` per source ``geoid``. Counts that match no target are reported, so
    the report and the reallocated counts together account for the whole population.
    """
    counts = checkpoint(crosswalk.deduplicate_counts(counts))
    weights = crosswalk.area_crosswalk(sources, targets, tile_m=tile_m)
    allocated = checkpoint(crosswalk.with_allocated_population(weights, counts))
    publish_report(
        crosswalk.find_unmatched_sources(sources, counts, allocated),
        output,
        "unreached_sources",
    )
    totals = publish(
        crosswalk.aggregate_target_counts(allocated), f"{output}/moved_counts"
    )
    totals = totals.selectExpr("geoid AS target_geoid", "people AS target_people")
    return publish(
        join_parent(allocated, totals, ["target_geoid"]), f"{output}/crosswalk"
    )
