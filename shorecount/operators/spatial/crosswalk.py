"""Area-weighted crosswalks for reallocating counts from one set of boundaries to another.

Both sets are partitioned into the same tiles, and a single sweep of each tile finds all overlapping
pairs of units. This avoids a bounding-box join and distributes large units across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from shorecount.functions.numeric import NOISE_TOLERANCE
from shorecount.operators.spatial.overlay import EDGES_PER_TASK, TILE_M, tiled_edges
from shorecount.operators.spatial.trapezoids import (
    OVERLAP_SCHEMA,
    SOURCE,
    TARGET,
    measure_overlaps,
)
from shorecount.operators.tables.joins import attach_group_totals, join_parent
from shorecount.operators.tables.reshape import union_all
from shorecount.session import checkpoint

# Smaller overlaps are slivers caused by digitising the same border differently.
MIN_AREA_M2 = 1.0


def area_crosswalk(
    sources: DataFrame,
    targets: DataFrame,
    min_area: float = MIN_AREA_M2,
    tile_m: float = TILE_M,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Return ``source_geoid, target_geoid, overlap_area, weight`` for overlaps of ``min_area`` or more.

    Both inputs have ``outline_id, geoid, rings`` columns, and a unit is the union of its polygons.
    Each source's weights sum to 1, even if targets overlap or cover only part of it.
    """
    polygons = [
        outlines.filter("geoid IS NOT NULL").select(
            *(
                concat(lit(prefix), name).alias(name)
                for name in ("outline_id", "geoid")
            ),
            lit(None).cast("int").alias("level_ft"),
            "rings",
        )
        for prefix, outlines in ((SOURCE, sources), (TARGET, targets))
    ]
    overlaps = (
        tiled_edges(union_all(*polygons), tile_m, edges_per_task)
        .applyInArrow(measure_overlaps, OVERLAP_SCHEMA)
        .groupBy("source_geoid", "target_geoid")
        .agg(F.sum("area").alias("overlap_area"))
        .filter(col("overlap_area") > max(min_area - NOISE_TOLERANCE, 0))
    )
    total_overlap = F.sum("overlap_area").alias("covered")
    return attach_group_totals(
        checkpoint(overlaps), ["source_geoid"], total_overlap
    ).selectExpr("* EXCEPT (covered)", "overlap_area / covered AS weight")


def deduplicate_counts(counts: DataFrame) -> DataFrame:
    """Deduplicate to one ``geoid, people`` row per unit, failing the job on conflicting counts."""
    conflict_error_sql = "raise_error(concat('conflicting counts for geoid ', geoid))"
    people = expr(
        f"if(min(people) != max(people), {conflict_error_sql}, min(people)) AS people"
    )
    cleaned = counts.filter("geoid IS NOT NULL").selectExpr(
        "geoid", "nanvl(people, NULL) AS people"
    )
    return cleaned.groupBy("geoid").agg(people)


def with_allocated_population(crosswalk: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each row's allocated ``people``, or null if ``deduplicate_counts`` gave no source count."""
    source_counts = counts.selectExpr("geoid AS source_geoid", "people")
    joined = join_parent(crosswalk, source_counts, ["source_geoid"])
    return joined.withColumn("people", expr("weight * people"))


def aggregate_target_counts(allocations: DataFrame) -> DataFrame:
    """Sum ``people`` per target, and count its ``sources`` and those with nulls (``uncounted``)."""
    return allocations.groupBy(col("target_geoid").alias("geoid")).agg(
        expr("sum(people) AS people"),
        expr("count(*) AS sources"),
        expr("count_if(people IS NULL) AS uncounted"),
    )


def find_unmatched_sources(
    sources: DataFrame, counts: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return source units left unallocated because they have no boundary or overlap no target."""
    mapped_sources = sources.filter("geoid IS NOT NULL").selectExpr(
        "geoid", "'no_target' AS reason"
    )
    matched_geoids = crosswalk.selectExpr("source_geoid AS geoid").distinct()
    return (
        counts.join(mapped_sources.distinct(), "geoid", "full")
        .join(matched_geoids, "geoid", "left_anti")
        .fillna({"reason": "no_boundary"})
    )
