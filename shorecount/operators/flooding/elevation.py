"""Exposure based only on elevation above today's high-water mark. Each job scans the grid once."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, zeroifnull

from shorecount.domain import FLOOD_CURVE
from shorecount.functions.aggregates import sum_skip_missing
from shorecount.functions.numeric import snap_to_zero, interpolate, nan_to_null
from shorecount.functions.templates import literal
from shorecount.operators.flooding.layers import assigned_cells
from shorecount.operators.tables.quantiles import weighted_quantile, with_running_weight
from shorecount.operators.tables.reshape import to_long

Curve = Sequence[tuple[float, float]]


@dataclass(frozen=True)
class ElevationThresholds:
    """Elevation thresholds for the exposure models, in metres."""

    rise_m: float = 0.5
    # Height of the 100-year flood above high water.
    flood_m: float = 0.75
    # Upper bound of the low-elevation coastal zone.
    zone_m: float = 10.0

    def binary_models(self) -> dict[str, str]:
        """Return each binary model's SQL predicate for whether a cell is exposed."""
        return {
            "coastal_zone": f"elevation_m <= {literal(self.zone_m)}",
            "floodplain": f"elevation_m < {literal(self.flood_m)}",
            "high_water": f"elevation_m <= {literal(self.rise_m)}",
        }

    def tier(self) -> str:
        """Return SQL for a cell's tier under the unified model."""
        # Round off floating-point error, or 0.1 + 0.2 would exceed an elevation of 0.3.
        flood_top_m = round(self.rise_m + self.flood_m, 9)
        return f"""
            CASE WHEN elevation_m IS NULL OR isnan(elevation_m) THEN 'unknown'
                 WHEN elevation_m <= {literal(self.rise_m)} THEN 'inundated'
                 WHEN elevation_m < {literal(flood_top_m)} THEN 'direct'
                 WHEN elevation_m <= {literal(self.zone_m)} THEN 'indirect'
                 ELSE 'none' END
        """


def classify_elevation(
    cells: DataFrame, thresholds: ElevationThresholds = ElevationThresholds()
) -> DataFrame:
    """Aggregate cell count, area and population by block group and tier of the unified model."""
    return (
        assigned_cells(cells)
        .groupBy("geoid", "fips", expr(thresholds.tier()).alias("tier"))
        .agg(
            count("*").alias("cell_count"),
            F.sum("area").alias("area"),
            sum_skip_missing("population").alias("population"),
        )
    )


def binary_exposure(
    cells: DataFrame,
    model: str,
    thresholds: ElevationThresholds = ElevationThresholds(),
) -> DataFrame:
    """Sum the exposed population and area per block group.

    ``model`` is a key of ``ElevationThresholds.binary_models``.
    """
    is_exposed = thresholds.binary_models()[model]
    return (
        assigned_cells(cells)
        .groupBy("geoid", "fips")
        .agg(
            sum_skip_missing("population").alias("population"),
            sum_skip_missing("population", is_exposed).alias("exposed_people"),
            sum_skip_missing("area", is_exposed).alias("exposed_area"),
        )
    )


def compare_models(
    cells: DataFrame, thresholds: ElevationThresholds = ElevationThresholds()
) -> DataFrame:
    """Sum the exposed population per county under the three binary models and the unified model."""
    predicates = {
        "population": "true",
        "unknown_elevation": "tier = 'unknown'",
        **thresholds.binary_models(),
        **{tier: f"tier = '{tier}'" for tier in ("inundated", "direct", "indirect")},
    }
    return (
        assigned_cells(cells)
        .withColumn("tier", expr(thresholds.tier()))
        .groupBy("fips")
        .agg(
            *(
                sum_skip_missing("population", predicate).alias(name)
                for name, predicate in predicates.items()
            )
        )
    )


def flood_probability(
    cells: DataFrame,
    rise_m: float = ElevationThresholds.rise_m,
    curve: Curve = FLOOD_CURVE,
) -> DataFrame:
    """Compute each cell's flood probability in percent, today and after a rise of ``rise_m``."""
    return cells.select(
        "cell_id",
        interpolate("elevation_m", curve).alias("probability_now"),
        interpolate(f"(elevation_m - {literal(rise_m)})", curve).alias(
            "probability_risen"
        ),
    )


def expected_flooded_population(
    cells: DataFrame,
    rises_cm: Sequence[int] = (0, 50, 90, 180),
    curve: Curve = FLOOD_CURVE,
) -> DataFrame:
    """Compute the expected flooded population per county and rise, and its increase over today."""

    def sum_expected_population(rise_cm: int) -> Column:
        probability_pct = interpolate(
            f"(elevation_m - {literal(rise_cm / 100)})", curve
        )
        return zeroifnull(F.sum(probability_pct * col("population") / 100))

    county_totals = (
        assigned_cells(cells)
        .groupBy("fips")
        .agg(
            sum_expected_population(0).alias("today"),
            array(*map(sum_expected_population, rises_cm)).alias("risen"),
        )
    )
    labels = {"rise_cm": rises_cm, "index": range(len(rises_cm))}
    return to_long(
        county_totals, ["fips", "today"], labels, people="risen[{index}]"
    ).select(
        "fips",
        "rise_cm",
        snap_to_zero(col("people")).alias("expected_people"),
        snap_to_zero(expr("people - today")).alias("added_people"),
    )


def elevation_profile(
    cells: DataFrame, step_cm: int = 25, steps: int = 40
) -> DataFrame:
    """Compute cumulative population and area per county over ``steps`` bands above high water."""
    # Rounding keeps a cell exactly on a band boundary from being assigned to the next band.
    step_sql = f"""
        CASE WHEN elevation_m <= 0 THEN 0
             WHEN elevation_m <= {step_cm * steps} / 100
                 THEN nearest + int(elevation_m > nearest * {step_cm} / 100)
             ELSE -1 END
    """
    bands = (
        assigned_cells(cells)
        .withColumn("nearest", expr(f"rint(elevation_m * 100 / {step_cm})"))
        .groupBy("fips", expr(step_sql).cast("int").alias("step"))
        .agg(expr("struct(sum(population) AS people, sum(area) AS area) AS band"))
        .groupBy("fips")
        .agg(expr("map_from_entries(collect_list(struct(step, band))) AS bands"))
    )
    cumulative_window = Window.partitionBy("fips").orderBy("top_cm")
    return (
        bands.selectExpr("fips", "bands", f"explode(sequence(0, {steps})) AS step")
        .selectExpr(
            "fips",
            f"step * {step_cm} AS top_cm",
            "nvl(bands[step].people, 0) AS band_people",
            "nvl(bands[step].area, 0) AS band_area",
        )
        .withColumns(
            {
                "cumulative_people": F.sum("band_people").over(cumulative_window),
                "cumulative_area": F.sum("band_area").over(cumulative_window),
            }
        )
        .drop("band_area")
    )


def elevation_quantiles(
    cells: DataFrame, percentiles: Sequence[int] = (10, 50, 90)
) -> DataFrame:
    """Compute population-weighted elevation percentiles per county."""
    histogram = (
        assigned_cells(cells)
        .withColumn("value", nan_to_null("elevation_m"))
        .filter("population > 0 AND value IS NOT NULL")
        .groupBy("fips", "value")
        .agg(F.sum("population").alias("weight"))
    )
    return (
        with_running_weight(histogram, ["fips"])
        .groupBy("fips")
        .agg(
            F.sum("weight").alias("people"),
            *(weighted_quantile(pct / 100).alias(f"p{pct}") for pct in percentiles),
        )
    )
