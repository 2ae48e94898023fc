"""Flood probability as a function of height above the water level, fitted to the flood layers."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from shorecount.domain import METRES_PER_FOOT, WATER_LEVELS_FT
from shorecount.functions.templates import array_from_template, literal
from shorecount.operators.flooding.layers import (
    explode_water_levels,
    flooded_at,
    with_flood_mask,
)
from shorecount.session import checkpoint


def fit_flood_curve(cells: DataFrame, flooded: DataFrame) -> DataFrame:
    """Fit a logistic curve and return one row: ``examples, positives, intercept, slope, log_loss``.

    Each cell with a known elevation contributes one example per water level. Identical examples are
    pre-aggregated, so the optimiser iterates over a small histogram and the grid is scanned once.
    The curve is null unless both wet and dry examples exist.
    """
    histogram = checkpoint(_examples_by_height(cells, flooded))
    intercept = slope = lit(None).cast("double")
    if all(histogram.agg(F.sum("wet"), F.sum("dry")).first()):
        examples = histogram.select(
            array_to_vector(array("height")).alias("features"),
            expr("stack(2, 1D, wet, 0D, dry) AS (label, weight)"),
        )
        model = LogisticRegression(weightCol="weight").fit(
            examples.filter("weight > 0")
        )
        intercept = lit(model.intercept)
        slope = lit(float(model.coefficients[0]))

    # Per-example log loss, in a numerically stable form that avoids overflow.
    loss = "(greatest({logit}, 0) + log1p(exp(-abs({logit}))))"
    total_loss = (
        f"sum(wet * {loss.format(logit='-logit')} + dry * {loss.format(logit='logit')})"
    )
    return histogram.withColumn("logit", intercept + slope * col("height")).agg(
        expr("nvl(sum(wet + dry), 0) AS examples"),
        expr("nvl(sum(wet), 0) AS positives"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        expr(f"{total_loss} / sum(wet + dry) AS log_loss"),
    )


def _examples_by_height(cells: DataFrame, flooded: DataFrame) -> DataFrame:
    wet_counts = array_from_template(
        "count_if({listed})", listed=map(flooded_at, WATER_LEVELS_FT)
    )
    counts_by_elevation = (
        with_flood_mask(cells.dropna(subset=["elevation_m"]), flooded)
        .groupBy("elevation_m")
        .agg(count("*").alias("cells"), wet_counts.alias("wet"))
    )
    return explode_water_levels(counts_by_elevation).selectExpr(
        f"elevation_m - {literal(METRES_PER_FOOT)} * level_ft AS height",
        "wet[level_ft] AS wet",
        "cells - wet[level_ft] AS dry",
    )
