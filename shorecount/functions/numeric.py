"""Numeric expressions that return null for undefined results, never an error, infinity or NaN."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, nanvl, try_divide, when

from shorecount.functions.templates import literal, sum_from_template

# Population differences smaller than this are floating-point noise.
NOISE_TOLERANCE = 1e-6


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number and propagates it through sums."""
    return nanvl(value, lit(None))


def safe_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning null if the denominator is 0 or either operand is null or NaN."""
    return nan_to_null(try_divide(numerator, denominator))


def snap_to_zero(value: Column) -> Column:
    """Replace values whose magnitude is below ``NOISE_TOLERANCE`` with 0."""
    return when(F.abs(value) < NOISE_TOLERANCE, 0.0).otherwise(value)


def interpolate(x: str, points: Sequence[tuple[float, float]]) -> Column:
    """Linearly interpolate ``points`` at the SQL expression ``x``, clamping at the endpoints."""
    points = sorted((float(px), float(py)) for px, py in points)
    (first_x, first_y), (last_x, last_y) = points[0], points[-1]
    branches = [f"WHEN {x} <= {literal(first_x)} THEN {literal(first_y)}"]
    for (x0, y0), (x1, y1) in pairwise(points):
        line = (
            f"{literal(y0)} + ({x} - {literal(x0)}) * {literal((y1 - y0) / (x1 - x0))}"
        )
        branches.append(f"WHEN {x} < {literal(x1)} THEN {line}")
    branches.append(
        f"WHEN {x} >= {literal(last_x)} AND NOT isnan({x}) THEN {literal(last_y)}"
    )
    return expr(f"CASE {' '.join(branches)} END")


def least_squares_slope(points: Mapping[int, str]) -> Column:
    """Compute the row-wise least-squares slope over columns given as ``{x: column}``.

    Null values are skipped. The slope is 0 if fewer than two remain.
    """
    x_offset = sum(points) // len(points)
    terms = {"x": [x - x_offset for x in points], "y": list(points.values())}
    count = sum_from_template("nvl2({y}, 1, 0)", **terms)
    sum_x = sum_from_template("nvl2({y}, {x}, 0)", **terms)
    sum_xx = sum_from_template("nvl2({y}, {x} * {x}, 0)", **terms)
    sum_y = sum_from_template("nvl({y}, 0)", **terms)
    sum_xy = sum_from_template("nvl({y}, 0) * {x}", **terms)
    numerator = f"{count} * {sum_xy} - {sum_x} * {sum_y}"
    denominator = f"{count} * {sum_xx} - {sum_x} * {sum_x}"
    return expr(f"nvl(try_divide({numerator}, {denominator}), 0)")
