"""Sum aggregates with explicit null handling. Spark's built-in ``sum`` always skips nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_strict(expr: str, where: str = "true") -> Column:
    """Sum a SQL expression, returning null if any value is null or NaN, or if there are no rows.

    If one block group's housing stock is unknown, the county total is unknown, not smaller.
    """
    return F.expr(
        f"nanvl(sum(nvl({expr}, double('NaN'))) FILTER (WHERE {where}), NULL)"
    )


def sum_skip_missing(expr: str, where: str = "true") -> Column:
    """Sum a SQL expression, skipping null and NaN values. Return 0 if no values remain."""
    return F.expr(f"nvl(sum(nanvl({expr}, NULL)) FILTER (WHERE {where}), 0)")
