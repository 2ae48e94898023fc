"""Exact quantiles of groups that are too large for one task.

Spark's ``percentile`` collects a group's values in one task's memory. This module range-partitions
a histogram instead, so a quantile becomes an ordinary aggregate over cumulative weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, zeroifnull

from shorecount.functions.templates import literal
from shorecount.session import checkpoint


def with_running_weight(
    histogram: DataFrame, keys: Sequence[str], weights: Sequence[str] = ("weight",)
) -> DataFrame:
    """Add ``running_<weight>`` and ``total_<weight>`` to rows of ``(*keys, value, *weights)``.

    Requires one row per group and value. Rows are range-partitioned evenly, so each window covers
    either one partition or one row per partition, rather than an entire group.
    """
    partitioned = checkpoint(
        histogram.repartitionByRange(*keys, "value").withColumn(
            "slice", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy("slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "slice")
        .agg(*(F.sum(w).alias(w) for w in weights))
        .select(
            *keys,
            "slice",
            *(
                zeroifnull(F.sum(w).over(preceding_window)).alias(f"earlier_{w}")
                for w in weights
            ),
            *(F.sum(w).over(group_window).alias(f"total_{w}") for w in weights),
        )
    )
    partition_window = Window.partitionBy(*keys, "slice").orderBy("value")
    running_sums = {
        f"running_{w}": col(f"earlier_{w}") + F.sum(w).over(partition_window)
        for w in weights
    }
    return (
        partitioned.join(offsets, [*keys, "slice"])
        .withColumns(running_sums)
        .drop("slice", *(f"earlier_{w}" for w in weights))
    )


def interpolated_quantile(share: float) -> Column:
    """Return an aggregate that interpolates at ``share * (n - 1)``, using frequency weights."""
    position = f"{literal(share)} * (total_weight - 1)"
    lower = f"min(value) FILTER (WHERE running_weight > floor({position}))"
    upper = f"min(value) FILTER (WHERE running_weight > ceil({position}))"
    return expr(f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))")


def weighted_quantile(share: float) -> Column:
    """Return an aggregate for the lowest value whose running weight reaches ``share`` of the total."""
    return expr(
        f"min(value) FILTER (WHERE running_weight >= {literal(share)} * total_weight)"
    )
