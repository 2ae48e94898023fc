"""Skew-tolerant joins between small areas and their parent groups.

One county can hold a third of all block groups, and one block group a third of all cells. A window
over such a group would run in one task, so group values are aggregated first and joined back.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from shorecount.functions.codes import parent_key


def join_parent(
    rows: DataFrame, parents: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to their parent table in a form eligible for AQE skew join optimisation.

    Spark broadcasts ``parents`` if it is below the session's broadcast threshold. Otherwise it
    splits skewed partitions of ``rows`` across tasks, but only if no adjacent aggregation or join
    reuses the join's partitioning. A dedicated struct join key guarantees that.
    """
    join_key = struct(*keys)
    keyed_parents = parents.withColumn("join_key", join_key).drop(*keys)
    joined = rows.withColumn("join_key", join_key).join(keyed_parents, "join_key", how)
    return joined.drop("join_key")


def broadcast_if_few(rows: DataFrame, most: int = 200_000) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed table if it has no more than ``most`` rows.

    Without the hint, Spark only detects a small table after shuffling the other side of the join.
    """
    return broadcast(rows) if rows.count() <= most else rows


def choose_join_hint(
    rows: DataFrame, most: int = 200_000, otherwise: str = "merge"
) -> str:
    """Choose a join hint for a stored table, or one of the same size, based on its row count.

    By default Spark decides whether to broadcast from file size. Parquet compresses millions of
    grid positions into a few megabytes, so broadcasting them can exhaust driver memory.
    """
    return "broadcast" if rows.count() <= most else otherwise


def filter_by_counties(rows: DataFrame, counties: DataFrame) -> DataFrame:
    """Return the rows whose geoid belongs to one of ``counties``."""
    with_county = rows.withColumn("county", parent_key("geoid"))
    county_keys = counties.selectExpr("fips AS county")
    return join_parent(with_county, county_keys, ["county"], "left_semi").drop("county")


def attach_group_totals(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` and join the results back to every row of each group."""
    return join_parent(rows, rows.groupBy(*keys).agg(*aggregates), keys)


def assign_batches(units: DataFrame, batch_size: int) -> DataFrame:
    """Add a ``batch`` ID, with about ``batch_size`` block groups per batch.

    Small counties stay intact and share a batch with others. Large counties are salted across
    ``parts`` batches. ``units`` is read three times, so checkpoint it first.
    """
    num_batches = units.count() // batch_size + 1
    num_parts = expr(f"ceil(count(*) / {batch_size}) AS parts")
    batch_id = expr(f"pmod(hash(fips) + pmod(xxhash64(geoid), parts), {num_batches})")
    return attach_group_totals(units, ["fips"], num_parts).withColumn("batch", batch_id)


def natural_join(left: DataFrame, right: DataFrame, how: str = "full") -> DataFrame:
    """Join on all common columns, using null-safe equality."""
    keys = [name for name in left.columns if name in right.columns]
    if not keys:
        raise ValueError("the tables have no column in common")
    left, right = (
        df.withColumn("shared", struct(*keys)).drop(*keys) for df in (left, right)
    )
    return left.join(right, "shared", how).select("shared.*", "*").drop("shared")
