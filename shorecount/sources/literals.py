"""Small inline tables defined in code, such as scenarios and fitted parameters."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shorecount.functions.templates import literal


def create_inline_table(
    spark: SparkSession, rows: Iterable[Sequence], names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of literal rows, inlined in the plan so Spark knows its exact size."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    return spark.sql(f"VALUES {values}").toDF(*names)
