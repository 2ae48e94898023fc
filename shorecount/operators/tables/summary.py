"""Summary statistics for profiling numeric columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shorecount.functions.numeric import nan_to_null
from shorecount.functions.templates import array_from_template, literal
from shorecount.operators.tables.quantiles import (
    interpolated_quantile,
    with_running_weight,
)
from shorecount.operators.tables.reshape import to_long, union_all
from shorecount.sources.literals import create_inline_table


def summarise_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute counts, min, max, mean and exact quartiles for every column of the named tables.

    Null and NaN count as missing. Values are pre-aggregated into counts before any shuffle.
    """
    histogram = union_all(*(_histogram(name, df) for name, df in tables.items()))
    return (
        with_running_weight(histogram, ["column_name"])
        .groupBy("column_name")
        .agg(
            F.sum("weight").alias("known_values"),
            expr("sum(rows - weight) AS missing_values"),
            F.min("value").alias("minimum"),
            interpolated_quantile(0.25).alias("q1"),
            interpolated_quantile(0.5).alias("median"),
            expr("try_divide(sum(value * weight), sum(weight)) AS mean"),
            interpolated_quantile(0.75).alias("q3"),
            F.max("value").alias("maximum"),
        )
    )


def _histogram(table_name: str, df: DataFrame) -> DataFrame:
    """Count the ``rows`` per distinct value of each column. Missing values get zero ``weight``."""
    column_indices = range(len(df.columns))
    labels = {"number": column_indices, "source": df.columns}
    unpivoted = to_long(
        df, ["1 AS rows"], labels, value="nvl(double(`{source}`), double('NaN'))"
    )
    # Zero-count placeholders keep the columns of an empty table in the result.
    placeholders = create_inline_table(
        df.sparkSession, zip(column_indices), ["number"]
    ).selectExpr("number", "double('NaN') AS value", "0 AS rows")
    qualified_names = array_from_template(
        "{name}", name=[literal(f"{table_name}.{name}") for name in df.columns]
    )
    return (
        union_all(unpivoted.drop("source"), placeholders)
        .groupBy("number", "value")
        .agg(F.sum("rows").alias("rows"))
        .select(
            qualified_names[col("number")].alias("column_name"),
            nan_to_null("value").alias("value"),
            expr("if(isnan(value), 0, rows) AS weight"),
            "rows",
        )
    )
