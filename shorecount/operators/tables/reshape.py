"""Pivot, unpivot, union, deduplication and rollup helpers."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, struct

from shorecount.domain import AREA_WIDTHS
from shorecount.functions.codes import parent_key, label_position
from shorecount.functions.templates import for_each, expand_template, literal


@dataclass(frozen=True)
class LongTable:
    """A long-format table of ``(geoid, variable, *measures)`` and its mapping to wide columns."""

    rows: DataFrame
    # Name of the output column that indicates whether a geoid is present in this table.
    flag: str
    # Maps variable codes to labels.
    variables: Mapping[str, str]
    # Maps measures to wide column name templates with a ``{label}`` placeholder.
    measures: Mapping[str, str]


def to_wide(*tables: LongTable) -> DataFrame:
    """Pivot long tables to one row per geoid in any of them, using one aggregation and no joins.

    Missing rows produce nulls and exact duplicates are ignored. Conflicting values for the same
    geoid and variable fail the job, since picking one of them would hide a broken load.
    """
    agg_args = {
        name.format(
            label=label
        ): f"({table.flag}_{measure}) FILTER (WHERE slot = {slot})"
        for table in tables
        for measure, name in table.measures.items()
        for slot, label in enumerate(table.variables.values(), start=1)
    }
    flags = [table.flag for table in tables]
    # A downstream join would push this filter into its own branch only, preventing exchange reuse.
    encoded = union_all(*map(_encode_variables, tables)).filter("geoid IS NOT NULL")
    aggregated = encoded.groupBy("geoid", "stray").agg(
        *for_each("nvl(max({flag}), false) AS {flag}", flag=flags),
        *for_each("min{cell} AS {name}", cell=agg_args.values(), name=agg_args),
        *for_each("max{cell} AS max_{name}", cell=agg_args.values(), name=agg_args),
    )
    has_conflict = " OR ".join(expand_template("{name} != max_{name}", name=agg_args))
    error_expr = (
        "raise_error(concat('conflicting values for one variable of geoid ', geoid))"
    )
    # This filter references every aggregate, so all consumers share one scan and shuffle.
    return aggregated.filter(
        f"if({has_conflict}, {error_expr}, {' OR '.join(flags)})"
    ).select(
        "geoid",
        parent_key("geoid").alias("fips"),
        *flags,
        *for_each("nanvl({name}, NULL) AS {name}", name=agg_args),
    )


def _encode_variables(table: LongTable) -> DataFrame:
    """Encode variables as indices, and nulls as NaN so that ``min`` and ``max`` don't skip them.

    A row with an unmapped variable is emitted twice: once to mark its geoid as present, and once
    under its own ``stray`` key, which is used only for conflict detection.
    """
    keys = "nvl2(slot, array(''), array('', concat('=', variable)))"
    return (
        table.rows.withColumn(
            "slot", label_position(col("variable"), list(table.variables))
        )
        .withColumn("stray", explode(F.expr(keys)))
        .selectExpr(
            "geoid",
            "stray",
            "if(stray = '', slot, 1) AS slot",
            f"stray = '' AS {table.flag}",
            *(
                f"nvl({name}, double('NaN')) AS {table.flag}_{name}"
                for name in table.measures
            ),
        )
    )


def to_long(
    wide_df: DataFrame,
    keep: Sequence[str],
    labels: Mapping[str, Sequence],
    **measures: str,
) -> DataFrame:
    """Unpivot each row to one row per label, preserving nulls, without a shuffle.

    ``labels`` maps the new key columns to equal-length lists. Each measure is a SQL template over
    them: ``to_long(df, ["fips"], {"year": years}, housing="h{year}")``.
    """
    columns = [
        *([literal(label) for label in values] for values in labels.values()),
        *(expand_template(template, **labels) for template in measures.values()),
    ]
    stack_args = ", ".join(expr for row in zip(*columns) for expr in row)
    aliases = ", ".join([*labels, *measures])
    return wide_df.selectExpr(
        *keep, f"stack({len(columns[0])}, {stack_args}) AS ({aliases})"
    )


def union_all(*tables: DataFrame) -> DataFrame:
    """Union tables by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    names = df.columns
    start = names.index(first)
    stop = names.index(last)
    if start > stop:
        raise ValueError(f"column {first} comes after column {last}")
    return names[start : stop + 1]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row that sorts last by ``order_by``.

    Rows are partially aggregated map-side, so a hot key costs no more to shuffle than any other.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *value_columns)).alias("latest")
    )
    return latest.select(*keys, "latest.*").select(*df.columns)


def roll_up(
    df: DataFrame, area_types: Sequence[str], keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate block-group rows to each area type and to the national level in one shuffle.

    The result has ``area_type`` and ``area_code`` columns. The national ``area_code`` is ``all``.
    """
    pairs = [f"'{area}', left(geoid, {AREA_WIDTHS[area]})" for area in area_types] + [
        "'nation', 'all'"
    ]
    expanded = df.selectExpr(
        "*", f"stack({len(pairs)}, {', '.join(pairs)}) AS (area_type, area_code)"
    )
    return expanded.groupBy("area_type", "area_code", *keys).agg(*aggregates)
