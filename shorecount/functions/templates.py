"""SQL expression templates, expanded for each year, vintage or water level.

Block-group tables use a wide format, one column per year, to shuffle one row instead of eight. An
expression over such a set of columns is written once, as a SQL template with ``{placeholders}``.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: int | float | str) -> str:
    """Format ``value`` as a SQL literal. Floats become doubles rather than decimals."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def expand_template(template: str, **values: Iterable) -> list[str]:
    """Render ``template`` once per position in ``values``, which must have equal lengths."""
    rows = zip(*values.values(), strict=True)
    return [template.format(**dict(zip(values, row))) for row in rows]


def for_each(template: str, **values: Iterable) -> list[Column]:
    """Build one column per value.

    Example: ``for_each("p{year} / h{year} AS size_{year}", year=years)``.
    """
    return [F.expr(expr) for expr in expand_template(template, **values)]


def array_from_template(template: str, **values: Iterable) -> Column:
    """Build an array column with one element per value."""
    return F.expr(f"array({', '.join(expand_template(template, **values))})")


def sum_from_template(template: str, **values: Iterable) -> str:
    """Build a SQL expression that adds one term per value. The sum is null if any term is null."""
    return f"({' + '.join(expand_template(template, **values))})"


def case_from_template(template: str, **values: Iterable) -> Column:
    """Build a CASE with one branch per value, on the column named by the first key of ``values``."""
    column = next(iter(values))
    branches = expand_template(f"WHEN {{{column}}} THEN {template}", **values)
    return F.expr(f"CASE {column} {' '.join(branches)} END")
