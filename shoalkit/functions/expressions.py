"""Column expressions for numbers and vectors.

Most of these are applied to dozens of columns at a time, so they are parsed from a SQL string in a single call.
Building them from ``Column`` operators would cost one JVM round trip per operator.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    from_json,
    get,
    ifnull,
    lit,
    posexplode,
)

# Matches a decimal number with an optional exponent and optional surrounding spaces. Possessive quantifiers
# keep matching time linear on long strings.
NUMBER_PATTERN = (
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)


def quoted(name: str) -> str:
    """Backtick-quote a column name so Spark treats it literally, even if it contains dots or spaces."""
    return "`" + name.replace("`", "``") + "`"


def double(number: float) -> str:
    """Format a number as a SQL double literal without losing precision."""
    number = float(number)
    return f"({number!r}D)" if math.isfinite(number) else f"double('{number}')"


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal with the given SQL ``element_type`` as a single expression, regardless of length."""
    json_text = json.dumps(list(values), default=lambda value: value.tolist())
    return from_json(lit(json_text), f"array<{element_type}>")


def literal_at(values: Iterable, element_type: str, position: str | Column) -> Column:
    """Look up the element of ``values`` at each row's zero-based ``position``."""
    return get(array_literal(values, element_type), position)


def evaluate_once(column: Column) -> Column:
    """Wrap ``column`` in a generator so the optimizer does not inline its expression at every use."""
    return explode(array(column))


def unrolled_array(template: str, positions: Iterable[int]) -> Column:
    """Build an array by substituting each of ``positions`` for ``{i}`` in the SQL ``template``.

    Unlike ``transform``, this supports codegen and may contain aggregates.
    """
    return expr(
        f"array({', '.join(template.format(i=position) for position in positions)})"
    )


def unrolled_sum(template: str, positions: Iterable[int]) -> Column:
    """Build a sum by substituting each of ``positions`` for ``{i}`` in the SQL ``template``."""
    return expr(" + ".join(template.format(i=position) for position in positions))


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array of doubles. Adding zero normalizes -0.0 to 0.0."""
    values = ", ".join(f"double({quoted(name)}) + 0D" for name in columns)
    return expr(f"CAST(array({values}) AS ARRAY<DOUBLE>)")


def array_to_columns(array_column: str, names: Sequence[str]) -> dict[str, Column]:
    """Map ``names`` to the leading elements of an array column, for use with ``withColumns``."""
    return {name: get(array_column, position) for position, name in enumerate(names)}


def unpivot_numeric(columns: Sequence[str]) -> Column:
    """Unpivot to one row per cell, with the column's ``position`` and the ``value`` cast to double."""
    return posexplode(to_double_array(columns)).alias("position", "value")


def unpivot_text(columns: Sequence[str]) -> Column:
    """Unpivot to one row per cell, with the column's ``position`` and the ``value`` cast to string."""
    values = ", ".join(f"string({quoted(name)})" for name in columns)
    return posexplode(expr(f"CAST(array({values}) AS ARRAY<STRING>)")).alias(
        "position", "value"
    )


def _finite_or_null_sql(value: str) -> str:
    # Modulo infinity preserves finite numbers and maps the rest to NaN, so ``value`` is evaluated only once.
    return f"nanvl({value} % double('inf'), NULL)"


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinities with null."""
    return expr(_finite_or_null_sql(f"double({quoted(name)})"))


def parse_number(name: str) -> Column:
    """Parse a string column as a finite double, or null if invalid. A plain cast would accept ``1d`` or ``NaN``."""
    text = quoted(name)
    number = _finite_or_null_sql(f"try_cast({text} AS DOUBLE)")
    return expr(f"IF({text} RLIKE r'{NUMBER_PATTERN}', {number}, NULL)")


def fill(name: str, value: float | str) -> Column:
    """Replace nulls with ``value``. In a numeric column, NaNs are replaced too."""
    if isinstance(value, str):
        return ifnull(quoted(name), lit(value))
    return expr(f"coalesce(nanvl({quoted(name)}, NULL), {double(value)})")


def clamp(name: str, low: float, high: float) -> Column:
    """Clamp a column to the given bounds. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = quoted(name)
    low = double(low)
    high = double(high)
    return expr(
        f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"
    )


def rescale(name: str, centre: float, scale: float) -> Column:
    """Subtract ``centre`` from a column and divide by ``scale``."""
    return expr(f"({quoted(name)} - {double(centre)}) / {double(scale)}")


def offset(name: str, centre: float) -> Column:
    """Subtract ``centre`` from a column, replacing nulls with NaN so downstream code needs no null checks."""
    return expr(f"coalesce({quoted(name)} - {double(centre)}, double('nan'))")


def squared_distance(columns: Sequence[str], centre: Iterable[float]) -> Column:
    """Compute the squared Euclidean distance to a fixed point."""
    diffs = (
        f"({quoted(name)} - {double(coord)})"
        for name, coord in zip(columns, centre, strict=True)
    )
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def weighted_sum(columns: Sequence[str], weights: Iterable[float]) -> Column:
    """Compute the dot product of the columns with fixed ``weights``."""
    terms = (
        f"{quoted(name)} * {double(weight)}"
        for name, weight in zip(columns, weights, strict=True)
    )
    return expr(" + ".join(terms))


def exact_mean(name: str) -> Column:
    """Build a mean aggregate that is exact when all values in a group are equal."""
    value = f"double({quoted(name)})"
    return expr(f"IF(min({value}) = max({value}), min({value}), avg({value}))")


def exact_dispersion(agg_function: str, name: str) -> Column:
    """Apply a variance or standard deviation aggregate, returning exactly 0 when all values in a group are equal."""
    value = f"double({quoted(name)})"
    return expr(f"{agg_function}({value}) * int(min({value}) < max({value}))")
