"""DuckDB reference queries for the preparation jobs, and SQL fragments shared with other queries.

The ``*_sql`` modules define the expected results that the jobs are tested against. They are not optimised for speed.
"""

from __future__ import annotations

from collections.abc import Iterable

from shoalkit.plans.preparation import (
    CANDIDATE_FEATURES,
    CATEGORIES,
    DECLARED_RANGES,
    RANGE_FEATURES,
    TYPE_FLAGS,
)
from shoalkit.sources.tables import MEASURES, SHEET_COLUMNS, TEXT_COLUMNS


def number(text: str) -> str:
    """Build a SQL expression that parses ``text`` as a finite double, or yields null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST({text} AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END)"


def unpivot_sql(table: str, key: str, columns: Iterable[str], value_fn=str) -> str:
    """Build a query that unpivots ``columns`` to long format: ``key``, ``measure``, ``position`` and ``v``."""
    return " UNION ALL ".join(
        f"SELECT {key}, '{name}' AS measure, {position} AS position, {value_fn(name)} AS v FROM {table}"
        for position, name in enumerate(columns, 1)
    )


def pivot_sql(columns: Iterable[str]) -> str:
    """Build the aggregate expressions that pivot long-format rows back into ``columns``."""
    return ", ".join(
        f"max(v) FILTER (measure = '{name}') AS {name}" for name in columns
    )


def iqr_fences_sql(source: str) -> str:
    """Build a query that adds per-measure quartiles and IQR fences to the long-format ``source``."""
    return f"""
        SELECT *, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
        FROM {source} JOIN (
            SELECT measure, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM {source} GROUP BY measure
        ) USING (measure)"""


def cap_outliers_sql(source: str, cap_zero_iqr: bool) -> str:
    """Build a query that caps values in the long-format ``source`` at their measure's IQR fences."""
    return f"""
        SELECT row_id, measure, position,
            CASE WHEN q1 = q3 AND NOT {cap_zero_iqr} THEN v
                 WHEN v < low_fence THEN low_fence WHEN v > high_fence THEN high_fence ELSE v END AS v
        FROM ({iqr_fences_sql(source)})"""


def median_imputation_ctes(table: str = "station_readings") -> str:
    """Build the CTEs ``cells`` (unpivoted numeric measures) and ``filled`` (nulls imputed with the median)."""
    return f"""
        cells AS MATERIALIZED ({unpivot_sql(table, "row_id", MEASURES, number)}),
        filled AS MATERIALIZED (
            SELECT row_id, measure, position, coalesce(v, middle) AS v
            FROM cells JOIN (SELECT measure, median(v) AS middle FROM cells GROUP BY measure) USING (measure))"""


TYPED_READINGS = f"""
    SELECT row_id, stn_code, {", ".join(TEXT_COLUMNS)}, {", ".join(f"{number(name)} AS {name}" for name in MEASURES)}
    FROM station_readings WHERE {" + ".join(f"({name} IS NOT NULL)::INT" for name in SHEET_COLUMNS)} >= 5"""

_FLAG_EXPRS = ", ".join(
    f"coalesce(type_water_body = '{category}', false)::DOUBLE AS {name}"
    for name, category in TYPE_FLAGS.items()
)
CLEAN_AND_DERIVE = f"""
    WITH coded AS (SELECT * FROM station_readings WHERE stn_code IS NOT NULL), {median_imputation_ctes("coded")},
    derived AS MATERIALIZED (
        SELECT measures.*,
            {", ".join(f"measures.{high} - measures.{low} AS {name}" for name, (low, high) in RANGE_FEATURES.items())},
            {_FLAG_EXPRS}
        FROM (SELECT row_id, {pivot_sql(MEASURES)} FROM filled GROUP BY row_id) measures JOIN coded USING (row_id)),
    candidates AS MATERIALIZED ({unpivot_sql("derived", "row_id", CANDIDATE_FEATURES)})
    SELECT row_id, stn_code, {pivot_sql(CANDIDATE_FEATURES)}
    FROM ({cap_outliers_sql("candidates", False)}) JOIN coded USING (row_id)
    WHERE NOT EXISTS (SELECT 1 FROM filled WHERE v IS NULL)
    GROUP BY row_id, stn_code"""

CATEGORY_CODES = f"""
    SELECT measure AS column_name, v AS value, (row_number() OVER (PARTITION BY measure ORDER BY v) - 1)::INT AS code
    FROM (SELECT DISTINCT measure, v FROM ({unpivot_sql("station_readings", "row_id", CATEGORIES)}))
    WHERE v IS NOT NULL"""

_DUMMY_EXPRS = ", ".join(
    f"list_transform({prefix}_levels[2:], lambda level: coalesce(level = {column}, false)::INT) AS {prefix}_dummies"
    for column, prefix in CATEGORIES.items()
)
_LEVEL_EXPRS = ", ".join(
    f"coalesce(list_sort(list(DISTINCT {column}) FILTER ({column} IS NOT NULL)), []) AS {prefix}_levels"
    for column, prefix in CATEGORIES.items()
)
ONE_HOT_ENCODE = f"SELECT row_id, {_DUMMY_EXPRS} FROM station_readings, (SELECT {_LEVEL_EXPRS} FROM station_readings)"

_RESCALED_EXPRS = ", ".join(
    f"({number(name)} - {low}) / ({high} - {low}) * 6 - 3 AS {name}"
    for name, (low, high) in DECLARED_RANGES.items()
)
FIXED_RANGE_SCALE = f"SELECT row_id, {_RESCALED_EXPRS} FROM station_readings"
