"""DuckDB reference queries for the first two exploration stages."""

from shoalkit.plans.preparation import CATEGORIES
from shoalkit.plans.preparation_sql import (
    cap_outliers_sql,
    median_imputation_ctes,
    pivot_sql,
)
from shoalkit.sources.tables import MEASURES, TEXT_COLUMNS

_IMPUTED_TEXT_EXPRS = ", ".join(f"""coalesce({name}, (
        SELECT {name} FROM station_readings WHERE {name} IS NOT NULL GROUP BY ALL ORDER BY count(*) DESC, {name} LIMIT 1
    )) AS {name}""" for name in TEXT_COLUMNS)

EXPLORE_PREPROCESS = f"""
    WITH {median_imputation_ctes()}
    SELECT * FROM (SELECT row_id, stn_code, {_IMPUTED_TEXT_EXPRS} FROM station_readings)
    JOIN (SELECT row_id, {pivot_sql(MEASURES)} FROM ({cap_outliers_sql("filled", True)}) GROUP BY row_id) USING (row_id)"""

_CODE_EXPRS = ", ".join(
    f"if({column} IS NULL, NULL, dense_rank() OVER (ORDER BY {column}) - 1)::INT AS {prefix}_code"
    for column, prefix in CATEGORIES.items()
)
_SOURCE_COLUMNS = {
    f"{prefix}_scaled": f"{prefix}_code" for prefix in CATEGORIES.values()
} | {name: name for name in MEASURES}
_STANDARDIZED_EXPRS = ", ".join(
    f"""if(min({source}) OVER () = max({source}) OVER (), {source} * 0,
        ({source} - avg({source}) OVER ()) / stddev_pop({source}) OVER ()) AS {name}"""
    for name, source in _SOURCE_COLUMNS.items()
)

EXPLORE_SCALE_ENCODE = f"""
    SELECT row_id, type_code, state_code, {_STANDARDIZED_EXPRS} FROM (SELECT *, {_CODE_EXPRS} FROM ({EXPLORE_PREPROCESS}))"""
