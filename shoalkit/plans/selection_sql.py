"""DuckDB reference query for the correlation pruning job."""

from shoalkit.plans.preparation_sql import cap_outliers_sql, median_imputation_ctes

CORRELATION_PRUNING = f"""
    WITH {median_imputation_ctes()}, clamped AS MATERIALIZED ({cap_outliers_sql("filled", False)}),
    pairs AS (
        SELECT a.measure, sign(a.position - b.position) AS later, coalesce(var_pop(a.v), 0) AS own,
            coalesce(var_pop(b.v), 0) AS other, if(own > 0 AND other > 0, abs(corr(a.v, b.v)), 0) AS r
        FROM clamped a JOIN clamped b USING (row_id) GROUP BY a.measure, a.position, b.position)
    SELECT measure, min(own) AS pop_variance, pop_variance > 0.01 AS passes_variance,
        NOT bool_or(r > 0.9 AND if(abs(own - other) <= 1e-9 * own, later < 0, own < other)) AS kept_by_variance,
        NOT bool_or(r > 0.8 AND later > 0) AS kept_by_order
    FROM pairs GROUP BY measure"""
