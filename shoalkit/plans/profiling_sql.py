"""DuckDB reference queries for the profiling jobs."""

from shoalkit.plans.preparation_sql import (
    cap_outliers_sql,
    iqr_fences_sql,
    median_imputation_ctes,
    unpivot_sql,
    number,
)
from shoalkit.sources.tables import (
    MEASURES,
    ORIGINAL_FEATURES,
    SHEET_COLUMNS,
    TEXT_COLUMNS,
)

_SUMMARY_EXPRS = """min(v) AS min_value, quantile_cont(v, 0.25) AS q1, median(v) AS median_value,
    quantile_cont(v, 0.75) AS q3, max(v) AS max_value"""

NULL_PROFILE = f"""
    SELECT measure AS column_name, position AS column_no,
        CASE WHEN count(v) = count({number("v")}) THEN 'number' ELSE 'text' END AS inferred_kind,
        count(*) AS n_rows, count(v) AS n_present, n_rows - n_present AS n_null, 100 * n_null / n_rows AS null_percent
    FROM ({unpivot_sql("station_readings", "row_id", SHEET_COLUMNS, "{}::VARCHAR".format)})
    GROUP BY measure, position"""

NON_NUMERIC_AUDIT = f"""
    SELECT measure AS column_name, sum(n)::BIGINT AS n_non_numeric, list(v ORDER BY first_id)[:5] AS examples
    FROM (
        SELECT measure, v, count(*) AS n, min(row_id) AS first_id
        FROM ({unpivot_sql("station_readings", "row_id", TEXT_COLUMNS + MEASURES)})
        WHERE v IS NOT NULL AND {number("v")} IS NULL GROUP BY measure, v)
    GROUP BY measure"""

DESCRIBE_MEASURES = f"""
    WITH {median_imputation_ctes()}
    SELECT measure, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_dev,
        std_dev / sqrt(count(*)) AS std_error, {_SUMMARY_EXPRS}
    FROM cells GROUP BY measure"""

CORRELATION_MATRIX = f"""
    WITH {median_imputation_ctes()}
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.v + b.v) AS n_pairs,
        CASE WHEN regr_sxx(a.v, b.v) > 0 AND regr_syy(a.v, b.v) > 0 THEN corr(a.v, b.v) END AS pearson_r
    FROM cells a JOIN cells b USING (row_id) GROUP BY a.measure, b.measure"""

VALUE_COUNTS = f"""
    SELECT measure AS column_name, v AS value_text, count(*) AS n_readings,
        row_number() OVER (PARTITION BY measure ORDER BY count(*) DESC, v) AS place
    FROM ({unpivot_sql("station_readings", "row_id", TEXT_COLUMNS)}) WHERE v IS NOT NULL GROUP BY measure, v"""

HISTOGRAM = f"""
    WITH {median_imputation_ctes()}, clamped AS MATERIALIZED ({cap_outliers_sql("filled", True)}),
    spans AS (
        SELECT measure, count(*) AS n, min(v) AS least, max(v) - min(v) AS span, any_value(q3 - q1) AS iqr
        FROM clamped JOIN (SELECT DISTINCT measure, q1, q3 FROM ({iqr_fences_sql("filled")})) USING (measure)
        WHERE v IS NOT NULL GROUP BY measure),
    layout AS (
        SELECT measure, if(span = 0, least - 0.5, least) AS low, if(span = 0, 1, span) AS width,
            if(span = 0, 1, ceil(span / least(span / (log2(n) + 1), 2 * iqr / n ** (1 / 3)) - 1e-9))::INT AS bins
        FROM spans),
    counts AS (
        SELECT measure, least(floor((v - low) * bins / width + 1e-9), bins - 1) AS bin_no, count(*) AS n
        FROM clamped JOIN layout USING (measure) GROUP BY ALL)
    SELECT measure, bin_no::INT AS bin_no, low + width * bin_no / bins AS low_edge,
        low + width * (bin_no + 1) / bins AS high_edge, coalesce(n, 0) AS n_readings
    FROM (SELECT *, unnest(range(bins)) AS bin_no FROM layout) LEFT JOIN counts USING (measure, bin_no)"""

DENSITY_CURVE = f"""
    WITH {median_imputation_ctes()}, clamped AS MATERIALIZED ({cap_outliers_sql("filled", True)}),
    spans AS (
        SELECT measure, min(v) AS low, max(v) AS high, stddev_samp(v) * count(*) ** (-0.2) AS h
        FROM clamped GROUP BY measure HAVING low < high),
    grid AS (
        SELECT *, low + (high - low) * grid_no / 199 AS grid_value
        FROM (SELECT *, unnest(range(200)) AS grid_no FROM spans))
    SELECT measure, grid_no::INT AS grid_no, grid_value,
        sum(n * exp(-(((grid_value - v) / h) ** 2) / 2)) / sum(n) / (h * sqrt(2 * pi())) AS density
    FROM grid JOIN (SELECT measure, v, count(*) AS n FROM clamped GROUP BY ALL) USING (measure)
    GROUP BY measure, grid_no, grid_value, h"""

BOX_STATS = f"""
    WITH {median_imputation_ctes()}, clamped AS MATERIALIZED ({cap_outliers_sql("filled", False)}),
    stages AS (
        SELECT *, v < low_fence - 1e-9 OR v > high_fence + 1e-9 AS outside
        FROM (
            SELECT 'before' AS stage, * FROM ({iqr_fences_sql("filled")})
            UNION ALL SELECT 'after', * FROM ({iqr_fences_sql("clamped")})))
    SELECT measure, stage, min(v) FILTER (NOT outside) AS low_whisker, q1, median(v) AS median_value, q3,
        max(v) FILTER (NOT outside) AS high_whisker, count(*) FILTER (outside) AS n_outliers
    FROM stages WHERE v IS NOT NULL GROUP BY measure, stage, q1, q3"""

EDA_REPORT = f"""
    SELECT measure AS feature, row_number() OVER (ORDER BY avg(v) DESC, position)::INT AS place, count(*) AS n_points,
        avg(v) AS mean_value, stddev_samp(v) AS std_dev, std_dev / sqrt(n_points) AS std_error, {_SUMMARY_EXPRS}
    FROM ({unpivot_sql("station_components", "point_id", ORIGINAL_FEATURES)}) GROUP BY measure, position"""
