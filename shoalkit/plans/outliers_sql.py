"""DuckDB reference queries for the outlier jobs."""

from shoalkit.plans.preparation_sql import iqr_fences_sql, median_imputation_ctes
from shoalkit.sources.tables import SAMPLE_MEASURES

_OUTLIER_SIDES = f"""
    WITH {median_imputation_ctes()}
    SELECT *, CASE WHEN v < low_fence - 1e-9 THEN 'low' WHEN v > high_fence + 1e-9 THEN 'high' END AS side
    FROM ({iqr_fences_sql("filled")}) WHERE v IS NOT NULL"""

IQR_OUTLIERS = f"""
    SELECT row_id, measure, v AS cell_value, side, low_fence, high_fence FROM ({_OUTLIER_SIDES}) WHERE side IS NOT NULL"""

OUTLIER_REPORT = f"""
    SELECT measure, low_fence, high_fence, count(*) FILTER (side = 'low') AS n_low,
        count(*) FILTER (side = 'high') AS n_high, 100 * count(side) / count(*) AS outlier_percent
    FROM ({_OUTLIER_SIDES}) GROUP BY measure, low_fence, high_fence"""

_IN_BANDS_PREDICATE = " AND ".join(
    f"""{name} BETWEEN (SELECT quantile_cont({name}, 0.05) - 1e-9 FROM water_samples WHERE isfinite({name}))
        AND (SELECT quantile_cont({name}, 0.95) + 1e-9 FROM water_samples WHERE isfinite({name}))"""
    for name in SAMPLE_MEASURES
)
QUANTILE_BAND_FILTER = f"SELECT sample_id, {', '.join(SAMPLE_MEASURES)} FROM water_samples WHERE {_IN_BANDS_PREDICATE}"
