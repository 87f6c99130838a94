"""DuckDB reference queries for the cluster reporting jobs."""

from shoalkit.plans.labelling_sql import FUZZY_PREDICT
from shoalkit.plans.preparation_sql import unpivot_sql
from shoalkit.sources.tables import COMPONENTS, ORIGINAL_FEATURES

_LABELLED_POINTS_JOIN = "saved_labels JOIN station_components USING (point_id)"
_LABELLED_FEATURES_JOIN = f"saved_labels JOIN ({unpivot_sql('station_components', 'point_id', ORIGINAL_FEATURES)}) USING (point_id)"

CLUSTER_SIZES = """
    SELECT model_name, cluster_no, if(cluster_no = -1, 'Noise', 'Cluster ' || cluster_no) AS caption, n_points,
        100 * n_points / sum(n_points) OVER model AS size_percent,
        count(*) FILTER (cluster_no != -1) OVER model AS n_clusters,
        sum(if(cluster_no = -1, n_points, 0)) OVER model / sum(n_points) OVER model AS noise_ratio
    FROM (SELECT model_name, cluster_no, count(*) AS n_points FROM saved_labels GROUP BY ALL)
    WINDOW model AS (PARTITION BY model_name)"""

CLUSTER_CROSSTAB = f"""
    WITH counts AS (
        SELECT model_name, water_body_type, cluster_no, count(*) AS n
        FROM {_LABELLED_POINTS_JOIN} WHERE water_body_type IS NOT NULL GROUP BY ALL)
    SELECT model_name, water_body_type, cluster_no, coalesce(n, 0) AS n_points
    FROM (SELECT DISTINCT model_name, water_body_type FROM counts)
    JOIN (SELECT DISTINCT model_name, cluster_no FROM counts) USING (model_name)
    LEFT JOIN counts USING (model_name, water_body_type, cluster_no)"""

CLUSTER_STATS = f"""
    SELECT model_name, cluster_no, measure AS feature, count(*) AS n_points, avg(v) AS mean_value,
        stddev_samp(v) AS std_dev, min(v) AS min_value, max(v) AS max_value
    FROM {_LABELLED_FEATURES_JOIN} GROUP BY ALL"""

CLUSTER_PROFILES = f"""
    WITH overall AS (
        SELECT model_name, measure AS feature, avg(v) AS centre, stddev_samp(v) AS deviation
        FROM {_LABELLED_FEATURES_JOIN} WHERE cluster_no != -1 GROUP BY ALL),
    compared AS (
        SELECT *, min(mean_value) OVER means AS lowest, max(mean_value) OVER means - lowest AS span,
            if(cluster_no = -1, NULL, mean_value - centre) AS gap
        FROM ({CLUSTER_STATS}) LEFT JOIN overall USING (model_name, feature)
        WINDOW means AS (PARTITION BY model_name, feature))
    SELECT model_name, cluster_no, feature, mean_value,
        CASE WHEN span > 1e-9 THEN (mean_value - lowest) / span END AS scaled_mean,
        CASE WHEN deviation > 1e-6 THEN gap / deviation END AS z_score,
        CASE WHEN z_score > 1 THEN 'higher' WHEN z_score < -1 THEN 'lower'
             WHEN z_score IS NULL AND abs(gap) > 1e-9 THEN 'different' END AS trait
    FROM compared"""

CLUSTER_SAMPLES = f"""
    SELECT model_name, cluster_no,
        row_number() OVER (PARTITION BY model_name, cluster_no ORDER BY point_id)::INT AS place,
        point_id, stn_code, water_body_type, {", ".join(COMPONENTS)}
    FROM {_LABELLED_POINTS_JOIN} QUALIFY place <= 3"""

_BIN_EXPRS = ", ".join(f"""least(coalesce(floor(
        50 * ({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0)
    ), 0), 49)::INT AS {axis}_bin""" for axis, name in (("x", "pc1"), ("y", "pc2")))
SCATTER_GRID = f"""
    SELECT x_bin, y_bin, cluster_no, count(*) AS n_points, avg(certainty) AS mean_certainty
    FROM (SELECT point_id, {_BIN_EXPRS} FROM station_components) JOIN ({FUZZY_PREDICT}) USING (point_id)
    WHERE model_name = 'fuzzy_k3' GROUP BY ALL"""
