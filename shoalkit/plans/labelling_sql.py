"""DuckDB reference queries for the labelling jobs."""

from shoalkit.sources.tables import COMPONENTS, TEXT_COLUMNS

_CENTRE_DISTANCES = f"""
    SELECT model_name, point_id, node_no, cluster_no,
        {" + ".join(f"(p.{name} - c.{name}) ** 2" for name in COMPONENTS)} AS squared_distance
    FROM station_components p, saved_centres c"""

NEAREST_PROTOTYPE = f"""
    SELECT * FROM ({_CENTRE_DISTANCES}) WHERE model_name IN ('kmeans_k3', 'kmeans_k8', 'som_k3')
    QUALIFY row_number() OVER (PARTITION BY model_name, point_id ORDER BY squared_distance, node_no) = 1"""

MEMBERSHIPS = f"""
    SELECT *, share / sum(share) OVER (PARTITION BY model_name, point_id) AS u
    FROM (
        SELECT *, if(min(squared_distance) OVER (PARTITION BY model_name, point_id) = 0,
            (squared_distance = 0)::DOUBLE, 1 / nullif(squared_distance, 0)) AS share
        FROM ({_CENTRE_DISTANCES}) WHERE model_name IN ('fuzzy_k2', 'fuzzy_k3'))"""

FUZZY_PREDICT = f"""
    SELECT model_name, point_id, first(cluster_no ORDER BY u DESC, cluster_no) AS cluster_no, max(u) AS certainty,
        list(u ORDER BY cluster_no) AS memberships
    FROM ({MEMBERSHIPS}) GROUP BY model_name, point_id"""

ATTACH_STATION_ATTRIBUTES = f"""
    SELECT point_id, stn_code, pc1, pc2, cluster_no, row_id IS NOT NULL AS station_found, {", ".join(TEXT_COLUMNS)}
    FROM station_components
    LEFT JOIN (SELECT * FROM saved_labels WHERE model_name = 'ward_k3') USING (point_id)
    LEFT JOIN (
        SELECT * FROM station_readings QUALIFY row_id = min(row_id) OVER (PARTITION BY stn_code)
    ) USING (stn_code)"""

SPLIT_NOISE = f"""
    SELECT point_id, if(cluster_no = -1, 'noise', 'clustered') AS destination, cluster_no, stn_code, water_body_type,
        {", ".join(COMPONENTS)}
    FROM station_components JOIN saved_labels USING (point_id) WHERE model_name = 'dbscan_fine'"""
