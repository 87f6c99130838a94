"""DuckDB reference query for the DBSCAN job."""

from shoalkit.plans.neighbours_sql import pairs
from shoalkit.sources.tables import COMPONENTS

DBSCAN_LABELS = f"""
    WITH RECURSIVE near AS MATERIALIZED (SELECT * FROM ({pairs(COMPONENTS)}) WHERE distance <= 0.5),
    from_cores AS MATERIALIZED (SELECT * FROM near QUALIFY count(*) OVER (PARTITION BY point_id) >= 5),
    reached (origin, point_id) AS (
        SELECT point_id, point_id FROM from_cores
        UNION SELECT origin, neighbour_id FROM reached JOIN from_cores USING (point_id)),
    members AS (SELECT point_id, dense_rank() OVER (ORDER BY min(origin)) - 1 AS number FROM reached GROUP BY point_id)
    SELECT point_id, coalesce(number, -1)::INT AS cluster_no, point_id IN (SELECT point_id FROM from_cores) AS is_core
    FROM station_components LEFT JOIN members USING (point_id)"""
