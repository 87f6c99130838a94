"""DuckDB reference queries for the evaluation jobs."""

from shoalkit.plans.labelling_sql import MEMBERSHIPS
from shoalkit.plans.neighbours_sql import pairs
from shoalkit.sources.tables import COMPONENTS

_MEMBERS_CTE = f"""
    members AS MATERIALIZED (
        SELECT model_name, cluster_no, point_id, [{", ".join(COMPONENTS)}] AS x
        FROM saved_labels JOIN station_components USING (point_id) WHERE cluster_no != -1)"""
_CENTROID_EXPR = (
    "[" + ", ".join(f"avg(x[{axis + 1}])" for axis in range(len(COMPONENTS))) + "]"
)

SILHOUETTE_BY_CLUSTER = f"""
    WITH {_MEMBERS_CTE},
    to_clusters AS (
        SELECT own.model_name, own.cluster_no, own.point_id, other.cluster_no = own.cluster_no AS is_own,
            avg(distance) FILTER (own.point_id != other.point_id) AS mean_distance
        FROM members own JOIN ({pairs(COMPONENTS)}) USING (point_id)
        JOIN members other ON other.point_id = neighbour_id AND other.model_name = own.model_name
        GROUP BY own.model_name, own.cluster_no, own.point_id, other.cluster_no),
    scores AS (
        SELECT model_name, cluster_no,
            min(mean_distance) FILTER (is_own) AS a, min(mean_distance) FILTER (NOT is_own) AS b,
            CASE WHEN b IS NOT NULL THEN coalesce((b - a) / nullif(greatest(a, b), 0), 0) END AS score
        FROM to_clusters GROUP BY model_name, cluster_no, point_id)
    SELECT model_name, cluster_no, count(*) AS n_points, avg(score) AS cluster_silhouette, model_silhouette
    FROM scores JOIN (SELECT model_name, avg(score) AS model_silhouette FROM scores GROUP BY ALL) USING (model_name)
    GROUP BY ALL"""

CENTROID_VALIDITY = f"""
    WITH {_MEMBERS_CTE},
    clusters AS (
        SELECT model_name, cluster_no, middle, count(*) AS n, avg(list_distance(x, middle)) AS radius,
            sum(list_distance(x, middle) ** 2) AS inside, sum(list_distance(middle, centre) ** 2) AS apart
        FROM members
        JOIN (SELECT model_name, cluster_no, {_CENTROID_EXPR} AS middle FROM members GROUP BY ALL) USING (model_name, cluster_no)
        JOIN (SELECT model_name, {_CENTROID_EXPR} AS centre FROM members GROUP BY ALL) USING (model_name)
        GROUP BY ALL),
    worst AS (
        SELECT model_name, a.cluster_no,
            max(coalesce((a.radius + b.radius) / nullif(list_distance(a.middle, b.middle), 0), 'inf')) AS overlap
        FROM clusters a JOIN clusters b USING (model_name) WHERE a.cluster_no != b.cluster_no GROUP BY ALL)
    SELECT model_name, coalesce(sum(n), 0)::BIGINT AS n_points, count(n) AS n_clusters,
        coalesce(sum(inside), 0) AS within_ss, coalesce(sum(apart), 0) AS between_ss,
        between_ss * (n_points - n_clusters) / nullif(within_ss * (n_clusters - 1), 0) AS calinski_harabasz,
        nullif(avg(overlap), 'inf') AS davies_bouldin
    FROM (SELECT DISTINCT model_name FROM saved_labels)
    LEFT JOIN clusters USING (model_name) LEFT JOIN worst USING (model_name, cluster_no)
    GROUP BY model_name"""

FUZZY_VALIDITY = f"""
    WITH separation AS (
        SELECT model_name, min({" + ".join(f"(a.{name} - b.{name}) ** 2" for name in COMPONENTS)}) AS least_gap
        FROM saved_centres a JOIN saved_centres b USING (model_name) WHERE a.node_no < b.node_no GROUP BY ALL)
    SELECT model_name, count(DISTINCT cluster_no)::INT AS k,
        sum(u * u) / count(DISTINCT point_id) AS partition_coefficient,
        -sum(u * log2(u + 1e-9)) / count(DISTINCT point_id) AS partition_entropy,
        sum(u * u * squared_distance) / nullif(count(DISTINCT point_id) * least_gap, 0) AS xie_beni
    FROM ({MEMBERSHIPS}) LEFT JOIN separation USING (model_name) GROUP BY model_name, least_gap"""

LABELINGS_EQUAL = """
    WITH sizes AS (SELECT model_name, count(*) AS n FROM saved_labels GROUP BY ALL),
    shared AS (
        SELECT a.model_name AS first_name, b.model_name AS second_name, count(*) AS n_both,
            count(*) FILTER (a.cluster_no = b.cluster_no) AS n_equal
        FROM saved_labels a JOIN saved_labels b USING (point_id) GROUP BY ALL)
    SELECT a.model_name AS model_a, b.model_name AS model_b, coalesce(n_equal, 0) AS n_same,
        coalesce(n_both - n_equal, 0) AS n_different, a.n - coalesce(n_both, 0) AS n_only_a,
        b.n - coalesce(n_both, 0) AS n_only_b, n_different + n_only_a + n_only_b = 0 AS identical
    FROM sizes a JOIN sizes b ON a.model_name < b.model_name
    LEFT JOIN shared ON first_name = a.model_name AND second_name = b.model_name"""
