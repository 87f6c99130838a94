"""DuckDB reference queries for the neighbour jobs."""

from collections.abc import Iterable

from shoalkit.plans.neighbours import COMPONENTS_2D
from shoalkit.sources.tables import COMPONENTS


def pairs(columns: Iterable[str]) -> str:
    """Build a query for the Euclidean ``distance`` over ``columns`` of every ``(point_id, neighbour_id)`` pair."""
    squared_distance = " + ".join(
        f"(a.{name} - b.{name}) * (a.{name} - b.{name})" for name in columns
    )
    return f"""
        SELECT a.point_id, b.point_id AS neighbour_id, sqrt({squared_distance}) AS distance
        FROM station_components a, station_components b"""


def _knn_sql(columns: Iterable[str], k: int) -> str:
    return f"""
        SELECT point_id, row_number() OVER nearest_first::INT AS place, neighbour_id, distance
        FROM ({pairs(columns)})
        WINDOW nearest_first AS (PARTITION BY point_id ORDER BY neighbour_id != point_id, distance, neighbour_id)
        QUALIFY place <= {k}"""


KNN_JOIN = _knn_sql(COMPONENTS, 10)

RADIUS_JOIN = f"SELECT * FROM ({pairs(COMPONENTS)}) WHERE distance <= 0.2"

K_DISTANCE_CURVE = f"""
    SELECT point_id, max(distance) AS k_distance, row_number() OVER (ORDER BY max(distance), point_id) AS place
    FROM ({_knn_sql(COMPONENTS_2D, 5)}) GROUP BY point_id"""

EPS_BY_CURVATURE = f"""
    SELECT coalesce(first(k_distance ORDER BY bend DESC, place), 1) AS eps, 5 AS min_samples
    FROM (
        SELECT *, lead(k_distance) OVER curve - 2 * k_distance + lag(k_distance) OVER curve AS bend
        FROM ({K_DISTANCE_CURVE}) WINDOW curve AS (ORDER BY place))
    WHERE bend IS NOT NULL"""

EPS_BY_DECILE = f"""
    SELECT n_points, place AS k, distance AS eps, 10 AS min_samples
    FROM ({KNN_JOIN}), (SELECT count(*) AS n_points FROM station_components)
    WHERE place = least(10, n_points - 1)
    QUALIFY row_number() OVER (ORDER BY distance) = n_points // 10 + 1"""
