"""End-to-end job tests on synthetic five-row tables, checked against hand-calculated values."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoalkit.plans import labelling, preparation, profiling, reports
from shoalkit.sources.tables import COMPONENTS, ORIGINAL_FEATURES, SCHEMAS

# After imputing the median (2.5), min_ph has quartiles 2 and 3, giving IQR bounds of 0.5 and 4.5. The capped values
# are 1, 2, 3, 4.5 and 2.5, with mean 2.6 and variance 1.34. max_ph is twice min_ph.
READINGS = {
    "row_id": [1, 2, 3, 4, 5],
    "stn_code": [7, 7, 8, None, None],
    "name_of_monitoring_location": [None, "12", "13", "14", None],
    "type_water_body": ["POND", "LAKE", "POND", "lake", None],
    "state_name": ["1", "1", "1", "1", None],
    "min_ph": [" 1 ", "+2", "3.", "1E1", "BDL"],
    "max_ph": ["2", "4", "6", "20", None],
}
POINTS = {
    "point_id": [1, 2, 3, 4, 5],
    "stn_code": [7, 8, 9, 7, 7],
    **{name: [0.0] * 5 for name in COMPONENTS + ORIGINAL_FEATURES},
    "pc1": [0.0, 1.0, 2.0, 3.0, 4.0],
    "orig_min_ph": [1.0, 1.0, 1.0, 1.0, 6.0],
}
CENTRES = {
    "model_name": ["fuzzy_k2", "fuzzy_k2", "som_k3", "som_k3"],
    "node_no": [0, 1, 0, 1],
    "cluster_no": [0, 1, 2, 0],
    **{name: [0.0] * 4 for name in COMPONENTS},
    "pc1": [0.0, 4.0, 4.0, 0.0],
}
LABELS = {
    "point_id": [1, 2, 3, 4, 5, 99],
    "model_name": ["ward_k3"] * 6,
    "cluster_no": [0, 0, 0, 0, 2, 1],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job and collects the selected columns as sorted rows."""
    data_dir = tmp_path_factory.mktemp("by_hand")
    tables = {"station_readings": READINGS, "station_components": POINTS}
    for name, columns in (
        tables | {"saved_centres": CENTRES, "saved_labels": LABELS}
    ).items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(pa.table(columns).to_pylist(), schema),
            data_dir / f"{name}.parquet",
        )
    return lambda job, *columns, where="true": sorted(
        job(spark, str(data_dir)).where(where).select(*columns).collect()
    )


def test_non_numeric_audit(run):
    expected = [
        ("min_ph", 1, ["BDL"]),
        ("type_water_body", 4, ["POND", "LAKE", "lake"]),
    ]
    assert run(profiling.non_numeric_audit, "*") == expected


def test_describe_measures(run):
    stddev = math.sqrt(50 / 3)
    empty, populated = run(
        profiling.describe_measures, "*", where="measure IN ('min_bod', 'min_ph')"
    )
    assert empty == ("min_bod", 0, *[None] * 8)
    assert populated[1:] == pytest.approx(
        (4, 4, stddev, stddev / math.sqrt(5), 1, 1.75, 2.5, 4.75, 10)
    )


def test_typed_readings(run):
    assert run(preparation.typed_readings, "row_id", "min_ph") == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 10),
    ]


def test_category_codes(run):
    assert run(preparation.category_codes, "value", "code") == [
        ("1", 0),
        ("LAKE", 0),
        ("POND", 1),
        ("lake", 2),
    ]


def test_nearest_prototype_breaks_ties_by_lowest_node(run):
    result = run(
        labelling.nearest_prototype,
        "point_id",
        "node_no",
        "cluster_no",
        "squared_distance",
    )
    assert result == [
        (1, 1, 0, 0),
        (2, 1, 0, 1),
        (3, 0, 2, 4),
        (4, 0, 2, 1),
        (5, 0, 2, 0),
    ]


def test_attach_station_attributes_uses_first_reading_including_nulls(run):
    columns = (
        "point_id",
        "cluster_no",
        "station_found",
        "name_of_monitoring_location",
        "type_water_body",
    )
    result = run(
        labelling.attach_station_attributes, *columns, where="point_id IN (2, 3, 5)"
    )
    assert result == [
        (2, 0, True, "13", "POND"),
        (3, 0, False, None, None),
        (5, 2, True, None, "POND"),
    ]


def test_cluster_profiles(run):
    # Across all five points, the mean is 2 and the sample variance is 5.
    columns = "cluster_no", "mean_value", "scaled_mean", "z_score", "trait"
    first, second = run(
        reports.cluster_profiles, *columns, where="feature = 'orig_min_ph'"
    )
    assert first == (0, 1, 0, pytest.approx(-1 / math.sqrt(5)), None)
    assert second == (2, 6, 1, pytest.approx(4 / math.sqrt(5)), "higher")


def test_cluster_samples(run):
    result = run(reports.cluster_samples, "cluster_no", "place", "point_id")
    assert result == [(0, 1, 1), (0, 2, 2), (0, 3, 3), (2, 1, 5)]
