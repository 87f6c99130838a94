import numpy as np
import pandas as pd
import pytest

from shoalkit.plans import profiling
from shoalkit.sources.tables import ORIGINAL_FEATURES
from tests.helpers import load, read_output_csv


def test_profiling_jobs_write_auxiliary_reports(spark, tiny, out):
    readings = load(tiny, "station_readings")
    profiling.null_profile(spark, tiny, out.root)
    assert out.read_json("totals")["n_missing_cells"] == readings.isna().sum().sum()
    assert [row["row_id"] for row in out.read_json("preview")] == readings.row_id[
        :5
    ].tolist()

    points = load(tiny, "station_components")
    profiling.eda_report(spark, tiny, out.root)
    correlations = np.reshape(
        [row["pearson_r"] for row in out.read_json("correlations")], (13, 13)
    )
    np.testing.assert_allclose(correlations, points[list(ORIGINAL_FEATURES)].corr())
    counts = [int(row["n"]) for row in read_output_csv(out, "category_counts")]
    assert counts == points.water_body_type.value_counts().tolist()
    for chart in ("chart_temperature_oxygen", "chart_ph_conductivity"):
        assert sum(int(row["n_points"]) for row in read_output_csv(out, chart)) == len(
            points
        )
