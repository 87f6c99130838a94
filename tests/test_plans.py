"""Tests that physical plans include the optimisations needed for large tables."""

import re

import pytest

from shoalkit.plans import labelling, preparation, profiling, reports
from tests.helpers import physical_plan


def test_unused_columns_are_pruned(spark, tiny):
    plan = physical_plan(reports.cluster_sizes(spark, tiny))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<model_name:string,cluster_no:int>"
    }


def test_model_filter_is_pushed_down(spark, tiny):
    assert "EqualTo(model_name,ward_k3)" in physical_plan(
        labelling.attach_station_attributes(spark, tiny)
    )


@pytest.mark.parametrize(
    "job", [preparation.clean_and_derive, preparation.fixed_range_scale]
)
def test_fitted_cleaning_avoids_shuffles_and_python_udfs(spark, tiny, job):
    assert not re.search("Exchange|Python|Arrow", physical_plan(job(spark, tiny)))


@pytest.mark.parametrize("job", [labelling.nearest_prototype, labelling.gmm_predict])
def test_all_saved_models_are_applied_in_one_scan(spark, tiny, job):
    plan = physical_plan(job(spark, tiny))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


def test_window_group_limit_is_applied_before_shuffle(spark, tiny):
    assert re.search(
        "WindowGroupLimit .* 3, Partial",
        physical_plan(reports.cluster_samples(spark, tiny)),
    )


def test_ranking_avoids_single_partition(spark, tiny):
    assert "SinglePartition" not in physical_plan(profiling.value_counts(spark, tiny))
