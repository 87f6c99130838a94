import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoalkit.llm import bit_slices, vector_search
from shoalkit.llm.vector_search import build_index, load_index
from shoalkit.runtime import temporary_results
from tests.helpers import physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS


def _table(spark, rows, partitions: int = 3):
    ids = pa.array([row[0] for row in rows], pa.int64())
    vectors = [row[1] for row in rows]
    df = spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )
    return df.coalesce(partitions).withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, "id", "x", "task"], lit("clash"))
    )


def _brute_force_knn(
    vectors: dict, queries: dict, k: int, skip_own: bool = True
) -> list[tuple]:
    results = []
    for query_id, query in sorted(queries.items()):
        scores = [
            (
                -sum(
                    math.floor(64 * a) * math.floor(64 * b)
                    for a, b in zip(query, vector)
                ),
                vec_id,
            )
            for vec_id, vector in vectors.items()
            if vec_id != query_id or not skip_own
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return results


def _decode_bit_slices(slices: np.ndarray, num_rows: int) -> list[int]:
    return bit_slices.values_at(
        slices[None], np.zeros(num_rows, int), np.arange(num_rows)
    ).tolist()


@given(
    st.lists(st.tuples(*[st.integers(-(2**61), 2**61)] * 3), min_size=1, max_size=150),
    st.integers(-4, 3),
)
def test_bit_sliced_arithmetic_matches_integer_arithmetic(rows, factor):
    a, b, c = bit_slices.resize_slices(bit_slices.to_slices(np.array(rows).T), 64)
    assert _decode_bit_slices(bit_slices.add(a, b, subtract=True), len(rows)) == [
        row[0] - row[1] for row in rows
    ]
    assert (
        _decode_bit_slices(bit_slices.build_multiples_table(a, 3)[factor], len(rows))
        == (np.array(rows)[:, 0] * factor).tolist()
    )
    assert _decode_bit_slices(
        bit_slices.carry_save_sum([a, b, c], a.shape), len(rows)
    ) == list(map(sum, rows))


@given(
    st.lists(st.tuples(st.integers(-5, 5), st.booleans()), min_size=1, max_size=200),
    st.integers(1, 70),
)
def test_top_k_rows_selects_largest_values_and_breaks_ties_by_index(rows, k):
    values, eligible = map(np.array, zip(*rows))
    _, top_rows = bit_slices.top_k_rows(
        bit_slices.to_slices(values[None]), bit_slices.to_bitmap(eligible[None]), k
    )
    assert sorted(top_rows) == sorted(
        [row for row in np.argsort(-values, kind="stable") if eligible[row]][:k]
    )


@pytest.fixture(params=["one block", "many blocks"])
def any_blocks(request, monkeypatch):
    if request.param == "many blocks":
        for name, value in {
            "BLOCK_ROWS": 150,
            "LANE_QUERIES": 9,
            "PART_ROWS": 200,
            "TABLE_WORDS": 1,
        }.items():
            monkeypatch.setattr(vector_search, name, value)


def test_search_matches_brute_force_with_duplicates_and_ties(spark, any_blocks):
    rng = np.random.default_rng(0)
    x = rng.normal(0, 0.03, (600, 8))
    x[::3] = 2 * x[1]
    vectors = dict(zip((rng.permutation(600) - 100).tolist(), x.tolist()))
    df = _table(spark, list(vectors.items()))
    result_df = build_index(df).search(df.filter("vec_id % 20 = 0"))
    assert sorted(result_df.collect()) == _brute_force_knn(
        vectors, {key: x for key, x in vectors.items() if key % 20 == 0}, 20
    )
    assert (
        result_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert not any(
        join in physical_plan(result_df) for join in ("Cartesian", "Broadcast")
    )


@pytest.mark.parametrize("skip_own", [True, False])
def test_search_handles_edge_case_and_invalid_vectors(spark, any_blocks, skip_own):
    valid = {
        -(2**63): [1.0, -1.0],
        2**63 - 1: [-0.001, -0.0],
        0: [0.0, 0.0, 0.0],
        1: [],
        2: [3e7, -2e7, 1e7],
        3: [0.5] * 300,
        4: [2.0, 1.0],
        5: [2.0, 1.0],
    }
    invalid = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf], [1e300]]
    rows = [
        *valid.items(),
        *enumerate(invalid, 10),
        (None, [9.0]),
        (4, [2.0, 1.0]),
        (5, [1.0]),
        (3, None),
    ]
    df = _table(spark, rows)
    assert sorted(
        build_index(df).search(df, 50, skip_own).collect()
    ) == _brute_force_knn(valid, valid, 50, skip_own)


def test_empty_vectors_score_zero(spark):
    df = _table(spark, [(1, []), (2, []), (3, [])])
    assert sorted(build_index(df).search(df, 1).collect()) == [
        (1, 1, 2, 0),
        (2, 1, 1, 0),
        (3, 1, 1, 0),
    ]


def test_search_returns_no_rows_without_candidates_or_queries(spark):
    empty_df = _table(spark, [])
    single_row_df = _table(spark, [(0, [1.0])])
    for vectors_df, queries_df in [
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ]:
        assert build_index(vectors_df).search(queries_df).collect() == []


def test_load_index_merges_saved_indexes_and_rejects_mismatched_scales(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(0).normal(0, 0.1, (90, 5)).tolist()))
    old, new, empty, coarse = (
        str(tmp_path / name) for name in ("old", "new", "empty", "coarse")
    )
    with temporary_results():
        for path, batch, scale in [
            (old, rows[::2], 64),
            (new, rows[1::2], 64),
            (empty, [], 64),
            (coarse, [], 8),
        ]:
            build_index(_table(spark, batch), scale).save(path)
    result_df = load_index(spark, old, new, empty).search(_table(spark, rows[:7]), 10)
    assert sorted(result_df.collect()) == _brute_force_knn(
        dict(rows), dict(rows[:7]), 10
    )
    with pytest.raises(ValueError, match="scales"):
        load_index(spark, old, coarse)
