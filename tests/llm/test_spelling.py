import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from shoalkit.llm import tries
from shoalkit.llm.spelling import group_variants, word_occurrences
from shoalkit.runtime import ScratchSpace
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    spelling_groups,
    table,
    make_corpus_with_edge_cases,
)


def _make_occurrences_df(spark, counts: dict):
    words = pa.array(
        [word for word, n in counts.items() for _ in range(n)], pa.string()
    )
    extra_columns = dict.fromkeys(
        [*CONFLICTING_COLUMNS, "n", "form", "root", "word_id"], lit("clash")
    )
    return (
        spark.createDataFrame(pa.table({"word": words}))
        .coalesce(3)
        .withColumns(extra_columns)
    )


def _generate_similar_words(count: int) -> list[str]:
    """Generate random words from a small alphabet so that most have many edit-distance neighbours."""
    rng = random.Random(0)
    return sorted(
        {
            "".join(rng.choices("ab é😀￮", [9, 5, 1, 2, 2, 1], k=rng.randint(0, 7)))
            for _ in range(count)
        }
    )


@given(st.lists(st.text("ab \0😀", max_size=5), min_size=1, max_size=12).map(sorted))
def test_each_prefix_maps_to_unique_trie_node(words):
    nodes, offsets = tries.trie_paths(words)
    prefixes = [word[:depth] for word in words for depth in range(len(word) + 1)]
    assert nodes.tolist() == list(map(prefixes.index, prefixes))
    assert offsets.tolist() == [
        0,
        *itertools.accumulate(len(word) + 1 for word in words),
    ]


def test_node_ids_are_consistent_across_range_partitions(spark, monkeypatch):
    monkeypatch.setattr(tries, "RANGE_LETTERS", 100)
    words = _generate_similar_words(500)
    words_df = spark.createDataFrame(
        pa.table({"word_id": range(len(words)), "word": words})
    )
    with ScratchSpace() as scratch:
        partitioned_df = scratch.table(
            tries.range_partition_words(words_df, sum(map(len, words)))
        )
        assert partitioned_df.select("shard").distinct().count() > 10
        paths = dict(tries.number_nodes(partitioned_df, scratch).collect())
    nodes_by_prefix = {}
    for word_id, word in enumerate(words):
        for depth, node in zip(range(len(word) + 1), paths[word_id], strict=True):
            nodes_by_prefix.setdefault(word[:depth], []).append(node)
    node_id_sets = [
        set(node_ids)
        for node_ids in nodes_by_prefix.values()
        if node_ids != [tries.UNSHARED_NODE]
    ]
    assert all(len(node_ids) == 1 for node_ids in node_id_sets)
    assert len(set().union(*node_id_sets) - {tries.UNSHARED_NODE}) == len(node_id_sets)


@pytest.mark.parametrize("range_letters", [10**6, 700])
def test_variant_groups_match_brute_force(spark, monkeypatch, range_letters):
    monkeypatch.setattr(tries, "RANGE_LETTERS", range_letters)
    rng = random.Random(1)
    counts = {
        word: rng.choice([1, 1, 2, 2, 3, 4, 8, 16, 32])
        for word in _generate_similar_words(2000)
    }
    result_df = group_variants(
        _make_occurrences_df(spark, counts), min_length=0, min_count=1, dominance=2
    )
    assert_same_rows(result_df, spelling_groups(counts, dominance=2))


def test_variant_groups_match_hand_computed_example_with_long_words(spark):
    # The misspellings are synthetic test data.
    long_word = "ab" * 20_000
    counts = {
        "balloons": 2000,
        "baloons": 200,
        "baloonz": 20,
        "baloonzz": 2,
        "ballons": 201,
        "saloonz": 200,
    }
    counts |= {
        "balloon": 1,
        "baloon": 900,
        None: 5,
        long_word: 20,
        long_word[:777] + long_word[778:]: 2,
    }
    assert sorted(group_variants(_make_occurrences_df(spark, counts)).collect()) == [
        (long_word[:777] + long_word[778:], long_word, long_word, 2, 1, 20),
        (long_word, None, long_word, 20, 1, None),
        ("ballons", None, "ballons", 201, 2, None),
        ("balloons", None, "balloons", 2000, 2, None),
        ("baloons", "balloons", "balloons", 200, 3, 2000),
        ("baloonz", "baloons", "balloons", 20, 3, 200),
        ("baloonzz", "baloonz", "balloons", 2, 1, 20),
        ("saloonz", None, "saloonz", 200, 1, None),
    ]


def test_word_occurrences_handles_edge_case_rows(spark):
    docs, _ = make_corpus_with_edge_cases(
        spark, ["ÜBERGRÖSSE, short2words", "Spelling's spelling", "naïvely漢naïvely"]
    )
    expected = [
        "ÜbergrÖsse",
        "spelling",
        "spelling",
        "naïvely",
        "naïvely",
        "endoftext",
        "a" * 700,
    ]
    assert sorted(row.word for row in word_occurrences(docs).collect()) == sorted(
        expected
    )


def test_empty_table_returns_no_words(spark):
    result_df = group_variants(word_occurrences(table(spark, [])))
    assert result_df.collect() == [] and result_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]
