import numpy as np
import pytest

from shoalkit.llm import jaccard_join
from shoalkit.llm.components import components
from shoalkit.llm.jaccard_join import group_near_duplicates, find_similar_pairs
from shoalkit.runtime import ScratchSpace, create_small_df
from tests.llm.corpus import (
    RandomTextGenerator,
    collect_by_id,
    links,
    shingles,
    connected_components,
    table,
    make_corpus_with_edge_cases,
)


@pytest.fixture(scope="module")
def variants() -> list[str]:
    """Return variants above and below the threshold, sliding windows, shared boilerplate, duplicates and a long text."""
    text_gen = RandomTextGenerator()
    base_text = text_gen.words(100)
    chain_words = text_gen.words(260).split()
    boilerplate = text_gen.words(60)
    long_text = text_gen.words(6000)
    threshold_words = text_gen.words(44).split()
    return [
        *(text_gen.edited(base_text, 1 + i % 5) for i in range(30)),
        *(
            " ".join(chain_words[start : start + 100])
            for start in text_gen.random.sample(range(0, 160, 10), 16)
        ),
        *(f"{boilerplate} {text_gen.words(count)}" for count in range(2, 30, 2)),
        *(" ".join(threshold_words[:count]) for count in (44, 34, 26)),
        *[boilerplate.upper().replace(" ", "\n\t")] * 3,
        *("one TWO", "la " * 7, "la " * 90, long_text, text_gen.edited(long_text, 40)),
    ]


def test_groups_match_connected_components_of_similar_pairs(
    spark, variants, any_limits
):
    docs, texts = make_corpus_with_edge_cases(spark, variants)
    component_ids = connected_components(texts, links(texts))
    expected = {
        doc_id: (doc_id, len(shingles(text)), component_ids[doc_id])
        for doc_id, text in texts.items()
    }
    assert 0.75 in links(texts).values()
    assert collect_by_id(group_near_duplicates(docs)) == expected


def test_finds_all_similar_pairs_between_distinct_shingle_sets(spark, variants):
    docs, texts = make_corpus_with_edge_cases(spark, variants)
    canonical_ids = {shingles(text): doc_id for doc_id, text in reversed(texts.items())}
    expected = {
        (doc_id, other_id): similarity
        for (doc_id, other_id), similarity in links(texts, 0.6).items()
        if other_id == canonical_ids[shingles(texts[other_id])]
        and (similarity == 1 or doc_id == canonical_ids[shingles(texts[doc_id])])
    }
    actual = find_similar_pairs(docs, threshold=0.6, fragments=5).collect()
    assert sorted(actual) == sorted(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_comparison_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def links_spy(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", links_spy)
    text_gen = RandomTextGenerator()
    base_text = text_gen.words(120)
    texts = [*(text_gen.edited(base_text, 2) for _ in range(600)), base_text]
    assert {
        row.component_id for row in group_near_duplicates(table(spark, texts)).collect()
    } == {0}
    assert sum(pair_counts) <= len(texts)


def test_finds_each_pair_exactly_once_when_all_documents_share_hot_tokens(spark):
    text_gen = RandomTextGenerator()
    base_text = text_gen.words(34)
    texts = [f"{base_text} {text_gen.words(1 + i % 9)}" for i in range(90)]
    expected = sorted(
        (*pair, similarity)
        for pair, similarity in links(dict(enumerate(texts))).items()
    )
    assert len(set(texts)) == 90 < len(expected) < 90 * 89 / 2
    assert sorted(find_similar_pairs(table(spark, texts)).collect()) == expected


def test_components_of_chain_and_star_graphs_split_across_tasks(spark, low_limits):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [*zip(chain, chain[1:]), *((999, leaf) for leaf in range(100, 130))]
    with ScratchSpace() as scratch:
        actual = components(
            create_small_df(spark, edges, "a bigint, b bigint"), scratch
        ).collect()
    assert sorted(actual) == [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in (*range(101, 130), 999)),
    ]


def test_empty_table(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
