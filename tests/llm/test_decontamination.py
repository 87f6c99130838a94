import re

import pytest

from shoalkit.llm.decontamination import find_contamination
from shoalkit.runtime import create_small_df
from tests.helpers import physical_plan
from tests.llm.corpus import (
    RandomTextGenerator,
    containment,
    table,
    make_corpus_with_edge_cases,
)


def _make_items_df(spark, rows):
    return create_small_df(
        spark,
        [(*row, "clash") for row in rows],
        "item_id bigint, text string, shingles string",
    )


def test_returns_exactly_the_pairs_meeting_containment_threshold(spark, any_limits):
    text_gen = RandomTextGenerator()
    items = [
        *(text_gen.words(count) for count in (5, 8, 14, 21, 44, 59, 300)),
        "one two",
        "?!",
        None,
    ]
    leaked_texts = [
        f"{text_gen.words(30)} {' '.join(item.split()[: round(fraction * len(item.split()))])} {text_gen.words(9)}"
        for item in items[:7]
        for fraction in (0.6, 0.74, 0.77, 0.85, 1)
    ]
    split_item_text = f"{items[6][:1000]} {text_gen.words(200)} {items[6][1000:]}"
    long_text = f"{text_gen.words(20_000)} «{items[1].upper().replace(' ', ', ')}» {text_gen.words(20_000)} {items[2]}"
    docs, texts = make_corpus_with_edge_cases(
        spark,
        [
            *leaked_texts,
            split_item_text,
            long_text,
            text_gen.edited(items[5], 2),
            "say one two three",
        ],
    )
    scores = {
        (doc_id, item_id): containment(item or "", text)
        for doc_id, text in texts.items()
        for item_id, item in enumerate(items)
    }
    actual = find_contamination(
        docs, _make_items_df(spark, [*enumerate(items), (2, items[2])])
    ).collect()
    assert 0.75 in scores.values()
    assert sorted(actual) == sorted(
        (*pair, score) for pair, score in scores.items() if score >= 0.75
    )


def test_finds_short_and_cjk_items_in_long_documents(spark):
    text_gen = RandomTextGenerator()
    # These benchmark items are synthetic.
    items = [
        "Zyzzyva9",
        "tidal bore",
        "name 3 lakes",
        "Who wrote Moby Dick?",
        "请问世界上最深的湖泊位于哪个国家",
        "湖水",
    ]
    infix_texts = [
        f"{text_gen.words(200)} 他说{item}之后 {text_gen.words(200)}" for item in items
    ]
    suffix_texts = [f"{text_gen.words(400)} {item}" for item in items]
    clean_texts = [
        "Zyzzyva99 bore tidal",
        "who wrote moby",
        "name 3 big lakes",
        "世界上最深的海 湖的水",
    ]
    actual = find_contamination(
        table(spark, infix_texts + suffix_texts + clean_texts),
        _make_items_df(spark, enumerate(items)),
    ).collect()
    assert sorted(actual) == [
        (doc_id, doc_id % len(items), 1.0) for doc_id in range(2 * len(items))
    ]


def test_plans_have_no_python_udfs_or_cross_joins(spark, monkeypatch):
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(physical_plan(df)) or original_write.fget(df)),
    )
    text = RandomTextGenerator().words(20)
    assert find_contamination(
        table(spark, [text]), _make_items_df(spark, [(None, text)])
    ).collect() == [(0, None, 1.0)]
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans)
    )


@pytest.mark.parametrize(("texts", "items"), [([], [(1, "a b c")]), (["a b c"], [])])
def test_empty_tables(spark, texts, items):
    assert (
        find_contamination(table(spark, texts), _make_items_df(spark, items)).collect()
        == []
    )
