import hashlib
import re
from collections import defaultdict

import pytest

from shoalkit.llm.exact_dedup import (
    group_exact_duplicates,
    longest_first,
    without_white_space,
)
from tests.llm.corpus import (
    RandomTextGenerator,
    collect_by_id,
    table,
    make_corpus_with_edge_cases,
)


@pytest.mark.parametrize("hash_bits", [128, 0])
def test_groups_exact_duplicates_despite_hash_collisions(spark, request, hash_bits):
    if not hash_bits:
        request.getfixturevalue("low_limits")
    text_gen = RandomTextGenerator()
    short_text = text_gen.words(9)
    long_text = text_gen.words(50_000)
    input_texts = [
        *[short_text] * 30,
        f" {short_text}",
        f"{short_text}\r",
        "😀x",
        "😀 x",
        long_text,
        f"{long_text}.",
        long_text,
    ]
    docs, texts = make_corpus_with_edge_cases(spark, input_texts)
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[re.sub("[ \t-\r]", "", text)].append((-len(text), doc_id))
    expected = {}
    for content, members in groups.items():
        (_, keep_id), digest = (
            min(members),
            hashlib.sha256(content.encode()).hexdigest(),
        )
        expected |= {
            doc_id: (doc_id, keep_id, len(members), doc_id == keep_id, digest)
            for _, doc_id in members
        }
    assert (
        collect_by_id(
            group_exact_duplicates(docs, without_white_space, longest_first, hash_bits)
        )
        == expected
    )


def test_defaults_match_identical_text_and_keep_smallest_id(spark):
    actual = collect_by_id(
        group_exact_duplicates(table(spark, ["a b", "a b", "ab"], [9, 4, 1]))
    )
    assert {doc_id: row.keep_id for doc_id, row in actual.items()} == {9: 4, 4: 4, 1: 1}


def test_empty_table(spark):
    assert group_exact_duplicates(table(spark, [])).collect() == []
