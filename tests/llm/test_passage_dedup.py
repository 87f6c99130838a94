import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoalkit.llm import passage_dedup, tables
from shoalkit.llm.compact_windows import find_compact_windows
from shoalkit.llm.passage_dedup import remove_repeated_passages, find_repeated_passages
from shoalkit.llm.texts import Texts
from tests.helpers import task_totals
from tests.llm.corpus import (
    RandomTextGenerator,
    collect_by_id,
    jaccard,
    duplicate_word_mask,
    shingles,
    table,
    make_corpus_with_edge_cases,
)


def _subtrees(hashes: list[int], first: int, last: int, min_width: int):
    if last - first + 1 >= min_width:
        root = min(range(first, last + 1), key=hashes.__getitem__)
        yield from _subtrees(hashes, first, root - 1, min_width)
        if hashes[root]:
            yield first, root, last
        yield from _subtrees(hashes, root + 1, last, min_width)


@settings(deadline=None)
@given(st.lists(st.integers(0, 12), max_size=80), st.integers(1, 9))
def test_compact_windows_match_cartesian_subtrees_of_min_width(hashes, min_width):
    hashes = [0, *hashes, 0]
    actual = zip(*find_compact_windows(np.array(hashes, np.uint32), min_width))
    assert list(actual) == list(_subtrees(hashes, 0, len(hashes) - 1, min_width))


def test_removes_only_later_duplicates_of_passage(spark, any_limits):
    text_gen = RandomTextGenerator()
    passages = [text_gen.words(count) for count in (50, 51, 80, 3000)]
    short_passage = text_gen.words(49)
    parts = [
        (text_gen.words(40), passage, text_gen.words(25))
        for passage in [*passages, short_passage]
        for _ in range(2)
    ]
    parts += [
        (f"{text_gen.words(count)} #{count}", passages[0].upper(), f"é{count}")
        for count in range(1, 20)
    ]
    docs, texts = make_corpus_with_edge_cases(spark, [" ".join(part) for part in parts])
    expected, first_doc_ids = dict(texts), {}
    for doc_id, (prefix, passage, suffix) in zip(texts, parts):
        if (
            first_doc_ids.setdefault(passage.lower(), doc_id) != doc_id
            and passage != short_passage
        ):
            expected[doc_id] = f"{prefix}  {suffix}"
    result = collect_by_id(remove_repeated_passages(docs))
    assert {doc_id: row.text for doc_id, row in result.items()} == expected
    for doc_id, (_, passage, _) in zip(texts, parts):
        is_removed = expected[doc_id] != texts[doc_id]
        assert (
            result[doc_id].source_ids == [first_doc_ids[passage.lower()]] * is_removed
        )
        assert result[doc_id].n_removed == len(passage) * is_removed


def test_finds_near_duplicate_passages_without_false_positives(spark):
    text_gen = RandomTextGenerator(1)
    originals = [text_gen.words(150) for _ in range(60)]
    edited = [
        text_gen.edited(text, 3 if i < 50 else 40) for i, text in enumerate(originals)
    ]
    texts = [*originals, *(f"{text_gen.words(70)} {text} z" for text in edited)]
    coverage = np.zeros(len(texts))
    for row in find_repeated_passages(table(spark, texts)).collect():
        passage = texts[row.doc_id][row.start : row.end]
        source = texts[row.source_id][row.source_start : row.source_end]
        assert row.source_id == row.doc_id - 60 and len(passage.split()) >= 50
        assert (
            0.75
            <= row.jaccard
            == pytest.approx(jaccard(shingles(passage), shingles(source)))
        )
        coverage[row.doc_id] += len(passage.split()) / 150
    assert (coverage[60:110] > 0.85).all()
    assert not coverage[110:].any()


def test_finds_duplicate_when_earlier_text_shares_most_shingles(spark):
    text_gen = RandomTextGenerator(2)
    text = text_gen.words(400)
    result = collect_by_id(
        remove_repeated_passages(table(spark, [text_gen.edited(text, 25), text, text]))
    )
    assert result[2].n_removed >= 0.95 * len(text)


def test_earlier_fragments_do_not_mask_exact_duplicate(spark):
    text_gen = RandomTextGenerator(3)
    passages = [text_gen.words(51) for _ in range(20)]
    fragments = [
        " ".join(passage.split()[part])
        for passage in passages
        for part in (slice(45), slice(6, None))
    ]
    texts = [
        f"{text_gen.words(30)} {part} {text_gen.words(30)}"
        for part in (*fragments, *passages, *passages)
    ]
    result = collect_by_id(remove_repeated_passages(table(spark, texts)))
    assert [result[doc_id].n_removed for doc_id in range(80)] == [0] * 60 + list(
        map(len, passages)
    )
    assert [result[doc_id].source_ids for doc_id in range(60, 80)] == [
        [doc_id] for doc_id in range(40, 60)
    ]


@pytest.mark.parametrize("part_bytes", [1 << 20, 500])
def test_earlier_fragments_do_not_mask_near_duplicate(spark, monkeypatch, part_bytes):
    monkeypatch.setattr(passage_dedup, "PART_BYTES", part_bytes)
    text_gen = RandomTextGenerator(4)
    # The passages, fragments and edits are synthetic test data.
    passages = [text_gen.words(60).split() for _ in range(20)]
    fragments = [
        words[start : start + 40] for words in passages for start in (0, 10, 20)
    ] * 2
    edited = [[*words[:30], "changed", *words[31:]] for words in passages]
    texts = [
        f"{text_gen.words(30)} {' '.join(words)} {text_gen.words(30)}"
        for words in (*fragments, *passages, *edited)
    ]
    result = collect_by_id(remove_repeated_passages(table(spark, texts)))
    removed = [
        [text[start:end].split() for start, end in result[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]
    assert removed == [[]] * 140 + [[words] for words in edited]
    assert [result[doc_id].source_ids for doc_id in range(140, 160)] == [
        [doc_id] for doc_id in range(120, 140)
    ]


def test_near_duplicates_among_fragments_and_variants_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(passage_dedup, "PART_BYTES", 10_000)
    text_gen, clusters = RandomTextGenerator(5), []
    # The passages, fragments and edits are synthetic test data.
    for num_copies in [3] * 40 + [40]:
        words = text_gen.words(text_gen.random.randint(60, 120)).split()
        fragments = [
            " ".join(words[start : start + 40])
            for start in range(0, len(words) - 30, 10)
        ]
        copies = [
            text_gen.edited(" ".join(words), text_gen.random.randint(0, 3)).split()
            for _ in range(num_copies)
        ]
        for copy in copies[::2]:
            copy.insert(text_gen.random.randrange(len(copy)), "inserted")
        first, *rest = (" ".join(copy) for copy in copies)
        clusters.append(
            [
                f"{text_gen.words(20)} {text} {text_gen.words(20)}"
                for text in (*fragments, first, *fragments, *rest)
            ]
        )
    texts = [text for cluster in clusters for text in cluster]
    expected = [
        duplicate_word_mask(text, cluster[:i])
        for cluster in clusters
        for i, text in enumerate(cluster)
    ]
    actual = [np.zeros_like(mask) for mask in expected]
    for row in find_repeated_passages(table(spark, texts)).collect():
        start, end = (
            len(texts[row.doc_id][:offset].split()) for offset in (row.start, row.end)
        )
        actual[row.doc_id][start:end] = True
    actual, expected = np.concatenate(actual), np.concatenate(expected)
    assert expected.sum() > 4000 and not (actual & ~expected).any()
    assert actual.sum() >= 0.98 * expected.sum()


def test_earlier_fragments_do_not_mask_reordered_or_periodic_duplicates(spark):
    text_gen = RandomTextGenerator(6)
    # The passages and fragments are synthetic test data.
    words = text_gen.words(120).split()
    line = text_gen.words(7).split()
    fragments = [words[start : start + 40] for start in range(0, 90, 10)]
    parts = [
        *fragments,
        line,
        line[3:] + line[:4],
        words,
        line * 8,
        words[60:] + words[:60],
        line * 20,
    ]
    texts = [
        f"{text_gen.words(30)} {' '.join(part)} {text_gen.words(30)}" for part in parts
    ]
    result = collect_by_id(remove_repeated_passages(table(spark, texts)))
    removed = [
        [text[start:end].split() for start, end in result[doc_id].spans]
        for doc_id, text in enumerate(texts)
    ]
    assert removed == [[]] * 13 + [[part] for part in parts[13:]]


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_removed_shingles_are_identified_at_any_batch_offset():
    texts = Texts.of(pa.array(["a b c d e f g", "h i j k l m n"]))
    side = passage_dedup._CandidateSide(
        texts, np.array([100, 40]), passage_dedup.PassageSearch()
    )
    keep_mask = side.outside(
        np.array([0, 1]), {"start": np.array([100, 42]), "end": np.array([109, 53])}
    )
    assert keep_mask.tolist() == [False, True, True, True, False, False]


def test_shuffle_size_scales_linearly_with_duplicate_count(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "PART_BYTES", 10_000)
    text_gen = RandomTextGenerator(7)
    shuffle_bytes = []
    # The passage and surrounding text are synthetic test data.
    passage = text_gen.words(100)
    for num_copies in (150, 600):
        docs = table(
            spark,
            [
                f"{text_gen.words(30)} {passage} {text_gen.words(30)}"
                for _ in range(num_copies)
            ],
        )
        with task_totals(spark) as metrics:
            assert (
                find_repeated_passages(docs).select("doc_id").distinct().count()
                == num_copies - 1
            )
        shuffle_bytes.append(metrics["shuffled"])
    assert shuffle_bytes[1] < 4.4 * shuffle_bytes[0]


def test_texts_without_duplicates_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", -1)
    text_gen = RandomTextGenerator(8)
    texts = [text_gen.words(2000) for _ in range(300)]
    with task_totals(spark) as metrics:
        result = collect_by_id(
            remove_repeated_passages(table(spark, [*texts, texts[0]]))
        )
    assert [result[doc_id].text for doc_id in range(301)] == [*texts, ""]
    assert metrics["shuffled"] + metrics["written"] < 1.5 * sum(map(len, texts))
