import os
import tracemalloc

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from shoalkit.llm import suffix_dedup
from shoalkit.llm.induced_sorting import SpillAllocator, build_suffix_array
from shoalkit.llm.suffix_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    RandomTextGenerator,
    collect_by_id,
    duplicate_byte_masks,
    table,
    make_corpus_with_edge_cases,
)


def _build_suffix_array(text: bytes, max_lcp: int, allocator: SpillAllocator):
    return build_suffix_array(
        np.frombuffer(text + bytes(max_lcp + 1), np.uint8),
        len(text),
        max_lcp,
        allocator,
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.sampled_from(b"\0ab\xff"), max_size=40),
    st.integers(1, 6),
    st.integers(1, 60),
    st.integers(2, 99),
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols, repeats, max_lcp, block_size):
    text = bytes(symbols) * repeats + bytes(symbols[:3])
    suffix_array, lcp = _build_suffix_array(
        text, max_lcp, SpillAllocator(None, block=block_size)
    )
    expected = sorted(text[start:] for start in range(len(text)))
    assert [text[start:] for start in suffix_array] == expected
    assert lcp.tolist() == [
        min(max_lcp, len(os.path.commonprefix(pair)))
        for pair in zip([b"", *expected], expected)
    ]


def test_suffix_sort_spills_to_disk_when_text_exceeds_memory_limit(tmp_path):
    text = RandomTextGenerator().words(60_000).encode() * 2
    padded = np.frombuffer(text + bytes(51), np.uint8)
    tracemalloc.start()
    try:
        suffix_array, lcp = build_suffix_array(
            padded,
            len(text),
            50,
            SpillAllocator(str(tmp_path), memory_bytes=4096, block=1024),
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < len(text) / 2
    assert not list(tmp_path.iterdir())
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))
    for rank in range(1, len(text), 997):
        prev_suffix = text[suffix_array[rank - 1] :]
        suffix = text[suffix_array[rank] :]
        assert prev_suffix < suffix and lcp[rank] == len(
            os.path.commonprefix([prev_suffix[:50], suffix[:50]])
        )


def _assert_matches_brute_force(
    actual: dict, texts: dict[int, str], min_length: int
) -> None:
    assert actual.keys() == texts.keys()
    for doc_id, duplicate_mask in duplicate_byte_masks(texts, min_length).items():
        row, boundaries = actual[doc_id], np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        )
        assert (row.n_bytes, row.n_removed) == (
            len(duplicate_mask),
            duplicate_mask.sum(),
        )
        assert [bound for span in row.spans for bound in span] == boundaries.tolist()
        assert (
            row.kept
            == np.frombuffer(texts[doc_id].encode(), np.uint8)[
                ~duplicate_mask
            ].tobytes()
        )


def test_removal_matches_brute_force(spark, any_limits):
    text_gen = RandomTextGenerator(letters="abcdéü漢")
    source = text_gen.words(1500)
    min_match = RandomTextGenerator().words(20)[:50]
    fragments = [
        source[start : start + text_gen.random.randint(25, 120)]
        for start in range(0, 6000, 150)
    ]
    texts = [
        source,
        *(
            f"{text_gen.words(5)}{fragment}{text_gen.random.choice(fragments)}{text_gen.words(5)}"
            for fragment in fragments
        ),
        *(
            min_match,
            min_match[:49],
            f"<{min_match}>",
            f"#{min_match[:25]}",
            f"{min_match[25:]}#",
            min_match * 2,
        ),
        *(text_gen.edited(source[:900], 2) for _ in range(12)),
        *(text_gen.words(30) * 3, "a" * 49, "a" * 2000, "ab" * 400, "ba" * 30, source),
    ]
    docs, texts = make_corpus_with_edge_cases(spark, texts)
    _assert_matches_brute_force(
        collect_by_id(remove_repeated_substrings(docs)), texts, 50
    )


def test_binary_alphabet_matches_brute_force_with_all_arrays_spilled(spark, tmp_path):
    rng = RandomTextGenerator().random
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(60)]
    result_df = remove_repeated_substrings(
        table(spark, texts), 12, SpillAllocator(str(tmp_path), memory_bytes=0, block=50)
    )
    _assert_matches_brute_force(collect_by_id(result_df), dict(enumerate(texts)), 12)


def test_skewed_source_document_is_balanced_across_shards(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED_BYTES", 20_000)
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 20_000)
    shard_sizes = []
    assign_shards = suffix_dedup._deal_out

    def record_shard_sizes(*args):
        pieces, shards = assign_shards(*args)
        shard_sizes.extend(
            size
            for _, size in pieces.groupBy("shard").agg(F.sum(length("bytes"))).collect()
        )
        return pieces, shards

    monkeypatch.setattr(suffix_dedup, "_deal_out", record_shard_sizes)
    source = RandomTextGenerator().words(8000)
    texts = [
        source,
        *(source[start : start + 700] for start in range(0, len(source), 450)),
    ]
    _assert_matches_brute_force(
        collect_by_id(remove_repeated_substrings(table(spark, texts))),
        dict(enumerate(texts)),
        50,
    )
    assert len(shard_sizes) > 8 and max(shard_sizes) < 40_000


def test_empty_table(spark):
    assert remove_repeated_substrings(table(spark, [])).collect() == []
