"""Tests for tokenisation, sequence packing and the token store."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoalkit.llm import packing, perfect_hash, token_store, tokens
from shoalkit.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from shoalkit.llm.texts import Texts
from shoalkit.llm.token_store import TokenStore, write_token_store
from shoalkit.runtime import create_small_df
from tests.llm.corpus import (
    RandomTextGenerator,
    collect_by_id,
    table,
    make_corpus_with_edge_cases,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [*"aZ7 \n\t.,'!é×漢😀 \u0085 \0", "'s", "'ll", "the", "  ", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(tokens.default_tokenizer_file())
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def corpus(spark):
    text_gen = RandomTextGenerator()
    return make_corpus_with_edge_cases(
        spark,
        [
            *(text_gen.words(text_gen.random.randint(1, 60)) for _ in range(300)),
            text_gen.words(20_000),
        ],
    )


def _ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library(name, monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 200)
    tokenizer_json = (
        Path(tokens.default_tokenizer_file())
        .with_name(name)
        .read_text(encoding="utf-8")
    )
    encoder = tokens.Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=300)
    @given(
        st.lists(
            st.lists(FRAGMENT_STRATEGY, max_size=25).map("".join) | st.text(),
            max_size=5,
        )
    )
    def assert_same_token_ids(texts):
        ids, offsets = encoder.encode(Texts.of(pa.array(texts, pa.string())))
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_same_token_ids()


def _make_document(doc_id: int, num_tokens: int) -> Piece:
    return Piece(doc_id, num_tokens, 0, bytes(packing.ID_BYTES * num_tokens))


def test_each_placement_minimises_the_sum_of_squares():
    packer, level_counts = SumOfSquaresPacker(12, max_padding=1), Counter()

    def simulate_placement(level: int, size: int) -> Counter:
        return (
            level_counts
            - Counter([level])
            + Counter([level + size] * (level + size < 12))
        )

    for size in np.random.default_rng(0).integers(1, 12, 400).tolist():
        feasible_levels = [level for level in (0, *level_counts) if level + size <= 12]
        costs = {
            level: sum(n * n for n in simulate_placement(level, size).values())
            for level in feasible_levels
        }
        best_level = max(costs, key=lambda level: (-costs[level], level))
        assert packer.best_level(size) == best_level
        assert len(list(packer.add(_make_document(0, size)))) == (
            best_level + size == 12
        )
        level_counts = simulate_placement(best_level, size)


@pytest.mark.parametrize(("max_padding", "windows"), [(1, 100), (0.1, 66), (0, 60)])
def test_documents_are_split_only_to_meet_padding_limit(max_padding, windows):
    packer = SumOfSquaresPacker(10, max_padding)
    sequences = [
        sequence
        for doc_id in range(100)
        for sequence in packer.add(_make_document(doc_id, 6))
    ] + list(packer.close())
    assert len(sequences) == windows
    assert sum(piece.length for sequence in sequences for piece in sequence) == 600


def test_packing_includes_each_token_once_and_fills_sequences(spark, corpus, library):
    docs, texts = corpus
    pieces = pack_documents(docs, 128, end_id=0)
    documents = defaultdict(list)
    sequences = defaultdict(list)
    rows = pieces.coalesce(1).collect()
    for row in sorted(rows, key=lambda row: row.start):
        assert (row.start, row.length) == (
            len(documents[row.doc_id]),
            len(_ids(row.ids)),
        )
        documents[row.doc_id] += _ids(row.ids)
    assert documents == {doc_id: [*library(text), 0] for doc_id, text in texts.items()}
    for row in sorted(rows, key=lambda row: row.offset):
        assert (row.offset, row.doc_tokens) == (
            len(sequences[row.sequence_id]),
            len(documents[row.doc_id]),
        )
        sequences[row.sequence_id] += _ids(row.ids)
    assert max(map(len, sequences.values())) == 128
    assert sum(map(len, sequences.values())) > 0.99 * 128 * len(sequences)
    padded = {
        key: ids + [9] * (128 - len(ids)) * (len(ids).bit_count() > 1)
        for key, ids in sequences.items()
    }
    assert {
        row.sequence_id: _ids(row.ids)
        for row in assemble_sequences(pieces, 128, pad_id=9).collect()
    } == padded


@pytest.mark.parametrize("size", [1, 2, 3, 7, 100, 50_000])
def test_perfect_hash_is_minimal(size):
    fingerprints = perfect_hash.fingerprints(np.arange(size) * 3 - 5)
    pilots = perfect_hash.find_pilots(fingerprints)
    assert sorted(
        perfect_hash.slot_indices(
            fingerprints, pilots[perfect_hash.bucket_indices(fingerprints, size)], size
        )
    ) == list(range(size))


def test_token_store_round_trips_documents_in_order_and_by_key(
    spark, corpus, library, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_store, "PART_KEYS", 100)
    docs, texts = corpus
    expected = {doc_id: [*library(text), 2] for doc_id, text in texts.items()}
    write_token_store(docs, str(tmp_path / "store"), end_id=2, shard_tokens=9000)
    store = TokenStore(spark, str(tmp_path / "store"))
    files = [
        tmp_path / "store" / f"{row.file}.ids"
        for row in store.shards.orderBy("shard").collect()
    ]
    assert len(files) > 3
    assert np.concatenate([np.fromfile(file, "<u2") for file in files]).tolist() == sum(
        expected.values(), []
    )

    actual = collect_by_id(store.fetch(store.keys()))
    start = 0
    assert actual.keys() == expected.keys()
    for doc_id, ids in expected.items():
        assert (
            actual[doc_id].start,
            actual[doc_id].n_tokens,
            _ids(actual[doc_id].ids),
        ) == (start, len(ids), ids)
        assert store.get(doc_id).tolist() == ids
        start += len(ids)
    assert all(store.get(missing_id) is None for missing_id in range(1000, 1200))
    fetched_rows = store.fetch(
        create_small_df(spark, [(7,), (7,), (9,), (5000,), (None,)], "doc_id bigint")
    ).collect()
    assert sorted((row.doc_id, _ids(row.ids)) for row in fetched_rows) == [
        (doc_id, expected[doc_id]) for doc_id in (7, 7, 9)
    ]


def test_token_ids_over_16_bits_are_not_truncated(spark, tmp_path):
    assert write_token_store(
        table(spark, [None]), str(tmp_path / "store"), end_id=70_000
    ).get(0).tolist() == [70_000]


def test_empty_table(spark, tmp_path):
    assert pack_documents(table(spark, []), 128, end_id=0).collect() == []
    store = write_token_store(table(spark, []), str(tmp_path / "store"), end_id=2)
    assert store.fetch(store.keys()).collect() == [] and store.get(0) is None
