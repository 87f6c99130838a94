"""Tokenise texts with the ``tokenizers`` library, caching token ids per word to avoid re-encoding."""

from __future__ import annotations

import itertools
import json
import os
import re
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shoalkit.llm.texts import Texts, document_chunks, lengths_to_offsets, slices

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
CHUNK_BYTES = 6 << 20
# Keep each tokenizer call small: its output uses about 100 times as much memory as its input.
CALL_BYTES = 64 << 10
# Per-worker cache limit, in bytes of words. The cache keeps the first words seen, which tend to be the frequent ones.
MEMORY_BYTES = 8 << 20


def default_tokenizer_file() -> str:
    """Return the path of the byte-level BPE vocabulary, located via the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError("pass the path of a tokenizer file, or set TOKENIZER_DIR")
    return str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE that splits at every boundary ``_pretokenize`` does."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer["add_prefix_space"]
            or definition["normalizer"]
            or definition["model"].get("dropout")
        )
        and not any(
            token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def _pretokenize(texts: Texts) -> Texts:
    """Split between a visible character and a space or newline, and between a letter and a period or comma."""
    prev_bytes = texts.data[:-1]
    next_bytes = texts.data[1:]
    is_visible = (prev_bytes > 0x20) & (prev_bytes < 0x7F)
    is_visible[1:] |= (prev_bytes[:-1] >= 0xC3) & (prev_bytes[:-1] <= 0xDF)
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(texts.data) + 1, dtype=bool)
    is_boundary[1:-1] = is_visible & (
        (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    )
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(".")) | (next_bytes == ord(","))
    )
    is_boundary[texts.offsets] = True
    return Texts(texts.data, np.flatnonzero(is_boundary))


class Encoder:
    """Caching encoder whose output matches running the tokenizer on whole texts without adding special tokens."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _encodes_words_independently(json.loads(definition))
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and each text's offset into them."""
        if not self._by_word:
            token_ids = self._ask_library(texts.to_arrow())
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        words = _pretokenize(texts)
        num_cached = len(self._words)
        # Unlike Arrow's default pool, the system pool frees the old hash table immediately after a resize.
        pool = pa.system_memory_pool()
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self._words, words.to_arrow()], pool), memory_pool=pool
        )
        ids_by_word = pa.concat_arrays(
            [self._ids, self._ask_library(dict_encoded.dictionary[num_cached:])]
        )
        num_to_cache = (
            np.searchsorted(
                Texts.of(dict_encoded.dictionary).offsets, MEMORY_BYTES, "right"
            )
            - 1
        )
        self._words, self._ids = (
            dict_encoded.dictionary[:num_to_cache],
            ids_by_word[:num_to_cache],
        )
        token_ids = pc.take(
            ids_by_word, dict_encoded.indices[num_cached:], memory_pool=pool
        )
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy()[np.searchsorted(words.offsets, texts.offsets)],
        )

    def _ask_library(self, texts: pa.Array) -> pa.LargeListArray:
        token_ids, lengths = [np.empty(0, np.uint32)], []
        for rows in slices(texts, CALL_BYTES):
            strings = (
                texts[rows]
                .cast(pa.large_string())
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encoded = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            token_ids.append(
                np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
            )
            lengths.extend(map(len, encoded))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(token_ids)
        )


class BroadcastTokenizer:
    """Broadcasts a tokenizer definition so that executors do not need a local copy of the file."""

    def __init__(self, spark: SparkSession, end_id: int, path: str | None = None):
        definition = Path(path or default_tokenizer_file()).read_text(encoding="utf-8")
        self.end_id = end_id
        self.largest_id = max(
            end_id, *Tokenizer.from_str(definition).get_vocab().values()
        )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield document ids, token ids and offsets per chunk, appending ``end_id`` to each text. Runs on executors."""
        # Workers keep broadcast values between tasks, so storing the encoder here preserves its word cache.
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        for doc_ids, texts in document_chunks(batches, CHUNK_BYTES):
            token_ids, offsets = state["encoder"].encode(texts)
            pa.default_memory_pool().release_unused()
            yield doc_ids, np.insert(
                token_ids, offsets[1:], self.end_id
            ), offsets + np.arange(len(offsets))
