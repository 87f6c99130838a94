"""A sharded word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

Words are hashed into a fixed number of classes, so a trigram (u, v, w) fits in one integer and no vocabulary has to
be built. Trigram counts are sharded by the middle word v. Apart from the unigram table, each shard then holds all
that P(w | u, v) needs: the trigrams with context (u, v) and the continuation counts of the bigrams with context v.
A frequent v is partitioned by u across several shards, with its bigram counts replicated to each.

To score a corpus, its trigrams are joined with the counts shard by shard, and the log probabilities are summed per
document. Hot shards are replicated across several tasks.

N-grams are compressed for shuffle and storage, with each word encoded as its frequency rank, which is usually small.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, exp

from shoalkit.functions.arrays import (
    chunk_slices,
    positions,
    concat_ranges,
    find_run_starts,
)
from shoalkit.functions.blocks import (
    Block,
    concat_blocks,
    coalesce_blocks,
    sort_by,
    take,
)
from shoalkit.llm.exchange import (
    Batches,
    RecordLayout,
    group_batches,
    map_batches,
    map_shards,
    shuffle_cleanup,
    sum_over_tasks,
)
from shoalkit.llm.tables import prepare_documents
from shoalkit.llm.texts import Texts, hash_bucket, document_chunks, lengths_to_offsets
from shoalkit.operators.joins import union_all
from shoalkit.runtime import ScratchSpace, materialize, create_small_df, task_count

WORD_BITS = 20
CLASSES = 1 << WORD_BITS
BEGIN, END = 0, 1
SHARD_TRIGRAMS = 1 << 20
TASK_REQUESTS = 1 << 22
# Discounts for counts of 0, 1, 2 and 3+, used when there is too little text to estimate them.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Log probabilities are summed in fixed point with this unit, so the result does not depend on summation order.
LOG_UNIT = 2.0**-24

_BLOCK_RECORDS = 1 << 18
_STORED_ROW_RECORDS = 1 << 15
# Number of records to buffer before partitioning by shard, because longer rows compress better.
_SENT_RECORDS = 1 << 20
# An n-gram's word ranks, plus either its count or, for a lookup request, the delta-encoded document id.
_RECORD_DTYPE = np.dtype([("ranks", "<u4", 3), ("value", "<i8")])
_ROW_SCHEMA = "shard int, kind int, size int, records binary"
_BIGRAM, _TRIGRAM, _REQUEST = 0, 1, 2
# Partial aggregates per document: trigram count and summed log probability over a subset of shards.
_SUMS_LAYOUT = RecordLayout(doc_id=np.int64, events=np.int32, log_units=np.int64)


def word_classes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's hash class and each text's word count. Lowercases A-Z and splits on ASCII whitespace."""
    words = texts.lower_ascii().words()
    return hash_bucket(words.hashes(), CLASSES - 2) + 2, words.counts


def _extract_trigrams(doc_ids: np.ndarray, texts: Texts) -> Block:
    """Return the trigram ending at each word and end-of-text token, bit-packed as (v, u, w), with its document id."""
    classes, counts = word_classes(texts)
    offsets = lengths_to_offsets(counts + 3)
    padded = np.full(offsets[-1], BEGIN)
    padded[concat_ranges(offsets[:-1] + 2, counts)], padded[offsets[1:] - 1] = (
        classes,
        END,
    )
    ngrams = (padded[1:-1] << WORD_BITS | padded[:-2]) << WORD_BITS | padded[2:]
    return {
        "gram": ngrams[concat_ranges(offsets[:-1], counts + 1)],
        "value": np.repeat(doc_ids, counts + 1),
    }


def _iter_trigrams(batches: Batches) -> Iterator[Block]:
    return (_extract_trigrams(*chunk) for chunk in document_chunks(batches))


def _middle_word(trigrams: np.ndarray) -> np.ndarray:
    return trigrams >> 2 * WORD_BITS


def _last_word(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & (CLASSES - 1)


def _trailing_bigram(trigrams: np.ndarray) -> np.ndarray:
    return _middle_word(trigrams) << WORD_BITS | _last_word(trigrams)


def _limit_batch_records(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Split batches so that each holds a bounded number of encoded records."""
    for batch in batches:
        starts = find_run_starts(
            lengths_to_offsets(batch["size"].to_numpy())[:-1] // _BLOCK_RECORDS
        )
        yield from (
            batch[start:end] for start, end in itertools.pairwise([*starts, len(batch)])
        )


@dataclass(frozen=True)
class _NgramCodec:
    """Converts (``gram``, ``value``) records to and from compressed rows. ``classes`` is the inverse of ``ranks``."""

    ranks: np.ndarray
    classes: np.ndarray

    @classmethod
    def by_frequency(cls, frequencies: np.ndarray) -> _NgramCodec:
        classes = np.argsort(-frequencies, kind="stable")
        return cls(np.argsort(classes).astype(np.uint32), classes.astype(np.uint32))

    def rows(self, records: Block, shards: np.ndarray, kind: int) -> Block:
        """Encode one row per non-empty shard, preserving record order. Records are byte-shuffled for compression."""
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
        )
        ngrams = records["gram"][order]
        values = records["value"][order]
        shards = shards[order]
        starts = find_run_starts(shards)
        encoded = np.empty(len(order), _RECORD_DTYPE)
        codec = pa.Codec("zstd")
        for word_idx in range(3):
            encoded["ranks"][:, word_idx] = self.ranks[
                _last_word(ngrams >> word_idx * WORD_BITS)
            ]
        encoded["value"] = np.diff(values, prepend=0) if kind == _REQUEST else values
        encoded["value"][starts] = values[starts]
        buffers = np.split(
            encoded.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize), starts
        )[1:]
        return {
            "shard": shards[starts],
            "kind": np.full(len(starts), kind),
            "size": np.diff(starts, append=len(order)),
            "records": pa.array(
                [codec.compress(buf.T.ravel(), asbytes=True) for buf in buffers],
                pa.binary(),
            ),
        }

    def records(self, rows: pa.RecordBatch) -> Block:
        """Decode ``rows`` into records. All rows must have the same ``kind``."""
        sizes = rows["size"].to_numpy()
        codec = pa.Codec("zstd")
        offsets = lengths_to_offsets(sizes)
        encoded = np.empty(sizes.sum(), _RECORD_DTYPE)
        buffers = np.split(
            encoded.view(np.uint8).reshape(-1, _RECORD_DTYPE.itemsize), offsets[1:-1]
        )
        for buf, payload in zip(buffers, rows["records"].to_pylist()):
            buf[:] = (
                np.frombuffer(codec.decompress(payload, buf.size), np.uint8)
                .reshape(_RECORD_DTYPE.itemsize, -1)
                .T
            )
        words = (
            self.classes.take(ranks).astype(np.int64) for ranks in encoded["ranks"].T
        )
        values = encoded["value"].copy()
        if rows["kind"][0].as_py() == _REQUEST:
            prefix_sums = lengths_to_offsets(values)
            values = prefix_sums[1:] - prefix_sums[offsets[:-1]].repeat(sizes)
        return {
            "gram": sum(
                word << word_idx * WORD_BITS for word_idx, word in enumerate(words)
            ),
            "value": values,
        }

    def blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
        """Decode rows of a single ``kind`` into blocks of bounded size."""
        return map(self.records, _limit_batch_records(batches))


def _sum_by_ngram(blocks: Iterable[Block]) -> Block:
    """Sum values by n-gram and return the totals sorted by n-gram."""
    totals = {"gram": np.empty(0, np.int64), "value": np.empty(0, np.int64)}
    for block in blocks:
        totals = sort_by(concat_blocks([totals, block]), "gram")
        starts = find_run_starts(totals["gram"])
        totals = {
            "gram": totals["gram"][starts],
            "value": np.add.reduceat(totals["value"], starts),
        }
    return totals


def _count_ngrams(ngrams: np.ndarray) -> Block:
    return dict(zip(("gram", "value"), np.unique(ngrams, return_counts=True)))


def _counts_of_counts(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5), minlength=6)[1:5]


def estimate_discounts(seen: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the number of n-grams ``seen`` 1, 2, 3 and 4 times."""
    if seen.all():
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1) * seen[0] / (seen[0] + 2 * seen[1]) * seen[1:] / seen[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


@dataclass(frozen=True)
class _Sharding:
    """Sharding scheme: the number of ``shards`` and the number of ``parts`` each middle word is split into."""

    shards: int
    parts: np.ndarray

    def of_part(self, middle_words: np.ndarray, part: np.ndarray | int) -> np.ndarray:
        return (hash_bucket(middle_words, self.shards) + part) % self.shards

    def of_trigram(self, trigrams: np.ndarray) -> np.ndarray:
        middle_words = _middle_word(trigrams)
        return self.of_part(
            middle_words,
            _last_word(trigrams >> WORD_BITS) * self.parts[middle_words] >> WORD_BITS,
        )

    def of_bigram(self, bigrams: np.ndarray) -> np.ndarray:
        """Assign each bigram to one of its first word's shards, which keeps shuffle fan-out low and rows long."""
        first_words = bigrams >> WORD_BITS
        return self.of_part(
            first_words, _last_word(bigrams) * self.parts[first_words] >> WORD_BITS
        )


class _NgramOrderStats:
    """Discounted probabilities and per-context backoff weights for one n-gram order in one shard."""

    def __init__(self, counts: Block, discounts: np.ndarray):
        self._grams = counts["gram"]
        discount = discounts[np.minimum(counts["value"], 3)]
        starts = find_run_starts(self._grams >> WORD_BITS)
        totals = np.add.reduceat(counts["value"], starts)
        self._contexts = self._grams[starts] >> WORD_BITS
        self._shares = (counts["value"] - discount) / np.repeat(
            totals, np.diff(starts, append=len(discount))
        )
        self._weights = np.add.reduceat(discount, starts) / totals

    def interpolate(self, ngrams: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last word, interpolated with the lower-order ``backoff_probs``."""
        ngram_idx, is_seen = positions(self._grams, ngrams)
        context_idx, has_context = positions(self._contexts, ngrams >> WORD_BITS)
        return (
            self._shares[ngram_idx] * is_seen
            + np.where(has_context, self._weights[context_idx], 1) * backoff_probs
        )


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model: sharded bigram and trigram ``counts``, their ``discounts``, and the broadcast ``unigrams``."""

    counts: DataFrame
    discounts: tuple[np.ndarray, np.ndarray]
    unigrams: Broadcast
    sharding: Broadcast
    coding: Broadcast

    def perplexities(self, docs: DataFrame, passes: int = 6) -> DataFrame:
        """Return ``doc_id``, ``n_words`` and the ``perplexity`` of each full text, including its end-of-text token.

        The shards are joined in several ``passes``. Each pass rescans the corpus but needs only its share of the
        shuffle space. A null or empty text is scored on its end-of-text token alone. Rows with a null id are dropped,
        and rows are deduplicated by id.
        """
        docs, spark, sharding_bc = (
            prepare_documents(docs),
            docs.sparkSession,
            self.sharding,
        )

        def count_requests(batches: Batches, acc: np.ndarray) -> None:
            for requests in _iter_trigrams(batches):
                np.add.at(
                    acc, _Sharding(*sharding_bc.value).of_trigram(requests["gram"]), 1
                )

        shard_loads = sum_over_tasks(
            docs, count_requests, _Sharding(*sharding_bc.value).shards
        )
        passes = max(
            1,
            min(passes, len(shard_loads), math.ceil(shard_loads.sum() / TASK_REQUESTS)),
        )
        pass_ids = (
            lengths_to_offsets(shard_loads)[:-1] * passes // max(shard_loads.sum(), 1)
        )
        with ScratchSpace() as scratch, shuffle_cleanup(spark):
            sums = union_all(
                [
                    scratch.table(self._join(docs, shard_loads * (pass_ids == i)))
                    for i in range(passes)
                ]
            )
            perplexity = exp(-F.sum("log_units") * LOG_UNIT / F.sum("events")).alias(
                "perplexity"
            )
            return materialize(
                sums.groupBy("doc_id").agg(
                    (F.sum("events") - 1).alias("n_words"), perplexity
                )
            )

    def _join(self, docs: DataFrame, shard_loads: np.ndarray) -> DataFrame:
        """Return each document's trigram count and summed log probability over the shards with a nonzero load."""
        sharding_bc = self.sharding
        codec_bc = self.coding
        unigrams_bc = self.unigrams
        discounts = self.discounts
        task_load = min(
            TASK_REQUESTS,
            shard_loads.sum() // task_count(docs.sparkSession, shard_loads.sum()) + 1,
        )
        replica_counts = -(-shard_loads // task_load)
        task_offsets = lengths_to_offsets(replica_counts)
        num_reducers = max(math.ceil(shard_loads.sum() / task_load), 1)

        def route_requests(batches: Batches) -> Iterator[Block]:
            for requests in _iter_trigrams(batches):
                shard = _Sharding(*sharding_bc.value).of_trigram(requests["gram"])
                active_idx = np.flatnonzero(replica_counts[shard])
                requests = take(requests, active_idx)
                shard = shard[active_idx]
                yield requests | {
                    "task": task_offsets[shard]
                    + hash_bucket(requests["value"], replica_counts[shard])
                }

        def encode_requests(batches: Batches) -> Iterator[Block]:
            for requests in coalesce_blocks(route_requests(batches), _SENT_RECORDS):
                yield codec_bc.value.rows(requests, requests["task"], _REQUEST)

        def score_requests(_: int, batches: Batches) -> Iterator[Block]:
            order_stats = {}
            for kind, rows in group_batches(batches, "kind"):
                if kind != _REQUEST:
                    order_stats[kind] = _NgramOrderStats(
                        sort_by(concat_blocks(codec_bc.value.blocks(rows)), "gram"),
                        discounts[kind],
                    )
                    continue
                for requests in codec_bc.value.blocks(rows):
                    sort_idx = np.argsort(requests["gram"])
                    ngrams = requests["gram"][sort_idx]
                    log_units = np.empty(len(sort_idx), np.int64)
                    probs = unigrams_bc.value[_last_word(ngrams)]
                    for ngram_kind, stats in order_stats.items():
                        probs = stats.interpolate(
                            (
                                _trailing_bigram(ngrams)
                                if ngram_kind == _BIGRAM
                                else ngrams
                            ),
                            probs,
                        )
                    log_units[sort_idx] = np.rint(np.log(probs) / LOG_UNIT)
                    starts = find_run_starts(requests["value"])
                    sums = {
                        "events": np.diff(starts, append=len(log_units)),
                        "log_units": np.add.reduceat(log_units, starts),
                    }
                    doc_ids = requests["value"][starts]
                    yield _SUMS_LAYOUT.pack(
                        sums | {"doc_id": doc_ids}, hash_bucket(doc_ids, num_reducers)
                    )

        def merge_partial_sums(_: int, batches: Batches) -> Iterator[Block]:
            sums = sort_by(_SUMS_LAYOUT.unpack(batches), "doc_id")
            starts = find_run_starts(sums["doc_id"])
            yield take(sums, starts) | {
                name: np.add.reduceat(sums[name], starts)
                for name in ("events", "log_units")
            }

        # Map each task in this pass to the shard it reads.
        source_shards = np.repeat(np.arange(len(replica_counts)), replica_counts)
        tasks = create_small_df(
            docs.sparkSession, enumerate(source_shards), "shard int, stored int"
        )
        replicas = (
            self.counts.withColumnRenamed("shard", "stored")
            .join(broadcast(tasks), "stored")
            .drop("stored")
        )
        rows = map_batches(docs, encode_requests, _ROW_SCHEMA).unionByName(replicas)
        sums = map_shards(
            rows,
            max(int(task_offsets[-1]), 1),
            score_requests,
            _SUMS_LAYOUT.schema,
            order=["kind"],
        )
        return map_shards(
            sums,
            num_reducers,
            merge_partial_sums,
            "doc_id bigint, events bigint, log_units bigint",
        )


def _word_frequencies(train_docs: DataFrame) -> np.ndarray:
    def count_words(batches: Batches, acc: np.ndarray) -> None:
        for trigrams in _iter_trigrams(batches):
            np.add.at(acc, _middle_word(trigrams["gram"]), 1)

    return sum_over_tasks(train_docs, count_words, CLASSES)


def _plan_shards(
    spark: SparkSession, frequencies: np.ndarray
) -> tuple[int, np.ndarray]:
    num_shards = max(
        task_count(spark, frequencies.sum()),
        math.ceil(frequencies.sum() / SHARD_TRIGRAMS),
    )
    return num_shards, np.clip(
        -(-4 * frequencies // SHARD_TRIGRAMS), 1, num_shards
    ).astype(np.int32)


def _count_trigrams(
    train_docs: DataFrame, shared: Broadcast, codec_bc: Broadcast
) -> DataFrame:
    def pre_aggregate(batches: Batches) -> Iterator[Block]:
        ngrams = ({"gram": trigrams["gram"]} for trigrams in _iter_trigrams(batches))
        for counts in (
            _count_ngrams(block["gram"])
            for block in coalesce_blocks(ngrams, _SENT_RECORDS)
        ):
            yield codec_bc.value.rows(
                counts, _Sharding(*shared.value).of_trigram(counts["gram"]), _TRIGRAM
            )

    def merge_counts(shard: int, batches: Batches) -> Iterator[Block]:
        counts = _sum_by_ngram(codec_bc.value.blocks(batches))
        for chunk in (
            take(counts, rows)
            for rows in chunk_slices(len(counts["gram"]), _STORED_ROW_RECORDS)
        ):
            yield codec_bc.value.rows(
                chunk, np.full(len(chunk["gram"]), shard), _TRIGRAM
            )

    return map_shards(
        map_batches(train_docs, pre_aggregate, _ROW_SCHEMA),
        _Sharding(*shared.value).shards,
        merge_counts,
        _ROW_SCHEMA,
    )


def _count_continuations(
    trigrams: DataFrame, shared: Broadcast, codec_bc: Broadcast
) -> DataFrame:
    """Count the distinct words preceding each bigram, and replicate the count to every shard of its first word."""
    num_shards = _Sharding(*shared.value).shards

    def pre_aggregate(batches: Batches) -> Iterator[Block]:
        for counts in (
            _count_ngrams(_trailing_bigram(block["gram"]))
            for block in codec_bc.value.blocks(batches)
        ):
            yield codec_bc.value.rows(
                counts, _Sharding(*shared.value).of_bigram(counts["gram"]), _BIGRAM
            )

    def merge_and_replicate(_: int, batches: Batches) -> Iterator[Block]:
        counts = _sum_by_ngram(codec_bc.value.blocks(batches))
        sharding = _Sharding(*shared.value)
        parts = sharding.parts[counts["gram"] >> WORD_BITS]
        replicas = take(counts, np.repeat(np.arange(len(parts)), parts))
        target_shards = sharding.of_part(
            replicas["gram"] >> WORD_BITS, concat_ranges(np.zeros_like(parts), parts)
        )
        yield codec_bc.value.rows(replicas, target_shards, _BIGRAM)

    return map_shards(
        map_batches(trigrams, pre_aggregate, _ROW_SCHEMA),
        num_shards,
        merge_and_replicate,
        _ROW_SCHEMA,
    )


def fit_kneser_ney(train_docs: DataFrame, scratch: ScratchSpace) -> KneserNeyModel:
    """Fit the model on all trigrams in ``train_docs``. The model's tables are valid for the lifetime of ``scratch``.

    With no training documents, the distribution over word classes is uniform.
    """
    train_docs, spark = prepare_documents(train_docs), train_docs.sparkSession
    frequencies = _word_frequencies(train_docs)
    sharding_bc = spark.sparkContext.broadcast(_plan_shards(spark, frequencies))
    codec_bc = spark.sparkContext.broadcast(_NgramCodec.by_frequency(frequencies))
    with shuffle_cleanup(spark):
        trigrams = scratch.table(_count_trigrams(train_docs, sharding_bc, codec_bc))
        counts = trigrams.union(
            scratch.table(_count_continuations(trigrams, sharding_bc, codec_bc))
        )

    def accumulate_stats(batches: Batches, acc: np.ndarray) -> None:
        continuations = acc[:CLASSES]
        counts_of_counts = acc[CLASSES:].reshape(2, 4)
        for kind, rows in group_batches(batches, "kind"):
            for batch in _limit_batch_records(rows):
                records = codec_bc.value.records(batch)
                if kind == _BIGRAM:
                    shard_ids = np.repeat(
                        batch["shard"].to_numpy(), batch["size"].to_numpy()
                    )
                    records = take(
                        records,
                        _Sharding(*sharding_bc.value).of_part(
                            records["gram"] >> WORD_BITS, 0
                        )
                        == shard_ids,
                    )
                    np.add.at(continuations, _last_word(records["gram"]), 1)
                counts_of_counts[kind] += _counts_of_counts(records["value"])

    continuations, counts_of_counts = np.split(
        sum_over_tasks(counts, accumulate_stats, CLASSES + 8), [CLASSES]
    )
    unigram_discounts = estimate_discounts(_counts_of_counts(continuations))[
        np.minimum(continuations, 3)
    ]
    discounted_probs = (continuations - unigram_discounts) / max(continuations.sum(), 1)
    unigrams_bc = spark.sparkContext.broadcast(
        discounted_probs + (1 - discounted_probs.sum()) / (CLASSES - 1)
    )
    return KneserNeyModel(
        counts,
        tuple(map(estimate_discounts, counts_of_counts.reshape(2, 4))),
        unigrams_bc,
        sharding_bc,
        codec_bc,
    )
