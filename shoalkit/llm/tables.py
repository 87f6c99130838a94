"""Corpus table readers, plus join and sampling helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from shoalkit.functions.expressions import quoted
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import collect_at_most
from shoalkit.sources.tables import repartition_scan_if_needed, table_path

# Maximum row count for broadcasting a narrow table (a few numeric columns).
BROADCAST_ROWS = 500_000
MAX_LABELS = 1024
# Maximum size, in 64-bit words, of the broadcast Bloom filter over document ids.
SIEVE_WORDS = 1 << 19


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return repartition_scan_if_needed(
        spark.read.parquet(table_path(data_dir, "documents")), data_dir, "documents"
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human labels for a subset of documents: ``doc_id``, plus ``quality`` and ``toxic`` (0, 1 or null)."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", "quality", "toxic"
    )


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "benchmark")).select(
        "item_id", "text"
    )


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings for vector search: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings")).select(
        "vec_id", "embedding"
    )


def id_fold(num_folds: int) -> Column:
    """Return a document's 0-based fold: the CRC-32 of its id as a string, modulo ``num_folds``."""
    return crc32(col("doc_id").cast("string")) % num_folds


def broadcast_or_salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    rows: int | None = None,
) -> DataFrame:
    """Join ``facts``, which must have a ``doc_id``, to a materialised ``lookup``, broadcasting it if it is small.

    Larger lookups use a sort-merge join, salted unless ``doc_id`` is a join key. For a lookup with wide rows, pass
    the equivalent number of narrow rows as ``rows``.
    """
    if (lookup.count() if rows is None else rows) <= BROADCAST_ROWS:
        return facts.join(broadcast(lookup), list(keys), how)
    if "doc_id" in keys:
        return facts.join(lookup.hint("merge"), list(keys), how)
    return lookup_join(facts, lookup.hint("merge"), keys, "doc_id", how)


def semi_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is in the materialised table ``ids``."""
    return broadcast_or_salted_join(
        docs, ids.select("doc_id"), ["doc_id"], "left_semi"
    ).select(*map(quoted, docs.columns))


def anti_join_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose id is not in the materialised table ``ids``."""
    return broadcast_or_salted_join(
        docs, ids.select("doc_id"), ["doc_id"], "left_anti"
    ).select(*map(quoted, docs.columns))


def split_by_candidate_ids(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows whose id may be in the materialised table ``ids``, and all other rows.

    A broadcast single-hash Bloom filter avoids shuffling ``docs``. There are no false negatives, and the false
    positive rate is about 3% per million distinct ids.
    """
    id_hash = xxhash64("doc_id")
    word_index = pmod(shiftright(id_hash, 6), SIEVE_WORDS)
    bit_mask = expr("shiftleft(1L, int(xxhash64(doc_id) & 63))")
    bloom_filter = ids.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = docs.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_candidate = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(condition).select(*map(quoted, docs.columns))
        for condition in (is_candidate, ~is_candidate)
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping one row whose text sorts last.

    The duplicate check reads only the id column, so full rows are not shuffled when ids are already unique.
    """
    valid_docs = docs.filter(isnotnull("doc_id"))
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    row = max_by(struct(*map(quoted, docs.columns)), coalesce("text", lit("")))
    return valid_docs.groupBy("doc_id").agg(row.alias("row")).select("row.*")


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Normalise ``docs`` to the operators' input schema: a unique ``doc_id`` and a non-null ``text``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return deduplicate_by_id(
        docs.select(col("doc_id").cast("bigint"), text.alias("text"))
    )


def balanced_sample(examples: DataFrame, size: int) -> DataFrame:
    """Return a class-balanced sample of about ``size`` rows from ``examples`` (``doc_id``, ``label``, ...).

    A rare label keeps all its rows, and its unused quota is redistributed to the other labels. Rows are sampled by
    a hash of their id. Sorting by the added ``ticket`` column makes the leading rows a balanced sample too.
    """
    label_counts = collect_at_most(
        examples.groupBy("label").count(), MAX_LABELS, "different labels"
    )
    remaining, quota = size, 0.0
    for i, count in enumerate(sorted(count for _, count in label_counts)):
        quota = remaining / (len(label_counts) - i)
        remaining -= min(count, quota)
    class_size = (
        create_map(*(lit(value) for row in label_counts for value in row))[col("label")]
        if label_counts
        else 0
    )
    uniform_hash = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    return examples.withColumn("ticket", uniform_hash * class_size).filter(
        col("ticket") < quota
    )
