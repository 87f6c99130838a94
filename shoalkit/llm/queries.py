"""Queries that run the text operators on the corpus tables in a directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    crc32,
    isnotnull,
    min_by,
    sha2,
    size,
    struct,
)

from shoalkit.llm.decontamination import find_contamination
from shoalkit.llm.exact_dedup import (
    group_exact_duplicates,
    longest_first,
    without_white_space,
)
from shoalkit.llm.jaccard_join import group_near_duplicates
from shoalkit.llm.language_id import fit_language_model
from shoalkit.llm.packing import pack_documents
from shoalkit.llm.passage_dedup import remove_repeated_passages
from shoalkit.llm.periodic_runs import collapse_periodic_runs
from shoalkit.llm.quality import score_quality
from shoalkit.llm.spelling import group_variants, word_occurrences
from shoalkit.llm.suffix_dedup import remove_repeated_substrings
from shoalkit.llm.tables import (
    id_fold,
    semi_join_ids,
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from shoalkit.llm.token_store import write_token_store
from shoalkit.llm.toxicity import fit_toxicity_model
from shoalkit.llm.vector_search import build_index
from shoalkit.sources.workspace import Workspace

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 0
STORE_END_ID = 2
TOXICITY_THRESHOLD = 0.3
QUERY_STEP = 20
NUM_NEIGHBOURS = 20


def rating_is_held_out() -> Column:
    """Return whether a document is in the 25% holdout whose ratings are used to evaluate the classifiers."""
    return id_fold(4) == 2


def language_is_held_out() -> Column:
    """Return whether a document is in the 20% holdout used to evaluate the language identification model."""
    return id_fold(5) == 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the ratings in the training split and score every document."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~rating_is_held_out())
    )
    scored = docs.select(
        "doc_id", rating_is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a language identification model on the training split and predict every document's language."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(~language_is_held_out()))
    predictions = docs.select(
        "doc_id",
        language_is_held_out().alias("held_out"),
        model.predict().alias("best"),
    )
    return predictions.select(
        "doc_id", "held_out", col("best.lang").alias("lang_pred"), "best.score"
    )


def perplexity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on high-quality training documents and flag the lowest-perplexity 90% of each language to keep."""
    docs = read_documents(spark, data_dir)
    high_quality_labels = read_labels(spark, data_dir).filter(
        (col("quality") == 1) & ~rating_is_held_out()
    )
    return score_quality(docs, semi_join_ids(docs, high_quality_labels))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking those with Jaccard similarity >= 0.75 on 5-word shingles."""
    return group_near_duplicates(read_documents(spark, data_dir))


def near_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that nearly duplicate an earlier document, and return per-document stats."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        (size("spans") > 0).alias("has_repeats"),
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        "spans",
        "source_ids",
        sha2("text", 256).alias("kept_sha256"),
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document, and return per-document stats."""
    return remove_repeated_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, keeping the longest in each group (the earliest on ties)."""
    return group_exact_duplicates(
        read_documents(spark, data_dir), without_white_space, longest_first
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: a flag, the item count and the item with the highest containment."""
    docs = read_documents(spark, data_dir)
    matches = find_contamination(docs, read_benchmark(spark, data_dir))
    doc_stats = matches.groupBy("doc_id").agg(
        count("*").alias("n_items"),
        min_by("item_id", struct(-col("containment"), "item_id")).alias("item_id"),
        F.max("containment").alias("containment"),
    )
    report = docs.select("doc_id").dropna().distinct().join(doc_stats, "doc_id", "left")
    return report.select(
        "doc_id",
        isnotnull("n_items").alias("contaminated"),
        "n_items",
        "item_id",
        "containment",
    ).fillna(0, ["n_items", "containment"])


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack the corpus into 1,024-token sequences, and return each document segment with its position and checksum."""
    segments = pack_documents(
        read_documents(spark, data_dir),
        SEQUENCE_TOKENS,
        SEQUENCE_END_ID,
        tokenizer_file,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_shards(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the corpus to the token store ``tokens``, then read every document back by key and checksum it."""
    with Workspace(spark, out_dir).new_version("tokens") as version_dir:
        store = write_token_store(
            read_documents(spark, data_dir), version_dir, STORE_END_ID, tokenizer_file
        )
    return store.fetch(store.keys()).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, with components quantized to steps of 1/64."""
    vectors = read_embeddings(spark, data_dir)
    return build_index(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STEP == 0), NUM_NEIGHBOURS
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the corpus to a much more frequent spelling at edit distance 1, if there is one."""
    return group_variants(word_occurrences(read_documents(spark, data_dir)))


def collapsed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's periodic runs of 12 or more words, and its text with the repetitions removed."""
    return collapse_periodic_runs(read_documents(spark, data_dir))
