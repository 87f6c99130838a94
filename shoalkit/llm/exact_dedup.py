"""Exact deduplication: group by a 128-bit hash, then compare texts byte for byte within each group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from shoalkit.llm.tables import prepare_documents, broadcast_or_salted_join
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import ScratchSpace, materialize

TextExpression = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove all ASCII spaces, tabs and line breaks from the text."""
    return regexp_replace(text, r"[\x20\x09-\x0D]+", "")


def longest_first(text: Column) -> Column:
    """Return a rank that orders texts by descending length in code points."""
    return -length(text)


def _aggregate_groups(df: DataFrame, *keys: str) -> DataFrame:
    """Return each group's ``keep_id`` and ``group_size``. Partial aggregation keeps skewed groups cheap."""
    keep_id = F.min(struct("rank", "doc_id"))["doc_id"]
    return df.groupBy(*keys).agg(
        keep_id.alias("keep_id"), count("*").alias("group_size")
    )


def _compare_with_representative(candidates: DataFrame) -> DataFrame:
    """Add a ``variant`` column: empty if the content matches the group's representative, else "!" plus the content."""
    representatives = candidates.filter("doc_id = leader").select(
        "leader", col("content").alias("original")
    )
    variant = when(col("content") == col("original"), "").otherwise(
        concat(lit("!"), "content")
    )
    joined = lookup_join(candidates, representatives, ["leader"], "doc_id")
    return joined.select("doc_id", "rank", "leader", variant.alias("variant"))


def group_exact_duplicates(
    docs: DataFrame,
    normalise: TextExpression | None = None,
    rank: TextExpression | None = None,
    hash_bits: int = 128,
) -> DataFrame:
    """Group documents whose texts are identical after applying ``normalise``.

    Each group keeps the document with the lowest ``rank``, breaking ties by smallest id. Returns one row per
    document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    Documents are grouped by the first ``hash_bits`` of that digest. Only those that share a hash have their text
    shuffled and compared with the group's representative, so a hash collision never merges different texts.

    Texts are never truncated, and null is treated as empty. Rows with a null id are ignored and duplicate ids
    count once. Other columns are not read, and empty input yields an empty result.
    """
    docs = prepare_documents(docs)
    text = col("text")
    content = normalise(text) if normalise else text
    rank_col = rank(text) if rank else lit(0)
    digests = materialize(
        docs.select(
            "doc_id", rank_col.alias("rank"), unhex(sha2(content, 256)).alias("digest")
        )
    )
    hashed = digests.select(
        "doc_id", "rank", substring("digest", 1, hash_bits // 8).alias("hash")
    )
    with ScratchSpace() as scratch:
        duplicate_hashes = (
            _aggregate_groups(hashed, "hash")
            .filter("group_size > 1")
            .select("hash", col("keep_id").alias("leader"))
        )
        members = scratch.table(
            lookup_join(hashed, duplicate_hashes, ["hash"], "doc_id").drop("hash")
        )
        candidates = scratch.table(
            broadcast_or_salted_join(docs, members, ["doc_id"])
            .withColumn("content", content)
            .drop("text")
        )
        compared = scratch.table(_compare_with_representative(candidates))
        group_keys = ["leader", "variant"]
        verified = lookup_join(
            compared, _aggregate_groups(compared, *group_keys), group_keys, "doc_id"
        )
        verified = materialize(verified.select("doc_id", "keep_id", "group_size"))
    keep_id = coalesce("keep_id", "doc_id")
    return broadcast_or_salted_join(digests, verified, ["doc_id"], "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )
