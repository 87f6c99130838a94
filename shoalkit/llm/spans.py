"""Remove byte ranges from documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    length,
    lit,
    size,
    sort_array,
    struct,
    zip_with,
)

from shoalkit.llm.tables import broadcast_or_salted_join
from shoalkit.runtime import materialize


def as_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the UTF-8 encoded text as ``bytes``."""
    return docs.select("doc_id", col("text").cast("binary").alias("bytes"))


def bytes_between(start: Column, end: Column) -> Column:
    """Slice the ``bytes`` column from ``start`` (zero-based, inclusive) to ``end`` (exclusive)."""
    return col("bytes").substr((start + 1).cast("int"), (end - start).cast("int"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted ``spans`` array per document.

    The array size is bounded by the document's length in bytes.
    """
    window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged = spans.withColumn(
        "opens", coalesce(col("start") > prev_max_end, lit(True))
    )
    numbered = flagged.withColumn("run", count_if("opens").over(window))
    merged = numbered.groupBy("doc_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove ``spans`` (``doc_id``, ``start``, ``end``) from ``docs``, which must have unique ids and non-null text.

    Returns one row per document: ``doc_id``, ``n_bytes``, ``n_removed``, the merged ``spans`` that were removed, and
    the remaining bytes as ``kept``.
    """
    merged = materialize(
        _merge_spans(
            spans.select(
                "doc_id", col("start").cast("bigint"), col("end").cast("bigint")
            )
        )
    )
    span_count = merged.agg(F.sum(size("spans"))).first()[0] or 0
    joined = broadcast_or_salted_join(
        as_bytes(docs), merged, ["doc_id"], "left", rows=span_count
    )
    joined = joined.withColumns(
        {"spans": coalesce("spans", array()), "n_bytes": length("bytes").cast("bigint")}
    )
    kept_segments = zip_with(
        concat(array(lit(0)), col("spans.end")),
        concat(col("spans.start"), array("n_bytes")),
        lambda start, end: bytes_between(start, end).cast("string"),
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    kept_bytes = array_join(kept_segments, "").cast("binary")
    return joined.select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        "spans",
        kept_bytes.alias("kept"),
    )
