"""Benchmark decontamination using size-partitioned MinHash containment search and only built-in Spark functions.

Jaccard similarity cannot find a short test item in a long document, because the document dominates the union.
This module uses containment instead: the fraction of the item's word shingles that occur in the document.

1. Items are partitioned by the size of their shingle set, in powers of two. Each gets a bottom-k MinHash sketch
   whose length is derived from its partition's upper bound. An item shorter than the shingle width becomes a single
   shingle, in a separate partition for that width.
2. For each width, a document's sketch holds its hashes up to the largest min-hash of the partitions that it is long
   enough to match.
3. A pair is a candidate if the sketches share enough min-hashes. An item's sketch is longer than the number of
   shingles that a match may be missing, so there are no false negatives.
4. Candidates are verified by computing exact containment on the shingle strings.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_remove,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    ifnull,
    inline_outer,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoalkit.llm.tables import (
    prepare_documents,
    broadcast_or_salted_join,
    semi_join_ids,
)
from shoalkit.runtime import ScratchSpace, materialize

# Minimum number of shared min-hashes, so that a single common phrase does not produce a candidate pair.
EXTRA_MIN_HASHES = 2
# Approximate size of a shingle string, measured in numeric rows. Used to estimate join input size.
ROWS_PER_SHINGLE = 2
# Scripts written without spaces: Thai and Lao, Myanmar, Khmer, kana, and the CJK ideograph blocks.
UNSPACED_SCRIPT_PATTERN = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"


def _with_words(df: DataFrame, id_column: str) -> DataFrame:
    """Tokenize each text into lowercase alphanumeric words. In unspaced scripts, each character is a word."""
    spaced_text = regexp_replace(lower("text"), UNSPACED_SCRIPT_PATTERN, " $0 ")
    return df.select(
        id_column,
        array_remove(split(spaced_text, r"[^\p{L}\p{M}\p{N}]+"), "").alias("words"),
    )


def _shingle_starts(width: Column) -> Column:
    """Return the start index in ``words`` of each shingle, or null if there are fewer than ``width`` words."""
    return when(F.size("words") >= width, sequence(lit(0), F.size("words") - width))


def _shingle_at(start: Column, width: Column, max_width: int) -> Column:
    return concat_ws(
        " ",
        *(
            when(width > offset, get("words", start + offset))
            for offset in range(max_width)
        ),
    )


def _shingle_set(width: Column, max_width: int) -> Column:
    shingles = transform(
        _shingle_starts(width), lambda start: _shingle_at(start, width, max_width)
    )
    return array_distinct(ifnull(shingles, array()))


def _sketch_items(items: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Compute each distinct item's ``width``, ``size_class``, ``shingles``, ``sketch`` and minimum match counts."""
    tokenized = _with_words(items, "item_id").withColumn(
        "width", least(F.size("words"), lit(width))
    )
    shingles = _shingle_set(col("width"), width).alias("shingles")
    shingle_sets = (
        tokenized.filter("size(words) > 0")
        .select("item_id", "width", shingles)
        .distinct()
    )
    size = F.size("shingles").cast("bigint")

    def max_missing(num_shingles: Column) -> Column:
        return floor(
            num_shingles
            * (threshold.denominator - threshold.numerator)
            / threshold.denominator
        )

    size_class = ceil(log2(size))
    sketch_length = (max_missing(F.pow(2, size_class)) + EXTRA_MIN_HASHES).cast("int")
    hashes = sort_array(
        array_distinct(transform("shingles", lambda shingle: xxhash64(shingle)))
    )
    return shingle_sets.withColumns(
        {
            "item_no": monotonically_increasing_id(),
            "size_class": size_class,
            "shingles_needed": size - max_missing(size),
            "sketch": F.slice(hashes, 1, sketch_length),
        }
    ).withColumn("hashes_needed", F.size("sketch") - max_missing(size))


def _shingle_widths(partitions: list[Row], default_width: int) -> list[int]:
    return sorted({part.width for part in partitions}) or [default_width]


def _sketch_documents(docs: DataFrame, partitions: list[Row], width: int) -> DataFrame:
    """Return one row per document ``min_hash`` that could occur in the sketch of an item small enough to match."""
    min_long = lit(-(2**63))

    def build_sketch_spec(shingle_width: int) -> Column:
        count = F.size("words") - shingle_width + 1
        parts = [part for part in partitions if part.width == shingle_width]
        limits = (
            when(count >= part.shingles_needed, part.largest_hash) for part in parts
        )
        return struct(
            lit(shingle_width).alias("width"),
            greatest(min_long, min_long, *limits).alias("limit"),
        )

    sketch_specs = array(*map(build_sketch_spec, _shingle_widths(partitions, width)))
    # Use outer generators so Spark does not infer a filter on the array, which would tokenize every text twice.
    with_limits = _with_words(docs, "doc_id").select("*", inline_outer(sketch_specs))
    starts = with_limits.select(
        "*", explode_outer(_shingle_starts(col("width"))).alias("start")
    )
    min_hash = xxhash64(_shingle_at(col("start"), col("width"), width))
    return (
        starts.select("doc_id", "limit", min_hash.alias("min_hash"))
        .filter("min_hash <= limit")
        .drop("limit")
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, threshold: float = 0.75, width: int = 5
) -> DataFrame:
    """Find all (document, test item) pairs where the document contains at least ``threshold`` of the item's shingles.

    ``items`` has ``item_id`` and ``text``. Shingles are ``width`` consecutive words, ignoring case and punctuation.
    In scripts without spaces, each character is a word. Returns ``doc_id``, ``item_id`` and the exact ``containment``.

    An item with fewer than ``width`` words matches if all of them appear consecutively. Documents are never truncated.
    Null texts and texts without words match nothing. Documents with a null id are ignored; duplicate document ids
    and duplicate items count once. Items with a null id are still reported. Other columns are not read, and the
    result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    docs = prepare_documents(docs)
    with ScratchSpace() as scratch:
        item_sketches = scratch.table(
            _sketch_items(items, Fraction(threshold).limit_denominator(10_000), width)
        )
        partitions = (
            item_sketches.groupBy("width", "size_class")
            .agg(
                F.min("shingles_needed").alias("shingles_needed"),
                F.max(array_max("sketch")).alias("largest_hash"),
                F.sum(F.size("sketch")).alias("hashes"),
                F.sum(F.size("shingles")).alias("shingles"),
            )
            .collect()
        )
        item_index = item_sketches.select(
            "item_no", "hashes_needed", explode("sketch").alias("min_hash")
        )
        doc_hashes = _sketch_documents(docs, partitions, width)
        candidates = scratch.table(
            broadcast_or_salted_join(
                doc_hashes,
                item_index,
                ["min_hash"],
                rows=sum(part.hashes for part in partitions),
            )
            .groupBy("doc_id", "item_no", "hashes_needed")
            .agg(F.size(collect_set("min_hash")).alias("hashes_shared"))
            .filter("hashes_shared >= hashes_needed")
            .select("doc_id", "item_no")
        )

        doc_shingles = concat(
            *(_shingle_set(lit(w), w) for w in _shingle_widths(partitions, width))
        )
        candidate_docs = _with_words(
            semi_join_ids(docs, candidates), "doc_id"
        ).withColumn("own_shingles", doc_shingles)
        pairs = broadcast_or_salted_join(
            broadcast_or_salted_join(candidate_docs, candidates, ["doc_id"]),
            item_sketches.select("item_no", "item_id", "shingles", "shingles_needed"),
            ["item_no"],
            rows=ROWS_PER_SHINGLE * sum(part.shingles for part in partitions),
        )
        sizes = {
            "shared": F.size(array_intersect("own_shingles", "shingles")),
            "size": F.size("shingles"),
        }
        overlaps = materialize(
            pairs.withColumns(sizes).select(
                "doc_id", "item_id", "shingles_needed", *sizes
            )
        )
    containment = col("shared") / col("size")
    return overlaps.filter("shared >= shingles_needed").select(
        "doc_id", "item_id", containment.alias("containment")
    )
