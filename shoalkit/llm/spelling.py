"""Group spelling variants using a dictionary of trie-node pairs (based on Brodal and Gasieniec, 1996).

Split a word in two, and identify the prefix by its node in the trie of all words and the suffix by its node in the
trie of reversed words. A split either *skips* a letter or falls in a *gap* between letters. Two words differ by one
substitution if and only if a skip split of each gives the same node pair, and by one insertion if and only if a skip
split of the longer word gives the same pair as a gap split of the shorter.

Each pair is shared by at most (alphabet size + 1) words, so there are no hot keys. Results are derived from per-pair
aggregates, without enumerating neighbours pairwise.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_extract_all,
    reverse,
    struct,
    translate,
    when,
    zeroifnull,
)

from shoalkit.llm.tables import prepare_documents
from shoalkit.llm.tries import UNSHARED_NODE, number_nodes, range_partition_words
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import ScratchSpace, materialize

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
DOMINANCE_RATIO = 10


def word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTERS
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters, lowercasing A-Z.

    Texts of any length are read in full; null or empty texts have no words. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are not read.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}+"), 0
    )
    is_ascii = length("run") == octet_length("run")
    lowercased = translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = when(is_ascii, lower("run")).otherwise(lowercased)
    return (
        prepare_documents(docs)
        .select("doc_id", explode(matches).alias("run"))
        .select("doc_id", word.alias("word"))
    )


def _build_node_pairs(
    vocabulary: DataFrame, n_chars: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the prefix (``front``) and suffix (``back``) trie nodes of every split that another word could share."""
    reversed_words = vocabulary.select("word_id", reverse("word").alias("word"))
    prefixes = number_nodes(vocabulary, scratch).toDF("word_id", "fronts")
    suffixes = number_nodes(
        scratch.table(range_partition_words(reversed_words, n_chars)), scratch
    )
    suffixes = suffixes.select("word_id", reverse("path").alias("backs"))
    paths = vocabulary.join(prefixes.hint("merge"), "word_id").join(
        suffixes.hint("merge"), "word_id"
    )
    with_chars = paths.withColumn(
        "spelled", regexp_extract_all("word", lit("(?s)."), 0)
    )
    splits = with_chars.withColumn(
        "cut", explode(expr("sequence(0, 2 * size(fronts) - 2)"))
    )
    pairs = splits.withColumns(
        {"at": expr("int(cut DIV 2)"), "skips": expr("cut % 2 = 1")}
    ).selectExpr(
        "word_id",
        "n",
        "fronts[at] AS front",
        "backs[at + int(skips)] AS back",
        "skips",
        # Skipping either of two identical adjacent letters gives the same word, so count only the first skip.
        "skips AND NOT get(spelled, at) <=> get(spelled, at - 1) AS counts",
    )
    return pairs.filter(
        (F.col("front") != UNSHARED_NODE) & (F.col("back") != UNSHARED_NODE)
    )


def _find_neighbours(pairs: DataFrame, dominance: float) -> DataFrame:
    """Return the neighbour count ``n_near`` for each word that has neighbours at edit distance 1.

    ``form_id`` and ``form_n`` are the id and frequency of the dominant neighbour, or null if there is none.
    """

    def over_pair(agg_expr: Column) -> Column:
        return agg_expr.over(Window.partitionBy("front", "back"))

    pair_stats = {
        "n_skips": over_pair(count_if("skips")),
        "n_longer": over_pair(count_if("counts")),
        "n_shorter": over_pair(count_if(~F.col("skips"))),
        # The most frequent word may be the word itself. Its form is then null, since no word dominates itself.
        "leader": over_pair(F.min(struct((-F.col("n")).alias("rarity"), "word_id"))),
    }
    substitutions_and_deletions = (
        F.col("n_skips") - 1 + F.col("n_shorter") * F.col("counts").cast("int")
    )
    n_neighbours = when(F.col("skips"), substitutions_and_deletions).otherwise(
        F.col("n_longer")
    )
    matched = (
        pairs.withColumns(pair_stats)
        .withColumn("near", n_neighbours)
        .filter("near > 0")
    )
    by_word = matched.groupBy("word_id", "n").agg(
        F.sum("near").alias("n_near"), F.min("leader").alias("leader")
    )
    has_form = -F.col("leader.rarity") >= F.col("n") * dominance
    form_cols = {"form_id": F.col("leader.word_id"), "form_n": -F.col("leader.rarity")}
    return by_word.select(
        "word_id",
        "n_near",
        *(when(has_form, col).alias(name) for name, col in form_cols.items()),
    )


def _resolve_roots(
    forms: DataFrame, max_depth: float, scratch: ScratchSpace
) -> DataFrame:
    """Add the ``root_id`` at the end of each ``word_id`` -> ``form_id`` chain, using pointer jumping."""
    resolved = forms.withColumn("root_id", F.col("form_id"))
    for _ in range(math.ceil(math.log2(max(max_depth, 1)))):
        next_hops = resolved.select("word_id", "root_id").toDF("root_id", "further")
        joined = lookup_join(
            resolved, next_hops.hint("merge"), ["root_id"], "word_id", "left"
        )
        resolved = scratch.table(
            joined.withColumn("root_id", coalesce("further", "root_id")).drop("further")
        )
    return resolved


def group_variants(
    words: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance: float = DOMINANCE_RATIO,
) -> DataFrame:
    """Map words to their more frequent spellings, given a table with one ``word`` row per occurrence.

    Returns each ``word`` of at least ``min_length`` code points whose count ``n`` is at least ``min_count``. Among
    these, ``n_near`` counts its neighbours: words that differ by one code point insertion, deletion or substitution.
    The most frequent neighbour (the first in code point order on ties) is its ``form`` if that neighbour's count
    ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the end of the chain of
    forms, and may be the word itself.

    Words may have any length. Null words and other columns are ignored. Empty input returns no rows.
    """
    if dominance <= 1:
        raise ValueError("a form must be more frequent than its variants")
    counts = (
        words.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(count("*").alias("n"))
    )
    with ScratchSpace() as scratch:
        counts = scratch.table(counts.filter(F.col("n") >= min_count))
        n_chars, max_ratio = counts.agg(
            zeroifnull(F.sum(length("word") + 1)), F.max("n") / F.min("n")
        ).first()
        # Ids increase in word sort order, so they can replace the words as tie-breakers.
        with_ids = range_partition_words(counts, n_chars).withColumn(
            "word_id", monotonically_increasing_id()
        )
        vocabulary = scratch.table(with_ids)
        neighbours = scratch.table(
            _find_neighbours(_build_node_pairs(vocabulary, n_chars, scratch), dominance)
        )
        variants = _resolve_roots(
            neighbours.select("word_id", "form_id").dropna(),
            math.log(max_ratio or 1, dominance),
            scratch,
        )
        word_lookup = vocabulary.select("word_id", "word").hint("merge")
        variants = lookup_join(
            variants, word_lookup.toDF("root_id", "root"), ["root_id"], "word_id"
        )
        variants = variants.join(word_lookup.toDF("form_id", "form"), "form_id").select(
            "word_id", "form", "root"
        )
        report = vocabulary.join(neighbours.hint("merge"), "word_id", "left").join(
            variants, "word_id", "left"
        )
        filled_cols = {"root": coalesce("root", "word"), "n_near": zeroifnull("n_near")}
        return materialize(
            report.withColumns(filled_cols).select(
                "word", "form", "root", "n", "n_near", "form_n"
            )
        )
