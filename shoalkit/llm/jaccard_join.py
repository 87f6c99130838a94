"""An exact Jaccard self-join of word shingle sets by vertical partitioning (Rong et al., 2017).

Shingles are sorted globally by ascending frequency. Pivots partition that order into *fragments* with equal token
counts, which splits each document's set into *segments*. The overlap of two documents is computed per fragment, and
the partial overlaps are summed per pair.

Prefix filtering limits this to candidate pairs that can reach the threshold. They must share a shingle within their
*prefixes*, i.e. early enough in the order that sufficient shingles remain. Shingles are compared by 64-bit hash.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from shoalkit.functions.arrays import find_run_starts
from shoalkit.functions.blocks import Block, sort_by
from shoalkit.llm.components import components
from shoalkit.llm.exchange import (
    Batches,
    RecordLayout,
    map_batches,
    shuffle_cleanup,
    sum_over_tasks,
)
from shoalkit.llm.shared_keys import METADATA_KEY, map_shared_keys
from shoalkit.llm.tables import (
    prepare_documents,
    broadcast_or_salted_join,
    anti_join_ids,
)
from shoalkit.llm.texts import Texts, lengths_to_offsets
from shoalkit.operators.joins import lookup_join
from shoalkit.runtime import ScratchSpace, materialize, shuffle_partitions

SHINGLES_PER_BYTE = 1 / 6
# A token is a shingle's global sort key: its frequency class, followed by this many bits of its hash.
HASH_BITS = 56
# Number of leading token bits used to choose pivots.
PIVOT_BITS = 16
# Leader-based merging stops once there are at most this many cross-group pairs per posting.
PAIRS_PER_POSTING = 2
# To limit skew, a document's segments are replicated once per this many candidate matches.
PARTNERS_PER_SALT = 16

_SENT_LAYOUT = RecordLayout(key=np.int64, doc_id=np.int64, size=np.uint32)
_RETURNED_LAYOUT = RecordLayout(
    key=np.int64, doc_id=np.int64, size=np.uint32, count=np.uint32
)


def _sort_runs(values: np.ndarray, offsets: np.ndarray) -> None:
    for start, end in itertools.pairwise(offsets.tolist()):
        values[start:end].sort()


def _distinct_shingles(width: int, doc_ids: np.ndarray, texts: Texts) -> Block:
    """Return one record per distinct shingle of each text, plus a metadata record with the text's set size."""
    hashes, offsets = texts.lower_ascii().words().shingles(width)
    _sort_runs(hashes, offsets)
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))
    distinct_idx = find_run_starts(rows, hashes)
    sizes = np.bincount(rows[distinct_idx], minlength=len(texts))
    rows = np.concatenate([rows[distinct_idx], np.arange(len(texts))])
    keys = np.concatenate(
        [hashes[distinct_idx].view(np.int64), np.full(len(texts), METADATA_KEY)]
    )
    return {
        "key": keys,
        "doc_id": doc_ids[rows],
        "size": np.pad(sizes, (len(distinct_idx), 0)),
    }


def _build_ordered_sets(threshold: Fraction, records: Block) -> Iterator[Block]:
    """Yield each document's set size and sorted shared ``tokens`` (empty if too few to reach the threshold).

    ``typicality`` is the mean frequency class of its shingles. It is highest at the centre of a near-duplicate group.
    """
    records = sort_by(records, "doc_id")
    doc_starts = find_run_starts(records["doc_id"])
    is_shingle = records["key"] != METADATA_KEY
    frequency_class = (
        np.minimum(4 * np.log2(records["count"].clip(1)), 127).astype(np.int64)
        * is_shingle
    )
    sizes = records["size"][~is_shingle].astype(np.int64)
    shared_counts = np.add.reduceat(is_shingle, doc_starts)
    is_candidate = shared_counts * threshold.denominator >= sizes * threshold.numerator
    token_mask = is_shingle & np.repeat(
        is_candidate, np.diff(doc_starts, append=len(is_shingle))
    )
    tokens = frequency_class[token_mask] << HASH_BITS | records["key"][token_mask] & (
        2**HASH_BITS - 1
    )
    offsets = lengths_to_offsets(shared_counts * is_candidate)
    _sort_runs(tokens, offsets)
    yield {
        "doc_id": records["doc_id"][doc_starts],
        "size": sizes,
        "typicality": np.add.reduceat(frequency_class, doc_starts)
        / np.maximum(sizes, 1),
        "tokens": pa.LargeListArray.from_arrays(offsets, tokens),
    }


def _split_into_segments(sets: DataFrame, fragments: int) -> DataFrame:
    """Return one row per document and fragment in which it has tokens. Fragments are balanced by token count."""

    def update_histogram(batches: Batches, histogram: np.ndarray) -> None:
        for batch in batches:
            histogram += np.bincount(
                batch["tokens"].flatten().to_numpy() >> 63 - PIVOT_BITS,
                minlength=len(histogram),
            )

    cum_counts = lengths_to_offsets(
        sum_over_tasks(sets.select("tokens"), update_histogram, 2**PIVOT_BITS)
    )
    pivots = (
        np.searchsorted(
            cum_counts[1:], cum_counts[-1] * np.arange(1, fragments) / fragments
        )
        << 63 - PIVOT_BITS
    )

    def split_at_pivots(batches: Batches) -> Iterator[Block]:
        for batch in batches:
            tokens = batch["tokens"].flatten().to_numpy()
            rows, fragment = batch[
                "tokens"
            ].value_parent_indices().to_numpy(), np.searchsorted(
                pivots, tokens, "right"
            )
            starts = find_run_starts(rows, fragment)
            yield {
                name: batch[name].take(rows[starts]) for name in ("doc_id", "size")
            } | {
                "fragment": fragment[starts],
                "tokens": pa.LargeListArray.from_arrays(
                    np.append(starts, len(tokens)), tokens
                ),
            }

    return map_batches(
        sets,
        split_at_pivots,
        "doc_id bigint, size bigint, fragment int, tokens array<bigint>",
    )


def _with_other_prefix(df: DataFrame, *shared_cols: str) -> DataFrame:
    """Prefix all columns except ``shared_cols`` with ``other_``, for the second side of a self-join."""
    return df.toDF(
        *(name if name in shared_cols else f"other_{name}" for name in df.columns)
    )


def _link_identical_sets(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Map each exact duplicate to the smallest id with the same set. A set with a unique shingle has no duplicate."""
    fully_shared = sets.filter(size("tokens") == col("size"))
    digests = scratch.table(
        fully_shared.select(
            "doc_id", unhex(sha2(to_json("tokens"), 256)).alias("digest")
        )
    )
    canonical_ids = scratch.table(
        digests.groupBy("digest").agg(F.min("doc_id").alias("other_doc_id"))
    )
    return (
        broadcast_or_salted_join(digests, canonical_ids, ["digest"])
        .filter("doc_id != other_doc_id")
        .drop("digest")
    )


class _JaccardJoin:
    """Materialized intermediate tables and stages of a Jaccard self-join.

    ``sizes`` covers every document. ``copies`` maps exact duplicates to the smallest id with the same set.
    ``segments`` and ``postings`` cover the remaining candidate documents. A posting holds one prefix token of a
    document, the number of tokens from that position on (``rest``) and its current connected component (``group``).
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        width: int,
        fragments: int,
        scratch: ScratchSpace,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        self.threshold = Fraction(threshold).limit_denominator(10_000)
        self.scratch = scratch
        sets = scratch.table(
            map_shared_keys(
                prepare_documents(docs),
                functools.partial(_distinct_shingles, width),
                SHINGLES_PER_BYTE,
                _SENT_LAYOUT,
                _RETURNED_LAYOUT,
                functools.partial(_build_ordered_sets, self.threshold),
                "doc_id bigint, size bigint, typicality float, tokens array<bigint>",
            )
        )
        self.sizes = sets.select("doc_id", col("size").alias("n_shingles"))
        sets = sets.filter(size("tokens") > 0)
        self.copies = scratch.table(_link_identical_sets(sets, scratch))
        deduped = scratch.table(anti_join_ids(sets, self.copies))
        self.segments = scratch.table(
            _split_into_segments(deduped.select("doc_id", "size", "tokens"), fragments)
        )

        numerator, denominator = self.threshold.as_integer_ratio()
        min_overlap = expr(
            f"(size * {numerator} + {denominator - 1}) DIV {denominator}"
        )
        prefix = F.slice("tokens", 1, (size("tokens") - min_overlap + 1).cast("int"))
        postings = (
            deduped.select(
                "doc_id",
                "size",
                "typicality",
                size("tokens").alias("shared"),
                posexplode(prefix),
            )
            .withColumns(
                {
                    "token": col("col"),
                    "rest": col("shared") - col("pos"),
                    "group": col("doc_id"),
                }
            )
            .drop("shared", "pos", "col")
        )
        # The prefix length assumes the smallest possible match. Prune using the smallest set that has the token.
        token_stats = postings.groupBy("token").agg(
            F.min("size").alias("other_size"), count("*").alias("holders")
        )
        candidates = lookup_join(
            postings, token_stats.filter("holders > 1"), ["token"], "doc_id"
        )
        self.postings = scratch.table(
            candidates.filter(self._suffices(col("rest"))).select(postings.columns)
        )

    def _suffices(self, overlap: Column) -> Column:
        """Check whether two sets of ``size`` and ``other_size`` with this overlap reach the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            overlap.cast("bigint") * (numerator + denominator)
            >= (col("size") + col("other_size")) * numerator
        )

    def _may_link(self) -> Column:
        """Check whether two postings are in different groups and could match if this is their first common token."""
        return (col("group") != col("other_group")) & self._suffices(
            least("rest", "other_rest")
        )

    def pairs_with_leaders(self, postings: DataFrame, priority: Column) -> DataFrame:
        """Return at most one candidate pair per document, with the highest-``priority`` leader of its tokens."""
        postings = postings.withColumn("merit", priority)
        leader = F.max(struct("merit", "doc_id", "size", "rest", "group"))
        leaders = _with_other_prefix(
            postings.groupBy("token")
            .agg(leader.alias("best"))
            .select("token", "best.*"),
            "token",
        )
        candidates = lookup_join(postings, leaders, ["token"], "doc_id").filter(
            self._may_link()
        )
        best_leader_id = F.max(struct("other_merit", "other_doc_id"))["other_doc_id"]
        return candidates.groupBy("doc_id").agg(best_leader_id.alias("other_doc_id"))

    def pairs_between_groups(self, postings: DataFrame) -> DataFrame:
        """Return all candidate pairs of documents in different groups.

        The smaller document of a pair is first joined to per-group aggregates, so no within-group pairs are generated.
        Both joins are salted against skew, because the members of a very large group all have the same tokens.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        probes = postings.filter(
            col("rest").cast("bigint") * (numerator + denominator)
            >= col("size") * 2 * numerator
        )
        group_stats = postings.groupBy("token", "group").agg(
            F.min("size").alias("size"),
            F.max("size").alias("largest"),
            F.max("rest").alias("rest"),
        )
        candidates = lookup_join(
            probes, _with_other_prefix(group_stats, "token"), ["token"], "doc_id"
        ).filter(self._may_link())
        candidates = candidates.filter("size <= other_largest").select(
            *postings.columns, "other_group"
        )
        pairs = lookup_join(
            _with_other_prefix(postings, "token"),
            candidates,
            ["token", "other_group"],
            "other_doc_id",
        )
        is_ordered = array("size", "doc_id") < array("other_size", "other_doc_id")
        return (
            pairs.filter(self._may_link() & is_ordered)
            .select("doc_id", "other_doc_id")
            .distinct()
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Filter the materialized ``pairs`` to those that reach the threshold, adding their ``jaccard`` similarity."""
        max_salts = lit(shuffle_partitions(pairs.sparkSession))
        num_salts = least(ceil(count("*") / PARTNERS_PER_SALT), max_salts).alias(
            "salts"
        )
        salt_counts = self.scratch.table(pairs.groupBy("other_doc_id").agg(num_salts))
        salt = pmod(xxhash64("doc_id"), "salts").alias("salt")
        salted = broadcast_or_salted_join(pairs, salt_counts, ["other_doc_id"]).select(
            "doc_id", "other_doc_id", salt
        )
        left = broadcast_or_salted_join(
            self.segments, salted, ["doc_id"], rows=pairs.count()
        )
        right = _with_other_prefix(
            broadcast_or_salted_join(
                self.segments, salt_counts.toDF("doc_id", "salts"), ["doc_id"]
            ),
            "fragment",
            "salts",
        )
        right = right.withColumn("salt", explode(sequence(lit(0), col("salts") - 1)))
        partial_overlap = size(array_intersect("tokens", "other_tokens"))
        overlaps = (
            left.join(right.hint("merge"), ["other_doc_id", "fragment", "salt"])
            .groupBy("doc_id", "other_doc_id", "size", "other_size")
            .agg(F.sum(partial_overlap).alias("overlap"))
        )
        jaccard = col("overlap") / (col("size") + col("other_size") - col("overlap"))
        matches = overlaps.filter(self._suffices(col("overlap")))
        return matches.select("doc_id", "other_doc_id", jaccard.alias("jaccard"))


def _regroup_postings(
    postings: DataFrame, labels: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, float]:
    """Relabel postings and drop tokens found in only one group. Return them with the cross-group pair count."""
    postings = broadcast_or_salted_join(postings, labels, ["doc_id"], "left")
    postings = scratch.table(
        postings.withColumn("group", coalesce("component_id", "doc_id")).drop(
            "component_id"
        )
    )
    pair_count = (F.sum("count") ** 2 - F.sum(col("count") ** 2)) / 2
    group_counts = postings.groupBy("token", "group").count()
    shared_tokens = group_counts.groupBy("token").agg(
        pair_count.alias("pairs"), count("*").alias("groups")
    )
    shared_tokens = scratch.table(shared_tokens.filter("groups > 1"))
    filtered_postings = broadcast_or_salted_join(
        postings, shared_tokens.select("token"), ["token"]
    )
    return (
        scratch.table(filtered_postings),
        shared_tokens.agg(F.sum("pairs")).first()[0] or 0,
    )


def group_near_duplicates(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, fragments: int = 16
) -> DataFrame:
    """Group documents into connected components, linking pairs with a Jaccard similarity of at least ``threshold``.

    A document's set is its distinct shingles of ``width`` words, after lowercasing A-Z and splitting on ASCII
    whitespace. Returns one row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its
    component. The groups are exact, but pairs already known to be connected are not compared. Each document is first
    compared with a single leader, so a very large near-duplicate group costs about one comparison per member.

    A text with fewer than ``width`` words is one shingle. A null text or one without words has no shingles and matches
    nothing. Rows with a null id are dropped, rows are deduplicated by id, other columns are not read, and empty input
    returns no rows. Texts are never truncated.
    """
    with ScratchSpace() as scratch, shuffle_cleanup(docs.sparkSession):
        join = _JaccardJoin(docs, threshold, width, fragments, scratch)

        def merge_components(known_edges: DataFrame, pairs: DataFrame) -> DataFrame:
            return components(
                known_edges.union(join.links(scratch.table(pairs)).drop("jaccard")),
                scratch,
            )

        postings, labels, prev_pair_count = join.postings, join.copies, float("inf")
        max_pairs = PAIRS_PER_POSTING * postings.count()
        for iteration in itertools.count():
            priority = (
                xxhash64("doc_id", lit(iteration)) if iteration else col("typicality")
            )
            labels = merge_components(
                labels, join.pairs_with_leaders(postings, priority)
            )
            postings, pair_count = _regroup_postings(postings, labels, scratch)
            if pair_count <= max_pairs or pair_count > prev_pair_count / 2:
                break
            prev_pair_count = pair_count
        if pair_count:
            labels = merge_components(labels, join.pairs_between_groups(postings))
        grouped = broadcast_or_salted_join(join.sizes, labels, ["doc_id"], "left")
        return materialize(
            grouped.withColumn("component_id", coalesce("component_id", "doc_id"))
        )


def find_similar_pairs(
    docs: DataFrame, threshold: float = 0.75, width: int = 5, fragments: int = 16
) -> DataFrame:
    """Return all matching pairs as ``doc_id``, a smaller ``other_doc_id`` and their ``jaccard`` similarity.

    Documents with identical sets are paired only with the smallest id among them, with similarity 1, and that document
    represents them in all other pairs. Every match between distinct sets is returned, so the output is quadratic in
    the size of a near-duplicate group. See ``group_near_duplicates`` for shingling and edge cases.
    """
    with ScratchSpace() as scratch, shuffle_cleanup(docs.sparkSession):
        join = _JaccardJoin(docs, threshold, width, fragments, scratch)
        matches = join.links(scratch.table(join.pairs_between_groups(join.postings)))
        id_cols = ("doc_id", "other_doc_id")
        matches = matches.withColumns(
            {"doc_id": greatest(*id_cols), "other_doc_id": least(*id_cols)}
        )
        return materialize(
            matches.unionByName(join.copies.withColumn("jaccard", lit(1.0)))
        )
