"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from shoalkit.functions.blocks import Block, map_groups
from shoalkit.functions.expressions import array_literal, literal_at, quoted
from shoalkit.runtime import shuffle_partitions

# Maximum row count for broadcasting a lookup table. Assumes narrow rows, such as a vector with its labels.
BROADCAST_ROWS = 100_000
# Hot keys are split into salt buckets sized so that this many fill a partition, which limits the cost of collisions.
PIECES_PER_PARTITION = 8
MAX_HOT_KEYS = 4096
_PLAIN_TYPES = NumericType, StringType, DateType, TimestampType

# Per-task function that maps the buffered rows and an iterator of streamed blocks to output blocks.
GroupKernel = Callable[[Block, Iterator[Block]], Iterable[Block]]


def _salt_count(facts: DataFrame) -> Column:
    """Scan ``facts`` once and return the number of salts per ``_fingerprint``, which is 1 except for hot keys."""
    n_buckets = PIECES_PER_PARTITION * shuffle_partitions(facts.sparkSession)
    top_k = min(n_buckets, MAX_HOT_KEYS)
    sketch = expr(f"approx_top_k(_fingerprint, {top_k}, {4 * top_k})")
    total, key_counts = facts.agg(F.count("*"), sketch).first()
    hot_keys = {
        key: count * n_buckets // total
        for key, count in key_counts
        if count * n_buckets >= 2 * total
    }
    salt_map = map_from_arrays(
        array_literal(hot_keys.keys(), "bigint"),
        array_literal(hot_keys.values(), "int"),
    )
    return when(
        col("_fingerprint").isin(list(hot_keys)),
        try_element_at(salt_map, "_fingerprint"),
    ).otherwise(1)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    lookup_rows: float | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on ``keys``, usually many-to-one; ``how`` is ``inner`` or ``left``.

    If the lookup has narrow rows and a known row count, pass ``lookup_rows`` so that a small one is broadcast.
    Otherwise one scan detects the hot keys. Their fact rows are salted by the ``spread_by`` column, in
    proportion to key frequency, and only their lookup rows are replicated for each salt.
    """
    keys = list(keys)
    if lookup_rows is not None and lookup_rows <= BROADCAST_ROWS:
        return facts.join(broadcast(lookup), keys, how)
    # As the first join key, the fingerprint also lets vectors and long strings be sorted as fast as numbers.
    facts, lookup = (
        df.withColumn("_fingerprint", xxhash64(*map(quoted, keys)))
        for df in (facts, lookup)
    )
    n_salts = _salt_count(facts)
    salted = facts.withColumn("_salt", pmod(F.hash(quoted(spread_by)), n_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    if lookup_rows is not None:
        # Spark underestimates the size of array columns, and might broadcast a side that is known to be large.
        replicated = replicated.hint("merge")
    return salted.join(replicated, ["_fingerprint", "_salt", *keys], how).drop(
        "_fingerprint", "_salt"
    )


def map_salted_groups(
    buffered: DataFrame,
    key: str,
    replicas: np.ndarray,
    kernel: GroupKernel,
    schema: str,
    streamed: DataFrame,
) -> DataFrame:
    """Run ``map_groups`` with salting, for groups that may have too many ``streamed`` rows for one task.

    The buffered rows of group i are replicated to ``replicas[i]`` tasks (at least one), and its streamed rows are
    hash-partitioned across those tasks by ``id``.
    """
    replicas = np.maximum(replicas, 1).astype(np.int64)
    first_task = literal_at(np.cumsum(replicas) - replicas, "int", key)
    n_tasks = literal_at(replicas, "int", key)
    buffered = buffered.withColumn(
        "_task", explode(sequence(first_task, first_task + n_tasks - 1))
    )
    streamed = streamed.withColumn("_task", first_task + pmod(F.hash("id"), n_tasks))
    return map_groups(
        buffered,
        "_task",
        int(replicas.sum()),
        lambda _, *sides: kernel(*sides),
        schema,
        streamed,
    )


def add_lookup_column(
    df: DataFrame, key: Column, lookup: DataFrame, name: str, lookup_rows: float
) -> DataFrame:
    """Add column ``name`` with the value for each row's ``key`` in a key-value ``lookup``, or null if unmatched.

    No row id is required. Hot keys are salted by a hash of the row's numeric, string, date and timestamp columns,
    so partitioning is deterministic across task retries.
    """
    hash_columns = (
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, _PLAIN_TYPES)
    )
    keyed = df.withColumns({"_key": key, "_spread": xxhash64(lit(0), *hash_columns)})
    joined = lookup_join(
        keyed, lookup.toDF("_key", "_value"), ["_key"], "_spread", "left", lookup_rows
    )
    return joined.withColumn(name, col("_value")).drop("_key", "_spread", "_value")


def join_results(df: DataFrame, id_column: str, *results: DataFrame) -> DataFrame:
    """Left-join each of ``results`` to ``df`` on the unique ``id_column``; unmatched rows get nulls."""
    for result in results:
        df = df.join(result, id_column, "left")
    return df


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return functools.reduce(lambda acc, df: acc.unionByName(df), dfs)
