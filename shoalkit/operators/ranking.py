"""Order-dependent calculations that avoid putting a large table or group into a single window partition."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from shoalkit.functions.expressions import quoted
from shoalkit.runtime import materialize

# Groups known to have at most this many rows can be processed in a single window partition.
WINDOW_ROWS = 1_000_000


def add_row_number(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
    at_most: float = math.inf,
) -> DataFrame:
    """Add a one-based row number as column ``name``, sorted by ``order`` and restarting in each ``within`` group.

    Rows are range-partitioned and numbered within each partition. Only the row counts per group and partition
    go through a window, to compute their offsets. There should be few groups. If every group is known to be
    small, pass the maximum group size as ``at_most`` to use a plain window instead.
    """
    if at_most <= WINDOW_ROWS:
        return df.withColumn(
            name,
            F.row_number()
            .over(Window.partitionBy(*within).orderBy(*order))
            .cast("bigint"),
        )
    sorted_df = df.repartitionByRange(*within, *order).sortWithinPartitions(
        *within, *order
    )
    helper_columns = {
        "_group": struct(*within) if within else lit(0),
        "_part": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    # Range bounds are sampled, so the positions must be materialized before they are read twice.
    indexed_df = materialize(sorted_df.withColumns(helper_columns))
    counts_df = indexed_df.groupBy("_group", "_part").agg(
        F.count("*").alias("size"), F.max("_position").alias("last")
    )
    running_count = F.sum("size").over(Window.partitionBy("_group").orderBy("_part"))
    offsets_df = counts_df.select(
        "_group", "_part", (running_count - col("last")).alias("_offset")
    )
    row_number = col("_position") + col("_offset")
    return indexed_df.join(offsets_df, ["_group", "_part"]).select(
        *map(quoted, df.columns), row_number.alias(name)
    )


def top_n_per_group(
    df: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    count: int,
    name: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their one-based row number in column ``name``.

    Spark applies the limit in every task before the shuffle, so even a huge group shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*within).orderBy(*order))
    return df.withColumn(name, row_number).filter(col(name) <= count)


def with_lag_and_lead(
    df: DataFrame, row_number_column: str, value: str, span: int = 1_000_000
) -> DataFrame:
    """Add the lag and lead of ``value`` as ``previous`` and ``following``; null where there is no such row.

    ``row_number_column`` must number the rows without gaps. Each range of ``span`` rows is a separate window
    partition, padded with a copy of the adjacent row on either side.
    """
    prev_bucket, current_bucket, next_bucket = (
        floor((col(row_number_column) + offset) / span) for offset in (-1, 0, 1)
    )
    window = Window.partitionBy("_stretch").orderBy(row_number_column)
    return (
        df.withColumn(
            "_stretch",
            explode(array_distinct(array(prev_bucket, current_bucket, next_bucket))),
        )
        .withColumns(
            {"previous": lag(value).over(window), "following": lead(value).over(window)}
        )
        .filter(col("_stretch") == current_bucket)
        .drop("_stretch")
    )
