"""Spark session helpers shared by all operators: scratch tables, parallelism and small DataFrames."""

from __future__ import annotations

import contextvars
import logging
import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoalkit.sources.files import TemporaryFolder

T = TypeVar("T")
log = logging.getLogger("shoalkit")

MIN_TASK_ROWS = 4096

_folder_lock = threading.Lock()
_result_owner: contextvars.ContextVar[ScratchSpace | None] = contextvars.ContextVar(
    "result_owner", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder that is removed when it ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if not checkpoint_dir:
            if not sc.master.startswith("local"):
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            temp_dir = TemporaryFolder(spark, Path(tempfile.gettempdir()).as_uri())
            sc.setCheckpointDir(temp_dir.location)
            temp_dir.remove_at_exit()
            checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def _write_scratch(df: DataFrame, temp_dir: TemporaryFolder) -> DataFrame:
    try:
        df.write.parquet(temp_dir.location)
    finally:
        temp_dir.remove_at_exit()
    return df.sparkSession.read.schema(df.schema).parquet(temp_dir.location)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory so that it is computed once and survives executor loss.

    The data is kept until the enclosing ``temporary_results`` block exits or, without one, the application ends.
    """
    if (scratch := _result_owner.get()) is not None:
        return scratch.table(df)
    return _write_scratch(
        df, TemporaryFolder(df.sparkSession, get_checkpoint_dir(df.sparkSession))
    )


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete all results materialized by jobs and operators inside the block when it exits.

    Long-running applications should wrap each job in this and write or collect its result inside the block.
    """
    with ScratchSpace() as scratch:
        token = _result_owner.set(scratch)
        try:
            yield
        finally:
            _result_owner.reset(token)


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str | bool) -> Iterator[None]:
    """Override a Spark session config value for the duration of the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


class ScratchSpace(ExitStack):
    """Context manager that releases intermediate tables and caches on exit."""

    def table(self, df: DataFrame) -> DataFrame:
        """Truncate the lineage of ``df`` by writing it to the checkpoint directory and reading it back."""
        temp_dir = TemporaryFolder(df.sparkSession, get_checkpoint_dir(df.sparkSession))
        self.callback(temp_dir.remove)
        return _write_scratch(df, temp_dir)

    def cache(
        self,
        df: DataFrame,
        storage_level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER,
    ) -> DataFrame:
        """Eagerly cache ``df`` on the executors; a lost partition is recomputed from its lineage.

        Two stages must never populate the same cache concurrently: the first to finish can see a row count of 0,
        and adaptive query execution then prunes the table as empty. To prevent this, the cache is populated
        before it is returned, under a unique plan that no other thread shares.
        """
        if df.is_cached:
            return df
        cached_df = df.where(f"'{uuid.uuid4().hex}' IS NOT NULL").persist(storage_level)
        self.callback(cached_df.unpersist)
        cached_df.select().write.format("noop").mode("append").save()
        return cached_df


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM garbage collection, which Spark needs to detect and delete unreferenced shuffle files."""
    spark.sparkContext._jvm.System.gc()


def cores(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of tasks: one per core, or fewer if there are too few rows to justify the overhead."""
    return max(1, min(cores(spark), math.ceil(n_rows / MIN_TASK_ROWS)))


def partition_sizes(cached_df: DataFrame, weight: str | None = None) -> list[int]:
    """Return the row count, or the sum of the ``weight`` column, for each non-empty partition."""
    size_expr = F.sum(weight) if weight else count("*")
    return [
        size
        for _, size in cached_df.groupBy(spark_partition_id()).agg(size_expr).collect()
    ]


def repartition_if_skewed(
    cached_df: DataFrame, sizes: Sequence[int], *keys: str
) -> DataFrame:
    """Repartition to avoid stragglers if the largest partition in ``sizes`` exceeds 1.5 times the mean per task."""
    n_tasks = task_count(cached_df.sparkSession, sum(sizes))
    return (
        cached_df.repartition(n_tasks, *keys)
        if max(sizes, default=0) > 1.5 * sum(sizes) / n_tasks
        else cached_df
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Using Arrow avoids a Python task on every read."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    columns = list(zip(*rows)) or [()] * len(arrow_schema)
    arrays = [
        pa.array(list(values), field.type)
        for values, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(
        pa.Table.from_arrays(arrays, schema=arrow_schema), spark_schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps in separate threads so that their Spark jobs share the cluster."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        targets = (inheritable_thread_target(spark)(step) for step in steps)
        futures = [
            pool.submit(contextvars.copy_context().run, target) for target in targets
        ]
    return [future.result() for future in futures]


def try_run_steps(
    spark: SparkSession, steps: Mapping[str, Callable[[], T]], sequential: bool = False
) -> tuple[dict[str, T], dict[str, str]]:
    """Run named steps concurrently, or in order if ``sequential``; a failed step does not stop the others.

    Returns the results of successful steps and the error messages of failed steps, both keyed by name.
    """
    results, errors = {}, {}

    def wrap_step(name: str) -> Callable[[], None]:
        def run() -> None:
            try:
                results[name] = steps[name]()
            except Exception as error:
                log.exception("%s failed", name)
                errors[name] = f"{type(error).__name__}: {error}"

        return run

    for batch in [[name] for name in steps] if sequential else [steps]:
        run_concurrently(spark, *map(wrap_step, batch))
    return {name: results[name] for name in steps if name in results}, errors
