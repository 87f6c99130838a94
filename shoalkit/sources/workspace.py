"""Versioned storage for job outputs."""

from __future__ import annotations

import dataclasses
import json
import math
import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from shoalkit.runtime import log, get_checkpoint_dir
from shoalkit.sources.files import HadoopPath, TemporaryFolder

COMMIT_MARKER = "_COMPLETE"
# Standard CSV: header row, minimal quoting, quotes escaped by doubling, and whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def to_jsonable(value):
    """Recursively convert ``value`` to JSON-serializable types. NaN and infinity become null."""
    if dataclasses.is_dataclass(value):
        value = {
            field.name: getattr(value, field.name)
            for field in dataclasses.fields(value)
        }
    elif isinstance(value, Row):
        value = value.asDict()
    elif isinstance(value, (np.ndarray, np.generic)):
        value = value.tolist()
    if isinstance(value, Mapping):
        return {str(key): to_jsonable(item) for key, item in value.items()}
    if isinstance(value, (list, tuple)):
        return [to_jsonable(item) for item in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def write_report(spark: SparkSession, version_dir: str, report) -> None:
    """Write ``report`` to ``report.json`` in the directory of a new version."""
    HadoopPath(spark, f"{version_dir}/report.json").create_text(
        json.dumps(to_jsonable(report), indent=1)
    )


class Workspace:
    """Versioned tables and reports, stored by name under one root directory.

    Each write goes to a new ``<name>/v<number>`` directory and is committed with a marker file. Readers use
    the latest committed version, so updates are atomic, partial writes are never visible, and nothing is
    overwritten or deleted. Concurrent writes to the same name are not supported.

    Without a ``root``, outputs go to a temporary subdirectory of the shared checkpoint directory. That
    subdirectory is removed when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        if not root:
            temp_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "output")
            temp_dir.remove_at_exit()
            root = temp_dir.location
            log.info(
                "no output folder was given; outputs stay in %s until the application ends",
                root,
            )
        self.spark = spark
        self.root = str(root).rstrip("/")

    def child(self, name: str) -> Workspace:
        """Return a workspace rooted at the subdirectory ``name``."""
        return Workspace(self.spark, f"{self.root}/{name}")

    def names(self) -> list[str]:
        """List the outputs and subdirectories under the root, including uncommitted outputs."""
        return HadoopPath(self.spark, self.root).children()

    def has(self, name: str) -> bool:
        """Return whether ``name`` has a committed version."""
        return self._newest(name) is not None

    def location(self, name: str) -> str:
        """Return the directory of the latest committed version of ``name``."""
        version_dir = self._newest(name)
        if version_dir is None:
            raise FileNotFoundError(
                f"{self.root} holds no complete output named {name!r}"
            )
        return version_dir

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the directory for a new version of ``name`` and commit it if the block exits without an error."""
        version_dir = self._folder(name, max(self._versions(name), default=0) + 1)
        yield version_dir
        HadoopPath(self.spark, f"{version_dir}/{COMMIT_MARKER}").create_text("")

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write Parquet and return the written table."""
        with self.new_version(name) as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read_table(self, name: str) -> DataFrame:
        """Read the latest committed version of a Parquet output."""
        return self.spark.read.parquet(self.location(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write CSV with a header and minimal quoting."""
        with self.new_version(name) as version_dir:
            df.write.options(**CSV_OPTIONS).csv(version_dir)

    def write_json(self, name: str, report) -> None:
        """Write a small JSON report, which may contain mappings, sequences, dataclasses, rows and arrays."""
        with self.new_version(name) as version_dir:
            write_report(self.spark, version_dir, report)

    def read_json(self, name: str):
        """Read the latest committed version of a JSON report."""
        return json.loads(
            HadoopPath(self.spark, f"{self.location(name)}/report.json").read_text()
        )

    def _versions(self, name: str) -> list[int]:
        entries = HadoopPath(self.spark, f"{self.root}/{name}").children()
        return sorted(
            int(entry[1:]) for entry in entries if re.fullmatch(r"v\d+", entry)
        )

    def _folder(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/v{version:04d}"

    def _newest(self, name: str) -> str | None:
        version_dirs = (
            self._folder(name, version) for version in reversed(self._versions(name))
        )
        return next(
            (
                path
                for path in version_dirs
                if HadoopPath(self.spark, f"{path}/{COMMIT_MARKER}").exists()
            ),
            None,
        )
