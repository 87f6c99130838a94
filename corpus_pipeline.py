"""Pipeline that turns raw documents into packed training sequences.

Toxic documents, exact duplicates, near duplicates and benchmark-contaminated documents are dropped, in that order,
and the rest are packed. Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous
stage. All stages but the last only filter rows and preserve every input column, regardless of its name.

Texts are never truncated; packing splits long ones across sequences. Null text is treated as empty, and empty input
produces empty output. From the second stage on, rows with a null id are dropped and the remaining rows are
deduplicated by id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoalkit.llm.decontamination import find_contamination
from shoalkit.llm.exact_dedup import (
    group_exact_duplicates,
    longest_first,
    without_white_space,
)
from shoalkit.llm.jaccard_join import group_near_duplicates
from shoalkit.llm.packing import pack_documents
from shoalkit.llm.queries import (
    SEQUENCE_END_ID,
    SEQUENCE_TOKENS,
    TOXICITY_THRESHOLD,
    rating_is_held_out,
)
from shoalkit.llm.tables import (
    deduplicate_by_id,
    read_benchmark,
    read_documents,
    read_labels,
    anti_join_ids,
)
from shoalkit.llm.toxicity import fit_toxicity_model
from shoalkit.runtime import materialize
from shoalkit.sources.workspace import Workspace


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return anti_join_ids(
        deduplicate_by_id(docs), materialize(rejected.select("doc_id"))
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the ratings and drop documents scoring 0.3 or more. Rows are scored independently."""
    model = fit_toxicity_model(
        docs, read_labels(spark, data_dir).filter(~rating_is_held_out())
    )
    return docs.filter(model.score() < TOXICITY_THRESHOLD)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the earliest. Blank texts are all duplicates."""
    return _drop_rejected(
        docs,
        group_exact_duplicates(docs, without_white_space, longest_first).filter(
            "NOT kept"
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate group. Texts with no words are never grouped."""
    return _drop_rejected(
        docs, group_near_duplicates(docs).filter("doc_id != component_id")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain at least 75% of the shingles of a benchmark item."""
    return _drop_rejected(
        docs, find_contamination(docs, read_benchmark(spark, data_dir))
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per chunk with its position and token ids."""
    return pack_documents(docs, SEQUENCE_TOKENS, SEQUENCE_END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each output as a Parquet table named after its stage.

    Pass the ``out_dir`` of an interrupted run to resume it without repeating completed stages.
    """
    workspace = Workspace(spark, out_dir)
    docs = read_documents(spark, data_dir)
    resuming = True
    for name, stage in STAGES:
        resuming = resuming and workspace.has(name)
        docs = (
            workspace.read_table(name)
            if resuming
            else workspace.write_table(name, stage(spark, docs, data_dir))
        )
    return docs
