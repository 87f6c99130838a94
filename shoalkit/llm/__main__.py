"""Run a text job from the command line: ``python -m shoalkit.llm JOB DATA_DIR --out OUT_DIR``."""

from __future__ import annotations

from collections.abc import Sequence

from shoalkit.__main__ import run_command
from shoalkit.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.predicted_languages,
    queries.perplexity_quality,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.near_duplicate_passages,
    queries.repeated_substrings,
    queries.benchmark_leaks,
    queries.packed_sequences,
    queries.token_shards,
    queries.nearest_embeddings,
    queries.spelling_variants,
    queries.collapsed_repeats,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_command("python -m shoalkit.llm", {job.__name__: job for job in JOBS}, argv)


if __name__ == "__main__":
    main()
