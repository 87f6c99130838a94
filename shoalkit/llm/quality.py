"""Quality filtering by perplexity under a model trained on trusted text, with per-language thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, ceil, col, exp, expr, log

from shoalkit.llm.kneser_ney import fit_kneser_ney
from shoalkit.llm.tables import broadcast_or_salted_join, deduplicate_by_id
from shoalkit.runtime import ScratchSpace, materialize

# Thresholds are rounded up to a power of e ** (1 / STEPS_PER_NAT), so the exact quantile runs on few distinct values.
STEPS_PER_NAT = 1000


def threshold_by_language(scored: DataFrame, quantile: float) -> DataFrame:
    """Add ``threshold``, the given ``quantile`` of ``perplexity`` within each ``lang``, and a ``keep`` flag.

    Documents with ``n_words`` 0 are never kept and are excluded from the quantile; a language with only such documents
    has a null threshold. Null languages form their own group. Ties in perplexity are kept or rejected together.
    """
    bucketed = scored.withColumns(
        {"group": array("lang"), "step": ceil(log("perplexity") * STEPS_PER_NAT)}
    )
    threshold_expr = expr(f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step)")
    thresholds = materialize(
        bucketed.filter("n_words > 0")
        .groupBy("group")
        .agg(threshold_expr.alias("limit"))
    )
    return broadcast_or_salted_join(bucketed, thresholds, ["group"], "left").select(
        *scored.columns,
        exp(col("limit") / STEPS_PER_NAT).alias("threshold"),
        expr("n_words > 0 AND step <= `limit`").alias("keep"),
    )


def score_quality(
    docs: DataFrame, trusted_docs: DataFrame, quantile: float = 0.9
) -> DataFrame:
    """Score ``docs``, which must have a ``lang`` column, with a Kneser-Ney model trained on all ``trusted_docs``.

    Returns one row per document: ``doc_id``, ``lang``, ``n_words``, ``perplexity``, the language's ``threshold`` and
    ``keep``. Documents that are also in ``trusted_docs`` were seen in training and have much lower perplexity. They
    count towards the retained fraction, so all rejected documents come from the rest.

    Texts of any length are scored in full. Null or blank texts are scored on the end token alone and are not kept.
    Rows with a null id are dropped, rows are deduplicated by id, and other columns are not read. Empty input returns
    no rows. If there is no trusted text, all documents with words are kept.
    """
    if not 0 < quantile <= 1:
        raise ValueError("the quantile must be above 0 and at most 1")
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("bigint"), "lang", "text"))
    with ScratchSpace() as scratch:
        perplexities = fit_kneser_ney(trusted_docs, scratch).perplexities(docs)
    return threshold_by_language(
        docs.select("doc_id", "lang").join(perplexities, "doc_id"), quantile
    )
