"""DBSCAN parameter tuning and cluster profiling for the laboratory samples."""

from __future__ import annotations

import itertools
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit

from shoalkit.jobs import job
from shoalkit.operators import descriptions
from shoalkit.operators.clustering.dbscan import (
    DbscanClustering,
    DbscanSummary,
    DbscanParams,
    select_run,
)
from shoalkit.operators.moments import Moments
from shoalkit.operators.neighbours.search import Neighbourhoods
from shoalkit.operators.profiling import describe
from shoalkit.operators.ranking import top_n_per_group
from shoalkit.operators.reduction.linear import standardized_pca
from shoalkit.operators.scaling import Scaler, fit_standard_scaler
from shoalkit.operators.validity.scores import select_best_key
from shoalkit.operators.validity.silhouette import estimate_silhouettes
from shoalkit.plans.preparation import load_complete_samples
from shoalkit.runtime import log, materialize, create_small_df, run_concurrently
from shoalkit.sources.model_store import ModelStore, ModelVariant
from shoalkit.sources.saved_models import SavedModelStore
from shoalkit.sources.tables import SAMPLE_MEASURES
from shoalkit.sources.workspace import Workspace

# Parameter grid: ten eps values from 0.5 to 3, crossed with four min_samples values.
EPS_GRID = tuple(0.5 + step * 2.5 / 9 for step in range(10))
MIN_SAMPLES_GRID = (5, 10, 15, 20)
MAX_NOISE_RATIO = 0.5
DEFAULT_DBSCAN_PARAMS = DbscanParams(eps=0.5, min_samples=5)


def _is_eligible(summary: DbscanSummary) -> bool:
    return summary.n_clusters >= 2 and summary.noise_ratio <= MAX_NOISE_RATIO


@job
def tune_dbscan(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Grid-search 40 DBSCAN parameter sets on the standardised samples for the best noise-penalised silhouette.

    A run is eligible if it has at least two clusters and at most 50% noise. The best eligible run, if any, is saved
    with its scaler, counts and labels as the ``dbscan/tuned`` variant.
    """
    samples = load_complete_samples(spark, data_dir)
    scaler = fit_standard_scaler(samples, SAMPLE_MEASURES)
    param_grid = list(
        itertools.starmap(DbscanParams, itertools.product(EPS_GRID, MIN_SAMPLES_GRID))
    )
    with Neighbourhoods(
        scaler.transform(samples), "sample_id", SAMPLE_MEASURES, max(MIN_SAMPLES_GRID)
    ) as neighbourhoods:
        clustering = DbscanClustering(neighbourhoods, param_grid)
        summaries = clustering.outcomes()
        eligible_runs = [
            run for run, summary in enumerate(summaries) if _is_eligible(summary)
        ]
        silhouettes, scores, best_run = {}, {}, None
        if eligible_runs:
            labelled_df = neighbourhoods.table(
                clustering.labelled(eligible_runs).drop("is_core")
            )
            estimates = estimate_silhouettes(
                labelled_df, len(eligible_runs), neighbourhoods.dims
            )
            silhouettes = {
                run: estimate.value for run, estimate in zip(eligible_runs, estimates)
            }
            scores = {
                run: value * (1 - summaries[run].noise_ratio)
                for run, value in silhouettes.items()
            }
            best_run = select_best_key(scores)
            labels = labelled_df.select(
                "id", get("labels", eligible_runs.index(best_run))
            ).toDF("sample_id", "cluster_no")
            best_variant = ModelVariant(
                name="tuned",
                settings=param_grid[best_run]._asdict()
                | {"scaling": scaler.to_record()},
                labelled=samples.join(labels, "sample_id"),
                scores=asdict(summaries[best_run])
                | estimates[eligible_runs.index(best_run)].report()
                | {"score": scores[best_run]},
            )
            ModelStore(Workspace(spark, out_dir)).save("dbscan", [best_variant])
            log.info("%s wins with %s", param_grid[best_run], summaries[best_run])
        else:
            log.warning(
                "no DBSCAN setting gives two clusters with at most half noise; nothing was saved"
            )
    rows = []
    for run, ((eps, min_samples), summary) in enumerate(zip(param_grid, summaries)):
        evaluation = (
            run in scores,
            silhouettes.get(run),
            scores.get(run),
            run == best_run,
        )
        rows.append(
            (
                EPS_GRID.index(eps),
                min_samples,
                eps,
                summary.n_clusters,
                summary.noise_ratio,
                *evaluation,
            )
        )
    schema = (
        "eps_step int, min_samples int, eps double, n_clusters bigint, noise_ratio double, "
        "eligible boolean, silhouette double, score double, selected boolean"
    )
    return create_small_df(spark, rows, schema)


def _load_dbscan_params(spark: SparkSession, data_dir: str, model: str) -> DbscanParams:
    entry = SavedModelStore(spark, data_dir).catalog.get(model)
    saved_params = {
        name: entry[name]
        for name in DbscanParams._fields
        if entry and entry[name] is not None
    }
    return DEFAULT_DBSCAN_PARAMS._replace(**saved_params)


@job
def cluster_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model: str = "dbscan_lab",
) -> DataFrame:
    """Recluster the samples with a saved model's DBSCAN parameters and profile each cluster in original units.

    Writes counts and overall statistics to ``summary``, the first three samples per cluster to ``first_samples``,
    and two principal component scores per sample to ``chart``.
    """
    features = [*SAMPLE_MEASURES, "potability"]
    params = _load_dbscan_params(spark, data_dir, model)
    samples = load_complete_samples(spark, data_dir, features)
    workspace = Workspace(spark, out_dir)
    moments = Moments.of(samples, features)
    scaled_df = Scaler.standardizing(moments).transform(samples)
    with Neighbourhoods(
        scaled_df, "sample_id", features, params.min_samples
    ) as neighbourhoods:
        clustering = DbscanClustering(neighbourhoods, [params])

        def label_samples() -> DataFrame:
            labels = select_run(clustering.labelled(), "sample_id").drop("is_core")
            return materialize(
                samples.join(labels, "sample_id").withColumn("model_name", lit(model))
            )

        (summary,), labelled_df = run_concurrently(
            spark, clustering.outcomes, label_samples
        )

    pca = standardized_pca(moments, least=2)
    profiles, overall_stats, *_ = run_concurrently(
        spark,
        lambda: descriptions.compute_cluster_profiles(labelled_df, features),
        lambda: describe(labelled_df, features).collect(),
        lambda: workspace.write_table(
            "first_samples",
            top_n_per_group(labelled_df, ["cluster_no"], ["sample_id"], 3, "place"),
        ),
        lambda: workspace.write_table(
            "chart",
            pca.transform(labelled_df).select("sample_id", "cluster_no", *pca.outputs),
        ),
    )
    workspace.write_json(
        "summary", params._asdict() | asdict(summary) | {"features": overall_stats}
    )
    stat_columns = (
        "size_percent",
        "mean_value",
        "std_dev",
        "min_value",
        "max_value",
        "z_score",
        "trait",
    )
    return profiles.selectExpr(
        "cluster_no", "feature", "n_points AS n_samples", *stat_columns
    )
