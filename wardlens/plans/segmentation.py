"""Clustering job that reads an annual sheet and writes clusters, profiles and scores per k."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens import schemas
from wardlens.operators.clustering import kmeans, profiles, segmentation
from wardlens.operators.clustering.kmeans import DEFAULT_SEARCH_CONFIG, SearchConfig
from wardlens.operators.clustering.segmentation import CANDIDATE_KS
from wardlens.runtime.parallel import map_concurrently, run_concurrently
from wardlens.runtime.workspace import materialize
from wardlens.sinks.locale_csv import write_locale_csv
from wardlens.sources.annual_sheet import read_sheet_csv, parse_sheet_figures
from wardlens.sources.locale_csv import read_locale_csv

log = logging.getLogger(__name__)

CLUSTERS = "clusters"
PROFILES = "cluster_profiles"
MEMBERS = "cluster_members"
SCORES = "k_scores"


@dataclass(frozen=True)
class SegmentationRun:
    """Cluster assignments for all entities and the row count of each output."""

    clusters: DataFrame
    output_rows: dict[str, int]


def segment_csv(
    spark: SparkSession,
    sheet_path: str,
    output_dir: str,
    k: int = profiles.PROFILE_COUNT,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    portuguese: bool = False,
) -> SegmentationRun:
    """Run :func:`segment_figures` on a ';'-delimited CSV, e.g. the indicator job's annual table."""
    metrics = parse_sheet_figures(read_sheet_csv(spark, sheet_path))
    return segment_figures(metrics, output_dir, k, search, portuguese)


def segment_figures(
    metrics: DataFrame,
    output_dir: str,
    k: int = profiles.PROFILE_COUNT,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    portuguese: bool = False,
) -> SegmentationRun:
    """Group entities into k clusters and write the clusters and candidate k scores as CSV.

    The scores are informational. The caller chooses k, because the best-scoring clustering
    is not always the most interpretable.
    """
    points = segmentation.prepare_points(metrics)
    models = kmeans.fit(points, sorted({*CANDIDATE_KS, k}), search=search)
    selected_model = models.only(k)

    def assign_and_write_clusters() -> SegmentationRun:
        assignments = segmentation.assign_clusters(metrics, points, selected_model)
        return _write_clusters(assignments, output_dir, portuguese)

    write_scores = partial(_write_scores, points, models, output_dir)
    run, scores = run_concurrently(
        metrics.sparkSession, label=assign_and_write_clusters, score=write_scores
    ).values()
    output_rows = {**run.output_rows, SCORES: scores.count()}
    log.info("Rows written under %s: %s", output_dir, output_rows)
    return SegmentationRun(run.clusters, output_rows)


def sweep_ks(
    metrics: DataFrame, output_dir: str, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Score k = 2 to 6, write the scores as CSV and return them."""
    points = segmentation.prepare_points(metrics)
    return _write_scores(
        points, kmeans.fit(points, CANDIDATE_KS, search=search), output_dir
    )


def read_clusters_output(
    spark: SparkSession, output_dir: str, portuguese: bool = False
) -> DataFrame:
    return read_locale_csv(
        spark, f"{output_dir}/{CLUSTERS}", schemas.CLUSTERS, portuguese
    )


def _write_scores(
    points: DataFrame, models: kmeans.Models, output_dir: str
) -> DataFrame:
    scores = segmentation.score_ks(points, models).orderBy("k")
    write_locale_csv(scores, f"{output_dir}/{SCORES}", ["k"])
    return scores


def _write_clusters(
    assignments: DataFrame, output_dir: str, portuguese: bool
) -> SegmentationRun:
    clusters = materialize(assignments)
    outputs = {
        CLUSTERS: (lambda df: df, profiles.listing_order()),
        PROFILES: (profiles.describe_profiles, ["cluster_name"]),
        MEMBERS: (profiles.member_pages, ["cluster_name", "page"]),
    }

    def write_output(name: str) -> int:
        transform, sort_keys = outputs[name]
        return write_locale_csv(
            transform(clusters), f"{output_dir}/{name}", sort_keys, portuguese
        )

    return SegmentationRun(
        clusters, map_concurrently(clusters.sparkSession, write_output, outputs)
    )
