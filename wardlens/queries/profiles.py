"""Queries that cluster, score and summarize hospital pressure profiles."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.clustering import (
    profiles,
    published,
    segmentation,
    silhouette,
    space,
)
from wardlens.operators.clustering.kmeans import DEFAULT_SEARCH_CONFIG, SearchConfig
from wardlens.operators.clustering.published import ProfileModel
from wardlens.operators.dashboard import with_profile
from wardlens.operators.fact import monthly_fact
from wardlens.operators.rollup import aggregate_years
from wardlens.plans.segmentation import sweep_ks
from wardlens.runtime.workspace import new_shared_path, materialize
from wardlens.sources.annual_sheet import read_figures
from wardlens.sources.tables import read_table, read_tables


def read_annual_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the annual sheet's metrics and flag rows that have all clustering features."""
    return read_figures(spark, data_dir).withColumn("usable", space.has_all_features())


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between occupancy and each candidate feature."""
    return space.correlations_with(read_figures(spark, data_dir), "occupancy_pct")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the four features to z-scores so that none dominates the distance metric."""
    return space.standardize(read_figures(spark, data_dir)).select(
        "entity_id", *space.AXES
    )


def kmeans_restarts(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Return the best k-means clustering across restarts, with each point's centroid distance."""
    points = segmentation.prepare_points(read_figures(spark, data_dir))
    return segmentation.cluster_with_distances(points, k, search)


def k_sweep(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute cost and silhouette for k = 2 to 6, and also write the results as CSV."""
    return sweep_ks(
        read_figures(spark, data_dir), output_dir or new_shared_path(spark, "k-sweep")
    )


def kmeans_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit k-means from the published centroids; return each point's published and new label."""
    points = materialize(_read_labelled_points(spark, data_dir))
    assignments = published.refit_centres(points).nearest(
        points.withColumnRenamed("cluster_name", "published_name")
    )
    return assignments.select("entity_id", "published_name", "cluster_name", "distance")


def segment_within_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three clusters per state, so districts are compared only within their own state."""
    registry = read_table(spark, data_dir, "entity_registry").select(
        "entity_id", "state_code"
    )
    metrics_with_state = read_figures(spark, data_dir).join(registry, "entity_id")
    return segmentation.cluster_within_groups(metrics_with_state, ["state_code"])


def assign_nearest_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model of the published profiles, then score the unlabelled entities."""
    model_path = f"{output_dir or new_shared_path(spark, 'model')}/profile_model"
    metrics = read_figures(spark, data_dir)
    labels = _read_labels(spark, data_dir)
    ProfileModel.learn(metrics, labels).save(spark, model_path)
    unlabelled = metrics.join(
        labels.where("cluster_name IS NOT NULL"), "entity_id", "left_anti"
    )
    scored = ProfileModel.load(spark, model_path).score(unlabelled)
    return scored.select("entity_id", "cluster_name", "distance", "runner_up")


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each entity's assignment stability across restarts and resampled data."""
    points = segmentation.prepare_points(read_figures(spark, data_dir))
    return segmentation.profile_stability(points)


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's exact silhouette in its published profile; negative is misassigned."""
    return silhouette.compute_exact_silhouette(_read_published_points(spark, data_dir))


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette of the published profiles in linear time."""
    return silhouette.estimated_means(_read_published_points(spark, data_dir))


def silhouette_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the published profiles' exact mean squared-distance silhouette in linear time."""
    return silhouette.squared_means(_read_published_points(spark, data_dir))


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member count and metric means of each published profile."""
    return profiles.describe_profiles(_read_members(spark, data_dir))


def profile_name_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each published profile name against the name derived from its members' means."""
    return profiles.check_published_names(
        _read_members(spark, data_dir).where(space.has_all_features())
    )


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted list of member names for each published profile."""
    return profiles.build_member_lists(_read_members(spark, data_dir))


def cluster_member_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate the member lists at 1,000 names per page to support profiles of any size."""
    return profiles.member_pages(_read_members(spark, data_dir))


def cluster_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all entities with their metrics, sorted by profile and name."""
    return profiles.list_entities(_read_members(spark, data_dir))


def profile_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entity transitions between published profiles across consecutive full years."""
    model = ProfileModel.learn(
        read_figures(spark, data_dir), _read_labels(spark, data_dir)
    )
    fact = monthly_fact(
        *read_tables(spark, data_dir, "monthly_panel", "population_estimates")
    )
    return published.count_profile_transitions(aggregate_years(fact), model)


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cluster_labels")


def _read_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_profile(read_figures(spark, data_dir), _read_labels(spark, data_dir))


def _read_labelled_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = space.standardize(read_figures(spark, data_dir)).select(
        "entity_id", *space.AXES
    )
    return with_profile(points, _read_labels(spark, data_dir))


def _read_published_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_labelled_points(spark, data_dir).where("cluster_name IS NOT NULL")
