"""Cluster a metrics table: a single fit, a sweep over k, per-group fits, or bootstrap resamples."""

import math
from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    sqrt,
    try_divide,
)

from wardlens import schemas
from wardlens.operators.clustering import kmeans, silhouette
from wardlens.operators.clustering.grid import CELL_BUDGET, aggregate_cells, with_cell
from wardlens.operators.clustering.kmeans import (
    DEFAULT_SEARCH_CONFIG,
    Models,
    SearchConfig,
)
from wardlens.operators.clustering.profiles import (
    PROFILE_COUNT,
    with_cluster_name,
    with_profile_name,
)
from wardlens.operators.clustering.space import (
    AXES,
    has_all_features,
    mean_vector,
    squared_distances,
    standardize,
    standardize_by_group,
)
from wardlens.operators.frames import group_by_with_empty_groups
from wardlens.runtime.workspace import prepare_lookup, materialize
from wardlens.vocabulary import FEATURE_COLUMNS

CANDIDATE_KS = (2, 3, 4, 5, 6)
RESAMPLES = 20

# Poisson(1) CDF: the probability that a bootstrap samples a row at most 0, 1, 2, ... times.
_POISSON_CDF = tuple(accumulate(1 / (math.e * math.factorial(n)) for n in range(12)))


def prepare_points(
    metrics_df: DataFrame, by: Sequence[str] = (), budget: int = CELL_BUDGET
) -> DataFrame:
    """Standardize rows with complete features, add grid cells, and materialize for reuse."""
    points = standardize_by_group(metrics_df, by) if by else standardize(metrics_df)
    return materialize(with_cell(points, by, budget))


def cluster_with_distances(
    points: DataFrame, k: int, search: SearchConfig = DEFAULT_SEARCH_CONFIG
) -> DataFrame:
    """Return each point's cluster in the best fit and its distance to the cluster mean."""
    assignments = kmeans.fit(points, [k], search=search).only(k).assign(points)
    means = assignments.groupBy("cluster_id").agg(mean_vector(AXES).alias("mean"))
    return (
        with_cluster_name(assignments, k)
        .join(prepare_lookup(means), "cluster_id")
        .withColumn("distance", sqrt(squared_distances("mean", 1)[0]))
        .select("entity_id", "cluster_id", "cluster_name", "distance")
    )


def assign_clusters(
    metrics_df: DataFrame, points: DataFrame, model: Models
) -> DataFrame:
    """Return every metrics row with its cluster, which is null for rows with missing features."""
    (k,) = model.ks
    labelled_df = with_cluster_name(model.assign(points), k)
    combined_df = labelled_df.unionByName(
        metrics_df.where(~has_all_features()), allowMissingColumns=True
    )
    return combined_df.select(*schemas.CLUSTERS.names)


def score_ks(
    points: DataFrame, models: Models, ks: Sequence[int] = CANDIDATE_KS
) -> DataFrame:
    """Compute cost and mean silhouette for each k; both are null with k or fewer distinct points."""
    num_points = points.count()

    def estimate(budget_factor: int) -> DataFrame:
        binned_df = (
            with_cell(points.drop("cell"), budget=budget_factor * CELL_BUDGET)
            if budget_factor > 1
            else points
        )
        assignments = replace(models, ks=ks).assign(binned_df, models="cells > k")
        cells = materialize(aggregate_cells(assignments, ["k", "cluster_id"]))
        scores = silhouette.compute_cell_silhouette(cells, "cluster_id", ["k"])
        means = scores.groupBy("k").agg(
            *map(silhouette.mean_over_points, ("silhouette", "error"))
        )
        combined_df = kmeans.compute_clustering_costs(cells, ["k"]).unionByName(
            means, allowMissingColumns=True
        )
        return group_by_with_empty_groups(combined_df, "k", ks).agg(
            lit(num_points).cast("bigint").alias("points"),
            *(F.max(name).alias(name) for name in ("cost", "silhouette", "error")),
        )

    return silhouette.refine_to_tolerance(estimate)


def cluster_within_groups(
    metrics_df: DataFrame,
    by: Sequence[str],
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Assign three profiles within each group; null for groups with under three distinct points."""
    points = prepare_points(metrics_df, by)
    assignments = kmeans.fit(points, [PROFILE_COUNT], by, search).assign(points, "left")
    return with_cluster_name(assignments, PROFILE_COUNT, by).select(
        "entity_id", *by, "cluster_name"
    )


def profile_stability(
    points: DataFrame,
    resamples: int = RESAMPLES,
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
) -> DataFrame:
    """Measure how often each point keeps its profile across bootstrap resamples.

    Each resample is fitted with different initializations and labelled independently, then used to
    assign every point, including out-of-bag points. ``stability`` is the fraction of resamples that
    agree with the baseline clustering, and ``runner_up`` is the most frequent alternative profile.
    """
    k = PROFILE_COUNT
    baseline = with_cluster_name(
        kmeans.fit(points, [k], search=search).only(k).assign(points), k
    )
    resample_ids = explode(sequence(lit(0), lit(resamples - 1)))

    bootstrap_weights = {
        f"draws_{n}": _bootstrap_weight(n, search.seed) for n in range(resamples)
    }
    weighted_df = materialize(points.withColumns(bootstrap_weights))
    bootstrap_search = replace(search, seed=search.seed + 1)
    models = kmeans.fit(
        weighted_df, [k], search=bootstrap_search, weights=list(bootstrap_weights)
    )
    # Scaling preserves each feature's ordering, so the centres can be labelled without unscaling.
    join_keys = ["repeat", "cluster_id"]
    centres = models.table.select(
        "repeat", posexplode("centres").alias("cluster_id", "centre")
    )
    means = centres.selectExpr(
        *join_keys,
        *(f"centre[{n}] AS {name}" for n, name in enumerate(FEATURE_COLUMNS)),
    )
    profiles = with_profile_name(means, "cluster_id", ["repeat"])

    points_per_resample = baseline.select(
        "entity_id", "cluster_name", *AXES, resample_ids.alias("repeat")
    )
    votes = (
        models.assign(points_per_resample, "left")
        .join(prepare_lookup(profiles.select(*join_keys, "profile")), join_keys, "left")
        .groupBy("entity_id", "cluster_name", "profile")
        .agg(count("profile").alias("votes"))
    )
    runner_up_sql = (
        "min(struct(-votes AS rank, profile)) FILTER (WHERE profile <> cluster_name)"
    )
    return (
        votes.groupBy("entity_id", "cluster_name")
        .agg(
            expr("sum(votes) AS repeats"),
            expr("sum(if(profile = cluster_name, votes, 0)) AS agreeing"),
            expr(runner_up_sql)["profile"].alias("runner_up"),
        )
        .withColumn("stability", try_divide("agreeing", "repeats"))
        .select(
            "entity_id", "cluster_name", "repeats", "agreeing", "stability", "runner_up"
        )
    )


def _bootstrap_weight(resample_id: int, seed: int) -> Column:
    """Return a row's Poisson weight in one resample. Hashing keeps task retries deterministic."""
    uniform_sql = (
        f"pmod(xxhash64(entity_id, {resample_id:d}, {seed:d}), {1 << 40}) / {1 << 40}"
    )
    return expr(
        " + ".join(
            f"int({uniform_sql} >= {threshold!r}D)" for threshold in _POISSON_CDF
        )
    )
