"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import re
import unicodedata

import numpy as np
import pandas as pd

from tests.support.comparison import connect_duckdb
from wardlens.queries.cross_check import cross_check_sql
from wardlens.vocabulary import (
    FEATURE_COLUMNS,
    HIGH_PRESSURE,
    LOW_TURNOVER,
    SPARE_CAPACITY,
)


def run_reference_sql(data_dir: str, name: str) -> pd.DataFrame:
    """Run the named cross-check query in DuckDB and return its result."""
    return connect_duckdb(data_dir).execute(cross_check_sql(name)).df()


def load_usable_sheet(data_dir: str) -> pd.DataFrame:
    return (
        run_reference_sql(data_dir, "read_annual_sheet")
        .query("usable")
        .set_index("entity_id")
        .sort_index()
    )


def standardize(features_pdf: pd.DataFrame) -> np.ndarray:
    values = features_pdf[list(FEATURE_COLUMNS)].to_numpy(float)
    is_constant = values.min(axis=0) == values.max(axis=0)
    return (values - values.mean(axis=0)) / np.where(
        is_constant, np.inf, values.std(axis=0)
    )


def pairwise_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    return np.sqrt(sum((a[:, None] - b) ** 2 for a, b in zip(points.T, other_points.T)))


def compute_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def cost(points: np.ndarray, labels) -> float:
    labels = np.asarray(labels)
    clusters = (points[labels == label] for label in np.unique(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def run_lloyd(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return labels and centroids at convergence. Empty clusters keep their previous centroid."""
    centroids = centroids.copy()
    previous_labels = None
    while not np.array_equal(
        labels := pairwise_distances(points, centroids).argmin(axis=1), previous_labels
    ):
        centroids[np.unique(labels)], previous_labels = (
            compute_centroids(points, labels),
            labels,
        )
    return labels, centroids


def best_labels(points: np.ndarray, k: int, num_starts: int = 50) -> np.ndarray:
    """Return the lowest-cost labels across k-means runs seeded with random distinct points."""
    rng = np.random.default_rng(1)
    distinct_points = np.unique(points, axis=0)
    candidates = (
        run_lloyd(points, rng.choice(distinct_points, k, replace=False))[0]
        for _ in range(num_starts)
    )
    return min(candidates, key=lambda labels: cost(points, labels))


def best_cost(points: np.ndarray, k: int, num_starts: int = 50) -> float:
    return cost(points, best_labels(points, k, num_starts))


def silhouette_scores(
    points: np.ndarray, labels, scored: int | None = None
) -> np.ndarray:
    """Compute silhouettes against the full dataset, for all points or only the first ``scored``."""
    _, codes, sizes = np.unique(
        np.asarray(labels), return_inverse=True, return_counts=True
    )
    membership = np.eye(len(sizes), dtype=bool)[codes]
    chunks = np.array_split(points[:scored], 1 + len(points[:scored]) // 8)
    distance_sums = np.vstack(
        [pairwise_distances(chunk, points) @ membership for chunk in chunks]
    )
    membership, codes = membership[:scored], codes[:scored]
    a = distance_sums[membership] / np.maximum(sizes[codes] - 1, 1)
    b = np.where(membership, np.inf, distance_sums / sizes).min(axis=1)
    return np.where(
        sizes[codes] == 1, 0, (b - a) / np.maximum(np.maximum(a, b), 1e-300)
    )


def assert_profile_names_match_means(members_pdf: pd.DataFrame) -> None:
    means = members_pdf.groupby("cluster_name")[
        ["admissions_per_bed", "avg_stay"]
    ].mean()
    assert sorted(means.index) == [HIGH_PRESSURE, LOW_TURNOVER, SPARE_CAPACITY]
    assert means["admissions_per_bed"].idxmax() == HIGH_PRESSURE
    assert means["avg_stay"][LOW_TURNOVER] >= means["avg_stay"][SPARE_CAPACITY]


def assert_valid_profiles(members_pdf: pd.DataFrame) -> None:
    """Assert three correctly named clusters with a cost at most 1% above the best of 50 starts."""
    assert_profile_names_match_means(members_pdf)
    points = standardize(members_pdf)
    assert (
        cost(points, members_pdf["cluster_name"]) <= 1.01 * best_cost(points, 3) + 1e-12
    )


def name_key(name: str | None) -> str | None:
    if name is None:
        return None
    ascii_name = "".join(filter(str.isascii, unicodedata.normalize("NFKD", name)))
    return "_".join(re.findall("[a-z0-9]+", ascii_name.lower()))
