"""Numerical kernels that a task runs on a batch of points or a bounded set of cells.

Coordinates are arrays with one row per axis. This module needs only numpy and is pickled by value
with the task, so executors do not need the package installed.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_ITERATIONS = 300
MIN_MOVE_GAIN = 1e-4
TILE_SIZE = 256
DISTANCE_EPSILON = 1e-6


class CellBlock(NamedTuple):
    """Cells with one column of ``weights`` per cluster. ``blur`` is added to squared distances."""

    cells: np.ndarray
    weights: np.ndarray
    blur: np.ndarray


def initialize_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, seeds: Iterable[Sequence[int]]
) -> list[np.ndarray]:
    """Fit k-means to the cells for each seed and return the sorted centres, one per row.

    The low-order bits of the input depend on Spark's summation order. Cells are sorted at single
    precision first, so that this floating-point noise does not affect the result.
    """
    order = np.lexsort([*cells, *cells.astype(np.float32)])
    cells, weights = np.ascontiguousarray(cells[:, order]), weights[order]
    fitted_centres = (
        _fit_centres(cells, weights, k, np.random.default_rng(seed)) for seed in seeds
    )
    return [np.array(sorted(centres.tolist())) for centres in fitted_centres]


def cluster_totals(
    points: np.ndarray,
    weights: np.ndarray,
    centres: np.ndarray,
    prev_centres: np.ndarray,
) -> np.ndarray:
    """Return one row per centre, with weighted sums over the points assigned to it.

    The columns are the weight, the squared distance, the weight that ``prev_centres`` assigned to
    another cluster, and the offset from the centre along each axis.
    """
    sq_distances = _squared_distances(centres.T, points)
    labels = _nearest_centre_indices(sq_distances)
    is_reassigned = labels != _nearest_centre_indices(
        _squared_distances(prev_centres.T, points)
    )
    terms = [
        1,
        sq_distances.min(axis=0),
        is_reassigned,
        *(points - centres.T.take(labels, axis=1)),
    ]
    return np.column_stack(
        [np.bincount(labels, weights * term, len(centres)) for term in terms]
    )


def distance_sums(left: CellBlock, right: CellBlock) -> tuple[np.ndarray, np.ndarray]:
    """Sum the weighted distances from each cell to the other block's cells, per cluster.

    Distances are computed and accumulated one cache-sized tile at a time, so the full matrix is
    never stored. Accumulation is fastest if the cells are sorted by cluster.
    """
    # |a - b|² = |a|² + |b|² - 2ab is one matrix product. It loses precision for points that are
    # much closer to each other than to the origin, so those few pairs are recomputed directly.
    origin = np.median(np.hstack([left.cells, right.cells]), axis=1, keepdims=True)
    a, b = left.cells - origin, right.cells - origin
    a_norms = (a**2).sum(axis=0)
    b_norms = (b**2).sum(axis=0)
    a_terms = np.column_stack([*a, a_norms + left.blur, np.ones_like(a_norms)])
    b_terms = np.array([*(-2 * b), np.ones_like(b_norms), b_norms + right.blur])

    # Within one block the matrix is symmetric, so tiles below the diagonal are skipped.
    is_same_block = left is right
    right_runs = list(_runs(right.weights))
    left_sums = np.zeros_like(left.weights)
    right_sums = left_sums if is_same_block else np.zeros_like(right.weights)
    for tile_index, (rows, left_clusters, left_weights) in enumerate(
        _runs(left.weights)
    ):
        tolerances = DISTANCE_EPSILON * a_norms[rows, None]
        for columns, right_clusters, right_weights in (
            right_runs[tile_index:] if is_same_block else right_runs
        ):
            sq_distances = a_terms[rows] @ b_terms[:, columns]
            if sq_distances.min() <= tolerances.max():
                i, j = np.divmod(
                    np.flatnonzero(sq_distances <= tolerances), sq_distances.shape[1]
                )
                deltas = left.cells[:, rows][:, i] - right.cells[:, columns][:, j]
                sq_distances[i, j] = (
                    (deltas**2).sum(axis=0)
                    + left.blur[rows][i]
                    + right.blur[columns][j]
                )
            distances = np.sqrt(sq_distances, out=sq_distances)
            left_sums[rows, right_clusters] += distances @ right_weights
            if not (is_same_block and rows == columns):
                right_sums[columns, left_clusters] += distances.T @ left_weights
    return left_sums, right_sums


def _runs(weights: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield tile-sized slices of cells, with the clusters present in each and their weights."""
    for start in range(0, len(weights), TILE_SIZE):
        rows = slice(start, start + TILE_SIZE)
        clusters = np.flatnonzero(weights[rows].any(axis=0))
        yield rows, clusters, weights[rows, clusters]


def _fit_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Initialise centres with k-means++ and iterate until the cluster assignments converge."""
    centres = _seed_centres(cells, weights, k, rng)
    weighted_cells = cells * weights
    labels = None
    for _ in range(MAX_ITERATIONS):
        sq_distances = _squared_distances(centres.T, cells)
        new_labels = _nearest_centre_indices(sq_distances)
        if np.array_equal(new_labels, labels) and not _apply_hartigan_move(
            sq_distances, weights, new_labels
        ):
            break
        labels = new_labels
        sizes = np.bincount(labels, weights, k)
        sums = np.column_stack(
            [np.bincount(labels, axis, k) for axis in weighted_cells]
        )
        centres = sums / np.maximum(sizes, 1)[:, None]
        if not sizes.all():
            centres[sizes.argmin()] = cells[:, sq_distances.min(axis=0).argmax()]
    return centres


def _squared_distances(centres: np.ndarray, points: np.ndarray) -> np.ndarray:
    sq_distances = np.zeros((centres.shape[1], points.shape[1]))
    deltas = np.empty_like(sq_distances)
    for centre_axis, point_axis in zip(centres, points):
        np.subtract(centre_axis[:, None], point_axis, out=deltas)
        sq_distances += np.square(deltas, out=deltas)
    return sq_distances


def _nearest_centre_indices(sq_distances: np.ndarray) -> np.ndarray:
    """Compute ``sq_distances.argmin(axis=0)``, which is slow in numpy for a few long rows."""
    nearest = np.zeros(sq_distances.shape[1], np.intp)
    is_unassigned = np.ones(sq_distances.shape[1], bool)
    for exceeds_min in sq_distances[:-1] > sq_distances.min(axis=0):
        is_unassigned &= exceeds_min
        nearest += is_unassigned
    return nearest


def _seed_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample cells by weight times squared distance to the nearest chosen centre (k-means++)."""
    centre_indices = []
    sampling_weights = weights
    min_sq_distances = np.inf
    for _ in range(k):
        cumulative_weights = np.cumsum(sampling_weights)
        centre_indices.append(
            np.searchsorted(
                cumulative_weights, (1 - rng.random()) * cumulative_weights[-1]
            )
        )
        min_sq_distances = np.minimum(
            min_sq_distances,
            _squared_distances(cells[:, centre_indices[-1:]], cells)[0],
        )
        sampling_weights = weights * min_sq_distances
    return cells[:, centre_indices].T


def _apply_hartigan_move(
    sq_distances: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> bool:
    """Reassign the cell whose move lowers the cost most, accounting for both centroid shifts.

    This is Hartigan's criterion. On small datasets it escapes poor local optima where Lloyd's
    algorithm stops. Updates ``labels`` in place and returns whether a cell was moved.
    """
    cell_indices = np.arange(len(labels))
    sizes = np.bincount(labels, weights, len(sq_distances))
    assigned_sq_distances = sq_distances[labels, cell_indices]
    remaining_weights = sizes[labels] - weights
    removal_gains = np.where(
        remaining_weights > 0,
        assigned_sq_distances * sizes[labels] / np.maximum(remaining_weights, 1),
        0,
    )
    gains = weights * (
        removal_gains - sq_distances * sizes[:, None] / (sizes[:, None] + weights)
    )
    gains[labels, cell_indices] = 0
    cluster, cell = np.unravel_index(gains.argmax(), gains.shape)
    if gains[cluster, cell] <= MIN_MOVE_GAIN * (assigned_sq_distances @ weights):
        return False
    labels[cell] = cluster
    return True
