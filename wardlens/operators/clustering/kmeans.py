"""Multi-start k-means, fitted for several values of k and many groups at once.

Each run is iterated on the full dataset and ranked by its cost on the full dataset. All runs share
one pass per iteration: their centres are broadcast, each partition computes partial sums for every
run, and Spark aggregates the results. Runs that reach identical centres are deduplicated. A coarse
grid is used only to initialize the centres, close enough to convergence that few passes are needed.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
)
from pyspark.sql.types import ArrayType

from wardlens.errors import ClusteringError
from wardlens.operators.clustering import kernels
from wardlens.operators.clustering.space import AXES, mean_of, argmin, squared_distances
from wardlens.operators.frames import with_pushdown_barrier
from wardlens.runtime.parallel import group_round_robin
from wardlens.runtime.workspace import local_table
from wardlens.schemas import DOUBLE, INT, LONG, struct_of, select_fields

STARTS_PER_TASK = 13
MAX_STARTS = 100_000
"""Maximum number of runs, across all groups and k, to collect and broadcast at once."""

MAX_PASSES = 300
CONVERGENCE_TOLERANCE = 1e-4
"""A run has converged when updating its centres would reduce its cost by less than this fraction."""

MAX_REASSIGNED_FRACTION = 0.005
"""The best run continues until at most this fraction of points is closer to another cluster's mean."""

_ROUNDING_EPSILON = 1e-20


@dataclass(frozen=True)
class SearchConfig:
    """Number of k-means initializations and the random seed. The same seed gives the same result."""

    starts: int = 50
    seed: int = 42


DEFAULT_SEARCH_CONFIG = SearchConfig()


@dataclass(frozen=True)
class Models:
    """Fitted models, one row of ``table`` per group and k.

    Each row holds the ``centres`` and the number of occupied grid ``cells``. A group with
    fewer than k distinct points has no row for that k.
    """

    table: DataFrame
    by: Sequence[str]
    ks: Sequence[int]

    @property
    def key(self) -> list[str]:
        return [*self.by, "k"]

    def only(self, k: int) -> "Models":
        """Return the models for a single k, or raise ``ClusteringError`` if there are none."""
        if self.table.where(col("k") == k).isEmpty():
            raise ClusteringError(
                f"Cannot form {k} clusters from fewer than {k} distinct points"
            )
        return replace(self, ks=[k])

    def assign(
        self, points: DataFrame, how: str = "inner", models: str = "true"
    ) -> DataFrame:
        """Return one row per point and k, with the nearest ``cluster_id`` and ``squared_distance``.

        ``models`` is a SQL predicate that filters the model table. With ``how='left'``, points
        without a matching model are kept with null assignments.
        """
        centres = self.table.where(models).select(
            *self.key, flatten("centres").alias("centres")
        )
        points_per_k = points.withColumn("k", explode(lit(list(self.ks))))
        distances_df = with_pushdown_barrier(
            points_per_k.join(broadcast(centres), self.key, how),
            squared=squared_distances("centres", max(self.ks)),
        )
        return distances_df.withColumns(
            {"cluster_id": argmin("squared"), "squared_distance": array_min("squared")}
        ).drop("squared", "centres")


@dataclass
class _KMeansRun:
    """State of a single run. ``means`` holds the means of the points assigned to ``centres``."""

    group: tuple
    repeat: int
    cells: int
    centres: np.ndarray
    means: np.ndarray | None = None
    cost: float = np.inf
    settled: bool = False
    strays: float = 1.0

    @property
    def model(self) -> tuple:
        return *self.group, self.repeat, len(self.centres)

    @property
    def trial(self) -> np.ndarray:
        return self.centres if self.means is None else self.means

    def advance(self, totals: np.ndarray) -> None:
        """Apply one Lloyd step using the totals for ``trial``. Empty clusters keep their centres."""
        sizes, costs, reassigned_counts, *offsets = totals.T
        shifts = np.column_stack(offsets) / np.maximum(sizes, 1)[:, None]
        cost_reduction = sizes @ (shifts**2).sum(axis=1)
        self.cost = max(costs.sum() - cost_reduction, 0.0)
        if cost_reduction <= _ROUNDING_EPSILON * self.cost:
            self.centres, self.strays = self.trial, 0.0
        elif self.means is not None:
            self.strays = reassigned_counts.sum() / sizes.sum()
        self.settled = (
            cost_reduction <= CONVERGENCE_TOLERANCE * self.cost or not self.strays
        )
        if not self.settled or self.strays > MAX_REASSIGNED_FRACTION:
            self.centres, self.means = self.trial, self.trial + shifts


def fit(
    points: DataFrame,
    ks: Sequence[int],
    by: Sequence[str] = (),
    search: SearchConfig = DEFAULT_SEARCH_CONFIG,
    weights: Sequence[str] = (),
) -> Models:
    """Fit one model per group and k to points that have coordinates and a grid cell.

    Each column in ``weights`` provides the sample weights for a separate fit. These fits are
    identified by ``repeat``, the column's index in ``weights``, which is added to the group key.
    """
    if min(ks) < 1 or search.starts < 1:
        raise ValueError(
            "The number of clusters and the number of starts must be positive"
        )
    weight_cols = list(weights) or ["once"]
    weighted_df = points.withColumn("once", lit(1)).select(
        *by, "cell", *AXES, *weight_cols
    )
    runs = active_runs = _initialize_runs(weighted_df, ks, by, weight_cols, search)
    best_runs = {}
    for _ in range(MAX_PASSES):
        if not active_runs:
            break
        for run, totals in zip(
            active_runs, _cluster_totals(weighted_df, active_runs, by, weight_cols)
        ):
            run.advance(totals)
        runs = _deduplicate_runs(runs)
        # Compare costs at single precision so that summation order cannot affect tie-breaking.
        best_runs = {
            r.model: r for r in reversed(sorted(runs, key=lambda r: np.float32(r.cost)))
        }
        active_runs = [
            run
            for run in runs
            if not run.settled
            or (run is best_runs[run.model] and run.strays > MAX_REASSIGNED_FRACTION)
        ]
    if active_runs:
        raise ClusteringError(f"K-means did not settle in {MAX_PASSES} passes")

    matrix_type = ArrayType(ArrayType(DOUBLE))
    schema = struct_of(
        select_fields(points.schema, by),
        repeat=INT,
        k=INT,
        centres=matrix_type,
        cells=LONG,
    )
    rows = [
        (*model_key, run.centres.tolist(), run.cells)
        for model_key, run in best_runs.items()
    ]
    table = local_table(points.sparkSession, rows, schema)
    return Models(table, [*by, "repeat"] if weights else by, ks)


def compute_clustering_costs(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the within-cluster sum of squared distances for each group.

    The result is exact and needs only per-cluster cell aggregates, whose count the grid bounds.
    """
    cluster_window = f"OVER (PARTITION BY {', '.join([*by, 'cluster_id'])})"
    squared_offset = " + ".join(
        f"pow({axis} - sum(weight * {axis}) {cluster_window} / sum(weight) {cluster_window}, 2)"
        for axis in AXES
    )
    costs = cells.selectExpr(*by, f"weight * (scatter + {squared_offset}) AS cost")
    return costs.groupBy(*by).agg(F.sum("cost").alias("cost"))


def _initialize_runs(
    points: DataFrame,
    ks: Sequence[int],
    by: Sequence[str],
    weight_cols: Sequence[str],
    search: SearchConfig,
) -> list[_KMeansRun]:
    """Initialize each run's centres with k-means++ and refine them, using only the grid cells."""
    axes = list(AXES)
    num_starts = search.starts
    seed = search.seed
    task_offsets = list(range(0, num_starts, STARTS_PER_TASK))
    cells = points.groupBy(*by, "cell").agg(
        *(expr(mean_of(axis)).alias(axis) for axis in AXES),
        array(*map(F.sum, weight_cols)).alias("weights"),
    )
    tasks = (
        cells.select(*by, *AXES, posexplode("weights").alias("repeat", "weight"))
        .where("weight > 0")
        .select("*", posexplode(lit(list(ks))).alias("nth_k", "k"))
        .select("*", posexplode(lit(task_offsets)).alias("nth_task", "first_start"))
    )
    schema = struct_of(
        select_fields(tasks.schema, [*by, "repeat"]),
        number=INT,
        cells=LONG,
        centres=ArrayType(DOUBLE),
    )
    output_cols = schema.names

    def initialize_task_centres(key: tuple, task_pdf: pd.DataFrame) -> pd.DataFrame:
        _, *group, k, offset = key
        run_ids = (
            range(offset, min(offset + STARTS_PER_TASK, num_starts))
            if len(task_pdf) >= k
            else ()
        )
        seeds = [(seed + group[-1], k, run_id) for run_id in run_ids]
        coordinates = task_pdf[axes].to_numpy().T
        weights = task_pdf["weight"].to_numpy(float)
        run_centres = zip(
            run_ids, kernels.initialize_centres(coordinates, weights, k, seeds)
        )
        rows = [
            (*group, run_id, len(task_pdf), centres.ravel())
            for run_id, centres in run_centres
        ]
        return pd.DataFrame(rows, columns=output_cols)

    task_index = col("nth_k") * len(task_offsets) + col("nth_task")
    grouped_tasks = group_round_robin(
        tasks, [*by, "repeat"], task_index, "k", "first_start"
    )
    run_rows = (
        grouped_tasks.applyInPandas(initialize_task_centres, schema)
        .orderBy("number")
        .take(MAX_STARTS + 1)
    )
    if len(run_rows) > MAX_STARTS:
        raise ClusteringError(f"Cannot advance more than {MAX_STARTS} starts together")
    return _deduplicate_runs(
        [
            _KMeansRun(
                tuple(group), repeat, num_cells, np.reshape(centres, (-1, len(AXES)))
            )
            for *group, repeat, _, num_cells, centres in run_rows
        ]
    )


def _deduplicate_runs(starts: Sequence[_KMeansRun]) -> list[_KMeansRun]:
    """Deduplicate runs by model key and current centres, keeping the first occurrence."""
    unique_runs = {}
    for run in starts:
        unique_runs.setdefault((run.model, run.trial.tobytes()), run)
    return list(unique_runs.values())


def _cluster_totals(
    points: DataFrame,
    starts: Sequence[_KMeansRun],
    by: Sequence[str],
    weight_cols: Sequence[str],
) -> list[np.ndarray]:
    """Aggregate :func:`kernels.cluster_totals` for every run in a single pass over the points."""
    axes = list(AXES)
    group_cols = list(by)
    runs_by_group = defaultdict(list)
    offsets = np.cumsum([0, *(len(run.centres) for run in starts)])
    for offset, run in zip(offsets, starts):
        runs_by_group[run.group].append(
            (offset, weight_cols[run.repeat], run.trial, run.centres)
        )
    broadcast_runs = points.sparkSession.sparkContext.broadcast(dict(runs_by_group))
    sum_cols = ["size", "cost", "strays", *axes]
    num_clusters = int(offsets[-1])

    def aggregate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((num_clusters, len(sum_cols)))
        for batch in batches:
            for group, rows in (
                batch.groupby(group_cols) if group_cols else [((), batch)]
            ):
                coordinates = np.ascontiguousarray(rows[axes].to_numpy().T)
                for (
                    offset,
                    weight_col,
                    centres,
                    prev_centres,
                ) in broadcast_runs.value.get(group, ()):
                    totals[offset : offset + len(centres)] += kernels.cluster_totals(
                        coordinates,
                        rows[weight_col].to_numpy(float),
                        centres,
                        prev_centres,
                    )
        yield pd.DataFrame(totals, columns=sum_cols)[totals[:, 0] > 0].reset_index(
            names="cluster"
        )

    schema = struct_of(cluster=LONG, **dict.fromkeys(sum_cols, DOUBLE))
    partial_sums = points.drop("cell").mapInPandas(aggregate_partition, schema)
    totals_table = partial_sums.groupBy("cluster").sum(*sum_cols).toArrow()
    broadcast_runs.destroy()
    cluster_indices, *sums = (column.to_numpy() for column in totals_table.columns)
    totals = np.zeros((num_clusters, len(sum_cols)))
    totals[cluster_indices] = np.column_stack(sums)
    return np.split(totals, offsets[1:-1])
