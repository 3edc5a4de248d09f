"""Silhouette scores (Rousseeuw, 1987): how much closer a point is to its own cluster than to others.

With ``a`` a point's mean distance to the rest of its cluster and ``b`` its smallest mean
distance to another cluster, its score is (b - a) / max(a, b). It is 0 for a singleton
cluster, and null when there is no other cluster. There are three implementations:

* :func:`compute_exact_silhouette` computes O(n^2) distances in equal-sized tiles that emit only sums;
* :func:`estimated_means` does the same on aggregated grid cells, refined to meet the error tolerance;
* :func:`compute_squared_silhouette` derives mean squared distances from cluster moments.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from wardlens.operators.clustering import kernels
from wardlens.operators.clustering.grid import aggregate_cells, with_cell
from wardlens.operators.clustering.published import Centres
from wardlens.operators.clustering.space import AXES
from wardlens.operators.frames import group_by_with_empty_groups
from wardlens.runtime.parallel import group_round_robin, repartition_across_cores
from wardlens.runtime.workspace import materialize_summary, materialize
from wardlens.schemas import DOUBLE, struct_of, select_fields
from wardlens.vocabulary import ALL_LABEL

ERROR_TOLERANCE = 0.02
INITIAL_CELL_BUDGET = 2_000
MIN_BLOCK_SIZE = 1_000
MAX_BLOCK_SIZE = 48_000
TILES_PER_CORE = 2

_SILHOUETTE_SQL = (
    "CASE WHEN {b} IS NULL THEN NULL WHEN {a} IS NULL OR greatest({a}, {b}) = 0 THEN 0"
    " ELSE ({b} - {a}) / greatest({a}, {b}) END"
)
# Variance orthogonal to the line between two cells increases distances; along it, it averages out.
_ORTHOGONAL_VARIANCE_FRACTION = 1 - 1 / len(AXES)


def compute_exact_silhouette(points: DataFrame) -> DataFrame:
    """Compute each labelled point's silhouette and ``nearest_other`` cluster.

    Duplicate points within a cluster are scored once.
    """
    hashed_df = points.withColumn("cell", xxhash64(*AXES))
    cells = materialize(aggregate_cells(hashed_df, ["cluster_name"]))
    scores = materialize(compute_cell_silhouette(cells, "cluster_name"))
    return hashed_df.join(scores, ["cluster_name", "cell"]).select(
        "entity_id", "cluster_name", "nearest_other", "silhouette"
    )


def estimated_means(
    points: DataFrame,
    budget: int = INITIAL_CELL_BUDGET,
    allowed_error: float = ERROR_TOLERANCE,
) -> DataFrame:
    """Estimate the mean silhouette per cluster and overall from aggregated grid cells."""
    by = ["cluster_name"]

    def estimate(budget_factor: int) -> DataFrame:
        cells = materialize(
            aggregate_cells(with_cell(points, by, budget_factor * budget), by)
        )
        return _means_per_cluster(
            compute_cell_silhouette(cells, "cluster_name"), "silhouette", "error"
        )

    return refine_to_tolerance(estimate, allowed_error)


def refine_to_tolerance(
    estimate: Callable[[int], DataFrame], allowed_error: float = ERROR_TOLERANCE
) -> DataFrame:
    """Estimate with 1, 4, 16, ... times the cell budget until every ``error`` is within tolerance."""
    budget_factor = 1
    while (
        not (means := materialize_summary(estimate(budget_factor)))
        .where(col("error") > allowed_error)
        .isEmpty()
    ):
        budget_factor *= 4
    return means.drop("error")


def squared_means(points: DataFrame) -> DataFrame:
    """Compute the mean squared-distance silhouette per cluster and overall."""
    scores = compute_squared_silhouette(points).withColumn("weight", lit(1))
    means = _means_per_cluster(scores, "silhouette")
    return means.withColumnRenamed("silhouette", "squared_silhouette")


def compute_squared_silhouette(points: DataFrame) -> DataFrame:
    """Add each labelled point's exact squared-distance silhouette, in two passes.

    The mean squared distance to a cluster's points is the squared distance to their mean plus
    their total variance.
    """
    centres = Centres.of(points)
    if not centres.names:
        return points.withColumn("silhouette", lit(None).cast("double"))
    intra_distances, inter_distances = [], []
    for i, (name, size, scatter) in enumerate(
        zip(centres.names, centres.sizes, centres.scatters)
    ):
        is_member = col("cluster_name") == name
        mean = col("squared")[i] + scatter
        intra_distances.append(when(is_member, try_divide(mean * size, lit(size - 1))))
        inter_distances.append(when(~is_member, mean))
    return (
        centres.measure(points)
        .withColumns(
            {"a": coalesce(*intra_distances), "b": array_min(array(*inter_distances))}
        )
        .withColumn("silhouette", expr(_SILHOUETTE_SQL.format(a="a", b="b")))
        .drop("squared", "a", "b")
    )


def compute_cell_silhouette(
    cells: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each weighted cell's silhouette within its group. ``cells`` should be materialized.

    Cells are hashed into blocks, each packed into one row, and each pair of blocks forms a tile of
    bounded size. A tile returns one array of distance sums per block and cluster. Blocks are sorted,
    so a cell has the same index in all its arrays, even if a task is retried.

    The mean distance between the points of two cells is bounded below by the distance between the
    cell means, and above by the root mean squared distance. ``error`` is how far the score can vary
    within those bounds. It is zero when the cells have zero variance.
    """
    num_blocks = _block_count(cells, by)
    fields = [label, "cell", "weight", "scatter", *AXES]
    tiles = (
        cells.groupBy(
            *by, pmod(xxhash64("cell", label), lit(num_blocks)).alias("block")
        )
        .agg(sort_array(collect_list(struct(*fields))).alias("members"))
        .select(*by, "block", *(f"members.{field}" for field in fields))
        .withColumn("partner", explode(sequence(lit(0), lit(num_blocks - 1))))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .withColumn("cell", expr("if(block = partner, cell, array())"))
    )
    array_fields = dict.fromkeys(["weight", "least", "most"], ArrayType(DOUBLE))
    key_fields = select_fields(tiles.schema, [*by, "block", "cell"])
    schema = struct_of(
        key_fields, other=cells.schema[label].dataType, size=DOUBLE, **array_fields
    )
    grouped_tiles = group_round_robin(
        tiles, by, expr("high * (high + 1) DIV 2 + low"), "low", "high"
    )
    totals = grouped_tiles.applyInArrow(_tile_totals(by, label), schema)

    # A cell has weight only in its own cluster, where the point itself is excluded from the count.
    cell_keys = [*by, "block", "pos"]
    other_count_sql = "sum(size) - count_if(col.weight > 0)"
    distances = (
        repartition_across_cores(totals, *by, "block", "other")
        .select(
            *by, "block", "other", "size", posexplode(arrays_zip("cell", *array_fields))
        )
        .groupBy(*cell_keys, "other")
        .agg(
            expr("max(col.cell) AS cell"),
            expr("bigint(coalesce(max(col.weight), 0)) AS weight"),
            expr(f"try_divide(sum(col.least), {other_count_sql}) AS least"),
            expr(
                f"try_divide(sum(coalesce(col.most, col.least)), {other_count_sql}) AS most"
            ),
        )
        .repartition(*cell_keys)
        .withColumn(
            "mean", expr(f"least + {_ORTHOGONAL_VARIANCE_FRACTION}D * (most - least)")
        )
    )
    nearest_sql = "min(struct(mean, other, least, most)) FILTER (WHERE {})"
    score, lower_bound, upper_bound = (
        _SILHOUETTE_SQL.format(a=f"own.{a}", b=f"next.{b}")
        for a, b in (("mean", "mean"), ("most", "least"), ("least", "most"))
    )
    return (
        distances.groupBy(cell_keys)
        .agg(
            *(F.max(name).alias(name) for name in ("cell", "weight")),
            expr(nearest_sql.format("weight > 0")).alias("own"),
            expr(nearest_sql.format("weight = 0 AND other IS NOT NULL")).alias("next"),
        )
        .selectExpr(
            *by,
            f"own.other AS {label}",
            "cell",
            "weight",
            "next.other AS nearest_other",
            f"{score} AS silhouette",
            f"greatest({upper_bound} - {score}, {score} - {lower_bound}) AS error",
        )
    )


def mean_over_points(name: str) -> Column:
    """Return the aggregate mean of a column, weighted by the number of points in each cell."""
    return expr(f"sum(weight * {name}) / sum(weight) AS {name}")


def _means_per_cluster(scores: DataFrame, *names: str) -> DataFrame:
    exploded_df = scores.withColumn(
        "cluster_name", explode(array("cluster_name", lit(ALL_LABEL)))
    )
    return group_by_with_empty_groups(exploded_df, "cluster_name", [ALL_LABEL]).agg(
        expr("coalesce(sum(weight), 0) AS points"), *map(mean_over_points, names)
    )


def _block_count(cells: DataFrame, by: Sequence[str]) -> int:
    """Return the smallest block count that bounds tile size and keeps all cores busy.

    The count is kept low because the rows are replicated once per block.
    """
    group_sizes = cells.groupBy(*by).count()
    max_group_size, num_groups = group_sizes.agg(
        expr("coalesce(max(count), 0)"), count("*")
    ).first()
    num_cores = cells.sparkSession.sparkContext.defaultParallelism
    target_blocks = math.ceil(
        math.sqrt(2 * TILES_PER_CORE * num_cores / max(num_groups, 1))
    )
    return max(
        1,
        min(target_blocks, max_group_size // MIN_BLOCK_SIZE),
        math.ceil(max_group_size / MAX_BLOCK_SIZE),
    )


def _tile_totals(by: Sequence[str], label: str) -> Callable[[pa.Table], pa.Table]:
    """Build an Arrow UDF that emits, for each block in a tile, a row per cluster of the other block.

    ``least`` and ``most`` hold lower and upper bounds on each cell's total distance to that cluster;
    ``most`` is empty when they are equal. Only diagonal tiles (a block paired with itself) include
    each ``cell`` ID and its ``weight`` in the cluster.
    """
    axes = list(AXES)
    key_cols = [*by, "block", "cell"]
    double_list_type = pa.list_(pa.float64())

    def compute_totals(tile: pa.Table) -> pa.Table:
        clusters = pc.unique(pc.list_flatten(tile[label]))

        def unpack_block(row_index: int) -> kernels.CellBlock:
            arrays = {
                name: tile[name][row_index].values
                for name in (label, "weight", "scatter", *axes)
            }
            codes = np.asarray(pc.index_in(arrays[label], clusters))
            weights = np.zeros((len(codes), len(clusters)))
            weights[np.arange(len(codes)), codes] = arrays["weight"]
            coordinates = np.array([arrays[axis] for axis in axes])
            return kernels.CellBlock(
                coordinates, weights, np.asarray(arrays["scatter"])
            )

        block_order = np.argsort(tile["block"].to_numpy())
        blocks = [unpack_block(row_index) for row_index in block_order]
        left, right = blocks[0], blocks[-1]
        lower_bounds = upper_bounds = kernels.distance_sums(left, right)
        if has_variance := left.blur.any() or right.blur.any():
            zero_variance_blocks = [
                block._replace(blur=0 * block.blur) for block in blocks
            ]
            lower_bounds = kernels.distance_sums(
                zero_variance_blocks[0], zero_variance_blocks[-1]
            )

        def pack_totals(block_index: int) -> pa.Table:
            sizes = blocks[-1 - block_index].weights.sum(axis=0)
            cluster_indices = np.flatnonzero(sizes)

            def to_list_array(
                values: np.ndarray, include_values: bool = True
            ) -> pa.Array:
                return pa.array(
                    [values[:, n] if include_values else [] for n in cluster_indices],
                    double_list_type,
                )

            return pa.table(
                {
                    name: pa.repeat(
                        tile[name][block_order[block_index]], len(cluster_indices)
                    )
                    for name in key_cols
                }
                | {
                    "other": clusters.take(cluster_indices),
                    "size": sizes[cluster_indices],
                    "weight": to_list_array(left.weights, left is right),
                    "least": to_list_array(lower_bounds[block_index]),
                    "most": to_list_array(upper_bounds[block_index], has_variance),
                }
            )

        return pa.concat_tables(map(pack_totals, range(len(blocks))))

    return compute_totals
