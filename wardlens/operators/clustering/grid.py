"""Aggregation of any number of points into a bounded number of weighted grid cells.

Every point contributes to a cell through a standard aggregation, using the finest grid that fits
the cell budget. Cells do not determine results on their own: k-means uses them only to initialise
its centres, and mean silhouette estimation refines the grid until its error is small enough.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    explode,
    expr,
    lit,
    when,
)

from wardlens.operators.clustering.space import (
    AXES,
    mean_of,
    total_variance,
    literal_vector,
)
from wardlens.runtime.workspace import materialize_summary, prepare_lookup

CELL_BUDGET = 8_000

# Cells per unit of asinh(coordinate). That scale widens cells towards the outliers and keeps
# standardised data within 15 units of zero, so the coarsest grid never has over 9**4 cells.
# Fine grids are needed only for dense points. The exact one distinguishes individual doubles.
DEFAULT_RESOLUTIONS = (0.25, 0.5, *(2 ** (step / 3) for step in range(10)))
FINE_RESOLUTIONS = tuple(2 ** (step / 2) for step in range(7, 104))
EXACT_RESOLUTION = 2.0**52

_ASINH_AXES = {f"warped_{axis}": f"asinh({axis})" for axis in AXES}
_CELL_ID_EXPR = f"xxhash64({', '.join(f'rint({axis} * resolution)' for axis in _ASINH_AXES)}) AS cell"


def with_cell(
    points: DataFrame, by: Sequence[str] = (), budget: int = CELL_BUDGET
) -> DataFrame:
    """Add the id of each point's ``cell``. A group gets at most about ``budget`` cells."""
    scaled_df = points.withColumns(
        {name: expr(sql) for name, sql in _ASINH_AXES.items()}
    )
    resolutions_df = _select_grid_resolutions(
        scaled_df, by, budget, DEFAULT_RESOLUTIONS
    )
    if not resolutions_df.where(col("resolution") == DEFAULT_RESOLUTIONS[-1]).isEmpty():
        resolutions_df = _select_grid_resolutions(
            scaled_df, by, budget, DEFAULT_RESOLUTIONS + FINE_RESOLUTIONS
        )
    if by:
        scaled_df = scaled_df.join(prepare_lookup(resolutions_df), list(by))
    else:
        scaled_df = scaled_df.withColumn(
            "resolution", lit(resolutions_df.first()["resolution"])
        )
    return scaled_df.selectExpr(*points.columns, _CELL_ID_EXPR)


def aggregate_cells(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per group and cell, with the centroid of its points.

    ``weight`` is the point count and ``scatter`` is the mean squared distance from the centroid.
    """
    return points.groupBy(*by, "cell").agg(
        count("*").alias("weight"),
        *(expr(mean_of(axis)).alias(axis) for axis in AXES),
        total_variance().alias("scatter"),
    )


def _select_grid_resolutions(
    scaled_df: DataFrame, by: Sequence[str], budget: int, resolutions: Sequence[float]
) -> DataFrame:
    """Select each group's finest resolution within budget, estimating cell counts in one pass."""
    eligible_resolution = when(col("cells") <= budget, col("resolution")).otherwise(
        resolutions[0]
    )
    return materialize_summary(
        scaled_df.withColumn(
            "resolution", explode(literal_vector([*resolutions, EXACT_RESOLUTION]))
        )
        .selectExpr(*by, "resolution", _CELL_ID_EXPR)
        .groupBy(*by, "resolution")
        .agg(approx_count_distinct("cell").alias("cells"))
        .groupBy(*by)
        .agg(F.max(eligible_resolution).alias("resolution"))
    )
