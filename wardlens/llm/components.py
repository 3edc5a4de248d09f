"""Connected components for graphs that may contain a giant component."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from wardlens.runtime.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges from ``node`` to a smaller ``parent`` until it is the component's minimum.

    Each iteration points a node at the minimum parent of its minimum parent, and links its other
    parents to that one (Liu and Tarjan, 2019), halving path lengths. Edges are only grouped by a
    minimum with map-side partial aggregation, so no task collects a whole component.
    """
    edges = materialize(edges.distinct())
    while True:
        min_parents_df = materialize(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        )
        joined_df = edges.join(min_parents_df, "node").join(
            min_parents_df.toDF("parent", "above"), "parent", "left"
        )
        src = when(col("parent") == col("least"), col("node")).otherwise(col("least"))
        dst = coalesce("above", "parent")
        changed = (col("parent") != col("least")) | col("above").isNotNull()
        endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("parent")
        grouped_edges = joined_df.where(src != dst).groupBy(*endpoints)
        updated_df = materialize(grouped_edges.agg(F.max(changed).alias("moved")))
        edges = updated_df.drop("moved")
        if updated_df.where("moved").isEmpty():
            return edges


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union pairs in place within a task. ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
