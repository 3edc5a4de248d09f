"""Feature standardization and distance expressions for clustering."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from wardlens.operators.frames import group_by_with_empty_groups
from wardlens.runtime.workspace import prepare_lookup
from wardlens.vocabulary import FEATURE_COLUMNS, PROFILE_METRICS

AXES = tuple(f"z_{feature}" for feature in FEATURE_COLUMNS)
"""The columns that hold a point's scaled coordinates."""

MAX_UNROLLED_CENTRES = 8


def has_all_features() -> Column:
    """Return a predicate that is true when every clustering feature is non-null."""
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in FEATURE_COLUMNS))


def mean_of(column: str) -> str:
    """Return SQL for an aggregate mean that avoids floating-point error on a constant column."""
    return f"if(min({column}) = max({column}), min({column}), avg({column}))"


def variance_of(column: str) -> str:
    """Return SQL for an aggregate population variance that is exactly zero for a constant column."""
    return f"if(min({column}) = max({column}), 0, var_pop({column}))"


def mean_vector(columns: Sequence[str]) -> Column:
    return _array(map(mean_of, columns))


def deviation_vector(columns: Sequence[str]) -> Column:
    return _array(f"sqrt({variance_of(column)})" for column in columns)


def total_variance() -> Column:
    """Return the aggregate mean squared distance of points from their centroid."""
    return expr(" + ".join(map(variance_of, AXES)))


@dataclass(frozen=True)
class Scaler:
    """Feature means and population standard deviations, fitted once and reusable on other data."""

    means: Sequence[float | None]
    deviations: Sequence[float | None]

    @classmethod
    def fit(cls, metrics_df: DataFrame) -> "Scaler":
        valid_df = metrics_df.where(has_all_features())
        return cls(
            *valid_df.agg(
                mean_vector(FEATURE_COLUMNS), deviation_vector(FEATURE_COLUMNS)
            ).first()
        )

    def scale(self, metrics_df: DataFrame) -> DataFrame:
        """Add scaled coordinates to every row. They are not meaningful if any feature is missing."""
        moments = {
            "means": literal_vector(self.means),
            "deviations": literal_vector(self.deviations),
        }
        return _with_scaled_features(metrics_df.withColumns(moments))

    def points(self, metrics_df: DataFrame) -> DataFrame:
        """Filter to rows with complete features and add their scaled coordinates."""
        return self.scale(metrics_df.where(has_all_features()))


def standardize(metrics_df: DataFrame) -> DataFrame:
    """Drop rows with missing features and add each feature's z-score, or 0 if it is constant."""
    return Scaler.fit(metrics_df).points(metrics_df)


def standardize_by_group(metrics_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Like :func:`standardize`, but scale each group independently."""
    valid_df = metrics_df.where(has_all_features())
    moments = valid_df.groupBy(*by).agg(
        mean_vector(FEATURE_COLUMNS).alias("means"),
        deviation_vector(FEATURE_COLUMNS).alias("deviations"),
    )
    return _with_scaled_features(valid_df.join(prepare_lookup(moments), list(by)))


def correlations_with(metrics_df: DataFrame, target: str) -> DataFrame:
    """Compute the Pearson correlation of ``target`` with each other metric, over non-null pairs.

    The result is null if either column is constant or there are fewer than two pairs.
    """
    other_metrics = [name for name in PROFILE_METRICS if name != target]
    pairs = metrics_df.unpivot(target, other_metrics, "feature", "value").selectExpr(
        "feature",
        f"if({target} IS NOT NULL, value, NULL) AS x",
        f"if(value IS NOT NULL, {target}, NULL) AS y",
    )
    pearson_sql = "try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))"
    return group_by_with_empty_groups(pairs, "feature", other_metrics).agg(
        count("x").alias("pairs"),
        expr(
            f"if(min(x) < max(x) AND min(y) < max(y), {pearson_sql}, NULL) AS correlation"
        ),
    )


def literal_vector(values: Iterable[float | None]) -> Column:
    """Return a literal array of doubles."""
    return _array(
        "double(NULL)" if value is None else f"{float(value)!r}D" for value in values
    )


def squared_distances(centres_col: str, num_centres: int) -> Column:
    """Return an array of squared distances from a row's point to ``num_centres`` centres.

    ``centres_col`` holds their flattened coordinates; out-of-range centres give null distances.
    Small counts are unrolled to benefit from codegen. Larger ones would exceed JIT compiler limits.
    """

    def build_distance_sql(centre_index: int | str) -> str:
        return " + ".join(
            f"pow({axis} - get({centres_col}, {len(AXES)} * {centre_index} + {i}), 2)"
            for i, axis in enumerate(AXES)
        )

    if num_centres <= MAX_UNROLLED_CENTRES:
        return _array(map(build_distance_sql, range(num_centres))).cast("array<double>")
    return expr(
        f"transform(sequence(0, {num_centres - 1}), n -> {build_distance_sql('n')})"
    )


def argmin(array_col: str) -> Column:
    """Return the zero-based index of the first minimum in an array column."""
    return expr(f"int(array_position({array_col}, array_min({array_col}))) - 1")


def _array(elements: Iterable[str]) -> Column:
    return expr(f"array({', '.join(elements)})")


def _with_scaled_features(df: DataFrame) -> DataFrame:
    scaled_exprs = (
        f"if(deviations[{i}] = 0, 0, ({feature} - means[{i}]) / deviations[{i}]) AS {axis}"
        for i, (feature, axis) in enumerate(zip(FEATURE_COLUMNS, AXES))
    )
    return df.selectExpr("*", *scaled_exprs).drop("means", "deviations")
