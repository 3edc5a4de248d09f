"""Score and refit from the published profiles so that profile names keep their meaning."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import array_min, col, count, expr, get, lag, lit, sqrt
from pyspark.sql.types import ArrayType

from wardlens.errors import ClusteringError
from wardlens.operators.clustering.space import (
    AXES,
    Scaler,
    mean_vector,
    total_variance,
    argmin,
    squared_distances,
    literal_vector,
)
from wardlens.operators.frames import with_pushdown_barrier
from wardlens.runtime.workspace import local_table
from wardlens.schemas import DOUBLE, LONG, STRING, struct_of

MAX_PROFILES = 64
MAX_PASSES = 300

_MODEL_SCHEMA = struct_of(
    feature_means=ArrayType(DOUBLE),
    feature_deviations=ArrayType(DOUBLE),
    profile_names=ArrayType(STRING),
    profile_centres=ArrayType(ArrayType(DOUBLE)),
    profile_sizes=ArrayType(LONG),
    profile_scatters=ArrayType(DOUBLE),
)


@dataclass(frozen=True)
class Centres:
    """The mean, size and scatter (total variance) of each profile, in the order of ``names``."""

    names: Sequence[str]
    means: Sequence[Sequence[float]]
    sizes: Sequence[int]
    scatters: Sequence[float]

    @classmethod
    def of(cls, points: DataFrame) -> "Centres":
        """Compute profile statistics from the points with a non-null ``cluster_name``."""
        profiles = (
            points.where("cluster_name IS NOT NULL")
            .groupBy("cluster_name")
            .agg(mean_vector(AXES), count("*"), total_variance())
            .take(MAX_PROFILES + 1)
        )
        if len(profiles) > MAX_PROFILES:
            raise ClusteringError(f"The labels name more than {MAX_PROFILES} profiles")
        return cls(*zip(*sorted(profiles))) if profiles else cls((), (), (), ())

    def measure(self, points: DataFrame, output_col: str = "squared") -> DataFrame:
        """Add the array of squared distances from each point to the centres."""
        centres = literal_vector(chain(*self.means))
        distances = squared_distances("centres", len(self.names))
        distances_df = with_pushdown_barrier(
            points.withColumn("centres", centres), **{output_col: distances}
        )
        return distances_df.drop("centres")

    def nearest(self, points: DataFrame) -> DataFrame:
        """Set ``cluster_name``, ``distance`` and ``runner_up``. Ties go to the first name."""
        mask_nearest_sql = (
            "transform(squared, (distance, n) -> if(n = nearest, NULL, distance))"
        )
        return (
            self.measure(points)
            .withColumn("nearest", argmin("squared"))
            .withColumn("rest", expr(mask_nearest_sql))
            .withColumns(
                {
                    "cluster_name": self._name(col("nearest")),
                    "distance": sqrt(array_min("squared")),
                    "runner_up": self._name(argmin("rest")),
                }
            )
            .drop("squared", "nearest", "rest")
        )

    def _name(self, index: Column) -> Column:
        return get(lit(list(self.names)).cast("array<string>"), index)


@dataclass(frozen=True)
class ProfileModel:
    """The scaler and centres needed to assign a row of metrics to its nearest published profile."""

    scaler: Scaler
    centres: Centres

    @classmethod
    def learn(cls, metrics_df: DataFrame, labels: DataFrame) -> "ProfileModel":
        """Fit the scaler on all rows with complete features, and the centres on the labelled ones."""
        scaler = Scaler.fit(metrics_df)
        return cls(
            scaler, Centres.of(scaler.points(metrics_df).join(labels, "entity_id"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileModel":
        means, deviations, *profile_fields = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        )
        return cls(Scaler(means, deviations), Centres(*profile_fields))

    def save(self, spark: SparkSession, path: str) -> None:
        row = (*vars(self.scaler).values(), *vars(self.centres).values())
        local_table(spark, [row], _MODEL_SCHEMA).write.parquet(path, mode="overwrite")

    def score(self, metrics_df: DataFrame) -> DataFrame:
        """Return the rows with complete features, each assigned to its nearest profile."""
        return self.centres.nearest(self.scaler.points(metrics_df))


def refit_centres(points: DataFrame, max_passes: int = MAX_PASSES) -> Centres:
    """Run Lloyd's algorithm from the published centres until no point is reassigned.

    Each pass is one aggregation over all points, which returns a row per profile.
    """
    centres, prev_centres = Centres.of(points), None
    for _ in range(max_passes if centres.names else 0):
        distances_df = (prev_centres or centres).measure(
            centres.measure(points), "squared_before"
        )
        assignments = distances_df.select(
            argmin("squared").alias("side"),
            argmin("squared_before").alias("was"),
            *AXES,
        )
        clusters = assignments.groupBy("side").agg(
            mean_vector(AXES), expr("count_if(side <> was)")
        )
        means, total_reassigned = list(centres.means), 0
        for cluster_id, mean, num_reassigned in clusters.collect():
            means[cluster_id] = mean
            total_reassigned += num_reassigned
        if prev_centres and not total_reassigned:
            break
        centres, prev_centres = replace(centres, means=means), centres
    return centres


def count_profile_transitions(annual_df: DataFrame, model: ProfileModel) -> DataFrame:
    """Count entities by their profiles in two consecutive years, both with twelve valid months."""
    entity_window = Window.partitionBy("entity_id").orderBy("ref_year")
    transitions = model.score(annual_df.where("valid_months = 12")).select(
        "ref_year",
        lag("ref_year").over(entity_window).alias("year_before"),
        lag("cluster_name").over(entity_window).alias("from_name"),
        col("cluster_name").alias("to_name"),
    )
    return (
        transitions.where("year_before = ref_year - 1 AND to_name IS NOT NULL")
        .groupBy("ref_year", "from_name", "to_name")
        .agg(count("*").alias("entities"))
    )
