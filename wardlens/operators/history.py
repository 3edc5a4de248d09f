"""Version history and point-in-time totals for the release feed."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    make_date,
    max_by,
    row_number,
)

from wardlens.functions import periods
from wardlens.functions.indicators import compute_indicator
from wardlens.operators.ordering import with_position
from wardlens.operators.releases import FIGURE_KEY, filter_known_releases
from wardlens.runtime.workspace import materialize_summary, prepare_lookup
from wardlens.vocabulary import ENTITY_MONTH_KEY, MONTH_COLUMNS

RELEASE_SKEW_THRESHOLD = 10_000
"""An entity with more releases than this is skewed and may not fit in a window partition."""

_AS_OF_METRICS = ("admissions", "bed_days", "amount")


def build_version_history(
    releases: DataFrame, crowded_above: int = RELEASE_SKEW_THRESHOLD
) -> DataFrame:
    """Build an SCD Type 2 history of each figure, with version numbers and validity intervals.

    A release that repeats the previous value does not create a new version.
    """
    known = filter_known_releases(releases)
    skewed_keys = materialize_summary(
        known.groupBy("entity_id").count().where(col("count") > crowded_above)
    )
    if skewed_keys.isEmpty():
        versions = _versions_by_window(known)
    else:
        non_skewed = known.join(prepare_lookup(skewed_keys), "entity_id", "left_anti")
        skewed = known.join(prepare_lookup(skewed_keys), "entity_id", "left_semi")
        versions = _versions_by_window(non_skewed).unionByName(
            _versions_by_position(skewed)
        )
    return versions.select(
        "entity_id",
        periods.period().alias("period"),
        "metric",
        col("version").cast("int"),
        "release_id",
        "metric_value",
        col("published_at").alias("valid_from"),
        "valid_to",
        (col("metric_value") - col("value_before")).alias("revised_by"),
    )


def compute_as_of_totals(releases: DataFrame, year: int) -> DataFrame:
    """Compute each month's totals as of the first day of every month in ``year``.

    Releases are first reduced to the latest per entity, month and earliest cutoff that includes
    them. That leaves at most twelve rows to forward-fill, however often a figure was revised.
    """
    first_cutoff_sql = (
        f"greatest(1, (year(published_at) - {year:d}) * 12 + month(published_at) + 1)"
    )
    version_sql = "struct(published_at, release_id, metric_value)"
    latest_exprs = (
        f"max(if(metric = '{m}', {version_sql}, NULL)) AS {m}" for m in _AS_OF_METRICS
    )
    changes = (
        releases.where(col("metric").isin(*_AS_OF_METRICS))
        .where(f"published_at < TIMESTAMP_NTZ '{year:04d}-12-01 00:00:00'")
        .groupBy(*ENTITY_MONTH_KEY, expr(first_cutoff_sql).alias("cut_off"))
        .agg(*map(expr, latest_exprs))
    )
    window = Window.partitionBy(*ENTITY_MONTH_KEY).orderBy("cut_off")
    snapshots = changes.select(
        *MONTH_COLUMNS,
        "cut_off",
        lead("cut_off", default=13).over(window).alias("next_cut_off"),
        *(last(m, True).over(window)["metric_value"].alias(m) for m in _AS_OF_METRICS),
    )
    sum_exprs = [F.sum(metric).alias(metric) for metric in _AS_OF_METRICS]
    totals = (
        snapshots.groupBy(*MONTH_COLUMNS, "cut_off", "next_cut_off")
        .agg(count("*").alias("entities"), *sum_exprs)
        .withColumn("as_of_month", explode(expr("sequence(cut_off, next_cut_off - 1)")))
        .groupBy("as_of_month", *MONTH_COLUMNS)
        .agg(F.sum("entities").alias("entities"), *sum_exprs)
    )
    return totals.select(
        make_date(lit(year), "as_of_month", lit(1)).alias("as_of"),
        periods.period().alias("period"),
        "entities",
        col("admissions").cast("double"),
        col("bed_days").cast("double"),
        col("amount").cast("decimal(28, 2)"),
    ).withColumns({name: compute_indicator(name) for name in ("avg_stay", "avg_cost")})


def _deduplicate_releases(releases: DataFrame) -> DataFrame:
    """Keep the release with the highest ID for each figure and publication timestamp."""
    return releases.groupBy(*FIGURE_KEY, "published_at").agg(
        F.max("release_id").alias("release_id"),
        max_by("metric_value", "release_id").alias("metric_value"),
    )


def _versions_by_window(releases: DataFrame) -> DataFrame:
    """Build versions for non-skewed entities using window functions and a single shuffle."""
    deduplicated = _deduplicate_releases(releases.repartition(*FIGURE_KEY))
    window = Window.partitionBy(*FIGURE_KEY).orderBy("published_at")
    changes = deduplicated.withColumns(
        {
            "value_before": lag("metric_value").over(window),
            "n": row_number().over(window),
        }
    ).where("n = 1 OR NOT metric_value <=> value_before")
    return changes.drop("n").withColumns(
        {
            "version": row_number().over(window),
            "valid_to": lead("published_at").over(window),
        }
    )


def _versions_by_position(releases: DataFrame) -> DataFrame:
    """Build the same versions without a window: number all rows, then self-join adjacent rows."""
    sort_cols = [*FIGURE_KEY, "published_at"]
    join_keys = [*FIGURE_KEY, "n"]
    numbered = with_position(_deduplicate_releases(releases), sort_cols, "n")
    previous_releases = numbered.selectExpr(
        *FIGURE_KEY, "n + 1 AS n", "metric_value AS value_before", "true AS follows"
    )
    changes = numbered.join(previous_releases, join_keys, "left").where(
        "follows IS NULL OR NOT metric_value <=> value_before"
    )
    renumbered = with_position(changes.drop("n"), sort_cols, "n")
    first_versions = renumbered.where("follows IS NULL").selectExpr(
        *FIGURE_KEY, "n AS first_n"
    )
    next_versions = renumbered.selectExpr(
        *FIGURE_KEY, "n - 1 AS n", "published_at AS valid_to"
    )
    return (
        renumbered.join(next_versions, join_keys, "left")
        .join(prepare_lookup(first_versions), list(FIGURE_KEY))
        .withColumn("version", expr("n - first_n + 1"))
        .drop("n", "first_n", "follows")
    )
