"""Assign profile names to clusters and summarize their members."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_last,
    avg,
    col,
    collect_list,
    count,
    expr,
    get,
    inline,
    sort_array,
    struct,
    when,
)

from wardlens.operators.ordering import with_position
from wardlens.runtime.workspace import prepare_lookup
from wardlens.vocabulary import (
    FEATURE_COLUMNS,
    HIGH_PRESSURE,
    LOW_TURNOVER,
    PROFILE_METRICS,
    SPARE_CAPACITY,
)

PROFILE_COUNT = 3
MEMBERS_PER_PAGE = 1_000


def feature_means(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each cluster's size and the means of its unscaled features."""
    means = (avg(feature).alias(feature) for feature in FEATURE_COLUMNS)
    return df.groupBy(*by).agg(count("*").alias("entities"), *means)


def with_profile_name(
    means: DataFrame, cluster_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a ``profile`` column that labels each group's three clusters by their feature means.

    The cluster with the most admissions per bed is high pressure. Of the other two, the one with
    the longer average stay is low turnover and the other is spare capacity. Ties go to the lowest
    value of ``cluster_col``.
    """

    def rank_clusters_by(feature: str) -> Column:
        return sort_array(collect_list(struct(-col(feature), cluster_col)))[cluster_col]

    busiest_cluster = get(rank_clusters_by("admissions_per_bed"), 0)
    groups = means.groupBy(*by).agg(
        collect_list(struct(*means.columns)).alias("clusters"),
        busiest_cluster.alias("busiest"),
        get(array_remove(rank_clusters_by("avg_stay"), busiest_cluster), 0).alias(
            "slowest"
        ),
    )
    profile_name = (
        when(col(cluster_col) == col("busiest"), HIGH_PRESSURE)
        .when(col(cluster_col) == col("slowest"), LOW_TURNOVER)
        .otherwise(SPARE_CAPACITY)
    )
    clusters = groups.select("busiest", "slowest", inline("clusters"))
    return clusters.select(*means.columns, profile_name.alias("profile"))


def with_cluster_name(
    assignments: DataFrame, k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster_name``: a pressure profile when k is 3, otherwise 'Cluster <id>'."""
    if k != PROFILE_COUNT:
        return assignments.withColumn("cluster_name", expr("'Cluster ' || cluster_id"))
    join_keys = [*by, "k", "cluster_id"]
    means = feature_means(assignments.where("cluster_id IS NOT NULL"), join_keys)
    profiles = with_profile_name(means, "cluster_id", [*by, "k"])
    return assignments.join(
        prepare_lookup(profiles.selectExpr(*join_keys, "profile AS cluster_name")),
        join_keys,
        "left",
    )


def check_published_names(members: DataFrame) -> DataFrame:
    """Recompute each profile's name from its feature means and compare it with the published name."""
    means = feature_means(members.where("cluster_name IS NOT NULL"), ["cluster_name"])
    profiles = with_profile_name(means, "cluster_name").withColumnRenamed(
        "profile", "earned_name"
    )
    return profiles.withColumn("name_holds", col("earned_name") == col("cluster_name"))


def describe_profiles(members: DataFrame) -> DataFrame:
    """Return each profile's count of named members and unweighted metric means, to two decimals."""
    return (
        members.where("cluster_name IS NOT NULL")
        .groupBy("cluster_name")
        .agg(
            count("entity_name").alias("entities"),
            *(
                expr(f"bround(avg({metric}), 2) AS {metric}")
                for metric in PROFILE_METRICS
            ),
        )
    )


def listing_order() -> list[Column]:
    return [
        asc_nulls_last(name) for name in ("cluster_name", "entity_name", "entity_id")
    ]


def list_entities(members: DataFrame) -> DataFrame:
    """Return all entities with their profile metrics, numbered in profile and name order."""
    return with_position(members, listing_order()).select(
        "entity_id", "position", "cluster_name", "entity_name", *PROFILE_METRICS
    )


def member_pages(members: DataFrame, page_size: int = MEMBERS_PER_PAGE) -> DataFrame:
    """Return each profile's sorted, comma-separated member names in pages of at most ``page_size``.

    Page numbers follow the sort order. Pagination bounds row size regardless of profile size.
    """
    named_members = members.select("cluster_name", "entity_name", "entity_id").dropna()
    return (
        with_position(named_members, listing_order())
        .groupBy("cluster_name", expr(f"(position - 1) DIV {page_size:d} + 1 AS page"))
        .agg(
            count("*").alias("entities"),
            expr("array_join(sort_array(collect_list(entity_name)), ', ') AS members"),
        )
    )


def build_member_lists(
    members: DataFrame, page_size: int = MEMBERS_PER_PAGE
) -> DataFrame:
    """Concatenate each profile's sorted member names into a single string.

    The sort is distributed and only the resulting pages are concatenated. Strings are limited to
    2 GB, so use :func:`member_pages` for profiles with many millions of entities.
    """
    concat_sql = "array_join(sort_array(collect_list(struct(page, members))).members, ', ') AS members"
    return (
        member_pages(members, page_size)
        .groupBy("cluster_name")
        .agg(F.sum("entities").alias("entities"), expr(concat_sql))
    )
