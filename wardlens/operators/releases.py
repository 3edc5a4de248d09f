"""Process the release feed, in which individual figures are published, revised and redelivered.

A figure's current version is the most recently published one, with ties broken by the highest
release ID. That maximum is unaffected by duplicates or arrival order, which makes every merge
here idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    datediff,
    expr,
    floor,
    isnotnull,
    isnull,
    struct,
)

from wardlens import schemas
from wardlens.functions import periods
from wardlens.functions.indicators import with_indicators
from wardlens.operators.completeness import flag_against_median, with_entity_median
from wardlens.operators.frames import join_as_structs
from wardlens.vocabulary import (
    ENTITY_MONTH_KEY,
    METRICS,
    MONTH_COLUMNS,
    SUSPECT_THRESHOLD,
)

FIGURE_KEY = (*ENTITY_MONTH_KEY, "metric")
VERSION_ORDER = ("published_at", "release_id")
LATE_AFTER_HOURS = 24
PUBLICATION_DAY_KEY = ("published_day", "state_code")
SUMMED_METRICS = {
    "admissions": "'admissions'",
    "bed_days": "'bed_days'",
    "amount": "'amount'",
    "beds_public": "'ward_public', 'icu_public'",
}

_MERGE_FILTERS = {
    "full": "side = 'old' OR old IS NULL",
    "left": "side = 'old'",
    "right": "(side = 'old' OR old IS NULL) AND new IS NOT NULL",
    "inner": "side = 'old' AND new IS NOT NULL",
}


def filter_known_releases(releases: DataFrame) -> DataFrame:
    return releases.where(col("metric").isin(*METRICS))


def filter_unknown_releases(releases: DataFrame) -> DataFrame:
    """Return the distinct releases with an unrecognized (misspelled or new) metric."""
    return releases.where(~col("metric").isin(*METRICS)).distinct()


def get_latest_versions(releases: DataFrame) -> DataFrame:
    """Return the latest release for each figure of a known metric, even if its value is null."""
    other_cols = [
        name for name in releases.columns if name not in (*FIGURE_KEY, *VERSION_ORDER)
    ]
    return (
        filter_known_releases(releases)
        .groupBy(*FIGURE_KEY)
        .agg(F.max(struct(*VERSION_ORDER, *other_cols)).alias("edition"))
        .select(*FIGURE_KEY, "edition.*")
    )


def filter_newer_versions(releases: DataFrame, current: DataFrame) -> DataFrame:
    """Return the latest releases that add to or supersede ``current``; ``revises`` marks updates."""
    version = struct(*VERSION_ORDER)
    existing = current.join(releases, list(FIGURE_KEY), "left_semi").select(
        *FIGURE_KEY, version.alias("held")
    )
    candidates = get_latest_versions(releases).join(existing, list(FIGURE_KEY), "left")
    newer_versions = candidates.where(isnull("held") | (version > col("held")))
    return newer_versions.withColumn("revises", isnotnull("held")).drop("held")


def pivot_versions_by_month(releases: DataFrame, *extra_cols: str) -> DataFrame:
    """Pivot each metric's latest version to one row per entity and month in a single aggregation.

    Each version is a struct, which is null if the metric was never sent. This distinguishes it
    from a figure that was published with a null value.
    """
    version_sql = f"struct({', '.join([*VERSION_ORDER, 'metric_value', *extra_cols])})"
    return (
        filter_known_releases(releases)
        .groupBy(*ENTITY_MONTH_KEY)
        .agg(
            *(
                expr(f"max({version_sql}) FILTER (WHERE metric = '{m}') AS {m}")
                for m in METRICS
            )
        )
    )


def pivot_releases(releases: DataFrame) -> DataFrame:
    """Pivot the feed to a wide table of current values, with the number of metrics sent."""
    metric_count_sql = " + ".join(f"int({metric} IS NOT NULL)" for metric in METRICS)
    return pivot_versions_by_month(releases).selectExpr(
        *ENTITY_MONTH_KEY,
        *(f"{_typed_value(metric, metric)} AS {metric}" for metric in METRICS),
        f"{metric_count_sql} AS metrics_sent",
    )


def upsert_releases(
    months: DataFrame,
    releases: DataFrame,
    how: str = "full",
    partitions: int | None = None,
) -> DataFrame:
    """Upsert releases into deduplicated panel months, updating each metric independently.

    An inserted month takes its name and state from the version with the highest release ID.
    ``outcome`` is 'inserted', 'updated' if any metric changed, or otherwise 'unchanged'. With
    ``how='right'``, only months that have a release are returned. Extra columns are passed through.
    Input already partitioned into ``partitions`` by entity keeps that partitioning without a shuffle.
    """
    label_cols = ("entity_name", "state_code")
    label_structs = (
        f"struct({', '.join(f'{m}.{f}' for f in ('release_id', *label_cols))})"
        for m in METRICS
    )
    pivoted = pivot_versions_by_month(releases, *label_cols).selectExpr(
        "*", f"greatest({', '.join(label_structs)}) top"
    )
    merge_exprs = {
        m: f"if(new.{m} IS NULL, old.{m}, {_typed_value(m, f'new.{m}')})"
        for m in METRICS
    }
    is_unchanged = " AND ".join(
        f"{value} <=> old.{metric}" for metric, value in merge_exprs.items()
    )
    value_exprs = (
        f"if({m} IS NULL, NULL, struct({m}.metric_value)) AS {m}" for m in METRICS
    )
    updates = pivoted.selectExpr(*ENTITY_MONTH_KEY, *value_exprs, "top")
    joined = join_as_structs(ENTITY_MONTH_KEY, partitions, old=months, new=updates)
    return joined.where(_MERGE_FILTERS[how]).selectExpr(
        *ENTITY_MONTH_KEY,
        *(
            f"if(old IS NULL, new.top.{label}, old.{label}) AS {label}"
            for label in label_cols
        ),
        *(f"{value} AS {metric}" for metric, value in merge_exprs.items()),
        *(f"old.{name}" for name in months.drop(*schemas.MONTHLY_PANEL.names).columns),
        f"CASE WHEN old IS NULL THEN 'inserted' WHEN {is_unchanged} THEN 'unchanged'"
        " ELSE 'updated' END AS outcome",
    )


def state_month_sums(versions: DataFrame) -> DataFrame:
    """Compute exact sums and counts per state and month that support incremental updates."""
    agg_exprs = (
        f"coalesce({agg_func}(metric_value) FILTER (WHERE metric IN ({metrics})), 0) AS {name}{suffix}"
        for name, metrics in SUMMED_METRICS.items()
        for agg_func, suffix in (("sum", ""), ("count", "_values"))
    )
    entity_count = count_distinct("entity_id").alias("entities")
    return versions.groupBy("state_code", *MONTH_COLUMNS).agg(
        entity_count, *map(expr, agg_exprs)
    )


def update_running_sums(
    sums: DataFrame, old_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Update running sums, given all versions of the affected entity-months before and after."""
    sum_cols = sums.drop("state_code", *MONTH_COLUMNS).columns
    retractions = state_month_sums(old_versions).withColumns(
        {name: -col(name) for name in sum_cols}
    )
    unioned = sums.unionByName(retractions).unionByName(state_month_sums(new_versions))
    updated = unioned.groupBy("state_code", *MONTH_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return updated.where("entities > 0")


def state_month_totals(sums: DataFrame) -> DataFrame:
    """Compute totals and key ratios per state and month. A flow metric with no values is null."""
    totals = sums.selectExpr(
        "state_code",
        *MONTH_COLUMNS,
        "entities",
        "if(admissions_values > 0, double(admissions), NULL) AS admissions",
        "if(bed_days_values > 0, double(bed_days), NULL) AS bed_days",
        "if(amount_values > 0, amount, NULL) AS amount",
        "double(beds_public) AS beds_public",
    )
    ratio_cols = ("occupancy_pct", "avg_stay", "avg_cost")
    period_totals = totals.withColumns(
        {"period": periods.period(), "days_in_month": periods.days_in_month()}
    )
    return with_indicators(period_totals, "days_in_month", ratio_cols).select(
        "state_code",
        "period",
        *totals.drop("state_code", *MONTH_COLUMNS).columns,
        *ratio_cols,
    )


def build_suspect_alerts(
    baseline: DataFrame, versions: DataFrame, threshold: float = SUSPECT_THRESHOLD
) -> DataFrame:
    """Return the months that are suspect in the deduplicated ``baseline`` or after revisions.

    ``versions`` holds the current admissions figures. A revision shifts its entity's median, so
    it can also raise or clear alerts for other months.
    """
    original = baseline.selectExpr(*ENTITY_MONTH_KEY, "admissions", "true AS in_panel")
    revisions = versions.selectExpr(
        *ENTITY_MONTH_KEY, "metric_value", "true AS revised"
    )
    # Both sides have one row per month, so the merge and the medians share one shuffle by entity.
    months = (
        original.unionByName(revisions, allowMissingColumns=True)
        .repartition("entity_id")
        .groupBy(*ENTITY_MONTH_KEY)
        .agg(
            *(
                F.max(c).alias(c)
                for c in ("admissions", "in_panel", "metric_value", "revised")
            )
        )
    )
    revised = flag_against_median(with_entity_median(months), threshold).withColumns(
        {
            "was_suspect": expr("suspect AND in_panel IS NOT NULL"),
            "admissions": expr("if(revised, double(metric_value), admissions)"),
        }
    )
    return (
        flag_against_median(with_entity_median(revised), threshold)
        .where("was_suspect OR suspect")
        .withColumn("period", periods.period())
        .select(
            "entity_id",
            "period",
            "admissions",
            "median_ratio",
            "was_suspect",
            "suspect",
        )
    )


def compute_arrival_delays(releases: DataFrame) -> DataFrame:
    """Compute each distinct release's arrival delay and its lag behind the reporting month."""
    delay = col("received_at") - col("published_at")
    published_day = col("published_at").cast("date")
    return releases.select(
        "release_id",
        published_day.alias("published_day"),
        "state_code",
        (delay > expr(f"INTERVAL {LATE_AFTER_HOURS} HOURS")).alias("late"),
        floor(delay.cast("decimal(20, 6)")).cast("bigint").alias("delay_seconds"),
        datediff(published_day, periods.month_end()).alias("lag_days"),
    ).distinct()


def add_arrivals(counts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add new arrivals to the running counts per publication day and state."""
    increments = arrivals.selectExpr(
        *PUBLICATION_DAY_KEY,
        "1L AS releases",
        "bigint(late) AS late_releases",
        "delay_seconds AS max_delay_seconds",
        "bigint(lag_days) AS total_lag_days",
    )
    return (
        counts.unionByName(increments)
        .groupBy(*PUBLICATION_DAY_KEY)
        .agg(
            F.sum("releases").alias("releases"),
            F.sum("late_releases").alias("late_releases"),
            F.max("max_delay_seconds").alias("max_delay_seconds"),
            F.sum("total_lag_days").alias("total_lag_days"),
        )
    )


def _typed_value(metric: str, version_col: str) -> str:
    """Return SQL that casts a version's value to the metric's type in the panel schema."""
    data_type = schemas.METRIC_COLUMNS[metric].dataType
    return f"CAST({version_col}.metric_value AS {data_type.simpleString()})"
