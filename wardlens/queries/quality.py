"""Data quality queries for the panel and its derived metrics."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import checks, completeness, names, rollup
from wardlens.runtime.workspace import new_shared_path
from wardlens.sinks.parquet import write_table
from wardlens.sources.tables import read_table


def check_published_ratio(
    spark: SparkSession,
    data_dir: str,
    allowed_gap: float = checks.ALLOWED_STAY_GAP_DAYS,
) -> DataFrame:
    """Return the months whose recomputed average stay does not match the published value."""
    return checks.stay_disagreements(_read_panel(spark, data_dir), allowed_gap)


def check_year_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entities whose closed year is incomplete, with their missing months."""
    return completeness.find_incomplete_years(_read_panel(spark, data_dir))


def reconcile_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the four headline KPIs across the batch job, SQL and dashboard."""
    return checks.reconcile_headlines(_read_panel(spark, data_dir))


def ratio_aggregation_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the yearly error from averaging occupancy rates instead of dividing totals."""
    return checks.occupancy_averaging_gap(_read_panel(spark, data_dir))


def validate_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the months that violate consistency rules, and quarantine the full rows."""
    path = f"{output_dir or new_shared_path(spark, 'validation')}/quarantined_months"
    quarantined = write_table(
        checks.rule_violations(_read_panel(spark, data_dir)), path
    )
    return quarantined.select("entity_id", "period", "rule")


def period_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reporting completeness by state and month to show which periods are final."""
    return completeness.completeness_by_state(_read_panel(spark, data_dir))


def suspect_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sensitivity of national metrics to the incomplete-month threshold."""
    return rollup.sweep_thresholds(_read_panel(spark, data_dir))


def normalize_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each registered name to a match key and count the entities that share it."""
    return names.count_shared_name_keys(read_table(spark, data_dir, "entity_registry"))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities with multiple name spellings, which would split their annual rows."""
    registry = read_table(spark, data_dir, "entity_registry")
    return names.find_spelling_variants(_read_panel(spark, data_dir), registry)


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_panel")
