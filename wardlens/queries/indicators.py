"""Queries that derive monthly, annual and national indicators from the panel."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions import periods
from wardlens.functions.indicators import with_capacity
from wardlens.operators import comparisons, completeness, fact, mart, population, rollup
from wardlens.runtime.workspace import new_shared_path, materialize
from wardlens.sinks.locale_csv import write_locale_csv
from wardlens.sources.locale_csv import read_raw_records
from wardlens.sources.tables import read_table, read_tables
from wardlens.vocabulary import (
    CLOSED_YEAR,
    ENTITY_COLUMNS,
    ENTITY_MONTH_KEY,
    SUSPECT_THRESHOLD,
)

_PANEL_ORDER = ("entity_id", "period")


def flag_incomplete_periods(
    spark: SparkSession, data_dir: str, threshold: float = SUSPECT_THRESHOLD
) -> DataFrame:
    """Compare each month to its entity's median admissions and flag those that look incomplete."""
    panel = _read_panel(spark, data_dir).select(*ENTITY_MONTH_KEY, "admissions")
    flagged = completeness.flag_months(panel, threshold).withColumn(
        "period", periods.period()
    )
    return flagged.select(
        "entity_id",
        "period",
        "admissions",
        "median_admissions",
        "median_ratio",
        "suspect",
    )


def suspect_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all years' suspect months and their supporting metrics as CSV, and return them."""
    output_dir = output_dir or new_shared_path(spark, "suspects")
    panel = _read_panel(spark, data_dir).select(
        *ENTITY_MONTH_KEY, "entity_name", "admissions"
    )
    suspect_months = materialize(
        completeness.suspect_months(completeness.flag_months(panel))
    )
    write_locale_csv(suspect_months, f"{output_dir}/suspect_months", _PANEL_ORDER)
    return suspect_months


def attach_latest_population(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each month to its entity's population from the latest year with estimates."""
    panel, estimates = _read_panel_and_population(spark, data_dir)
    months = completeness.deduplicate_months(panel.select(*ENTITY_MONTH_KEY))
    return population.attach_population(months, estimates).select(
        "entity_id",
        periods.period().alias("period"),
        population.latest_population_year(estimates).alias("population_year"),
        "population",
    )


def monthly_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly fact with population, completeness flag, bed totals and nine indicators."""
    return fact.monthly_fact(*_read_panel_and_population(spark, data_dir))


def annual_indicators(
    spark: SparkSession, data_dir: str, year: int = CLOSED_YEAR
) -> DataFrame:
    """Aggregate the year's valid months per entity: sum flows, average beds, recompute ratios."""
    return rollup.build_annual_table(*_read_panel_and_population(spark, data_dir), year)


def rank_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the annual table by admissions in descending order."""
    return rollup.rank_by_admissions(
        rollup.build_annual_table(_read_panel(spark, data_dir), None)
    )


def national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the closed year into a single row of network-wide KPIs."""
    return rollup.network_totals(annual_indicators(spark, data_dir))


def region_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the closed year per region, using the same rules as the national KPIs."""
    registry = read_table(spark, data_dir, "entity_registry")
    return rollup.region_totals(annual_indicators(spark, data_dir), registry)


def indicator_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the extremes of occupancy, cost and bed supply, which the national mean hides."""
    return rollup.find_indicator_extremes(annual_indicators(spark, data_dir))


def occupancy_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each entity's occupancy deviation to demand, length of stay or bed supply."""
    return comparisons.decompose_occupancy(annual_indicators(spark, data_dir))


def open_year_comparison(
    spark: SparkSession, data_dir: str, year: int = CLOSED_YEAR
) -> DataFrame:
    """Compare the open year to the closed year over the same entities and valid months."""
    return comparisons.compare_year_on_year(_read_panel(spark, data_dir), year)


def export_locale_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export months with suspect flags as sorted CSV for spreadsheets; read back raw records."""
    path = f"{output_dir or new_shared_path(spark, 'export')}/flagged_months"
    flagged = completeness.flag_months(_read_panel(spark, data_dir).drop("state_code"))
    months = flagged.select(
        *ENTITY_COLUMNS,
        periods.period().alias("period"),
        "admissions",
        "bed_days",
        "amount",
        "suspect",
    )
    write_locale_csv(months, path, _PANEL_ORDER)
    return read_raw_records(spark, path)


def sql_headline_kpis(
    spark: SparkSession, data_dir: str, year: int = CLOSED_YEAR
) -> DataFrame:
    """Run the warehouse's validation query on the deduplicated monthly panel."""
    panel = _read_panel(spark, data_dir).drop("entity_name", "state_code")
    return mart.headline_figures(
        with_capacity(completeness.deduplicate_months(panel)), year
    )


def mart_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register annual indicators and profiles as ``mart_view``, with readable column names."""
    labels = read_table(spark, data_dir, "cluster_labels")
    return mart.define_session_mart(annual_indicators(spark, data_dir), labels)


def _read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_panel")


def _read_panel_and_population(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "monthly_panel", "population_estimates")
