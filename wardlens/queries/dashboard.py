"""Queries for the dashboard's tables, cards and charts."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions import periods
from wardlens.functions.indicators import with_capacity
from wardlens.operators import dashboard, sketches
from wardlens.operators.checks import require_count
from wardlens.operators.completeness import deduplicate_months, flag_months
from wardlens.operators.dashboard import DEFAULT_SELECTION, Slicers
from wardlens.operators.population import attach_population
from wardlens.plans.dashboard import (
    EXTRACT,
    count_fact_rows,
    export_extract,
    import_extract,
)
from wardlens.runtime.parallel import run_concurrently
from wardlens.runtime.workspace import new_shared_path, materialize
from wardlens.sources.tables import read_table, read_tables
from wardlens.vocabulary import CLOSED_YEAR, HIGH_PRESSURE, LOW_TURNOVER

EXTRACT_INPUTS = (
    "monthly_panel",
    "population_estimates",
    "entity_registry",
    "cluster_labels",
)

EAST_PRESSURE_SELECTION = Slicers(
    regions=("Nordeste", "Sudeste"), clusters=(HIGH_PRESSURE, LOW_TURNOVER)
)
CARD_SELECTIONS = {
    "default": DEFAULT_SELECTION,
    "all_years": Slicers(closed_year=None),
    "region": Slicers(regions=("Sudeste",)),
    "region_and_cluster": Slicers(regions=("Sudeste",), clusters=(HIGH_PRESSURE,)),
}


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's base table and validate its row count against the monthly fact."""
    panel, *dimensions = read_tables(spark, data_dir, *EXTRACT_INPUTS)
    extract = materialize(dashboard.build_extract(panel, *dimensions))
    counts = run_concurrently(
        spark, found=extract.count, expected=lambda: count_fact_rows(panel)
    )
    require_count(**counts, what="The dashboard extract")
    return extract


def import_typed_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the extract as CSV and read it back with the dashboard's declared types."""
    output_dir = output_dir or new_shared_path(spark, "extract")
    extract = dashboard.build_extract(*read_tables(spark, data_dir, *EXTRACT_INPUTS))
    export_extract(extract, output_dir)
    return import_extract(spark, f"{output_dir}/{EXTRACT}", output_dir)


def slice_filters(
    spark: SparkSession, data_dir: str, slicers: Slicers = EAST_PRESSURE_SELECTION
) -> DataFrame:
    """Return the monthly rows that match ``slicers``.

    Defaults to eastern districts with a high-pressure or low-turnover profile.
    """
    panel, labels = read_tables(spark, data_dir, "monthly_panel", "cluster_labels")
    months = dashboard.prepare_profiled_months(panel, labels)
    return months.where(slicers.condition()).select(
        "entity_id",
        periods.period().alias("period"),
        "entity_name",
        "region",
        "cluster_name",
        "admissions",
        "bed_days",
        "amount",
    )


def measures_by_slicers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute ten measures for every combination of the year, region and profile slicers."""
    months = _with_profiles(
        _read_all_years(spark, data_dir).drop("entity_name"), data_dir
    )
    return dashboard.build_slicer_cube(_with_population(months, data_dir))


def entities_above_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entities above 60% occupancy, nationally and per region and profile."""
    return dashboard.build_strain_cube(
        _with_profiles(_read_closed_year(spark, data_dir), data_dir)
    )


def occupancy_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly occupancy quantiles per state and year."""
    return sketches.estimate_occupancy_quantiles(_read_all_years(spark, data_dir))


def reporting_entities_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reporting and high-occupancy entity counts per state and year, with subtotals."""
    return sketches.estimate_reporting_entities(_read_all_years(spark, data_dir))


def kpi_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four KPI cards for the default selection and three other common selections."""
    months = _with_profiles(
        _read_all_years(spark, data_dir).drop("entity_name"), data_dir
    )
    return dashboard.compute_kpi_cards(months, CARD_SELECTIONS)


def monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seasonality chart's series per state and nationally (state code 0)."""
    months = dashboard.prepare_slicer_months(
        _read_all_years(spark, data_dir).drop("entity_name")
    )
    series = dashboard.with_slicer_columns(dashboard.state_series(months))
    return series.select("state_code", "period_date", "closed_year", "admissions")


def entity_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closed year's seasonality series for each name in the entity slicer."""
    months = dashboard.prepare_slicer_months(_read_closed_year(spark, data_dir))
    return dashboard.admissions_series(months, ["entity_name"])


def peak_and_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the closed year's months with most and fewest admissions, per state and nationally."""
    months = dashboard.prepare_slicer_months(
        _read_closed_year(spark, data_dir).drop("entity_name")
    )
    return dashboard.find_peaks_and_troughs(dashboard.state_series(months))


def supply_vs_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scatter chart data for bed supply against occupancy in the closed year."""
    panel = _read_closed_year(spark, data_dir).drop("entity_name")
    months = _with_population(_with_profiles(panel, data_dir), data_dir)
    registry = read_table(spark, data_dir, "entity_registry")
    return dashboard.build_scatter_points(dashboard.with_chart_label(months, registry))


def entity_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closed year's dataset for the detail table and map."""
    months = _with_profiles(_read_closed_year(spark, data_dir), data_dir)
    return dashboard.build_detail_table(_with_population(months, data_dir))


def occupancy_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all entities by occupancy in the closed year."""
    dimensions = read_tables(spark, data_dir, "entity_registry", "cluster_labels")
    months = deduplicate_months(
        _read_closed_year(spark, data_dir).drop("entity_name", "state_code")
    )
    return dashboard.rank_by_occupancy(with_capacity(months), *dimensions)


def top_occupancy_by_state(
    spark: SparkSession, data_dir: str, top: int = 10
) -> DataFrame:
    """Return each state's top entities by occupancy over the valid months of the closed year."""
    panel = _read_all_years(spark, data_dir).drop("entity_name")
    months = with_capacity(flag_months(panel, year=CLOSED_YEAR).where("NOT suspect"))
    return dashboard.most_occupied_per_state(months, top)


def _read_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monthly_panel")


def _read_closed_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_all_years(spark, data_dir).where(f"ref_year = {CLOSED_YEAR}")


def _with_profiles(panel: DataFrame, data_dir: str) -> DataFrame:
    labels = read_table(panel.sparkSession, data_dir, "cluster_labels")
    return dashboard.prepare_profiled_months(panel, labels)


def _with_population(months: DataFrame, data_dir: str) -> DataFrame:
    estimates = read_table(months.sparkSession, data_dir, "population_estimates")
    return attach_population(months, estimates)
