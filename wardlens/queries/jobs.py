"""Queries that run an end-to-end job on the input tables and return its main output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wardlens.operators.completeness import partition_months_by_entity
from wardlens.operators.dashboard import DEFAULT_SELECTION, Slicers
from wardlens.operators.fact import fact_of_months, monthly_fact, build_state_fact
from wardlens.operators.releases import upsert_releases
from wardlens.operators.rollup import aggregate_year
from wardlens.plans import (
    backfill,
    indicators,
    refresh,
    report_store,
    segmentation,
    states,
)
from wardlens.plans.dashboard import refresh_dashboard
from wardlens.plans.mart import build_mart
from wardlens.plans.warehouse import (
    audit_drift,
    audit_partitions,
    inventory,
    load_warehouse,
    serve_dashboard,
)
from wardlens.queries.dashboard import EXTRACT_INPUTS
from wardlens.runtime.parallel import estimate_partitions, collect_key_stats
from wardlens.runtime.workspace import new_shared_path, materialize
from wardlens.sinks.snapshots import SnapshotStore
from wardlens.sinks.warehouse import CatalogWarehouse, Warehouse
from wardlens.sources.annual_sheet import read_figures
from wardlens.sources.report_folder import read_report_files
from wardlens.sources.tables import read_tables
from wardlens.vocabulary import CLOSED_YEAR, ENTITY_COLUMNS, PROFILE_METRICS

FIRST_LOAD_CUT_OFF = datetime(2026, 9, 1)

_WAREHOUSE_INPUTS = ("monthly_panel", "population_estimates", "cluster_labels")
_REFRESH_INPUTS = ("monthly_panel", "metric_releases", "population_estimates")
_STATE_KEY = {"entity_id": "state_code", "entity_name": "state_name"}


def reports_to_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the main job: write four CSV outputs from the reports and read back the annual table."""
    output_dir = output_dir or new_shared_path(spark, "indicators")
    indicators.indicators_from_reports(read_report_files(spark, data_dir), output_dir)
    return indicators.read_annual_output(spark, output_dir)


def reports_to_monthly_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Publish the monthly fact from the reports as a typed SQL table, and return that table."""
    return indicators.publish_report_fact(
        read_report_files(spark, data_dir),
        warehouse or CatalogWarehouse.scratch(spark),
        output_dir or new_shared_path(spark, "report-audit"),
    )


def segment_entities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the clustering job on the annual sheet and return each entity's pressure profile."""
    metrics = read_figures(spark, data_dir)
    run = segmentation.segment_figures(
        metrics, output_dir or new_shared_path(spark, "profiles")
    )
    return run.clusters


def segment_states(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the clustering job on closed-year district data aggregated to state level."""
    annual = aggregate_year(
        build_state_fact(*read_tables(spark, data_dir, *states.INPUTS))
    )
    metrics = materialize(annual.select(*ENTITY_COLUMNS, *PROFILE_METRICS))
    run = segmentation.segment_figures(
        metrics, output_dir or new_shared_path(spark, "profiles")
    )
    return run.clusters.withColumnsRenamed(_STATE_KEY)


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Load the fact, annual and label tables into a SQL warehouse and summarise its contents."""
    warehouse = warehouse or CatalogWarehouse.scratch(spark)
    return inventory(_ensure_warehouse_loaded(warehouse, data_dir, year))


def warehouse_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Serve the dashboard from a warehouse (created if not given) and validate its metrics."""
    warehouse = warehouse or _ensure_warehouse_loaded(
        CatalogWarehouse.scratch(spark), data_dir, year
    )
    panel, estimates, labels = read_tables(spark, data_dir, *_WAREHOUSE_INPUTS)
    fact = monthly_fact(panel, estimates, year=year)
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    return serve_dashboard(warehouse, fact, labels, output_dir, year)


def warehouse_drift_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Return rows in a warehouse (created if not given) that differ from the latest releases."""
    warehouse = warehouse or _ensure_warehouse_loaded(
        CatalogWarehouse.scratch(spark), data_dir, year
    )
    panel, releases, estimates = read_tables(spark, data_dir, *_REFRESH_INPUTS)
    key_stats = collect_key_stats(panel, "entity_id")
    partitions = audit_partitions(warehouse, panel, key_stats)
    months = partition_months_by_entity(panel, partitions, key_stats)
    fact = fact_of_months(
        upsert_releases(months, releases, partitions=partitions), estimates
    )
    output_dir = output_dir or new_shared_path(spark, "drift")
    return audit_drift(warehouse, fact, output_dir, year, partitions).drop(
        "stored", "expected"
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CLOSED_YEAR,
    slicers: Slicers = DEFAULT_SELECTION,
) -> DataFrame:
    """Refresh the dashboard's extract and datasets, and return its eleven measures in one row."""
    inputs = read_tables(spark, data_dir, *EXTRACT_INPUTS)
    output_dir = output_dir or new_shared_path(spark, "dashboard")
    return refresh_dashboard(*inputs, output_dir, year, slicers)["measures"]


def reports_to_mart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Run the full reports-to-warehouse pipeline and return the mart's profiles and metrics."""
    mart = build_mart(
        read_report_files(spark, data_dir),
        output_dir or new_shared_path(spark, "mart"),
        warehouse or CatalogWarehouse.scratch(spark),
    )
    return mart.select(
        *ENTITY_COLUMNS, "cluster_name", "valid_months", "admissions", *PROFILE_METRICS
    )


def monthly_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Apply the release feed to the stored tables and return the updated annual table."""
    store = SnapshotStore(spark, output_dir or new_shared_path(spark, "tables"))
    return refresh.run_monthly_update(
        store, *read_tables(spark, data_dir, *_REFRESH_INPUTS), year
    )


def reports_incremental_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = FIRST_LOAD_CUT_OFF,
) -> DataFrame:
    """Load files modified before ``cut_off``, then the rest incrementally; return the ledger."""
    store = SnapshotStore(spark, output_dir or new_shared_path(spark, "report-store"))
    files = read_report_files(spark, data_dir)
    is_before_cut_off = col("modified_at") < lit(cut_off.isoformat()).cast(
        "timestamp_ntz"
    )
    report_store.load_new_reports(store, files.where(is_before_cut_off), run=1)
    report_store.load_new_reports(store, files)
    return report_store.read_ledger(store)


def state_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the indicator job at state level and return the annual table."""
    inputs = read_tables(spark, data_dir, *states.INPUTS)
    run = indicators.indicators_for_states(
        *inputs, output_dir or new_shared_path(spark, "states")
    )
    return run.annual.withColumnsRenamed(_STATE_KEY)


def state_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CLOSED_YEAR,
    slicers: Slicers = DEFAULT_SELECTION,
) -> DataFrame:
    """Refresh the state dashboard's datasets and return each state's rank and measures."""
    extract = states.build_state_extract(
        *read_tables(spark, data_dir, *states.INPUTS), year
    )
    output_dir = output_dir or new_shared_path(spark, "state-dashboard")
    return states.refresh_state_dashboard(extract, output_dir, slicers)[states.STATES]


def export_portuguese_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Write the monthly state extract as one CSV file with Portuguese headers, and read it back."""
    extract = states.build_state_extract(
        *read_tables(spark, data_dir, *states.INPUTS), year
    )
    output_dir = output_dir or new_shared_path(spark, "state-extract")
    return states.export_portuguese_file(extract, output_dir, year)


def annual_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing years, rebuild the closed year, and return all stored years."""
    store = SnapshotStore(spark, output_dir or new_shared_path(spark, "history"))
    inputs = read_tables(spark, data_dir, "monthly_panel", "population_estimates")
    backfill.backfill_years(store, *inputs)
    backfill.rebuild_years(store, *inputs, [CLOSED_YEAR])
    return backfill.read_years(store)


def _ensure_warehouse_loaded(
    warehouse: Warehouse, data_dir: str, year: int
) -> Warehouse:
    panel, estimates, labels = read_tables(
        warehouse.spark, data_dir, *_WAREHOUSE_INPUTS
    )
    fact = monthly_fact(panel, estimates)
    load_warehouse(
        warehouse, fact, labels, year=year, buckets=estimate_partitions(panel)
    )
    return warehouse
