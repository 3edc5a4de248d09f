"""Queries on report files. ``data_dir`` may also be a directory tree of raw downloads."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.reports import audit, catalog, parsing
from wardlens.operators.reports.parsing import DISTRICT_LAYOUT, ReportLayout
from wardlens.plans import indicators
from wardlens.runtime.workspace import new_shared_path
from wardlens.sources.report_folder import read_report_files


def report_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CSV file with its title, subtitle and the metric they identify, if any."""
    reports = catalog.identify_files(
        read_report_files(spark, data_dir).where(catalog.is_csv())
    )
    return reports.select("file_path", "title", "subtitle", "metric")


def report_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one file to load per batch and metric, keeping the last in path order."""
    return _read_selected_reports(spark, data_dir).drop("text")


def report_missing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each batch's missing reports and whether they block the batch from loading."""
    return catalog.find_missing_reports(read_report_files(spark, data_dir))


def report_monthly_values(
    spark: SparkSession, data_dir: str, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Unpivot the selected monthly reports to one row per line and month, keeping missing cells."""
    values = parsing.monthly_values(_read_selected_reports(spark, data_dir), layout)
    return values.select(*parsing.MONTHLY_VALUE_COLUMNS)


def report_population_values(
    spark: SparkSession, data_dir: str, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Unpivot the selected population reports to one row per entity line and year with a value."""
    return parsing.population_values(_read_selected_reports(spark, data_dir), layout)


def report_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load complete batches into one entity-by-month table, recording conflicts separately."""
    output_dir = output_dir or new_shared_path(spark, "report-panel")
    return indicators.load_reports(
        read_report_files(spark, data_dir), output_dir
    ).panel()


def report_conflicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the values left null in the panel because the reports conflict."""
    output_dir = output_dir or new_shared_path(spark, "report-conflicts")
    return indicators.load_reports(
        read_report_files(spark, data_dir), output_dir
    ).conflicts()


def report_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine skipped, malformed or conflicting lines; return them without the raw text."""
    output_dir = output_dir or new_shared_path(spark, "quarantine")
    reports, _ = catalog.scan_reports(read_report_files(spark, data_dir))
    return indicators.quarantine_lines(reports, output_dir).drop("line")


def report_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load counts per metric to detect truncated or unbalanced downloads."""
    return audit.compute_load_counts(_read_selected_reports(spark, data_dir))


def report_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between a report's Total and detail lines, a sign of corrupt lines."""
    return audit.find_total_mismatches(_read_selected_reports(spark, data_dir))


def report_superseded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the differences between each superseded download and its replacement."""
    return audit.count_superseded_changes(
        catalog.recognised_reports(read_report_files(spark, data_dir))
    )


def _read_selected_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.chosen_reports(read_report_files(spark, data_dir))
