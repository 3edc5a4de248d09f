"""Data quality checks for missing, duplicate and conflicting report lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, expr, isnull, lit, when, xxhash64

from wardlens.functions.periods import is_unknown_month_label
from wardlens.functions.text import strip_blanks
from wardlens.operators.frames import with_pushdown_barrier, group_by_with_empty_groups
from wardlens.operators.reports import parsing
from wardlens.operators.reports.catalog import REPORT_KEY, deduplicate_by_path_order
from wardlens.operators.reports.parsing import DISTRICT_LAYOUT, ReportLayout
from wardlens.runtime.workspace import prepare_lookup, materialize
from wardlens.vocabulary import ENTITY_COLUMNS, METRICS

_LINE_COLUMNS = ("file_path", "line_no", "line")
_SERIES_KEY = ("metric", *ENTITY_COLUMNS)


def compute_load_counts(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Return file, row, missing value and entity counts and the period range for each metric."""
    entity_stats = (
        parsing.monthly_values(reports, layout)
        .withColumn("month", expr("ref_year * 100 + ref_month"))
        .groupBy("metric", "entity_id")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(metric_value IS NULL) AS missing_values"),
            expr("min(month) AS first_month"),
            expr("max(month) AS last_month"),
        )
    )
    files = parsing.filter_monthly_reports(reports).select("metric", "file_path")
    combined = entity_stats.unionByName(files, allowMissingColumns=True)
    period_template = "overlay(lpad(string({}), 6, '0') PLACING '-' FROM 5 FOR 0)"
    return group_by_with_empty_groups(combined, "metric", METRICS).agg(
        expr("count(file_path) AS files"),
        expr("coalesce(sum(row_count), 0) AS row_count"),
        expr("coalesce(sum(missing_values), 0) AS missing_values"),
        expr("count(entity_id) AS entities"),
        expr(period_template.format("min(first_month)")).alias("first_period"),
        expr(period_template.format("max(last_month)")).alias("last_period"),
    )


def find_total_mismatches(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Return the months in which a report's Total line differs from the sum of its detail lines."""
    additive_reports = reports.where(col("metric") != "published_avg_stay")
    lines = parsing.parse_monthly_lines(additive_reports, layout).where(
        "kind <> 'other'"
    )
    # Use decimals because a sum of doubles depends on the order of the rows.
    decimal_expr = "try_cast(replace(cell, ',', '.') AS decimal(38, 12))"
    cells = parsing.explode_month_cells(lines).selectExpr(
        "*",
        f"if(metric_value IS NOT NULL, {decimal_expr}, NULL) AS number",
        "if(kind = 'total', line_no, NULL) AS total_line",
    )
    totals = cells.groupBy("file_path", "period", "metric").agg(
        expr("min_by(number, total_line)").cast("decimal(28, 2)").alias("stated_total"),
        expr("coalesce(sum(number) FILTER (WHERE total_line IS NULL), 0)")
        .cast("decimal(28, 2)")
        .alias("lines_total"),
    )
    return totals.where("stated_total <> lines_total").withColumn(
        "difference", expr("try_cast(lines_total - stated_total AS decimal(28, 2))")
    )


def find_quarantined_lines(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Return each skipped, unparseable or conflicting line with its text, once per ``reason``."""
    lines = parsing.parse_monthly_lines(reports, layout)
    return (
        _find_header_errors(reports, layout)
        .unionByName(_find_line_errors(lines))
        .unionByName(_find_conflicting_lines(parsing.filter_entity_lines(lines)))
    )


def count_superseded_changes(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Count the values added, dropped, changed and unchanged when each report was superseded.

    Only (batch, metric) keys with multiple candidate files are parsed. To avoid replicating the
    chosen report for each superseded file, ``added`` is derived from the chosen report's row
    count minus the rows matched in both.
    """
    monthly_reports = parsing.filter_monthly_reports(reports)
    paths = materialize(monthly_reports.drop("text"))
    duplicate_groups = deduplicate_by_path_order(paths).where("candidates > 1")
    chosen_paths = prepare_lookup(
        duplicate_groups.selectExpr(*REPORT_KEY, "file_path AS chosen_path")
    )
    superseded_paths = paths.join(chosen_paths, list(REPORT_KEY)).where(
        "file_path <> chosen_path"
    )

    # A batch may have any number of candidates, so treat each file as its own batch to avoid skew.
    candidates = monthly_reports.join(chosen_paths, list(REPORT_KEY), "left_semi")
    values = materialize(
        parsing.monthly_values(candidates.withColumn("batch", col("file_path")), layout)
        .groupBy("file_path", "entity_id", "period")
        .agg(F.max("metric_value").alias("value"))
    )
    chosen_values = values.selectExpr(
        "file_path AS chosen_path",
        "entity_id",
        "period",
        "value AS new_value",
        "true AS kept",
    ).join(chosen_paths, "chosen_path", "left_semi")
    # Force a sort-merge join: the values' small compressed size would wrongly trigger a broadcast.
    change_counts = (
        values.join(
            prepare_lookup(superseded_paths.select("file_path", "chosen_path")),
            "file_path",
        )
        .join(
            chosen_values.hint("merge"), ["chosen_path", "entity_id", "period"], "left"
        )
        .groupBy("file_path")
        .agg(
            expr("count_if(kept IS NULL) AS dropped"),
            expr("count_if(kept AND NOT value <=> new_value) AS changed"),
            expr("count_if(kept AND value <=> new_value) AS unchanged"),
        )
    )
    chosen_counts = chosen_values.groupBy("chosen_path").agg(
        count("*").alias("chosen_size")
    )
    return (
        superseded_paths.join(prepare_lookup(chosen_counts), "chosen_path", "left")
        .join(change_counts, "file_path", "left")
        .fillna(0)
        .withColumn("added", expr("chosen_size - changed - unchanged"))
        .select(
            "file_path",
            "chosen_path",
            "metric",
            "added",
            "dropped",
            "changed",
            "unchanged",
        )
    )


def _find_header_errors(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    headers = parsing.filter_monthly_reports(reports).select(
        "file_path",
        lit(layout.header_line).alias("line_no"),
        parsing.header_text(layout).alias("line"),
    )
    has_unknown_month = exists(
        parsing.header_labels(col("line")), is_unknown_month_label
    )
    reason = when(col("line") == "", "no_header").when(
        has_unknown_month, "unknown_month"
    )
    return with_pushdown_barrier(headers, reason=reason).where("reason IS NOT NULL")


def _find_line_errors(lines: DataFrame) -> DataFrame:
    overlong_lines = parsing.filter_overlong_lines(lines).selectExpr(
        *_LINE_COLUMNS, "'too_many_cells' AS reason"
    )
    is_missing_marker = strip_blanks(col("cell")).isin(*parsing.MISSING_CELLS)
    is_invalid_number = isnull("metric_value") & ~is_missing_marker
    invalid_cells = parsing.explode_month_cells(
        parsing.filter_entity_lines(lines)
    ).where(is_invalid_number)
    return overlong_lines.unionByName(
        invalid_cells.selectExpr(*_LINE_COLUMNS, "'bad_number' AS reason").distinct()
    )


def _find_conflicting_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that give different values for the same series and month.

    Only a series with multiple distinct lines can conflict, so only those are exploded into cells.
    """
    line_hash = xxhash64("line", "columns")
    series = lines.groupBy(*_SERIES_KEY).agg(
        (F.min(line_hash) < F.max(line_hash)).alias("unequal")
    )
    candidate_series = materialize(series.where("unequal"))
    cells = materialize(
        parsing.explode_month_cells(
            lines.join(candidate_series, list(_SERIES_KEY), "left_semi")
        )
        .select(*_LINE_COLUMNS, *_SERIES_KEY, "period", "metric_value")
        .where("metric_value IS NOT NULL")
    )
    value_key = [*_SERIES_KEY, "period"]
    conflict_flags = cells.groupBy(value_key).agg(
        expr("min(metric_value) < max(metric_value) AS disputed")
    )
    conflicting_cells = cells.join(
        prepare_lookup(conflict_flags.where("disputed")), value_key, "left_semi"
    )
    return conflicting_cells.selectExpr(
        *_LINE_COLUMNS, "'conflict' AS reason"
    ).distinct()
