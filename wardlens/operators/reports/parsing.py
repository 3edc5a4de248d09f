"""Parse wide-format report bodies, with entities as rows and months or years as columns.

Headers differ between files, so they are carried as data and values are unpivoted immediately.
Each report is split into blocks of lines with a copy of the header. The blocks are then
repartitioned, so a very large file or batch is processed by many tasks in parallel.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    posexplode,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from wardlens.functions import periods
from wardlens.functions.numbers import parse_count, parse_number
from wardlens.functions.text import first_cell, split_cells, strip_blanks, unquote
from wardlens.operators.frames import with_pushdown_barrier
from wardlens.runtime.parallel import repartition_across_cores
from wardlens.vocabulary import POPULATION

LINES_PER_BLOCK = 500

# Markers in a report's body: the summary line label, the code prefix for 'unknown or abroad',
# and the placeholders for a missing value.
TOTAL_LABEL = "Total"
PSEUDO_ENTITY_PREFIX = "00"
MISSING_CELLS = ("-", "")

MONTHLY_VALUE_COLUMNS = (
    "file_path",
    "line_no",
    "period",
    "metric",
    "entity_id",
    "entity_name",
    "metric_value",
)


@dataclass(frozen=True)
class ReportLayout:
    """Entity code width (ten digits for districts, two for states) and header line number."""

    code_width: int = 10
    header_line: int = 4


DISTRICT_LAYOUT = ReportLayout()


def filter_monthly_reports(reports: DataFrame) -> DataFrame:
    return reports.where(col("metric") != POPULATION)


def header_text(layout: ReportLayout) -> Column:
    """Return a report's header line, or an empty string if the report is too short."""
    leading_text = substring_index("text", "\n", layout.header_line + 1)
    return coalesce(get(_split_lines(leading_text), layout.header_line - 1), lit(""))


def header_labels(header: Column) -> Column:
    return transform(split_cells(header), lambda cell: strip_blanks(unquote(cell)))


def parse_monthly_lines(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Return every body line of the monthly reports, classified by its first cell.

    ``kind`` is 'entity', 'pseudo' (a placeholder for 'unknown or abroad'), 'total' or 'other'.
    The rest of the line is not split yet, so that lines can be filtered cheaply first.
    """

    def parse_month_header(label: Column) -> Column:
        year = periods.parse_label_year(label)
        month = periods.label_month(label)
        fields = struct(
            year.alias("ref_year"),
            month.alias("ref_month"),
            periods.format_period(year, month).alias("period"),
        )
        return when(periods.is_month_label(label), fields)

    lines = _explode_body_lines(
        filter_monthly_reports(reports), layout, parse_month_header
    )
    label = col("label")
    kind = (
        when(label == TOTAL_LABEL, "total")
        .when(~label.rlike(rf"\A[0-9]{{{layout.code_width}}}[ \t]"), "other")
        .when(label.startswith(PSEUDO_ENTITY_PREFIX), "pseudo")
        .otherwise("entity")
    )
    code = substring(label, 1, layout.code_width).try_cast("bigint")
    entity_columns = {
        "entity_id": when(expr("kind = 'entity'"), code),
        "entity_name": strip_blanks(substr(label, lit(layout.code_width + 1))),
    }
    classified = with_pushdown_barrier(
        lines.withColumn("label", strip_blanks(label)), kind=kind
    )
    return classified.withColumns(entity_columns).drop("label")


def find_code_width_mismatches(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Return the monthly report lines whose leading code does not match the layout's code width."""
    lines = parse_monthly_lines(reports, layout).where("kind = 'other'")
    return lines.where(col("line").rlike(r'\A[" \t]*[0-9]+[ \t]'))


def filter_entity_lines(lines: DataFrame) -> DataFrame:
    return lines.where("kind = 'entity'")


def filter_overlong_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with more cells than their header. No values are parsed from them."""
    return lines.where(size(split_cells(col("line"))) > col("width"))


def explode_month_cells(lines: DataFrame) -> DataFrame:
    """Return one row per line and month with its ``cell`` and ``metric_value``, including nulls."""
    return _explode_cells(lines).withColumn("metric_value", parse_number(col("cell")))


def monthly_values(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Parse the monthly reports into long format, keeping missing values and duplicate lines."""
    cells = explode_month_cells(
        filter_entity_lines(parse_monthly_lines(reports, layout))
    )
    return cells.select(*MONTHLY_VALUE_COLUMNS, "ref_year", "ref_month")


def population_values(
    reports: DataFrame, layout: ReportLayout = DISTRICT_LAYOUT
) -> DataFrame:
    """Parse the population reports into one row per line and year, dropping null values."""

    def parse_year_header(label: Column) -> Column:
        fields = struct(periods.parse_label_year(label).alias("ref_year"))
        return when(label.rlike(r"\A[0-9]{4}\z"), fields)

    lines = _explode_body_lines(
        reports.where(col("metric") == POPULATION), layout, parse_year_header
    )
    entity_lines = lines.where(col("label").rlike(rf"\A[0-9]{{{layout.code_width}}}\z"))
    cells = _explode_cells(
        entity_lines.withColumn("entity_id", col("label").try_cast("bigint"))
    )
    return (
        with_pushdown_barrier(cells, population=parse_count(col("cell")))
        .where("population IS NOT NULL")
        .select("file_path", "line_no", "ref_year", "entity_id", "population")
    )


def _split_lines(text: Column) -> Column:
    return split(replace(text, lit("\r\n"), lit("\n")), "\n")


def _split_into_blocks(reports: DataFrame, layout: ReportLayout) -> DataFrame:
    """Split report bodies into blocks and repartition them by batch and starting line.

    The files of a batch list the same entities in roughly the same order, so co-locating their
    blocks lets partial aggregation merge an entity's metrics into one row before the next shuffle.
    """
    body_start = layout.header_line + 1
    block_starts = expr(
        f"sequence({body_start}, greatest({body_start}, size(lines)), {LINES_PER_BLOCK})"
    )
    blocks = (
        reports.select(
            "batch", "metric", "file_path", _split_lines(col("text")).alias("lines")
        )
        .withColumn("first_line", explode(block_starts))
        .withColumn("header", get("lines", layout.header_line - 1))
        .withColumn("lines", F.slice("lines", "first_line", LINES_PER_BLOCK))
    )
    return repartition_across_cores(blocks, "batch", "first_line")


def _explode_body_lines(
    reports: DataFrame, layout: ReportLayout, parse_label: Callable[[Column], Column]
) -> DataFrame:
    """Return one row per body line.

    ``parse_label`` parses a header cell into a struct, or returns null to skip that column.
    """
    parsed_headers = transform(
        "labels",
        lambda label, index: struct(
            index.alias("at"), parse_label(label).alias("heading")
        ),
    )
    blocks = _split_into_blocks(reports, layout).withColumn(
        "labels", header_labels(col("header"))
    )
    blocks = with_pushdown_barrier(
        blocks,
        width=size("labels"),
        columns=F.filter(parsed_headers, lambda column: column["heading"].isNotNull()),
    )
    lines = blocks.select("*", posexplode("lines").alias("offset", "line")).selectExpr(
        "file_path",
        "metric",
        "first_line + offset AS line_no",
        "line",
        "width",
        "columns",
    )
    return lines.withColumn("label", unquote(first_cell(col("line"))))


def _explode_cells(lines: DataFrame) -> DataFrame:
    """Return one row per line and parsed header column.

    Lines with more cells than their header are dropped; short lines are padded with nulls.
    """
    passthrough_columns = [
        name for name in lines.columns if name not in ("width", "columns")
    ]
    valid_lines = with_pushdown_barrier(lines, cells=split_cells(col("line"))).where(
        "size(cells) <= width"
    )
    cells = valid_lines.selectExpr(*passthrough_columns, "cells", "inline(columns)")
    return cells.select(
        *passthrough_columns, "heading.*", unquote(get("cells", "at")).alias("cell")
    )
