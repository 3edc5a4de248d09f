"""Tests for identifying, parsing and auditing reports. All report contents are synthetic."""

from decimal import Decimal

from tests.support import awkward
from tests.support.builders import (
    full_report_batch,
    raw_file_row,
    report_file_row,
    table,
    write_files,
)
from tests.support.comparison import assert_same_rows, normalize_rows
from wardlens.operators.reports import audit, catalog, parsing
from wardlens.operators.reports.panel import SettledReports
from wardlens.operators.reports.parsing import LINES_PER_BLOCK, ReportLayout
from wardlens.queries.reports import report_selection
from wardlens.sources.report_folder import read_report_folder

STATES = ReportLayout(code_width=2)
HEADER = '"Unidade";"2024/Jan";"2024/Fev";"2024/Mar";"Total"'
AMOUNT_LINES = (
    HEADER,
    '"11 Região Alfa";100,50;200,25;-;300,75',
    '"23 São Beta";10;;30;40',
    '"00 Ignorado";1;1;1;3',
    '"Total";111,50;201,25;31;343,75',
    "Fonte: dados inventados",
)
POPULATION_LINES = (
    '"Cód.";"Unidade";"2023";"2024"',
    '"1";"País";"3000";"3200"',
    '"11";"Região Alfa";"1000";"1.100"',
    '"23";"São Beta";"2000";"..."',
)


def select_reports(spark, *files):
    return catalog.chosen_reports(table(spark, "report_files", files))


def test_missing_cells_are_preserved_as_null_across_encodings(spark):
    reports_df = select_reports(
        spark,
        report_file_row("a/x.csv", "amount", *AMOUNT_LINES),
        report_file_row(
            "b/x.csv", "amount", *AMOUNT_LINES, encoding="utf-8-sig", ending="\r\n"
        ),
    )
    values_df = parsing.monthly_values(reports_df, STATES)
    expected = [
        (5, 11, "Região Alfa", "2024-01", 100.5),
        (5, 11, "Região Alfa", "2024-02", 200.25),
        (5, 11, "Região Alfa", "2024-03", None),
        (6, 23, "São Beta", "2024-01", 10.0),
        (6, 23, "São Beta", "2024-02", None),
        (6, 23, "São Beta", "2024-03", 30.0),
    ]
    actual_df = values_df.select(
        "line_no", "entity_id", "entity_name", "period", "metric_value"
    )
    assert_same_rows(actual_df, expected * 2)
    assert audit.find_total_mismatches(reports_df, STATES).isEmpty()


def test_only_latest_population_year_is_joined(spark):
    reports_df = select_reports(
        spark,
        report_file_row("a/x.csv", "amount", *AMOUNT_LINES),
        report_file_row("a/p.csv", "population", *POPULATION_LINES),
    )
    panel_df = (
        SettledReports.parse(reports_df, STATES).panel().where("period = '2024-02'")
    )
    actual_df = panel_df.select("entity_id", "amount", "population", "days_in_month")
    assert_same_rows(
        actual_df, [(11, Decimal("200.25"), 1100, 29), (23, None, None, 29)]
    )


def test_paths_are_compared_by_segment(spark):
    files = [
        report_file_row(path, "deaths")
        for path in ("b/a/y.csv", "b/a-2/x.csv", "b/B.csv")
    ]
    assert normalize_rows(select_reports(spark, *files).drop("text")) == [
        ("b", "deaths", "b/a-2/x.csv", 3)
    ]


def test_conflicting_values_become_null_and_name_variants_are_not_merged(spark):
    lines = (HEADER, '"11 Alfa";1;2;-', '"11 Alfa";1;5;3', '"11 ALFA";9')
    parsed = SettledReports.parse(
        select_reports(spark, report_file_row("a/x.csv", "deaths", *lines)), STATES
    )
    deaths_df = parsed.panel().select("entity_name", "ref_month", "deaths").dropna()
    assert_same_rows(deaths_df, [("Alfa", 1, 1.0), ("Alfa", 3, 3.0), ("ALFA", 1, 9.0)])
    assert normalize_rows(parsed.conflicts()) == [(11, "Alfa", "2024-02", "deaths")]


def test_quarantine_preserves_raw_text_of_invalid_lines(spark):
    lines = (
        "A;2024/Jan;2024/Feb",
        "11 A;1;2;3",
        "12 B;n/d",
        "13 C;1",
        "13 C;2",
        "13 C;-",
        "14 D",
    )
    reports_df = select_reports(
        spark,
        report_file_row("a/x.csv", "deaths", *lines),
        report_file_row("a/y.csv", "stays"),
    )
    assert_same_rows(
        audit.find_quarantined_lines(reports_df, STATES).drop("file_path"),
        [
            (4, "", "no_header"),
            (4, lines[0], "unknown_month"),
            (5, lines[1], "too_many_cells"),
            (6, lines[2], "bad_number"),
            (7, lines[3], "conflict"),
            (8, lines[4], "conflict"),
        ],
    )


def test_large_report_is_fully_parsed_across_multiple_partitions(spark):
    line_count = 4 * LINES_PER_BLOCK + 1
    lines = [f"{1100000000 + n} Área;{n}" for n in range(line_count)]
    values_df = parsing.monthly_values(
        select_reports(spark, report_file_row("a/x.csv", "stays", "A;2025/Jan", *lines))
    )
    rows = values_df.selectExpr(
        "line_no", "metric_value", "spark_partition_id()"
    ).collect()
    assert sorted(row[:2] for row in rows) == [(n + 5, n) for n in range(line_count)]
    assert len({row[2] for row in rows}) > 1


def test_header_line_is_configurable(spark):
    reports_df = select_reports(
        spark, report_file_row("a/x.csv", "amount", "one more title", *AMOUNT_LINES)
    )
    values_df = parsing.monthly_values(
        reports_df, ReportLayout(code_width=2, header_line=5)
    )
    assert normalize_rows(values_df.groupBy("line_no").count()) == [(6, 3), (7, 3)]


def test_directory_source_matches_table_source(spark, tmp_path):
    files = [
        file for file in awkward.tables()["report_files"] if file["file_path"].isascii()
    ]
    edge_case_paths = (
        "b/_x.csv",
        "b/.x.csv",
        "b/_dir/c/x.csv",
        "_b/x.csv",
        "b/_a=1/x.csv",
        "b/[x]*.csv",
    )
    files += [
        *(report_file_row(path, "deaths") for path in edge_case_paths),
        raw_file_row("b/nothing.csv", b""),
    ]
    files_df = read_report_folder(
        spark, write_files(tmp_path / "down loads 100%", files)
    )
    actual_df, expected_df = (
        catalog.identify_files(source_df).drop("modified_at")
        for source_df in (files_df, table(spark, "report_files", files))
    )
    assert assert_same_rows(actual_df, expected_df) == len(files)


def test_queries_accept_download_directory(spark, tmp_path):
    input_dir = write_files(tmp_path, [report_file_row("june/any name.csv", "deaths")])
    assert normalize_rows(report_selection(spark, input_dir)) == [
        ("june", "deaths", "june/any name.csv", 1)
    ]


def test_directory_can_be_read_as_single_batch(spark, tmp_path):
    files = full_report_batch("beds", {"11 Alfa": 1})
    files[0]["file_path"] = "loose.csv"
    input_dir = write_files(tmp_path, files)
    assert catalog.find_missing_reports(
        read_report_folder(spark, input_dir, single_batch=True)
    ).isEmpty()
    missing_counts_df = (
        catalog.find_missing_reports(read_report_folder(spark, input_dir))
        .groupBy("batch")
        .count()
    )
    assert normalize_rows(missing_counts_df) == [(".", 10), ("beds", 1)]
