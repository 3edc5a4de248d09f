"""Tests for column expressions. The malformed strings are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql.functions import col, transform

from tests.support import awkward, brute_force
from wardlens.functions import numbers, periods, text
from wardlens.functions.indicators import (
    HEADLINE_INDICATORS,
    INDICATORS,
    with_indicators,
)
from wardlens.functions.regions import region_of
from wardlens.runtime.workspace import local_table
from wardlens.schemas import BINARY, INT, LONG, STRING, struct_of


def apply_column_function(spark, function, values, data_type=STRING) -> list:
    df = local_table(spark, zip(values), struct_of(value=data_type))
    return [result for (result,) in df.select(function(col("value"))).collect()]


def test_parse_number_accepts_decimal_comma_or_point(spark):
    cells = ["1,5", "1.5", " -2\t", "+007"]
    assert apply_column_function(spark, numbers.parse_number, cells) == [
        1.5,
        1.5,
        -2,
        7,
    ]


def test_parse_number_returns_null_for_invalid_input(spark):
    cells = [
        None,
        "",
        "-",
        "...",
        "1.234,5",
        "NaN",
        "inf",
        "1e3",
        "1d",
        "1,",
        "7\n",
        "9" * 400,
    ]
    assert set(apply_column_function(spark, numbers.parse_number, cells)) == {None}


def test_parse_count_strips_non_digits(spark):
    cells = ["1.100 (*)", "-12,5", "...", "9" * 18, "0" * 19]
    assert apply_column_function(spark, numbers.parse_count, cells) == [
        1100,
        125,
        None,
        10**18 - 1,
        None,
    ]


def test_decode_text_handles_utf8_and_latin1(spark):
    contents = [
        "Óbitos".encode(encoding) for encoding in ("utf-8", "utf-8-sig", "latin-1")
    ] + [None, b""]
    assert (
        apply_column_function(spark, text.decode_text, contents, BINARY)
        == ["Óbitos"] * 3 + [""] * 2
    )


def test_cell_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(3)

    def random_cell() -> str:
        return "".join(rng.choices('a;" é', k=rng.randrange(5)))

    rows = [[random_cell() for _ in range(rng.randrange(2, 6))] for _ in range(400)]
    rows.append(['";' * 50_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";").writerows(rows)
    lines = buffer.getvalue().splitlines()

    def parse_cells(line):
        return transform(text.split_cells(line), text.unquote)

    assert apply_column_function(spark, parse_cells, lines) == rows
    first_cells = apply_column_function(
        spark, lambda line: text.unquote(text.first_cell(line)), lines
    )
    assert first_cells == [row[0] for row in rows]


def test_name_key_normalizes_names(spark):
    names = ["São Xato (Norte)", "2ª", "a b", "Bjørn", "–", None]
    expected = ["sao_xato_norte", "2a", "a_b", "bjrn", "", None]
    assert apply_column_function(spark, text.name_key, names) == expected
    assert apply_column_function(spark, text.name_key, expected) == expected
    edge_case_keys = apply_column_function(spark, text.name_key, awkward.NAMES)
    assert edge_case_keys == [brute_force.name_key(name) for name in awkward.NAMES]


def test_month_labels_are_case_sensitive(spark):
    labels = ["2025/Fev", "2025/fev", "2025/Feb", "25/Fev", "Total"]
    assert apply_column_function(spark, periods.is_month_label, labels) == [
        True,
        False,
        False,
        False,
        False,
    ]
    unknown_flags = apply_column_function(spark, periods.is_unknown_month_label, labels)
    assert unknown_flags == [False, True, True, False, False]
    months = apply_column_function(
        spark, periods.label_month, [f"2025/{m}" for m in periods.MONTH_LABELS]
    )
    assert months == list(range(1, 13))


def test_days_in_month_handles_leap_years(spark):
    months = [(2024, 2), (2025, 2), (1900, 2), (2025, 12)]
    df = local_table(spark, months, struct_of(ref_year=INT, ref_month=INT))
    assert [days for (days,) in df.select(periods.days_in_month()).collect()] == [
        29,
        28,
        28,
        31,
    ]


def test_regions_cover_codes_10_to_59(spark):
    regions = apply_column_function(
        spark, region_of, [9, 10, 29, 59, 60, -11, 2**62], LONG
    )
    assert regions == [None, "Norte", "Nordeste", "Centro-Oeste", None, None, None]


def test_annual_state_indicators_match_known_values(spark):
    totals_df = spark.sql(
        "SELECT 248724D admissions, 1423359D bed_days, 422814002.65 amount, 7065D deaths,"
        " 5590D beds_public, 687.833333D icu_public, 10856.833333D beds_all, 365 days,"
        " 2996899L population"
    )
    expected = [
        69.7605,
        5.7226,
        1699.9325,
        2.8405,
        1.8653,
        82.9938,
        44.4945,
        51.4883,
        12.3047,
    ]
    actual = with_indicators(totals_df, "days").select(*INDICATORS).first()
    assert list(actual) == pytest.approx(expected, abs=5e-5)


def test_annual_national_indicators_match_known_values(spark):
    totals_df = spark.sql(
        "SELECT 14645121D admissions, 71979134D bed_days, 25771240470.43 amount, 630193D deaths,"
        " 358642.083333D beds_public, 365 days, 213421037L population"
    )
    actual_df = with_indicators(totals_df, "days", HEADLINE_INDICATORS).select(
        *HEADLINE_INDICATORS
    )
    expected = [54.9860, 4.9149, 1759.7151, 4.3031, 1.6804]
    assert list(actual_df.first()) == pytest.approx(expected, abs=5e-5)
