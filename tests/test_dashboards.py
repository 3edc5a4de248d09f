"""Tests for district, state and warehouse dashboards and the warehouse audit (synthetic data)."""

import re
from datetime import date
from decimal import Decimal

import pytest

from tests.support.builders import (
    read_csv_lines,
    panel_row,
    monthly_series,
    write_tables,
)
from tests.support.comparison import assert_same_rows, normalize_rows
from wardlens import cli
from wardlens.errors import DataCheckError
from wardlens.queries import jobs
from wardlens.vocabulary import HIGH_PRESSURE

NAME = ' São "Beta"; Sul '


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    """Write April and June data for two districts in state 41 and one in unregistered state 11."""

    def district_rows(entity_id, state_code, admissions, bed_days, beds):
        fields = {"admissions": admissions, "bed_days": bed_days, "ward_public": beds}
        fields |= {"state_code": state_code, "amount": Decimal("10.05")}
        return [panel_row(month, entity_id, **fields) for month in (4, 6)]

    return write_tables(
        tmp_path_factory.mktemp("states"),
        monthly_panel=[
            *district_rows(1, 41, 30, 150, 6) * 2,
            *district_rows(2, 41, 20, 60, 4),
            *district_rows(3, 11, 10, 90, 5),
            panel_row(1, 3, 2026, state_code=11),
        ],
        population_estimates=[
            {"entity_id": entity_id, "ref_year": 2025, "population": 2_000}
            for entity_id in (1, 2)
        ],
        state_registry=[{"state_code": 41, "state_abbr": "SB", "state_name": NAME}],
        cluster_labels=[{"entity_id": 1, "cluster_name": HIGH_PRESSURE}],
    )


def test_state_measures_match_hand_calculated_values(spark, tables, tmp_path):
    expected = [
        (41, "SB", NAME, "Sul", None, 1, 100.0, 70.0, 4.2, 0.402, 2.5, True),
        (11, None, None, "Norte", None, 2, 20.0, 60.0, 9.0, 1.005, None, False),
    ]
    assert_same_rows(jobs.state_dashboard(spark, tables, str(tmp_path)), expected)
    measures = spark.read.parquet(str(tmp_path / "measures")).first()
    assert (measures.admissions, measures.avg_stay, measures.entities_above_60) == (
        120,
        5,
        1,
    )

    cli.main(["state-dashboard", tables, str(tmp_path), "--region", "Sul"])
    series_df = spark.read.parquet(str(tmp_path / "state_series"))
    assert normalize_rows(series_df) == [
        (41, "SB", date(2025, month, 1), 50) for month in (4, 6)
    ]


def test_portuguese_extract_is_a_single_sorted_file(spark, tables, tmp_path):
    extract_df = jobs.export_portuguese_extract(spark, tables, str(tmp_path))
    header, *lines = read_csv_lines(tmp_path / "extract")
    assert (
        len(list(tmp_path.glob("extract/*.csv"))) == 1 and len(header.split(";")) == 35
    )
    assert header.endswith(
        "uf_sigla;regiao;cluster_nome;data_competencia;ano_fechado_2025"
    )
    assert [line[:2] for line in lines] == ["11", "11", "11", "41", "41"]
    assert lines[2].endswith(";;Norte;;2026-01-01;False")
    actual_df = extract_df.where("uf_sigla = 'SB' AND mes = 4").select(
        "uf_cod", "uf_nome", "valor_total"
    )
    assert normalize_rows(actual_df) == [("41", NAME, Decimal("20.10"))]


def test_dashboard_clusters_match_state_segmentation_job(spark, sample_dir):
    dashboard_df = jobs.state_dashboard(spark, sample_dir)
    segments_df = jobs.segment_states(spark, sample_dir)
    assert_same_rows(
        *(df.select("state_code", "cluster_name") for df in (dashboard_df, segments_df))
    )


def test_refresh_fails_on_duplicate_month_outside_selection(spark, tmp_path):
    labels = [{"entity_id": 1, "cluster_name": HIGH_PRESSURE}] * 2
    input_dir = write_tables(
        tmp_path, monthly_panel=[panel_row(1, 1, 2024)], cluster_labels=labels
    )
    with pytest.raises(DataCheckError, match="The imported extract"):
        jobs.dashboard_refresh(spark, input_dir)


def test_empty_panel_returns_one_measures_row(spark, tmp_path):
    assert normalize_rows(jobs.dashboard_refresh(spark, write_tables(tmp_path))) == [
        (None,) * 10 + (0,)
    ]
