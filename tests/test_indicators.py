"""Tests for indicator rules that produce plausible but incorrect values if violated."""

import pytest

from tests.support.builders import panel_row, monthly_series, table
from tests.support.comparison import normalize_rows
from wardlens.operators import dashboard, measures, rollup
from wardlens.operators.completeness import flag_months
from wardlens.operators.dashboard import Slicers
from wardlens.operators.population import attach_population


def panel(spark, rows):
    return table(spark, "monthly_panel", rows)


def collect_flagged_months(spark, rows, **options):
    return (
        flag_months(panel(spark, rows), **options)
        .orderBy("ref_year", "ref_month")
        .collect()
    )


def test_only_months_strictly_below_threshold_or_null_are_suspect(spark):
    months = collect_flagged_months(
        spark, monthly_series([100, 100, 100, 100, 60, 59, None])
    )
    assert [row.suspect for row in months] == [False] * 5 + [True] * 2


def test_median_is_exact_and_ignores_duplicate_rows(spark):
    rows = monthly_series([1, 2, None, 10, 20])
    assert [
        row.median_admissions
        for row in collect_flagged_months(spark, rows + rows[-1:] * 9)
    ] == [6] * 5


def test_zero_median_flags_no_observed_month(spark):
    months = collect_flagged_months(spark, monthly_series([0, 0, 5]))
    assert {(row.median_ratio, row.suspect) for row in months} == {(None, False)}


def test_selected_year_is_flagged_against_median_of_all_years(spark):
    rows = monthly_series([100] * 3, ref_year=2024) + monthly_series([50])
    assert [
        (row.ref_year, row.suspect)
        for row in collect_flagged_months(spark, rows, year=2025)
    ] == [(2025, True)]


def test_stale_population_estimate_is_not_used(spark):
    estimates = [(1, 2024, 1100), (1, 2025, None), (2, 2023, 2000)]
    rows = [
        dict(zip(("entity_id", "ref_year", "population"), row)) for row in estimates * 2
    ]
    panel_df = panel(spark, [panel_row(1, 1), panel_row(1, 2)])
    joined_df = attach_population(panel_df, table(spark, "population_estimates", rows))
    assert dict(joined_df.select("entity_id", "population").collect()) == {
        1: 1100,
        2: None,
    }


def test_null_handling_in_annual_table_and_measures(spark):
    panel_df = panel(
        spark,
        [
            panel_row(1, admissions=9, ward_public=10, icu_public=10),
            panel_row(2, admissions=9, ward_public=10),
        ],
    )
    annual_row = rollup.build_annual_table(panel_df, None).first()
    assert (
        annual_row.deaths,
        annual_row.beds_public,
        annual_row.icu_public,
        annual_row.beds_all,
    ) == (0, 15, 10, 0)
    assert annual_row.icu_share_pct == pytest.approx(200 / 3)
    assert annual_row.public_share_pct is None
    measures_df = measures.compute_measures(
        dashboard.prepare_slicer_months(panel_df), names=["deaths"]
    )
    assert measures_df.first().deaths is None


def test_annual_occupancy_averages_beds_while_measures_weight_them_by_days(spark):
    panel_df = panel(
        spark,
        [
            panel_row(1, admissions=9, bed_days=295, ward_public=10),
            panel_row(2, admissions=9, bed_days=295, ward_public=30),
        ],
    )
    assert rollup.build_annual_table(panel_df, None).first().occupancy_pct == 50
    weighted_df = dashboard.prepare_slicer_months(panel_df).agg(
        measures.measure("occupancy_pct")
    )
    assert weighted_df.first().occupancy_pct == pytest.approx(51.3043, abs=5e-5)


def test_national_totals_use_longest_period(spark):
    rows = monthly_series([9, 9], 1, bed_days=147.5, ward_public=10)
    rows += monthly_series([9], 2, bed_days=155, ward_public=10)
    annual_df = rollup.build_annual_table(panel(spark, rows), None)
    assert normalize_rows(annual_df.select("occupancy_pct")) == [(50,), (50,)]
    assert rollup.network_totals(annual_df).first().occupancy_pct == pytest.approx(
        38.1356, abs=5e-5
    )


def test_high_occupancy_count_excludes_exactly_60_percent(spark):
    rows = [
        panel_row(4, n, bed_days=days, ward_public=100)
        for n, days in enumerate([1800, 1803])
    ]
    monthly_df = attach_population(
        dashboard.prepare_slicer_months(panel(spark, rows)), None
    )
    assert measures.compute_all_measures(monthly_df).first().entities_above_60 == 1
    by_name_df = measures.compute_all_measures(monthly_df, ["entity_name"]).orderBy(
        "entity_name"
    )
    assert [row.entities_above_60 for row in by_name_df.collect()] == [0, 1]


@pytest.mark.parametrize(
    ("slicers", "entities"),
    [
        (Slicers(), [1, 2, 3]),
        (Slicers(closed_year=None), [1, 2, 3, 4]),
        (Slicers(closed_year=False), [4]),
        (Slicers(regions=["Sul", "Sudeste"]), [1, 2]),
        (Slicers(regions=["Sul"], entity_names=["Area 1"]), []),
        (Slicers(clusters=["Rede folgada"]), [2]),
        (Slicers(entity_names=[]), []),
    ],
)
def test_slicer_filters_are_combined(spark, slicers, entities):
    rows = [
        panel_row(1, 1),
        panel_row(1, 2, state_code=41),
        panel_row(1, 3, state_code=7),
        panel_row(1, 4, 2026),
    ]
    labels_df = table(
        spark, "cluster_labels", [{"entity_id": 2, "cluster_name": "Rede folgada"}]
    )
    monthly_df = dashboard.with_profile(
        dashboard.prepare_slicer_months(panel(spark, rows)), labels_df
    )
    assert (
        sorted(row.entity_id for row in monthly_df.where(slicers.condition()).collect())
        == entities
    )
