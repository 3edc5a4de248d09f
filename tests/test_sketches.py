"""Check that approximate dashboard aggregates are within tolerance of the exact values."""

import math

import pandas as pd

from tests.support.brute_force import run_reference_sql
from wardlens.operators.sketches import QUANTILES
from wardlens.queries import dashboard

KEY = ["state_code", "ref_year"]


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    monthly_pdf = run_reference_sql(data_dir, "panel_fact").dropna(
        subset="occupancy_pct"
    )
    groups = pd.concat([monthly_pdf, monthly_pdf.assign(state_code=0)]).groupby(KEY)[
        "occupancy_pct"
    ]
    actual = dashboard.occupancy_quantiles_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups.groups)
    for row in actual:
        values = sorted(groups.get_group(row[:2]))
        assert row.row_count == len(values)
        for name, quantile in QUANTILES.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(values)))
            max_rank = min(len(values), math.ceil((quantile + 0.005) * len(values)))
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    monthly_pdf = run_reference_sql(data_dir, "panel_fact").dropna(subset="admissions")
    monthly_pdf = pd.concat([monthly_pdf, monthly_pdf.assign(state_code=0)])
    groups = pd.concat(
        [monthly_pdf, monthly_pdf.assign(ref_year=0)], ignore_index=True
    ).groupby(KEY)
    actual = dashboard.reporting_entities_approx(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups.groups)
    for row in actual:
        group_pdf = groups.get_group(row[:2])
        high_occupancy_pdf = group_pdf.query("beds_public > 0 and occupancy_pct > 60")
        for estimate, pdf in (
            (row.reporting, group_pdf),
            (row.strained, high_occupancy_pdf),
        ):
            exact = pdf["entity_id"].nunique()
            assert abs(estimate - exact) <= max(2, 0.05 * exact)
