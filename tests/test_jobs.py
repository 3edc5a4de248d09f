"""Tests for job outputs and rerun behavior. All reports are synthetic."""

import json
import logging

import pytest
from tests.support.builders import (
    release_row,
    report_file_row,
    monthly_series,
    table,
    write_tables,
)
from tests.support.comparison import (
    assert_matches_sql,
    assert_same_rows,
    normalize_rows,
)
from tests.support.stops import stopped_at
from wardlens import cli
from wardlens.plans import backfill, refresh, report_store
from wardlens.queries import jobs, releases
from wardlens.queries.indicators import monthly_fact
from wardlens.runtime.files import Location
from wardlens.sinks.snapshots import SnapshotStore
from wardlens.sources.tables import read_table

STATES = {
    "11 Alfa": 10,
    "23 São Beta": 50,
    "35 Gama; Sul": 30,
    "41 Delta": 21,
    "53 Épsilon": 77,
}


def test_release_can_make_other_months_suspect(spark, tmp_path):
    feed = [release_row(n, 100, number=n, ref_year=2026) for n in (1, 2, 3)]
    feed += [release_row(9, 1, metric="Admissions")] * 2
    input_dir = write_tables(
        tmp_path / "in",
        monthly_panel=monthly_series([10, 10], 1) + monthly_series([7], 2),
        metric_releases=feed,
    )
    store = SnapshotStore(spark, str(tmp_path / "store"))

    def read_national_admissions():
        return store.read(refresh.NATIONAL).first().admissions

    with stopped_at(Location, "publish_text", after_calls=2):
        jobs.monthly_refresh(spark, input_dir, store.root)
    assert (store.read(refresh.PANEL).count(), read_national_admissions()) == (3, 27)
    for _ in range(2):
        annual_df = jobs.monthly_refresh(spark, input_dir, store.root)
        assert normalize_rows(annual_df.select("entity_id")) == [(2,)]
        assert read_national_admissions() == 7
        row_counts = [
            store.read(t).count()
            for t in (refresh.FACT, refresh.SUSPECTS, refresh.UNKNOWN_RELEASES)
        ]
        assert row_counts == [6, 2, 1]


def test_population_update_applies_to_entities_without_releases(spark, tmp_path):
    for population in (500, 600):
        estimates = [{"entity_id": 1, "ref_year": 2025, "population": population}]
        input_dir = write_tables(
            tmp_path / str(population),
            monthly_panel=monthly_series([7]),
            population_estimates=estimates,
        )
        annual_df = jobs.monthly_refresh(spark, input_dir, str(tmp_path / "store"))
        assert annual_df.first().population == population


def test_merge_is_idempotent_and_does_not_rewrite_other_years(
    spark, small_dir, tmp_path
):
    first_df = releases.merge_releases(spark, small_dir, str(tmp_path))
    second_df = releases.merge_releases(spark, small_dir, str(tmp_path))
    assert_same_rows(first_df, second_df)
    files = (
        SnapshotStore(spark, str(tmp_path)).read(refresh.PANEL, ["2023"]).inputFiles()
    )
    data_files = [
        path for path in files if refresh.PANEL.replaced_keys.name not in path
    ]
    assert data_files and all("/monthly_panel/1-" in path for path in data_files)


def test_value_reverted_to_initial_load_is_marked_unchanged(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    refresh.initialize_panel(store, table(spark, "monthly_panel", monthly_series([10])))
    for day, value, outcome in ((1, 20, "updated"), (2, 10, "unchanged")):
        feed = [release_row(2 * day + n, value, day, number=n) for n in (1, 2)]
        merged_df = refresh.merge_releases(store, table(spark, "metric_releases", feed))
        assert dict(merged_df.select("ref_month", "outcome").collect()) == {
            1: outcome,
            2: "inserted",
        }


def test_backfill_resumes_and_rebuilds_only_requested_year(spark, small_dir, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    for year in range(2022, 2027):
        with stopped_at(Location, "publish_text", after_calls=1):
            jobs.annual_backfill(spark, small_dir, store.root)
        assert store.latest().partitions(backfill.HISTORY) == list(
            map(str, range(2022, year + 1))
        )
    files_before = set(backfill.read_years(store).inputFiles())
    cli.main(["backfill", small_dir, store.root, "--rebuild", "2024"])
    rewritten_files = set(backfill.read_years(store).inputFiles()) - files_before
    assert rewritten_files == set(backfill.read_years(store, [2024]).inputFiles())
    assert_matches_sql(backfill.read_years(store), "annual_backfill", small_dir)


def test_incremental_load_recovers_from_interruption_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    for publish_count in (0, 1):
        with stopped_at(Location, "publish_text", after_calls=publish_count):
            jobs.reports_incremental_load(spark, awkward_dir, store.root)
    for _ in range(2):
        ledger_df = jobs.reports_incremental_load(spark, awkward_dir, store.root)
        assert_matches_sql(ledger_df, "reports_incremental_load", awkward_dir)
        assert store.latest().version == 2
    for stored_table in (report_store.MONTHLY_VALUES, report_store.POPULATION_VALUES):
        assert_matches_sql(
            store.read(stored_table), f"report_{stored_table.name}", awkward_dir
        )


def test_reports_loaded_together_can_be_replaced_individually(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    runs = [[("a", "deaths"), ("b", "stays")], [("c", "deaths")], [("d", "stays")]]
    for new_reports in runs:
        files = [
            report_file_row(f"x/{n}.csv", m, "A;2025/Jan", "1100000001 A;1")
            for n, m in new_reports
        ]
        report_store.load_new_reports(store, table(spark, "report_files", files))
    stored_paths_df = store.read(report_store.MONTHLY_VALUES).select("file_path")
    assert normalize_rows(stored_paths_df) == [("x/c.csv",), ("x/d.csv",)]
