"""Batch and streaming tests for the release feed. Releases and reports are synthetic."""

import os

import pytest

from tests.support.builders import (
    release_row,
    report_file_row,
    monthly_series,
    write_files,
    write_parquet,
    write_tables,
)
from tests.support.comparison import assert_matches_sql, normalize_rows
from tests.support.stops import stopped_at
from wardlens import cli
from wardlens.operators.history import build_version_history
from wardlens.plans import refresh, report_store
from wardlens.queries import streams
from wardlens.runtime.files import Location
from wardlens.sinks.snapshots import SnapshotStore
from wardlens.sources.tables import read_table
from wardlens.streaming import releases


@pytest.fixture
def store(spark, tmp_path):
    return SnapshotStore(spark, str(tmp_path / "store"))


@pytest.fixture
def deliver(store, tmp_path):
    """Return a helper that writes one release file and runs a stream until it is processed."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_ingest(view, rows, *options):
        write_parquet(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
            "metric_releases",
            rows,
        )
        cli.main(["follow-feed", view, str(landing_dir), store.root, *options])

    return write_and_ingest


def test_skewed_entities_get_same_history_without_window(spark, awkward_dir):
    feed_df = read_table(spark, awkward_dir, "metric_releases")
    release_counts = sorted(
        row["count"] for row in feed_df.groupBy("entity_id").count().collect()
    )
    history_df = build_version_history(feed_df, crowded_above=release_counts[0] - 10)
    assert len(history_df.inputFiles()) > 1
    assert_matches_sql(history_df, "revision_history", awkward_dir)


def test_late_arriving_older_release_is_ignored(store, deliver):
    misspelled_release = release_row(7, 1, metric="amonut")
    deliver("figures", [release_row(1, None, day=5), misspelled_release])
    deliver("figures", [release_row(2, 80, day=2), misspelled_release])
    assert normalize_rows(
        releases.read_figures(store).select("release_id", "metric_value")
    ) == [(1, None)]
    assert normalize_rows(store.read(refresh.UNKNOWN_RELEASES).select("metric")) == [
        ("amonut",)
    ]


def test_revision_replaces_value_in_totals_when_state_changes(store, deliver):
    deliver("totals", [release_row(1, 10)])
    deliver("totals", [release_row(2, 12, day=2, state_code=41)])
    totals_df = releases.read_state_totals(store).select(
        "state_code", "entities", "admissions"
    )
    assert normalize_rows(totals_df) == [(41, 1, 12)]


def test_alert_is_raised_then_cleared(store, deliver, tmp_path):
    tables_dir = write_tables(
        tmp_path / "in", monthly_panel=monthly_series([100, 100, 100])
    )
    deliver("alerts", [release_row(1, 20, number=4)], "--tables", tables_dir)
    assert normalize_rows(store.read(releases.ALERTS)) == [
        (1, "2025-04", 20, 0.2, False, True)
    ]
    deliver("alerts", [release_row(2, 95, day=2, number=4)], "--tables", tables_dir)
    assert store.read(releases.ALERTS).isEmpty()


def test_redelivered_release_is_deduplicated(store, deliver):
    deliver("lag", [release_row(1, 1), release_row(1, 1)])
    deliver("lag", [release_row(1, 1), release_row(2, 1)])
    assert normalize_rows(releases.read_publication_lag(store).select("releases")) == [
        (2,)
    ]


@pytest.mark.parametrize("name", ["stream_publication_lag", "stream_monthly_kpis"])
def test_interrupted_stream_resumes_from_checkpoint(spark, awkward_dir, store, name):
    query = getattr(streams, name)
    with stopped_at(Location, "publish_text", after_calls=1):
        query(spark, awkward_dir, store.root)
    assert_matches_sql(query(spark, awkward_dir, store.root), name, awkward_dir)
    assert store.latest().version == 3


def test_multi_file_archive_is_replayed_in_place(spark, awkward_dir, store, tmp_path):
    feed_df = read_table(spark, awkward_dir, "metric_releases")
    feed_df.repartition(5).write.parquet(str(tmp_path / "metric_releases.parquet"))
    upserted_df = streams.stream_release_upsert(spark, str(tmp_path), store.root)
    assert_matches_sql(upserted_df, "stream_release_upsert", awkward_dir)
    assert (
        store.latest().version == 3 and not (tmp_path / "store" / "deliveries").exists()
    )


def test_reports_are_ingested_incrementally_from_landing_dir(store, tmp_path):
    for name, value in (("m.csv", 1), ("z.csv", 2), ("a.csv", 3)):
        file = report_file_row(
            f"batch/{name}", "deaths", "A;2025/Jan", f"1100000001 A;{value}"
        )
        cli.main(
            ["follow-reports", write_files(tmp_path / "landing", [file]), store.root]
        )
    summary_df = report_store.summarise_values(store)
    assert normalize_rows(summary_df) == [
        ("batch", "deaths", "batch/z.csv", 1, 0, 2, "2025-01")
    ]
    ledger_df = report_store.read_ledger(store).orderBy("first_run")
    assert [row.status for row in ledger_df.collect()] == [
        "replaced",
        "current",
        "superseded",
    ]


def test_store_syncs_modified_and_deleted_files(store, tmp_path):
    def sync(run_no, **reports):
        """Sync the store to a directory of reports, each given as (value, modification time)."""
        input_dir = tmp_path / f"folder-{run_no}"
        for name, (value, mtime) in reports.items():
            file = report_file_row(
                f"b/{name}.csv", "deaths", "A;2025/Jan", f"1100000001 A;{value}"
            )
            write_files(input_dir, [file])
            os.utime(input_dir / file["file_path"], (mtime, mtime))
        cli.main(["follow-reports", str(input_dir), store.root])
        return normalize_rows(
            store.read(report_store.MONTHLY_VALUES).select("file_path", "metric_value")
        )

    assert sync(1, _a=(1, 10), z=(2, 10)) == [("b/z.csv", 2)]
    assert sync(2, _a=(1, 10), z=(999, 20)) == [("b/z.csv", 999)]
    assert sync(3, _a=(1, 10)) == [("b/_a.csv", 1)]
    runs_df = report_store.read_runs(store).select(
        "file_path", "run_no", "action", "value_total"
    )
    assert sorted(runs_df.collect()) == [
        ("b/_a.csv", 1, "added", None),
        ("b/_a.csv", 2, "unchanged", None),
        ("b/_a.csv", 3, "unchanged", 1),
        ("b/z.csv", 1, "added", 2),
        ("b/z.csv", 2, "replaced", 999),
    ]
