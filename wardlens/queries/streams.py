"""Queries that replay an input table through a streaming job and return its stored output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans import report_store
from wardlens.runtime.workspace import new_shared_path
from wardlens.sinks.snapshots import SnapshotStore
from wardlens.sources.tables import TABLE_SCHEMAS, read_table, table_path
from wardlens.streaming import releases
from wardlens.streaming.deliveries import BatchHandler, replay_archive


def stream_report_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest report files as they arrive and summarize the final stored values."""
    store = _replay_stream(
        spark, data_dir, "report_files", report_store.load_new_reports, output_dir
    )
    return report_store.summarise_values(store)


def stream_release_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest revision of each value, handling late and out-of-order releases."""
    store = _replay_stream(
        spark, data_dir, "metric_releases", releases.update_figures, output_dir
    )
    return releases.read_figures(store)


def stream_suspect_months(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the incomplete-month alerts raised, confirmed or cleared by the feed."""
    handler = partial(
        releases.update_alerts, panel=read_table(spark, data_dir, "monthly_panel")
    )
    return _replay_stream(spark, data_dir, "metric_releases", handler, output_dir).read(
        releases.ALERTS
    )


def stream_monthly_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return monthly totals and ratios per state, updated as revisions arrive."""
    store = _replay_stream(
        spark, data_dir, "metric_releases", releases.update_state_totals, output_dir
    )
    return releases.read_state_totals(store)


def stream_publication_lag(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return feed volume, late arrivals and lag by publication day and state."""
    store = _replay_stream(
        spark, data_dir, "metric_releases", releases.update_arrival_counts, output_dir
    )
    return releases.read_publication_lag(store)


def _replay_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    handler: BatchHandler,
    output_dir: str | None,
) -> SnapshotStore:
    store = SnapshotStore(spark, output_dir or new_shared_path(spark, "stream"))
    replay_archive(table_path(data_dir, table), TABLE_SCHEMAS[table], store, handler)
    return store
