"""Batch queries on the publisher's feed of new and revised metric values."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators import history
from wardlens.operators.releases import pivot_releases
from wardlens.plans import refresh
from wardlens.runtime.workspace import new_shared_path
from wardlens.sinks.snapshots import SnapshotStore
from wardlens.sources.tables import read_table
from wardlens.vocabulary import CLOSED_YEAR


def align_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the feed to one row per entity and month, using each metric's latest revision."""
    return pivot_releases(_read_releases(spark, data_dir))


def merge_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the panel, upsert the feed into it, and return it with each row's merge outcome."""
    store = SnapshotStore(spark, output_dir or new_shared_path(spark, "panel"))
    refresh.initialize_panel(store, read_table(spark, data_dir, "monthly_panel"))
    return refresh.merge_releases(store, _read_releases(spark, data_dir))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each metric value with its validity interval."""
    return history.build_version_history(_read_releases(spark, data_dir))


def kpis_as_published(
    spark: SparkSession, data_dir: str, year: int = CLOSED_YEAR + 1
) -> DataFrame:
    """Return point-in-time monthly totals as of the start of each month of ``year``."""
    return history.compute_as_of_totals(_read_releases(spark, data_dir), year)


def _read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_releases")
