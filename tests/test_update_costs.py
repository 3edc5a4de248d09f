"""Tests that updates write only changed rows and jobs scan their input once, on synthetic data."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf

from tests.support.builders import release_row, monthly_series, table
from wardlens.plans import refresh
from wardlens.queries import jobs
from wardlens.runtime import workspace
from wardlens.sinks.snapshots import SnapshotStore
from wardlens.streaming import releases

ENTITIES = range(200)


def count_last_written_rows(store: SnapshotStore) -> int:
    files = Path(store.root).glob(f"*/{store.latest().version}-*/*/*.parquet")
    return sum(pq.read_metadata(file).num_rows for file in files)


def with_column_read_counter(df, column):
    """Return the DataFrame and an accumulator that counts evaluations of ``column``."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read(value):
        read_count.add(1)
        return value

    return (
        df.withColumn(column, udf(count_read, df.schema[column].dataType)(column)),
        read_count,
    )


def with_row_read_counter(df):
    """Return the DataFrame and an accumulator that counts rows read, despite column pruning."""
    read_count = df.sparkSession.sparkContext.accumulator(0)

    def count_read():
        read_count.add(1)
        return True

    return df.where(udf(count_read, "boolean").asNondeterministic()()), read_count


@pytest.fixture
def panel(spark):
    return table(
        spark,
        "monthly_panel",
        [row for n in ENTITIES for row in monthly_series([90, 99, 9], n)],
    )


@pytest.fixture
def deliveries(spark):
    """Two batches: an initial release for every entity, then a single revision."""
    initial_rows = [release_row(n, 95, entity_id=n) for n in ENTITIES]
    return [
        table(spark, "metric_releases", rows)
        for rows in (initial_rows, [release_row(999, 80, day=2)])
    ]


def test_single_release_rewrites_only_affected_entity(
    spark, tmp_path, panel, deliveries
):
    store = SnapshotStore(spark, str(tmp_path))
    estimates_df = table(spark, "population_estimates", [])
    for batch_df in deliveries:
        annual_df = refresh.run_monthly_update(store, panel, batch_df, estimates_df)
    assert 0 < count_last_written_rows(store) <= 11
    assert dict(annual_df.groupBy("admissions").count().collect()) == {
        95 + 99: 199,
        80 + 99: 1,
    }


def test_entity_semi_join_runs_before_retired_months_anti_join(
    spark, tmp_path, panel, deliveries, written_plans
):
    store = SnapshotStore(spark, str(tmp_path))
    estimates_df = table(spark, "population_estimates", [])
    refresh.run_monthly_update(store, panel, deliveries[1], estimates_df)
    *_, update_plan = (
        plan for path, plan in written_plans.items() if f"/{refresh.FACT.name}/" in path
    )
    assert update_plan.index("LeftAnti") < update_plan.index("LeftSemi")


def test_stored_panel_files_are_sorted_by_entity(spark, tmp_path, panel):
    refresh.initialize_panel(SnapshotStore(spark, str(tmp_path)), panel.repartition(7))
    files = tmp_path.glob(f"{refresh.PANEL.name}/*/*/*.parquet")
    ids_by_file = [pq.read_table(file)["entity_id"].to_pylist() for file in files]
    assert ids_by_file and all(ids == sorted(ids) for ids in ids_by_file)


@pytest.mark.parametrize(
    "name", ["update_figures", "update_state_totals", "update_alerts"]
)
def test_streaming_update_writes_few_rows_for_single_release(
    spark, tmp_path, panel, deliveries, name
):
    store = SnapshotStore(spark, str(tmp_path))
    extra_args = [panel] * (name == "update_alerts")
    for batch_df in deliveries:
        getattr(releases, name)(store, batch_df, *extra_args)
    assert 0 < count_last_written_rows(store) <= 4
    assert store.read(releases.FIGURES).count() == len(ENTITIES)


def test_large_summary_is_computed_once(spark):
    row_count = 2 * workspace.SMALL_TABLE_ROWS
    df, read_count = with_column_read_counter(spark.range(row_count), "id")
    assert (
        workspace.materialize_summary(df).distinct().count()
        == read_count.value
        == row_count
    )
