"""Tests for physical plan properties that results on small datasets would not reveal."""

import re

import pytest

from tests.support.builders import monthly_series, write_tables
from wardlens.queries.listing import all_queries
from wardlens.runtime import parallel


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    """Yield a helper that returns a query's physical plan with auto-broadcast joins disabled."""

    def explain_query(name: str, data_dir: str = small_dir) -> str:
        all_queries()[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield explain_query
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("report_catalog", 0),
        ("report_monthly_values", 2),
        ("flag_incomplete_periods", 2),
        ("annual_indicators", 3),
        ("check_year_complete", 2),
        ("open_year_comparison", 3),
        ("dashboard_extract", 0),
        ("align_metrics", 1),
        ("revision_history", 1),
    ],
)
def test_plans_have_expected_shuffle_count_and_no_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert len(re.findall(r"Arguments: hashpartitioning", plan)) == shuffles
    assert not re.search("Broadcast|Cartesian|Python|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["sql_headline_kpis", "slice_filters", "entity_detail"]
)
def test_closed_year_filter_is_pushed_down_and_columns_are_pruned(plan_of, name):
    plan = plan_of(name)
    assert "EqualTo(ref_year,2025)" in plan
    assert "published_avg_stay" not in plan


def test_annual_table_scans_panel_once(spark, plan_of):
    spark.sparkContext.setJobGroup("planning", "")
    plan = plan_of("annual_indicators")
    spark.sparkContext.setJobGroup("other", "")
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    assert plan.count("monthly_panel.parquet") == 1


def test_state_ranking_applies_partial_top_n_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of("top_occupancy_by_state"))


@pytest.mark.parametrize("name", ["monthly_fact", "annual_indicators"])
def test_full_monthly_rows_are_not_buffered_in_partial_aggregation(plan_of, name):
    assert "partial_first" not in plan_of(name)


@pytest.mark.parametrize("tasks_per_core", [1, 3])
def test_partition_count_scales_with_panel_size_in_single_shuffle(
    spark, plan_of, tmp_path, monkeypatch, tasks_per_core
):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 100)
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    rows = [
        row
        for entity_id in range(50 * num_tasks)
        for row in monthly_series([9, 1], entity_id)
    ]
    plan = plan_of("monthly_fact", write_tables(tmp_path, monthly_panel=rows))
    shuffles = re.findall(r"admissions.*\nArguments: hashpartitioning\((.*)\)", plan)
    assert [re.sub(r"#\w+", "", keys) for keys in shuffles] == [
        f"entity_id, {num_tasks}"
    ]


@pytest.mark.parametrize(
    ("size", "key", "crowded"),
    [
        (0, "id", False),
        (20_000, "id DIV 5", False),
        (20_000, "if(id < 300, 0, id)", False),
        (20_000, "if(id < 4000, 0, id)", True),
        (20_000, "if(id < 4000, NULL, id)", True),
        (200_000, "id DIV 900", True),
    ],
)
def test_partition_count_and_skew_match_with_and_without_key_stats(
    spark, monkeypatch, size, key, crowded
):
    monkeypatch.setattr(parallel, "ROWS_PER_TASK", 1_000)
    df = spark.range(size).selectExpr(f"{key} AS key")
    key_stats = parallel.collect_key_stats(df, "key")
    num_partitions = parallel.estimate_partitions(df)
    assert parallel.estimate_partitions(df, key_stats) == num_partitions
    assert parallel.is_skewed(df, "key", num_partitions, key_stats) == crowded
    assert parallel.is_skewed(df, "key", num_partitions) == crowded
