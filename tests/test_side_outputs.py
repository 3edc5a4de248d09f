"""Tests for the side outputs that queries write in addition to their returned rows."""

from tests.support.builders import read_csv_lines
from tests.support.comparison import assert_same_rows
from wardlens.operators.clustering.published import ProfileModel
from wardlens.queries import indicators, jobs, profiles, quality
from wardlens.sources.annual_sheet import read_figures
from wardlens.sources.locale_csv import read_locale_csv
from wardlens.vocabulary import METRICS


def test_suspect_months_are_exported_to_csv(spark, small_dir, tmp_path):
    suspect_df = indicators.suspect_audit(spark, small_dir, str(tmp_path))
    exported_df = read_locale_csv(
        spark, str(tmp_path / "suspect_months"), suspect_df.schema
    )
    assert assert_same_rows(exported_df, suspect_df)


def test_invalid_months_are_quarantined_with_their_metrics(spark, small_dir, tmp_path):
    violations_df = quality.validate_panel(spark, small_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantined_months"))
    assert set(METRICS) < set(quarantined_df.columns)
    assert assert_same_rows(quarantined_df.select(violations_df.columns), violations_df)


def test_saved_model_reproduces_training_run_assignments(spark, small_dir, tmp_path):
    assigned_df = profiles.assign_nearest_profile(spark, small_dir, str(tmp_path))
    model = ProfileModel.load(spark, str(tmp_path / "profile_model"))
    scored_df = model.score(read_figures(spark, small_dir)).join(
        assigned_df, "entity_id", "left_semi"
    )
    assert assert_same_rows(scored_df.select(assigned_df.columns), assigned_df)


def test_state_job_writes_monthly_annual_and_suspect_outputs(
    spark, small_dir, tmp_path
):
    states_df = jobs.state_indicators(spark, small_dir, str(tmp_path))
    assert len(read_csv_lines(tmp_path / "annual_indicators")) == 1 + states_df.count()
    flagged_lines = [
        line for line in read_csv_lines(tmp_path / "monthly_fact") if ";True;" in line
    ]
    assert flagged_lines and len(
        read_csv_lines(tmp_path / "suspect_months")
    ) == 1 + len(flagged_lines)
