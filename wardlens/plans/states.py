"""Build the state-level dashboard's extract, CSV export and datasets for its visuals."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from wardlens import schemas
from wardlens.headers import to_portuguese
from wardlens.operators import dashboard, measures
from wardlens.operators.checks import require_count
from wardlens.operators.clustering.segmentation import cluster_within_groups
from wardlens.operators.dashboard import DEFAULT_SELECTION, DETAIL_MEASURES, Slicers
from wardlens.operators.fact import build_state_fact
from wardlens.operators.ordering import with_position
from wardlens.operators.rollup import aggregate_year
from wardlens.plans.dashboard import DATASETS, EXTRACT, write_datasets
from wardlens.runtime.workspace import materialize
from wardlens.schemas import MONEY_TOTAL, STRING, struct_of
from wardlens.sinks.locale_csv import write_locale_csv
from wardlens.sources.locale_csv import read_locale_csv
from wardlens.vocabulary import (
    CLOSED_YEAR,
    ENTITY_COLUMNS,
    PROFILE_METRICS,
    HIGH_OCCUPANCY_THRESHOLD_PCT,
)

INPUTS = ("monthly_panel", "population_estimates", "state_registry")
STATES = "states"

# The dashboard expects string IDs, and state amounts need higher precision than district amounts.
_IMPORTED_TYPES = {"entity_id": STRING, "amount": MONEY_TOTAL}


def build_state_extract(
    panel: DataFrame, estimates: DataFrame, states: DataFrame, year: int = CLOSED_YEAR
) -> DataFrame:
    """Build the dashboard's base table with states as entities, labelled by abbreviation.

    Profiles come from clustering the states' closed-year metrics, and are null if the states
    cannot be clustered.
    """
    fact = materialize(build_state_fact(panel, estimates, states))
    metrics = materialize(
        aggregate_year(fact, year).select(*ENTITY_COLUMNS, *PROFILE_METRICS)
    )
    registry = states.selectExpr("state_code AS entity_id", "state_abbr AS entity_abbr")
    fact_with_state = fact.withColumn("state_code", col("entity_id"))
    labelled = dashboard.with_chart_label(fact_with_state, registry)
    profiled = dashboard.with_profile(labelled, cluster_within_groups(metrics, ()))
    extract = dashboard.with_slicer_columns(profiled, year)
    return materialize(extract.select(*schemas.DASHBOARD_EXTRACT.names))


def refresh_state_dashboard(
    extract: DataFrame, output_dir: str, slicers: Slicers = DEFAULT_SELECTION
) -> dict[str, DataFrame]:
    """Overwrite the standard datasets, the per-state time series and the per-state summary."""
    state_datasets = {
        "state_series": partial(
            dashboard.admissions_series, by=["entity_id", "entity_abbr"]
        ),
        STATES: _summarise_states,
    }
    return write_datasets(
        extract.where(slicers.condition()), DATASETS | state_datasets, output_dir
    )


def export_portuguese_file(
    extract: DataFrame, output_dir: str, year: int = CLOSED_YEAR
) -> DataFrame:
    """Write the state extract as one CSV file with Portuguese headers, and read it back.

    A single partition is safe here: there is at most one row per two-digit state code and month.
    """
    types = [
        _IMPORTED_TYPES.get(field.name, field.dataType)
        for field in schemas.DASHBOARD_EXTRACT
    ]
    headers = to_portuguese(extract.columns, year)
    schema = struct_of(**dict(zip(headers, types)))
    path = f"{output_dir}/{EXTRACT}"
    ordered = extract.repartition(1).sortWithinPartitions("entity_id", "period")
    write_locale_csv(schemas.conform_to_schema(ordered.toDF(*headers), schema), path)
    imported = read_locale_csv(extract.sparkSession, path, schema)
    require_count(imported.count(), extract.count(), "The exported extract")
    return imported


def _summarise_states(months: DataFrame) -> DataFrame:
    group_keys = ["entity_id", "entity_abbr", "entity_name", "region", "cluster_name"]
    measure_names = ["admissions", *DETAIL_MEASURES]
    ranked = with_position(
        measures.compute_measures(months, group_keys, measure_names),
        dashboard.occupancy_order(),
    )
    is_high_occupancy = coalesce(
        col("occupancy_pct") > HIGH_OCCUPANCY_THRESHOLD_PCT, lit(False)
    )
    return ranked.select(
        *group_keys,
        "position",
        *measure_names,
        is_high_occupancy.alias(f"above_{HIGH_OCCUPANCY_THRESHOLD_PCT}"),
    ).withColumnsRenamed(
        {
            "entity_id": "state_code",
            "entity_abbr": "state_abbr",
            "entity_name": "state_name",
        }
    )
