"""Incremental monthly update: upsert releases into the stored panel and refresh derived tables.

An update writes only the changed months and the derived rows of the affected entities.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import DecimalType

from wardlens import schemas
from wardlens.functions.indicators import HEADLINE_INDICATORS
from wardlens.operators import releases as feed
from wardlens.operators import rollup
from wardlens.operators.completeness import (
    SUSPECT_COLUMNS,
    partition_months_by_entity,
    suspect_months,
)
from wardlens.operators.fact import fact_of_months
from wardlens.operators.frames import fingerprint
from wardlens.operators.population import latest_population
from wardlens.runtime.parallel import run_concurrently
from wardlens.runtime.workspace import materialized
from wardlens.schemas import DOUBLE, LONG, STRING, struct_of
from wardlens.sinks.snapshots import Draft, SnapshotStore, Table
from wardlens.vocabulary import (
    CLOSED_YEAR,
    ENTITY_MONTH_KEY,
    METRICS,
    SUSPECT_THRESHOLD,
)

_ENTITY_KEY = ("entity_id",)

PANEL = Table(
    "monthly_panel",
    struct_of(schemas.MONTHLY_PANEL, outcome=STRING, as_loaded=schemas.METRIC_COLUMNS),
    partition_by="ref_year",
    key=ENTITY_MONTH_KEY,
)
"""Updated rows keep their original metric values in ``as_loaded``, the baseline for ``outcome``."""

UNKNOWN_RELEASES = Table("unknown_releases", schemas.METRIC_RELEASES)
FACT = Table(
    "monthly_fact", schemas.MONTHLY_FACT, partition_by="ref_year", key=_ENTITY_KEY
)
ANNUAL = Table("annual_indicators", schemas.ANNUAL_INDICATORS, key=_ENTITY_KEY)
SUSPECTS = Table(
    "suspect_months",
    schemas.select_fields(schemas.MONTHLY_FACT, SUSPECT_COLUMNS),
    key=_ENTITY_KEY,
)
NATIONAL = Table(
    "national_kpis",
    struct_of(
        admissions=DOUBLE,
        bed_days=DOUBLE,
        amount=DecimalType(38, 2),
        deaths=DOUBLE,
        beds_public=DOUBLE,
        beds_all=DOUBLE,
        population=LONG,
        days_in_period=LONG,
        **dict.fromkeys(HEADLINE_INDICATORS, DOUBLE),
    ),
)

_DERIVED_FROM_KEY = "derived_from"
"""Snapshot metadata key for the inputs, other than the panel, used to build the derived tables."""


def initialize_panel(store: SnapshotStore, panel: DataFrame) -> None:
    """Write the initial monthly panel, unless the store already has one."""
    if not store.latest().has(PANEL):
        months = partition_months_by_entity(panel).selectExpr(
            "*", "NULL AS outcome", "NULL AS as_loaded"
        )
        with store.update() as draft:
            draft.replace(PANEL, months)


def merge_releases(store: SnapshotStore, releases: DataFrame) -> DataFrame:
    """Upsert releases into the stored panel, and return the updated panel.

    ``outcome`` is each row's net change since the initial load, across all merges.
    """
    with store.update() as draft, _changed_months(draft, releases) as changed_rows:
        draft.upsert(PANEL, changed_rows, changed_rows)
        draft.notes.pop(_DERIVED_FROM_KEY, None)
    months = draft.read(PANEL).fillna({"outcome": "unchanged"})
    return months.select(
        *ENTITY_MONTH_KEY, "entity_name", "state_code", *METRICS, "outcome"
    )


def run_monthly_update(
    store: SnapshotStore,
    panel: DataFrame,
    releases: DataFrame,
    estimates: DataFrame,
    year: int = CLOSED_YEAR,
    threshold: float = SUSPECT_THRESHOLD,
) -> DataFrame:
    """Apply releases to all stored tables atomically, and return the stored annual table.

    ``panel`` is only used for the initial load. The derived tables get a full refresh on the
    first run and whenever the population, year or threshold differs from the previous run.
    """
    derive_fact = partial(fact_of_months, estimates=estimates, threshold=threshold)
    input_signature = f"{fingerprint(latest_population(estimates))} {year} {threshold}"
    initialize_panel(store, panel)
    if store.latest().notes.get(_DERIVED_FROM_KEY) != input_signature:
        with store.update() as draft:
            _derive_tables(draft, draft.replace, derive_fact(draft.read(PANEL)), year)
            draft.notes[_DERIVED_FROM_KEY] = input_signature
    with store.update() as draft, _changed_months(draft, releases) as changed_rows:
        if not changed_rows.isEmpty():
            draft.upsert(PANEL, changed_rows, changed_rows)
            # One release can change an entity's median, and so the suspect flag of any of its months.
            with materialized(
                changed_rows.select(*_ENTITY_KEY).distinct()
            ) as affected_entities:
                fact = derive_fact(draft.read(PANEL, among=affected_entities))
                _derive_tables(
                    draft, partial(draft.upsert, replaced=affected_entities), fact, year
                )
    return store.read(ANNUAL)


def set_aside_unknown(draft: Draft, releases: DataFrame) -> None:
    """Quarantine releases with an unknown metric for review, skipping those already stored."""
    new_releases = feed.filter_unknown_releases(releases).join(
        draft.read(UNKNOWN_RELEASES), "release_id", "left_anti"
    )
    draft.append(UNKNOWN_RELEASES, new_releases)


@contextmanager
def _changed_months(draft: Draft, releases: DataFrame) -> Iterator[DataFrame]:
    """Yield the panel rows that the releases update or insert.

    Releases with an unknown metric are quarantined concurrently.
    """
    known_releases = feed.filter_known_releases(releases)
    metrics_struct = f"struct({', '.join(METRICS)})"
    pruned_panel = draft.read(PANEL, PANEL.partitions_of(known_releases))
    existing_rows = pruned_panel.join(
        known_releases, list(ENTITY_MONTH_KEY), "left_semi"
    )
    existing_rows = existing_rows.withColumn(
        "as_loaded", expr(f"if(outcome IS NULL, {metrics_struct}, as_loaded)")
    )
    merged = feed.upsert_releases(
        existing_rows.drop("outcome"), known_releases, "right"
    )
    outcome = expr(
        f"CASE WHEN as_loaded IS NULL THEN 'inserted' WHEN as_loaded <=> {metrics_struct} THEN 'unchanged'"
        " ELSE 'updated' END"
    )
    changes = materialized(
        merged.where("outcome <> 'unchanged'").withColumn("outcome", outcome)
    )
    with ExitStack() as stack:
        yield run_concurrently(
            draft.spark,
            changes=partial(stack.enter_context, changes),
            set_aside=partial(set_aside_unknown, draft, releases),
        )["changes"]


def _derive_tables(
    draft: Draft,
    write_table: Callable[[Table, DataFrame], DataFrame],
    fact: DataFrame,
    year: int,
) -> None:
    """Write the fact, annual and suspect rows with ``write_table``, and rebuild national totals.

    ``fact`` may cover all entities or a subset.
    """
    stored_fact = write_table(FACT, fact)

    def write_totals() -> None:
        write_table(ANNUAL, rollup.aggregate_year(stored_fact, year))
        draft.replace(NATIONAL, rollup.network_totals(draft.read(ANNUAL)))

    write_suspects = partial(write_table, SUSPECTS, suspect_months(stored_fact))
    run_concurrently(draft.spark, totals=write_totals, suspects=write_suspects)
