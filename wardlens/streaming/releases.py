"""Micro-batch handlers for the publisher's release feed.

Each ``update_...`` function is a handler for :func:`wardlens.streaming.deliveries.start_stream` and
needs its own store. It writes only the figures and alerts changed by the ``delivery`` micro-batch.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from wardlens import schemas
from wardlens.functions import periods
from wardlens.operators import releases as feed
from wardlens.operators.completeness import deduplicate_months
from wardlens.plans.refresh import set_aside_unknown
from wardlens.runtime.parallel import run_concurrently
from wardlens.runtime.workspace import materialized
from wardlens.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, STRING, struct_of
from wardlens.sinks.snapshots import Draft, SnapshotStore, Table
from wardlens.vocabulary import ENTITY_MONTH_KEY, SUSPECT_THRESHOLD

_PERIOD_PARTITION_EXPR = (
    "lpad(string(ref_year), 4, '0') || '-' || lpad(string(ref_month), 2, '0')"
)
_ENTITY_HASH_PARTITION_EXPR = "pmod(xxhash64(entity_id), 16)"
_PUBLICATION_MONTH_PARTITION_EXPR = "year(published_day) * 100 + month(published_day)"

FIGURES = Table(
    "current_figures",
    schemas.select_fields(
        schemas.METRIC_RELEASES,
        [*feed.FIGURE_KEY, *feed.VERSION_ORDER, "state_code", "metric_value"],
    ),
    partition_by=_PERIOD_PARTITION_EXPR,
    key=feed.FIGURE_KEY,
)
STATE_SUMS = Table(
    "state_sums",
    struct_of(
        state_code=LONG,
        ref_year=INT,
        ref_month=INT,
        entities=LONG,
        **dict.fromkeys(feed.SUMMED_METRICS, schemas.MONEY_TOTAL),
        **{f"{name}_values": LONG for name in feed.SUMMED_METRICS},
    ),
    partition_by=_PERIOD_PARTITION_EXPR,
)
BASELINE = Table(
    "baseline",
    schemas.select_fields(schemas.MONTHLY_PANEL, [*ENTITY_MONTH_KEY, "admissions"]),
    partition_by=_ENTITY_HASH_PARTITION_EXPR,
)
ALERTS = Table(
    "suspect_alerts",
    struct_of(
        entity_id=LONG,
        period=STRING,
        admissions=DOUBLE,
        median_ratio=DOUBLE,
        was_suspect=BOOLEAN,
        suspect=BOOLEAN,
    ),
    key=("entity_id",),
)
ARRIVALS = Table(
    "arrivals",
    struct_of(
        release_id=LONG,
        published_day=DATE,
        state_code=LONG,
        late=BOOLEAN,
        delay_seconds=LONG,
        lag_days=INT,
    ),
    partition_by=_PUBLICATION_MONTH_PARTITION_EXPR,
)
ARRIVAL_COUNTS = Table(
    "arrival_counts",
    struct_of(
        published_day=DATE,
        state_code=LONG,
        releases=LONG,
        late_releases=LONG,
        max_delay_seconds=LONG,
        total_lag_days=LONG,
    ),
    partition_by=_PUBLICATION_MONTH_PARTITION_EXPR,
)


def update_figures(store: SnapshotStore, delivery: DataFrame) -> None:
    """Upsert the latest version of each figure and quarantine unknown metrics."""
    with store.update() as draft, _select_effective_releases(draft, delivery) as (
        updates_df,
        _,
    ):
        run_concurrently(
            store.spark,
            figures=partial(_upsert_current_figures, draft, updates_df),
            set_aside=partial(set_aside_unknown, draft, delivery),
        )


def update_state_totals(store: SnapshotStore, delivery: DataFrame) -> None:
    """Apply deltas (new minus old) to the state totals so revisions are not double-counted."""
    with store.update() as draft, _select_effective_releases(draft, delivery) as (
        updates_df,
        partitions,
    ):
        before_df = draft.read(FIGURES, partitions).join(
            updates_df, list(ENTITY_MONTH_KEY), "left_semi"
        )
        unchanged_df = before_df.join(updates_df, list(feed.FIGURE_KEY), "left_anti")
        after_df = unchanged_df.unionByName(updates_df.drop("revises"))
        sums_df = feed.update_running_sums(
            draft.read(STATE_SUMS, partitions), before_df, after_df
        )
        run_concurrently(
            store.spark,
            figures=partial(_upsert_current_figures, draft, updates_df),
            sums=partial(draft.replace, STATE_SUMS, sums_df, partitions),
        )


def update_alerts(
    store: SnapshotStore,
    delivery: DataFrame,
    panel: DataFrame,
    threshold: float = SUSPECT_THRESHOLD,
) -> None:
    """Raise or clear alerts for each entity whose admissions changed in the micro-batch.

    The panel is read once, in the first micro-batch, and stored as the baseline for later ones.
    """
    admissions_df = delivery.where("metric = 'admissions'")
    with store.update() as draft, _select_effective_releases(draft, admissions_df) as (
        updates_df,
        _,
    ):
        if not draft.has(BASELINE):
            draft.replace(
                BASELINE, deduplicate_months(panel.select(*BASELINE.schema.names))
            )
        _upsert_current_figures(draft, updates_df)
        affected_entities_df = updates_df.select("entity_id").distinct()
        baseline_df = draft.read(BASELINE, BASELINE.partitions_of(updates_df))
        alerts_df = feed.build_suspect_alerts(
            baseline_df.join(affected_entities_df, "entity_id", "left_semi"),
            draft.read(FIGURES).join(affected_entities_df, "entity_id", "left_semi"),
            threshold,
        )
        draft.upsert(ALERTS, alerts_df, affected_entities_df)


def update_arrival_counts(store: SnapshotStore, delivery: DataFrame) -> None:
    """Count new releases. Deduplication relies on duplicates sharing a publication month."""
    with store.update() as draft:
        partitions = ARRIVALS.partitions_of(
            delivery.selectExpr("date(published_at) AS published_day")
        )
        existing_df = draft.read(ARRIVALS, partitions)
        new_df = feed.compute_arrival_delays(delivery).join(
            existing_df, "release_id", "left_anti"
        )
        appended_df = draft.append(ARRIVALS, new_df)
        counts_df = feed.add_arrivals(
            draft.read(ARRIVAL_COUNTS, partitions), appended_df
        )
        draft.replace(ARRIVAL_COUNTS, counts_df, partitions)


def read_figures(store: SnapshotStore) -> DataFrame:
    return store.read(FIGURES).select(
        "entity_id",
        periods.period().alias("period"),
        "metric",
        "release_id",
        "metric_value",
        "published_at",
    )


def read_state_totals(store: SnapshotStore) -> DataFrame:
    return feed.state_month_totals(store.read(STATE_SUMS))


def read_publication_lag(store: SnapshotStore) -> DataFrame:
    return store.read(ARRIVAL_COUNTS).selectExpr(
        "* EXCEPT (total_lag_days)", "total_lag_days / releases AS mean_lag_days"
    )


@contextmanager
def _select_effective_releases(
    draft: Draft, delivery: DataFrame
) -> Iterator[tuple[DataFrame, list[str]]]:
    """Yield the releases that add or supersede a figure, and the micro-batch's period partitions."""
    incoming_df = feed.filter_known_releases(delivery).select(*FIGURES.schema.names)
    partitions = FIGURES.partitions_of(incoming_df)
    with materialized(
        feed.filter_newer_versions(incoming_df, draft.read(FIGURES, partitions))
    ) as updates_df:
        yield updates_df, partitions


def _upsert_current_figures(draft: Draft, winners: DataFrame) -> None:
    draft.upsert(FIGURES, winners, winners.where("revises"))
