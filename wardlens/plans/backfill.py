"""Backfill the annual history table, partitioned by year so each year can be rebuilt separately."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlens import schemas
from wardlens.operators.fact import monthly_fact
from wardlens.operators.rollup import aggregate_years
from wardlens.runtime.workspace import materialized
from wardlens.sinks.snapshots import SnapshotStore, Table
from wardlens.vocabulary import SUSPECT_THRESHOLD

HISTORY = Table(
    "annual_history",
    schemas.struct_of(
        schemas.struct_of(ref_year=schemas.INT), schemas.ANNUAL_INDICATORS
    ),
    partition_by="ref_year",
)


def backfill_years(
    store: SnapshotStore,
    panel: DataFrame,
    estimates: DataFrame,
    threshold: float = SUSPECT_THRESHOLD,
) -> list[int]:
    """Write a partition for each panel year missing from the store, and return those years.

    The years are computed together, since each needs the medians of the whole panel. They are
    committed one at a time, so an interruption never loses a completed year.
    """
    existing_partitions = store.latest().partitions(HISTORY)
    missing_years = [
        int(year)
        for year in HISTORY.partitions_of(panel)
        if year not in existing_partitions
    ]
    if missing_years:
        with materialized(
            _build_annual_rows(panel, estimates, missing_years, threshold)
        ) as annual:
            for year in missing_years:
                with store.update() as draft:
                    draft.replace(
                        HISTORY, annual.where(col("ref_year") == year), [str(year)]
                    )
    return missing_years


def rebuild_years(
    store: SnapshotStore,
    panel: DataFrame,
    estimates: DataFrame,
    years: Collection[int],
    threshold: float = SUSPECT_THRESHOLD,
) -> None:
    """Overwrite the partitions for the given years, leaving all other partitions untouched."""
    annual = _build_annual_rows(panel, estimates, years, threshold)
    with store.update() as draft:
        draft.replace(HISTORY, annual, [str(year) for year in years])


def read_years(store: SnapshotStore, years: Collection[int] | None = None) -> DataFrame:
    """Read the annual history table, pruning partitions to ``years`` if given."""
    return store.read(HISTORY, None if years is None else [str(year) for year in years])


def _build_annual_rows(
    panel: DataFrame, estimates: DataFrame, years: Collection[int], threshold: float
) -> DataFrame:
    year_filter = min(years) if len(years) == 1 else None
    fact = monthly_fact(panel, estimates, threshold, year_filter)
    return aggregate_years(fact.where(col("ref_year").isin(list(years))))
