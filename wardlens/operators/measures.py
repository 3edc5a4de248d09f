"""Dashboard measures that are valid under any filter or grouping.

Each measure is a formula over additive totals. Subtotals and alternative selections are
therefore computed from a small pre-aggregate instead of from the monthly rows.
Unlike the annual table, measures include suspect months and weight beds by days in the month.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from wardlens.vocabulary import HIGH_OCCUPANCY_THRESHOLD_PCT

TOTALS = {
    "admissions": "sum(double(admissions))",
    "bed_days": "sum(double(bed_days))",
    "amount": "sum(amount)",
    "deaths": "sum(double(deaths))",
    "beds": "sum(double(beds_public))",
    "capacity": "sum(double(beds_public) * days_in_month)",
    "months": "count(beds_public)",
    "residents": "sum(double(population))",
    "populated": "count(population)",
}
MEASURES = {
    "admissions": "{admissions}",
    "bed_days": "{bed_days}",
    "amount": "CAST({amount} AS decimal(28, 2))",
    "deaths": "{deaths}",
    "avg_beds": "try_divide({beds}, {months})",
    "occupancy_pct": "try_divide(100 * {bed_days}, {capacity})",
    "avg_stay": "try_divide({bed_days}, {admissions})",
    "avg_cost": "try_divide(double({amount}), {admissions})",
    "mortality_pct": "try_divide(100 * {deaths}, {admissions})",
    "beds_per_1k": "try_divide(1000 * {beds} * {populated}, {months} * {residents})",
}
CARD_MEASURES = ("admissions", "occupancy_pct", "avg_stay", "avg_cost")


def measure(name: str, totals: Mapping[str, str] = TOTALS) -> Column:
    """Return a measure as an aggregate over monthly rows, for use in any ``groupBy(...).agg``."""
    return expr(MEASURES[name].format(**totals)).alias(name)


def compute_measures(
    months: DataFrame, by: Sequence[str] = (), names: Sequence[str] = tuple(MEASURES)
) -> DataFrame:
    """Compute measures per group or over all rows. Also accepts :func:`pre_aggregate` output."""
    totals = _total_expressions(months)
    return months.groupBy(*by).agg(*(measure(name, totals) for name in names))


def pre_aggregate(
    months: DataFrame, by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Compute the per-group totals that :func:`combined` needs for the named measures."""
    formulas = " ".join(MEASURES[name] for name in names)
    required = {
        t: sql
        for t, sql in _total_expressions(months).items()
        if f"{{{t}}}" in formulas
    }
    return months.groupBy(*by).agg(
        *(expr(f"{sql} AS total_{t}") for t, sql in required.items())
    )


def group_measure(name: str) -> Column:
    """Return a measure as a row-level expression on a single pre-aggregated group."""
    return expr(MEASURES[name].format(**{total: f"total_{total}" for total in TOTALS}))


def combined(name: str, where: str | None = None) -> Column:
    """Roll up a measure across pre-aggregated groups, optionally filtered by ``where``."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    totals = {total: f"sum(total_{total}){filter_clause}" for total in TOTALS}
    return expr(MEASURES[name].format(**totals)).alias(name)


def compute_measures_with_subtotals(
    months: DataFrame,
    subtotals: Mapping[str, str | int],
    by: Sequence[str] = (),
    names: Sequence[str] = tuple(MEASURES),
) -> DataFrame:
    """Compute measures over a cube of the ``subtotals`` columns within each ``by`` group.

    ``subtotals`` maps each column to the label for its subtotal rows. The columns must be non-null.
    """
    grouping_sets = [
        [*by, *subset]
        for size in range(len(subtotals) + 1)
        for subset in combinations(subtotals, size)
    ]
    grouped = pre_aggregate(months, [*subtotals, *by], names).groupingSets(
        grouping_sets, *subtotals, *by
    )
    return grouped.agg(*map(combined, names)).fillna(dict(subtotals))


def count_strained_entities(
    entity_measures: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count all entities and those above the high-occupancy threshold, given per-entity measures."""
    high_occupancy_count = count_if(col("occupancy_pct") > HIGH_OCCUPANCY_THRESHOLD_PCT)
    return entity_measures.groupBy(*by).agg(
        count("*").alias("entities"),
        high_occupancy_count.alias(f"above_{HIGH_OCCUPANCY_THRESHOLD_PCT}"),
    )


def compute_all_measures(months: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute all ten measures and the count of high-occupancy entity names in a single pass."""
    names = tuple(MEASURES)
    totals_by_name = pre_aggregate(
        months, list(dict.fromkeys([*by, "entity_name"])), names
    )
    high_occupancy_count = count_if(
        group_measure("occupancy_pct") > HIGH_OCCUPANCY_THRESHOLD_PCT
    )
    return totals_by_name.groupBy(*by).agg(
        *map(combined, names),
        high_occupancy_count.alias(f"entities_above_{HIGH_OCCUPANCY_THRESHOLD_PCT}"),
    )


def _total_expressions(df: DataFrame) -> dict[str, str]:
    """Return the SQL for each total, re-aggregating any totals already present in ``df``."""
    return TOTALS | {t: f"sum(total_{t})" for t in TOTALS if f"total_{t}" in df.columns}
