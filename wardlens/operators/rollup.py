"""Roll up months to years, and entities to regional and national totals.

Flow metrics such as admissions are summed across months and entities. Stock metrics such as
beds are semi-additive: averaged across months and summed across entities. Calendar days are
summed across months only. Ratios are recomputed at each level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_distinct,
    desc,
    explode,
    expr,
    inline,
    lit,
)

from wardlens.functions.indicators import HEADLINE_INDICATORS, with_indicators
from wardlens.functions.regions import region_of
from wardlens.operators.completeness import flag_against_median, flag_months
from wardlens.operators.fact import derive_fact, monthly_fact
from wardlens.operators.frames import group_by_with_empty_groups
from wardlens.operators.ordering import with_position
from wardlens.operators.population import attach_population
from wardlens.runtime.workspace import materialize
from wardlens.vocabulary import (
    CLOSED_YEAR,
    ENTITY_COLUMNS,
    NONE_LABEL,
    SUSPECT_THRESHOLD,
)

ANNUAL_AGGREGATES = (
    "count(*) AS valid_months",
    "coalesce(sum(admissions), 0) AS admissions",
    "coalesce(sum(bed_days), 0) AS bed_days",
    "CAST(coalesce(sum(amount), 0) AS decimal(28, 2)) AS amount",
    "coalesce(sum(deaths), 0) AS deaths",
    "avg(beds_public) AS beds_public",
    "avg(icu_public) AS icu_public",
    "avg(beds_all) AS beds_all",
    "sum(days_in_month) AS days_in_period",
    "max(population) AS population",
)
NETWORK_AGGREGATES = (
    "coalesce(sum(admissions), 0) AS admissions",
    "coalesce(sum(bed_days), 0) AS bed_days",
    "coalesce(sum(amount), 0) AS amount",
    "coalesce(sum(deaths), 0) AS deaths",
    "coalesce(sum(beds_public), 0) AS beds_public",
    "coalesce(sum(beds_all), 0) AS beds_all",
    "if(count(population) = 0, 0, try_sum(population)) AS population",
    "max(days_in_period) AS days_in_period",
)
SPREAD_INDICATORS = ("occupancy_pct", "avg_cost", "beds_per_1k")
CANDIDATE_THRESHOLDS_PCT = (40, 50, 60, 70, 80)


def volume_order() -> list[Column]:
    """Return sort keys for descending admissions, with entity ID and name as tie-breakers."""
    return [desc("admissions"), asc("entity_id"), asc("entity_name")]


def aggregate_years(fact: DataFrame) -> DataFrame:
    """Aggregate non-suspect months to one row per year, entity ID and entity name."""
    return _aggregate_months(fact.where("NOT suspect"), ["ref_year", *ENTITY_COLUMNS])


def aggregate_year(fact: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """Aggregate one year of the monthly fact table into an annual table."""
    return aggregate_years(fact.where(col("ref_year") == year)).drop("ref_year")


def build_annual_table(
    panel: DataFrame,
    estimates: DataFrame | None,
    year: int = CLOSED_YEAR,
    threshold: float = SUSPECT_THRESHOLD,
) -> DataFrame:
    """Build the annual table for one year directly from a monthly panel."""
    return aggregate_year(monthly_fact(panel, estimates, threshold, year), year)


def network_totals(
    annual: DataFrame, by: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate annual rows nationally or per group, and derive the headline indicators."""
    totals = annual.groupBy(*by).agg(*extra_aggs, *map(expr, NETWORK_AGGREGATES))
    return with_indicators(totals, "days_in_period", HEADLINE_INDICATORS)


def region_totals(annual: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute network totals per region, looking up each entity's state in the registry."""
    with_state = annual.join(
        registry.select("entity_id", "state_code"), "entity_id", "left"
    )
    region = coalesce(region_of(col("state_code")), lit(NONE_LABEL))
    entity_count = count_distinct("entity_id").alias("entities")
    return network_totals(
        with_state.withColumn("region", region), ["region"], entity_count
    )


def rank_by_admissions(annual: DataFrame) -> DataFrame:
    """Rank annual rows by admissions in descending order."""
    ranked = with_position(
        materialize(annual.select(*ENTITY_COLUMNS, "admissions")), volume_order()
    )
    return ranked.select("position", *ENTITY_COLUMNS, "admissions")


def find_indicator_extremes(
    annual: DataFrame, indicators: Sequence[str] = SPREAD_INDICATORS
) -> DataFrame:
    """Return each indicator's min and max with their entities, breaking ties by lowest ID."""

    def build_extreme_expr(name: str, sign: str) -> str:
        sort_struct = (
            f"struct({sign}{name} AS rank, entity_id, entity_name, {name} AS value)"
        )
        return f"min({sort_struct}) FILTER (WHERE {name} IS NOT NULL)"

    summaries = ", ".join(
        f"struct('{name}' AS indicator, count({name}) AS row_count,"
        f" {build_extreme_expr(name, '+')} AS low, {build_extreme_expr(name, '-')} AS high)"
        for name in indicators
    )
    return (
        annual.agg(expr(f"array({summaries}) AS summaries"))
        .select(inline("summaries"))
        .selectExpr(
            "indicator",
            "row_count",
            *(f"low.{field} AS min_{field}" for field in ("value", *ENTITY_COLUMNS)),
            *(f"high.{field} AS max_{field}" for field in ("value", *ENTITY_COLUMNS)),
        )
    )


def sweep_thresholds(
    panel: DataFrame,
    thresholds_pct: Sequence[int] = CANDIDATE_THRESHOLDS_PCT,
    year: int = CLOSED_YEAR,
) -> DataFrame:
    """Compute suspect month counts and national indicators for each incompleteness threshold.

    Medians are computed once. Monthly rows are exploded per threshold only after their last
    shuffle.
    """
    months = attach_population(flag_months(panel.drop("state_code"), year=year), None)
    with_thresholds = months.withColumn(
        "threshold_pct", explode(lit(list(thresholds_pct)))
    )
    fact = derive_fact(
        flag_against_median(with_thresholds, col("threshold_pct") / 100),
        "threshold_pct",
    )
    totals_by_flag = network_totals(
        _aggregate_months(fact, ["threshold_pct", "suspect", *ENTITY_COLUMNS]),
        ["threshold_pct", "suspect"],
        F.sum("valid_months").alias("months"),
    )
    build_valid_expr = "max({}) FILTER (WHERE NOT suspect)".format
    return group_by_with_empty_groups(
        totals_by_flag, "threshold_pct", thresholds_pct
    ).agg(
        expr("coalesce(max(months) FILTER (WHERE suspect), 0) AS suspect_months"),
        expr(f"coalesce({build_valid_expr('months')}, 0) AS valid_months"),
        expr(f"coalesce({build_valid_expr('admissions')}, 0) AS admissions"),
        *(
            expr(f"{build_valid_expr(name)} AS {name}")
            for name in ("occupancy_pct", "avg_stay", "avg_cost")
        ),
    )


def _aggregate_months(months: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_indicators(
        months.groupBy(*by).agg(*map(expr, ANNUAL_AGGREGATES)), "days_in_period"
    )
