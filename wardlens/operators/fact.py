"""Monthly fact table: one row per entity and month with flags, bed totals and indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardlens import schemas
from wardlens.functions import periods
from wardlens.functions.indicators import bed_total, with_capacity, with_indicators
from wardlens.operators.completeness import (
    deduplicate_months,
    flag_against_median,
    flag_full_history,
    flag_months,
    with_entity_median,
)
from wardlens.operators.population import attach_population
from wardlens.vocabulary import METRICS, MONTH_COLUMNS, SUSPECT_THRESHOLD


def derive_fact(flagged: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive fact columns from flagged months with population, passing ``extra_cols`` through."""
    months = with_capacity(flagged).withColumns(
        {"beds_all": bed_total("all"), "period": periods.period()}
    )
    return with_indicators(months, "days_in_month").select(
        *schemas.MONTHLY_FACT.names, *extra_cols
    )


def monthly_fact(
    panel: DataFrame,
    estimates: DataFrame | None,
    threshold: float = SUSPECT_THRESHOLD,
    year: int | None = None,
) -> DataFrame:
    """Build the fact table from a panel, optionally for one year. Flags always use all years."""
    if year is None:
        flagged = flag_full_history(panel.drop("state_code"), threshold)
    else:
        flagged = flag_months(panel.drop("state_code"), threshold, year)
    return derive_fact(attach_population(flagged, estimates))


def fact_of_months(
    months: DataFrame, estimates: DataFrame, threshold: float = SUSPECT_THRESHOLD
) -> DataFrame:
    """Build the fact table from already deduplicated months, which avoids a shuffle."""
    flagged = flag_against_median(with_entity_median(months), threshold)
    return derive_fact(attach_population(flagged, estimates))


def build_state_fact(
    panel: DataFrame,
    estimates: DataFrame,
    states: DataFrame,
    threshold: float = SUSPECT_THRESHOLD,
) -> DataFrame:
    """Build the fact table at state level, treating each state as an entity.

    Districts are aggregated before flagging, so a state's month is suspect only when the
    statewide total falls below the threshold.
    """
    additive_metrics = [name for name in METRICS if name != "published_avg_stay"]
    totals = (
        deduplicate_months(panel.drop("entity_name"))
        .groupBy("state_code", *MONTH_COLUMNS)
        .agg(*(expr(f"sum({name}) AS {name}") for name in additive_metrics))
        .selectExpr(
            "*", "state_code AS entity_id", "double(NULL) AS published_avg_stay"
        )
    )
    population = (
        attach_population(panel.select("state_code", "entity_id").distinct(), estimates)
        .groupBy("state_code")
        .agg(F.sum("population").alias("population"))
    )
    state_names = states.selectExpr("state_code", "state_name AS entity_name")
    flagged = flag_against_median(with_entity_median(totals), threshold)
    return derive_fact(
        flagged.join(population, "state_code", "left").join(
            state_names, "state_code", "left"
        )
    )
