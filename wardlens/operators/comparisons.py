"""Compare entities with the network baseline, and the open year with the closed year."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from wardlens.functions.indicators import with_capacity
from wardlens.operators import measures
from wardlens.operators.completeness import flag_months
from wardlens.operators.measures import CARD_MEASURES
from wardlens.runtime.workspace import materialize
from wardlens.vocabulary import ALL_CODE, CLOSED_YEAR, ENTITY_COLUMNS

# Occupancy and its three factors, each as a (numerator, denominator) pair of columns.
OCCUPANCY_FACTORS = {
    "occupancy": ("bed_days", "capacity"),
    "demand": ("admissions", "exposure"),
    "stay": ("bed_days", "admissions"),
    "supply": ("capacity", "exposure"),
}
_TIE_TOLERANCE = 1e-9


def decompose_occupancy(annual_df: DataFrame) -> DataFrame:
    """Decompose each entity's occupancy, relative to the network's, into demand * stay / supply.

    The main driver is the factor farthest from 1 by ratio. Only rows with positive admissions,
    bed days, public beds and population are included.
    """
    all_positive = (
        "admissions > 0 AND bed_days > 0 AND beds_public > 0 AND population > 0"
    )
    valid_df = materialize(
        annual_df.where(all_positive).selectExpr(
            *ENTITY_COLUMNS,
            "admissions",
            "bed_days",
            "beds_public * days_in_period AS capacity",
            "double(population) * days_in_period AS exposure",
        )
    )
    network_ratios = valid_df.agg(
        *(F.sum(num) / F.sum(denom) for num, denom in OCCUPANCY_FACTORS.values())
    ).first()
    indices = {
        name: col(num) / col(denom) / lit(baseline).cast("double")
        for (name, (num, denom)), baseline in zip(
            OCCUPANCY_FACTORS.items(), network_ratios
        )
    }
    magnitudes = {
        name: greatest(index, 1 / index) for name, index in list(indices.items())[1:]
    }
    tie_threshold = greatest(*magnitudes.values()) * (1 - _TIE_TOLERANCE)
    main_driver = coalesce(
        *(
            when(magnitude >= tie_threshold, name)
            for name, magnitude in magnitudes.items()
        )
    )
    return valid_df.select(
        *ENTITY_COLUMNS,
        *(index.alias(f"{name}_index") for name, index in indices.items()),
        main_driver.alias("main_driver"),
    )


def compare_year_on_year(panel: DataFrame, year: int = CLOSED_YEAR) -> DataFrame:
    """Compare headline metrics for ``year`` and the next year, per state and nationally (code 0).

    Only matched pairs are included: an entity's calendar month must be valid in both years. Each
    pair is attributed to the state in its later row. Every window partition holds a single entity.
    """
    is_closed_year = f"ref_year = {year:d}"
    is_open_year = f"ref_year = {year + 1:d}"
    flagged_df = flag_months(panel.drop("entity_name"))
    valid_df = flagged_df.where(f"NOT suspect AND ({is_closed_year} OR {is_open_year})")
    pair_window = Window.partitionBy("entity_id", "ref_month")
    paired_df = valid_df.withColumns(
        {
            "sides": count("*").over(pair_window),
            "state_code": max_by("state_code", "ref_year").over(pair_window),
        }
    ).where("sides = 2")
    monthly_df = with_capacity(paired_df).withColumn(
        "state_code", explode(array("state_code", lit(ALL_CODE)))
    )
    by = ["entity_id", "state_code", "ref_year"]
    totals = measures.pre_aggregate(monthly_df, by, [*CARD_MEASURES, "avg_beds"])
    metric_structs = (
        struct(
            lit(name).alias("figure"),
            measures.combined(name, is_closed_year).alias("closed_value"),
            measures.combined(name, is_open_year).alias("open_value"),
        )
        for name in CARD_MEASURES
    )
    state_metrics_df = totals.groupBy("state_code").agg(
        expr(f"sum(total_months) FILTER (WHERE {is_closed_year}) AS pairs"),
        expr(f"count_if({is_closed_year}) AS entities"),
        array(*metric_structs).alias("figures"),
    )
    return state_metrics_df.select("*", inline("figures")).selectExpr(
        "state_code",
        "figure",
        "pairs",
        "entities",
        "closed_value",
        "open_value",
        "try_divide(100 * (open_value - closed_value), closed_value) AS change_pct",
    )
