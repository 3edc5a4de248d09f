"""Approximate dashboard metrics, computed from fixed-size sketches that merge across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from wardlens.functions.indicators import compute_indicator, with_capacity
from wardlens.operators.completeness import deduplicate_months
from wardlens.vocabulary import ALL_CODE, ENTITY_MONTH_KEY, HIGH_OCCUPANCY_THRESHOLD_PCT

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
"""Accuracy for ``percentile_approx``. The relative rank error is at most 1 / accuracy."""

DISTINCT_SKETCH_BITS = 14
"""A HyperLogLog sketch with 2**14 registers has a standard error of about 0.8%."""


def estimate_occupancy_quantiles(panel: DataFrame) -> DataFrame:
    """Estimate monthly occupancy quantiles per state and year. National rows have state code 0."""
    valid_months = with_capacity(panel).where(
        "bed_days IS NOT NULL AND beds_public <> 0"
    )
    occupancy = compute_indicator("occupancy_pct").alias("occupancy_pct")
    months = deduplicate_months(
        valid_months.select(*ENTITY_MONTH_KEY, "state_code", occupancy)
    )
    quantiles = percentile_approx(
        "occupancy_pct", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        months.groupingSets(
            [["state_code", "ref_year"], ["ref_year"]], "state_code", "ref_year"
        )
        .agg(count("*").alias("row_count"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
        .fillna({"state_code": ALL_CODE})
    )


def estimate_reporting_entities(panel: DataFrame) -> DataFrame:
    """Estimate distinct counts of reporting and high-occupancy entities per state and year.

    A state code or year of 0 marks the total across that dimension. Sketches ignore duplicates,
    and subtotals are computed by merging sketches, so no monthly rows are shuffled.
    """
    is_high_occupancy = (
        f"beds_public > 0 AND 100 * bed_days > {HIGH_OCCUPANCY_THRESHOLD_PCT} * beds_public"
        " * days_in_month"
    )
    id_exprs = {
        "reporting": "entity_id",
        "strained": f"if({is_high_occupancy}, entity_id, NULL)",
    }
    sketches = (
        with_capacity(panel.where("admissions IS NOT NULL"))
        .groupBy("state_code", "ref_year")
        .agg(
            *(
                hll_sketch_agg(expr(id_expr), DISTINCT_SKETCH_BITS).alias(name)
                for name, id_expr in id_exprs.items()
            )
        )
    )
    return (
        sketches.cube("state_code", "ref_year")
        .agg(
            *(hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in id_exprs)
        )
        .fillna(ALL_CODE, ["state_code", "ref_year"])
    )
