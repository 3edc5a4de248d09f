"""Definitions of the nine indicators, shared by every grain.

Ratios are never averaged. At every grain (month, year, region or nation), the inputs are
aggregated first and the same formula is applied to them.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardlens.functions.periods import days_in_month

# Numerator and denominator of each indicator. {days} is the number of days in the period.
INDICATORS = {
    "occupancy_pct": ("100 * bed_days", "beds_public * {days}"),
    "avg_stay": ("bed_days", "admissions"),
    "avg_cost": ("double(amount)", "admissions"),
    "mortality_pct": ("100 * deaths", "admissions"),
    "beds_per_1k": ("1000 * beds_public", "population"),
    "admissions_per_1k": ("1000 * admissions", "population"),
    "admissions_per_bed": ("admissions", "beds_public"),
    "public_share_pct": ("100 * beds_public", "beds_all"),
    "icu_share_pct": ("100 * icu_public", "beds_public"),
}
HEADLINE_INDICATORS = (
    "occupancy_pct",
    "avg_stay",
    "avg_cost",
    "mortality_pct",
    "beds_per_1k",
)


def compute_indicator(name: str, days_col: str = "days_in_month") -> Column:
    """Compute the named indicator, or null if an input is null or the denominator is zero."""
    numerator, denominator = INDICATORS[name]
    return expr(f"try_divide({numerator}, {denominator.format(days=days_col)})")


def with_indicators(
    df: DataFrame, days_col: str, names: Iterable[str] = INDICATORS
) -> DataFrame:
    """Add indicator columns, using ``days_col`` as the period length in days."""
    return df.withColumns({name: compute_indicator(name, days_col) for name in names})


def bed_total(network: str) -> Column:
    """Sum ward and ICU beds for the 'public' or 'all' network, treating nulls as zero."""
    return expr(f"coalesce(ward_{network}, 0D) + coalesce(icu_{network}, 0D)")


def with_capacity(monthly_df: DataFrame) -> DataFrame:
    """Add the two factors of monthly capacity: ``beds_public`` and ``days_in_month``."""
    return monthly_df.withColumns(
        {"beds_public": bed_total("public"), "days_in_month": days_in_month()}
    )
