"""Join population estimates to monthly rows.

This is deliberately not an as-of join. All months use the latest year with an estimate for any
entity, so that per-capita rates are comparable across entities.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def latest_population_year(estimates: DataFrame) -> Column:
    """Return the latest year with a non-null population, as a scalar subquery."""
    return estimates.where("population IS NOT NULL").agg(F.max("ref_year")).scalar()


def latest_population(estimates: DataFrame) -> DataFrame:
    """Return one population row for each entity listed in the latest year."""
    latest_estimates = estimates.where(
        col("ref_year") == latest_population_year(estimates)
    )
    return latest_estimates.groupBy("entity_id").agg(
        F.max("population").alias("population")
    )


def attach_population(df: DataFrame, estimates: DataFrame | None) -> DataFrame:
    """Add ``population``, which is null if an entity has only older estimates or none at all."""
    if estimates is None:
        return df.withColumn("population", lit(None).cast("bigint"))
    return df.join(latest_population(estimates), "entity_id", "left")
