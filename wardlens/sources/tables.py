"""Readers for the input tables, each stored as ``NAME.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession

from wardlens import schemas

TABLE_SCHEMAS = {
    "report_files": schemas.REPORT_FILES,
    "monthly_panel": schemas.MONTHLY_PANEL,
    "metric_releases": schemas.METRIC_RELEASES,
    "population_estimates": schemas.POPULATION_ESTIMATES,
    "annual_sheet": schemas.ANNUAL_SHEET,
    "cluster_labels": schemas.CLUSTER_LABELS,
    "entity_registry": schemas.ENTITY_REGISTRY,
    "state_registry": schemas.STATE_REGISTRY,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
