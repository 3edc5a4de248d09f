"""Reader for the annual sheet, the clustering input with six string-typed metrics per entity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wardlens import schemas
from wardlens.errors import DataCheckError
from wardlens.functions.numbers import parse_number
from wardlens.headers import from_portuguese
from wardlens.operators.frames import with_pushdown_barrier
from wardlens.sources.locale_csv import read_csv_as_strings
from wardlens.sources.tables import read_table
from wardlens.vocabulary import ENTITY_COLUMNS, FEATURE_COLUMNS, PROFILE_METRICS


def read_figures(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse metrics from a '.csv' sheet or a directory's ``annual_sheet`` table."""
    if path.endswith(".csv"):
        return parse_sheet_figures(read_sheet_csv(spark, path))
    return parse_sheet_figures(read_table(spark, path, "annual_sheet"))


def read_sheet_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a ';'-delimited CSV sheet, matching columns by English or Portuguese header."""
    raw_df = read_csv_as_strings(spark, path)
    raw_df = raw_df.toDF(*from_portuguese(raw_df.columns))
    missing_cols = [
        name for name in schemas.ANNUAL_SHEET.names if name not in raw_df.columns
    ]
    if missing_cols:
        raise DataCheckError(
            f"The sheet at {path} lacks the columns {', '.join(missing_cols)}"
        )
    return schemas.conform_to_schema(raw_df, schemas.ANNUAL_SHEET)


def parse_sheet_figures(sheet: DataFrame) -> DataFrame:
    """Parse the sheet's metric columns as numbers; unparseable values become null."""
    metric_exprs = {name: parse_number(col(name)) for name in PROFILE_METRICS}
    feature_exprs = {name: metric_exprs.pop(name) for name in FEATURE_COLUMNS}
    return (
        with_pushdown_barrier(sheet, **feature_exprs)
        .withColumns(metric_exprs)
        .select(*ENTITY_COLUMNS, *PROFILE_METRICS)
    )
