"""CSV writer for Brazilian-locale spreadsheets: UTF-8, ';' delimiter and decimal commas."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count, expr
from pyspark.sql.types import BooleanType, DataType, DecimalType, DoubleType

from wardlens.headers import to_portuguese

RECORDS_PER_FILE = 200_000
"""Quoted line breaks make a CSV file unsplittable, so each file is sized for a single task."""

# Enough decimal places to format the smallest double without rounding.
_PLAIN_NOTATION = "'0.0' || repeat('#', 339)"

# Above this many double columns, use one shared lambda. Inlining would exceed the JIT size limit.
_MAX_INLINED_DOUBLES = 8


def write_locale_csv(
    rows: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    portuguese: bool = False,
) -> int:
    """Write ``rows`` as CSV files, overwriting ``path``, and return the row count.

    Every file has a header. Reading the files in name order yields rows sorted by ``order_by``.
    Numbers are written without rounding or scientific notation, booleans as 'True' and 'False',
    and nulls as empty fields.
    """
    observation = Observation()
    ordered = rows.orderBy(*order_by) if order_by else rows
    header = to_portuguese(rows.columns) if portuguese else rows.columns
    formatted = _format_cells(ordered).toDF(*header)
    writer = formatted.observe(observation, count("*").alias("rows")).write
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).csv(
        path,
        mode="overwrite",
        sep=";",
        escape='"',
        header=True,
        emptyValue="",
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["rows"]


def _format_cells(rows: DataFrame) -> DataFrame:
    exprs = {f.name: _format_value_sql(f"`{f.name}`", f.dataType) for f in rows.schema}
    double_cols = [name for name, dtype in rows.dtypes if dtype == "double"]
    if len(double_cols) > _MAX_INLINED_DOUBLES:
        columns_sql = ", ".join(f"`{name}`" for name in double_cols)
        transform_sql = f"transform(array({columns_sql}), x -> {_format_value_sql('x', DoubleType())})"
        rows = rows.withColumn("_texts", expr(transform_sql))
        exprs |= {name: f"_texts[{i}]" for i, name in enumerate(double_cols)}
    return rows.selectExpr(*exprs.values())


def _format_value_sql(value: str, kind: DataType) -> str:
    match kind:
        case BooleanType():
            return f"CASE WHEN {value} THEN 'True' WHEN NOT {value} THEN 'False' END"
        case DecimalType():
            return f"replace(string({value}), '.', ',')"
        case DoubleType():
            # Casting to string is much faster, but uses scientific notation outside this range.
            fixed_point_sql = (
                f"CASE WHEN {value} = 0 THEN '0.0'"
                f" WHEN abs({value}) >= 1e-3 AND abs({value}) < 1e7 THEN string({value})"
                f" ELSE format_number({value}, {_PLAIN_NOTATION}) END"
            )
            return f"replace({fixed_point_sql}, '.', ',')"
        case _:
            return f"string({value})"
