"""Readers for UTF-8 CSV files with a header, ';' delimiters and decimal commas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode, regexp_extract_all
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from wardlens.functions.numbers import ALWAYS_FINITE_DIGITS, NUMBER_PATTERN
from wardlens.headers import to_portuguese
from wardlens.operators.ordering import number_across_slices
from wardlens.schemas import STRING, struct_of

MALFORMED_COLUMN = "misfits"

# Matches one record and its line ending. Newlines inside double quotes are part of the record.
_CSV_RECORD_PATTERN = r'((?:[^"\n]++|"[^"]*+")*+)\n'


def read_csv_as_strings(
    spark: SparkSession, path: str, columns: list[str] | None = None
) -> DataFrame:
    """Read all columns as strings. If ``columns`` are given, each file's header must match them."""
    schema = struct_of(**dict.fromkeys(columns, STRING)) if columns else None
    return spark.read.csv(
        path,
        schema,
        sep=";",
        escape='"',
        header=True,
        multiLine=True,
        enforceSchema=False,
    )


def read_validated_csv(
    spark: SparkSession, path: str, schema: StructType, portuguese: bool = False
) -> DataFrame:
    """Read a CSV, cast it to ``schema`` and record malformed values.

    A value that cannot be cast becomes null. Its raw text and column name are recorded
    in the extra array column ``misfits``.
    """
    cast_fields = [field for field in schema if field.dataType != STRING]
    header = to_portuguese(schema.names) if portuguese else schema.names
    raw_df = read_csv_as_strings(spark, path, header).toDF(*schema.names)
    parsed_df = raw_df.selectExpr(
        *(f"{_build_cast_expr(field)} AS `{field.name}`" for field in schema),
        *(f"`{field.name}` AS `{field.name} text`" for field in cast_fields),
    )
    malformed_exprs = [
        f"if(`{f.name}` IS NULL AND `{f.name} text` IS NOT NULL,"
        f" array(named_struct('column_name', '{f.name}', 'cell', `{f.name} text`)), array())"
        for f in cast_fields
    ]
    empty_array = "CAST(array() AS array<struct<column_name: string, cell: string>>)"
    return parsed_df.select(
        *schema.names,
        expr(f"concat({', '.join([empty_array, *malformed_exprs])})").alias(
            MALFORMED_COLUMN
        ),
    )


def read_locale_csv(
    spark: SparkSession, path: str, schema: StructType, portuguese: bool = False
) -> DataFrame:
    """Read a CSV and cast it to ``schema``, replacing malformed values with null."""
    return read_validated_csv(spark, path, schema, portuguese).drop(MALFORMED_COLUMN)


def read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an export's raw records, numbered across files, keeping only the first header.

    Each task loads one whole file at a time; export files are small enough to fit in memory.
    """
    records_df = spark.read.text(path, wholetext=True).select(
        col("_metadata.file_name").alias("file"),
        posexplode(regexp_extract_all("value", lit(_CSV_RECORD_PATTERN), 1)).alias(
            "serial", "line"
        ),
    )
    first_file = min(name.rsplit("/", 1)[-1] for name in records_df.inputFiles())
    single_header_df = records_df.where(
        (col("serial") > 0) | (col("file") == first_file)
    )
    return number_across_slices(single_header_df, "file", "serial", "line_no").select(
        "line_no", "line"
    )


def _build_cast_expr(field: StructField) -> str:
    column = f"`{field.name}`"
    data_type = field.dataType
    match data_type:
        case StringType():
            return column
        case BooleanType():
            return f"CASE {column} WHEN 'True' THEN true WHEN 'False' THEN false END"
        case IntegralType():
            return f"try_cast({column} AS {data_type.simpleString()})"
        case DateType():
            pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
        case DecimalType():
            pattern = f"[+-]?[0-9]+(?:[.,][0-9]{{0,{data_type.scale}}}0*)?"
        case DoubleType():
            pattern = NUMBER_PATTERN
        case _:
            raise TypeError(
                f"Column {field.name}: CSV cannot hold {data_type.simpleString()}"
            )
    cast_expr = f"try_cast(replace({column}, ',', '.') AS {data_type.simpleString()})"
    if isinstance(data_type, DoubleType):
        is_finite = f"octet_length({column}) <= {ALWAYS_FINITE_DIGITS} OR abs({cast_expr}) < double('inf')"
        cast_expr = f"if({is_finite}, {cast_expr}, NULL)"
    return rf"CASE WHEN {column} RLIKE r'\A{pattern}\z' THEN {cast_expr} END"
