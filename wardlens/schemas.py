"""Schema definitions for the input and output tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def struct_of(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of the base schemas followed by additional columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


METRIC_COLUMNS = struct_of(
    admissions=DOUBLE,
    stays=DOUBLE,
    bed_days=DOUBLE,
    published_avg_stay=DOUBLE,
    amount=MONEY,
    deaths=DOUBLE,
    ward_public=DOUBLE,
    ward_all=DOUBLE,
    icu_public=DOUBLE,
    icu_all=DOUBLE,
)
INDICATOR_COLUMNS = struct_of(
    occupancy_pct=DOUBLE,
    avg_stay=DOUBLE,
    avg_cost=DOUBLE,
    mortality_pct=DOUBLE,
    beds_per_1k=DOUBLE,
    admissions_per_1k=DOUBLE,
    admissions_per_bed=DOUBLE,
    public_share_pct=DOUBLE,
    icu_share_pct=DOUBLE,
)

REPORT_FILES = struct_of(file_path=STRING, modified_at=TIMESTAMP, file_bytes=BINARY)
MONTHLY_PANEL = struct_of(
    struct_of(
        entity_id=LONG, entity_name=STRING, state_code=LONG, ref_year=INT, ref_month=INT
    ),
    METRIC_COLUMNS,
)
METRIC_RELEASES = struct_of(
    release_id=LONG,
    entity_id=LONG,
    entity_name=STRING,
    state_code=LONG,
    ref_year=INT,
    ref_month=INT,
    metric=STRING,
    metric_value=MONEY,
    published_at=TIMESTAMP,
    received_at=TIMESTAMP,
)
POPULATION_ESTIMATES = struct_of(entity_id=LONG, ref_year=INT, population=LONG)
ANNUAL_SHEET = struct_of(
    entity_id=LONG,
    entity_name=STRING,
    admissions_per_bed=STRING,
    avg_stay=STRING,
    beds_per_1k=STRING,
    icu_share_pct=STRING,
    occupancy_pct=STRING,
    avg_cost=STRING,
)
CLUSTER_LABELS = struct_of(entity_id=LONG, cluster_name=STRING)
ENTITY_REGISTRY = struct_of(
    entity_id=LONG, entity_name=STRING, entity_abbr=STRING, state_code=LONG
)
STATE_REGISTRY = struct_of(state_code=LONG, state_abbr=STRING, state_name=STRING)

REPORT_PANEL = struct_of(
    struct_of(
        entity_id=LONG, entity_name=STRING, ref_year=INT, ref_month=INT, period=STRING
    ),
    METRIC_COLUMNS,
    population=LONG,
    days_in_month=INT,
)
MONTHLY_FACT = struct_of(
    REPORT_PANEL,
    struct_of(
        median_ratio=DOUBLE, suspect=BOOLEAN, beds_public=DOUBLE, beds_all=DOUBLE
    ),
    INDICATOR_COLUMNS,
)
ANNUAL_INDICATORS = struct_of(
    struct_of(
        entity_id=LONG,
        entity_name=STRING,
        valid_months=LONG,
        admissions=DOUBLE,
        bed_days=DOUBLE,
        amount=MONEY_TOTAL,
        deaths=DOUBLE,
        beds_public=DOUBLE,
        icu_public=DOUBLE,
        beds_all=DOUBLE,
        days_in_period=LONG,
        population=LONG,
    ),
    INDICATOR_COLUMNS,
)
CLUSTERS = struct_of(
    entity_id=LONG,
    entity_name=STRING,
    cluster_id=INT,
    cluster_name=STRING,
    admissions_per_bed=DOUBLE,
    avg_stay=DOUBLE,
    beds_per_1k=DOUBLE,
    icu_share_pct=DOUBLE,
    occupancy_pct=DOUBLE,
    avg_cost=DOUBLE,
)
DASHBOARD_EXTRACT = struct_of(
    MONTHLY_FACT,
    entity_abbr=STRING,
    region=STRING,
    cluster_name=STRING,
    period_date=DATE,
    closed_year=BOOLEAN,
)
TYPED_EXTRACT = struct_of(
    entity_id=STRING,
    period=STRING,
    entity_name=STRING,
    entity_abbr=STRING,
    region=STRING,
    cluster_name=STRING,
    period_date=DATE,
    closed_year=BOOLEAN,
    suspect=BOOLEAN,
    admissions=LONG,
    bed_days=LONG,
    deaths=LONG,
    amount=MONEY,
    beds_public=LONG,
    days_in_month=INT,
    population=LONG,
    occupancy_pct=DOUBLE,
    beds_per_1k=DOUBLE,
)
