"""Calendar expressions. Functions without arguments read ``ref_year`` and ``ref_month``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    expr,
    find_in_set,
    last_day,
    lit,
    lpad,
    make_date,
    substring,
)

# Portuguese month abbreviations used in report headers, January to December.
MONTH_LABELS = (
    "Jan",
    "Fev",
    "Mar",
    "Abr",
    "Mai",
    "Jun",
    "Jul",
    "Ago",
    "Set",
    "Out",
    "Nov",
    "Dez",
)


def format_period(year: Column, month: Column) -> Column:
    """Format a year and month number as 'YYYY-MM'."""
    return concat(
        lpad(year.cast("string"), 4, "0"), lit("-"), lpad(month.cast("string"), 2, "0")
    )


def period() -> Column:
    """Return the row's reference month as 'YYYY-MM'."""
    return format_period(col("ref_year"), col("ref_month"))


def month_start() -> Column:
    return make_date("ref_year", "ref_month", lit(1))


def month_end() -> Column:
    return last_day(month_start())


def days_in_month() -> Column:
    return dayofmonth(month_end())


def month_index() -> Column:
    """Return a sequential month index that is continuous across years."""
    return expr("ref_year * 12 + ref_month")


def is_month_label(label: Column) -> Column:
    """Check whether a header cell is a valid month label, e.g. '2025/Fev'."""
    return label.rlike(rf"\A[0-9]{{4}}/(?:{'|'.join(MONTH_LABELS)})\z")


def is_unknown_month_label(label: Column) -> Column:
    """Check for a well-formed month label with an unknown abbreviation, e.g. '2025/Feb'."""
    return label.rlike(r"\A[0-9]{4}/\p{L}{3}\z") & ~is_month_label(label)


def parse_label_year(label: Column) -> Column:
    return substring(label, 1, 4).try_cast("int")


def label_month(label: Column) -> Column:
    return find_in_set(substring(label, 6, 3), lit(",".join(MONTH_LABELS)))
