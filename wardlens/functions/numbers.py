"""Column expressions for parsing human-formatted numbers.

Strings are validated with a regex before casting. A failing ``try_cast`` raises and catches an
exception, which costs about a hundred times as much as a successful cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    when,
)

NUMBER_PATTERN = r"[+-]?[0-9]+(?:[.,][0-9]+)?"
MAX_COUNT_DIGITS = 18
ALWAYS_FINITE_DIGITS = 308


def parse_number(text: Column) -> Column:
    """Parse a finite double with an optional decimal comma or point, or return null if invalid.

    Leading and trailing spaces and tabs are allowed. Thousands separators, exponents and
    literals such as 'NaN' are not.
    """
    number = replace(text, lit(","), lit(".")).try_cast("double")
    is_finite = (octet_length(text) <= ALWAYS_FINITE_DIGITS) | (
        F.abs(number) < float("inf")
    )
    return when(text.rlike(rf"\A[ \t]*{NUMBER_PATTERN}[ \t]*\z") & is_finite, number)


def parse_count(text: Column) -> Column:
    """Strip non-digit characters and parse an integer, e.g. '1.100 (*)' becomes 1100."""
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits).between(1, MAX_COUNT_DIGITS), digits.try_cast("bigint"))
