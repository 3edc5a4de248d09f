"""Mapping from state codes to the country's five regions."""

from pyspark.sql import Column
from pyspark.sql.functions import element_at, lit, when

# Region names, ordered by the first digit (1 to 5) of the two-digit state code.
REGIONS = ("Norte", "Nordeste", "Sudeste", "Sul", "Centro-Oeste")


def region_of(state_code: Column) -> Column:
    """Return the region name for a state code, or null for a code outside 10 to 59."""
    first_digit = (state_code / 10).cast("int")
    return when(state_code.between(10, 59), element_at(lit(list(REGIONS)), first_digit))
