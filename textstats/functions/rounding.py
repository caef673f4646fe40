"""Rounding of means to two decimals.

Means are rounded half-even on the exact binary value of the double, the way a
``0.00`` decimal pattern formats a double and parses it back: 33/8 gives 4.12,
35/8 gives 4.38, 107/40 gives 2.67 and 89/40 gives 2.23. Spark's ``round`` and
``bround`` both differ from this on exact halves or on their binary
neighbours; the pattern form of ``format_number`` matches it and always uses a
decimal point, whatever the locale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textstats.functions.text import as_column

TWO_DECIMALS = "0.00"


def round2(value: str | Column) -> Column:
    """Round a double to two decimals, half-even on its exact binary value."""
    return F.call_function("format_number", as_column(value), F.lit(TWO_DECIMALS)).cast("double")
