"""Number formatting for report and chart labels. All functions return null for null input."""

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit, rint

from polltide.functions.numbers import to_decimal


def format_one_decimal(value: Column) -> Column:
    """Format to exactly one decimal place, rounding the decimal value half to even. Never returns '-0.0'."""
    return bround(to_decimal(value), 1).cast("string")


def format_integer(value: Column) -> Column:
    """Format as an integer, rounding half to even."""
    return rint(value).try_cast("decimal(38,0)").cast("string")


def with_percent_sign(value: Column) -> Column:
    """Append '%' to the value."""
    return concat(value.cast("string"), lit("%"))


def format_thousands(count: Column) -> Column:
    """Format a count with thousands separators, like '1,200'."""
    return format_number(count, 0)
