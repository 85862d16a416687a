"""Number parsing and exact decimal arithmetic.

Shares are stored as doubles. Wherever a result is compared with 100 or rounded, they are summed as the
decimals originally entered, so that 33.3 + 33.3 + 33.4 equals 100 regardless of row order.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bround,
    call_function,
    lit,
    regexp_extract,
    rint,
    substring_index,
    when,
)

_NUMBER = r"[+-]?[0-9]{1,9}(?:\.[0-9]++)?"
_BLANKS = r"\p{IsWhite_Space}*+"
_DECIMAL_TYPE = "decimal(37,18)"


def _extract_number_text(cell: Column) -> Column:
    """Return the trimmed cell if it is a plain decimal number; null for values such as 'NE', '1,200' or '34%'."""
    pattern = rf"\A{_BLANKS}({_NUMBER}){_BLANKS}\z"
    return when(cell.rlike(rf"\A{_NUMBER}\z"), cell).when(
        cell.rlike(pattern), regexp_extract(cell, pattern, 1)
    )


def parse_number(cell: Column) -> Column:
    """Parse a text cell as a double. Return null for invalid input."""
    return _extract_number_text(cell).cast("double")


def parse_count(cell: Column) -> Column:
    """Parse a text cell as an int, truncating any fractional part. Return null for invalid input."""
    return substring_index(_extract_number_text(cell), ".", 1).cast("int")


def parse_one_decimal(cell: Column) -> Column:
    """Parse a text cell to one decimal place, rounding its exact decimal value half to even."""
    rounded = bround(_extract_number_text(cell).cast("decimal(38,28)"), 1)
    return when(cell.rlike(r"\A[0-9]\.[0-9]\z"), cell.cast("double")).otherwise(
        rounded.cast("double")
    )


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def to_decimal(value: Column) -> Column:
    """Cast a double to a decimal with 18 places."""
    return value.try_cast(_DECIMAL_TYPE)


def strict_sum(value: Column) -> Column:
    """Return the aggregate sum, or null if any value is null."""
    return when(bool_and(value.isNotNull()), F.sum(value))


def rounded_mean(total: Column, count: Column, places: int) -> Column:
    """Divide a non-negative ``total`` by ``count``, rounding half to even. Return null if the count is zero.

    Decimal division rounds its own result, which can create or hide a tie. Using quotient and remainder avoids this.
    """
    step = Decimal(1).scaleb(-places)
    positive_count = when(count > 0, count.cast("decimal(15,0)"))
    divisor = positive_count * lit(step)
    midpoint = positive_count * lit(step / 2)
    quotient = call_function("div", total, divisor)
    remainder = total % divisor
    should_round_up = (remainder > midpoint) | (
        (remainder == midpoint) & (quotient % 2 == 1)
    )
    return (quotient + should_round_up.cast("bigint")) * lit(step)


def to_whole_percent(share: Column) -> Column:
    """Convert a fraction to an integer percentage, rounding half to even after removing floating-point noise."""
    return rint(F.round(share * 100, 8)).try_cast("bigint")


def total_status(total: Column) -> Column:
    """Classify a sum of shares as 'ok', 'over' or 'under' relative to 100, or 'unknown' if it is null."""
    return (
        when(total.isNull(), "unknown")
        .when(total > 100, "over")
        .when(total < 100, "under")
        .otherwise("ok")
    )
