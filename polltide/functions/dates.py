"""Fieldwork date arithmetic and Spanish date formatting, independent of the system locale and time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    element_at,
    floor,
    lit,
    lpad,
    unix_seconds,
    upper,
    when,
)

# Spanish month names starting with January, and weekday names starting with Monday.
MONTHS = (
    "enero",
    "febrero",
    "marzo",
    "abril",
    "mayo",
    "junio",
    "julio",
    "agosto",
    "septiembre",
    "octubre",
    "noviembre",
    "diciembre",
)
WEEKDAYS = ("lunes", "martes", "miércoles", "jueves", "viernes", "sábado", "domingo")

_SECONDS_PER_DAY = 86_400


def utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / _SECONDS_PER_DAY).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, F.weekday(day))


def repair_start_date(start_date: Column, end_date: Column) -> Column:
    """Move a same-day poll's fieldwork start back one day, so that its duration is one day rather than zero."""
    return when(start_date == end_date, date_sub(start_date, 1)).otherwise(start_date)


def format_short_date(day: Column) -> Column:
    """Format a date like '02-may-24'."""
    month = _lookup_name([name[:3] for name in MONTHS], F.month(day))
    dash = lit("-")
    return concat(
        _pad_two_digits(dayofmonth(day)),
        dash,
        month,
        dash,
        _pad_two_digits(F.year(day) % 100),
    )


def format_long_date(day: Column) -> Column:
    """A date like '05 de septiembre 2024'."""
    return concat(_format_day_and_month(day), lit(" "), F.year(day).cast("string"))


def format_spoken_date(day: Column) -> Column:
    """Format a date like 'el 2 de junio'."""
    return concat(
        lit("el "),
        dayofmonth(day).cast("string"),
        lit(" de "),
        _lookup_name(MONTHS, F.month(day)),
    )


def format_cover_date(day: Column) -> Column:
    """A date like 'LUNES 20 DE MAYO DE 2024'."""
    weekday = _lookup_name(WEEKDAYS, F.weekday(day) + 1)
    year = F.year(day).cast("string")
    return upper(
        concat(weekday, lit(" "), _format_day_and_month(day), lit(" de "), year)
    )


def _format_day_and_month(day: Column) -> Column:
    return concat(
        _pad_two_digits(dayofmonth(day)),
        lit(" de "),
        _lookup_name(MONTHS, F.month(day)),
    )


def _lookup_name(names: Sequence[str], position: Column) -> Column:
    return element_at(lit(list(names)), position)


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")
