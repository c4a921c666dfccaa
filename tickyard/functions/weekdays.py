"""Weekday arithmetic for the exchange calendar. Every Monday to Friday counts, including holidays."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_sub,
    datediff,
    floor,
    least,
    lit,
    month,
    pmod,
    when,
    year,
)

_FIRST_MONDAY = date(1970, 1, 5)


def is_weekday(day: Column | str) -> Column:
    """Return whether ``day`` falls on Monday through Friday."""
    return F.weekday(day) < 5


def previous_weekday(day: Column | str) -> Column:
    """Return the latest weekday strictly before ``day``."""
    weekday = F.weekday(day)
    return date_sub(day, when(weekday == 0, 3).when(weekday == 6, 2).otherwise(1))


def weekdays_before(day: Column | str) -> Column:
    """Return the signed number of weekdays from a fixed Monday up to, but not including, ``day``.

    Consecutive weekdays get consecutive indexes, and weekend days share the following Monday's index.
    """
    weeks = floor(datediff(day, lit(_FIRST_MONDAY)) / 7)
    return weeks * 5 + least(F.weekday(day), lit(5))


def weekday_from_index(index: Column) -> Column:
    """Return the date of the weekday at ``index``, the inverse of :func:`weekdays_before`."""
    return date_add(
        lit(_FIRST_MONDAY), (floor(index / 5) * 7 + pmod(index, 5)).cast("int")
    )


def trade_month(day: Column | str = "trade_date") -> Column:
    """Return the year and month as a YYYYMM integer."""
    return year(day) * 100 + month(day)
