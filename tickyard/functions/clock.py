"""Column expressions for ``log_time``, a tick's time of day encoded as an HHMMSS integer."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, floor, lit, sequence

SECONDS_PER_DAY = 86_400


def has_valid_time() -> Column:
    """Return whether ``log_time`` is a valid time of day, or null if it is missing."""
    return expr(
        "log_time >= 0 AND log_time < 240000 AND log_time % 10000 < 6000 AND log_time % 100 < 60"
    )


def hour_of_day() -> Column:
    """Extract the hour from ``log_time``."""
    return expr("int(log_time div 10000)")


def second_of_day() -> Column:
    """Convert ``log_time`` to seconds since midnight."""
    return expr(
        "int(log_time div 10000 * 3600 + log_time div 100 % 100 * 60 + log_time % 100)"
    )


def slot_start(slot_seconds: int) -> Column:
    """Return the start of the midnight-aligned time slot containing ``log_time``, in seconds since midnight."""
    if slot_seconds < 1:
        raise ValueError("slot_seconds must be positive")
    seconds = second_of_day()
    return seconds - seconds % slot_seconds


def day_slots(slot_seconds: int) -> Column:
    """Return an array of all slot start times in a day, in seconds since midnight."""
    return sequence(lit(0), lit(SECONDS_PER_DAY - 1), lit(slot_seconds))


def seconds_to_hhmmss(seconds: Column) -> Column:
    """Convert seconds since midnight to an HHMMSS integer."""
    return (
        floor(seconds / 3600) * 10000 + floor(seconds / 60) % 60 * 100 + seconds % 60
    ).cast("int")
