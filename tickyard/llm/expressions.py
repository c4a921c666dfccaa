"""Column expressions shared by the pure Spark SQL operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    call_function,
    lit,
    regexp_replace,
    split,
    transform,
)

# Word delimiters for use inside a regex character class: space, and tab through carriage return.
WHITESPACE_CHARS = r"\x20\x09-\x0D"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column) -> Column:
    """Split text on whitespace. Normalizes to spaces first, since splitting on one literal character is much faster."""
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def has_word(text: Column) -> Column:
    """Return whether the text contains any non-whitespace character."""
    return text.rlike(f"[^{WHITESPACE_CHARS}]")


def array_sum(values: Column, data_type: str = "long") -> Column:
    """Sum an array as the SQL type ``data_type``. The array must not contain nulls."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using integer arithmetic, rounding down."""
    return call_function("div", dividend.cast("long"), lit(divisor).cast("long"))


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide non-negative integers using integer arithmetic, rounding up."""
    return floor_div(dividend.cast("long") + divisor - 1, divisor)
