"""The CSV dialect of tick files as built-in expressions: splitting, typing and writing lines.

Fields are separated by commas and may stand in double quotes, with inner quotes doubled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    try_to_date,
    when,
)
from pyspark.sql.types import DataType, DateType, FloatType, IntegerType, StringType

from tickyard.schema import TICK_SCHEMA

DATE_FORMAT = "yyyy-M-d"

# The spellings that read as each type. A cast alone would also take padding, "2025-03" or "1f".
_TYPE_PATTERNS = {
    IntegerType(): r"[+-]?[0-9]+",
    FloatType(): r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]+)?|NaN",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}",
}
_FIELD_PATTERN = r'\G(?:"((?:[^"]++|"")*+)"|([^,]*+)),'


def is_blank(line: Column | str) -> Column:
    """True if the line is empty or holds only spaces and tabs."""
    return btrim(line, lit(" \t")) == ""


def strip_bom(line: Column | str) -> Column:
    """The line less a leading byte-order mark."""
    return regexp_replace(line, "^\ufeff", "")


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields. Only lines with a quote pay for a pattern match."""
    one_per_line = regexp_replace(concat(line, lit(",")), _FIELD_PATTERN, "\n$1$2")
    unquoted = replace(substr(one_per_line, lit(2)), lit('""'), lit('"'))
    return when(line.contains('"'), split(unquoted, "\n")).otherwise(split(line, ","))


def parse_value(
    text: Column, data_type: DataType, date_format: str = DATE_FORMAT
) -> Column:
    """Read a field as ``data_type``. It is null if missing, empty or not spelled as that type."""
    if data_type == StringType():
        return when(text != "", text)
    if data_type == DateType() and date_format != DATE_FORMAT:
        return try_to_date(text, date_format)
    return when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )


def tick_fields(fields: Column | str) -> list[Column]:
    """The first ten entries of an array of fields, null where the line was too short."""
    return [get(fields, position) for position in range(len(TICK_SCHEMA))]


def parse_tick_values(
    texts: Sequence[Column], date_format: str = DATE_FORMAT
) -> list[Column]:
    """Read ten texts as the ten tick columns."""
    fields = zip(texts, TICK_SCHEMA, strict=True)
    return [
        parse_value(text, field.dataType, date_format).alias(field.name)
        for text, field in fields
    ]


def _format_value(value: Column, data_type: DataType) -> Column:
    if data_type != StringType():
        return value.cast("string")
    quoted = concat(lit('"'), replace(value, lit('"'), lit('""')), lit('"'))
    needs_quotes = reduce(
        or_, (value.contains(mark) for mark in ',"\n\r\t \ufeff'), value == ""
    )
    return when(needs_quotes, quoted).otherwise(value)


def format_tick_line() -> Column:
    """Write the tick columns as one line that reads back to the same values.

    A null is an empty field. Text is quoted if a reader could otherwise split it, trim it or take it
    for a null.
    """
    fields = (
        coalesce(_format_value(col(f.name), f.dataType), lit("")) for f in TICK_SCHEMA
    )
    return concat_ws(",", *fields)
