"""Parse lines of tick files into typed rows.

A *line table* holds the text of landed files, one row per line: ``object_path``, ``landed_at``,
``line_no`` and ``line_text``. A file's lines do not have to be sorted or in the same partition, so every
operation here processes a large file in parallel, with one task per split.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    lit,
    min_by,
    regexp_replace,
    size,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)
from pyspark.sql.types import StringType

from tickyard.functions import globs
from tickyard.functions.csv_text import (
    DATE_FORMAT,
    is_blank,
    split_fields,
    tick_fields,
    parse_tick_values,
    strip_bom,
)
from tickyard.operators.joins import join_lookup
from tickyard.schema import HEADER_NAMES, REQUIRED_COLUMNS, TICK_COLUMNS, TICK_SCHEMA
from tickyard.workspace import materialize


def filter_by_path_pattern(lines: DataFrame, pattern: str) -> DataFrame:
    """Keep the rows whose path matches a glob pattern. The pattern's fixed prefix is pushed down to the scan."""
    path = col("object_path")
    return lines.filter(
        path.startswith(globs.fixed_prefix(pattern)) & globs.matches(path, pattern)
    )


def build_file_index(lines: DataFrame) -> DataFrame:
    """Return one row per file with its ``file_name``, ``landed_at``, ``header_no`` and data line count."""
    is_non_blank = ~is_blank("line_text")
    return (
        lines.groupBy("object_path")
        .agg(
            F.max("landed_at").alias("landed_at"),
            F.min(when(is_non_blank, col("line_no"))).alias("header_no"),
            greatest(count_if(is_non_blank) - 1, lit(0)).alias("n_data_lines"),
        )
        .withColumn("file_name", substring_index("object_path", "/", -1))
    )


def data_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Return the non-blank lines after each file's header, as ``object_path`` and ``line_text``.

    ``files`` is a materialized subset of the output of :func:`build_file_index`. If given, only those files
    are kept, and its columns other than ``header_no`` are joined onto their lines.
    """
    if files is None:
        files = materialize(build_file_index(lines).select("object_path", "header_no"))
    non_blank_lines = lines.filter(~is_blank("line_text")).select(
        "object_path", "line_no", "line_text"
    )
    joined = join_lookup(non_blank_lines, files, ["object_path"])
    return joined.filter(col("line_no") > col("header_no")).drop("line_no", "header_no")


def explode_block_lines(blocks: DataFrame) -> DataFrame:
    """Explode the ``block`` column into one ``line_text`` row per non-blank line."""
    lines = blocks.withColumn("line_text", explode(split("block", "\n"))).drop("block")
    return lines.filter(~is_blank("line_text"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Add the ``fields`` array. Using ``explode`` keeps pushed-down filters from splitting each line again."""
    return lines.withColumn("fields", explode(array(split_fields(col("line_text")))))


def parse_ticks(
    lines: DataFrame, keep: Sequence[str] = (), date_format: str = DATE_FORMAT
) -> DataFrame:
    """Map each line's fields to the tick columns by position. Unparseable values become null."""
    return with_fields(lines).select(
        *keep, *parse_tick_values(tick_fields("fields"), date_format)
    )


def parse_landed_ticks(lines: DataFrame, pattern: str) -> DataFrame:
    """Parse ticks from the matching files in a line table, as a load would read them."""
    return parse_ticks(data_lines(filter_by_path_pattern(lines, pattern)))


def validate_lines(lines: DataFrame, date_format: str = DATE_FORMAT) -> DataFrame:
    """Add the typed tick columns to data lines, plus a ``reasons`` column listing schema violations.

    Reasons are 'null:NAME' for a missing required value, 'bad:NAME' for a number or date that cannot be
    parsed even after trimming, and 'field_count'. The list is comma-separated, and empty for a valid line.
    """
    raw_values = tick_fields("fields")
    trimmed = [
        value if f.dataType == StringType() else trim(value)
        for value, f in zip(raw_values, TICK_SCHEMA)
    ]
    reasons = [
        when(
            col(column).isNull(),
            when(value != "", f"bad:{name}").otherwise(f"null:{name}"),
        )
        for column, name, value in zip(TICK_COLUMNS, HEADER_NAMES, raw_values)
        if column in REQUIRED_COLUMNS
    ]
    reasons.append(when(size("fields") != len(TICK_COLUMNS), "field_count"))
    parsed = with_fields(lines).select("*", *parse_tick_values(trimmed, date_format))
    return parsed.withColumn("reasons", concat_ws(",", *reasons)).drop("fields")


def extract_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header_no`` and the trimmed, lowercase ``names`` from its first non-blank line."""
    non_blank_line_no = when(~is_blank("line_text"), col("line_no"))
    headers = lines.groupBy("object_path").agg(
        F.min(non_blank_line_no).alias("header_no"),
        min_by("line_text", non_blank_line_no).alias("header"),
    )
    return headers.select(
        "object_path", "header_no", parse_header_names("header").alias("names")
    )


def parse_header_names(header: Column | str) -> Column:
    """Parse a header line into trimmed, lowercase column names. A null header returns an empty array."""
    # The standard names are ASCII, so ASCII-only lowercasing is enough and avoids loading Unicode tables.
    lowercased = translate(strip_bom(header), ascii_uppercase, ascii_lowercase)
    return coalesce(
        transform(split_fields(lowercased), lambda name: trim(name)), array()
    )


def _to_iso_date_string(text: Column) -> Column:
    return regexp_replace(text, r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")


def conform(lines: DataFrame) -> DataFrame:
    """Parse files with schema drift into ``object_path``, ``line_no`` and the tick columns.

    If the first non-blank line contains any standard column name, it is a header and fields are mapped by name.
    Otherwise it is data and fields are mapped by position. Fields are trimmed, and yyyyMMdd dates are also accepted.
    """
    header_positions = array(
        *(
            array_position("names", name.lower()).cast("int") - 1
            for name in HEADER_NAMES
        )
    )
    has_header = array_max(header_positions) >= 0
    layouts = extract_headers(lines).select(
        "object_path",
        "header_no",
        has_header.alias("has_header"),
        when(has_header, header_positions)
        .otherwise(lit(list(range(len(TICK_COLUMNS)))))
        .alias("positions"),
    )
    is_first_line = col("line_no") == col("header_no")
    data_rows = (
        join_lookup(
            lines.filter(~is_blank("line_text")), materialize(layouts), ["object_path"]
        )
        .filter(~(is_first_line & col("has_header")))
        .withColumn(
            "line_text",
            when(is_first_line, strip_bom("line_text")).otherwise(col("line_text")),
        )
    )
    raw_values = {
        name: trim(get("fields", get("positions", i)))
        for i, name in enumerate(TICK_COLUMNS)
    }
    raw_values["trade_date"] = _to_iso_date_string(raw_values["trade_date"])
    return with_fields(data_rows).select(
        "object_path", "line_no", *parse_tick_values(list(raw_values.values()))
    )
