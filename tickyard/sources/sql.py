"""DuckDB reference SQL used to independently verify the output of the readers and writers."""

from tickyard.schema import HEADER_NAMES, TICK_COLUMNS, TICK_SCHEMA

TICK_COLUMNS_SQL = ", ".join(TICK_COLUMNS)

_CAST_TEMPLATES = {
    "string": "nullif({0}, '')",
    "int": "CASE WHEN regexp_full_match({0}, '[+-]?[0-9]+') THEN try_cast({0} AS INTEGER) END",
    "float": (
        r"CASE WHEN regexp_full_match({0}, 'NaN|[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
        " THEN try_cast({0} AS FLOAT) END"
    ),
    "date": r"CASE WHEN regexp_full_match({0}, '\d\d\d\d-\d\d?-\d\d?') THEN try_cast({0} AS DATE) END",
}


def safe_cast_sql(expr: str, type_name: str) -> str:
    """Build SQL that casts a string expression to the given type, or to null if the format is invalid."""
    return _CAST_TEMPLATES[type_name].format(expr)


def split_fields_sql(line: str) -> str:
    """Build SQL that splits a CSV line into a list of unquoted fields."""
    return f"""list_transform(
        regexp_extract_all({line} || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda f: CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def typed_columns_sql(template: str) -> str:
    """Build the SELECT list for the ten typed tick columns, formatting ``template`` with each 1-based position."""
    columns = enumerate(TICK_SCHEMA, 1)
    return ",\n".join(
        f"{safe_cast_sql(template.format(n), f.dataType.simpleString())} AS {f.name}"
        for n, f in columns
    )


def _reject_reason_sql(position: int, name: str, type_name: str) -> str:
    field = f"fields[{position}]"
    cast_failed = (
        "false"
        if type_name == "string"
        else f"{safe_cast_sql(f'trim({field}, chr(32))', type_name)} IS NULL"
    )
    return f"CASE WHEN coalesce({field}, '') = '' THEN 'null:{name}' WHEN {cast_failed} THEN 'bad:{name}' END"


_REJECT_REASONS_SQL = ",\n".join(
    _reject_reason_sql(position, name, field.dataType.simpleString())
    for position, (name, field) in enumerate(zip(HEADER_NAMES, TICK_SCHEMA), 1)
    if name != "Msg_Code"
)

# CTEs over the uncompressed CSV files at the top level of the landing folder.
LANDED_CTES = rf"""
filled_lines AS (
    SELECT *, row_number() OVER (PARTITION BY object_path ORDER BY line_no) AS place
    FROM landed_lines WHERE NOT regexp_full_match(line_text, '[ \t]*')),
plain_files AS (
    SELECT DISTINCT object_path FROM landed_lines WHERE regexp_full_match(object_path, 'landing/[^/]*\.csv')),
split_lines AS (SELECT object_path, line_text, {split_fields_sql("line_text")} AS fields FROM filled_lines WHERE place > 1),
plain_lines AS (SELECT * FROM split_lines JOIN plain_files USING (object_path)),
checked_lines AS (
    SELECT *, concat_ws(',', {_REJECT_REASONS_SQL}, CASE WHEN len(fields) <> 10 THEN 'field_count' END) AS reasons
    FROM plain_lines),
landed AS (SELECT object_path, {typed_columns_sql("fields[{}]")} FROM plain_lines)
"""

STANDARD_HEADER_SQL = str([name.lower() for name in HEADER_NAMES])

CONFORMED_TICKS_SQL = rf"""
WITH {LANDED_CTES},
trimmed AS (
    SELECT object_path, line_no, place, list_transform(
        {split_fields_sql("if(place = 1, regexp_replace(line_text, '^' || chr(65279), ''), line_text)")},
        lambda g: trim(g, ' ')) AS fields
    FROM filled_lines WHERE lower(object_path) LIKE '%.csv'),
first_lines AS (
    SELECT object_path, list_transform(fields, lambda f: lower(f)) AS names,
           list_has_any(names, {STANDARD_HEADER_SQL}) AS is_header
    FROM trimmed WHERE place = 1),
bound AS (
    SELECT object_path, line_no,
           if(is_header, list_transform({STANDARD_HEADER_SQL}, lambda n: fields[list_position(names, n)]), fields) AS texts
    FROM trimmed JOIN first_lines USING (object_path) WHERE place > 1 OR NOT is_header),
dashed AS (
    SELECT object_path, line_no, list_transform(
        texts, lambda t, n: if(n = 6, regexp_replace(t, '^(\d\d\d\d)(\d\d)(\d\d)$', '\1-\2-\3'), t)) AS texts
    FROM bound)
SELECT object_path, line_no, {typed_columns_sql("texts[{}]")} FROM dashed
"""

ALL_TICKS_SQL = f"SELECT {TICK_COLUMNS_SQL} FROM ticks"
