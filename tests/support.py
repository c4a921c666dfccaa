"""Helpers for building small test inputs and comparing results."""

import io
import math
import warnings
import zipfile
from contextlib import contextmanager
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickyard.schema import HEADER_NAMES, TICK_SCHEMA
from tickyard.sources.catalog import SCHEMAS

HEADER = ",".join(HEADER_NAMES)
LINE = "AA,F,H,2025,0,2025-03-14,83000,101.25,T,3"
DAY = date(2025, 3, 14)


def make_tick(**overrides) -> dict:
    """Return the tick record for ``LINE``, with optional field overrides."""
    values = ("AA", "F", "H", 2025, 0.0, DAY, 83000, 101.25, "T", 3)
    return dict(zip(TICK_SCHEMA.names, values)) | overrides


def make_df(spark, rows, schema=TICK_SCHEMA) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_zip(
    *members: tuple[str, str | bytes], compression=zipfile.ZIP_DEFLATED
) -> bytes:
    """Build a ZIP archive from (name, content) pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with warnings.catch_warnings(action="ignore"), zipfile.ZipFile(
        buffer, "w", compression
    ) as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    """Write files under the ``root`` directory and return its path."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def run_sql(data_dir: str, statement: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(statement))


def as_dicts(rows) -> list[dict]:
    """Return the rows of a DataFrame, Arrow table or list as a list of dicts."""
    rows = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return rows.to_pylist() if isinstance(rows, pa.Table) else list(rows)


def _sort_key(row: tuple) -> tuple:
    exact = [repr(value) for value in row if not isinstance(value, float)]
    return (
        exact,
        [f"{value + 0.0:.7e}" for value in row if isinstance(value, float)],
        [v is None for v in row],
    )


def _values_match(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=tolerance, abs_tol=1e-12)
            or math.isnan(left)
            and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that two results have the same column names and rows, ignoring order but counting duplicates."""
    actual, expected = as_dicts(actual), as_dicts(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    columns = list(actual[0])
    assert set(columns) == set(expected[0])
    sorted_results = (
        sorted((tuple(row[c] for c in columns) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert actual_row == expected_row or all(
            _values_match(*pair, tolerance) for pair in zip(actual_row, expected_row)
        ), (columns, actual_row, expected_row)


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


def get_partition_sizes(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_metrics(
    df: DataFrame, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Execute the DataFrame and return the given metric for each shuffle in its plan."""

    def walk(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            yield from walk(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from walk(node.plan())
        elif node_type == "ShuffleExchangeExec":
            yield node.metrics().apply(metric).value()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def record_shuffle_metrics(
    monkeypatch, target, name: str, metric: str = "shuffleRecordsWritten"
) -> list[int]:
    """Patch a function to record the shuffle metrics of its first positional DataFrame argument.

    Each call extends the returned list with the result of :func:`collect_shuffle_metrics`.
    """
    metrics, original_func = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        metrics.extend(
            collect_shuffle_metrics(
                next(arg for arg in args if isinstance(arg, DataFrame)), metric
            )
        )
        return original_func(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return metrics
