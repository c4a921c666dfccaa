"""Shared helpers for keying documents, materializing operator results and joining them back to the input.

A corpus is any DataFrame with ``doc_id`` and ``text``. All operators follow these rules:

* Null text is treated as empty. A null ``doc_id`` is a valid id and sorts last.
* A document is identified by its id and text. Duplicate rows get identical results, and rows with the same id
  but different text are different documents.
* Every input row is returned with its other columns unchanged. Result columns overwrite columns of the same name.
* An empty corpus produces an empty result.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit

from tickyard import storage
from tickyard.workspace import new_folder, write_and_read

KEY_COLUMNS = ["doc", "version"]
KEY_SCHEMA = "doc long, version int"
NULL_ID = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A single value can be several megabytes, so check page and row group sizes from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def _key_expressions() -> dict[str, Column]:
    doc_id = col("doc_id").cast("long")
    return {
        "doc": coalesce(doc_id, lit(NULL_ID)),
        "version": F.hash(doc_id.isNull(), text_or_empty()),
    }


def select_with_key(docs: DataFrame, /, **columns: Column) -> DataFrame:
    """Select each row's ``KEY_COLUMNS``, which are never null, followed by the given columns."""
    return docs.select(
        *(expr.alias(name) for name, expr in (_key_expressions() | columns).items())
    )


def temp_column_name(name: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"{name}_{uuid.uuid4().hex[:12]}"


def join_results(
    docs: DataFrame, results: DataFrame, one_row_each: bool = False
) -> DataFrame:
    """Left join ``results``, which must be unique on ``KEY_COLUMNS``, onto ``docs``. Unmatched rows get nulls.

    Results grow with the corpus, so they are never broadcast. With ``one_row_each``, the output is deduplicated
    by document key.
    """
    key_aliases = {name: temp_column_name(name) for name in KEY_COLUMNS}
    rows = docs.withColumns(
        {key_aliases[name]: expr for name, expr in _key_expressions().items()}
    )
    rows = rows.drop(*(name for name in results.columns if name not in KEY_COLUMNS))
    rows = rows.join(
        results.withColumnsRenamed(key_aliases).hint("merge"),
        list(key_aliases.values()),
        "left",
    )
    return (
        rows.dropDuplicates(list(key_aliases.values())) if one_row_each else rows
    ).drop(*key_aliases.values())


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and recompute ``n_chars`` if that column exists."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read it back, so it is computed once and survives executor loss.

    The upstream shuffle files are not needed after the write, so Spark is asked to clean them up immediately.
    Aggregates are materialized before being joined back, because only then can AQE split a skewed key.
    """
    return _materialize_at(rows, new_folder(rows.sparkSession, "corpus"))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, for a large temporary table that is deleted when the ``with`` block completes."""
    folder = new_folder(rows.sparkSession, "corpus")
    yield _materialize_at(rows, folder)
    filesystem, path = storage.resolve_uri(folder)
    filesystem.delete_dir(path)


def _materialize_at(rows: DataFrame, folder: str) -> DataFrame:
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return write_and_read(rows, folder, _PARQUET_OPTIONS)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Like :func:`materialize`, but also collect the given sums or counts in the same pass (0 for empty input)."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, {name: value or 0 for name, value in observation.get.items()}
