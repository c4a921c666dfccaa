"""List the files in a landing folder on the executors, recursing only when the glob pattern requires it."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from tickyard import storage
from tickyard.functions import globs
from tickyard.operators.objects import flat_map_objects, task_count
from tickyard.workspace import materialize_with, qualify_path, get_shuffle_partitions

_FILE_ENTRY_SCHEMA = "object_path string, stored_bytes bigint, landed_at timestamp_ntz"


@dataclass(frozen=True)
class FileListing:
    """A materialized listing of files by ``object_path`` under ``root``, with their count and total size."""

    root: str
    paths: DataFrame
    n_objects: int
    n_bytes: int

    def objects(self) -> DataFrame:
        """Return the files with their ``uri``, repartitioned for reading based on file count and total size."""
        n_partitions = task_count(self.paths.sparkSession, self.n_bytes, self.n_objects)
        return self.with_uri(self.paths.repartition(n_partitions, "object_path"))

    def with_uri(self, df: DataFrame) -> DataFrame:
        """Add the fully qualified ``uri`` for each row's ``object_path``."""
        return df.withColumn(
            "uri",
            concat(lit(f"{qualify_path(df.sparkSession, self.root)}/"), "object_path"),
        )


def materialize_listing(root: str, files: DataFrame) -> FileListing:
    """Materialize a DataFrame of ``object_path`` and ``stored_bytes`` so downstream steps see the same files."""
    paths, metrics = materialize_with(
        files, n_objects=count("*"), n_bytes=F.sum("stored_bytes")
    )
    return FileListing(root, paths, metrics["n_objects"], metrics["n_bytes"] or 0)


def find_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return the ``object_path``, ``stored_bytes`` and ``landed_at`` (UTC) of the files matching ``pattern``.

    Includes empty files and names starting with ``_`` or ``.``, which Spark's built-in readers treat as hidden. One
    task lists the pattern's fixed prefix. Subfolders are listed in parallel if the pattern can match inside them.
    """
    root, prefix = qualify_path(spark, root), globs.fixed_prefix(pattern)
    path_regex = re.compile(globs.to_regex(pattern))
    needs_recursion = "/" in pattern.removeprefix(prefix)

    def scan_folder(folder: str, recursive: bool = False) -> Iterator[tuple]:
        for name, size, modified_at in storage.list_entries(
            f"{root}/{folder}", recursive
        ):
            if size is not None and path_regex.fullmatch(folder + name):
                yield folder + name, size, modified_at
            elif size is None and needs_recursion and not recursive:
                yield f"{folder}{name}/", None, None

    def expand_entry(
        path: str, size: int | None, modified_at: datetime | None
    ) -> Iterator[tuple]:
        return (
            scan_folder(path, recursive=True)
            if size is None
            else iter([(path, size, modified_at)])
        )

    prefix_df = spark.range(1, numPartitions=1).select(lit(prefix).alias("folder"))
    entries = flat_map_objects(
        prefix_df, scan_folder, ["folder"], _FILE_ENTRY_SCHEMA, keep=[]
    )
    if not needs_recursion:
        return entries
    repartitioned = entries.repartition(get_shuffle_partitions(spark), "object_path")
    return flat_map_objects(
        repartitioned, expand_entry, entries.columns, _FILE_ENTRY_SCHEMA, keep=[]
    )


def list_folder(
    spark: SparkSession, root: str, pattern: str, missing_ok: bool = False
) -> FileListing:
    """Materialize the result of :func:`find_files`.

    A missing folder raises an error unless ``missing_ok`` is set, so a mistyped path is not treated as empty input.
    """
    folder = f"{qualify_path(spark, root)}/{globs.fixed_prefix(pattern)}"
    if not (missing_ok or storage.exists(folder)):
        raise FileNotFoundError(f"no such folder: {folder}")
    return materialize_listing(root, find_files(spark, root, pattern))


def list_objects(
    spark: SparkSession, root: str, pattern: str, missing_ok: bool = False
) -> DataFrame:
    """Return the files from :func:`list_folder`, each with its ``uri``."""
    return list_folder(spark, root, pattern, missing_ok).objects()
