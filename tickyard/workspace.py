"""Helpers for the folder shared by all executors and the intermediate tables stored in it.

The folder is configured with ``spark.checkpoint.dir``, and data written there survives executor loss.
Results are read from it lazily, so cleanup is left to the cluster's retention policy.
"""

import io
import tempfile
import uuid
import zipfile
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tickyard import storage

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"

_default_file_systems: dict[str, str] = {}
_applications_with_package: set[str] = set()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` so that Spark and :mod:`tickyard.storage` resolve it to the same location."""
    path = str(path).rstrip("/")
    if urlsplit(path).scheme:
        return path
    app_id = spark.sparkContext.applicationId
    if app_id not in _default_file_systems:
        _default_file_systems[app_id] = spark.sql("SET fs.defaultFS").first()["value"]
    default_fs = _default_file_systems[app_id]
    if urlsplit(default_fs).scheme in ("", "file"):
        return storage.resolve_uri(path)[1]
    if not path.startswith("/"):
        raise ValueError(f"a path on {default_fs} must be absolute: {path!r}")
    return default_fs.rstrip("/") + path


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_CONF_KEY} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickyard-"))
        folder = sc.getCheckpointDir()
    return qualify_path(spark, folder)


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex[:12]}"


def write_and_read(
    rows: DataFrame, path: str, options: dict[str, str] | None = None
) -> DataFrame:
    """Write ``rows`` as Parquet to a new folder and read them back."""
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate their lineage by staging them in the shared folder."""
    return write_and_read(rows, new_folder(rows.sparkSession, "stage"))


def materialize_with(rows: DataFrame, /, **measures: Column) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also compute the given aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(m.alias(name) for name, m in measures.items()))
    )
    return materialized, dict(observation.get)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return a partition count for small but compute-heavy shuffles that Spark would otherwise coalesce."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def ship_package(spark: SparkSession) -> None:
    """Distribute this package so that Python workers can import it, once per application."""
    app_id = spark.sparkContext.applicationId
    if app_id in _applications_with_package:
        return
    package_path = Path(__file__).parent
    # If the package is not a directory, it was loaded from an archive that spark-submit already distributed.
    if package_path.is_dir():
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in sorted(package_path.rglob("*.py")):
                archive.writestr(
                    str(module_path.relative_to(package_path.parent)),
                    module_path.read_bytes(),
                )
        uri = f"{new_folder(spark, package_path.name)}.zip"
        storage.write_chunks(uri, [zip_buffer.getvalue()])
        spark.sparkContext.addPyFile(uri)
    _applications_with_package.add(app_id)
