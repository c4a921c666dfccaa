"""Extract archives into the landing folder and fingerprint the stored objects."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    coalesce,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    struct,
)

from tickyard import storage
from tickyard.operators.joins import join_lookup, prefilter_facts
from tickyard.operators.objects import map_objects
from tickyard.sources import codecs
from tickyard.sources.archives import LARGE_VALUE_PARQUET_OPTIONS, Unpacker
from tickyard.sources.listing import list_objects
from tickyard.workspace import materialize, materialize_with, new_folder, write_and_read

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingResult:
    """Result of extracting archives into the landing folder.

    ``archives`` contains the input archives without their bodies, with the columns of :meth:`Unpacker.land`.
    ``objects`` has one row per written ``object_path``, with its source archive and the number of archives
    containing that path (``n_archives``).
    """

    archives: DataFrame
    objects: DataFrame


def land_in_separate_folders(archives: DataFrame, unpacker: Unpacker) -> DataFrame:
    """Extract each archive into its own ``folder``. The fetch tasks output only receipts, not archive bodies."""
    return _materialize_receipts(unpacker.land(archives), unpacker)[0]


def land_in_shared_folder(
    archives: DataFrame,
    unpacker: Unpacker,
    precedence: Sequence[str],
    existing_objects: DataFrame | None = None,
) -> LandingResult:
    """Extract archives whose paths may collide, with the same result as extracting them sequentially.

    The ``precedence`` columns order the archives and form their unique key. Each path is written only by the
    last archive that contains it. Collisions are resolved from the member lists, so tasks never race for a
    file, and archive bodies are staged once and not shuffled. If an archive fails, its unwritten paths fall back
    to the next candidate. ``existing_objects`` lists previously written files by the ``precedence`` columns and
    ``object_path``; those files are overwritten only by archives that come later.
    """
    inspected = write_and_read(
        unpacker.inspect(archives),
        new_folder(archives.sparkSession, "archives"),
        LARGE_VALUE_PARQUET_OPTIONS,
    )
    archive_key = list(precedence)
    member_key = [*precedence, "object_path"]
    members = inspected.select(
        *archive_key, explode("paths").alias("object_path"), lit(True).alias("is_new")
    )
    candidates = members
    if existing_objects is not None:
        existing_candidates = prefilter_facts(
            existing_objects, members.select("object_path")
        )
        candidates = members.unionByName(
            existing_candidates.withColumn("is_new", lit(False))
        )

    def select_writers(df: DataFrame) -> DataFrame:
        latest = F.max(struct(*archive_key, "is_new")).alias("last")
        return (
            df.groupBy("object_path")
            .agg(latest)
            .select("last.*", "object_path")
            .filter("is_new")
        )

    def group_paths_by_archive(df: DataFrame, column_name: str) -> DataFrame:
        return materialize(
            df.groupBy(*archive_key).agg(collect_list("object_path").alias(column_name))
        )

    superseded_paths = group_paths_by_archive(
        members.join(select_writers(candidates), member_key, "left_anti"), "ceded"
    )
    pending = join_lookup(inspected, superseded_paths, archive_key, "left")
    pending = pending.withColumn(
        "paths", coalesce(array_except("paths", "ceded"), "paths")
    ).drop("ceded")
    receipts_by_pass = []
    while True:
        receipts, n_failed = _materialize_receipts(unpacker.write(pending), unpacker)
        receipts_by_pass.append(receipts)
        if not n_failed:
            break
        unwritten = receipts.select(
            *archive_key, explode(array_except("paths", "written")).alias("object_path")
        )
        candidates = materialize(
            candidates.join(unwritten, "object_path", "left_semi").join(
                unwritten, member_key, "left_anti"
            )
        )
        pending = join_lookup(
            inspected,
            group_paths_by_archive(select_writers(candidates), "inherited"),
            archive_key,
        )
        pending = pending.withColumn(
            "paths", array_intersect("paths", "inherited")
        ).drop("inherited")

    landed = receipts_by_pass[0].drop("paths")
    if len(receipts_by_pass) > 1:
        aggregations = flatten(collect_list("written")).alias("written"), F.max(
            "land_error"
        ).alias("land_error")
        outcomes = (
            reduce(DataFrame.unionByName, receipts_by_pass)
            .groupBy(*archive_key)
            .agg(*aggregations)
        )
        landed = landed.drop("written", "land_error").join(outcomes, archive_key)
    archive_counts = members.groupBy("object_path").agg(count("*").alias("n_archives"))
    objects = landed.select(explode("written").alias("object_path"), *archive_key).join(
        archive_counts, "object_path"
    )
    return LandingResult(landed, objects)


def _materialize_receipts(
    landed: DataFrame, unpacker: Unpacker
) -> tuple[DataFrame, int]:
    receipts, failures = materialize_with(
        landed, count=count("land_error"), example=F.min("land_error")
    )
    if n_failed := failures["count"]:
        log.warning(
            "%d archives could not be written to %s: %s",
            n_failed,
            unpacker.destination,
            failures["example"],
        )
    return receipts, n_failed


def fingerprint_objects(
    spark: SparkSession, root: str, unpack: bool = False
) -> DataFrame:
    """Return each object's ``stored_bytes``, plus ``n_bytes`` and ``sha256`` of its optionally decompressed content."""

    def compute_fingerprint(uri: str) -> tuple[int, str]:
        chunks = storage.read_chunks(uri)
        return codecs.fingerprint(codecs.decompress(chunks) if unpack else chunks)

    objects = list_objects(spark, root, "**/*", missing_ok=True)
    return map_objects(
        objects,
        compute_fingerprint,
        ["uri"],
        "n_bytes bigint, sha256 string",
        ["object_path", "stored_bytes"],
    )
