"""Read Zstandard-compressed tick files, with all-or-nothing semantics per object.

Spark's CSV reader can decompress these files, but it either fails on a truncated file or returns partial
results, and it parses each file in a single task. Here each object is verified first, and Python only handles
decompression. Lines are split and cast in the JVM, across the cluster for large objects.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, xxhash64

from tickyard import storage
from tickyard.functions.csv_text import DATE_FORMAT
from tickyard.operators.objects import flat_map_objects, map_objects, task_count
from tickyard.sources import codecs
from tickyard.sources.lines import explode_block_lines, parse_ticks
from tickyard.sources.listing import list_objects
from tickyard.workspace import materialize_with

COMPRESSED_FILE_PATTERN = "landing/*.csv.zst"

log = logging.getLogger(__name__)


def _verify_object(uri: str) -> tuple[int | None, str | None]:
    try:
        return sum(map(len, codecs.decompress(storage.read_chunks(uri)))), None
    except codecs.CorruptObjectError as error:
        return None, str(error)


def _read_blocks(uri: str) -> Iterator[tuple[str]]:
    return (
        (block,)
        for block in codecs.iter_data_blocks(
            codecs.decompress(storage.read_chunks(uri))
        )
    )


@dataclass(frozen=True)
class CompressedScan:
    """Verification results. ``objects`` has ``raw_bytes`` for valid objects and ``error`` for corrupt ones."""

    objects: DataFrame
    n_objects: int
    n_damaged: int
    raw_bytes: int
    largest_bytes: int

    def damaged(self) -> DataFrame:
        """Return the ``object_path`` and ``error`` of the corrupt objects, which produce no rows."""
        return self.objects.filter(col("error").isNotNull()).select(
            "object_path", "error"
        )

    def ticks(
        self, predicate: Column | None = None, date_format: str = DATE_FORMAT
    ) -> DataFrame:
        """Read ``object_path`` and the tick columns from the valid objects matching the optional ``predicate``."""
        return parse_ticks(self.data_lines(predicate), ["object_path"], date_format)

    def data_lines(self, predicate: Column | None = None) -> DataFrame:
        """Read the non-blank lines after each object's header, as ``object_path`` and ``line_text``.

        To limit skew, an object larger than twice the average uncompressed bytes per task is shuffled in blocks
        before parsing. Other objects are parsed by the task that decompresses them.
        """
        n_partitions = task_count(
            self.objects.sparkSession, self.raw_bytes, self.n_objects
        )
        skew_threshold = 2 * max(self.raw_bytes // n_partitions, codecs.BLOCK_BYTES)
        objects = self.objects if predicate is None else self.objects.filter(predicate)

        def read_matching_blocks(size_filter: Column) -> DataFrame:
            # Range partitioning on a hash balances objects across tasks, whereas hash partitioning has collisions.
            selected = objects.filter(size_filter).repartitionByRange(
                n_partitions, xxhash64("uri")
            )
            return flat_map_objects(
                selected, _read_blocks, ["uri"], "block string", keep=["object_path"]
            )

        blocks = read_matching_blocks(col("raw_bytes") <= skew_threshold)
        if self.largest_bytes > skew_threshold:
            blocks = blocks.union(
                read_matching_blocks(col("raw_bytes") > skew_threshold).repartition(
                    n_partitions
                )
            )
        return explode_block_lines(blocks)


def verify_objects(objects: DataFrame) -> CompressedScan:
    """Verify each object by fully decompressing it. Storage errors fail the task rather than count as corruption."""
    return build_scan(
        map_objects(
            objects,
            _verify_object,
            ["uri"],
            "raw_bytes bigint, error string",
            ["object_path", "uri"],
        )
    )


def build_scan(verified_objects: DataFrame) -> CompressedScan:
    """Build a scan from already verified objects with ``object_path``, ``uri``, and ``raw_bytes`` or ``error``."""
    materialized, metrics = materialize_with(
        verified_objects,
        n_objects=count("*"),
        n_damaged=count("error"),
        raw_bytes=F.sum("raw_bytes"),
        largest_bytes=F.max("raw_bytes"),
        example=F.min(concat("object_path", lit(": "), "error")),
    )
    if sample_error := metrics.pop("example"):
        log.warning(
            "%d objects are damaged and give no rows, such as %s",
            metrics["n_damaged"],
            sample_error,
        )
    return CompressedScan(
        materialized, **{name: value or 0 for name, value in metrics.items()}
    )


def scan_compressed_files(
    spark: SparkSession, root: str, pattern: str = COMPRESSED_FILE_PATTERN
) -> CompressedScan:
    """List and verify the Zstandard files under ``root`` that match ``pattern``."""
    return verify_objects(list_objects(spark, root, pattern))
