"""Read uncompressed tick files from a landing folder.

Files are selected by a glob pattern under ``root``, and every row includes its file's ``object_path`` relative
to the root. Tasks read byte ranges as line-aligned blocks, which the JVM splits and casts with the same
expressions used for compressed files and archives. Spark's CSV reader is avoided because it skips file names
starting with ``_`` or ``.``, drops lines of control characters, and accepts literals such as ``0x1p3``.
"""

import re
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    explode,
    instr,
    lit,
    posexplode,
    sequence,
    split,
    substr,
    when,
)

from tickyard import storage
from tickyard.functions import globs
from tickyard.functions.csv_text import DATE_FORMAT
from tickyard.operators.objects import flat_map_objects, task_count
from tickyard.schema import REQUIRED_COLUMNS
from tickyard.sources import codecs
from tickyard.sources.lines import explode_block_lines, parse_ticks
from tickyard.sources.listing import FileListing, list_folder
from tickyard.workspace import materialize, qualify_path

PLAIN_FILES = "landing/*.csv"
ANY_CSV_FILE = "**/*.[cC][sS][vV]"

# The fixed schema of Spark's binaryFile source. Column pruning ensures ``content`` is never read.
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _max_split_bytes(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.files.maxPartitionBytes").lower()
    number, unit = re.fullmatch(r"\s*([0-9]+)([kmgt]?)b?\s*", setting).groups()
    return int(number) << 10 * ("", "k", "m", "g", "t").index(unit)


def _read_splits(
    files: FileListing,
    read_split: Callable[..., Iterator[tuple]],
    schema: str,
    *keep: str,
) -> DataFrame:
    """Split the files into enough byte ranges to saturate the cluster, and apply ``read_split`` to each in a task."""
    spark = files.paths.sparkSession
    target_bytes = files.n_bytes // (2 * spark.sparkContext.defaultParallelism)
    split_bytes = min(_max_split_bytes(spark), max(target_bytes, codecs.BLOCK_BYTES))
    n_full_splits = files.n_bytes // split_bytes
    n_partitions = max(
        n_full_splits,
        min(files.n_objects + n_full_splits, task_count(spark, 0, files.n_objects)),
        1,
    )
    start_offsets = sequence(
        lit(0).cast("long"), col("stored_bytes") - 1, lit(split_bytes)
    )
    splits = (
        files.paths.filter(col("stored_bytes") > 0)
        .withColumn("start", explode(start_offsets))
        .withColumn("stop", col("start") + split_bytes)
        .repartition(n_partitions)
    )
    return flat_map_objects(
        files.with_uri(splits),
        read_split,
        ["uri", "start", "stop"],
        schema,
        ["object_path", *keep],
    )


def _read_data_blocks(uri: str, start: int, stop: int) -> Iterator[tuple[str]]:
    start = max(start, codecs.header_length(storage.read_chunks(uri)))
    return (
        (codecs.decode_lines(block),)
        for block in codecs.iter_line_blocks(storage.read_lines(uri, start, stop))
    )


def _read_numbered_blocks(uri: str, start: int, stop: int) -> Iterator[tuple[int, str]]:
    for block in codecs.iter_line_blocks(storage.read_lines(uri, start, stop)):
        yield start, codecs.decode_lines(block).removesuffix("\n")
        start += block.count(b"\n")


def read_data_lines_from_files(files: FileListing) -> DataFrame:
    """Read the raw non-blank lines after each listed file's header, as ``object_path`` and ``line_text``."""
    return explode_block_lines(_read_splits(files, _read_data_blocks, "block string"))


def read_ticks_from_files(
    files: FileListing, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Read the listed files into the fixed tick schema, mapping columns by position and keeping malformed rows.

    Blank lines and each file's header (first non-blank line) are dropped. Missing, empty and unparseable fields
    become null, and extra fields are ignored.
    """
    return parse_ticks(read_data_lines_from_files(files), ["object_path"], date_format)


def read_ticks(
    spark: SparkSession,
    root: str,
    pattern: str = PLAIN_FILES,
    date_format: str = DATE_FORMAT,
) -> DataFrame:
    """Read ticks from the files matching ``pattern``. See :func:`read_ticks_from_files`."""
    return read_ticks_from_files(list_folder(spark, root, pattern), date_format)


def read_data_lines(
    spark: SparkSession, root: str, pattern: str = PLAIN_FILES
) -> DataFrame:
    """Read data lines from the files matching ``pattern``. See :func:`read_data_lines_from_files`."""
    return read_data_lines_from_files(list_folder(spark, root, pattern))


def with_missing_columns(ticks: DataFrame) -> DataFrame:
    """Add ``missing_columns``, a comma-separated list of the required columns left null by a permissive read."""
    missing_names = (when(col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    return ticks.withColumn("missing_columns", concat_ws(",", *missing_names))


def stream_files(
    spark: SparkSession,
    root: str,
    pattern: str = PLAIN_FILES,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream the ``object_path`` and ``stored_bytes`` of arriving files, except those Spark treats as hidden."""
    root = qualify_path(spark, root)
    prefix = globs.fixed_prefix(pattern)
    name_glob = pattern.rsplit("/", 1)[-1]
    # By default Spark skips files a week older than the newest, but a copied file may keep its original timestamp.
    reader = spark.readStream.format("binaryFile").options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    reader = reader.schema(_BINARY_FILE_SCHEMA).options(
        recursiveFileLookup="true", pathGlobFilter=name_glob
    )
    files = reader.load(f"{root}/{prefix if '**' in pattern else pattern}")
    root_path = "".join(storage.split_uri(root)[1:]) + "/"
    object_path = substr("path", instr("path", root_path) + len(root_path))
    file_metadata = files.select(
        object_path.alias("object_path"), col("length").alias("stored_bytes")
    )
    return file_metadata.filter(globs.matches("object_path", pattern))


def read_line_table(spark: SparkSession, root: str, pattern: str = "**/*") -> DataFrame:
    """Read a folder's files into a materialized line table, the input to the delivery audits.

    ``line_no`` increases within a file but is not consecutive: each split numbers its lines from its byte offset.
    """
    files = list_folder(spark, root, pattern)
    blocks = _read_splits(
        files, _read_numbered_blocks, "first_no long, block string", "landed_at"
    )
    lines = blocks.select(
        "*", posexplode(split("block", "\n")).alias("position", "line_text")
    )
    return materialize(
        lines.selectExpr(
            "object_path", "landed_at", "first_no + position AS line_no", "line_text"
        )
    )
