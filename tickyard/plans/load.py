"""Load landed files into the tick table or the warehouse."""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from tickyard.functions.csv_text import DATE_FORMAT
from tickyard.operators.totals import source_totals
from tickyard.plans.acquire import AcquireState, LandingLayout, acquire
from tickyard.schema import REQUIRED_COLUMNS
from tickyard.sources import csv_files, warehouse
from tickyard.sources.csv_files import PLAIN_FILES
from tickyard.sources.feed import Feed, FeedUrlConfig
from tickyard.sources.lines import validate_lines
from tickyard.sources.listing import list_folder
from tickyard.sources.packed_files import (
    COMPRESSED_FILE_PATTERN,
    CompressedScan,
    build_scan,
    scan_compressed_files,
    verify_objects,
)
from tickyard.sources.table import Table
from tickyard.sources.tick_table import TickTable
from tickyard.workspace import materialize, materialize_with, new_folder, qualify_path

BYTES_PER_COMMIT = 1 << 40
SOURCE_PATH = "object_path string"
QUARANTINE_SCHEMA = "object_path string, line_text string, reasons string"
_OBJECT_RECEIPT_SCHEMA = "object_path string, error string"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Number of rows loaded and number of corrupt objects skipped."""

    n_rows: int
    n_damaged: int = 0


@dataclass(frozen=True)
class ScanReport:
    """Dry-run summary of a load: per-file statistics in ``files``, plus total row and partition counts."""

    files: DataFrame
    n_rows: int
    n_partitions: int


def is_zstd_pattern(pattern: str) -> bool:
    """Return whether the glob pattern targets Zstandard files."""
    return pattern.endswith(".zst")


def read_landed(
    spark: SparkSession, root: str, pattern: str, date_format: str = DATE_FORMAT
) -> DataFrame:
    """Read ``object_path`` and the tick columns from matching uncompressed or Zstandard files."""
    if is_zstd_pattern(pattern):
        return scan_compressed_files(spark, root, pattern).ticks(
            date_format=date_format
        )
    return csv_files.read_ticks(spark, root, pattern, date_format)


def load_warehouse(
    spark: SparkSession,
    root: str,
    pattern: str,
    table: str,
    endpoint: warehouse.Endpoint,
    batch_size: int = warehouse.BATCH_SIZE,
    n_senders: int = warehouse.NUM_SENDERS,
    outbox_dir: str | None = None,
    date_format: str = DATE_FORMAT,
) -> warehouse.InsertReport:
    """Insert all rows from matching uncompressed or Zstandard files into a warehouse table.

    The files are read once. To resume a failed load, pass the ``outbox_dir`` that it logged.
    """
    ticks = read_landed(spark, root, pattern, date_format)
    outbox_dir = outbox_dir or new_folder(spark, "outbox")
    log.info(
        "loading %s/%s into %s through the outbox %s", root, pattern, table, outbox_dir
    )
    return warehouse.insert_ticks(
        ticks, endpoint, table, outbox_dir, batch_size, n_senders
    )


def _append_and_count(
    table: Table, df: DataFrame, receipts: DataFrame | None = None
) -> int:
    files = table.write(table.arrange(df))
    table.commit(files, receipts=receipts)
    return table.read(files).count()


def load_table(
    table: TickTable,
    root: str,
    pattern: str = COMPRESSED_FILE_PATTERN,
    date_format: str = DATE_FORMAT,
) -> LoadReport:
    """Append all rows from matching uncompressed or Zstandard files, even if they were already loaded.

    Corrupt objects are skipped and reported by :func:`loaded_objects`.
    """
    if is_zstd_pattern(pattern):
        scan = scan_compressed_files(table.spark, root, pattern)
        receipts = scan.objects.select("object_path", "error")
        report = LoadReport(
            _append_and_count(table, scan.ticks(date_format=date_format), receipts),
            scan.n_damaged,
        )
    else:
        report = LoadReport(
            _append_and_count(
                table, csv_files.read_ticks(table.spark, root, pattern, date_format)
            )
        )
    log.info(
        "loaded %d rows into %s; %d objects were damaged",
        report.n_rows,
        table.path,
        report.n_damaged,
    )
    return report


def loaded_objects(table: Table) -> DataFrame:
    """Return the ``object_path`` of each processed object, with an ``error`` if it was corrupt."""
    return table.receipts(_OBJECT_RECEIPT_SCHEMA)


def object_totals(table: TickTable) -> DataFrame:
    """Return each processed object's ``status`` and totals. Requires the source column :data:`SOURCE_PATH`."""
    status = when(col("error").isNull(), "loaded").otherwise("damaged").alias("status")
    return source_totals(
        loaded_objects(table).select("object_path", status), table.read(), "object_path"
    )


def load_new_objects(
    table: TickTable,
    objects: DataFrame,
    bytes_per_commit: int = BYTES_PER_COMMIT,
    date_format: str = DATE_FORMAT,
) -> LoadReport:
    """Incrementally load the listed Zstandard ``objects``, skipping those already processed.

    An object's rows and its receipt are committed atomically, so an interrupted load resumes without gaps
    or duplicates. Large loads commit in batches of about ``bytes_per_commit`` uncompressed bytes.
    """
    scan = verify_objects(
        objects.join(loaded_objects(table), "object_path", "left_anti")
    )
    return _load_in_batches(table, scan, bytes_per_commit, date_format)


def _load_in_batches(
    table: TickTable, scan: CompressedScan, bytes_per_commit: int, date_format: str
) -> LoadReport:
    n_batches = min(
        scan.n_objects, max(1, math.ceil(scan.raw_bytes / bytes_per_commit))
    )
    n_rows = 0
    for batch_id in range(n_batches):
        in_batch = pmod(xxhash64("object_path"), n_batches) == batch_id
        receipts = scan.objects.filter(in_batch).select("object_path", "error")
        n_rows += _append_and_count(table, scan.ticks(in_batch, date_format), receipts)
    log.info(
        "loaded %d rows of %d new objects into %s", n_rows, scan.n_objects, table.path
    )
    return LoadReport(n_rows, scan.n_damaged)


def load_with_quarantine(
    table: TickTable,
    quarantine: Table,
    root: str,
    pattern: str = PLAIN_FILES,
    date_format: str = DATE_FORMAT,
) -> None:
    """Append lines that pass schema validation to ``table``, and invalid lines, unchanged, to ``quarantine``."""
    if is_zstd_pattern(pattern):
        lines = scan_compressed_files(table.spark, root, pattern).data_lines()
    else:
        lines = csv_files.read_data_lines(table.spark, root, pattern)
    is_valid = col("reasons") == ""
    validated = validate_lines(lines, date_format)
    validated = materialize(
        validated.withColumn("line_text", when(~is_valid, col("line_text")))
    )
    written_files = table.write(table.arrange(validated.filter(is_valid)))
    quarantine.append(validated.filter(~is_valid).hint("rebalance"))
    table.commit(written_files)


def scan_report(
    spark: SparkSession,
    root: str,
    pattern: str = PLAIN_FILES,
    date_format: str = DATE_FORMAT,
) -> ScanReport:
    """Count the rows, incomplete rows and distinct dates in each uncompressed file, without loading anything."""
    listing = list_folder(spark, root, pattern)
    ticks = csv_files.read_ticks_from_files(listing, date_format)
    is_incomplete = expr(" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS))
    file_stats = (
        ticks.groupBy("object_path", "trade_date")
        .agg(count("*").alias("n_rows"), count_if(is_incomplete).alias("n_incomplete"))
        .groupBy("object_path")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_incomplete").alias("n_incomplete"),
            count("trade_date").alias("n_dates"),
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
        )
    )
    paths = listing.paths.select("object_path")
    files, metrics = materialize_with(
        paths.join(file_stats, "object_path", "left").fillna(0), rows=F.sum("n_rows")
    )
    report = ScanReport(files, metrics["rows"] or 0, ticks.rdd.getNumPartitions())
    log.info(
        "%s/%s holds %d rows in %d input partitions",
        root,
        pattern,
        report.n_rows,
        report.n_partitions,
    )
    return report


def feed_to_table(
    requests: DataFrame,
    feed: Feed,
    url_config: FeedUrlConfig,
    destination: str,
    state: AcquireState,
    table: TickTable,
    date_format: str = DATE_FORMAT,
) -> tuple[dict[date, bool], LoadReport]:
    """Run the end-to-end pipeline: download, extract, land compressed files in a folder per archive, and load.

    Failed archives are recorded in the ledger and do not stop the load. Both the download and the load are
    resumable, so a rerun only adds previously failed or newly requested archives. File paths and sizes come
    from the journal, which avoids listing or verifying the landed files again.
    """
    status_by_date = acquire(
        requests, feed, url_config, LandingLayout(destination, apart=True), state
    )
    new_objects = (
        state.journal.read()
        .select(inline("tick_objects"))
        .join(loaded_objects(table), "object_path", "left_anti")
        .withColumn(
            "uri",
            concat(lit(f"{qualify_path(table.spark, destination)}/"), "object_path"),
        )
        .withColumn("error", lit(None).cast("string"))
    )
    return status_by_date, _load_in_batches(
        table, build_scan(new_objects), BYTES_PER_COMMIT, date_format
    )
