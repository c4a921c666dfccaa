"""Ingestion and maintenance jobs that run on the tables in a data directory.

Downloads are replayed from the directory's recorded responses. Each job writes its output to a new
location in the shared workspace.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    length,
    sha2,
    substring_index,
    when,
)

from tickyard.functions import weekdays
from tickyard.operators.joins import null_safe_join
from tickyard.operators.totals import tick_totals
from tickyard.plans import (
    acquire,
    cleaning,
    landing,
    load,
    maintain,
    manifest,
    retention,
    retry,
)
from tickyard.sources import lines
from tickyard.sources.archives import Unpacker
from tickyard.sources.catalog import RECORDED_ADDRESS, read_table, read_tables
from tickyard.sources.csv_files import PLAIN_FILES
from tickyard.sources.feed import RecordedFeed, first_responses, is_successful_response
from tickyard.sources.table import Table
from tickyard.sources.tick_table import TickTable
from tickyard.workspace import new_folder


def _load_requests_and_feed(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, RecordedFeed]:
    return read_table(spark, sf_dir, "fetch_requests"), RecordedFeed(
        read_table(spark, sf_dir, "feed_responses")
    )


def _build_tick_table(spark: SparkSession, sf_dir: str) -> TickTable:
    table = TickTable(spark, new_folder(spark, "ticks"))
    table.append(read_table(spark, sf_dir, "ticks"))
    return table


def request_resolve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Resolve the mode, status and date range of each download request."""
    resolved = manifest.resolve_requests(
        read_table(spark, sf_dir, "fetch_requests"), RECORDED_ADDRESS
    )
    return resolved.select(
        "request_id", "mode", "status", "cutoff", "first_date", "last_date"
    )


def calendar_expand(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expand each accepted request into one row per requested weekday."""
    days = manifest.requested_days(
        read_table(spark, sf_dir, "fetch_requests"), RECORDED_ADDRESS
    )
    return days.select("request_id", "trade_date", "day_no")


def fetch_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the deduplicated manifest of archives to download."""
    return manifest.build_manifest(
        read_table(spark, sf_dir, "fetch_requests"), RECORDED_ADDRESS
    ).drop("run_date")


def weekday_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter ticks to Monday through Friday, the only days that have an archive."""
    return read_table(spark, sf_dir, "ticks").filter(weekdays.is_weekday("trade_date"))


def previous_weekday(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest published trade date as of each request."""
    latest_published = weekdays.previous_weekday("as_of").alias("previous_weekday")
    return read_table(spark, sf_dir, "fetch_requests").select(
        "request_id", "as_of", latest_published
    )


def weekday_feed_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add ``feed_id``, the archive ID for the trade date, to each tick."""
    return read_table(spark, sf_dir, "ticks").withColumn(
        "feed_id", RECORDED_ADDRESS.feed_id(col("trade_date"))
    )


def feed_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tick count and feed calendar attributes of each stored trade date."""
    day = col("trade_date")
    days = (
        read_table(spark, sf_dir, "ticks")
        .filter(day.isNotNull())
        .groupBy(day)
        .agg(count("*").alias("n_ticks"))
    )
    return days.withColumns(
        {
            "is_weekday": weekdays.is_weekday(day),
            "previous_weekday": weekdays.previous_weekday(day),
            "feed_id": RECORDED_ADDRESS.feed_id(day),
        }
    )


def http_fetch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download and store every archive in the manifest, and summarise each response."""
    requests, feed = _load_requests_and_feed(spark, sf_dir)
    manifest_df = manifest.build_manifest(requests, RECORDED_ADDRESS)
    return acquire.download_archives(
        manifest_df, feed, new_folder(spark, "downloads")
    ).select(
        "url",
        col("error").isNull().alias("ok"),
        "http_status",
        "error",
        length("body").cast("long").alias("n_bytes"),
        sha2("body", 256).alias("sha256"),
    )


def zstd_recompress(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recompress each archive's CSV members with Zstandard, and return their sizes and uncompressed checksums."""
    responses = read_table(spark, sf_dir, "feed_responses").filter("http_status = 200")
    archives = responses.selectExpr(
        "payload AS body", "concat(response_id, '/') AS folder"
    )
    destination = new_folder(spark, "recompressed")
    landing.land_in_separate_folders(
        archives, Unpacker(destination, compress=True, only_tick_files=True)
    )
    return landing.fingerprint_objects(spark, destination, unpack=True).select(
        "object_path",
        substring_index("object_path", "/", 1).cast("long").alias("response_id"),
        col("n_bytes").alias("raw_bytes"),
        "sha256",
        col("stored_bytes").alias("packed_bytes"),
    )


def object_land(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the members of each URL's first archive unchanged, and return each object with its source response."""
    responses = first_responses(read_table(spark, sf_dir, "feed_responses")).filter(
        is_successful_response()
    )
    archives = responses.selectExpr(
        "served_at", "response_id", "payload AS body", "'landing/' AS folder"
    )
    destination = new_folder(spark, "bucket")
    unpacker = Unpacker(destination, compress=False)
    lineage = landing.land_in_shared_folder(
        archives, unpacker, ["served_at", "response_id"]
    ).objects
    stored_objects = landing.fingerprint_objects(spark, destination).join(
        lineage, "object_path"
    )
    return stored_objects.select(
        "object_path", "response_id", "n_archives", "n_bytes", "sha256"
    )


def acquire_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Download, extract, compress and land all requested archives, and return the outcome of each."""
    layout = acquire.LandingLayout(new_folder(spark, "landing"))
    state = acquire.AcquireState(spark, new_folder(spark, "acquisition"))
    acquire.acquire(
        *_load_requests_and_feed(spark, sf_dir), RECORDED_ADDRESS, layout, state
    )
    return state.latest_attempts().select(
        "url", "trade_date", "file_type", "outcome", "n_files", "n_bytes"
    )


def acquire_resume(
    spark: SparkSession, sf_dir: str, pause_after: date = date(2025, 3, 20)
) -> DataFrame:
    """Backfill up to ``pause_after``, resume from the persisted journal, and return each archive's outcome."""
    layout = acquire.LandingLayout(new_folder(spark, "landing"))
    state_dir = new_folder(spark, "acquisition")
    for end_date in (pause_after, None):
        state = acquire.AcquireState(spark, state_dir)
        acquire.acquire(
            *_load_requests_and_feed(spark, sf_dir),
            RECORDED_ADDRESS,
            layout,
            state,
            end_date,
        )
    return state.latest_attempts().select(
        "url",
        "trade_date",
        col("attempt").alias("n_attempts"),
        "outcome",
        when(col("outcome") == acquire.LANDED, col("run_no")).alias("landed_in_run"),
    )


def missed_ledger(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append each request's failed downloads to a ledger table and return its contents."""
    requests, feed = _load_requests_and_feed(spark, sf_dir)
    failures = acquire.probe_archives(
        manifest.build_manifest(requests, RECORDED_ADDRESS), feed
    )
    ledger = Table(
        spark,
        new_folder(spark, "ledger"),
        f"request_id bigint, {acquire.LEDGER_SCHEMA}",
    )
    ledger.append(acquire.missed_by_request(requests, RECORDED_ADDRESS, failures))
    return ledger.read()


def date_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether all file types downloaded successfully for each request and date."""
    requests, feed = _load_requests_and_feed(spark, sf_dir)
    failures = acquire.probe_archives(
        manifest.build_manifest(requests, RECORDED_ADDRESS), feed
    )
    return acquire.date_status_by_request(requests, RECORDED_ADDRESS, failures)


def retry_missed_downloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retry the URLs in the text ledger and land the archives that are now available."""
    return retry.retry_missed(
        read_table(spark, sf_dir, "missed_log"),
        RecordedFeed(read_table(spark, sf_dir, "feed_responses")),
        RECORDED_ADDRESS,
        acquire.LandingLayout(new_folder(spark, "landing")),
        acquire.AcquireState(spark, new_folder(spark, "acquisition")),
        new_folder(spark, "unreadable-entries"),
    )


def acquire_retry_cycle(
    spark: SparkSession, sf_dir: str, run_date: date = date(2025, 4, 28)
) -> DataFrame:
    """Run ingestion, retry failures from the text ledger, rerun ingestion, and return each archive's history."""
    requests, feed = _load_requests_and_feed(spark, sf_dir)
    layout = acquire.LandingLayout(new_folder(spark, "landing"))
    state_dir = new_folder(spark, "acquisition")
    acquire.acquire(
        requests,
        feed,
        RECORDED_ADDRESS,
        layout,
        acquire.AcquireState(spark, state_dir),
        run_date=run_date,
    )
    state = acquire.AcquireState(spark, state_dir)
    quarantine_path = new_folder(spark, "unreadable-entries")
    retry.retry_missed(
        state.missed_lines(),
        feed,
        RECORDED_ADDRESS,
        layout,
        state,
        quarantine_path,
        run_date=run_date,
    )
    acquire.acquire(
        requests,
        feed,
        RECORDED_ADDRESS,
        layout,
        acquire.AcquireState(spark, state_dir),
        run_date=run_date,
    )
    return state.history()


def feed_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the requested archives into a tick table and return its totals."""
    table = TickTable(spark, new_folder(spark, "ticks"))
    state = acquire.AcquireState(spark, new_folder(spark, "acquisition"))
    destination = new_folder(spark, "landing")
    load.feed_to_table(
        *_load_requests_and_feed(spark, sf_dir),
        RECORDED_ADDRESS,
        destination,
        state,
        table,
    )
    return tick_totals(table.read())


def table_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ticks to a sorted table partitioned by month, and return the table's daily totals."""
    return (
        _build_tick_table(spark, sf_dir)
        .read()
        .groupBy("trade_date", "trade_month")
        .agg(
            count("*").alias("n_ticks"),
            count_distinct("comm").alias("n_comms"),
            F.sum("volume").alias("total_volume"),
        )
    )


def reload_replace_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Overwrite stored trade dates with their latest deliveries and return the table's totals."""
    table = _build_tick_table(spark, sf_dir)
    latest_deliveries = maintain.get_latest_deliveries(
        read_table(spark, sf_dir, "landed_lines")
    )
    maintain.replace_days(table, latest_deliveries, new_folder(spark, "undated"))
    return tick_totals(table.read())


def merge_new_ticks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the landed files into the tick table and return daily row counts before and after."""
    table = _build_tick_table(spark, sf_dir)
    before = table.read()
    added = maintain.merge_new(
        table,
        lines.parse_landed_ticks(
            read_table(spark, sf_dir, "landed_lines"), PLAIN_FILES
        ),
    )
    daily_totals = tick_totals(table.read(), ["trade_date"]).withColumnRenamed(
        "n_ticks", "n_after"
    )
    for count_col, df in (("n_before", before), ("n_added", added)):
        counts = df.groupBy("trade_date").agg(count("*").alias(count_col))
        daily_totals = null_safe_join(
            daily_totals, counts, ["trade_date"], "left"
        ).fillna({count_col: 0})
    return daily_totals.select(
        "trade_date", "n_before", "n_added", "n_after", "total_volume"
    )


def repair_double_loads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a table with duplicate loads removed and return daily row counts before and after."""
    repaired_table = TickTable(spark, new_folder(spark, "repaired"))
    load_stats = maintain.repair_double_loads(
        read_table(spark, sf_dir, "ticks"), repaired_table
    )
    repaired_totals = tick_totals(
        repaired_table.read(), ["trade_date"]
    ).withColumnRenamed("n_ticks", "n_after")
    return null_safe_join(load_stats, repaired_totals, ["trade_date"])


def clean_tick_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write valid ticks to a clean table, quarantine the rest, and return daily reconciliation counts."""
    clean_table = TickTable(spark, new_folder(spark, "clean"))
    quarantine_table = Table(
        spark, new_folder(spark, "rejected"), cleaning.REJECTED_SCHEMA
    )
    inputs = read_tables(spark, sf_dir, "ticks", "commodities", "expiries", "holidays")
    return cleaning.clean_ticks(*inputs, clean_table, quarantine_table)


def archive_old_ticks(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2025, 2, 12)
) -> DataFrame:
    """Move ticks dated before ``cutoff`` to compressed cold storage and return totals for each tier."""
    cold_store = retention.ColdStore(
        _build_tick_table(spark, sf_dir), new_folder(spark, "cold")
    )
    cold_store.move_days_before(cutoff)
    return cold_store.totals()
