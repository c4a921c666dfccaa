"""Download the requested archives, write their files to the landing zone, and track state so later runs can resume."""

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    explode_outer,
    lit,
    max_by,
    min_by,
    regexp_replace,
    replace,
    substr,
    url_encode,
    when,
)
from pyspark.sql.types import StructType

from tickyard import storage
from tickyard.operators.joins import join_lookup
from tickyard.plans.landing import land_in_separate_folders, land_in_shared_folder
from tickyard.plans.manifest import build_manifest, requested_days, with_urls
from tickyard.sources.archives import (
    LARGE_VALUE_PARQUET_OPTIONS,
    Unpacker,
    inspect_archives,
)
from tickyard.sources.feed import Feed, FeedUrlConfig
from tickyard.sources.table import Table
from tickyard.workspace import (
    create_empty_df,
    materialize,
    materialize_with,
    qualify_path,
    write_and_read,
)

LANDED = "landed"

LEDGER_SCHEMA = "url string, run_date date, trade_date date, stage string, ledger_line string, error string"
_JOURNAL_SCHEMA = (
    "run_no int, run_date date, url string, trade_date date, file_type string, attempt int, outcome string, "
    "stage string, cause string, error string, is_final boolean, n_files bigint, n_bytes bigint, "
    "written array<string>, tick_objects array<struct<object_path: string, raw_bytes: bigint>>"
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LandingLayout:
    """Storage layout for files extracted from archives.

    By default all archives share ``destination``, and path collisions keep the file with the latest trade date.
    With ``apart``, each archive is extracted to its own subfolder, ``<feed id>_<file type>``.
    ``compress`` enables Zstandard compression for tick files.
    """

    destination: str
    apart: bool = False
    compress: bool = True

    def land(
        self, downloads: DataFrame, url_config: FeedUrlConfig, state: "AcquireState"
    ) -> DataFrame:
        """Verify and extract downloaded archives, returning each with its outcome."""
        unpacker = Unpacker(
            qualify_path(downloads.sparkSession, self.destination), self.compress
        )
        if self.apart:
            encoded_folder = concat(
                url_encode(substr("url", lit(len(url_config.base_url) + 2))), lit("/")
            )
            folder = regexp_replace(encoded_folder, r"\A([^%]*)%2F", "$1_")
            landed = land_in_separate_folders(
                downloads.withColumn("folder", folder), unpacker
            )
        else:
            archives = downloads.withColumn("folder", lit(""))
            landed = land_in_shared_folder(
                archives, unpacker, ["trade_date", "url"], state.suppliers()
            ).archives
        return with_outcome(landed, col("land_error"))


class AcquireState:
    """Persistent download state for one destination.

    The ``journal`` records every attempt, including the feed's original error for failures. The text ledger under
    ``missed_folder`` is the input for retries: one ``yyyy-MM-dd - url`` line per URL whose final attempt in a run failed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.journal = Table(spark, f"{folder}/journal", _JOURNAL_SCHEMA)
        self.missed_folder = f"{qualify_path(spark, folder)}/missed"

    def latest_run(self) -> int:
        """Return the latest recorded run number, or 0 if there is none."""
        return self.journal.head().batches.get("run", 0)

    def record(self, attempts: DataFrame, run_no: int, is_final: bool = True) -> None:
        """Append attempts to the journal. If they are the run's final attempts, also write failures to the ledger.

        The journal is written last, so attempts missing from it are retried and no failure is lost.
        """
        is_landed = col("outcome") == LANDED
        journal_columns = {
            name: when(is_landed, col(name)).otherwise(0)
            for name in ("n_files", "n_bytes")
        } | {
            "run_no": lit(run_no),
            "is_final": lit(is_final),
            "tick_objects": when(is_landed, col("tick_objects")),
        }
        if is_final:
            build_ledger_entries(attempts).select("ledger_line").write.mode(
                "append"
            ).text(self.missed_folder)
        self.journal.append(
            attempts.withColumns(journal_columns), batches={"run": run_no}
        )

    def ledger(self) -> DataFrame:
        """Return each run's final failures, with the columns of :data:`LEDGER_SCHEMA`."""
        return build_ledger_entries(self.journal.read().filter("is_final")).select(
            *StructType.fromDDL(LEDGER_SCHEMA).names
        )

    def missed_lines(self) -> DataFrame:
        """Read the current text ledger into a ``line_text`` column."""
        if not storage.exists(self.missed_folder):
            return create_empty_df(
                self.journal.spark, StructType.fromDDL("line_text string")
            )
        return self.journal.spark.read.text(self.missed_folder).toDF("line_text")

    def suppliers(self) -> DataFrame:
        """Return every ``object_path`` written so far, with the ``trade_date`` and ``url`` of its source archive."""
        return self.journal.read().select(
            "trade_date", "url", explode("written").alias("object_path")
        )

    def latest_attempts(self) -> DataFrame:
        """Return the latest journal entry for each URL."""
        entries = self.journal.read()
        # URLs are unique within a commit, so a single commit needs no deduplication.
        if self.journal.head().version <= 1:
            return entries
        return entries.groupBy("url").agg(
            *(max_by(c, "attempt").alias(c) for c in entries.columns if c != "url")
        )

    def history(self) -> DataFrame:
        """Return each URL's attempt and ledger line counts, first successful run, and first and last failure causes."""
        failed_attempt = when(col("cause").isNotNull(), col("attempt"))
        ledger_url = regexp_replace("line_text", r"\A[^ ]* - ", "").alias("entry")
        line_counts = (
            self.missed_lines()
            .groupBy(ledger_url)
            .agg(F.count("*").cast("int").alias("n_ledger_lines"))
        )
        return (
            self.journal.read()
            .groupBy("url", "trade_date")
            .agg(
                F.max("attempt").alias("n_attempts"),
                F.min(when(col("outcome") == LANDED, col("run_no"))).alias(
                    "landed_in_run"
                ),
                min_by("cause", failed_attempt).alias("first_cause"),
                max_by("cause", failed_attempt).alias("last_cause"),
            )
            .join(line_counts, escape_line_breaks(col("url")) == col("entry"), "left")
            .fillna({"n_ledger_lines": 0})
            .select(
                "url",
                "trade_date",
                "n_attempts",
                "n_ledger_lines",
                "landed_in_run",
                "first_cause",
                "last_cause",
            )
        )

    def date_report(self, run_no: int) -> DataFrame:
        """Summarize a run by trade date: ``n_files`` attempted, ``n_failed``, and ``ok`` if none failed."""
        return (
            self.journal.read()
            .filter(col("run_no") == run_no)
            .groupBy("trade_date")
            .agg(
                F.count("*").alias("n_files"),
                count_if(col("outcome") != LANDED).alias("n_failed"),
            )
            .withColumn("ok", col("n_failed") == 0)
        )


def with_outcome(downloads: DataFrame, land_error: Column | None = None) -> DataFrame:
    """Add ``outcome`` to inspected downloads, plus ``stage``, ``cause`` and ``error`` for failures."""
    land_error = lit(None).cast("string") if land_error is None else land_error
    error_message = concat_ws(": ", concat_ws(" ", "error", "http_status"), "detail")
    fetch_error = when(col("error").isNotNull(), error_message)
    stage = (
        when(col("error").isNotNull(), "fetch")
        .when(col("unzip_error").isNotNull(), "unzip")
        .when(land_error.isNotNull(), "land")
    )
    return downloads.withColumns(
        {
            "stage": stage,
            "cause": coalesce("error", stage),
            "outcome": coalesce(concat(stage, lit("_failed")), lit(LANDED)),
            "error": coalesce(fetch_error, "unzip_error", land_error),
        }
    )


def escape_line_breaks(url: Column) -> Column:
    """Percent-encode line breaks in a URL to match the text ledger format."""
    return replace(replace(url, lit("\n"), lit("%0A")), lit("\r"), lit("%0D"))


def build_ledger_entries(attempts: DataFrame) -> DataFrame:
    """Filter to failed attempts and add ``ledger_line``, the text entry read by retries."""
    line = concat_ws(
        " - ", col("run_date").cast("string"), escape_line_breaks(col("url"))
    )
    return attempts.filter(col("stage").isNotNull()).withColumn("ledger_line", line)


def _split_into_batches(
    pending: DataFrame, n_pending: int, batch_size: int
) -> list[DataFrame]:
    """Split archives into batches of about ``batch_size``, oldest first, keeping each trade date in one batch."""
    if n_pending <= batch_size:
        return [pending]
    dates_by_batch, n_assigned = defaultdict(list), 0
    for trade_date, count in sorted(pending.groupBy("trade_date").count().collect()):
        dates_by_batch[n_assigned // batch_size].append(trade_date)
        n_assigned += count
    return [
        pending.filter(col("trade_date").between(dates[0], dates[-1]))
        for dates in dates_by_batch.values()
    ]


def acquire(
    requests: DataFrame,
    feed: Feed,
    url_config: FeedUrlConfig,
    layout: LandingLayout,
    state: AcquireState,
    until: date | None = None,
    archives_per_commit: int = 50_000,
    run_date: date | None = None,
) -> dict[date, bool]:
    """Make one attempt at each requested archive that has not landed yet, and return a success flag per date.

    Invalid requests, weekends, unpublished dates and dates after ``until`` are filtered out before fetching.
    Failures are isolated per archive. Large backfills commit in batches, so an interruption loses at most one batch.
    Failures are recorded in the ledger under ``run_date``, which defaults to the request date.
    """
    manifest = build_manifest(requests, url_config).select(
        "url", "trade_date", "file_type", "run_date"
    )
    if until is not None:
        manifest = manifest.filter(col("trade_date") <= until)
    if run_date is not None:
        manifest = manifest.withColumn("run_date", lit(run_date))
    pending, metrics = materialize_with(
        manifest.join(
            state.latest_attempts().select("url", "attempt", "outcome"), "url", "left"
        )
        .filter(~col("outcome").eqNullSafe(LANDED))
        .select(*manifest.columns, (coalesce("attempt", lit(0)) + 1).alias("attempt")),
        count=F.count("*"),
        max_attempt=F.max("attempt"),
    )
    run_no = state.latest_run() + 1
    for batch in _split_into_batches(pending, metrics["count"], archives_per_commit):
        state.record(
            layout.land(
                feed.fetch(batch, metrics["max_attempt"] or 1), url_config, state
            ),
            run_no,
        )

    report_rows = sorted(state.date_report(run_no).collect())
    for row in report_rows:
        log.info(
            "%s: %d of %d archives landed",
            row.trade_date,
            row.n_files - row.n_failed,
            row.n_files,
        )
    return {row.trade_date: row.ok for row in report_rows}


def download_archives(manifest: DataFrame, feed: Feed, path: str) -> DataFrame:
    """Fetch each ``url`` once and store the responses, including their raw bodies, in a new table."""
    responses = feed.fetch(
        manifest.select("url", lit(1).alias("attempt")), max_attempt=1
    )
    return write_and_read(responses.drop("attempt"), path, LARGE_VALUE_PARQUET_OPTIONS)


def probe_archives(manifest: DataFrame, feed: Feed) -> DataFrame:
    """Download and verify every ``url`` without landing it; return the failures' ``stage`` and ``error``."""
    responses = feed.fetch(
        manifest.select("url", lit(1).alias("attempt")), max_attempt=1
    )
    attempts = with_outcome(
        inspect_archives(responses, keep=["url", "http_status", "error", "detail"])
    )
    return materialize(
        attempts.filter(col("stage").isNotNull()).select("url", "stage", "error")
    )


def _requested_items(requests: DataFrame, url_config: FeedUrlConfig) -> DataFrame:
    days = requested_days(requests, url_config)
    items = days.select(
        "request_id",
        "as_of",
        "trade_date",
        explode_outer("file_types").alias("file_type"),
    )
    return with_urls(items, url_config)


def missed_by_request(
    requests: DataFrame, url_config: FeedUrlConfig, failures: DataFrame
) -> DataFrame:
    """Return one ledger entry, including ``request_id``, for each failed URL of each request."""
    failed_items = join_lookup(
        _requested_items(requests, url_config), failures, ["url"]
    )
    return build_ledger_entries(failed_items.withColumnRenamed("as_of", "run_date"))


def date_status_by_request(
    requests: DataFrame, url_config: FeedUrlConfig, failures: DataFrame
) -> DataFrame:
    """Return the completion status per request and trade date. Dates with no file types count as complete."""
    return (
        join_lookup(
            _requested_items(requests, url_config),
            failures.select("url", "stage"),
            ["url"],
            "left",
        )
        .groupBy("request_id", "trade_date")
        .agg(
            F.count("url").cast("int").alias("n_files"),
            F.count("stage").cast("int").alias("n_failed"),
        )
        .withColumn("ok", col("n_failed") == 0)
    )
