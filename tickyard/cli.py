"""Run the download, load and maintenance jobs and the reports from the command line."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickyard.audits.landing import audit_folder
from tickyard.functions.csv_text import DATE_FORMAT
from tickyard.plans import cleaning, load, maintain
from tickyard.plans.acquire import LANDED, AcquireState, LandingLayout, acquire
from tickyard.plans.manifest import resolve_requests
from tickyard.plans.retention import ColdStore
from tickyard.plans.retry import retry_missed
from tickyard.reports import REPORTS, run_report
from tickyard.session import create_session
from tickyard.sources import warehouse
from tickyard.sources.catalog import SCHEMAS, read_tables, read_tick_table
from tickyard.sources.csv_files import PLAIN_FILES
from tickyard.sources.feed import Feed, FeedUrlConfig, HttpFeed, RecordedFeed
from tickyard.sources.listing import list_objects
from tickyard.sources.packed_files import COMPRESSED_FILE_PATTERN
from tickyard.sources.table import CommitConflictError, Table
from tickyard.sources.tick_table import TickTable
from tickyard.streaming.ingest import ingest_landing_files
from tickyard.workspace import new_folder, qualify_path

log = logging.getLogger(__name__)


class UsageError(Exception):
    """Raised when the command-line arguments are invalid or incompatible."""


def _build_feed_address(args: argparse.Namespace) -> FeedUrlConfig:
    return FeedUrlConfig(args.feed_url.rstrip("/"), args.anchor_date, args.anchor_id)


def _build_feed(spark: SparkSession, args: argparse.Namespace) -> Feed:
    if args.recorded:
        return RecordedFeed(
            spark.read.schema(SCHEMAS["feed_responses"]).parquet(args.recorded)
        )
    return HttpFeed(args.connections)


def _build_request(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a single-row fetch request DataFrame. Raise ``UsageError`` if its dates are invalid or reversed."""
    values = (
        1,
        args.as_of,
        args.date,
        *(args.range or (None, None)),
        args.today,
        args.auto,
        args.file_types,
    )
    request = spark.createDataFrame([values], SCHEMAS["fetch_requests"])
    resolved = resolve_requests(request, _build_feed_address(args)).first()
    if resolved.status in ("invalid_date", "reversed"):
        raise UsageError(f"the request was refused: {resolved.status}")
    log.info(
        "%s request is %s: %s to %s",
        resolved.mode,
        resolved.status,
        resolved.first_date,
        resolved.last_date,
    )
    return request


def _run_acquire(spark: SparkSession, args: argparse.Namespace) -> bool:
    source_args = (
        _build_request(spark, args),
        _build_feed(spark, args),
        _build_feed_address(args),
    )
    state = AcquireState(spark, args.state)
    if args.load_into:
        table = _open_tick_table(spark, args.load_into)
        success_by_date, _ = load.feed_to_table(
            *source_args, args.destination, state, table, args.date_format
        )
    else:
        success_by_date = acquire(
            *source_args,
            LandingLayout(args.destination, args.apart, not args.uncompressed),
            state,
        )
    return all(success_by_date.values())


def _run_retry(spark: SparkSession, args: argparse.Namespace) -> bool:
    state = AcquireState(spark, args.state)
    malformed_path = new_folder(spark, "unreadable-entries")
    lines = (
        spark.read.text(args.ledger).toDF("line_text")
        if args.ledger
        else state.missed_lines()
    )
    layout = LandingLayout(args.destination, args.apart, not args.uncompressed)
    source_args = _build_feed(spark, args), _build_feed_address(args)
    attempts = retry_missed(
        lines, *source_args, layout, state, malformed_path, args.attempts, args.as_of
    )
    n_failed = attempts.filter(attempts.outcome != LANDED).count()
    log.info(
        "%d URLs still fail; lines that are no entries are in %s",
        n_failed,
        malformed_path,
    )
    return n_failed == 0


def _run_load_warehouse(spark: SparkSession, args: argparse.Namespace) -> bool:
    if args.dry_run and (args.outbox or args.finish):
        raise UsageError("a dry run would mark the batches of that outbox as sent")
    if args.dry_run:
        endpoint = warehouse.FolderEndpoint(qualify_path(spark, args.dry_run))
    else:
        endpoint = warehouse.HttpEndpoint(args.endpoint)
    if args.finish:
        warehouse.send_outbox(spark, endpoint, args.table, args.finish)
        return True
    options = args.batch_size, args.senders, args.outbox, args.date_format
    load.load_warehouse(spark, args.root, args.pattern, args.table, endpoint, *options)
    return True


def _open_tick_table(spark: SparkSession, path: str) -> TickTable:
    return TickTable(spark, path, load.SOURCE_PATH)


def _run_load_table(spark: SparkSession, args: argparse.Namespace) -> bool:
    table = _open_tick_table(spark, args.table)
    is_zstd = load.is_zstd_pattern(args.pattern)
    if args.only_new and not is_zstd:
        raise UsageError(
            "--only-new needs Zstandard files; the watch command does the same for plain ones"
        )
    if args.quarantine:
        quarantine = Table(spark, args.quarantine, load.QUARANTINE_SCHEMA)
        load.load_with_quarantine(
            table, quarantine, args.root, args.pattern, args.date_format
        )
    elif args.only_new:
        load.load_new_objects(
            table,
            list_objects(spark, args.root, args.pattern),
            date_format=args.date_format,
        )
    elif args.replace_days:
        landed_ticks = load.read_landed(
            spark, args.root, args.pattern, args.date_format
        )
        undated_path = new_folder(spark, "undated")
        maintain.replace_days(table, landed_ticks, undated_path)
        log.info(
            "replaced the delivered days; rows without a date are in %s", undated_path
        )
    elif args.merge:
        inserted = maintain.merge_new(
            table, load.read_landed(spark, args.root, args.pattern, args.date_format)
        )
        log.info("added %d rows that the table lacked", inserted.count())
    else:
        load.load_table(table, args.root, args.pattern, args.date_format)
    return True


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> bool:
    table = _open_tick_table(spark, args.table)
    ingest_landing_files(
        table, args.root, args.pattern, args.interval, args.date_format
    ).awaitTermination()
    return True


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> bool:
    table = _open_tick_table(spark, args.table)
    maintain.compact(table, args.target_mb << 20)
    log.info(
        "the table has %d files; %d are no longer used",
        len(table.head().files),
        len(table.unused_files()),
    )
    return True


def _run_archive(spark: SparkSession, args: argparse.Namespace) -> bool:
    ColdStore(_open_tick_table(spark, args.table), args.cold).move_days_before(
        args.before
    )
    return True


def _run_clean(spark: SparkSession, args: argparse.Namespace) -> bool:
    lookups = read_tables(spark, args.data, "commodities", "expiries", "holidays")
    clean_table = TickTable(spark, args.into)
    quarantine = Table(spark, args.quarantine, cleaning.REJECTED_SCHEMA)
    if clean_table.head().version:
        raise UsageError(f"{args.into} holds a table already")
    _write_or_show(
        cleaning.clean_ticks(
            read_tick_table(spark, args.table), *lookups, clean_table, quarantine
        ),
        args,
    )
    return True


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> bool:
    _write_or_show(audit_folder(spark, args.root), args)
    return True


def _run_report(spark: SparkSession, args: argparse.Namespace) -> bool:
    _write_or_show(
        run_report(spark, args.name, args.data, args.table, args.landing), args
    )
    return True


def _write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )


def _add_download_options(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument
    add("--feed-url", required=True, help="address of the feed, up to the feed id")
    add(
        "--anchor-date",
        type=date.fromisoformat,
        default=FeedUrlConfig.anchor_date,
        help="a day whose id is known",
    )
    add(
        "--anchor-id",
        type=int,
        default=FeedUrlConfig.anchor_id,
        help="the feed id of that day",
    )
    add("--destination", required=True, help="landing folder")
    add(
        "--state",
        required=True,
        help="folder of the journal and of the ledger of failures",
    )
    add(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="the day of the call",
    )
    add(
        "--connections",
        type=int,
        default=HttpFeed.connections,
        help="downloads at a time",
    )
    add(
        "--recorded",
        metavar="TABLE",
        help="replay recorded responses instead of using the network",
    )
    add("--apart", action="store_true", help="give each archive a subfolder of its own")
    add("--uncompressed", action="store_true", help="land CSV files as they are")


def _add_file_options(
    parser: argparse.ArgumentParser, pattern: str, table_help: str
) -> None:
    parser.add_argument(
        "--root", required=True, help="bucket or folder that holds the landed files"
    )
    parser.add_argument(
        "--pattern", default=pattern, help="files below the root (default: %(default)s)"
    )
    parser.add_argument("--table", required=True, help=table_help)
    _add_date_format(parser)


def _add_date_format(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--date-format",
        default=DATE_FORMAT,
        help="how the files write dates (default: %(default)s)",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tickyard", description=__doc__, fromfile_prefix_chars="@"
    )
    parser.add_argument("--log-file", help="write the log to this file as well")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        return subparser

    sub = add_command("acquire", _run_acquire, "download archives and land their files")
    _add_download_options(sub)
    sub.add_argument(
        "--file-types",
        nargs="+",
        required=True,
        help="the archives wanted for each day",
    )
    sub.add_argument("-d", "--date", help="one day")
    sub.add_argument(
        "-r",
        "--range",
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="the weekdays of a period",
    )
    sub.add_argument(
        "-t", "--today", action="store_true", help="the newest published day"
    )
    sub.add_argument(
        "-a",
        "--auto",
        action="store_true",
        help="all days since the anchor (the default)",
    )
    sub.add_argument(
        "--load-into",
        metavar="TABLE",
        help="land apart and compressed, then load this table",
    )
    _add_date_format(sub)

    sub = add_command(
        "retry", _run_retry, "download again what a text ledger lists as missed"
    )
    _add_download_options(sub)
    sub.add_argument(
        "--ledger",
        help="text file of lines 'yyyy-MM-dd - url' (default: the state's own ledger)",
    )
    sub.add_argument("--attempts", type=int, default=3, help="attempts for each URL")

    sub = add_command(
        "load-warehouse", _run_load_warehouse, "insert landed files into the warehouse"
    )
    _add_file_options(sub, COMPRESSED_FILE_PATTERN, "name of the warehouse table")
    target = sub.add_mutually_exclusive_group(required=True)
    target.add_argument("--endpoint", help="URL of the warehouse's HTTP interface")
    target.add_argument(
        "--dry-run", metavar="FOLDER", help="keep the batches in this folder instead"
    )
    sub.add_argument(
        "--batch-size",
        type=int,
        default=warehouse.BATCH_SIZE,
        help="most rows in one insert",
    )
    sub.add_argument(
        "--senders", type=int, default=warehouse.NUM_SENDERS, help="inserts at a time"
    )
    sub.add_argument(
        "--outbox",
        help="folder of the prepared batches; name it again to finish a failed load",
    )
    sub.add_argument(
        "--finish",
        metavar="OUTBOX",
        help="send what is left in an outbox, reading no landed file",
    )

    sub = add_command(
        "load-table", _run_load_table, "load landed files into a Parquet tick table"
    )
    _add_file_options(sub, COMPRESSED_FILE_PATTERN, "folder of the tick table")
    mode = sub.add_mutually_exclusive_group()
    mode.add_argument(
        "--only-new", action="store_true", help="skip objects that are loaded already"
    )
    mode.add_argument(
        "--replace-days",
        action="store_true",
        help="replace the stored rows of the delivered days",
    )
    mode.add_argument(
        "--merge", action="store_true", help="add only the rows that the table lacks"
    )
    mode.add_argument(
        "--quarantine",
        metavar="FOLDER",
        help="divert lines that break the schema to this table",
    )

    sub = add_command(
        "watch", _run_watch, "append plain CSV files to a tick table as they land"
    )
    _add_file_options(sub, PLAIN_FILES, "folder of the tick table")
    sub.add_argument(
        "--interval", help="keep running and look this often, such as '30 seconds'"
    )

    sub = add_command("compact", _run_compact, "merge the small files of a tick table")
    sub.add_argument("--table", required=True, help="folder of the tick table")
    sub.add_argument(
        "--target-mb",
        type=int,
        default=maintain.TARGET_FILE_BYTES >> 20,
        help="size of a file",
    )

    sub = add_command(
        "archive",
        _run_archive,
        "move old days of a tick table into compressed CSV files",
    )
    sub.add_argument("--table", required=True, help="folder of the tick table")
    sub.add_argument(
        "--cold",
        required=True,
        help="folder for the files; always the same one for a table",
    )
    sub.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first day that stays",
    )

    sub = add_command(
        "clean", _run_clean, "copy the trustworthy ticks of a table into a new one"
    )
    sub.add_argument("--table", required=True, help="folder of the loaded tick table")
    sub.add_argument(
        "--data",
        required=True,
        help="folder of the commodities, expiries and holidays tables",
    )
    sub.add_argument("--into", required=True, help="new folder for the clean table")
    sub.add_argument(
        "--quarantine", required=True, help="folder of the table of rejected ticks"
    )
    _add_output(sub)

    sub = add_command(
        "audit", _run_audit, "give every tick file of a landing folder a verdict"
    )
    sub.add_argument(
        "--root", required=True, help="bucket or folder that holds the landed files"
    )
    _add_output(sub)

    sub = add_command("report", _run_report, "run an audit, an analysis or a model")
    sub.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of the reports below"
    )
    sub.add_argument(
        "--data", help="folder that holds ticks.parquet and the other tables"
    )
    sub.add_argument(
        "--table", help="a loaded tick table, in place of the folder's ticks"
    )
    sub.add_argument(
        "--landing",
        metavar="ROOT",
        help="plain CSV files, in place of the folder's landed_lines",
    )
    _add_output(sub)
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"  {name:28} {report_fn.__doc__}" for name, report_fn in REPORTS.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status: 1 if it was rejected or any download or insert failed, else 0."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    package_log = logging.getLogger(__package__)
    package_log.setLevel(logging.INFO)
    if args.log_file:
        handler = logging.FileHandler(args.log_file)
        handler.setFormatter(logging.getLogger().handlers[0].formatter)
        package_log.addHandler(handler)
    try:
        return 0 if args.job(create_session(), args) else 1
    except (
        UsageError,
        FileNotFoundError,
        CommitConflictError,
        warehouse.BatchRejectedError,
        warehouse.OutboxMismatchError,
    ) as error:
        log.error("%s", error)
        return 1
