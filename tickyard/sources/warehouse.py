"""Insert ticks into a warehouse as batches of CSV lines, with support for resuming a failed load.

The lines are first staged in an *outbox*, without a shuffle, together with a plan that splits them into batches.
Each batch has a deduplication token that identifies the outbox and the batch's offset in it. A token therefore
refers to the same rows across task and job retries, so a warehouse that deduplicates by token receives each row
exactly once.
"""

import logging
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import requests
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    sequence,
    sort_array,
    struct,
    substring_index,
    when,
    xxhash64,
)

from tickyard import storage
from tickyard.functions.csv_text import format_tick_line
from tickyard.operators.objects import flat_map_objects
from tickyard.operators.ordering import with_row_numbers, with_total_before
from tickyard.schema import TICK_SCHEMA
from tickyard.sources.table import Table
from tickyard.workspace import create_empty_df, materialize_with

BATCH_SIZE = 100_000
NUM_SENDERS = 100
# Number of batches each sender posts before the responses are committed.
SENDER_BATCHES_PER_COMMIT = 100

# Keep row groups smaller than a batch to limit read amplification in the senders.
_OUTBOX_WRITE_OPTIONS = {
    "parquet.block.row.count.limit": "20000",
    "parquet.enable.dictionary": "false",
}
_BATCH_PLAN_SCHEMA = "token string, sender int, turn bigint, file string, first_row bigint, n_rows bigint"
_RESPONSE_SCHEMA = "token string, http_status int, answer string"
_TABLE_NAME_RE = re.compile(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?")

log = logging.getLogger(__name__)


class Endpoint(Protocol):
    """A sink for batches. It is serialised to the executors, so it must be picklable."""

    def insert(self, table: str, token: str, payload: bytes) -> tuple[int | None, str]:
        """Send one batch and return the HTTP status, if any, and the response text."""


@dataclass(frozen=True)
class HttpEndpoint:
    """A warehouse with a ClickHouse-compatible HTTP interface."""

    url: str
    timeout_seconds: float = 300
    post: Callable[..., requests.Response] = requests.post

    def insert(self, table: str, token: str, payload: bytes) -> tuple[int | None, str]:
        """See :meth:`Endpoint.insert`."""
        params = {
            "query": f"INSERT INTO {table} FORMAT CSV",
            "insert_deduplication_token": token,
        }
        try:
            response = self.post(
                self.url, params=params, data=payload, timeout=self.timeout_seconds
            )
        except requests.RequestException as error:
            # Omit the exception message: it includes the URL, which may contain a password.
            return None, type(error).__name__
        return response.status_code, response.text


@dataclass(frozen=True)
class FolderEndpoint:
    """Writes each batch as a CSV file in a shared directory, for dry runs or a later bulk import."""

    folder: str

    def insert(self, table: str, token: str, payload: bytes) -> tuple[int | None, str]:
        """See :meth:`Endpoint.insert`. Batches with a duplicate token are ignored."""
        uri = f"{self.folder}/{table}/{token}.csv"
        if not storage.exists(uri):
            storage.write_chunks(uri, [payload])
        return 200, ""

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the written batches using the tick schema."""
        if not storage.exists(f"{self.folder}/{table}"):
            return create_empty_df(spark, TICK_SCHEMA)
        # A nullValue that never occurs in the data keeps empty fields null but preserves quoted empty strings.
        csv_options = {
            "escape": '"',
            "multiLine": "true",
            "lineSep": "\n",
            "nullValue": "\0null",
        }
        return (
            spark.read.schema(TICK_SCHEMA)
            .options(**csv_options)
            .csv(f"{self.folder}/{table}")
        )


class BatchRejectedError(RuntimeError):
    """The warehouse did not accept every batch. Rerun with the same outbox to send the remaining batches."""

    def __init__(self, n_rejected: int, http_status: int | None, response_text: str):
        super().__init__(
            f"{n_rejected} batches were not accepted, one with status {http_status}: {response_text}"
        )
        self.n_rejected = n_rejected
        self.http_status = http_status


class OutboxMismatchError(ValueError):
    """The rows staged in the outbox do not match the input rows."""


@dataclass(frozen=True)
class InsertReport:
    """Counts of the rows and batches that the warehouse has accepted from an outbox, across all runs."""

    n_rows: int
    n_batches: int


def conform_columns(ticks_df: DataFrame) -> DataFrame:
    """Select the ten tick columns in schema order and cast them. Values that cannot be cast become null."""
    return ticks_df.select(
        *(col(f.name).try_cast(f.dataType).alias(f.name) for f in TICK_SCHEMA)
    )


def repartition_round_robin(
    df: DataFrame, num_partitions: int = NUM_SENDERS
) -> DataFrame:
    """Repartition rows round-robin for a sink that writes per partition, such as JDBC."""
    return df.repartition(num_partitions)


def _checksum(lines_df: DataFrame) -> tuple:
    """Return an order-independent checksum: the line count and the sum of the line hashes."""
    return tuple(
        lines_df.agg(
            count("*"), F.sum(xxhash64("csv_line").cast("decimal(38, 0)"))
        ).first()
    )


def _write_outbox(
    outbox: Table, lines_df: DataFrame, batch_size: int, senders: int
) -> None:
    """Commit the lines together with their batch plan, which has one row per batch and source file.

    Rows get global offsets across files. Each sender is assigned an equal range, which is split into batches.
    """
    files = outbox.write(lines_df, _OUTBOX_WRITE_OPTIONS)
    counts_df = (
        outbox.read(files, with_file=True)
        .groupBy(col("stored_file").alias("file"))
        .count()
    )
    order_cols = {
        "folder": substring_index("file", "/", 1),
        "part": F.hash("file") % 1024,
    }
    counts_df, totals = materialize_with(
        counts_df.withColumns(order_cols), n_rows=F.sum("count")
    )
    total_sql = f"{totals['n_rows'] or 1:d}L"
    size_sql = f"{batch_size:d}L"

    def get_sender_id(offset_expr: str) -> Column:
        return expr(f"({offset_expr}) * {senders:d} div {total_sql}")

    def get_start_offset(sender_expr: str) -> Column:
        return expr(
            f"(({sender_expr}) * {total_sql} + {senders - 1:d}) div {senders:d}"
        )

    range_cols = {
        "run_start": get_start_offset("sender"),
        "start": greatest("file_start", get_start_offset("sender")),
        "stop": least("file_stop", get_start_offset("sender + 1")),
    }
    plan_df = (
        with_total_before(counts_df, "count", ["folder"], ["part"], ["file"])
        .selectExpr(
            "file", "total_before AS file_start", "total_before + count AS file_stop"
        )
        .withColumn(
            "sender",
            explode(
                sequence(get_sender_id("file_start"), get_sender_id("file_stop - 1"))
            ),
        )
        .withColumns(range_cols)
        .filter("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start - (start - run_start) % {size_sql}, stop - 1, {size_sql})) AS batch_start",
        )
        .selectExpr(
            f"concat('{uuid.uuid4().hex}-', batch_start) AS token",
            "int(sender) AS sender",
            f"(batch_start - run_start) div {size_sql} AS turn",
            "file",
            "greatest(start, batch_start) - file_start AS first_row",
            f"least(stop, batch_start + {size_sql}) - greatest(start, batch_start) AS n_rows",
        )
    )
    outbox.commit(files, receipts=plan_df)


def _read_lines(folder: str, file: str, first_row: int, n_rows: int) -> pa.Array:
    """Read a range of lines from an outbox file, decoding only the row groups that overlap it."""
    filesystem, path = storage.resolve_uri(f"{folder}/{file}")
    with filesystem.open_input_file(path) as source:
        reader = pq.ParquetFile(source)
        offsets = [
            0,
            *accumulate(
                reader.metadata.row_group(i).num_rows
                for i in range(reader.num_row_groups)
            ),
        ]
        row_groups = range(
            bisect_right(offsets, first_row) - 1,
            bisect_left(offsets, first_row + n_rows),
        )
        lines = reader.read_row_groups(row_groups, use_threads=False).column(0)
    return lines.slice(first_row - offsets[row_groups[0]], n_rows).combine_chunks()


def _send_batches(
    plan_df: DataFrame, folder: str, endpoint: Endpoint, table: str, senders: int
) -> DataFrame:
    """Post the planned batches, using one task per sender, and return the responses.

    Each sender stops at its first failure, so the job fails fast if the warehouse is down.
    """
    is_healthy = True

    def send_batch(
        token: str, file_slices: list[dict]
    ) -> Iterator[tuple[int | None, str]]:
        nonlocal is_healthy
        if is_healthy:
            lines = pa.concat_arrays(
                [_read_lines(folder, **file_slice) for file_slice in file_slices]
            )
            payload = pc.binary_join(
                pa.ListArray.from_arrays([0, len(lines)], lines), "\n"
            ).cast(pa.binary())
            status, response_text = endpoint.insert(table, token, payload[0].as_py())
            is_healthy = status == 200
            yield status, response_text

    batches_df = (
        plan_df.repartitionById(senders, "sender")
        .groupBy("sender", "token")
        .agg(
            sort_array(collect_list(struct("file", "first_row", "n_rows"))).alias(
                "pieces"
            )
        )
    )
    return flat_map_objects(
        batches_df,
        send_batch,
        ["token", "pieces"],
        "http_status int, answer string",
        keep=["token"],
    )


def insert_ticks(
    ticks_df: DataFrame,
    endpoint: Endpoint,
    table: str,
    outbox_dir: str,
    batch_size: int = BATCH_SIZE,
    senders: int = NUM_SENDERS,
    turns_per_wave: int = SENDER_BATCHES_PER_COMMIT,
) -> InsertReport:
    """Send all ticks to a warehouse table, raising :class:`BatchRejectedError` on any non-200 status.

    Each of the ``senders`` posts an equal share of the rows, one batch at a time. ``outbox_dir`` identifies
    the load: pass a new directory to start one, or the same directory and ticks to resume it.
    Reusing the directory with different ticks raises :class:`OutboxMismatchError`.
    """
    if batch_size < 1 or senders < 1 or turns_per_wave < 1:
        raise ValueError("batch_size, senders and turns_per_wave must be positive")
    outbox, _ = _open_outbox(ticks_df.sparkSession, outbox_dir, table)
    lines_df = conform_columns(ticks_df).select(format_tick_line().alias("csv_line"))
    # Reading the receipts first makes the commit fail if a concurrent job commits its own plan in the meantime.
    if outbox.receipts(_BATCH_PLAN_SCHEMA).isEmpty() and not outbox.head().version:
        _write_outbox(outbox, lines_df, batch_size, senders)
    elif _checksum(lines_df) != _checksum(outbox.read()):
        raise OutboxMismatchError(
            f"{outbox_dir} was filled with other rows; finish it as it is, or take a new folder"
        )
    return send_outbox(
        ticks_df.sparkSession, endpoint, table, outbox_dir, turns_per_wave
    )


def _open_outbox(
    spark: SparkSession, outbox_dir: str, table: str
) -> tuple[Table, Table]:
    if not _TABLE_NAME_RE.fullmatch(table):
        raise ValueError(f"not a table name: {table!r}")
    lines_table = Table(spark, f"{outbox_dir}/lines", "csv_line string")
    return lines_table, Table(spark, f"{outbox_dir}/answers/{table}", _RESPONSE_SCHEMA)


def send_outbox(
    spark: SparkSession,
    endpoint: Endpoint,
    table: str,
    outbox_dir: str,
    turns_per_wave: int = SENDER_BATCHES_PER_COMMIT,
) -> InsertReport:
    """Post the batches of a committed outbox that the warehouse has not yet accepted.

    Responses are committed every ``turns_per_wave`` batches per sender (a wave), so a crash replays at most one wave.
    """
    outbox, responses_table = _open_outbox(spark, outbox_dir, table)
    if not outbox.head().version:
        raise FileNotFoundError(f"no filled outbox at {outbox_dir}")
    is_accepted = col("http_status").eqNullSafe(200)
    plan_df = (
        outbox.receipts(_BATCH_PLAN_SCHEMA)
        .join(
            responses_table.read()
            .filter(is_accepted)
            .select("token", "http_status")
            .distinct(),
            "token",
            "left",
        )
        .withColumn("wave", when(~is_accepted, expr(f"turn div {turns_per_wave:d}")))
    )
    n_rows, n_batches, max_sender_id, pending_waves = plan_df.agg(
        F.sum("n_rows"), count_distinct("token"), F.max("sender"), collect_set("wave")
    ).first()
    log.info(
        "%d rows were read, and go to %s in %d batches", n_rows or 0, table, n_batches
    )
    for wave in sorted(pending_waves):
        responses_df = _send_batches(
            plan_df.filter(col("wave") == wave),
            outbox.path,
            endpoint,
            table,
            max_sender_id + 1,
        )
        response_files = responses_table.write(responses_df.hint("rebalance"))
        responses_table.commit(response_files)
        rejected_df = responses_table.read(response_files).filter(~is_accepted)
        n_rejected, sample_error = rejected_df.agg(
            count("*"), F.max(struct("http_status", "answer"))
        ).first()
        if n_rejected:
            raise BatchRejectedError(n_rejected, *sample_error)
    return InsertReport(n_rows or 0, n_batches)


def build_daily_batches(ticks_df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Group each day's ticks into payloads of ``batch_size`` lines. Only a day's last batch may be smaller.

    Rows are numbered in their existing partitions and shuffled by batch, so a skewed date is spread across tasks.
    """
    if batch_size < 1:
        raise ValueError("batch_size must be positive")
    batch_no = expr(f"int(row_no div {batch_size:d} + 1)").alias("batch_no")
    return (
        with_row_numbers(ticks_df, ["trade_date"])
        .select("trade_date", batch_no, format_tick_line().alias("csv_line"))
        .groupBy("trade_date", "batch_no")
        .agg(
            count("*").cast("int").alias("n_rows"),
            array_join(collect_list("csv_line"), "\n").alias("payload"),
        )
    )
