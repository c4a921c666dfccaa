"""Archive old trade dates from the tick table to Zstandard CSV files that a load job can restore."""

import hashlib
import logging
from collections.abc import Iterator
from datetime import date
from functools import reduce
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, format_string, lit, md5, replace, when

from tickyard import storage
from tickyard.functions.csv_text import format_tick_line
from tickyard.market.activity import price_cents
from tickyard.operators.objects import map_objects
from tickyard.operators.totals import tick_totals
from tickyard.schema import HEADER_NAMES, SORT_KEY, TICK_COLUMNS
from tickyard.sources import codecs
from tickyard.sources.packed_files import build_scan
from tickyard.sources.table import Table
from tickyard.sources.tick_table import TickTable
from tickyard.workspace import (
    materialize_with,
    qualify_path,
    ship_package,
    get_shuffle_partitions,
)

_HEADER = (",".join(HEADER_NAMES) + "\n").encode()
_WRITE_RECEIPT_SCHEMA = (
    "object_path string, n_rows bigint, raw_bytes bigint, sha256 string"
)
# Key in the tick table's commit metadata that tracks the number of committed moves.
_MOVES = "cold-moves"

log = logging.getLogger(__name__)


class ColdStore:
    """Cold storage for a table's old trade dates, with one ``move-<n>`` subdirectory per move and a file index.

    A move becomes visible with the commit that deletes its rows from the table. Files left by an uncommitted
    move are ignored, and the next move overwrites them.
    """

    def __init__(self, table: TickTable, folder: str):
        self.table = table
        self.folder = qualify_path(table.spark, folder)

    def read(self) -> DataFrame:
        """Return the ``object_path`` and tick columns of all archived rows."""
        indexes = (
            self._index(move_id).read() for move_id in range(1, self._n_moves() + 1)
        )
        files = reduce(DataFrame.union, indexes, self._index(0).read())
        return build_scan(
            self._with_uri(files).withColumn("error", lit(None).cast("string"))
        ).ticks()

    def totals(self) -> DataFrame:
        """Return the tick count, volume and price checksum by ``tier``, date, commodity and contract type."""
        tiers = {"table": self.table.read(), "cold": self.read()}
        hot, cold = (
            df.select(lit(tier).alias("tier"), *TICK_COLUMNS)
            for tier, df in tiers.items()
        )
        return tick_totals(hot.union(cold), ["tier", *SORT_KEY], price_cents())

    def move_days_before(self, cutoff: date) -> int:
        """Archive rows dated before ``cutoff`` and return the row count. Rows with a null date stay in the table.

        Rows are deleted from the table only after the archived files have been read back and verified. Only
        data files that contain an expired row are rewritten.
        """
        table = self.table
        is_expired = col("trade_date") < cutoff
        max_month = cutoff.year * 100 + cutoff.month
        candidates = (
            files
            for month, files in table.files_by_month().items()
            if month is not None and month <= max_month
        )
        files = table.files_holding(
            lambda df: df.filter(is_expired),
            among=[name for names in candidates for name in names],
        )
        if not files:
            return 0
        move_id = self._n_moves() + 1
        expired = table.read(files, with_file=True).filter(is_expired)
        written = self._with_uri(
            self._write(
                expired, move_id, max(len(files), get_shuffle_partitions(table.spark))
            )
        )
        checked_files, metrics = materialize_with(
            map_objects(
                written,
                _is_intact,
                ["uri", "sha256"],
                "is_intact boolean",
                written.columns,
            ),
            n_rows=F.sum(when(col("is_intact"), col("n_rows"))),
        )
        if metrics["n_rows"] != (n_rows := expired.count()):
            raise OSError(
                f"only {metrics['n_rows'] or 0} of {n_rows} rows could be read back from {self.folder}"
            )
        index = self._index(move_id)
        index.append(checked_files, replaces=index.head().files)
        table.append(
            table.read(files).filter(~is_expired),
            replaces=files,
            batches={_MOVES: move_id},
        )
        log.info("moved %d rows from %s to %s", n_rows, table.path, self.folder)
        return n_rows

    def _n_moves(self) -> int:
        return self.table.head().batches.get(_MOVES, 0)

    def _index(self, move_id: int) -> Table:
        return Table(
            self.table.spark, f"{self.folder}/index/{move_id}", _WRITE_RECEIPT_SCHEMA
        )

    def _with_uri(self, files: DataFrame) -> DataFrame:
        return files.withColumn("uri", concat(lit(f"{self.folder}/"), "object_path"))

    def _write(self, df: DataFrame, move_id: int, n_partitions: int) -> DataFrame:
        """Write one file per source data file and trade date, which bounds file size even on high-volume days."""
        folder = self.folder

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for path, group in groupby(
                _split_batches_by_path(batches), key=lambda pair: pair[0]
            ):
                yield pa.RecordBatch.from_pylist(
                    [_write_file(folder, path, (lines for _, lines in group))]
                )

        ship_package(df.sparkSession)
        date_str = replace(col("trade_date").cast("string"), lit("-"))
        path = format_string(
            f"move-{move_id}/TICKS_%s_%s.csv.zst", md5("stored_file"), date_str
        ).alias("object_path")
        sorted_df = df.repartition(
            n_partitions, "stored_file", "trade_date"
        ).sortWithinPartitions("stored_file", *SORT_KEY)
        return sorted_df.select(
            path, concat(format_tick_line(), lit("\n")).alias("line")
        ).mapInArrow(write_partition, _WRITE_RECEIPT_SCHEMA)


def _split_batches_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Array]]:
    """Split batches wherever ``object_path`` changes, yielding ``(path, lines)`` pairs."""
    for batch in batches:
        runs = pc.run_end_encode(batch["object_path"])
        ends = runs.run_ends.to_pylist()
        for path, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield path, batch["line"][start:end]


def _write_file(folder: str, path: str, line_batches: Iterator[pa.Array]) -> dict:
    file_stats = {"object_path": path, "n_rows": 0, "raw_bytes": len(_HEADER)}
    digest = hashlib.sha256(_HEADER)

    def iter_chunks() -> Iterator[bytes]:
        yield _HEADER
        for lines in line_batches:
            chunk = (
                pc.binary_join(pa.ListArray.from_arrays([0, len(lines)], lines), "")
                .cast(pa.binary())[0]
                .as_py()
            )
            file_stats["n_rows"] += len(lines)
            file_stats["raw_bytes"] += len(chunk)
            digest.update(chunk)
            yield chunk

    storage.write_chunks(f"{folder}/{path}", codecs.compress(iter_chunks()))
    return file_stats | {"sha256": digest.hexdigest()}


def _is_intact(uri: str, sha256: str) -> tuple[bool]:
    try:
        return (
            codecs.fingerprint(codecs.decompress(storage.read_chunks(uri)))[1]
            == sha256,
        )
    except codecs.CorruptObjectError:
        return (False,)
