"""Tables optimised for reads by date: partitioned by trade month, with sorted files in each partition."""

import math
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, floor, lit, struct, when
from pyspark.sql.types import IntegerType, StructField, StructType

from tickyard.functions.clock import has_valid_time, second_of_day
from tickyard.functions.weekdays import trade_month
from tickyard.operators.joins import partition_salt
from tickyard.schema import SORT_KEY, TICK_SCHEMA
from tickyard.sources.table import Table

Days = Collection[date | str | None]

_PARTS_PER_DAY = 16
_BLOCK_SECONDS = 600


def collect_trade_dates(df: DataFrame) -> list[str | None]:
    """Collect the distinct trade dates to the driver. The result is bounded by the number of calendar days.

    Dates are returned as strings because a corrupt row may have a year outside Python's date range.
    """
    dates_df = df.select("trade_date").distinct()
    return [
        day for (day,) in dates_df.select(col("trade_date").cast("string")).collect()
    ]


def _to_trade_month(day: date | str | None) -> int | None:
    return None if day is None else int(str(day)[:-6]) * 100 + int(str(day)[-5:-3])


def trade_date_filter(days: Days) -> Column:
    """Build a predicate that matches the given trade dates."""
    conditions = ["trade_date IS NULL" if None in days else "false"]
    if literals := sorted(f"DATE '{day}'" for day in days if day is not None):
        conditions.append(f"trade_date IN ({', '.join(literals)})")
    return expr(" OR ".join(conditions))


def _time_block() -> Column:
    """Return the index of a tick's ten-minute block, or -1 if its time is null or invalid."""
    return when(has_valid_time(), floor(second_of_day() / _BLOCK_SECONDS)).otherwise(-1)


def _time_block_filter(blocks: Collection[int], margin_seconds: int) -> Column:
    def to_log_time(block: int) -> int:
        return block // 6 * 10000 + block % 6 * 1000

    margin = math.ceil(margin_seconds / _BLOCK_SECONDS)
    selected_blocks = {
        index
        for block in blocks
        if block >= 0
        for index in range(block - margin, block + margin + 1)
    }
    starts, ends = (
        sorted(
            block for block in selected_blocks if block + step not in selected_blocks
        )
        for step in (-1, 1)
    )
    conditions = [
        f"log_time >= {to_log_time(a)} AND log_time < {to_log_time(b + 1)}"
        for a, b in zip(starts, ends)
    ]
    time_filter = expr(" OR ".join(conditions) or "false")
    return time_filter | (_time_block() == -1) if -1 in blocks else time_filter


class DatePartitionedTable(Table):
    """A table with a ``trade_date`` column, partitioned by ``trade_month`` and sorted by a key within each file."""

    partition_fields = (StructField("trade_month", IntegerType()),)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        sort_key: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self.sort_key = tuple(sort_key)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition rows by trade date and salt, then sort them for writing.

        Salting splits skewed dates up front; rebalancing then splits partitions that are still too large for
        one file and coalesces small ones.
        """
        salted_df = self.conform(rows).withColumn(
            "salt", partition_salt(_PARTS_PER_DAY)
        )
        return self.in_file_order(
            salted_df.hint("rebalance", "trade_date", "salt").drop("salt")
        )

    def in_file_order(self, rows: DataFrame) -> DataFrame:
        """Sort rows within partitions, by ``trade_month`` first so that the writer does not sort again."""
        return rows.withColumn("trade_month", trade_month()).sortWithinPartitions(
            "trade_month", *self.sort_key
        )

    def files_by_month(self) -> dict[int | None, dict[str, int]]:
        """Return the table's files and their sizes, grouped by trade month."""
        monthly_files = defaultdict(dict)
        for name, size in self.head().files.items():
            partition_value = name.split("/")[-2].removeprefix("trade_month=")
            monthly_files[
                int(partition_value) if partition_value.lstrip("-").isdigit() else None
            ][name] = size
        return dict(monthly_files)

    def read_days(self, days: Days) -> DataFrame:
        """Read the given trade dates, pruning other months' partitions. ``None`` selects rows with a null date."""
        return self.read(self.files_of_months(days)).filter(trade_date_filter(days))

    def read_around(self, ticks_df: DataFrame, margin_seconds: int = 0) -> DataFrame:
        """Read the ten-minute ``log_time`` blocks within ``margin_seconds`` of any given tick, on the ticks' dates.

        Both predicates are pushed down to the scan, which skips non-matching files and row groups.
        """
        days, blocks = ticks_df.agg(
            collect_set(struct(col("trade_date").cast("string"))),
            collect_set(_time_block()),
        ).first()
        return self.read_days([day for (day,) in days]).filter(
            _time_block_filter(blocks, margin_seconds)
        )

    def rewrite_days(
        self, days: Days, transform: Callable[[DataFrame], DataFrame], **commit_options
    ) -> None:
        """Apply ``transform`` to the rows of the given dates, rewriting only the files that contain them."""
        date_filter = trade_date_filter(days)
        files = self.files_holding(
            lambda df: df.filter(date_filter), among=self.files_of_months(days)
        )
        existing_df = self.read(files)
        unchanged_df = existing_df.filter(~date_filter.eqNullSafe(True)).select(
            *self.schema.names
        )
        updated_df = transform(
            existing_df.filter(date_filter).select(*self.schema.names)
        )
        self.append(
            unchanged_df.union(self.conform(updated_df)),
            replaces=files,
            **commit_options,
        )

    def files_of_months(self, days: Days) -> list[str]:
        """List the files in the month partitions that cover the given dates."""
        months = set(map(_to_trade_month, days))
        return [
            name
            for month, files in self.files_by_month().items()
            if month in months
            for name in files
        ]


class TickTable(DatePartitionedTable):
    """A date-partitioned table of ticks.

    ``source_columns`` is a DDL string of lineage columns to add to a new table. An existing table keeps its
    stored schema. Lineage columns missing from the input are filled with nulls.
    """

    def __init__(
        self, spark: SparkSession, path: str, source_columns: str | None = None
    ):
        source_fields = StructType.fromDDL(source_columns) if source_columns else ()
        super().__init__(
            spark, path, StructType([*TICK_SCHEMA, *source_fields]), SORT_KEY
        )
        if stored_schema := self.head().schema:
            self.schema = StructType.fromDDL(stored_schema)

    def conform(self, rows: DataFrame) -> DataFrame:
        """See :meth:`Table.conform`."""
        missing_fields = [
            field
            for field in self.schema[len(TICK_SCHEMA) :]
            if field.name not in rows.columns
        ]
        return super().conform(
            rows.withColumns(
                {f.name: lit(None).cast(f.dataType) for f in missing_fields}
            )
        )
