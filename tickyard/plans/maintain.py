"""Tick table maintenance: overwrite dates, merge deliveries, deduplicate repeated loads and compact small files."""

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lit,
    pandas_udf,
    struct,
    when,
)

from tickyard.operators.joins import join_lookup
from tickyard.operators.multisets import (
    expand_copies,
    count_copies,
    count_copies_by_side,
)
from tickyard.operators.sorting import sort_into_parts
from tickyard.operators.spreading import ROWS_PER_TASK
from tickyard.operators.totals import tick_totals
from tickyard.schema import TICK_COLUMNS
from tickyard.sources.lines import (
    data_lines,
    build_file_index,
    filter_by_path_pattern,
    parse_ticks,
)
from tickyard.sources.tick_table import (
    DatePartitionedTable,
    TickTable,
    collect_trade_dates,
)
from tickyard.workspace import materialize, ship_package

TARGET_FILE_BYTES = 64 << 20

_BLOCKS_PER_RUN = 100


def get_latest_deliveries(lines: DataFrame, pattern: str = "**/*.csv") -> DataFrame:
    """Parse ticks from a line table, using only the most recently landed file for each file name."""
    lines = filter_by_path_pattern(lines, pattern)
    latest = F.max(struct("landed_at", "object_path", "header_no")).alias("newest")
    files = (
        build_file_index(lines)
        .groupBy("file_name")
        .agg(latest)
        .select("newest.object_path", "newest.header_no")
    )
    return parse_ticks(data_lines(lines, materialize(files)), keep=["object_path"])


def replace_days(table: TickTable, incoming: DataFrame, undated_path: str) -> None:
    """Overwrite the trade dates present in ``incoming`` in a single commit.

    Other dates are unchanged. Incoming rows with a null date replace nothing and are written to ``undated_path``.
    """
    incoming = materialize(incoming)
    incoming.where(col("trade_date").isNull()).write.parquet(undated_path)
    dated_rows = incoming.where(col("trade_date").isNotNull())
    table.rewrite_days(collect_trade_dates(dated_rows), lambda existing: dated_rows)


def merge_new(table: TickTable, incoming: DataFrame) -> DataFrame:
    """Insert the copies of each incoming row that are missing from the table, and return the inserted rows.

    A row with ``a`` existing and ``b`` incoming copies ends up with ``max(a, b)``, which preserves legitimate
    duplicates and makes the merge idempotent. Only the incoming trade dates are read from the table.
    """
    incoming = materialize(incoming.select(*TICK_COLUMNS))
    counts = count_copies_by_side(
        delivered=incoming,
        stored=table.read_days(collect_trade_dates(incoming)).select(*TICK_COLUMNS),
    )
    count_diffs = counts.select(
        *TICK_COLUMNS, (col("delivered") - col("stored")).alias("copies")
    )
    files = table.write(
        table.arrange(expand_copies(materialize(count_diffs.where("copies > 0"))))
    )
    table.commit(files)
    return table.read(files)


def _greatest_common_divisors(counts: pd.Series) -> pd.Series:
    return counts.map(lambda values: math.gcd(*values))


def repair_double_loads(
    ticks: DataFrame, target_table: TickTable, min_distinct: int = 10
) -> DataFrame:
    """Deduplicate repeated loads, append the result to ``target_table``, and return each date's ``times_loaded``."""
    load_stats, row_counts = deduplicate_loads(ticks, min_distinct)
    target_table.append(expand_copies(row_counts))
    return load_stats


def deduplicate_loads(
    ticks: DataFrame, min_distinct: int = 10
) -> tuple[DataFrame, DataFrame]:
    """Return ``times_loaded`` per trade date, and the distinct rows with their ``copies`` in a single load.

    Loading a date ``k`` times multiplies each of its row counts by ``k``, so ``k`` is inferred as their greatest
    common divisor. Null dates and dates with fewer than ``min_distinct`` distinct rows give too little evidence
    and are treated as loaded once.
    """
    ship_package(ticks.sparkSession)
    row_counts = materialize(count_copies(ticks.select(*TICK_COLUMNS)))
    # Among n rows there are fewer than sqrt(2n) distinct counts, so the collected set stays small.
    gcd = pandas_udf(_greatest_common_divisors, "bigint")("counts")
    can_infer_loads = col("trade_date").isNotNull() & (
        col("n_distinct") >= min_distinct
    )
    load_stats = materialize(
        row_counts.groupBy("trade_date")
        .agg(
            F.sum("copies").alias("n_before"),
            count("*").alias("n_distinct"),
            collect_set("copies").alias("counts"),
        )
        .withColumn("times_loaded", when(can_infer_loads, gcd).otherwise(1))
        .drop("counts")
    )
    joined = join_lookup(
        row_counts, load_stats.select("trade_date", "times_loaded"), ["trade_date"]
    )
    return load_stats, joined.selectExpr(
        *TICK_COLUMNS, "copies div times_loaded AS copies"
    )


def month_totals(table: DatePartitionedTable) -> DataFrame:
    """Return the tick totals and data file count (``n_files``) for each stored month."""
    return tick_totals(
        table.read(with_file=True),
        ["trade_month"],
        count_distinct("stored_file").alias("n_files"),
    )


def compact(
    table: DatePartitionedTable,
    target_bytes: int = TARGET_FILE_BYTES,
    rows_per_task: int = ROWS_PER_TASK,
) -> None:
    """Compact each month's small files into sorted files of about ``target_bytes``, in a single commit.

    Files of at least 75% of the target size are skipped. Each task sorts at most about ``rows_per_task`` rows,
    regardless of how many rows fit in a file.
    """
    compaction_plan = {}
    for month, files in table.files_by_month().items():
        small_files = {
            name: size for name, size in files.items() if size < 0.75 * target_bytes
        }
        n_files = math.ceil(sum(small_files.values()) / target_bytes)
        if n_files < len(small_files):
            compaction_plan[month] = list(small_files), n_files
    if not compaction_plan:
        return
    replaced_files = [name for files, _ in compaction_plan.values() for name in files]
    rows_per_month = dict(
        table.read(replaced_files).groupBy("trade_month").count().collect()
    )
    written_files, single_task_months = {}, {}
    for month, (files, n_files) in compaction_plan.items():
        runs_per_file = math.ceil(
            rows_per_month.get(month, 1) / n_files / rows_per_task
        )
        if n_files == runs_per_file == 1:
            single_task_months[month] = files
        else:
            written_files |= _write_ranges(
                table, files, rows_per_month.get(month, 0), n_files, runs_per_file
            )
    if single_task_months:
        df = table.read(
            [name for files in single_task_months.values() for name in files]
        )
        non_null_months = lit(
            [month for month in single_task_months if month is not None]
        ).cast("array<int>")
        partition_id = array_position(non_null_months, col("trade_month")).cast("int")
        written_files |= table.write(
            table.in_file_order(
                df.repartitionById(len(single_task_months), partition_id)
            )
        )
    table.commit(written_files, replaces=replaced_files)


def _write_ranges(
    table: DatePartitionedTable,
    files: list[str],
    n_rows: int,
    n_files: int,
    runs_per_file: int,
) -> dict[str, int]:
    """Rewrite one month's files, range-partitioned by sort key. Original positions break ties to split skewed keys."""
    # Adjacent rows share a block ID, so the tiebreaker compresses well and adds little shuffle data.
    rows_per_block = max(1, n_rows // (n_files * runs_per_file * _BLOCKS_PER_RUN))
    block_id = expr(
        f"shiftleft(bigint(hash(_metadata.file_name)), 32) + _metadata.row_index div {rows_per_block}"
    )
    df = table.read(files).withColumn("place", block_id).drop("trade_month")
    if runs_per_file == 1:
        partitioned = df.repartitionByRange(n_files, *table.sort_key, "place").drop(
            "place"
        )
        return table.write(table.in_file_order(partitioned))
    sorted_parts = sort_into_parts(df, table.sort_key, "place", n_files, runs_per_file)
    return table.write(sorted_parts, partition=files[0].split("/")[-2])
