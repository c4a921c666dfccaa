"""Running totals, row numbers and medians of groups that are too large for one window partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from tickyard.operators.joins import join_lookup
from tickyard.workspace import materialize


def _exclusive_prefix_sum(
    value_col: str, group_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value_col).over(window), lit(0))


def with_total_before(
    df: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``total_before``, the exclusive running total of ``value_col`` within each group.

    Rows are ordered by ``block_cols``, then ``order_cols``. Each block is summed independently and offset by
    the totals of the preceding blocks, so the group-level window holds only one row per block. Group and
    block columns must not be null. The input is read twice, so it should be materialized.
    """
    keys = [*group_cols, *block_cols]
    offsets = (
        df.groupBy(*keys)
        .agg(F.sum(value_col).alias("block_total"))
        .select(
            *keys,
            _exclusive_prefix_sum("block_total", group_cols, block_cols).alias(
                "block_offset"
            )
        )
    )
    return (
        df.join(offsets, keys)
        .withColumn(
            "total_before",
            col("block_offset") + _exclusive_prefix_sum(value_col, keys, order_cols),
        )
        .drop("block_offset")
    )


def with_row_numbers(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``row_no``, a consecutive zero-based row number within each group, in no particular order.

    Rows are numbered within their current partition, then offset by the group's row count in preceding
    partitions. The local numbers are materialized first, so a task retry cannot change them.
    """
    numbered_df = materialize(
        df.sortWithinPartitions(*group_cols).withColumns(
            {"part": spark_partition_id(), "local_no": monotonically_increasing_id()}
        )
    )
    keys = [*group_cols, "part"]
    offsets = (
        numbered_df.groupBy(*keys)
        .agg(count("*").alias("n_rows"), F.min("local_no").alias("first_no"))
        .select(
            *keys,
            (
                _exclusive_prefix_sum("n_rows", group_cols, ["part"]) - col("first_no")
            ).alias("shift")
        )
    )
    return (
        join_lookup(numbered_df, materialize(offsets), keys)
        .withColumn("row_no", col("local_no") + col("shift"))
        .drop("part", "local_no", "shift")
    )


def with_median(
    frequencies: DataFrame, group_cols: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add each group's exact ``median`` and its ``group_size`` to a frequency table.

    ``frequencies`` has one row per group and non-null ``value_col``, with the number of observations in
    ``count_col``. The window therefore spans a group's distinct values rather than its individual observations.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_df = frequencies.withColumns(
        {
            "n_below": _exclusive_prefix_sum(count_col, group_cols, [value_col]),
            "group_size": F.sum(count_col).over(window),
        }
    )
    n_below = col("n_below")
    size = col("group_size")
    middle = when(
        (2 * n_below <= size) & (2 * (n_below + col(count_col)) >= size),
        col(value_col).cast("double"),
    )
    return cumulative_df.withColumn("median", avg(middle).over(window)).drop("n_below")
