"""Size tasks by row count.

A tick takes a few bytes in Parquet but over a hundred in a sort or a hash table, so size on disk is a poor
estimate of the memory that a task will need.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import spark_partition_id

ROWS_PER_TASK = 1_000_000

_MIN_ROWS_PER_TASK = 20_000


def tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that limits tasks to ``ROWS_PER_TASK`` and uses the whole cluster unless input is small."""
    min_tasks = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_TASK + 1
    )
    return max(min_tasks, math.ceil(n_rows / ROWS_PER_TASK))


def group_by_split(
    rows: DataFrame, n_tasks: int, partition_cols: Sequence[str], *extra_cols: str
) -> GroupedData:
    """Group each input ``split`` by ``partition_cols`` and ``extra_cols``, for partial aggregates the caller merges.

    Spark's built-in partial aggregation holds all groups of a split in one task. This distributes them across
    ``n_tasks`` tasks, while a hot key that spans many splits is still aggregated in parallel.
    """
    repartitioned_df = rows.withColumn("split", spark_partition_id()).repartition(
        n_tasks, *partition_cols, "split"
    )
    return repartitioned_df.groupBy(*partition_cols, *extra_cols, "split")
