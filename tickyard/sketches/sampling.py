"""Exact-size stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, row_number, xxhash64

from tickyard.operators.joins import join_lookup
from tickyard.operators.multisets import expand_copies, count_copies
from tickyard.workspace import materialize

_MIN_BUCKETS, _ROWS_PER_BUCKET = 64, 1_000_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int = 100, seed: int = 0
) -> DataFrame:
    """Sample ``ceil(n_rows / one_in)`` rows from each stratum and add their sampling ``weight``.

    Rows are selected by a hash of the seed, their values and their index among duplicates, so the sample is
    independent of row order and file layout. Each stratum is hashed into buckets of bounded size, which are
    consumed in order until the sample size is reached. This avoids sorting an entire stratum.
    """
    distinct_rows = materialize(count_copies(df))
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    sample_hash = xxhash64(
        lit(seed), *df.columns, *(isnull(name) for name in df.columns), "copy_no"
    )
    stratum_sizes = materialize(
        distinct_rows.groupBy(*strata).agg(F.sum("copies").alias("n_rows"))
    )
    candidates = join_lookup(
        expand_copies(distinct_rows).withColumn("lot", sample_hash),
        stratum_sizes,
        strata,
    ).withColumn(
        "bucket",
        expr(f"pmod(lot, greatest({_MIN_BUCKETS}, n_rows div {_ROWS_PER_BUCKET}))"),
    )

    bucket_keys = [*strata, "bucket"]
    quotas = materialize(
        candidates.groupBy(*bucket_keys, "n_rows")
        .count()
        .withColumn(
            "n_before",
            F.sum("count").over(Window.partitionBy(*strata).orderBy("bucket"))
            - col("count"),
        )
        .withColumn("n_drawn", expr(f"(n_rows - 1) div {one_in:d} + 1"))
        .filter("n_before < n_drawn")
        .selectExpr(
            *bucket_keys, "n_drawn - n_before AS quota", "n_rows / n_drawn AS weight"
        )
    )
    return (
        join_lookup(candidates, quotas, bucket_keys)
        .withColumn(
            "place", row_number().over(Window.partitionBy(*bucket_keys).orderBy("lot"))
        )
        .filter("place <= quota")
        .select(*df.columns, "weight")
    )
