"""Multiset operations. Ticks have no ID and can be legitimate duplicates, so comparisons must count copies."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, least, lit, sequence

from tickyard.workspace import get_shuffle_partitions

COPIES_PER_CHUNK = 50_000


def count_copies(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count as ``copies``."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def count_copies_by_side(**sides: DataFrame) -> DataFrame:
    """Return each distinct row across all ``sides``, with a count column named after each side.

    Uses a single aggregation instead of an outer join, so duplicates are combined map-side before the shuffle.
    """
    tagged_dfs = [
        df.withColumn("side", lit(index)) for index, df in enumerate(sides.values())
    ]
    union_df = tagged_dfs[0]
    for df in tagged_dfs[1:]:
        union_df = union_df.unionByName(df)
    counts = [
        count_if(col("side") == index).alias(name) for index, name in enumerate(sides)
    ]
    return union_df.groupBy(*union_df.columns[:-1]).agg(*counts)


def expand_copies(counts_df: DataFrame, chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Invert :func:`count_copies`: repeat each row ``copies`` times, with a zero-based ``copy_no``.

    Rows with more than ``chunk`` copies are first split into chunks and repartitioned across the cluster;
    all other rows are exploded without a shuffle. The input is read twice, so it should be materialized.
    """
    copies = col("copies")
    unchunked_df = counts_df.filter(copies.between(1, chunk)).withColumn(
        "first_copy", lit(0).cast("long")
    )
    chunked_df = (
        counts_df.filter(copies > chunk)
        .withColumn(
            "first_copy", explode(sequence(lit(0).cast("long"), copies - 1, lit(chunk)))
        )
        .repartition(
            get_shuffle_partitions(counts_df.sparkSession),
            *counts_df.columns,
            "first_copy",
        )
    )
    indices = sequence("first_copy", least(col("first_copy") + chunk, copies) - 1)
    return (
        unchunked_df.unionByName(chunked_df)
        .withColumn("copy_no", explode(indices))
        .drop("copies", "first_copy")
    )
