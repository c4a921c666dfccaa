"""Queries that run the readers and writers against the tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickyard.functions.csv_text import format_tick_line
from tickyard.sources import archives, lines, warehouse
from tickyard.sources.catalog import read_table
from tickyard.sources.csv_files import ANY_CSV_FILE
from tickyard.workspace import new_folder


def zip_explode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the members of every archive served by the feed, with one failure row per corrupt archive."""
    responses = read_table(spark, sf_dir, "feed_responses").filter("http_status = 200")
    return archives.explode_archives(
        responses.withColumn("body", col("payload")), keep=["response_id"]
    )


def conform_types(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Conform all landed CSV files to the tick schema, handling schema drift."""
    return lines.conform(
        lines.filter_by_path_pattern(
            read_table(spark, sf_dir, "landed_lines"), ANY_CSV_FILE
        )
    )


def csv_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tick with its ``csv_line``, serialized as for a warehouse insert."""
    return read_table(spark, sf_dir, "ticks").withColumn("csv_line", format_tick_line())


def insert_batches(
    spark: SparkSession, sf_dir: str, batch_size: int = 500
) -> DataFrame:
    """Batch each day's ticks into insert payloads."""
    return warehouse.build_daily_batches(read_table(spark, sf_dir, "ticks"), batch_size)


def rebalance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repartition the ticks evenly into 100 partitions without changing the rows."""
    return warehouse.repartition_round_robin(read_table(spark, sf_dir, "ticks"))


def http_insert_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dry-run the warehouse insert of all ticks, and return the rows as the warehouse would read them."""
    endpoint = warehouse.FolderEndpoint(new_folder(spark, "warehouse"))
    warehouse.insert_ticks(
        read_table(spark, sf_dir, "ticks"),
        endpoint,
        "ticks",
        new_folder(spark, "outbox"),
    )
    return endpoint.read(spark, "ticks")
