"""Write a stream to a table with exactly-once semantics.

Ticks can arrive days late and must not be dropped, so watermarks cannot be used to evict Spark's streaming
state. Unbounded state is kept in the target table instead: each micro-batch is aggregated and merged into
the affected trade dates. The batch ID is committed together with the rows, so a batch that Spark replays
after a restart is detected and skipped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickyard.sources.catalog import SCHEMAS
from tickyard.sources.table import Table
from tickyard.sources.tick_table import DatePartitionedTable, collect_trade_dates

BatchIds = dict[str, int]


def stream_table(
    spark: SparkSession, folder: str, name: str = "ticks", files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``folder`` and its subfolders, using the schema of the named table."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.options(recursiveFileLookup="true", maxFileAge="36500d").parquet(
        folder
    )


def is_committed(table: Table, batch_ids: BatchIds) -> bool:
    """Return whether the given batch of each stream is already committed to the table."""
    committed_ids = table.head().batches
    return all(
        committed_ids.get(name, -1) >= batch_id for name, batch_id in batch_ids.items()
    )


def start(
    stream: DataFrame,
    table: Table,
    name: str,
    process_batch: Callable[[DataFrame, BatchIds], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream ``name``, checkpointing under the table's path.

    ``process_batch`` must make a single commit that records the batch IDs passed to it. With a trigger ``interval``
    such as '30 seconds' the query runs until stopped; otherwise it processes all available data and terminates.
    """

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if is_committed(table, {name: batch_id}):
            # A stateful query only commits a batch's state when its rows are consumed, so write to the noop sink.
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch, {name: batch_id})

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{table.path}/streams/{name}"
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.foreachBatch(process_batch_once).trigger(**trigger).start()


def start_upsert_stream(
    stream: DataFrame,
    table: DatePartitionedTable,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming upsert: ``merge`` combines each aggregated batch with existing rows for the same dates."""

    def upsert(batch: DataFrame, batch_ids: BatchIds) -> None:
        def merge_batch(existing: DataFrame) -> DataFrame:
            return merge(
                existing.unionByName(aggregate(batch), allowMissingColumns=True)
            )

        table.rewrite_days(collect_trade_dates(batch), merge_batch, batches=batch_ids)

    return start(stream, table, name, upsert, interval)
