"""Streaming ingestion into the tick table from landing files, at-least-once sources and archives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickyard.functions.csv_text import DATE_FORMAT
from tickyard.operators.joins import has_hot_key, join_lookup, prefilter_facts
from tickyard.operators.spreading import tasks_for_rows
from tickyard.plans.load import loaded_objects
from tickyard.schema import TICK_COLUMNS
from tickyard.sources.archives import read_archive_ticks, inspect_archives
from tickyard.sources.csv_files import PLAIN_FILES, stream_files, read_ticks_from_files
from tickyard.sources.feed import response_error, is_successful_response
from tickyard.sources.listing import find_files, materialize_listing
from tickyard.sources.table import Table
from tickyard.sources.tick_table import (
    TickTable,
    collect_trade_dates,
    trade_date_filter,
)
from tickyard.streaming.runner import BatchIds, is_committed, start
from tickyard.workspace import materialize

SOURCE_URL_DDL = "url string"
REJECTED_RESPONSE_SCHEMA = (
    "response_id bigint, url string, served_at timestamp_ntz, error string"
)
_ARCHIVE_VERSION_SCHEMA = "url string, version struct<served_at: timestamp_ntz, response_id: bigint>, days array<date>"


def ingest_landing_files(
    table: TickTable,
    root: str,
    pattern: str = PLAIN_FILES,
    interval: str | None = None,
    date_format: str = DATE_FORMAT,
) -> StreamingQuery:
    """Watch a landing directory and append the rows of each new CSV file exactly once.

    Spark's file source ignores names starting with ``_`` or ``.``, so each trigger lists those files separately
    and records the loaded ones as receipts. A heartbeat stream keeps triggers firing when no other files arrive.
    """
    spark = table.spark
    is_hidden = col("object_path").rlike(r"(\A|/)[_.]")

    def process_batch(batch_df: DataFrame, batch_ids: BatchIds) -> None:
        hidden_df = (
            find_files(spark, root, pattern).filter(is_hidden).select(*batch_df.columns)
        )
        new_hidden_df = hidden_df.join(
            loaded_objects(table), "object_path", "left_anti"
        )
        listing = materialize_listing(
            root, batch_df.filter(~is_hidden).unionByName(new_hidden_df)
        )
        if listing.n_objects:
            receipts_df = listing.paths.filter(is_hidden).selectExpr(
                "object_path", "string(NULL) AS error"
            )
            table.append(
                read_ticks_from_files(listing, date_format),
                receipts=None if receipts_df.isEmpty() else receipts_df,
                batches=batch_ids,
            )

    heartbeat_df = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    placeholder_df = heartbeat_df.selectExpr(
        "string(NULL) AS object_path", "0L AS stored_bytes"
    )
    return start(
        stream_files(spark, root, pattern).unionByName(placeholder_df),
        table,
        "files",
        process_batch,
        interval,
    )


def store_distinct_ticks(
    ticks_df: DataFrame, table: TickTable, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate a tick stream against the table and append new ticks, however late the duplicates arrive.

    Only the batch's time blocks are read from the table; for small batches, only matching seconds are compared.
    A single range repartition by time serves both deduplication and the output file layout. Hot keys are
    deduplicated before that shuffle.
    """
    range_keys = dict.fromkeys(("trade_date", "log_time", *TICK_COLUMNS))

    def process_batch(batch_df: DataFrame, batch_ids: BatchIds) -> None:
        batch_df, candidates_df = batch_df.select(*TICK_COLUMNS), table.read_around(
            batch_df
        ).select(*TICK_COLUMNS)
        existing_df = prefilter_facts(
            candidates_df, batch_df.select("trade_date", "log_time").distinct()
        )
        is_hot_key = has_hot_key(batch_df, TICK_COLUMNS)
        incoming_df = batch_df.filter(~is_hot_key).union(
            batch_df.filter(is_hot_key).distinct()
        )
        new_ticks_df = (
            incoming_df.withColumn("is_stored", lit(False))
            .unionByName(existing_df.withColumn("is_stored", lit(True)))
            .repartitionByRange(
                tasks_for_rows(table.spark, batch_df.count() + candidates_df.count()),
                *range_keys,
            )
            .groupBy(*TICK_COLUMNS)
            .agg(bool_or("is_stored").alias("is_stored"))
            .filter("NOT is_stored")
        )
        table.commit(
            table.write(table.in_file_order(table.conform(new_ticks_df))),
            batches=batch_ids,
        )

    return start(ticks_df, table, "distinct-ticks", process_batch, interval)


def get_archive_versions(table: TickTable) -> DataFrame:
    """Return the latest ingested ``version`` (``served_at``, ``response_id``) and its ``days`` for each ``url``."""
    agg_exprs = F.max("version").alias("version"), max_by("days", "version").alias(
        "days"
    )
    return table.receipts(_ARCHIVE_VERSION_SCHEMA).groupBy("url").agg(*agg_exprs)


def _verify_archives(responses_df: DataFrame) -> DataFrame:
    """Validate each response's archive, setting ``error`` for failed responses and invalid archives."""
    http_error = concat_ws(" ", coalesce(response_error(), lit("http")), "http_status")
    archives_df = responses_df.withColumns(
        {
            "refusal": when(~is_successful_response(), http_error),
            "body": when(is_successful_response(), col("payload")),
        }
    )
    inspected_df = inspect_archives(
        archives_df, ["response_id", "url", "served_at", "refusal", "body"]
    )
    return inspected_df.selectExpr(
        "response_id",
        "url",
        "served_at",
        "body",
        "coalesce(refusal, unzip_error) AS error",
    )


def _replace_archives(
    table: TickTable, valid_df: DataFrame, batch_ids: BatchIds
) -> None:
    """Upsert the ticks of each URL's latest archive, unless the same or a newer version is already stored."""
    updates_df = (
        valid_df.select(
            "url", struct("served_at", "response_id").alias("version"), "body"
        )
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("url").orderBy(desc("version"))),
        )
        .filter("place = 1")
        .join(get_archive_versions(table).toDF("url", "stored", "days"), "url", "left")
        .filter("stored IS NULL OR version > stored")
    )
    versions_df = materialize(updates_df.drop("body"))
    outdated_df = versions_df.filter("stored IS NOT NULL")
    ticks_df = read_archive_ticks(updates_df, keep=["url"])
    replaced_files = []
    if days := collect_trade_dates(
        outdated_df.select(explode("days").alias("trade_date"))
    ):
        urls_df = outdated_df.select("url")
        replaced_files = table.files_holding(
            lambda df: join_lookup(
                df.filter(trade_date_filter(days)), urls_df, ["url"], "left_semi"
            ),
            among=table.files_of_months(days),
        )
        ticks_df = (
            join_lookup(table.read(replaced_files), urls_df, ["url"], "left_anti")
            .drop("trade_month")
            .unionByName(ticks_df)
        )
    new_files = table.write(table.arrange(ticks_df))
    dates_df = (
        table.read(new_files)
        .groupBy("url")
        .agg(collect_set(struct("trade_date"))["trade_date"].alias("days"))
    )
    table.commit(
        new_files,
        replaced_files,
        versions_df.select("url", "version").join(dates_df, "url", "left"),
        batch_ids,
    )


def ingest_archives(
    responses_df: DataFrame,
    table: TickTable,
    dead_letter_table: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the ticks of each URL's latest valid archive into ``table``, regardless of arrival order.

    The table must have the lineage column defined by :data:`SOURCE_URL_DDL`. A new URL is a plain append; a
    republished URL rewrites only the files containing its old rows, located using the dates in its receipt.
    Invalid responses are written to ``dead_letter_table``.
    """

    def process_batch(batch_df: DataFrame, batch_ids: BatchIds) -> None:
        verified_df = _verify_archives(batch_df).persist()
        try:
            if not is_committed(dead_letter_table, batch_ids):
                dead_letter_table.append(
                    verified_df.filter("error IS NOT NULL"), batches=batch_ids
                )
            _replace_archives(table, verified_df.filter("error IS NULL"), batch_ids)
        finally:
            verified_df.unpersist()

    return start(responses_df, table, "archives", process_batch, interval)
