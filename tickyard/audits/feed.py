"""Data quality and availability checks on the feed's recorded HTTP responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    min_by,
    struct,
    when,
)

from tickyard.operators.joins import null_safe_join
from tickyard.operators.ordering import with_median
from tickyard.sources.archives import read_archive_ticks
from tickyard.sources.feed import FeedUrlConfig, response_error


def detect_feed_id_drift(
    responses_df: DataFrame, url_config: FeedUrlConfig
) -> DataFrame:
    """Compare each archive's most frequent trade date with the date expected from its feed id."""
    archives_df = (
        responses_df.filter(col("http_status") == 200)
        .select(
            "response_id",
            url_config.feed_id_in("url").alias("feed_id"),
            col("payload").alias("body"),
        )
        .filter(col("feed_id").isNotNull())
    )
    trade_date = col("trade_date")
    row_count = col("count")
    most_frequent_date = F.min(
        when(trade_date.isNotNull(), struct(-row_count, trade_date))
    )["trade_date"]
    return (
        read_archive_ticks(archives_df, keep=["response_id", "feed_id"])
        .groupBy("response_id", "feed_id", "trade_date")
        .count()
        .withColumn("expected_date", url_config.trade_date(col("feed_id")))
        .groupBy("response_id", "feed_id", "expected_date")
        .agg(
            most_frequent_date.alias("content_date"),
            datediff(most_frequent_date, "expected_date").alias("drift_days"),
            F.sum(row_count).alias("n_rows"),
            F.sum(
                when(trade_date == col("expected_date"), row_count).otherwise(0)
            ).alias("n_expected"),
        )
        .filter(col("content_date").isNotNull())
    )


def summarize_feed_availability(
    responses_df: DataFrame, url_config: FeedUrlConfig
) -> DataFrame:
    """Per feed id, count URLs that succeeded on the first attempt, on retry or never, and report median latency."""
    responses_df = responses_df.withColumns(
        {"feed_id": url_config.feed_id_in("url"), "good": response_error().isNull()}
    )
    first_attempt_ok = col("first_good")
    any_attempt_ok = col("any_good")
    outcomes_df = (
        responses_df.groupBy("feed_id", "url")
        .agg(
            count("*").alias("n_responses"),
            min_by("good", struct("served_at", "response_id")).alias("first_good"),
            bool_or("good").alias("any_good"),
        )
        .groupBy("feed_id")
        .agg(
            F.sum("n_responses").alias("n_responses"),
            count("*").alias("n_urls"),
            count_if(first_attempt_ok).alias("n_first_ok"),
            count_if(any_attempt_ok & ~first_attempt_ok).alias("n_recovered"),
            count_if(~any_attempt_ok).alias("n_lost"),
        )
    )
    latency_counts_df = (
        responses_df.filter(col("wait_ms").isNotNull())
        .groupBy("feed_id", "wait_ms")
        .count()
    )
    median_latency_df = (
        with_median(latency_counts_df, ["feed_id"], "wait_ms", "count")
        .groupBy("feed_id")
        .agg(F.max("median").alias("median_wait_ms"))
    )
    return null_safe_join(outcomes_df, median_latency_df, ["feed_id"], "left")
