"""Audit queries over the tables in a data folder. Side outputs are written to new paths in the shared folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tickyard.audits import deliveries, feed, landing, ticks
from tickyard.sources.catalog import RECORDED_ADDRESS, read_table, read_tables
from tickyard.sources.csv_files import ANY_CSV_FILE, PLAIN_FILES
from tickyard.sources.lines import parse_landed_ticks, filter_by_path_pattern
from tickyard.workspace import new_folder, write_and_read


def _read_landed_lines(spark: SparkSession, sf_dir: str, pattern: str) -> DataFrame:
    return filter_by_path_pattern(read_table(spark, sf_dir, "landed_lines"), pattern)


def contract_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the landed lines that violate the declared schema, with all failure reasons."""
    return deliveries.find_schema_violations(
        _read_landed_lines(spark, sf_dir, PLAIN_FILES)
    )


def header_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare each landed file's header with the expected header."""
    return deliveries.detect_header_drift(
        _read_landed_lines(spark, sf_dir, ANY_CSV_FILE)
    )


def redelivery_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize the line changes between successive deliveries of each file."""
    return deliveries.diff_redeliveries(
        _read_landed_lines(spark, sf_dir, "**/*.csv"),
        new_folder(spark, "changed-lines"),
    )


def duplicate_objects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find compressed objects with identical content under different paths."""
    return deliveries.find_duplicate_objects(
        read_table(spark, sf_dir, "packed_objects")
    )


def delivery_lateness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each landed file's arrival delay after its trade date and flag late deliveries."""
    lines_df, compressed_df = read_tables(
        spark, sf_dir, "landed_lines", "packed_objects"
    )
    arrivals_df = lines_df.selectExpr("object_path", "landed_at", "false AS packed")
    return landing.compute_delivery_delays(
        arrivals_df.union(compressed_df.selectExpr("object_path", "landed_at", "true"))
    )


def reconcile_landing_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the tick table's missing and surplus rows for each landed trade date."""
    lines_df, stored_df = read_tables(spark, sf_dir, "landed_lines", "ticks")
    return deliveries.reconcile(parse_landed_ticks(lines_df, PLAIN_FILES), stored_df)


def float_precision_loss(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count, per commodity, the published prices that lose precision when stored as 32-bit floats."""
    return deliveries.measure_float_precision_loss(
        _read_landed_lines(spark, sf_dir, PLAIN_FILES)
    )


def feed_id_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check whether each archive contains the trade date expected from its feed id."""
    return feed.detect_feed_id_drift(
        read_table(spark, sf_dir, "feed_responses"), RECORDED_ADDRESS
    )


def feed_availability(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize feed availability and latency for each feed id."""
    return feed.summarize_feed_availability(
        read_table(spark, sf_dir, "feed_responses"), RECORDED_ADDRESS
    )


def coverage_gaps(
    spark: SparkSession,
    sf_dir: str,
    first_day: date = date(2024, 12, 23),
    last_day: date = date(2025, 4, 11),
) -> DataFrame:
    """Find consecutive trading days with no ticks for each commodity."""
    return ticks.find_coverage_gaps(
        *read_tables(spark, sf_dir, "ticks", "commodities", "holidays"),
        first_day,
        last_day
    )


def intraday_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find intraday intervals with no ticks and assess whether they could have occurred by chance."""
    return ticks.find_intraday_outages(read_table(spark, sf_dir, "ticks"))


def daily_count_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect anomalies in each commodity's daily tick count relative to the preceding days."""
    return ticks.detect_count_anomalies(read_table(spark, sf_dir, "ticks"))


def column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile every tick column by month."""
    return ticks.profile_columns(read_table(spark, sf_dir, "ticks"))


def tick_rule_violations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write out the ticks that violate validation rules and count them by day and rule."""
    violations_df = ticks.find_rule_violations(
        *read_tables(spark, sf_dir, "ticks", "commodities", "expiries", "holidays")
    )
    return ticks.count_violations_by_day(
        write_and_read(violations_df, new_folder(spark, "violations"))
    )
