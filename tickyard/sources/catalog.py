"""Schemas and readers for the tables in a data folder, each stored as ``<name>.parquet``."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tickyard.schema import TICK_SCHEMA
from tickyard.sources.feed import FeedUrlConfig
from tickyard.sources.table import is_table
from tickyard.sources.tick_table import TickTable

# Feed configuration for the URLs in ``feed_responses`` and ``missed_log``.
RECORDED_ADDRESS = FeedUrlConfig("https://feed.example/history")

SCHEMAS = {
    "ticks": TICK_SCHEMA,
    "landed_lines": "object_path string, landed_at timestamp_ntz, line_no bigint, line_text string",
    "packed_objects": "object_path string, landed_at timestamp_ntz, payload binary",
    "feed_responses": (
        "response_id bigint, url string, served_at timestamp_ntz, http_status int, wait_ms int, payload binary"
    ),
    "fetch_requests": (
        "request_id bigint, as_of date, date_arg string, range_start string, range_end string, "
        "today_flag boolean, auto_flag boolean, file_types array<string>"
    ),
    "missed_log": "line_text string",
    "commodities": "comm string, sector string, tick_size double, multiplier double",
    "expiries": "comm string, mth_code string, contract_year int, expiry_date date",
    "holidays": "holiday_date date, holiday_name string",
}


@dataclass(frozen=True)
class DataFolder:
    """A data folder path with optional per-table DataFrame overrides in ``tables``."""

    path: str | None
    tables: dict[str, DataFrame] = field(default_factory=dict)


def read_tick_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current snapshot of a tick table created by a load."""
    if not is_table(spark, path):
        raise FileNotFoundError(f"no tick table at {path}")
    return TickTable(spark, path).read().select(*TICK_SCHEMA.names)


def read_table(spark: SparkSession, data_dir: str | DataFolder, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job.

    ``ticks`` may be plain Parquet or a tick table, whose folder also contains superseded rows.
    """
    folder = data_dir if isinstance(data_dir, DataFolder) else DataFolder(data_dir)
    if name in folder.tables:
        return folder.tables[name]
    if folder.path is None:
        raise FileNotFoundError(f"a data folder with {name}.parquet is needed")
    path = f"{folder.path}/{name}.parquet"
    if name == "ticks" and is_table(spark, path):
        return read_tick_table(spark, path)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_tables(
    spark: SparkSession, data_dir: str | DataFolder, *names: str
) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]
