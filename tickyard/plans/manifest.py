"""Build the manifest of archives to fetch from raw download requests.

A request has a ``request_id``, a request date ``as_of``, the arguments ``date_arg``,
``range_start``, ``range_end``, ``today_flag`` and ``auto_flag``, and the requested ``file_types``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    date_add,
    date_format,
    explode,
    format_string,
    inline,
    least,
    posexplode,
    sequence,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import DateType

from tickyard.functions.csv_text import parse_value
from tickyard.functions.weekdays import (
    is_weekday,
    weekday_from_index,
    previous_weekday,
    weekdays_before,
)
from tickyard.sources.feed import FeedUrlConfig


def resolve_requests(requests: DataFrame, url_config: FeedUrlConfig) -> DataFrame:
    """Add each request's ``mode``, ``status``, ``cutoff``, ``first_date`` and ``last_date``.

    Data is published with a one-day lag, so the latest available date is ``cutoff``, the weekday before the
    request. Mode precedence is date, range, today, then auto, the default, which covers everything from the
    feed's anchor date onward. Date bounds are set only for requests with status 'ok' or 'clamped'.
    """
    mode, cutoff, start, end = map(col, ("mode", "cutoff", "start", "end"))
    date_arg, range_start, range_end = (
        parse_value(col(name), DateType())
        for name in ("date_arg", "range_start", "range_end")
    )
    is_date = mode == "date"
    is_range = mode == "range"
    resolved_mode = (
        when(col("date_arg") != "", "date")
        .when(coalesce("range_start", "range_end").isNotNull(), "range")
        .when(col("today_flag"), "today")
        .otherwise("auto")
    )
    default_start = when(mode == "today", cutoff).otherwise(url_config.anchor_date)
    bounds = {
        "start": when(is_date, date_arg)
        .when(is_range, range_start)
        .otherwise(default_start),
        "end": when(is_date, date_arg).when(is_range, range_end).otherwise(cutoff),
    }
    status = (
        when(start.isNull() | end.isNull(), "invalid_date")
        .when(is_range & (start > end), "reversed")
        .when(is_range & (end > cutoff), "clamped")
        .when(start > cutoff, "not_published")
        .when(is_date & ~is_weekday(start), "weekend")
        .otherwise("ok")
    )
    is_valid = col("status").isin("ok", "clamped")
    return (
        requests.withColumns(
            {"mode": resolved_mode, "cutoff": previous_weekday("as_of")}
        )
        .withColumns(bounds)
        .withColumn("status", status)
        .withColumns(
            {
                "first_date": when(is_valid, start),
                "last_date": when(is_valid, least(end, cutoff)),
            }
        )
        .drop("start", "end")
    )


def expand_weekdays(ranges: DataFrame) -> DataFrame:
    """Return one row per weekday from ``first_date`` to ``last_date``, adding ``trade_date`` and ``day_no``."""
    bounds = struct(
        weekdays_before("first_date").alias("first_no"),
        (weekdays_before(date_add("last_date", 1)) - 1).alias("last_no"),
    )
    # The inline generator evaluates the bounds once. The guard stops sequence() from descending on empty ranges.
    weekday_indices = when(
        col("first_no") <= col("last_no"), sequence("first_no", "last_no")
    )
    return (
        ranges.select("*", inline(array(bounds)))
        .select(
            *ranges.columns, posexplode(weekday_indices).alias("position", "number")
        )
        .withColumns(
            {
                "trade_date": weekday_from_index(col("number")),
                "day_no": col("position") + 1,
            }
        )
        .drop("position", "number")
    )


def requested_days(requests: DataFrame, url_config: FeedUrlConfig) -> DataFrame:
    """Return one row per request and requested weekday, with its distinct, non-null ``file_types``."""
    return expand_weekdays(_select_request_ranges(requests, url_config))


def with_urls(items: DataFrame, url_config: FeedUrlConfig) -> DataFrame:
    """Add the ``feed_id`` and ``url`` for each ``trade_date`` and ``file_type``."""
    with_feed_id = items.withColumn("feed_id", url_config.feed_id(col("trade_date")))
    return with_feed_id.withColumn(
        "url", url_config.url(col("feed_id"), col("file_type"))
    )


def build_manifest(requests: DataFrame, url_config: FeedUrlConfig) -> DataFrame:
    """Return one row per requested archive: its date, type, feed ID, URL, dated ``file_name`` and ``n_requests``.

    ``run_date`` is the date of the latest request for the archive. Identical ranges are deduplicated before
    expansion, so a repeated request is expanded only once.
    """
    ranges = (
        _select_request_ranges(requests, url_config)
        .select(
            "first_date", "last_date", "as_of", explode("file_types").alias("file_type")
        )
        .groupBy("first_date", "last_date", "file_type")
        .agg(count("*").alias("n_requests"), F.max("as_of").alias("run_date"))
    )
    items = (
        expand_weekdays(ranges)
        .groupBy("trade_date", "file_type")
        .agg(
            F.sum("n_requests").alias("n_requests"), F.max("run_date").alias("run_date")
        )
    )
    file_name = format_string(
        "%s_%s.%s",
        substring_index("file_type", ".", 1),
        date_format(col("trade_date").cast("timestamp_ntz"), "yyyyMMdd"),
        substring_index("file_type", ".", -1),
    )
    return with_urls(items, url_config).select(
        "trade_date",
        "file_type",
        "feed_id",
        "url",
        file_name.alias("file_name"),
        "n_requests",
        "run_date",
    )


def _select_request_ranges(requests: DataFrame, url_config: FeedUrlConfig) -> DataFrame:
    file_types = array_distinct(array_compact("file_types")).alias("file_types")
    return resolve_requests(requests, url_config).select(
        "request_id", "as_of", "first_date", "last_date", file_types
    )
