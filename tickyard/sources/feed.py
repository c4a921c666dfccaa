"""URL layout for the exchange feed's archives, and interchangeable live and replay clients to download them."""

import re
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Protocol

import requests
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    expr,
    format_string,
    lead,
    lit,
    regexp_extract,
    regexp_replace,
    row_number,
    when,
)

from tickyard.functions.weekdays import weekday_from_index, weekdays_before
from tickyard.operators.joins import prefilter_facts
from tickyard.operators.objects import map_objects
from tickyard.workspace import get_shuffle_partitions

TIMEOUT_SECONDS = 10


@dataclass(frozen=True)
class FeedUrlConfig:
    """Builds and parses ``<base_url>/<feed id>/<file type>`` URLs. The id counts weekdays from an anchor date."""

    base_url: str
    anchor_date: date = date(2025, 3, 14)
    anchor_id: int = 5898

    def feed_id(self, day: Column) -> Column:
        """Return the feed id for a date. Weekends map to the adjacent weekday closer to the anchor."""
        after_anchor = lit(self.anchor_date + timedelta(days=1))
        forward_offset = weekdays_before(date_add(day, 1)) - weekdays_before(
            after_anchor
        )
        backward_offset = weekdays_before(day) - weekdays_before(lit(self.anchor_date))
        return self.anchor_id + when(day >= self.anchor_date, forward_offset).otherwise(
            backward_offset
        )

    def trade_date(self, feed_id: Column) -> Column:
        """Return the trade date for a feed id, which is always a weekday."""
        offset = feed_id - self.anchor_id
        forward_index = (
            weekdays_before(lit(self.anchor_date + timedelta(days=1))) + offset - 1
        )
        backward_index = weekdays_before(lit(self.anchor_date)) + offset
        return weekday_from_index(
            when(offset > 0, forward_index).otherwise(backward_index)
        )

    def url(self, feed_id: Column, file_type: Column) -> Column:
        """Build the URL of an archive."""
        return concat(
            lit(f"{self.base_url}/"), feed_id.cast("string"), lit("/"), file_type
        )

    @property
    def url_pattern(self) -> str:
        """A regex that matches the URL prefix before the file type and captures the feed id."""
        return re.escape(self.base_url) + "/([0-9]{1,5})/"

    def feed_id_in(self, url: Column | str) -> Column:
        """Extract the feed id from a URL, or return null if the URL does not match this feed."""
        return regexp_extract(url, rf"\A{self.url_pattern}", 1).try_cast("bigint")

    def file_type_in(self, url: Column | str) -> Column:
        """Extract the file type (everything after the feed id) from a URL."""
        return regexp_replace(url, rf"\A{re.escape(self.base_url)}/[^/]*/", "")


class Feed(Protocol):
    """Interface for feed download clients."""

    def fetch(self, items: DataFrame, max_attempt: int) -> DataFrame:
        """Request each item's ``url`` once, adding ``http_status``, ``error``, ``detail`` and ``body``.

        ``attempt`` is the 1-based attempt number for a URL, up to ``max_attempt``. ``error`` is
        'timeout', 'connection' or 'http', and is null if and only if ``body`` is non-null. ``detail`` is
        the client's error message, if any.
        """


@dataclass(frozen=True)
class HttpFeed:
    """HTTP client for the live feed. Runs at most ``connections`` concurrent downloads, each in a separate task."""

    connections: int = 16
    timeout_seconds: float = TIMEOUT_SECONDS
    get: Callable[..., requests.Response] = requests.get

    def download(
        self, url: str
    ) -> tuple[int | None, str | None, str | None, bytes | None]:
        """Send one request and return its status, error, detail and body."""
        try:
            response = self.get(url, timeout=self.timeout_seconds)
        except requests.RequestException as error:
            error_type = (
                "timeout" if isinstance(error, requests.Timeout) else "connection"
            )
            return None, error_type, f"{type(error).__name__}: {error}", None
        if 400 <= response.status_code <= 599:
            return response.status_code, "http", None, None
        return response.status_code, None, None, response.content

    def fetch(self, items: DataFrame, max_attempt: int) -> DataFrame:
        """See :meth:`Feed.fetch`."""
        repartitioned = items.repartition(self.connections, "url")
        output_schema = "http_status int, error string, detail string, body binary"
        return map_objects(
            repartitioned, self.download, ["url"], output_schema, keep=items.columns
        )


def response_error(timeout_seconds: float = TIMEOUT_SECONDS) -> Column:
    """Classify a recorded response's error as 'timeout', 'connection' or 'http', or null if there is none."""
    status = col("http_status")
    return (
        when(col("wait_ms") > timeout_seconds * 1000, "timeout")
        .when(status.isNull(), "connection")
        .when(status.between(400, 599), "http")
    )


def is_successful_response() -> Column:
    """Check whether a recorded response returned status 200 within the timeout."""
    return col("http_status").eqNullSafe(200) & response_error().isNull()


def first_responses(responses: DataFrame, limit: int = 1) -> DataFrame:
    """Return the earliest ``limit`` responses per URL, ranked as ``turn``. The rest are pruned before the shuffle."""
    url_window = Window.partitionBy("url").orderBy("served_at", "response_id")
    return responses.withColumn("turn", row_number().over(url_window)).filter(
        col("turn") <= limit
    )


@dataclass(frozen=True)
class RecordedFeed:
    """Replays a table of recorded responses to rerun or dry-run downloads offline.

    The nth attempt for a URL gets its nth recorded response, and the last response is reused for any further
    attempts. A URL with no recorded response returns 404.
    """

    responses: DataFrame
    timeout_seconds: float = TIMEOUT_SECONDS

    def fetch(self, items: DataFrame, max_attempt: int) -> DataFrame:
        """See :meth:`Feed.fetch`. A backfill runs many batches, so each shuffles only the responses for its URLs."""
        is_last = (
            lead("turn")
            .over(Window.partitionBy("url").orderBy("served_at", "response_id"))
            .isNull()
        )
        ranked_responses = first_responses(
            prefilter_facts(self.responses, items.select("url")), max_attempt
        ).select(
            col("url").alias("answered_url"),
            "turn",
            when(is_last, max_attempt).otherwise(col("turn")).alias("last_turn"),
            "http_status",
            "wait_ms",
            "payload",
        )
        # With the URL as the only join key, the window's partitioning is reused and payloads are not reshuffled.
        join_condition = (col("url") == col("answered_url")) & expr(
            "attempt >= turn AND attempt <= last_turn"
        )
        error = col("error")
        return (
            items.repartition(get_shuffle_partitions(items.sparkSession), "url")
            .join(ranked_responses.hint("merge"), join_condition, "left")
            .withColumn(
                "http_status",
                when(col("turn").isNull(), 404).otherwise(col("http_status")),
            )
            .withColumn("error", response_error(self.timeout_seconds))
            .select(
                *items.columns,
                when(~error.eqNullSafe("timeout"), col("http_status")).alias(
                    "http_status"
                ),
                error,
                when(
                    error == "timeout", format_string("no answer for %d ms", "wait_ms")
                ).alias("detail"),
                when(error.isNull(), coalesce("payload", lit(b""))).alias("body"),
            )
        )
