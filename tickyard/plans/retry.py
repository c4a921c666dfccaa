"""Retry the failed downloads listed in a text ledger."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, regexp_extract, when
from pyspark.sql.types import DateType

from tickyard.functions.csv_text import parse_value
from tickyard.plans.acquire import (
    LANDED,
    AcquireState,
    LandingLayout,
    escape_line_breaks,
)
from tickyard.sources.feed import Feed, FeedUrlConfig
from tickyard.workspace import materialize, materialize_with


def parse_ledger(
    lines: DataFrame, url_config: FeedUrlConfig, known_urls: DataFrame
) -> DataFrame:
    """Parse ``last_missed``, ``url`` and ``trade_date`` from lines of the form ``yyyy-MM-dd - url``.

    The URL must match the feed's URL pattern or appear in ``known_urls``, which also provides its trade date.
    ``last_missed`` is null for invalid lines.
    """
    entry_pattern = r"(?s)\A([0-9]{4}-[0-9]{2}-[0-9]{2}) - (.+)\z"
    logged_url = col("written")
    is_valid_url = (
        logged_url.rlike(rf"\A{url_config.url_pattern}[^ /]+\z")
        | col("url").isNotNull()
    )
    return (
        lines.withColumn("written", regexp_extract("line_text", entry_pattern, 2))
        .join(
            known_urls.select(
                "url", "trade_date", escape_line_breaks(col("url")).alias("written")
            ),
            "written",
            "left",
        )
        .select(
            "line_text",
            when(
                is_valid_url,
                parse_value(regexp_extract("line_text", entry_pattern, 1), DateType()),
            ).alias("last_missed"),
            coalesce("url", logged_url).alias("url"),
            coalesce(
                "trade_date", url_config.trade_date(url_config.feed_id_in(logged_url))
            ).alias("trade_date"),
        )
    )


def retry_missed(
    lines: DataFrame,
    feed: Feed,
    url_config: FeedUrlConfig,
    layout: LandingLayout,
    state: AcquireState,
    quarantine_path: str,
    max_attempts: int = 3,
    run_date: date | None = None,
) -> DataFrame:
    """Retry each URL in the ledger ``lines`` up to ``max_attempts`` times, skipping those journaled as landed.

    Every attempt is recorded in the journal, so later ingestion runs skip recovered URLs. URLs that still fail
    are appended to the ledger again, dated ``run_date`` or, by default, their last failure date. Invalid lines are
    written to ``quarantine_path``. Returns one row per URL with this run's ``n_attempts`` and the ``outcome``.
    """
    if max_attempts < 1:
        raise ValueError("max_attempts must be positive")
    prior_attempts = state.latest_attempts()
    parsed = materialize(parse_ledger(lines, url_config, prior_attempts))
    parsed.filter(col("last_missed").isNull()).select("line_text").write.parquet(
        quarantine_path
    )
    ledger_urls, metrics = materialize_with(
        parsed.filter(col("last_missed").isNotNull())
        .groupBy("url", "trade_date")
        .agg(count("*").alias("n_entries"), F.max("last_missed").alias("last_missed"))
        .join(
            prior_attempts.select("url", col("attempt").alias("n_before"), "outcome"),
            "url",
            "left",
        )
        .fillna({"n_before": 0}),
        most=F.max("n_before"),
    )
    pending = ledger_urls.filter(~col("outcome").eqNullSafe(LANDED)).select(
        "url",
        "trade_date",
        url_config.file_type_in("url").alias("file_type"),
        coalesce(lit(run_date), "last_missed").alias("run_date"),
        col("n_before").alias("attempt"),
    )
    run_no = state.latest_run() + 1
    for retry_no in range(1, max_attempts + 1):
        responses = feed.fetch(
            pending.withColumn("attempt", col("attempt") + 1),
            (metrics["most"] or 0) + retry_no,
        )
        attempts = layout.land(responses, url_config, state)
        state.record(attempts, run_no, is_final=retry_no == max_attempts)
        pending = attempts.filter(col("outcome") != LANDED).select(*pending.columns)
        if pending.isEmpty():
            break
    return (
        ledger_urls.drop("outcome")
        .join(state.latest_attempts().select("url", "attempt", "outcome"), "url")
        .selectExpr(
            "url",
            "trade_date",
            "n_entries",
            "last_missed",
            "attempt - n_before AS n_attempts",
            "outcome",
        )
    )
