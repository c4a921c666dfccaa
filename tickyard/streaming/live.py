"""Market tables updated from the tick stream. Results do not depend on tick arrival order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickyard.functions.clock import (
    seconds_to_hhmmss,
    has_valid_time,
    second_of_day,
    slot_start,
)
from tickyard.market.quotes import CONTRACT_SECOND, best_quotes, spread_contract_days
from tickyard.market.ticks import (
    n_trades,
    ohlc,
    filter_valid_ticks,
    total_volume,
    trade_sort_key,
    filter_trades,
)
from tickyard.operators.spreading import group_by_split, tasks_for_rows
from tickyard.schema import ASK, BID, CONTRACT, CONTRACT_DAY, TRADE
from tickyard.sources.table import Table
from tickyard.sources.tick_table import DatePartitionedTable
from tickyard.streaming.runner import BatchIds, start, start_upsert_stream

_CONTRACT_DDL = "comm string, contract_type string, mth_code string, contract_year int, strike float"


class LiveBars:
    """Streaming OHLC bars that are updated when late trades arrive.

    Each bar stores the times of its first and last trade, which is enough to merge partial
    aggregates of the same bar.
    """

    _KEY = (*CONTRACT_DAY, "bar_time")
    _SCHEMA = (
        f"{_CONTRACT_DDL}, trade_date date, bar_time int, open_price float, high_price float, low_price float, "
        "close_price float, n_trades bigint, total_volume bigint, open_time int, close_time int"
    )

    def __init__(self, spark: SparkSession, path: str, bar_seconds: int = 300):
        self.table = DatePartitionedTable(
            spark, path, self._SCHEMA, ("trade_date", *CONTRACT, "bar_time")
        )
        self.bar_seconds = bar_seconds

    def follow(self, ticks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that aggregates a tick stream into bars and upserts them."""
        return start_upsert_stream(
            filter_trades(ticks),
            self.table,
            "bars",
            self._summarise,
            self._merge,
            interval,
        )

    def read(self) -> DataFrame:
        """Return the current bars."""
        return self.table.read().drop("open_time", "close_time", "trade_month")

    def _summarise(self, trades: DataFrame) -> DataFrame:
        time_aggs = F.min("log_time").alias("open_time"), F.max("log_time").alias(
            "close_time"
        )
        grouped = trades.groupBy(
            *CONTRACT_DAY,
            seconds_to_hhmmss(slot_start(self.bar_seconds)).alias("bar_time"),
        )
        return grouped.agg(*ohlc(), n_trades(), total_volume(), *time_aggs)

    def _merge(self, partial_bars: DataFrame) -> DataFrame:
        return partial_bars.groupBy(*self._KEY).agg(
            min_by("open_price", trade_sort_key("open_time", "open_price")).alias(
                "open_price"
            ),
            max_by("close_price", trade_sort_key("close_time", "close_price")).alias(
                "close_price"
            ),
            *(F.min(name).alias(name) for name in ("low_price", "open_time")),
            *(F.max(name).alias(name) for name in ("high_price", "close_time")),
            *(F.sum(name).alias(name) for name in ("n_trades", "total_volume")),
        )


class LatestQuotes:
    """The latest trade, bid and ask for each contract.

    State is bounded at three rows per contract, so the aggregate can be kept in Spark's state store.
    """

    _KEY = [*CONTRACT, "msg_code"]
    _SCHEMA = f"{_CONTRACT_DDL}, msg_code string, trade_date date, log_time int, price float, volume int, n_ticks bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, self._SCHEMA)

    def follow(self, ticks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that upserts the latest tick per contract and message code."""
        latest = F.max(struct("trade_date", "log_time", "price", "volume")).alias(
            "latest"
        )
        current = (
            filter_valid_ticks(ticks, TRADE, BID, ASK)
            .groupBy(*self._KEY)
            .agg(latest, count("*").alias("n_ticks"))
        )
        updates = current.select(*self._KEY, "latest.*", "n_ticks")
        return start(
            updates, self.table, "latest", self._upsert, interval, output_mode="update"
        )

    def read(self) -> DataFrame:
        """Return the latest tick per contract and message code."""
        return self.table.read()

    def _upsert(self, updates: DataFrame, batch_ids: BatchIds) -> None:
        files = self.table.head().files
        # n_ticks acts as a version number: an update always has a higher count than the row it replaces.
        latest_aggs = (
            max_by(name, "n_ticks").alias(name)
            for name in updates.columns
            if name not in self._KEY
        )
        merged = (
            self.table.read(files)
            .unionByName(updates)
            .groupBy(*self._KEY)
            .agg(*latest_aggs)
        )
        self.table.append(merged, replaces=files, batches=batch_ids)


class ActivitySessions:
    """Activity sessions per commodity and trade date, split at gaps longer than ``gap_seconds``.

    A time bucket of that length cannot contain such a gap, so ticks are pre-aggregated to one interval per bucket.
    Merging these with the stored sessions extends or combines them, using window partitions of a few hundred rows.
    """

    _DAY = ("comm", "trade_date")
    _SCHEMA = "comm string, trade_date date, first_second int, last_second int, n_ticks bigint"

    def __init__(self, spark: SparkSession, path: str, gap_seconds: int = 300):
        self.table = DatePartitionedTable(
            spark, path, self._SCHEMA, ("trade_date", "comm", "first_second")
        )
        self.gap_seconds = gap_seconds

    def follow(self, ticks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query that sessionizes a tick stream."""
        valid_ticks = ticks.dropna(subset=list(self._DAY)).filter(has_valid_time())
        return start_upsert_stream(
            valid_ticks, self.table, "sessions", self._summarise, self._merge, interval
        )

    def read(self) -> DataFrame:
        """Return the current sessions, with ``start_time`` and ``end_time`` in HHMMSS format."""
        start_time = seconds_to_hhmmss(col("first_second")).alias("start_time")
        end_time = seconds_to_hhmmss(col("last_second")).alias("end_time")
        return self.table.read().select(*self._DAY, start_time, end_time, "n_ticks")

    def _summarise(self, ticks: DataFrame) -> DataFrame:
        second = second_of_day()
        return (
            ticks.groupBy(*self._DAY, slot_start(self.gap_seconds).alias("slot"))
            .agg(
                F.min(second).alias("first_second"),
                F.max(second).alias("last_second"),
                count("*").alias("n_ticks"),
            )
            .drop("slot")
        )

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        day_window = Window.partitionBy(*self._DAY).orderBy("first_second")
        max_prev_end = F.max("last_second").over(
            day_window.rangeBetween(Window.unboundedPreceding, -1)
        )
        return (
            partial_sessions.withColumn(
                "after_pause", col("first_second") - max_prev_end > self.gap_seconds
            )
            .withColumn("session_no", count_if("after_pause").over(day_window))
            .groupBy(*self._DAY, "session_no")
            .agg(
                F.min("first_second").alias("first_second"),
                F.max("last_second").alias("last_second"),
                F.sum("n_ticks").alias("n_ticks"),
            )
        )


class TradeReactions:
    """Quote statistics for the ``reach_seconds`` after each second in which a contract traded.

    Both streams are aggregated to one stored row per contract and second, then matched with a sliding window.
    Joining the raw ticks would produce a row for every trade-quote pair in a burst.

    Each micro-batch reads the time blocks around its ticks and appends new versions of only the affected rows.
    Every metric is monotonic, so its latest value is the max (or min, for asks) across all versions of a row.
    """

    _SCHEMA = (
        f"{_CONTRACT_DDL}, trade_date date, log_time int, trade_volume bigint, "
        "n_quotes bigint, best_bid float, best_ask float, own_quotes bigint, bid float, ask float"
    )

    def __init__(self, spark: SparkSession, path: str, reach_seconds: int = 10):
        self.table = DatePartitionedTable(
            spark, path, self._SCHEMA, ("trade_date", "log_time", *CONTRACT)
        )
        self.reach_seconds = reach_seconds

    def follow(
        self,
        trade_ticks: DataFrame,
        quote_ticks: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start or resume the query that matches trades from one stream with bids and asks from another."""
        ticks = filter_trades(trade_ticks).unionByName(
            filter_valid_ticks(quote_ticks, BID, ASK)
        )
        return start(ticks, self.table, "reactions", self._append_changes, interval)

    def read(self) -> DataFrame:
        """Return the latest trade volume and quote statistics for each contract and traded second."""
        versions = self.table.read().filter("trade_volume > 0")
        max_aggs = (
            F.max(name).alias(name) for name in ("trade_volume", "n_quotes", "best_bid")
        )
        return (
            versions.repartition(
                tasks_for_rows(self.table.spark, versions.count()), *CONTRACT_DAY
            )
            .groupBy(*CONTRACT_SECOND)
            .agg(*max_aggs, F.min("best_ask").alias("best_ask"))
        )

    def _append_changes(self, batch: DataFrame, batch_ids: BatchIds) -> None:
        spark = self.table.spark
        existing = self.table.read_around(batch, self.reach_seconds)
        batch_size = batch.count()
        incoming = self._summarise(batch, tasks_for_rows(spark, batch_size)).withColumn(
            "is_new", lit(True)
        )
        combined = (
            existing.withColumn("is_new", lit(False))
            .select(*incoming.columns)
            .union(incoming)
        )
        merged = self._merge(
            spread_contract_days(
                combined, tasks_for_rows(spark, batch_size + existing.count())
            )
        )
        self.table.append(merged.filter("is_changed"), batches=batch_ids)

    def _summarise(self, ticks: DataFrame, num_partitions: int) -> DataFrame:
        is_trade = col("msg_code") == TRADE
        partial_aggs = group_by_split(
            ticks, num_partitions, CONTRACT_DAY, "log_time"
        ).agg(
            F.sum(when(is_trade, col("volume"))).alias("trade_volume"),
            count_if(~is_trade).alias("own_quotes"),
            *best_quotes(),
        )
        return partial_aggs.drop("split")

    def _merge(self, partial_aggs: DataFrame) -> DataFrame:
        def merge_total(name: str) -> Column:
            existing = expr(f"max(if(is_new, NULL, {name}))")
            incoming = expr(f"sum(if(is_new, {name}, NULL))")
            return coalesce(existing + incoming, existing, incoming).alias(name)

        day_window = Window.partitionBy("shard", *CONTRACT_DAY).orderBy("second")
        lookahead_window = day_window.rangeBetween(1, self.reach_seconds)
        per_second = partial_aggs.groupBy("shard", *CONTRACT_SECOND).agg(
            merge_total("trade_volume"),
            merge_total("own_quotes"),
            F.max("bid").alias("bid"),
            F.min("ask").alias("ask"),
            bool_or("is_new").alias("is_new"),
        )
        return per_second.withColumn("second", second_of_day()).withColumns(
            {
                "n_quotes": coalesce(
                    F.sum("own_quotes").over(lookahead_window), lit(0)
                ),
                "best_bid": F.max("bid").over(lookahead_window),
                "best_ask": F.min("ask").over(lookahead_window),
                "is_changed": bool_or("is_new").over(
                    day_window.rangeBetween(0, self.reach_seconds)
                ),
            }
        )
