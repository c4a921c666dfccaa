"""DuckDB reference queries for independently validating the market analytics.

These queries implement the definitions directly, without the pre-aggregation used in the Spark jobs.
"""

CONTRACT = "comm, contract_type, mth_code, contract_year, strike"
CONTRACT_DAY = f"{CONTRACT}, trade_date"

VALID_TIME = "log_time >= 0 AND log_time // 10000 < 24 AND log_time // 100 % 100 < 60 AND log_time % 100 < 60"
SECOND = "(log_time // 10000 * 3600 + log_time // 100 % 100 * 60 + log_time % 100)"

CLOSE = "last(price ORDER BY log_time, price)"
OHLC = f"""first(price ORDER BY log_time, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, {CLOSE} AS close_price"""
VOLUME = "sum(volume)::BIGINT"
PRICE_CENTS = "(sum(try_cast(round(price::DOUBLE * 100) AS BIGINT)) FILTER (abs(price) < 1e9))::BIGINT"
VWAP = "sum(price::DOUBLE * volume) / sum(volume)"

# Common table expressions for valid ticks, trades, and the best bid and ask per second.
VALID_TICKS_CTES = f"""
sound AS (
    SELECT *, {SECOND} AS sec FROM ticks
    WHERE COLUMNS(*) IS NOT NULL AND {VALID_TIME} AND isfinite(price) AND price > 0 AND volume > 0),
trades AS (SELECT * FROM sound WHERE msg_code = 'T'),
bids AS (SELECT {CONTRACT_DAY}, log_time, max(price) AS price FROM sound WHERE msg_code = 'B' GROUP BY ALL),
asks AS (SELECT {CONTRACT_DAY}, log_time, min(price) AS price FROM sound WHERE msg_code = 'A' GROUP BY ALL)
"""


def seconds_to_hhmmss_sql(seconds_expr: str) -> str:
    """Build a SQL expression that converts seconds since midnight to an HHMMSS integer."""
    return f"strftime(TIMESTAMP '2000-01-01' + to_seconds({seconds_expr}), '%H%M%S')::INTEGER"


def equi_join_sql(left: str, right: str, columns: str = CONTRACT_DAY) -> str:
    """Build a SQL equi-join condition between two table aliases on the given columns."""
    return " AND ".join(
        f"{left}.{name} = {right}.{name}" for name in columns.split(", ")
    )


MINUTE_BARS = f"""
WITH {VALID_TICKS_CTES}
SELECT {CONTRACT_DAY}, log_time // 100 * 100 AS bar_time, {OHLC}, count(*) AS n_trades,
       {VOLUME} AS total_volume, {VWAP} AS vwap
FROM trades GROUP BY ALL
"""

DAILY_BARS = f"""
WITH {VALID_TICKS_CTES},
bars AS (
    SELECT {CONTRACT_DAY}, {OHLC}, {VOLUME} AS total_volume, {VWAP} AS vwap
    FROM trades WHERE isodow(trade_date) < 6 GROUP BY ALL)
SELECT b.*, ln(b.close_price::DOUBLE / p.close_price::DOUBLE) AS log_return,
       b.close_price::DOUBLE / (SELECT max(close_price)::DOUBLE FROM bars e
                                WHERE {equi_join_sql("e", "b", CONTRACT)} AND e.trade_date <= b.trade_date) AS peak_ratio
FROM bars b LEFT JOIN bars p
  ON {equi_join_sql("p", "b", CONTRACT)} AND p.trade_date = b.trade_date - if(isodow(b.trade_date) = 1, 3, 1)
"""

VOLUME_BARS = f"""
WITH {VALID_TICKS_CTES},
placed AS (
    SELECT *, sum(volume) OVER (
        PARTITION BY {CONTRACT} ORDER BY trade_date, log_time, price, volume ROWS UNBOUNDED PRECEDING
    ) - volume AS earlier FROM trades)
SELECT {CONTRACT}, (earlier // 500)::BIGINT AS bar_no, arg_min(trade_date, earlier) AS first_date,
       arg_min(log_time, earlier) AS first_time, arg_min(price, earlier) AS open_price,
       arg_max(price, earlier) AS close_price, count(*) AS n_trades, {VOLUME} AS total_volume, {VWAP} AS vwap
FROM placed GROUP BY ALL
"""

FILLED_PRICE_GRID = f"""
WITH {VALID_TICKS_CTES},
slots AS (
    SELECT {CONTRACT_DAY}, unnest(range(first_sec // 900 * 900, last_sec + 1, 900)) AS slot
    FROM (SELECT {CONTRACT_DAY}, min(sec) AS first_sec, max(sec) AS last_sec FROM trades GROUP BY ALL))
SELECT {CONTRACT_DAY}, {seconds_to_hhmmss_sql("slot")} AS slot_time, count(*) FILTER (sec >= slot) AS n_trades,
       {CLOSE} AS last_price, min(slot + 900 - sec)::INTEGER AS age_seconds
FROM slots JOIN trades USING ({CONTRACT_DAY}) WHERE sec < slot + 900 GROUP BY ALL
"""

ROLLING_VWAP = f"""
WITH {VALID_TICKS_CTES},
seconds AS (SELECT DISTINCT {CONTRACT_DAY}, log_time AS end_time, sec AS end_sec FROM trades)
SELECT {CONTRACT_DAY}, end_time AS log_time, count(*) AS n_trades, {VOLUME} AS total_volume, {VWAP} AS vwap
FROM seconds JOIN trades USING ({CONTRACT_DAY}) WHERE sec BETWEEN end_sec - 299 AND end_sec GROUP BY ALL
"""

MATCHED_QUOTES = f"""
WITH {VALID_TICKS_CTES}
SELECT t.* EXCLUDE (msg_code, sec), b.log_time AS bid_time, b.price AS bid_price,
       a.log_time AS ask_time, a.price AS ask_price
FROM trades t
ASOF LEFT JOIN bids b ON {equi_join_sql("t", "b")} AND t.log_time > b.log_time
ASOF LEFT JOIN asks a ON {equi_join_sql("t", "a")} AND t.log_time > a.log_time
"""

SPREAD_COSTS = f"""
WITH {VALID_TICKS_CTES},
matched AS (SELECT *, {SECOND} + 300 AS later FROM ({MATCHED_QUOTES})),
mids AS (
    SELECT t.*, t.bid_price <= t.ask_price AND b.price <= a.price AS measured,
           (t.bid_price::DOUBLE + t.ask_price::DOUBLE) / 2 AS mid, (b.price::DOUBLE + a.price::DOUBLE) / 2 AS later_mid,
           if(measured, t.volume, NULL) AS lots, 2 * sign(t.price::DOUBLE - mid)::DOUBLE * lots AS weight
    FROM matched t
    ASOF LEFT JOIN (SELECT *, {SECOND} AS sec FROM bids) b ON {equi_join_sql("t", "b")} AND t.later > b.sec
    ASOF LEFT JOIN (SELECT *, {SECOND} AS sec FROM asks) a ON {equi_join_sql("t", "a")} AND t.later > a.sec)
SELECT comm, trade_date, count(*) AS n_trades, count(lots) AS n_measured,
       coalesce(sum(lots), 0)::BIGINT AS measured_volume,
       sum(weight * (price::DOUBLE - mid)) / sum(lots) AS effective_spread,
       sum(weight * (price::DOUBLE - later_mid)) / sum(lots) AS realized_spread,
       sum(weight * (later_mid - mid)) / sum(lots) AS price_impact
FROM mids GROUP BY ALL
"""

MOMENTUM_PNL = f"""
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY {CONTRACT} ORDER BY trade_date, bar_time) AS bar_no
    FROM ({MINUTE_BARS}) JOIN commodities USING (comm) WHERE contract_type = 'F'),
positions AS (
    SELECT *, coalesce(sign(lag(close_price) OVER w - lag(close_price, lookback + 1) OVER w), 0)::INTEGER AS held
    FROM bars, unnest([5, 20, 60]) AS rules(lookback) WINDOW w AS (PARTITION BY lookback, {CONTRACT} ORDER BY bar_no)),
booked AS (
    SELECT *, abs(held - lag(held, 1, 0) OVER w) AS lots,
           lag(held) OVER w * (open_price::DOUBLE - lag(open_price::DOUBLE) OVER w) AS gain
    FROM positions WINDOW w AS (PARTITION BY lookback, {CONTRACT} ORDER BY bar_no)),
days AS (
    SELECT lookback, comm, trade_date, sum(lots)::BIGINT AS n_lots, coalesce(sum(gain), 0) AS gross_gain,
           gross_gain - n_lots * tick_size / 2 AS net_gain
    FROM booked GROUP BY lookback, comm, trade_date, tick_size)
SELECT *, greatest(max(equity) OVER (PARTITION BY lookback, comm ORDER BY trade_date), 0) - equity AS drawdown
FROM (SELECT *, sum(net_gain) OVER (PARTITION BY lookback, comm ORDER BY trade_date) AS equity FROM days)
"""

TIME_WEIGHTED_SPREAD = f"""
WITH {VALID_TICKS_CTES},
moments AS (
    SELECT *, coalesce(lead(sec) OVER (PARTITION BY {CONTRACT_DAY} ORDER BY sec) - sec, 0) AS lasted
    FROM (SELECT DISTINCT {CONTRACT_DAY}, log_time, sec FROM sound WHERE msg_code IN ('B', 'A'))),
states AS (
    SELECT m.*, a.price::DOUBLE - b.price::DOUBLE AS spread
    FROM moments m
    ASOF LEFT JOIN bids b ON {equi_join_sql("m", "b")} AND m.log_time >= b.log_time
    ASOF LEFT JOIN asks a ON {equi_join_sql("m", "a")} AND m.log_time >= a.log_time)
SELECT {CONTRACT_DAY}, coalesce(sum(lasted) FILTER (spread >= 0), 0)::BIGINT AS quoted_seconds,
       coalesce(sum(lasted) FILTER (spread < 0), 0)::BIGINT AS crossed_seconds,
       sum(spread * lasted) FILTER (spread >= 0) / nullif(sum(lasted) FILTER (spread >= 0), 0) AS mean_spread
FROM states GROUP BY ALL
"""

ORDER_FLOW_IMBALANCE = f"""
WITH sided AS (SELECT *, 2 * price::DOUBLE - (bid_price::DOUBLE + ask_price::DOUBLE) AS lean FROM ({MATCHED_QUOTES})),
hours AS (
    SELECT comm, trade_date, log_time // 10000 AS trade_hour, sum(if(lean > 0, volume, 0))::BIGINT AS buy_volume,
           sum(if(lean < 0, volume, 0))::BIGINT AS sell_volume, sum(if(lean <> 0, 0, volume))::BIGINT AS other_volume
    FROM sided GROUP BY ALL)
SELECT *, (buy_volume - sell_volume) / nullif(buy_volume + sell_volume, 0) AS imbalance FROM hours
"""

REALIZED_VOLATILITY = f"""
WITH {VALID_TICKS_CTES},
closes AS (
    SELECT {CONTRACT_DAY}, sec // 300 AS slot, {CLOSE}::DOUBLE AS closing
    FROM trades WHERE contract_type = 'F' GROUP BY ALL),
moves AS (
    SELECT *, ln(closing / lag(closing) OVER (PARTITION BY {CONTRACT_DAY} ORDER BY slot)) AS step FROM closes)
SELECT {CONTRACT_DAY}, count(step) AS n_returns, sqrt(sum(step * step)) AS realized_vol, max(abs(step)) AS max_move
FROM moves GROUP BY ALL
"""

PRICE_SPIKES = f"""
WITH {VALID_TICKS_CTES},
judged AS (
    SELECT *, median(price::DOUBLE) OVER peers AS middle,
           count(*) OVER peers >= 3 AND 20 * abs(price::DOUBLE - middle) > middle AS spike
    FROM trades WHERE contract_type = 'F' WINDOW peers AS (PARTITION BY {CONTRACT_DAY}, log_time // 10000))
SELECT {CONTRACT_DAY}, count(*) AS n_trades, count(*) FILTER (spike) AS n_spikes,
       min(price) FILTER (NOT spike) AS clean_low, max(price) FILTER (NOT spike) AS clean_high
FROM judged GROUP BY ALL
"""

CONTINUOUS_FUTURES = f"""
WITH {VALID_TICKS_CTES},
daily AS (
    SELECT comm, trade_date, mth_code, contract_year, {CLOSE} AS close_price, sum(volume) AS lots
    FROM trades WHERE contract_type = 'F' AND strike = 0 AND isodow(trade_date) < 6 GROUP BY ALL),
leads AS (
    SELECT * FROM daily
    QUALIFY row_number() OVER (PARTITION BY comm, trade_date ORDER BY lots DESC, contract_year, mth_code) = 1),
chained AS (
    SELECT *, lag(mth_code) OVER days AS old_code, lag(contract_year) OVER days AS old_year
    FROM leads WINDOW days AS (PARTITION BY comm ORDER BY trade_date)),
rolls AS (
    SELECT c.*, coalesce(c.mth_code <> old_code OR c.contract_year <> old_year, false) AS rolled,
           coalesce(c.close_price::DOUBLE / d.close_price::DOUBLE, 1) AS ratio
    FROM chained c LEFT JOIN daily d
      ON {equi_join_sql("c", "d", "comm, trade_date")} AND d.mth_code = old_code AND d.contract_year = old_year)
SELECT comm, trade_date, mth_code, contract_year, close_price, rolled, close_price::DOUBLE * coalesce(
    (SELECT product(ratio) FROM rolls l WHERE l.comm = r.comm AND l.trade_date > r.trade_date AND l.rolled), 1
) AS adjusted_close
FROM rolls r
"""

TERM_STRUCTURE = f"""
WITH {VALID_TICKS_CTES},
closes AS (
    SELECT comm, trade_date, mth_code, contract_year, expiry_date, {CLOSE} AS close_price
    FROM trades JOIN expiries USING (comm, mth_code, contract_year)
    WHERE contract_type = 'F' AND strike = 0 AND expiry_date >= trade_date GROUP BY ALL)
SELECT comm, trade_date, mth_code, contract_year, (row_number() OVER curve)::INTEGER AS curve_rank,
       (expiry_date - trade_date)::INTEGER AS days_left, close_price,
       lead(close_price::DOUBLE) OVER curve - close_price::DOUBLE AS spread,
       ln(lead(close_price::DOUBLE) OVER curve / close_price::DOUBLE) * 365
           / nullif(lead(expiry_date) OVER curve - expiry_date, 0) AS carry
FROM closes WINDOW curve AS (PARTITION BY comm, trade_date ORDER BY expiry_date, contract_year, mth_code)
"""

OPTION_CHAIN = f"""
WITH {VALID_TICKS_CTES},
strikes AS (
    SELECT comm, mth_code, contract_year, trade_date, strike,
           {CLOSE} FILTER (contract_type = 'C') AS call_close, {CLOSE} FILTER (contract_type = 'P') AS put_close,
           sum(if(contract_type = 'C', volume, 0))::BIGINT AS call_volume,
           sum(if(contract_type = 'P', volume, 0))::BIGINT AS put_volume
    FROM trades WHERE contract_type IN ('C', 'P') GROUP BY ALL)
SELECT *, strike::DOUBLE + call_close::DOUBLE - put_close::DOUBLE AS implied_forward,
       sum(put_volume) OVER strip / nullif(sum(call_volume) OVER strip, 0) AS put_call_ratio
FROM strikes WINDOW strip AS (PARTITION BY comm, mth_code, contract_year, trade_date)
"""

DAILY_SUMMARY = f"""
SELECT trade_date, comm, contract_type, count(*) AS n_ticks, {VOLUME} AS total_volume, {PRICE_CENTS} AS price_cents
FROM ticks WHERE isodow(trade_date) < 6 GROUP BY ALL
"""

INTRADAY_VOLUME_CURVE = f"""
WITH {VALID_TICKS_CTES}
SELECT comm, {seconds_to_hhmmss_sql("slot * 1800")} AS slot_time, sum(if(sec // 1800 = slot, volume, 0))::BIGINT AS total_volume,
       sum(if(sec // 1800 = slot, volume, 0)) / sum(volume) AS volume_share,
       sum(if(sec // 1800 <= slot, volume, 0)) / sum(volume) AS cumulative_share
FROM trades, range(48) AS slots(slot) GROUP BY ALL
"""

TOP_CONTRACTS = f"""
WITH {VALID_TICKS_CTES},
daily AS (SELECT {CONTRACT_DAY}, {VOLUME} AS total_volume, count(*) AS n_trades FROM trades GROUP BY ALL)
SELECT trade_date,
       (row_number() OVER (PARTITION BY trade_date ORDER BY total_volume DESC, {CONTRACT}))::INTEGER AS place,
       {CONTRACT}, total_volume, n_trades,
       total_volume / sum(total_volume) OVER (PARTITION BY trade_date) AS volume_share
FROM daily QUALIFY place <= 10
"""

TURNOVER_ROLLUP = f"""
WITH {VALID_TICKS_CTES},
described AS (
    SELECT strftime(trade_date, '%Y%m')::INTEGER AS trade_month, coalesce(sector, 'unknown') AS sector,
           comm, trade_date, price, volume, multiplier
    FROM trades LEFT JOIN commodities USING (comm))
SELECT (3 - grouping(trade_month) - grouping(sector) - grouping(comm))::INTEGER AS detail_level,
       trade_month, sector, comm, count(*) AS n_trades, {VOLUME} AS total_volume,
       count(DISTINCT trade_date) AS n_days, sum(price::DOUBLE * volume * multiplier) AS turnover
FROM described GROUP BY ROLLUP (trade_month, sector, comm) HAVING count(*) > 0
"""

DAILY_RETURNS = f"""
WITH {VALID_TICKS_CTES},
daily AS (
    SELECT {CONTRACT_DAY}, {VWAP} AS vwap FROM trades SEMI JOIN commodities USING (comm)
    WHERE contract_type = 'F' AND isodow(trade_date) < 6 GROUP BY ALL)
SELECT d.comm, d.trade_date, avg(ln(d.vwap / p.vwap)) AS daily_return
FROM daily d JOIN daily p
  ON {equi_join_sql("d", "p", CONTRACT)} AND p.trade_date = d.trade_date - if(isodow(d.trade_date) = 1, 3, 1)
GROUP BY ALL
"""

RETURN_CORRELATION = f"""
WITH daily_returns AS ({DAILY_RETURNS})
SELECT a.comm AS comm_a, b.comm AS comm_b, count(*) AS n_days,
       CASE WHEN count(DISTINCT a.daily_return) > 1 AND count(DISTINCT b.daily_return) > 1
            THEN corr(a.daily_return, b.daily_return) END AS correlation
FROM daily_returns a JOIN daily_returns b ON a.trade_date = b.trade_date AND a.comm < b.comm
GROUP BY ALL HAVING count(*) >= 10
"""

CORRELATION_CLUSTERS = f"""
WITH RECURSIVE strong AS (SELECT * FROM ({RETURN_CORRELATION}) WHERE correlation >= 0.5),
links AS (SELECT comm_a AS here, comm_b AS there FROM strong UNION ALL SELECT comm_b, comm_a FROM strong),
reach AS (
    SELECT comm, comm AS reached FROM commodities UNION SELECT comm, there FROM reach JOIN links ON reached = here)
SELECT comm, min(reached) AS cluster_comm, count(*) AS cluster_size,
       (SELECT count(*) FROM links WHERE here = comm) AS n_links
FROM reach GROUP BY comm
"""
