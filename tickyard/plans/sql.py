"""What the acquisition and maintenance jobs return, stated in plain DuckDB SQL as an independent check."""

from string import ascii_lowercase, ascii_uppercase

from tickyard.audits.sql import rules_sql
from tickyard.market.sql import CONTRACT, PRICE_CENTS
from tickyard.sources.sql import (
    LANDED_CTES,
    TICK_COLUMNS_SQL,
    safe_cast_sql,
    typed_columns_sql,
)

TOTALS = "count(*) AS n_ticks, sum(volume)::BIGINT AS total_volume"


def _previous_weekday_sql(day: str) -> str:
    return f"list_max(list_filter([{day} - 1, {day} - 2, {day} - 3], lambda d: isodow(d) < 6))"


def _feed_id_sql(day: str) -> str:
    """Counts the weekdays one by one, where the jobs use a closed form."""
    anchor = "DATE '2025-03-14'"
    return f"""(5898
        + len(list_filter(range(1, {day} - {anchor} + 1), lambda n: isodow({anchor} + n::INTEGER) < 6))
        - len(list_filter(range(1, {anchor} - {day} + 1), lambda n: isodow({anchor} - n::INTEGER) < 6)))"""


# Common table expressions that lead from the requests to the manifest.
REQUEST_CTES = f"""
parsed AS (
    SELECT *, {_previous_weekday_sql("as_of")} AS cutoff,
           CASE WHEN date_arg <> '' THEN 'date'
                WHEN range_start IS NOT NULL OR range_end IS NOT NULL THEN 'range'
                WHEN today_flag THEN 'today' ELSE 'auto' END AS mode,
           {safe_cast_sql("date_arg", "date")} AS one_day,
           {safe_cast_sql("range_start", "date")} AS low, {safe_cast_sql("range_end", "date")} AS high
    FROM fetch_requests),
checked AS (
    SELECT *, CASE mode
        WHEN 'date' THEN CASE WHEN one_day IS NULL THEN 'invalid_date' WHEN one_day > cutoff THEN 'not_published'
                              WHEN isodow(one_day) > 5 THEN 'weekend' ELSE 'ok' END
        WHEN 'range' THEN CASE WHEN low IS NULL OR high IS NULL THEN 'invalid_date' WHEN low > high THEN 'reversed'
                               WHEN high > cutoff THEN 'clamped' ELSE 'ok' END
        WHEN 'today' THEN 'ok'
        ELSE if(cutoff < DATE '2025-03-14', 'not_published', 'ok') END AS status
    FROM parsed),
resolved AS (
    SELECT *,
        CASE WHEN status IN ('ok', 'clamped') THEN CASE mode WHEN 'date' THEN one_day WHEN 'range' THEN low
            WHEN 'today' THEN cutoff ELSE DATE '2025-03-14' END END AS first_date,
        CASE WHEN status IN ('ok', 'clamped') THEN CASE mode WHEN 'date' THEN one_day
            WHEN 'range' THEN least(high, cutoff) ELSE cutoff END END AS last_date
    FROM checked),
days AS (
    SELECT * FROM (
        SELECT request_id, as_of, list_distinct(file_types) AS file_types,
               first_date + unnest(range(last_date - first_date + 1))::INTEGER AS trade_date
        FROM resolved)
    WHERE isodow(trade_date) < 6),
ids AS (SELECT trade_date, {_feed_id_sql("trade_date")} AS feed_id FROM (SELECT DISTINCT trade_date FROM days)),
items AS (
    SELECT *, 'https://feed.example/history/' || feed_id || '/' || file_type AS url
    FROM (SELECT request_id, as_of, trade_date, unnest(file_types) AS file_type FROM days) JOIN ids USING (trade_date)),
manifest AS (SELECT trade_date, file_type, feed_id, url, count(*) AS n_requests FROM items GROUP BY ALL)
"""

RESOLVED_REQUESTS = f"WITH {REQUEST_CTES} SELECT request_id, mode, status, cutoff, first_date, last_date FROM resolved"

REQUESTED_DAYS = f"""
WITH {REQUEST_CTES}
SELECT request_id, trade_date, (row_number() OVER (PARTITION BY request_id ORDER BY trade_date))::INTEGER AS day_no
FROM days
"""

MANIFEST = f"""
WITH {REQUEST_CTES}
SELECT trade_date, file_type, feed_id, url,
       split(file_type, '.')[1] || strftime(trade_date, '_%Y%m%d.') || split(file_type, '.')[-1] AS file_name,
       n_requests
FROM manifest
"""

FIRST_RESPONSES = f"""
WITH {REQUEST_CTES},
earliest AS (
    SELECT * FROM feed_responses QUALIFY row_number() OVER (PARTITION BY url ORDER BY served_at, response_id) = 1),
answers AS (
    SELECT url, if(response_id IS NULL, 404, http_status) AS code, coalesce(payload, ''::BLOB) AS body,
           CASE WHEN wait_ms > 10000 THEN 'timeout' WHEN code IS NULL THEN 'connection'
                WHEN code BETWEEN 400 AND 599 THEN 'http' END AS failure
    FROM manifest LEFT JOIN earliest USING (url))
SELECT url, failure IS NULL AS ok, if(failure = 'timeout', NULL, code) AS http_status, failure AS error,
       if(ok, octet_length(body), NULL) AS n_bytes, if(ok, sha256(body), NULL) AS sha256
FROM answers
"""

WEEKDAY_TICKS = f"SELECT {TICK_COLUMNS_SQL} FROM ticks WHERE isodow(trade_date) < 6"

PREVIOUS_WEEKDAYS = f"""
SELECT request_id, as_of, {_previous_weekday_sql("as_of")} AS previous_weekday FROM fetch_requests
"""

FEED_CALENDAR = f"""
SELECT trade_date, n_ticks, isodow(trade_date) < 6 AS is_weekday,
       {_previous_weekday_sql("trade_date")} AS previous_weekday, {_feed_id_sql("trade_date")} AS feed_id
FROM (SELECT trade_date, count(*) AS n_ticks FROM ticks WHERE trade_date IS NOT NULL GROUP BY ALL)
"""

TICKS_WITH_FEED_ID = f"SELECT {TICK_COLUMNS_SQL}, feed_id FROM ticks LEFT JOIN ({FEED_CALENDAR}) USING (trade_date)"

STORED_DAYS = """
SELECT trade_date, strftime(trade_date, '%Y%m')::INTEGER AS trade_month, count(*) AS n_ticks,
       count(DISTINCT comm) AS n_comms, sum(volume)::BIGINT AS total_volume
FROM ticks GROUP BY ALL
"""

# Common table expressions up to ``delivered``, the dated ticks of the newest file of each name.
DELIVERY_CTES = f"""
{LANDED_CTES},
newest AS (
    SELECT object_path FROM landed_lines WHERE object_path LIKE '%.csv' GROUP BY object_path
    QUALIFY row_number() OVER (
        PARTITION BY split(object_path, '/')[-1] ORDER BY max(landed_at) DESC, object_path DESC) = 1),
delivered AS (
    SELECT * FROM (SELECT {typed_columns_sql("fields[{}]")} FROM split_lines JOIN newest USING (object_path))
    WHERE trade_date IS NOT NULL)
"""

TOTALS_AFTER_RELOAD = f"""
WITH {DELIVERY_CTES},
reloaded AS (SELECT {TICK_COLUMNS_SQL} FROM ticks ANTI JOIN delivered USING (trade_date) UNION ALL SELECT * FROM delivered)
SELECT trade_date, comm, contract_type, {TOTALS} FROM reloaded GROUP BY ALL
"""

DAYS_AFTER_MERGE = f"""
WITH {LANDED_CTES},
added AS (SELECT {TICK_COLUMNS_SQL} FROM landed EXCEPT ALL SELECT {TICK_COLUMNS_SQL} FROM ticks),
merged AS (SELECT {TICK_COLUMNS_SQL}, false AS is_new FROM ticks UNION ALL SELECT *, true FROM added)
SELECT trade_date, count(*) FILTER (NOT is_new) AS n_before, count(*) FILTER (is_new) AS n_added,
       count(*) AS n_after, sum(volume)::BIGINT AS total_volume
FROM merged GROUP BY ALL
"""

DAYS_AFTER_REPAIR = f"""
WITH counted AS (SELECT {TICK_COLUMNS_SQL}, count(*) AS copies FROM ticks GROUP BY ALL),
days AS (
    SELECT trade_date, sum(copies)::BIGINT AS n_before, count(*) AS n_distinct, list(DISTINCT copies) AS counts,
           sum(copies * volume) AS lots
    FROM counted GROUP BY ALL)
SELECT trade_date, n_before, n_distinct,
       CASE WHEN trade_date IS NULL OR n_distinct < 10 THEN 1 ELSE list_max(list_filter(
           range(1, list_min(counts) + 1), lambda d: list_max(list_transform(counts, lambda c: c % d)) = 0))
       END AS times_loaded,
       n_before // times_loaded AS n_after, (lots // times_loaded)::BIGINT AS total_volume
FROM days
"""

_CODES = ("comm", "contract_type", "mth_code", "msg_code")
_NORMALIZED_CODES = {
    code: f"translate(trim({code}, ' '), '{ascii_lowercase}', '{ascii_uppercase}')"
    for code in _CODES
}

DAYS_AFTER_CLEANING = f"""
WITH mended AS (
    SELECT * REPLACE ({", ".join(f"{value} AS {code}" for code, value in _NORMALIZED_CODES.items())}),
           {" OR ".join(f"{value} <> {code}" for code, value in _NORMALIZED_CODES.items())} AS is_mended
    FROM ticks),
sorted AS (SELECT *, list_count(rules) = 0 AS is_clean FROM ({rules_sql("mended")}))
SELECT d.trade_date, n_before, n_before - n_after AS n_doubled,
       count(*) FILTER (NOT is_clean) // times_loaded AS n_rejected,
       count(*) FILTER (is_clean) // times_loaded AS n_clean,
       count(*) FILTER (is_clean AND is_mended) // times_loaded AS n_mended,
       count(DISTINCT ({CONTRACT})) FILTER (is_clean) AS n_contracts,
       (sum(if(is_clean, volume, 0)) // times_loaded)::BIGINT AS clean_volume
FROM ({DAYS_AFTER_REPAIR}) d JOIN sorted s ON d.trade_date IS NOT DISTINCT FROM s.trade_date
GROUP BY d.trade_date, n_before, n_after, times_loaded
"""

TOTALS_BY_TIER = f"""
SELECT tier, trade_date, comm, contract_type, {TOTALS}, {PRICE_CENTS} AS price_cents
FROM (SELECT 'cold' AS tier, * REPLACE (nullif(comm, '') AS comm, nullif(contract_type, '') AS contract_type)
      FROM ticks WHERE trade_date < DATE '2025-02-12'
      UNION ALL SELECT 'table', * FROM ticks WHERE trade_date IS NULL OR trade_date >= DATE '2025-02-12')
GROUP BY ALL
"""
