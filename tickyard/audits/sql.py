"""DuckDB SQL reference queries used to independently verify the audit results."""

from tickyard.market.sql import SECOND, VALID_TIME, seconds_to_hhmmss_sql
from tickyard.schema import REQUIRED_COLUMNS, TICK_SCHEMA
from tickyard.sources.sql import (
    LANDED_CTES,
    STANDARD_HEADER_SQL,
    TICK_COLUMNS_SQL,
    split_fields_sql,
)

SCHEMA_VIOLATIONS = f"WITH {LANDED_CTES} SELECT object_path, line_text, reasons FROM checked_lines WHERE reasons <> ''"

HEADER_DRIFT = f"""
WITH {LANDED_CTES},
named AS (
    SELECT object_path, {STANDARD_HEADER_SQL} AS expected, coalesce(list_transform(
        {split_fields_sql("regexp_replace(line_text, '^' || chr(65279), '')")}, lambda n: lower(trim(n, ' '))), []) AS names
    FROM (SELECT DISTINCT object_path FROM landed_lines WHERE lower(object_path) LIKE '%.csv')
    LEFT JOIN (SELECT * FROM filled_lines WHERE place = 1) USING (object_path)),
compared AS (SELECT *, list_filter(expected, lambda n: NOT list_contains(names, n)) AS absent FROM named)
SELECT object_path,
       CASE WHEN len(absent) = 10 THEN 'no_header' WHEN names = expected THEN 'ok'
            WHEN len(absent) = 0 AND len(names) = 10 THEN 'reordered' ELSE 'changed' END AS status,
       len(names)::INTEGER AS n_fields, coalesce(array_to_string(absent, ','), '') AS missing_names,
       len(list_filter(names, lambda n: NOT list_contains(expected, n)))::INTEGER AS n_unknown
FROM compared
"""

REDELIVERY_CHANGES = f"""
WITH {LANDED_CTES},
pairs AS (
    SELECT object_path, lag(object_path) OVER (
        PARTITION BY split(object_path, '/')[-1] ORDER BY max(landed_at), object_path) AS previous_path
    FROM landed_lines WHERE object_path LIKE '%.csv' GROUP BY object_path QUALIFY previous_path IS NOT NULL),
counted AS (SELECT object_path AS path, line_text, count(*) AS n FROM filled_lines WHERE place > 1 GROUP BY ALL),
sized AS (
    SELECT *,
        (SELECT coalesce(sum(least(a.n, b.n)), 0) FROM counted a JOIN counted b USING (line_text)
         WHERE a.path = previous_path AND b.path = object_path)::BIGINT AS n_kept,
        (SELECT coalesce(sum(n), 0) FROM counted WHERE path = object_path)::BIGINT AS n_now,
        (SELECT coalesce(sum(n), 0) FROM counted WHERE path = previous_path)::BIGINT AS n_before
    FROM pairs)
SELECT object_path, previous_path, n_kept, n_now - n_kept AS n_added, n_before - n_kept AS n_removed,
       n_added = 0 AND n_removed = 0 AS identical
FROM sized
"""

RECONCILED_DAYS = f"""
WITH {LANDED_CTES},
common AS (SELECT {TICK_COLUMNS_SQL} FROM landed INTERSECT ALL SELECT {TICK_COLUMNS_SQL} FROM ticks),
days AS (
    SELECT trade_date, count(*) AS n_landed,
           (SELECT count(*) FROM ticks t WHERE t.trade_date = l.trade_date) AS n_stored,
           (SELECT count(*) FROM common c WHERE c.trade_date = l.trade_date) AS n_matched
    FROM landed l WHERE trade_date IS NOT NULL GROUP BY trade_date)
SELECT *, n_landed - n_matched AS n_missing, n_stored - n_matched AS n_surplus,
       CASE WHEN n_stored = 0 THEN 'not_loaded' WHEN n_missing = 0 AND n_surplus = 0 THEN 'equal'
            WHEN n_surplus = 0 THEN 'partial' WHEN n_missing = 0 THEN 'surplus' ELSE 'different' END AS status
FROM days
"""

FLOAT_PRECISION_LOSS = rf"""
WITH {LANDED_CTES},
prices AS (
    SELECT fields[1] AS comm, abs(try_cast(fields[8] AS DOUBLE) - try_cast(fields[8] AS FLOAT)::DOUBLE) AS miss,
           miss > 0.499 * pow(10, -length(split_part(fields[8], '.', 2))) AS lossy
    FROM plain_lines WHERE fields[1] <> '' AND regexp_full_match(fields[8], '\d{{1,12}}(\.\d{{1,8}})?'))
SELECT comm, count(*) AS n_prices, count(*) FILTER (lossy) AS n_lossy, max(miss) FILTER (lossy) AS max_error
FROM prices GROUP BY ALL
"""

FEED_AVAILABILITY = r"""
WITH checked AS (
    SELECT *, try_cast(regexp_extract(url, '^https://feed\.example/history/(\d{1,5})/', 1) AS BIGINT) AS feed_id,
           coalesce(http_status NOT BETWEEN 400 AND 599, false) AND coalesce(wait_ms, 0) <= 10000 AS good,
           row_number() OVER (PARTITION BY url ORDER BY served_at, response_id) AS turn
    FROM feed_responses)
SELECT feed_id, count(*) AS n_responses, count(DISTINCT url) AS n_urls,
       count(*) FILTER (good AND turn = 1) AS n_first_ok,
       count(DISTINCT url) FILTER (good) - count(*) FILTER (good AND turn = 1) AS n_recovered,
       count(DISTINCT url) - count(DISTINCT url) FILTER (good) AS n_lost, median(wait_ms::DOUBLE) AS median_wait_ms
FROM checked GROUP BY feed_id
"""

COVERAGE_GAPS = """
WITH calendar AS (
    SELECT trade_date, row_number() OVER (ORDER BY trade_date) AS day_no
    FROM (SELECT unnest(generate_series(DATE '2024-12-23', DATE '2025-04-11', INTERVAL 1 DAY))::DATE AS trade_date)
    WHERE isodow(trade_date) < 6 AND trade_date NOT IN (SELECT holiday_date FROM holidays)),
missed AS (
    SELECT comm, trade_date, day_no - row_number() OVER (PARTITION BY comm ORDER BY trade_date) AS run
    FROM (SELECT * FROM commodities, calendar) ANTI JOIN ticks USING (comm, trade_date))
SELECT comm, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*)::INTEGER AS n_days
FROM missed GROUP BY comm, run
"""

INTRADAY_OUTAGES = f"""
WITH timed AS (SELECT trade_date, comm, {SECOND} AS sec FROM ticks WHERE isodow(trade_date) < 6 AND {VALID_TIME}),
days AS (SELECT trade_date, count(*) AS n_day_ticks, count(*) OVER () AS n_days FROM timed GROUP BY trade_date),
usual AS (
    SELECT count(DISTINCT (trade_date, comm)) AS activity, min(sec) AS opens, max(sec) AS closes
    FROM timed GROUP BY sec // 900),
marks AS (SELECT trade_date, sec FROM timed UNION SELECT trade_date, unnest([-1, 86400]) FROM days),
silent AS (
    SELECT trade_date, sec + 1 AS since, lead(sec) OVER (PARTITION BY trade_date ORDER BY sec) - 1 AS until
    FROM marks QUALIFY until - since >= 899)
SELECT trade_date, {seconds_to_hhmmss_sql("since")} AS start_time, {seconds_to_hhmmss_sql("until")} AS end_time, n_day_ticks,
       round(sum(activity * (least(until, closes) - greatest(since, opens) + 1) / (closes - opens + 1)) / n_days, 9)
           AS expected_activity,
       expected_activity >= 12 AS is_outage
FROM silent JOIN days USING (trade_date) JOIN usual ON opens <= until AND closes >= since
GROUP BY trade_date, since, until, n_day_ticks, n_days
"""

DELIVERY_DELAYS = """
WITH files AS (
    SELECT object_path, packed, max(landed_at) AS arrived, split(object_path, '/')[-1] AS name
    FROM (SELECT object_path, landed_at, false AS packed FROM landed_lines
          UNION ALL SELECT object_path, landed_at, true FROM packed_objects)
    GROUP BY object_path, packed),
dated AS (
    SELECT *, split(split(name, '_')[-1], '.') AS ending,
           CASE WHEN contains(name, '_') AND len(ending) > 1 AND regexp_full_match(ending[1], '[0-9]{8}')
                THEN try_strptime(ending[1], '%Y%m%d')::DATE END AS trade_date
    FROM files)
SELECT object_path, packed, trade_date,
       date_diff('second', (trade_date + 1)::TIMESTAMP, date_trunc('second', arrived)) AS delay_seconds,
       if(delay_seconds < 86400, 0, delay_seconds - 86400) AS overdue_seconds,
       CASE WHEN trade_date IS NULL THEN 'undated' WHEN delay_seconds < 0 THEN 'early'
            WHEN overdue_seconds > 0 THEN 'late' ELSE 'on_time' END AS status,
       arrived > min(arrived) OVER (PARTITION BY name) AS is_redelivery
FROM dated
"""

COUNT_ANOMALIES = """
WITH compared AS (
    SELECT *, CASE WHEN count(*) OVER earlier >= 5 THEN median(n_ticks::DOUBLE) OVER earlier END AS baseline
    FROM (SELECT comm, trade_date, count(*) AS n_ticks FROM ticks
          WHERE comm IS NOT NULL AND isodow(trade_date) < 6 GROUP BY ALL)
    WINDOW earlier AS (PARTITION BY comm ORDER BY trade_date ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING))
SELECT *, n_ticks / baseline AS ratio,
       CASE WHEN ratio IS NULL THEN 'unknown' WHEN ratio < 0.5 THEN 'low' WHEN ratio > 1.75 THEN 'high'
            ELSE 'normal' END AS verdict
FROM compared
"""


def _profile_sql(column_name: str, type_name: str) -> str:
    numeric_sql = (
        "if(isnan(cell::DOUBLE), NULL, cell::DOUBLE)"
        if type_name in ("int", "float")
        else "NULL::DOUBLE"
    )
    length_sql = "length(cell)" if type_name == "string" else "NULL"
    return f"""
    SELECT trade_month, '{column_name}' AS column_name, sum(n)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS n_null, count(cell) AS n_distinct,
           coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
           min({numeric_sql}) AS min_value, max({numeric_sql}) AS max_value, max({length_sql})::INTEGER AS max_length
    FROM (SELECT strftime(trade_date, '%Y%m')::INTEGER AS trade_month, {column_name} AS cell, count(*) AS n
          FROM ticks GROUP BY ALL)
    GROUP BY trade_month
    """


COLUMN_PROFILE = "UNION ALL".join(
    _profile_sql(field.name, field.dataType.simpleString()) for field in TICK_SCHEMA
)


def rules_sql(relation: str) -> str:
    """Build SQL that adds a ``rules`` list to ticks, holding each rule's name if violated and null otherwise."""
    return f"""
    SELECT checked.*, [
        CASE WHEN {" OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)} THEN 'null_field' END,
        CASE WHEN comm IS NOT NULL AND tick_size IS NULL THEN 'unlisted' END,
        CASE WHEN contract_type NOT IN ('F', 'C', 'P') OR NOT regexp_full_match(mth_code, '[FGHJKMNQUVXZ]')
             THEN 'bad_code' END,
        CASE WHEN isodow(trade_date) > 5 OR holiday_date IS NOT NULL THEN 'closed_day' END,
        CASE WHEN NOT ({VALID_TIME}) THEN 'bad_time' END,
        CASE WHEN NOT (isfinite(price) AND price > 0) THEN 'bad_price' END,
        CASE WHEN volume <= 0 THEN 'bad_volume' END,
        CASE WHEN isfinite(price) AND price > 0 AND tick_size > 0
              AND least(price::DOUBLE % tick_size, tick_size - price::DOUBLE % tick_size) > price::DOUBLE / 1e6
             THEN 'off_grid' END,
        CASE WHEN trade_date > expiry_date THEN 'expired' END] AS rules
    FROM {relation} AS checked LEFT JOIN commodities USING (comm) LEFT JOIN expiries USING (comm, mth_code, contract_year)
    LEFT JOIN holidays ON trade_date = holiday_date
    """


VIOLATIONS_BY_DAY = f"""
SELECT trade_date, rule_name, count(*) AS n_ticks
FROM (SELECT trade_date, unnest(rules) AS rule_name FROM ({rules_sql("ticks")}))
WHERE rule_name IS NOT NULL GROUP BY ALL
"""
