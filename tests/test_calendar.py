"""Test weekday arithmetic, feed IDs and download request resolution."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import make_df
from tickyard.functions.weekdays import is_weekday, previous_weekday
from tickyard.plans import manifest
from tickyard.sources.catalog import RECORDED_ADDRESS, SCHEMAS
from tickyard.sources.feed import FeedUrlConfig

ONE_DAY = timedelta(days=1)
DAYS = [
    start + n * ONE_DAY
    for start in (date(1969, 12, 1), date(2025, 2, 1))
    for n in range(90)
]

# (as-of day, request arguments, expected status, expected requested days). All days are in March 2025.
REQUEST_CASES = [
    (21, {"date_arg": "2025-03-14"}, "ok", [14]),
    (21, {"date_arg": "2025-03-15"}, "weekend", []),
    (21, {"date_arg": "2025-03-21"}, "not_published", []),
    (17, {"date_arg": "2025-03-15"}, "not_published", []),
    (21, {"date_arg": "2025-3-4", "range_start": "x", "today_flag": True}, "ok", [4]),
    (21, {"date_arg": "2025-02-30"}, "invalid_date", []),
    (21, {"range_start": "2025-03-14"}, "invalid_date", []),
    (
        21,
        {"range_start": "2025-03-14", "range_end": "2025-03-20"},
        "ok",
        [14, 17, 18, 19, 20],
    ),
    (21, {"range_start": "2025-03-15", "range_end": "2025-03-16"}, "ok", []),
    (
        21,
        {"range_start": "2025-03-18", "range_end": "2025-03-31"},
        "clamped",
        [18, 19, 20],
    ),
    (21, {"range_start": "2025-03-20", "range_end": "2025-03-14"}, "reversed", []),
    (21, {"range_start": "2025-03-24", "range_end": "2025-03-28"}, "clamped", []),
    (17, {"date_arg": "", "today_flag": True, "auto_flag": True}, "ok", [14]),
    (21, {}, "ok", [14, 17, 18, 19, 20]),
    (14, {}, "not_published", []),
    (15, {"auto_flag": True}, "ok", [14]),
]


def test_weekdays(spark):
    days_df = make_df(spark, [(day,) for day in DAYS], "day date")
    for day, weekday, previous in days_df.select(
        "day", is_weekday("day"), previous_weekday("day")
    ).collect():
        assert weekday == np.is_busday(day)
        assert previous == np.busday_offset(day - ONE_DAY, 0, roll="backward")


@pytest.mark.parametrize(
    "anchor", [date(2025, 3, 10) + n * ONE_DAY for n in range(7)], ids=str
)
def test_feed_ids_count_weekdays_from_any_anchor(spark, anchor):
    url_config = FeedUrlConfig("https://feed.example", anchor, 5898)
    feed_id = url_config.feed_id(col("day"))
    days_df = make_df(spark, [(day,) for day in DAYS], "day date")
    for day, actual_id, round_trip_date in days_df.select(
        "day", feed_id, url_config.trade_date(feed_id)
    ).collect():
        offset = (
            np.busday_count(anchor + ONE_DAY, day + ONE_DAY)
            if day >= anchor
            else -np.busday_count(day, anchor)
        )
        assert actual_id == 5898 + offset
        assert round_trip_date == day or not np.is_busday(day)


def test_requests_resolve_and_expand(spark):
    rows = [
        {"request_id": n, "as_of": date(2025, 3, case[0])} | case[1]
        for n, case in enumerate(REQUEST_CASES)
    ]
    requests_df = make_df(spark, rows, SCHEMAS["fetch_requests"])
    statuses = dict(
        manifest.resolve_requests(requests_df, RECORDED_ADDRESS)
        .select("request_id", "status")
        .collect()
    )
    days = (
        manifest.requested_days(requests_df, RECORDED_ADDRESS)
        .orderBy("day_no")
        .collect()
    )
    for i, (_, _, status, expected_days) in enumerate(REQUEST_CASES):
        assert (
            statuses[i],
            [row.trade_date.day for row in days if row.request_id == i],
        ) == (status, expected_days)


def test_manifest_deduplicates_archives(spark):
    file_types = ["T.zip", "a.tar.gz", "plain", "plain", None]
    request = {"as_of": date(2025, 3, 17), "today_flag": True, "file_types": file_types}
    requests_df = make_df(
        spark,
        [request | {"request_id": n} for n in range(3)],
        SCHEMAS["fetch_requests"],
    )
    manifest_df = manifest.build_manifest(requests_df, RECORDED_ADDRESS).select(
        "url", "file_name", "n_requests"
    )
    assert sorted(manifest_df.collect()) == [
        ("https://feed.example/history/5898/T.zip", "T_20250314.zip", 3),
        ("https://feed.example/history/5898/a.tar.gz", "a_20250314.gz", 3),
        ("https://feed.example/history/5898/plain", "plain_20250314.plain", 3),
    ]
