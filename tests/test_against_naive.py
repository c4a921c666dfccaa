"""Compare queries on archives and compressed objects with naive Python reference implementations."""

import csv
import io
import re
from collections import Counter
from datetime import date
from itertools import takewhile

import numpy as np
import pytest

from tests import naive
from tests.support import as_dicts, assert_same_rows, run_sql
from tickyard.audits import queries as audits
from tickyard.plans import queries as plans
from tickyard.plans.sql import REQUEST_CTES
from tickyard.schema import TICK_COLUMNS
from tickyard.sources import queries as sources


@pytest.fixture
def feed(data_dir):
    return naive.ReplayFeed(data_dir)


def query_requested_days(data_dir: str, select_sql: str) -> list[dict]:
    return run_sql(data_dir, f"WITH {REQUEST_CTES} {select_sql}").to_pylist()


def test_zip_explode(spark, data_dir, feed):
    expected = []
    for response in (r for r in feed.responses if r["http_status"] == 200):
        files = naive.unzip(response["payload"])
        row = {"response_id": response["response_id"]}
        if files is None:
            expected.append(
                row
                | {"ok": False, "member_path": None, "n_bytes": None, "sha256": None}
            )
        for path, content in (files or {}).items():
            member = {
                "ok": True,
                "member_path": path,
                "n_bytes": len(content),
                "sha256": naive.sha256(content),
            }
            expected.append(row | member)
    assert_same_rows(sources.zip_explode(spark, data_dir), expected)


def test_zstd_recompress(spark, data_dir, feed):
    expected = [
        {
            "object_path": f"{response['response_id']}/{path}.zst",
            "response_id": response["response_id"],
            "raw_bytes": len(content),
            "sha256": naive.sha256(content),
        }
        for response in feed.responses
        for path, content in (naive.unzip(response["payload"]) or {}).items()
        if response["http_status"] == 200 and path.endswith(".csv")
    ]
    assert_same_rows(
        plans.zstd_recompress(spark, data_dir)
        .filter("packed_bytes > 0")
        .drop("packed_bytes"),
        expected,
    )


def test_object_land(spark, data_dir, feed):
    expected_by_path, archive_counts = {}, Counter()
    for response in feed.responses:
        if (
            response is feed.by_url[response["url"]][0]
            and response["http_status"] == 200
        ):
            for path, content in feed.attempt(response["url"])[1].items():
                archive_counts[path] += 1
                expected_by_path[path] = {
                    "object_path": f"landing/{path}",
                    "response_id": response["response_id"],
                    "n_archives": archive_counts[path],
                    "n_bytes": len(content),
                    "sha256": naive.sha256(content),
                }
    assert_same_rows(plans.object_land(spark, data_dir), expected_by_path.values())


def test_acquire_archives(spark, data_dir, feed):
    items = query_requested_days(
        data_dir, "SELECT url, trade_date, file_type FROM manifest"
    )
    for item in items:
        outcome, files = feed.attempt(item["url"])
        item |= {
            "outcome": outcome,
            "n_files": len(files),
            "n_bytes": sum(map(len, files.values())),
        }
    assert_same_rows(plans.acquire_archives(spark, data_dir), items)


def test_acquire_resume(spark, data_dir, feed):
    items = query_requested_days(data_dir, "SELECT url, trade_date FROM manifest")
    for item in items:
        for attempt, run in enumerate(
            [1, 2] if item["trade_date"] <= date(2025, 3, 20) else [2], 1
        ):
            outcome = feed.attempt(item["url"], attempt)[0]
            item |= {
                "n_attempts": attempt,
                "outcome": outcome,
                "landed_in_run": run if outcome == "landed" else None,
            }
            if outcome == "landed":
                break
    assert_same_rows(plans.acquire_resume(spark, data_dir), items)


def test_acquire_retry_cycle(spark, data_dir, feed):
    items = query_requested_days(data_dir, "SELECT url, trade_date FROM manifest")
    for item in items:
        causes = list(
            takewhile(
                bool, (feed.cause(item["url"], attempt) for attempt in range(1, 6))
            )
        )
        run = [1, 2, 2, 2, 3, None][len(causes)]
        item |= {
            "n_attempts": len(causes) + bool(run),
            "n_ledger_lines": (run or 4) - 1,
            "landed_in_run": run,
        }
        item |= {
            "first_cause": causes[0] if causes else None,
            "last_cause": causes[-1] if causes else None,
        }
    assert_same_rows(plans.acquire_retry_cycle(spark, data_dir), items)


def test_missed_ledger(spark, data_dir, feed):
    expected = [
        item
        | {
            "stage": outcome.removesuffix("_failed"),
            "ledger_line": f"{item['run_date']} - {item['url']}",
        }
        for item in query_requested_days(
            data_dir, "SELECT request_id, url, as_of AS run_date, trade_date FROM items"
        )
        if (outcome := feed.attempt(item["url"])[0]) != "landed"
    ]
    assert_same_rows(
        plans.missed_ledger(spark, data_dir).filter("error != ''").drop("error"),
        expected,
    )


def test_date_status(spark, data_dir, feed):
    items = naive.group_rows(
        query_requested_days(data_dir, "SELECT * FROM items"),
        "request_id",
        "trade_date",
    )
    days = query_requested_days(data_dir, "SELECT request_id, trade_date FROM days")
    for day in days:
        failed = [
            feed.attempt(item["url"])[0] != "landed"
            for item in items[day["request_id"], day["trade_date"]]
        ]
        day |= {"n_files": len(failed), "n_failed": sum(failed), "ok": not any(failed)}
    assert_same_rows(plans.date_status(spark, data_dir), days)


def test_retry_missed_downloads(spark, data_dir, feed):
    entries, expected = [], []
    for line in naive.table(data_dir, "missed_log"):
        match = re.fullmatch(
            r"(....-..-..) - (https://feed\.example/history/(\d{1,5})/[^ /]+)",
            line["line_text"],
        )
        try:
            entries.append(
                {
                    "day": date.fromisoformat(match[1]),
                    "url": match[2],
                    "feed_id": int(match[3]),
                }
            )
        except (TypeError, ValueError):
            continue
    for (url, feed_id), group in naive.group_rows(entries, "url", "feed_id").items():
        n_attempts = next((n for n in (1, 2) if feed.attempt(url, n)[0] == "landed"), 3)
        expected.append(
            {
                "url": url,
                "trade_date": naive.feed_id_to_date(feed_id),
                "n_entries": len(group),
                "last_missed": max(entry["day"] for entry in group),
                "n_attempts": n_attempts,
                "outcome": feed.attempt(url, n_attempts)[0],
            }
        )
    assert_same_rows(plans.retry_missed_downloads(spark, data_dir), expected)


def test_feed_to_table(spark, data_dir, feed):
    archives = (
        feed.attempt(item["url"])[1]
        for item in query_requested_days(data_dir, "SELECT url FROM manifest")
    )
    rows = [row for files in archives for row in naive.read_archive_ticks(files)]
    assert_same_rows(
        plans.feed_to_table(spark, data_dir), naive.totals_by_sort_key(rows)
    )


def test_feed_id_drift(spark, data_dir, feed):
    expected = []
    for response in feed.responses:
        url_match = re.match(
            r"https://feed\.example/history/(\d{1,5})/", response["url"]
        )
        rows = naive.read_archive_ticks(naive.unzip(response["payload"]) or {})
        counts = Counter(row["trade_date"] for row in rows if row["trade_date"])
        if response["http_status"] == 200 and url_match and counts:
            expected_date = naive.feed_id_to_date(int(url_match[1]))
            content_date = max(sorted(counts), key=counts.get)
            expected.append(
                {
                    "response_id": response["response_id"],
                    "feed_id": int(url_match[1]),
                    "expected_date": expected_date,
                    "content_date": content_date,
                    "drift_days": (content_date - expected_date).days,
                    "n_rows": len(rows),
                    "n_expected": counts[expected_date],
                }
            )
    assert_same_rows(audits.feed_id_drift(spark, data_dir), expected)


def test_duplicate_objects(spark, data_dir):
    objects = [
        row | {"content": naive.decompress_zstd(row["payload"])}
        for row in naive.table(data_dir, "packed_objects")
    ]
    objects.sort(key=lambda row: (row["landed_at"], row["object_path"]))
    expected = [
        {
            "object_path": copy["object_path"],
            "keep_path": copies[0]["object_path"],
            "is_redundant": copy is not copies[0],
            "n_copies": len(copies),
            "raw_bytes": len(content),
        }
        for (content,), copies in naive.group_rows(objects, "content").items()
        for copy in copies
        if content is not None and len(copies) > 1
    ]
    assert_same_rows(audits.duplicate_objects(spark, data_dir), expected)


def comparable(values) -> tuple:
    """Normalize tick values or CSV fields to strings, formatting equal floats identically."""
    fields = ["" if value is None else str(value) for value in values]
    return tuple(
        str(np.float32(field)) if i in (4, 7) and field else field
        for i, field in enumerate(fields)
    )


def test_csv_encode_round_trip(spark, data_dir):
    rows = as_dicts(sources.csv_encode(spark, data_dir))
    for row in rows:
        line = row.pop("csv_line")
        [fields] = csv.reader(io.StringIO(line, newline=""), strict=True)
        assert comparable(fields) == comparable(row.values())
        assert line.startswith('"",') == (row["comm"] == "")
    assert_same_rows(rows, naive.table(data_dir, "ticks"))


def test_insert_batches_preserve_rows_per_day(spark, data_dir):
    batches = naive.group_rows(
        as_dicts(sources.insert_batches(spark, data_dir)), "trade_date"
    )
    ticks_by_day = naive.group_rows(naive.table(data_dir, "ticks"), "trade_date")
    assert batches.keys() == ticks_by_day.keys()
    for day, ticks in ticks_by_day.items():
        sizes = [min(500, len(ticks) - start) for start in range(0, len(ticks), 500)]
        assert sorted(
            (batch["batch_no"], batch["n_rows"]) for batch in batches[day]
        ) == list(enumerate(sizes, 1))
        actual_counts = Counter()
        for batch in batches[day]:
            lines = list(csv.reader(io.StringIO(batch["payload"], newline="")))
            assert len(lines) == batch["n_rows"] and not batch["payload"].endswith("\n")
            actual_counts.update(map(comparable, lines))
        assert actual_counts == Counter(
            comparable(row[name] for name in TICK_COLUMNS) for row in ticks
        )
