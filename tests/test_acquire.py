"""Test downloading and landing archives with a mock HTTP feed. All URLs and archives are synthetic."""

import re
import zipfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
import requests
import zstandard
from pyspark.sql.functions import array, lit

from tests.support import HEADER, LINE, make_df, get_physical_plan, make_zip
from tickyard.plans import landing
from tickyard.plans.acquire import AcquireState, LandingLayout, acquire
from tickyard.plans.load import feed_to_table
from tickyard.plans.retry import retry_missed
from tickyard.sources.archives import explode_archives
from tickyard.sources.catalog import SCHEMAS
from tickyard.sources.feed import FeedUrlConfig, HttpFeed
from tickyard.sources.tick_table import TickTable

ADDRESS = FeedUrlConfig("https://feed.example/files", date(2025, 3, 3), 1)
CSV_CONTENT = f"{HEADER}\r\n{LINE}\r\n".encode()
RESPONSES_BY_FEED_ID = {
    1: make_zip(("day1.csv", CSV_CONTENT), ("notes/", ""), ("notes/info.txt", "first")),
    2: 404,
    3: requests.ReadTimeout(),
    4: requests.ConnectionError(),
    5: b"<html>closed today</html>",
    6: make_zip(),
    7: make_zip(("../../outside.csv", CSV_CONTENT), ("/notes/./info.txt", "last")),
}


def make_mock_feed(tmp_path: Path, responses: dict) -> HttpFeed:
    """Create an HttpFeed that serves ``responses`` by feed ID and logs each request to a file."""

    def get(url: str, timeout: float):
        feed_id = int(url.split("/")[-2])
        with open(tmp_path / "calls", "a") as call_log:
            call_log.write(f"{feed_id},{timeout}\n")
        response = responses[feed_id]
        if isinstance(response, Exception):
            raise response
        return SimpleNamespace(
            status_code=response if isinstance(response, int) else 200, content=response
        )

    return HttpFeed(connections=3, get=get)


def read_recorded_calls(tmp_path: Path) -> list[str]:
    return sorted((tmp_path / "calls").read_text().split())


def read_stored_files(root: Path) -> dict[str, bytes]:
    return {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


@pytest.fixture
def wanted(spark):
    defaults = {"as_of": date(2025, 3, 12), "file_types": ["T.zip"]}
    valid_requests = [{}, {"range_start": "2025-03-06", "range_end": "2025-04-01"}]
    invalid_requests = [{"date_arg": "2025-03-08"}, {"date_arg": "x"}]
    rows = [
        defaults | {"request_id": n} | row
        for n, row in enumerate(valid_requests + invalid_requests)
    ]
    return make_df(spark, rows, SCHEMAS["fetch_requests"])


def test_fetches_each_archive_once_and_isolates_failures(spark, tmp_path, wanted):
    state = AcquireState(spark, tmp_path / "state")
    layout = LandingLayout(str(tmp_path / "bucket" / "deep" / "landing"))
    success_by_date = acquire(
        wanted, make_mock_feed(tmp_path, RESPONSES_BY_FEED_ID), ADDRESS, layout, state
    )

    assert read_recorded_calls(tmp_path) == [
        f"{feed_id},10" for feed_id in RESPONSES_BY_FEED_ID
    ]
    assert [day.day for day, ok in success_by_date.items() if ok] == [3, 10, 11]
    assert [day.day for day, ok in success_by_date.items() if not ok] == [4, 5, 6, 7]
    files = read_stored_files(tmp_path / "bucket")
    assert files.pop("deep/landing/notes/info.txt") == b"last"
    decompressed = {
        name: zstandard.decompress(content, 1000) for name, content in files.items()
    }
    assert decompressed == {
        "deep/landing/day1.csv.zst": CSV_CONTENT,
        "deep/landing/outside.csv.zst": CSV_CONTENT,
    }
    ledger = state.ledger().orderBy("trade_date").collect()
    assert [(row.stage, row.error.split(":")[0]) for row in ledger] == [
        ("fetch", "http 404"),
        ("fetch", "timeout"),
        ("fetch", "connection"),
        ("unzip", "BadZipFile"),
    ]
    assert ledger[0].ledger_line == "2025-03-12 - https://feed.example/files/2/T.zip"


def test_write_failure_affects_only_its_archive(spark, tmp_path, wanted):
    (tmp_path / "landing" / "day1.csv").mkdir(parents=True)
    state = AcquireState(spark, tmp_path / "state")
    layout = LandingLayout(str(tmp_path / "landing"), compress=False)
    acquire(
        wanted, make_mock_feed(tmp_path, RESPONSES_BY_FEED_ID), ADDRESS, layout, state
    )
    outcomes = {
        row.trade_date.day: row.outcome for row in state.latest_attempts().collect()
    }
    assert (outcomes[3], outcomes[11]) == ("land_failed", "landed")
    assert read_stored_files(tmp_path / "landing") == {
        "outside.csv": CSV_CONTENT,
        "notes/info.txt": b"last",
    }


def test_failed_archive_does_not_overwrite_earlier_file(spark, tmp_path, wanted):
    bad_archive = make_zip(
        ("own.txt", "written"), ("n" * 300, "name too long"), ("x.csv", "late")
    )
    responses = dict.fromkeys(RESPONSES_BY_FEED_ID, 404) | {
        1: make_zip(("x.csv", "early")),
        2: bad_archive,
        3: bad_archive,
    }
    state = AcquireState(spark, tmp_path / "state")
    layout = LandingLayout(str(tmp_path / "landing"), compress=False)
    acquire(wanted, make_mock_feed(tmp_path, responses), ADDRESS, layout, state)
    outcomes = {
        row.trade_date.day: row.outcome for row in state.latest_attempts().collect()
    }
    assert [outcomes[day] for day in (3, 4, 5)] == [
        "landed",
        "land_failed",
        "land_failed",
    ]
    assert read_stored_files(tmp_path / "landing") == {
        "own.txt": b"written",
        "x.csv": b"early",
    }


def test_retry_from_state_ledger_preserves_newer_files_and_is_idempotent(
    spark, tmp_path, wanted
):
    state = AcquireState(spark, tmp_path / "state")
    layout = LandingLayout(str(tmp_path / "landing"), compress=False)
    wanted = wanted.withColumn("file_types", array(lit("odd name.zip")))
    ok_responses = {
        n: make_zip(("x.csv", f"day {n}"), (f"{n}.txt", ""))
        for n in RESPONSES_BY_FEED_ID
    }
    errors = {
        1: requests.exceptions.SSLError("bad certificate"),
        2: requests.ConnectionError("no such host"),
    }
    acquire(
        wanted, make_mock_feed(tmp_path, ok_responses | errors), ADDRESS, layout, state
    )
    assert sorted(row.error for row in state.ledger().collect()) == [
        "connection: ConnectionError: no such host",
        "connection: SSLError: bad certificate",
    ]
    for run in range(2):
        retry_missed(
            state.missed_lines(),
            make_mock_feed(tmp_path, ok_responses),
            ADDRESS,
            layout,
            state,
            f"{tmp_path}/torn{run}",
        )
    assert acquire(wanted, make_mock_feed(tmp_path, {}), ADDRESS, layout, state) == {}
    assert "".join(call[0] for call in read_recorded_calls(tmp_path)) == "112234567"
    assert read_stored_files(tmp_path / "landing") == {"x.csv": b"day 7"} | {
        f"{n}.txt": b"" for n in RESPONSES_BY_FEED_ID
    }


@pytest.mark.parametrize("apart", [False, True])
def test_response_bodies_are_never_shuffled(
    spark, tmp_path, wanted, monkeypatch, apart
):
    plans = []
    materialize_with = landing.materialize_with

    def spy_materialize_with(df, **metrics):
        plans.append(get_physical_plan(df))
        return materialize_with(df, **metrics)

    monkeypatch.setattr(landing, "materialize_with", spy_materialize_with)
    layout = LandingLayout(str(tmp_path / "landing"), apart)
    acquire(
        wanted,
        make_mock_feed(tmp_path, RESPONSES_BY_FEED_ID),
        ADDRESS,
        layout,
        AcquireState(spark, tmp_path / "state"),
    )
    [plan] = plans
    *_, source = re.finditer(r"(?:MapInArrow|FileScan).*body#", plan)
    assert (
        "Exchange" not in plan[: source.start()]
        and source[0].startswith("MapInArrow") == apart
    )


def test_feed_to_table_resumes_without_reprocessing(spark, tmp_path, wanted):
    recovered = RESPONSES_BY_FEED_ID | {3: RESPONSES_BY_FEED_ID[1]}
    for responses, n_new in ((RESPONSES_BY_FEED_ID, 2), (recovered, 1), (recovered, 0)):
        state = AcquireState(spark, tmp_path / "state")
        table = TickTable(spark, tmp_path / "ticks")
        _, report = feed_to_table(
            wanted,
            make_mock_feed(tmp_path, responses),
            ADDRESS,
            tmp_path / "landing",
            state,
            table,
        )
        assert report.n_rows == n_new
    assert table.read().count() == 3
    assert (
        "".join(call[0] for call in read_recorded_calls(tmp_path)) == "12223344455567"
    )
    assert state.ledger().count() == 4 + 3 + 3
    assert {"1_T.zip/day1.csv.zst", "3_T.zip/day1.csv.zst"} < read_stored_files(
        tmp_path / "landing"
    ).keys()


def test_interrupted_backfill_preserves_committed_batches(spark, tmp_path, wanted):
    state = AcquireState(spark, tmp_path / "state")
    layout = LandingLayout(str(tmp_path / "landing"))
    ok_responses = dict.fromkeys(RESPONSES_BY_FEED_ID, RESPONSES_BY_FEED_ID[1])
    with pytest.raises(Exception, match="planted crash"):
        failing_feed = make_mock_feed(
            tmp_path, ok_responses | {7: RuntimeError("planted crash")}
        )
        acquire(wanted, failing_feed, ADDRESS, layout, state, archives_per_commit=3)
    assert acquire(
        wanted, make_mock_feed(tmp_path, ok_responses), ADDRESS, layout, state
    ) == {date(2025, 3, 11): True}
    assert (
        "".join(call[0] for call in read_recorded_calls(tmp_path)).rstrip("7")
        == "123456"
    )
    assert (
        state.latest_attempts().filter("outcome = 'landed' AND attempt = 1").count()
        == 7
    )


def test_invalid_requests_download_nothing(spark, tmp_path, wanted):
    state = AcquireState(spark, tmp_path / "state")
    table = TickTable(spark, tmp_path / "ticks")
    invalid_df = wanted.filter("date_arg IS NOT NULL")
    success_by_date, report = feed_to_table(
        invalid_df,
        make_mock_feed(tmp_path, {}),
        ADDRESS,
        tmp_path / "landing",
        state,
        table,
    )
    assert (success_by_date, report.n_rows, table.read().count()) == ({}, 0, 0)


def test_retry_lands_available_archives_and_records_failures(spark, tmp_path):
    entries = [
        f"2025-03-12 - {ADDRESS.base_url}/{feed_id}/T.zip" for feed_id in (1, 1, 2)
    ]
    lines_df = make_df(
        spark, [(line,) for line in (*entries, "torn li")], "line_text string"
    )
    state = AcquireState(spark, tmp_path / "state")
    layout = LandingLayout(str(tmp_path / "landing"))
    retry_missed(
        lines_df,
        make_mock_feed(tmp_path, RESPONSES_BY_FEED_ID),
        ADDRESS,
        layout,
        state,
        str(tmp_path / "unreadable"),
    )
    assert "".join(call[0] for call in read_recorded_calls(tmp_path)) == "1222"
    assert read_stored_files(tmp_path / "landing").keys() == {
        "day1.csv.zst",
        "notes/info.txt",
    }
    assert [row.ledger_line for row in state.ledger().collect()] == entries[2:]
    assert spark.read.parquet(str(tmp_path / "unreadable")).collect() == [("torn li",)]


def test_truncated_archive_is_not_mistaken_for_its_nested_archive(spark):
    outer_zip = make_zip(
        ("inner.zip", RESPONSES_BY_FEED_ID[1]),
        ("more.csv", CSV_CONTENT),
        compression=zipfile.ZIP_STORED,
    )
    archives_df = make_df(
        spark, [(1, outer_zip[: outer_zip.index(b"more.csv")])], "id int, body binary"
    )
    assert explode_archives(archives_df, ["id"]).collect() == [
        (1, None, False, None, None)
    ]
