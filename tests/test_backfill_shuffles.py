"""Test the shuffle volume of a single backfill batch. All URLs and archives are synthetic."""

from datetime import date, datetime

from tests.support import (
    DAY,
    HEADER,
    LINE,
    make_df,
    record_shuffle_metrics,
    collect_shuffle_metrics,
    session_settings,
    make_zip,
)
from tickyard.operators.joins import prefilter_facts
from tickyard.plans import landing
from tickyard.plans.acquire import AcquireState
from tickyard.plans.load import feed_to_table
from tickyard.sources.archives import Unpacker
from tickyard.sources.catalog import SCHEMAS
from tickyard.sources.feed import FeedUrlConfig, RecordedFeed
from tickyard.sources.tick_table import TickTable


def recorded(spark, responses: list[tuple[str, bytes]]) -> RecordedFeed:
    rows = [
        (response_id, url, datetime(2025, 3, 15), 200, 5, body)
        for response_id, (url, body) in enumerate(responses)
    ]
    return RecordedFeed(make_df(spark, rows, SCHEMAS["feed_responses"]))


def test_fetch_shuffles_only_requested_responses(spark):
    feed = recorded(spark, [(f"u{n}", b"%d" % n) for n in range(2000)])
    responses_df = feed.fetch(
        make_df(
            spark,
            [("u7", 1), ("u7", 1), ("absent", 1), (None, 1)],
            "url string, attempt int",
        ),
        1,
    )
    assert max(collect_shuffle_metrics(responses_df)) <= 4
    assert (
        sorted(responses_df.select("http_status", "body").collect())
        == [(200, b"7")] * 2 + [(404, None)] * 2
    )


def test_prefilter_is_null_safe_and_skipped_above_key_limit(spark):
    facts_df = make_df(spark, [(1,), (2,), (None,)], "key int")
    keys_df = make_df(spark, [(1,), (1,), (None,)], "key int")
    assert [
        prefilter_facts(facts_df, keys_df, limit).count() for limit in (1000, 1)
    ] == [2, 3]


def test_fetch_with_retries_shuffles_each_payload_once(spark):
    first_body = b"a" * 100_000
    last_body = b"b" * 100_000
    requests_df = make_df(
        spark, [("u", attempt) for attempt in (1, 2, 5)], "url string, attempt int"
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        responses_df = recorded(spark, [("u", first_body), ("u", last_body)]).fetch(
            requests_df, max_attempt=5
        )
        assert sum(collect_shuffle_metrics(responses_df, "dataSize")) < 1.1 * len(
            first_body + last_body
        )
    assert dict(responses_df.select("attempt", "body").collect()) == {
        1: first_body,
        2: last_body,
        5: last_body,
    }


def test_landing_shuffles_existing_files_only_on_path_conflict(
    spark, tmp_path, monkeypatch
):
    existing_files_df = make_df(
        spark, [(n, f"{n}.txt") for n in range(2000)], "day int, object_path string"
    )
    body = make_zip(("1.txt", ""), ("1999.txt", ""), ("new.txt", ""))
    archives_df = make_df(
        spark, [(1000, body, "")], "day int, body binary, folder string"
    )
    shuffle_metrics = record_shuffle_metrics(monkeypatch, landing, "materialize")
    landing.land_in_shared_folder(
        archives_df, Unpacker(str(tmp_path), compress=False), ["day"], existing_files_df
    )
    assert max(shuffle_metrics) <= 5
    assert {path.name for path in tmp_path.iterdir()} == {"1.txt", "new.txt"}


def test_feed_to_table_shuffles_only_requested_responses(spark, tmp_path, monkeypatch):
    url_config = FeedUrlConfig("https://feed.example/files", DAY, 1)
    body = make_zip(("a.csv", f"{HEADER}\n{LINE}"))
    feed = recorded(
        spark, [(f"{url_config.base_url}/{n}/T.zip", body) for n in range(2000)]
    )
    request = {
        "request_id": 1,
        "as_of": date(2025, 3, 17),
        "date_arg": str(DAY),
        "file_types": ["T.zip"],
    }
    state = AcquireState(spark, tmp_path / "state")
    table = TickTable(spark, tmp_path / "ticks")
    shuffle_metrics = record_shuffle_metrics(monkeypatch, landing, "materialize_with")
    feed_to_table(
        make_df(spark, [request], SCHEMAS["fetch_requests"]),
        feed,
        url_config,
        tmp_path / "landing",
        state,
        table,
    )
    assert max(shuffle_metrics) == table.read().count() == 1
