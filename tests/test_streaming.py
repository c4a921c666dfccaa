"""Test the streaming jobs with late data, restarts and replayed micro-batches."""

from datetime import datetime
from time import monotonic

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    DAY,
    HEADER,
    LINE,
    assert_same_rows,
    make_df,
    get_physical_plan,
    session_settings,
    make_tick,
    write_files,
    make_zip,
)
from tickyard import storage
from tickyard.market.bars import time_bars
from tickyard.schema import TICK_COLUMNS
from tickyard.sources.catalog import SCHEMAS, read_table
from tickyard.sources.table import Table
from tickyard.sources.tick_table import TickTable
from tickyard.streaming import ingest, live
from tickyard.streaming.runner import stream_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the source directory and runs the query until it has caught up."""

    def run_batch(rows, start_query, table_name="ticks"):
        rows = (
            make_df(spark, rows, SCHEMAS[table_name])
            if isinstance(rows, list)
            else rows
        )
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / "inbox"))
        start_query(
            stream_table(spark, str(tmp_path / "inbox"), table_name)
        ).awaitTermination()

    return run_batch


@pytest.fixture
def deliver_and_crash(deliver, monkeypatch):
    """Like ``deliver``, but inject a failure just before or after the table commit, so Spark replays the batch."""

    def run_failing_batch(rows, start_query, table, committed):
        original_commit = table.commit

        def failing_commit(*args, **kwargs):
            if committed:
                original_commit(*args, **kwargs)
            raise InterruptedError("planted crash")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="planted crash"
        ):
            patch.setattr(table, "commit", failing_commit)
            deliver(rows, start_query)

    return run_failing_batch


@pytest.mark.parametrize("committed", [False, True])
def test_streaming_bars_match_batch_bars_after_crash(
    spark, tmp_path, awkward_dir, deliver, deliver_and_crash, committed
):
    ticks_df = read_table(spark, awkward_dir, "ticks")
    bars = live.LiveBars(spark, tmp_path / "bars")
    first_df, second_df, third_df = ticks_df.randomSplit([1.0, 1.0, 1.0], seed=1)
    deliver(first_df, bars.follow)
    deliver_and_crash(second_df, bars.follow, bars.table, committed)
    deliver(third_df, bars.follow)
    assert_same_rows(bars.read(), time_bars(ticks_df, 300).drop("vwap"))


@pytest.mark.parametrize("committed", [False, True])
def test_late_tick_is_counted_without_overwriting_latest_record(
    spark, tmp_path, deliver, deliver_and_crash, committed
):
    latest = live.LatestQuotes(spark, tmp_path / "latest")
    deliver([make_tick(), make_tick(msg_code="B")], latest.follow)
    deliver_and_crash(
        [make_tick(log_time=90000)], latest.follow, latest.table, committed
    )
    deliver([make_tick(log_time=70000, price=999.0)], latest.follow)
    assert_same_rows(
        latest.read(),
        [make_tick(log_time=90000, n_ticks=3), make_tick(msg_code="B", n_ticks=1)],
    )


def test_late_tick_merges_two_sessions(spark, tmp_path, deliver):
    sessions = live.ActivitySessions(spark, tmp_path / "sessions")
    deliver(
        [make_tick(log_time=time) for time in (80000, 81000, 81501, 86000)],
        sessions.follow,
    )
    assert sessions.read().count() == 3
    deliver([make_tick(log_time=80500)] * 2, sessions.follow)
    deliver([make_tick(comm=None)], sessions.follow)
    assert sorted(sessions.read().collect()) == [
        ("AA", DAY, 80000, 81000, 4),
        ("AA", DAY, 81501, 81501, 1),
    ]


def test_trades_join_quotes_regardless_of_arrival_order(spark, tmp_path, deliver):
    reactions = live.TradeReactions(spark, tmp_path / "reactions")
    quotes = [
        ("B", 83055, 9.0),
        ("B", 83056, 2.0),
        ("B", 83105, 3.0),
        ("A", 83106, 4.0),
    ]
    quotes = [
        make_tick(msg_code=code, log_time=time, price=price)
        for code, time, price in quotes
    ]
    for rows in (
        quotes[:2],
        [make_tick(log_time=83055)] * 2 + [make_tick(log_time=83100), make_tick()],
        quotes[2:],
    ):
        deliver(rows, lambda ticks_df: reactions.follow(ticks_df, ticks_df))
    actual_df = reactions.read().select(
        "log_time", "trade_volume", "n_quotes", "best_bid", "best_ask"
    )
    assert sorted(actual_df.collect()) == [
        (83000, 3, 0, None, None),
        (83055, 6, 2, 3.0, None),
        (83100, 3, 2, 3.0, 4.0),
    ]


def test_late_quote_reprocesses_only_nearby_time_range(spark, tmp_path, deliver):
    reactions = live.TradeReactions(spark, tmp_path / "reactions")
    times = [
        hour * 10000 + minute * 100 + 55
        for hour in range(8, 16)
        for minute in range(60)
    ]
    deliver(
        [make_tick(log_time=time) for time in times],
        lambda ticks_df: reactions.follow(ticks_df, ticks_df),
    )
    late_quote = make_tick(msg_code="B", log_time=100002)
    files_before = reactions.table.head().files
    nearby_df = reactions.table.read_around(
        make_df(spark, [late_quote]), reactions.reach_seconds
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert (
            nearby_df.count() == 30
            and "GreaterThanOrEqual(log_time,95000)" in get_physical_plan(nearby_df)
        )

    deliver([late_quote], lambda ticks_df: reactions.follow(ticks_df, ticks_df))
    files_after = reactions.table.head().files
    assert files_before.keys() < files_after.keys()
    appended_df = reactions.table.read(files_after.keys() - files_before.keys())
    assert sorted(row.log_time for row in appended_df.collect()) == [95955, 100002]
    assert [
        row.log_time for row in reactions.read().filter("n_quotes = 1").collect()
    ] == [95955]
    assert reactions.read().count() == len(times)


def test_redelivered_ticks_are_deduplicated(
    spark, tmp_path, deliver, deliver_and_crash
):
    table = TickTable(spark, tmp_path / "ticks")
    rows = [make_tick(), make_tick(price=float("nan")), dict.fromkeys(TICK_COLUMNS)]

    def start_query(ticks_df):
        return ingest.store_distinct_ticks(ticks_df, table)

    deliver_and_crash(rows * 2, start_query, table, committed=False)
    deliver([*rows, make_tick(volume=4)], start_query)
    assert_same_rows(table.read().select(*TICK_COLUMNS), [*rows, make_tick(volume=4)])


def test_landing_files_are_ingested_exactly_once(spark, tmp_path):
    table = TickTable(spark, tmp_path / "ticks")
    csv_text = f"{HEADER}\n{LINE}\n{LINE}"
    for paths, n_rows in (
        (["landing/a.csv", "landing/old/b.csv"], 2),
        (["landing/c.txt"], 2),
        (["landing/d.csv"], 4),
    ):
        root = write_files(tmp_path / "bucket", dict.fromkeys(paths, csv_text))
        ingest.ingest_landing_files(table, root).awaitTermination()
        assert table.read().count() == n_rows


def test_hidden_files_and_paths_with_special_characters_are_ingested_exactly_once(
    spark, tmp_path
):
    table = TickTable(spark, tmp_path / "ticks", "object_path string")
    expected_paths = []
    for paths in (
        ["landing/_b.csv"],
        ["landing/é 5%+.csv", "landing/.c.csv"],
        [],
        ["landing/_d.csv"],
    ):
        root = write_files(
            tmp_path / "the bucket", dict.fromkeys(paths, f"{HEADER}\n{LINE}")
        )
        ingest.ingest_landing_files(table, root).awaitTermination()
        expected_paths += paths
        assert sorted(row.object_path for row in table.read().collect()) == sorted(
            expected_paths
        )


def test_running_query_ingests_new_files(spark, tmp_path):
    table = TickTable(spark, tmp_path / "ticks")
    (tmp_path / "landing").mkdir()
    query = ingest.ingest_landing_files(
        table, str(tmp_path), interval="200 milliseconds"
    )
    try:
        for n_files, name in enumerate(["a", "b", "_c"], 1):
            storage.write_chunks(
                f"{tmp_path}/landing/{name}.csv", [f"{HEADER}\n{LINE}".encode()]
            )
            deadline = monotonic() + 120
            while (
                TickTable(spark, table.path).head().version < n_files
                and monotonic() < deadline
            ):
                query.awaitTermination(0.1)
            assert table.read().count() == n_files
    finally:
        query.stop()


def test_only_newer_valid_archive_replaces_rows(spark, tmp_path, deliver):
    table = TickTable(spark, tmp_path / "ticks", ingest.SOURCE_URL_DDL)
    rejected_table = Table(spark, tmp_path / "ledger", ingest.REJECTED_RESPONSE_SCHEMA)

    def make_response(response_id, url, n_ticks, status=200):
        archive = make_zip(("a.csv", "\n".join([HEADER] + [LINE] * n_ticks)))
        return response_id, url, datetime(2025, 3, 15, response_id), status, 5, archive

    batches = [
        (
            [
                make_response(3, "a", 3),
                make_response(3, "a", 3),
                make_response(4, "b", 1),
            ],
            {"a": 3, "b": 1},
        ),
        (
            [make_response(1, "a", 9), make_response(5, "a", 9, status=500)],
            {"a": 3, "b": 1},
        ),
        ([make_response(7, "a", 2), make_response(6, "a", 9)], {"a": 2, "b": 1}),
        ([make_response(8, "b", 0)], {"a": 2}),
    ]
    for responses, expected in batches:
        deliver(
            responses,
            lambda stream_df: ingest.ingest_archives(stream_df, table, rejected_table),
            "feed_responses",
        )
        assert dict(table.read().groupBy("url").count().collect()) == expected
    assert rejected_table.read().select("response_id", "error").collect() == [
        (5, "http 500")
    ]


def test_republished_archive_reads_only_affected_dates(spark, tmp_path, deliver):
    table = TickTable(spark, tmp_path / "ticks", ingest.SOURCE_URL_DDL)
    rejected_table = Table(spark, tmp_path / "ledger", ingest.REJECTED_RESPONSE_SCHEMA)

    def publish_archive(response_id, url, line):
        response = (
            response_id,
            url,
            datetime(2025, 5, response_id),
            200,
            5,
            make_zip(("a.csv", f"{HEADER}\n{line}")),
        )
        deliver(
            [response],
            lambda stream_df: ingest.ingest_archives(stream_df, table, rejected_table),
            "feed_responses",
        )

    publish_archive(1, "april", LINE.replace("-03-", "-04-"))
    for name in table.head().files:
        (tmp_path / "ticks" / name).write_text("damaged for the test")
    publish_archive(2, "march", f"{LINE}\nundated")
    publish_archive(3, "march", f"{LINE}0")
    assert [row.volume for row in table.read_days([DAY, None]).collect()] == [30]
