"""Test that audits detect injected faults and that side outputs contain the affected rows."""

from datetime import date, datetime
from itertools import product

import zstandard

from tests.support import (
    HEADER,
    LINE,
    assert_same_rows,
    make_df,
    session_settings,
    make_tick,
    write_files,
)
from tickyard.audits.deliveries import measure_float_precision_loss, diff_redeliveries
from tickyard.audits.landing import audit_folder, compute_delivery_delays
from tickyard.audits.ticks import find_intraday_outages, find_rule_violations
from tickyard.market.prices import price_spikes
from tickyard.sources.catalog import SCHEMAS, read_tables


def make_line_table(spark, files: dict[str, list[str]]):
    """Build a line table for files landed an hour apart, prepending a header to each file's lines."""
    rows = [
        (path, datetime(2025, 3, 15, hour), line_no, text)
        for hour, (path, lines) in enumerate(files.items())
        for line_no, text in enumerate([HEADER, *lines])
    ]
    return make_df(spark, rows, SCHEMAS["landed_lines"])


def test_detects_outages_and_ignores_overnight_break(spark):
    outages = {11: (80100, 240000), 12: (100100, 102900), 13: (0, 90000)}
    times = [
        hour * 10000 + minute * 100 for hour, minute in product(range(8, 18), range(60))
    ]
    rows = [
        make_tick(comm=f"C{comm_id}", trade_date=date(2025, 3, day), log_time=time)
        for comm_id, day, time in product(range(12), range(10, 15), times)
        if not (day in outages and outages[day][0] <= time < outages[day][1])
    ]
    actual = find_intraday_outages(make_df(spark, rows)).orderBy("trade_date").collect()
    assert [
        (row.trade_date.day, row.start_time, row.end_time, row.is_outage)
        for row in actual
    ] == [
        (11, 80001, 235959, True),
        (12, 100001, 102859, True),
        (13, 0, 85959, True),
    ]


def test_audit_folder_assigns_first_matching_verdict_per_file(spark, tmp_path):
    def compress_text(text: str) -> bytes:
        return zstandard.compress(text.encode())

    files = {
        "_a.csv": (f"{HEADER}\n{LINE}\n{LINE}1\n", ("clean", "ok", 2, 0, None)),
        "b/a.CSV.ZST": (
            compress_text(f"\ufeff{HEADER}\r\n{LINE}\r\n \r\n{LINE}1"),
            ("copy", "ok", 2, 0, "_a.csv"),
        ),
        "c.csv": (f"{HEADER}\n{LINE}1\n{LINE}\n", ("clean", "ok", 2, 0, None)),
        "d.csv": (
            f"{HEADER},Extra\n{LINE}\n{LINE}1",
            ("bad_header", "changed", 2, 0, "_a.csv"),
        ),
        "e.csv.zst": (
            compress_text(f"{HEADER}\n{LINE}")[:-3],
            ("damaged", None, None, None, None),
        ),
        "f.csv": ("", ("empty", "no_header", 0, 0, None)),
        "g.csv.zst": (compress_text(HEADER), ("empty", "ok", 0, 0, None)),
        "h.csv": (f"\n{HEADER}\n{LINE}\n{HEADER}", ("bad_lines", "ok", 2, 1, None)),
    }
    root = write_files(
        tmp_path,
        {name: content for name, (content, _) in files.items()}
        | {"note.txt": "skipped"},
    )
    actual = {row[0]: row[1:] for row in audit_folder(spark, root).collect()}
    assert actual == {name: expected for name, (_, expected) in files.items()}


def test_delivery_delays_match_known_values(spark):
    cases = {
        "a/T_20250308.csv": (
            datetime(2025, 3, 8, 23, 59, 59, 999_999),
            (-1, 0, "early", False),
        ),
        "b/T_20250308.csv": (
            datetime(2025, 3, 10, 0, 0, 0, 900_000),
            (86_400, 0, "on_time", True),
        ),
        "c_1/U_2_20250308.csv.zst": (
            datetime(2025, 3, 10, 0, 0, 1),
            (86_401, 1, "late", False),
        ),
        "T_20250230.csv": (datetime(2025, 3, 1), (None, None, "undated", False)),
        "T_20250308": (datetime(2025, 3, 1), (None, None, "undated", False)),
    }
    rows = [(path, False, landed_at) for path, (landed_at, _) in cases.items()]
    # Daylight saving time starts on 9 March in New York and must not shorten the computed delay.
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        delays_df = compute_delivery_delays(
            make_df(
                spark,
                rows,
                "object_path string, packed boolean, landed_at timestamp_ntz",
            )
        )
        assert {row[0]: row[3:] for row in delays_df.collect()} == {
            path: row for path, (_, row) in cases.items()
        }


def test_redelivery_diff_writes_changed_lines(spark, tmp_path):
    lines_df = make_line_table(
        spark,
        {
            "z/a.csv": ["kept", "twice", "twice", "gone"],
            "a.csv": ["new", "twice", "", "kept"],
        },
    )
    assert diff_redeliveries(lines_df, f"{tmp_path}/changes").collect() == [
        ("a.csv", "z/a.csv", 2, 1, 2, False)
    ]
    changes_df = spark.read.parquet(f"{tmp_path}/changes").drop("object_path")
    assert sorted(changes_df.collect()) == [
        ("gone", 0, 1),
        ("new", 1, 0),
        ("twice", 0, 1),
    ]


def test_precision_loss_is_exact_beyond_double_precision(spark):
    lines_df = make_line_table(
        spark,
        {"a.csv": ["AA,,,,,,,68719476736.00000001", "AA,,,,,,,101.25", "BB,,,,,,,0.1"]},
    )
    assert sorted(measure_float_precision_loss(lines_df).collect()) == [
        ("AA", 2, 1, 1e-8),
        ("BB", 1, 0, None),
    ]


def test_invalid_ticks_list_all_violated_rules(spark, awkward_dir):
    invalid_ticks = [
        make_tick(price=101.375, volume=0, broken_rules=["bad_volume", "off_grid"]),
        make_tick(trade_date=date(2025, 3, 22), broken_rules=["closed_day", "expired"]),
        make_tick(comm=None, log_time=None, broken_rules=["null_field"]),
        make_tick(
            comm="aa",
            mth_code="HJ",
            log_time=86000,
            broken_rules=["unlisted", "bad_code", "bad_time"],
        ),
    ]
    reference_dfs = read_tables(
        spark, awkward_dir, "commodities", "expiries", "holidays"
    )
    assert_same_rows(
        find_rule_violations(
            make_df(spark, [make_tick(), *invalid_ticks]), *reference_dfs
        ),
        invalid_ticks,
    )


def test_price_spikes_output_preserves_duplicates(spark, tmp_path):
    ticks_df = make_df(spark, [make_tick()] * 5 + [make_tick(price=1012.5)] * 2)
    [summary] = price_spikes(ticks_df, f"{tmp_path}/spikes").collect()
    assert (summary.n_trades, summary.n_spikes, summary.clean_high) == (7, 2, 101.25)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/spikes"),
        [make_tick(price=1012.5, median=101.25)] * 2,
    )
