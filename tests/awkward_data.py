"""Generate a small synthetic dataset with many ties, nulls, hot keys and corrupt records."""

import math
import random
import zipfile
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import zstandard
from pyspark.sql.pandas.types import to_arrow_schema

from tests.support import HEADER, LINE, make_tick, make_zip
from tickyard.schema import TICK_COLUMNS, TICK_SCHEMA

URL = "https://feed.example/history"
NOON = datetime(2025, 4, 1, 12)
DAYS = [date(2025, 2, 17) + timedelta(days=n) for n in range(44)]
COMMS = ["AA", "BB", "CC", "FLAT", "Ａ", "\U0001d400"]

EDGE_CASE_VALUES = {
    "comm": ["", " AA", "aa", "#A", 'A"A', "\N{BOM}AA"],
    "contract_type": ["f", "SP"],
    "mth_code": ["FG", "a|b"],
    "contract_year": [-1],
    "strike": [math.nan, -0.0, math.inf],
    "trade_date": [date(1970, 1, 1), date(1969, 12, 28)],
    "log_time": [-1, 240000, 86000, 83060, 0, 235959],
    "price": [math.nan, math.inf, 0.0, -0.125, 0.125, 1e9, 1e-4, 950.0],
    "msg_code": ["t", "T ", "T,late", 'X "void"', "two\nlines", "cr\r\nlf", "", "\\"],
    "volume": [0, -3, 2**31 - 1, 500, 1700],
}

EDGE_CASE_LINES = [
    LINE,
    LINE,
    HEADER,
    "",
    " \t",
    ",,,,,,,,,",
    "x",
    "#A,F,H,2025,0,2025-03-14,83000,101.25,T,3",
    " AA ,F,H, 2025,0,2025-3-4,083000,1e2, ,+3",
    'AA,F,H,2025,0,2025-03-14,83000,NaN,"",3',
    '"A,A","F",H,"2025",.5,2025-03-14,83000,5.,"X ""void""",3',
    'AA,F,H,2025,0,2025-03-14,83000,101.25,"""",3',
    "AA,F,H,20x5,n/a,20250314,08:30:00,1.2.3,T,3.0",
    "AA,F,H,2025,,2025-02-30,83000,-,T,2147483648",
    "AA,F,H,2025, ,14/03/2025,83000,nan,\\,-2147483648",
    "訂,F,H,2025,0,2025-04-02,83000,167772.17",
    "BB,F,H,2025,0,2025-04-02,83000,16777217,T,3,",
    "BB,F,H,2025,0,2025-04-02,83000,0.12345678,T,3,floor",
]


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = []
    base_prices = dict.fromkeys(COMMS, 100.0)
    for day in DAYS:
        market_return = rng.gauss(0, 0.02)
        for comm in COMMS:
            base_prices[comm] *= math.exp(
                (market_return if comm < "CC" else 0) + rng.gauss(0, 0.008)
            )
            for _ in range(rng.choice([0, 20, 20, 40, 40, 60])):
                contract_type = rng.choice("FFFFFCP")
                second_of_day = rng.choice(
                    [30000, 30295, 30600, 32395, 50000, 86380]
                ) + rng.randrange(12)
                price = (
                    base_prices[comm] + rng.randrange(-2, 3) / 4
                    if contract_type == "F"
                    else rng.uniform(1, 12)
                )
                row = make_tick(
                    comm=comm,
                    contract_type=contract_type,
                    mth_code=rng.choice("HHJM"),
                    strike=(
                        0.0
                        if contract_type == "F"
                        else rng.choice([90.0, 100.0, 110.0])
                    ),
                    trade_date=day,
                    log_time=second_of_day // 3600 * 10000
                    + second_of_day // 60 % 60 * 100
                    + second_of_day % 60,
                    price=50.0 if comm == "FLAT" else round(price * 4) / 4,
                    msg_code=rng.choice("TTBA"),
                    volume=rng.choice([1, 2, 50, 125]),
                )
                if comm == "CC" and rng.random() < 0.3:
                    column = rng.choice(TICK_COLUMNS)
                    row[column] = rng.choice([None, *EDGE_CASE_VALUES[column]])
                rows += (
                    [row]
                    * rng.choice([1, 1, 1, 2])
                    * {DAYS[3]: 2, DAYS[9]: 3}.get(day, 1)
                )
    rows += [
        make_tick(**{column: value})
        for column, values in EDGE_CASE_VALUES.items()
        for value in values
        if value != 1e9
    ]
    rows += [dict.fromkeys(TICK_COLUMNS)] * 2 + [make_tick(volume=7)] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _generate_landed_lines(rng: random.Random) -> list[tuple]:
    files = {
        "landing/a.csv": [HEADER, *EDGE_CASE_LINES],
        "landing/late é 100% a+b.csv": ["", "  ", HEADER, *EDGE_CASE_LINES[:9]],
        "landing/no_header.csv": EDGE_CASE_LINES,
        "landing/marked.csv": ["\N{BOM}" + LINE, LINE],
        "landing/header_only.csv": [HEADER],
        "landing/blank.csv": ["", "\t"],
        "landing/spaced.csv": ["\N{BOM}" + HEADER.lower().replace(",", ", "), LINE],
        "landing/swapped.CSV": [
            HEADER.replace("Price,Msg_Code,Volume", "Volume,Msg_Code,Price"),
            LINE,
        ],
        "landing/narrow.csv": ['"Price",Venue,Comm,price', "1.5,X,AA,2.5", "7"],
        "landing/note.txt": ["a note", LINE],
        "landing/resent/a.csv": [HEADER, *reversed(EDGE_CASE_LINES)],
        "landing/v=2/a.csv": [HEADER, LINE, *EDGE_CASE_LINES[4:], "new"],
        "landing/resent/header_only.csv": [HEADER, LINE],
    }
    rows = [
        (path, NOON + timedelta(hours=path.count("/")), 3 * index - 4, text)
        for path, lines in files.items()
        for index, text in enumerate(lines)
    ]
    rng.shuffle(rows)
    return rows


def _generate_compressed_objects() -> list[tuple]:
    data = "\n".join([HEADER, *EDGE_CASE_LINES]).encode()
    compressed = zstandard.compress(data)
    objects = {
        "landing/a.csv.zst": compressed,
        "landing/_copy é.csv.zst": zstandard.compress(data, 19),
        "landing/frames.csv.zst": zstandard.compress(data[:100])
        + zstandard.compress(data[100:]),
        "landing/crlf.csv.zst": zstandard.compress(
            b"\r\n \r\n\xef\xbb\xbf" + data.replace(b"\n", b"\r\n") + b"\r\n"
        ),
        "landing/header.csv.zst": zstandard.compress(HEADER.encode()),
        "landing/nothing.csv.zst": zstandard.compress(b""),
        "landing/cut.csv.zst": compressed[:-5],
        "landing/second_cut.csv.zst": compressed + compressed[:9],
        "landing/junk.csv.zst": compressed + b"junk",
        "landing/empty.csv.zst": b"",
        "landing/old/a.csv.zst": compressed,
        "landing/note.txt.zst": zstandard.compress(b""),
    }
    return [
        (path, NOON - timedelta(hours=len(path) % 3), payload)
        for path, payload in objects.items()
    ]


def _generate_feed_responses(rng: random.Random) -> list[tuple]:
    text = "\r\n".join([HEADER, *EDGE_CASE_LINES])
    stored_zip = make_zip(("a.csv", text), compression=zipfile.ZIP_STORED)
    payloads = [
        make_zip(("a.csv", text)),
        make_zip(
            ("a.csv", "x"),
            ("./a.csv", f"{HEADER}\n{LINE}\n"),
            ("../up.csv", text),
            ("..", "lost"),
        ),
        make_zip(
            ("notes/", ""),
            ("notes/né.txt", "hello"),
            ("/_deep/./.b.csv", text),
            ("empty.csv", ""),
        ),
        make_zip(
            ("inner.zip", stored_zip),
            ("upper.CSV", text),
            ("packed.csv.zst", zstandard.compress(text.encode())),
        ),
        make_zip(),
        stored_zip.replace(b"101.25", b"101.26", 1),
        stored_zip[:-30],
        b"<html>closed</html>",
        None,
    ]
    urls = [
        f"{URL}/{feed_id}/{name}"
        for feed_id in range(5893, 5906)
        for name in ("T.zip", "a.tar.gz", "plain")
    ]
    urls += [f"{URL}/123456/T.zip", "https://elsewhere.example/5898/T.zip"]
    return [
        (
            response_id,
            urls[0] if response_id % 3 == 0 else rng.choice(urls),
            NOON + timedelta(minutes=rng.randrange(3)),
            rng.choice([200] * 12 + [None, 304, 404, 599]),
            rng.choice([None, 5, 5, 20, 80, 10000, 10001]),
            rng.choice(payloads + payloads[:4]),
        )
        for response_id in range(150)
    ]


def _generate_fetch_requests(rng: random.Random) -> list[tuple]:
    valid_dates = [
        "2025-03-07",
        "2025-3-15",
        "2025-03-16",
        "2025-03-21",
        "2025-03-24",
        "9999-12-31",
    ]
    date_args = valid_dates * 3 + [
        "",
        "2025-02-30",
        "2025-03-14 ",
        "2025-03-14\n",
        "2025-03",
        "20250314",
    ]
    file_types = [
        None,
        [],
        [None],
        ["T.zip"],
        ["T.zip", "T.zip", None, "plain"],
        ["a.tar.gz", "t.zip", "", "../x"],
    ]
    rows = []
    for request_id in range(120):
        as_of = date(2025, 3, 13) + timedelta(days=rng.randrange(14))
        date_arg = rng.choice(date_args) if rng.random() < 0.3 else None
        bounds = (
            (rng.choice(date_args), rng.choice([None, *date_args]))
            if rng.random() < 0.6
            else (None, None)
        )
        rows.append(
            (
                request_id,
                as_of,
                date_arg,
                *bounds,
                rng.random() < 0.4,
                rng.random() < 0.4,
                rng.choice(file_types),
            )
        )
    return rows


def _generate_missed_log() -> list[tuple]:
    entries = [f"2025-03-{20 + n % 5} - {URL}/{5890 + n % 17}/T.zip" for n in range(40)]
    entries += [
        f"2025-03-20 - {URL}/{n}/plain" for n in ("0", "05898", *range(5893, 5906))
    ]
    malformed = [
        "",
        "2025-03",
        f"2025-02-30 - {URL}/5898/T.zip",
        f"2025-3-4 - {URL}/5898/T.zip",
        entries[0] * 2,
    ]
    malformed += [
        f"2025-03-20 - {URL}/123456/T.zip",
        f"2025-03-20 - {URL}/5898/",
        entries[0] + " ",
    ]
    return [(line,) for line in entries + malformed]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    """Write all edge-case tables to ``data_dir`` as Parquet."""
    rng = random.Random(seed)
    string = pa.string()
    int32 = pa.int32()
    int64 = pa.int64()
    date32 = pa.date32()
    timestamp = pa.timestamp("us")

    def write(name: str, rows: list[tuple], **column_types: pa.DataType) -> None:
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in rows], pa.schema(column_types)
        )
        pq.write_table(table, data_dir / f"{name}.parquet")

    pq.write_table(
        pa.Table.from_pylist(_generate_ticks(rng), to_arrow_schema(TICK_SCHEMA)),
        data_dir / "ticks.parquet",
    )
    write(
        "landed_lines",
        _generate_landed_lines(rng),
        object_path=string,
        landed_at=timestamp,
        line_no=int64,
        line_text=string,
    )
    write(
        "packed_objects",
        _generate_compressed_objects(),
        object_path=string,
        landed_at=timestamp,
        payload=pa.binary(),
    )
    response_types = {"http_status": int32, "wait_ms": int32, "payload": pa.binary()}
    write(
        "feed_responses",
        _generate_feed_responses(rng),
        response_id=int64,
        url=string,
        served_at=timestamp,
        **response_types,
    )
    request_types = {"date_arg": string, "range_start": string, "range_end": string}
    request_types |= {
        "today_flag": pa.bool_(),
        "auto_flag": pa.bool_(),
        "file_types": pa.list_(string),
    }
    write(
        "fetch_requests",
        _generate_fetch_requests(rng),
        request_id=int64,
        as_of=date32,
        **request_types,
    )
    write("missed_log", _generate_missed_log(), line_text=string)

    commodities = [
        ("AA", "metal", 0.25, 10.0),
        ("BB", None, 0.5, None),
        ("CC", "unknown", 0.0, 2.0),
    ]
    commodities += [(comm, "farm", 0.25, 1.0) for comm in (*COMMS[3:], "IDLE")]
    write(
        "commodities",
        commodities,
        comm=string,
        sector=string,
        tick_size=pa.float64(),
        multiplier=pa.float64(),
    )
    expiry_by_month = {
        "H": date(2025, 3, 20),
        "J": date(2025, 6, 20),
        "M": date(2025, 6, 20),
    }
    expiries = [
        (comm, code, 2025, expiry)
        for comm in COMMS[:4]
        for code, expiry in expiry_by_month.items()
    ]
    write(
        "expiries",
        expiries[:-1],
        comm=string,
        mth_code=string,
        contract_year=int32,
        expiry_date=date32,
    )
    write(
        "holidays",
        [(date(2025, 3, 4), "Kite Day"), (date(2025, 3, 8), None)],
        holiday_date=date32,
        holiday_name=string,
    )
