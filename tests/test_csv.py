"""Test reading and writing tick CSV data across plain files, compressed files and line tables."""

import csv
import io

import pytest
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import (
    HEADER,
    LINE,
    as_dicts,
    assert_same_rows,
    make_df,
    get_partition_sizes,
    session_settings,
    make_tick,
    write_files,
)
from tickyard import storage
from tickyard.functions.csv_text import split_fields
from tickyard.plans import load
from tickyard.schema import TICK_COLUMNS
from tickyard.sources import codecs, csv_files, lines, listing, packed_files
from tickyard.sources.tick_table import TickTable
from tickyard.streaming.ingest import ingest_landing_files

# (deliberately malformed line, columns left null by a permissive read, quarantine reasons)
MALFORMED_CASES = [
    (LINE.replace("83000", "083000"), [], ""),
    (LINE.replace(",T,", ",,"), ["msg_code"], ""),
    (LINE.replace(",T,", ',"",'), ["msg_code"], ""),
    (LINE.replace("AA", '"AA"').replace("-03-", "-3-"), [], ""),
    (LINE.replace(",2025,", ", 2025,"), ["contract_year"], ""),
    (LINE.replace(",0,", ",,"), ["strike"], "null:Strike"),
    (LINE.replace(",2025,", ",20x5,"), ["contract_year"], "bad:Year"),
    (LINE.replace("2025-03-14", "20250314"), ["trade_date"], "bad:Trade_Date"),
    (LINE.replace("03-14", "02-30"), ["trade_date"], "bad:Trade_Date"),
    (LINE[:-1] + "2147483648", ["volume"], "bad:Volume"),
    (LINE + ".0", ["volume"], "bad:Volume"),
    (LINE[:-4], ["msg_code", "volume"], "null:Volume,field_count"),
    (LINE + ",x", [], "field_count"),
]
MALFORMED_FILE = "\r\n".join(
    ["", " \t", HEADER, *(line for line, _, _ in MALFORMED_CASES), "  "]
)


def test_every_reader_keeps_malformed_rows(spark, tmp_path):
    files = {
        "landing/a.csv": MALFORMED_FILE,
        "landing/a.csv.zst": zstandard.compress(MALFORMED_FILE.encode()),
    }
    root = write_files(tmp_path, files)
    expected = [
        make_tick(**dict.fromkeys(null_columns))
        for _, null_columns, _ in MALFORMED_CASES
    ]
    assert_same_rows(csv_files.read_ticks(spark, root).drop("object_path"), expected)
    assert_same_rows(
        packed_files.scan_compressed_files(spark, root).ticks().drop("object_path"),
        expected,
    )
    assert_same_rows(
        lines.parse_landed_ticks(
            csv_files.read_line_table(spark, root, "**/*.csv"), "landing/*"
        ),
        expected,
    )


# A mix of deliberately malformed and valid field values.
EDGE_CASE_FIELDS = (
    '0x1p3,-NaN,NaN,２０２５,2025-003-014,2025-3-4,1f,1e2, 7,7,"7",\f,a\rb,'.split(",")
)


@settings(max_examples=2, deadline=None)
@example(records=[[value] * 10 for value in EDGE_CASE_FIELDS] + [["\f"]])
@given(
    records=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FIELDS), max_size=12),
        min_size=20,
        max_size=40,
    )
)
def test_all_readers_return_same_rows(spark, tmp_path_factory, records):
    csv_lines = [",".join(fields) for fields in records]
    content = "\n".join([HEADER, *csv_lines]).encode()
    files = {"landing/a.csv": content, "landing/a.csv.zst": zstandard.compress(content)}
    root = write_files(tmp_path_factory.mktemp("routes"), files)
    table = TickTable(spark, f"{root}/ticks")
    ingest_landing_files(table, root).awaitTermination()
    expected = as_dicts(
        packed_files.scan_compressed_files(spark, root).ticks().select(*TICK_COLUMNS)
    )
    assert len(expected) == sum(map(bool, csv_lines))
    parsed_df = lines.parse_landed_ticks(
        csv_files.read_line_table(spark, root, "landing/*.csv"), "landing/*"
    )
    for df in (csv_files.read_ticks(spark, root), table.read(), parsed_df):
        assert_same_rows(df.select(*TICK_COLUMNS), expected)


def test_reads_files_spark_treats_as_hidden(spark, tmp_path):
    names = ["landing/a.csv", "landing/_b.csv", "landing/.c.csv"]
    root = write_files(
        tmp_path, dict.fromkeys(names, "\n".join([HEADER, LINE, LINE, LINE]))
    )
    assert (
        csv_files.read_ticks(spark, root).count()
        == csv_files.read_data_lines(spark, root).count()
        == 9
    )
    files = load.scan_report(spark, root).files.collect()
    assert {row.object_path: row.n_rows for row in files} == dict.fromkeys(names, 3)


@given(
    content=st.text("ab\n", max_size=30).map(str.encode),
    size=st.integers(1, 9),
    chunk=st.integers(1, 9),
)
def test_adjacent_byte_ranges_read_each_line_once(
    tmp_path_factory, content, size, chunk
):
    uri = write_files(tmp_path_factory.mktemp("ranges"), {"a": content}) + "/a"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "CHUNK_BYTES", chunk)
        parts = [
            b"".join(storage.read_lines(uri, start, start + size))
            for start in range(0, len(content), size)
        ]
    assert [
        line for part in parts for line in part.splitlines(keepends=True)
    ] == content.splitlines(keepends=True)


def test_validate_lines_preserves_text_and_reports_all_reasons(spark, tmp_path):
    root = write_files(tmp_path, {"landing/a.csv": MALFORMED_FILE})
    validated_df = lines.validate_lines(csv_files.read_data_lines(spark, root))
    assert dict(validated_df.select("line_text", "reasons").collect()) == {
        line: reasons for line, _, reasons in MALFORMED_CASES
    }


def test_custom_date_format(spark, tmp_path):
    text = f"{HEADER}\n{LINE.replace('2025-03-14', '20250314')}\n{LINE}"
    root = write_files(
        tmp_path,
        {"landing/a.csv": text, "landing/a.csv.zst": zstandard.compress(text.encode())},
    )
    uncompressed_df = csv_files.read_ticks(spark, root, date_format="yyyyMMdd")
    for ticks_df in (
        uncompressed_df,
        packed_files.scan_compressed_files(spark, root).ticks(date_format="yyyyMMdd"),
    ):
        assert_same_rows(
            ticks_df.drop("object_path"), [make_tick(), make_tick(trade_date=None)]
        )


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        ("in/*.csv", {"in/a.csv", "in/é 5%+.csv"}),
        ("in/[a-b].{csv,CSV}", {"in/a.csv", "in/b.CSV"}),
        ("in/*/?.csv", {"in/in/a.csv", "in/day=1/c.csv"}),
        ("**/a.csv", {"a.csv", "in/a.csv", "in/in/a.csv"}),
        ("**/é*", {"in/é 5%+.csv"}),
        ("*.csv", {"a.csv"}),
        ("in/*.tsv", set()),
    ],
)
@pytest.mark.parametrize("root_name", ["root", "the root"])
def test_glob_patterns_match_same_files_across_readers(
    spark, tmp_path, root_name, pattern, expected
):
    names = [
        "a.csv",
        "in/a.csv",
        "in/b.CSV",
        "in/é 5%+.csv",
        "in/in/a.csv",
        "in/day=1/c.csv",
    ]
    root = "file://" + write_files(
        tmp_path / root_name, dict.fromkeys(names, f"{HEADER}\n{LINE}")
    )
    paths_df = make_df(spark, [(name,) for name in names], "object_path string")
    for matched_df in (
        csv_files.read_ticks(spark, root, pattern),
        listing.list_objects(spark, root, pattern),
        lines.filter_by_path_pattern(paths_df, pattern),
    ):
        assert {row["object_path"] for row in as_dicts(matched_df)} == expected


def test_multi_split_read_skips_header_once_and_preserves_order(spark, tmp_path):
    csv_lines = [HEADER] + [f"{LINE}{n}" for n in range(2000)]
    root = write_files(tmp_path, {"landing/long.csv": "\n".join(csv_lines)})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        assert csv_files.read_ticks(spark, root).rdd.getNumPartitions() > 5
        assert csv_files.read_ticks(spark, root).count() == 2000
        lines_df = csv_files.read_line_table(spark, root)
    assert [row.line_text for row in lines_df.orderBy("line_no").collect()] == csv_lines


def test_corrupt_objects_are_skipped_and_reported(spark, tmp_path):
    payload = zstandard.compress(
        "\n".join([HEADER] + [f"{LINE}{n}" for n in range(20_000)]).encode()
    )
    files = {
        "landing/whole.csv.zst": payload,
        "landing/cut.csv.zst": payload[:-9],
        "landing/empty.csv.zst": b"",
    }
    scan = packed_files.scan_compressed_files(spark, write_files(tmp_path, files))
    assert {row.object_path for row in scan.damaged().collect()} == {
        "landing/cut.csv.zst",
        "landing/empty.csv.zst",
    }
    assert scan.ticks().groupBy("object_path").count().collect() == [
        ("landing/whole.csv.zst", 20_000)
    ]


def test_large_object_is_parsed_by_multiple_tasks(spark, tmp_path):
    compressed = zstandard.compress("\n".join([HEADER] + [LINE] * 100_000).encode())
    scan = packed_files.scan_compressed_files(
        spark, write_files(tmp_path, {"landing/large.csv.zst": compressed})
    )
    partition_sizes = get_partition_sizes(scan.data_lines())
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 60_000


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.lists(st.text(' ,"a\\é$', max_size=5), min_size=1, max_size=12),
        min_size=1,
        max_size=40,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = make_df(
        spark, [(line,) for line in buffer.getvalue().splitlines()], "line string"
    )
    assert [
        row[0] for row in lines_df.select(split_fields(col("line"))).collect()
    ] == records


@given(st.lists(st.lists(st.binary(max_size=6000), max_size=3), min_size=1, max_size=3))
def test_codec_round_trips_frames_and_detects_truncation(frames):
    compressed = b"".join(
        chunk for chunks in frames for chunk in codecs.compress(chunks)
    )
    assert b"".join(codecs.decompress([compressed[:7], compressed[7:]])) == b"".join(
        map(b"".join, frames)
    )
    with pytest.raises(codecs.CorruptObjectError):
        list(codecs.decompress([compressed[:-1]]))


@given(
    st.lists(st.text(" \té,a", max_size=6), max_size=12),
    st.sampled_from(["\n", "\r\n"]),
    st.integers(1, 20),
)
def test_data_blocks_contain_lines_after_header_for_any_block_size(
    csv_lines, line_end, block_bytes
):
    blocks = codecs.iter_data_blocks([line_end.join(csv_lines).encode()], block_bytes)
    actual = [
        line for block in blocks for line in block.split("\n") if line.strip(" \t")
    ]
    assert actual == [line for line in csv_lines if line.strip(" \t")][1:]
