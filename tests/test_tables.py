"""Tests for the tick table's storage layout and its load and maintenance jobs."""

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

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
)
from tickyard import storage
from tickyard.plans import load, maintain
from tickyard.plans.retention import ColdStore
from tickyard.schema import SORT_KEY, TICK_COLUMNS
from tickyard.sources.catalog import read_table
from tickyard.sources.listing import list_objects
from tickyard.sources.packed_files import COMPRESSED_FILE_PATTERN
from tickyard.sources.table import CommitConflictError, Table
from tickyard.sources.tick_table import TickTable

NEXT_DAY = DAY + timedelta(days=3)
APRIL = date(2025, 4, 1)


@pytest.fixture
def table(spark, tmp_path):
    return TickTable(spark, tmp_path / "ticks")


def read_table_ticks(table: TickTable):
    return table.read().select(*TICK_COLUMNS)


def assert_files_partitioned_and_sorted(table: TickTable) -> None:
    for month, files in table.files_by_month().items():
        for name in files:
            rows = (
                pq.ParquetFile(f"{table.path}/{name}").read(list(SORT_KEY)).to_pylist()
            )
            sort_keys = [
                [(row[column] is not None, row[column] or "") for column in SORT_KEY]
                for row in rows
            ]
            assert sort_keys == sorted(sort_keys)
            assert {
                row["trade_date"] and int(f"{row['trade_date']:%Y%m}") for row in rows
            } == {month}


def inject_commit_failure(monkeypatch, table: Table, after: int = 0) -> None:
    """Fail the job between writing and committing its files, once ``after`` commits have succeeded."""
    original_commit = table.commit
    start_version = table.head().version

    def failing_commit(*args, **kwargs):
        if table.head().version >= start_version + after:
            raise InterruptedError
        original_commit(*args, **kwargs)

    monkeypatch.setattr(table, "commit", failing_commit)


def test_append_preserves_rows_and_writes_sorted_monthly_partitions(
    spark, data_dir, table
):
    ticks_df = read_table(spark, data_dir, "ticks")
    table.append(ticks_df)
    assert_same_rows(read_table_ticks(table), ticks_df)
    assert_files_partitioned_and_sorted(table)


def test_read_days_prunes_other_month_partitions(spark, table):
    table.append(
        make_df(
            spark,
            [
                make_tick(),
                make_tick(trade_date=NEXT_DAY),
                make_tick(trade_date=APRIL),
                make_tick(trade_date=None),
            ],
        )
    )
    for name in table.files_by_month()[202504]:
        with open(f"{table.path}/{name}", "r+b") as file:
            file.truncate(10)
    assert table.read_days([DAY]).count() == 1
    assert table.read_days([DAY, None]).count() == 2
    assert all("=202503/" in name for name in table.read_days([DAY]).inputFiles())
    assert "EqualTo(trade_date" in get_physical_plan(table.read_days([DAY]))


def test_append_distributes_identical_rows_across_tasks(spark, table):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        table.append(make_df(spark, [make_tick()] * 1000).repartition(8))
    assert len(table.head().files) > 1 and table.read().count() == 1000


def test_replace_days_rewrites_only_affected_files_and_is_idempotent(
    spark, table, tmp_path
):
    table.append(
        make_df(
            spark,
            [make_tick(trade_date=DAY - timedelta(days=1)), make_tick(trade_date=None)],
        )
    )
    unaffected_files = set(table.head().files)
    table.append(
        make_df(spark, [make_tick(), make_tick(), make_tick(trade_date=NEXT_DAY)])
    )
    incoming_rows = [make_tick(volume=9), make_tick(trade_date=APRIL)]
    for run in range(2):
        undated_path = str(tmp_path / f"undated{run}")
        maintain.replace_days(
            table,
            make_df(spark, [*incoming_rows, make_tick(trade_date=None, volume=5)]),
            undated_path,
        )
        retained_rows = [
            make_tick(trade_date=day)
            for day in (DAY - timedelta(days=1), None, NEXT_DAY)
        ]
        assert_same_rows(read_table_ticks(table), retained_rows + incoming_rows)
        assert_same_rows(
            spark.read.parquet(undated_path), [make_tick(trade_date=None, volume=5)]
        )
    assert unaffected_files < table.head().files.keys()


def test_merge_keeps_max_duplicate_count_and_is_idempotent(spark, table):
    edge_case_tick = make_tick(price=float("nan"), trade_date=None, comm=None)
    table.append(make_df(spark, [make_tick()] * 3 + [edge_case_tick]))
    incoming_df = make_df(
        spark, [make_tick()] * 2 + [edge_case_tick] * 2 + [make_tick(volume=9)]
    )
    assert [maintain.merge_new(table, incoming_df).count() for _ in range(2)] == [2, 0]
    assert_same_rows(
        read_table_ticks(table),
        [make_tick()] * 3 + [edge_case_tick] * 2 + [make_tick(volume=9)],
    )


def test_repair_preserves_legitimate_duplicates_and_is_idempotent(
    spark, table, tmp_path
):
    single_load_rows = [make_tick(volume=n) for n in range(10)] + [make_tick(volume=0)]
    ambiguous_duplicates = [make_tick(trade_date=NEXT_DAY)] * 2
    maintain.repair_double_loads(
        make_df(spark, single_load_rows * 3 + ambiguous_duplicates), table
    )
    rerun_table = TickTable(spark, tmp_path / "again")
    maintain.repair_double_loads(table.read(), rerun_table)
    for repaired_table in (table, rerun_table):
        assert_same_rows(
            read_table_ticks(repaired_table), single_load_rows + ambiguous_duplicates
        )


def test_compaction_is_atomic_and_preserves_rows(spark, table, monkeypatch):
    rows = [
        make_tick(comm=comm, trade_date=day)
        for comm in "CAB"
        for day in (NEXT_DAY, DAY, APRIL, None)
    ]
    for _ in range(3):
        table.append(make_df(spark, rows))
    initial_snapshot = table.head()
    snapshot_df = read_table_ticks(table)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, table)
        maintain.compact(table)
    assert table.head() == initial_snapshot and len(table.unused_files()) == 3

    for _ in range(2):
        maintain.compact(table)
        assert (table.head().version, len(table.head().files)) == (
            initial_snapshot.version + 1,
            3,
        )
    assert_same_rows(read_table_ticks(table), rows * 3)
    assert_same_rows(snapshot_df, rows * 3)
    assert_files_partitioned_and_sorted(table)


def test_compaction_splits_single_key_partition_into_target_size_files(spark, table):
    single_key_df = make_df(spark, [make_tick()]).withColumn(
        "volume", explode(sequence(lit(1), lit(120_000)))
    )
    table.commit(
        table.write(
            table.in_file_order(
                single_key_df.withColumn("log_time", F.hash("volume")).repartition(30)
            )
        )
    )
    target_bytes = sum(table.head().files.values()) // 4 + 1
    maintain.compact(table, target_bytes)
    assert [
        0.6 < size / target_bytes < 1.3 for size in table.head().files.values()
    ] == [True] * 4
    assert (
        table.read().select("volume").distinct().count()
        == table.read().count()
        == 120_000
    )


def test_replacing_already_removed_files_fails(spark, table):
    table.append(make_df(spark, [make_tick()]))
    files = table.head().files
    table.append(make_df(spark, [make_tick(volume=1)]), replaces=files)
    with pytest.raises(RuntimeError, match="another job"):
        table.append(make_df(spark, [make_tick(volume=2)]), replaces=files)


def test_concurrent_appends_both_commit(spark, table, monkeypatch):
    concurrent_writer = TickTable(spark, table.path)
    original_create_once = storage.create_once

    def create_after_concurrent_commit(uri, content):
        monkeypatch.undo()
        concurrent_writer.append(make_df(spark, [make_tick()] * 5))
        return original_create_once(uri, content)

    monkeypatch.setattr(storage, "create_once", create_after_concurrent_commit)
    table.append(make_df(spark, [make_tick()] * 10))
    assert TickTable(spark, table.path).read().count() == 15


def test_commit_based_on_stale_receipts_raises_conflict(spark, table):
    receipts_df = make_df(
        spark, [("a.csv.zst", None)], "object_path string, error string"
    )
    assert load.loaded_objects(table).isEmpty()
    TickTable(spark, table.path).commit({}, receipts=receipts_df)
    with pytest.raises(CommitConflictError):
        table.commit({}, receipts=receipts_df)


def test_commit_size_is_independent_of_table_size(spark, table):
    for i in range(250):
        table.commit(
            {f"write={i:03}/a": 1, f"write={i:03}/b": 1}, [f"write={i - 1:03}/b"][:i]
        )
    commit_sizes = storage.list_files(f"{table.path}/_commits")
    assert commit_sizes[max(commit_sizes)] == commit_sizes[sorted(commit_sizes)[1]]
    assert (
        TickTable(spark, table.path).head() == table.head()
        and len(table.head().files) == 251
    )


def test_interrupted_move_to_cold_storage_causes_no_loss_or_duplicates(
    spark, table, tmp_path, monkeypatch
):
    old_rows = [
        make_tick(),
        make_tick(msg_code='a,"b"'),
        make_tick(trade_date=date(1970, 1, 1)),
    ]
    retained_rows = [make_tick(trade_date=day) for day in (NEXT_DAY, APRIL, None)]
    for _ in range(2):
        table.append(make_df(spark, old_rows + retained_rows))
    cold_store = ColdStore(table, str(tmp_path / "cold"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, table)
        cold_store.move_days_before(NEXT_DAY)
    assert (table.read().count(), cold_store.read().count()) == (12, 0)

    maintain.compact(table)
    april_files = table.files_by_month()[202504]
    assert [cold_store.move_days_before(NEXT_DAY) for _ in range(2)] == [6, 0]
    assert_same_rows(cold_store.read().drop("object_path"), old_rows * 2)
    assert_same_rows(read_table_ticks(table), retained_rows * 2)
    assert table.files_by_month()[202504] == april_files
    assert (cold_store.move_days_before(APRIL), cold_store.read().count()) == (2, 8)


def test_rows_are_retained_when_cold_storage_verification_fails(
    spark, table, tmp_path, monkeypatch
):
    table.append(make_df(spark, [make_tick()]))
    cold_store = ColdStore(table, str(tmp_path / "cold"))
    original_write = cold_store._write
    monkeypatch.setattr(
        cold_store,
        "_write",
        lambda *args: original_write(*args).withColumn("sha256", lit("other")),
    )
    with pytest.raises(OSError, match="0 of 1 rows"):
        cold_store.move_days_before(APRIL)
    assert table.read().count() == 1


def test_reopened_table_enforces_stored_schema(spark, tmp_path):
    ticks_df = make_df(spark, [make_tick()])
    TickTable(spark, tmp_path, "url string").append(
        ticks_df.withColumn("url", lit("a"))
    )
    reopened_table = TickTable(spark, tmp_path)
    reopened_table.append(ticks_df.withColumn("price", col("price").cast("double")))
    maintain.compact(reopened_table)
    assert_same_rows(
        reopened_table.read().drop("trade_month"),
        [make_tick(url="a"), make_tick(url=None)],
    )
    with pytest.raises(ValueError, match="other columns"):
        Table(spark, tmp_path, "comm string").append(ticks_df)


def test_receipts_are_compacted_without_loss(spark, table):
    for number in range(35):
        table.commit({}, receipts=make_df(spark, [(number,)], "number int"))
    assert len(table.head().receipts) < 10
    assert sorted(row.number for row in table.receipts("number int").collect()) == list(
        range(35)
    )


@pytest.fixture
def landing_root(tmp_path):
    csv_text = "\n".join([HEADER, LINE, LINE, "broken,line"])
    files = {
        f"landing/{i}.csv.zst": zstandard.compress(csv_text.encode()) for i in range(12)
    }
    return write_files(
        tmp_path / "bucket",
        files | {"landing/bad.csv.zst": b"junk", "landing/plain.csv": csv_text},
    )


def test_resumed_load_ingests_each_object_exactly_once(
    spark, tmp_path, landing_root, monkeypatch
):
    table = TickTable(spark, tmp_path / "ticks", load.SOURCE_PATH)
    objects_df = list_objects(spark, landing_root, COMPRESSED_FILE_PATTERN)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_commit_failure(patch, table, after=1)
        load.load_new_objects(table, objects_df, bytes_per_commit=800)
    n_committed = table.read().count()
    assert 0 < n_committed < 36 and table.unused_files()
    assert [load.load_new_objects(table, objects_df).n_rows for _ in range(2)] == [
        36 - n_committed,
        0,
    ]
    actual = sorted(
        (row.status, row.n_ticks) for row in load.object_totals(table).collect()
    )
    assert actual == [("damaged", 0)] + [("loaded", 3)] * 12


def test_load_reports_row_counts_and_corrupt_files(spark, table, landing_root):
    assert load.load_table(table, landing_root) == load.LoadReport(
        n_rows=36, n_damaged=1
    )
    assert load.load_table(table, landing_root, "landing/*.csv") == load.LoadReport(
        n_rows=3
    )
    assert (
        load.loaded_objects(table).filter("error IS NOT NULL").first().object_path
        == "landing/bad.csv.zst"
    )
    report = load.scan_report(spark, landing_root)
    assert (report.n_rows, report.n_partitions, report.files.first().n_incomplete) == (
        3,
        1,
        1,
    )


@pytest.mark.parametrize(
    ("pattern", "n_files"), [("landing/*.csv", 1), (COMPRESSED_FILE_PATTERN, 12)]
)
def test_load_routes_invalid_lines_to_quarantine(
    spark, table, tmp_path, landing_root, pattern, n_files
):
    quarantine = Table(spark, tmp_path / "quarantine", load.QUARANTINE_SCHEMA)
    load.load_with_quarantine(table, quarantine, landing_root, pattern)
    assert_same_rows(read_table_ticks(table), [make_tick()] * 2 * n_files)
    assert [row.line_text for row in quarantine.read().collect()] == [
        "broken,line"
    ] * n_files
