"""Test compaction of monthly partitions too large to sort in a single task."""

import pyarrow.parquet as pq
import pytest

from tests.support import (
    DAY,
    assert_same_rows,
    make_df,
    record_shuffle_metrics,
    make_tick,
)
from tickyard.operators import sorting
from tickyard.plans import maintain
from tickyard.schema import TICK_COLUMNS
from tickyard.sources.tick_table import TickTable


@pytest.mark.parametrize("day, month, n_files", [(DAY, 202503, 2), (None, None, 1)])
def test_external_sort_preserves_file_size_and_sort_order(
    spark, tmp_path, monkeypatch, day, month, n_files
):
    table = TickTable(spark, tmp_path / "ticks")
    rows = [
        make_tick(
            trade_date=day, comm=f"C{n * 37 % 101:03d}" if n % 2 else "HOT", volume=n
        )
        for n in range(6000)
    ]
    table.commit(table.write(table.in_file_order(make_df(spark, rows).repartition(6))))
    monkeypatch.setattr(sorting, "new_folder", lambda *_: str(tmp_path / "runs"))
    shuffle_metrics = record_shuffle_metrics(monkeypatch, table, "write")
    maintain.compact(
        table, sum(table.head().files.values()) // n_files + 1, rows_per_task=500
    )

    assert (
        max(
            pq.read_metadata(run).num_rows
            for run in (tmp_path / "runs").glob("*.parquet")
        )
        < 1000
    )
    assert shuffle_metrics == []
    assert {
        trade_month: len(files) for trade_month, files in table.files_by_month().items()
    } == {month: n_files}
    for name in table.head().files:
        comms = pq.ParquetFile(tmp_path / "ticks" / name).read()["comm"].to_pylist()
        assert comms == sorted(comms)
    assert_same_rows(
        table.read().select(*TICK_COLUMNS, "trade_month"),
        [row | {"trade_month": month} for row in rows],
    )


def test_splitting_hot_key_has_low_shuffle_overhead(spark, tmp_path, monkeypatch):
    table = TickTable(spark, tmp_path / "ticks")
    n_rows = 60_000
    table.commit(
        table.write(
            table.in_file_order(make_df(spark, [make_tick()] * n_rows).repartition(3))
        )
    )
    shuffle_bytes = record_shuffle_metrics(
        monkeypatch, table, "write", "shuffleBytesWritten"
    )
    maintain.compact(table, sum(table.head().files.values()) // 2 + 1)

    row_counts = [
        pq.read_metadata(tmp_path / "ticks" / name).num_rows
        for name in table.head().files
    ]
    assert sum(row_counts) == n_rows
    assert row_counts == pytest.approx([n_rows / 2] * 2, rel=0.2)
    assert 0 < sum(shuffle_bytes) < 2 * n_rows
