"""Test CLI commands end to end, from recorded responses to a table and a warehouse folder."""

from datetime import datetime

import pytest

from tests.support import HEADER, LINE, make_df, write_files, make_zip
from tickyard.cli import main
from tickyard.sources.catalog import SCHEMAS
from tickyard.sources.tick_table import TickTable
from tickyard.sources.warehouse import FolderEndpoint

URL = "https://feed.example/history"


@pytest.fixture
def download(spark, tmp_path):
    archives = {
        5898: make_zip(("fri.csv", f"{HEADER}\n{LINE}")),
        5899: make_zip(("mon.csv", f"{HEADER}\n{LINE}\n{LINE}")),
    }
    rows = [
        (n, f"{URL}/{n}/T.zip", datetime(2025, 3, 18), 200, 5, body)
        for n, body in archives.items()
    ]
    make_df(spark, rows, SCHEMAS["feed_responses"]).write.parquet(
        str(tmp_path / "recorded")
    )
    return f"--feed-url {URL} --recorded {tmp_path}/recorded --destination {tmp_path}/landing --state {tmp_path}/state"


def run_cli(command: str) -> int:
    return main(command.split())


def test_acquire_then_load(spark, tmp_path, download):
    acquire_cmd = f"acquire {download} --file-types T.zip --as-of 2025-03-19"
    load_cmd = f"load-table --root {tmp_path} --table {tmp_path}/ticks --only-new"
    table = TickTable(spark, tmp_path / "ticks")
    assert (
        run_cli(f"{acquire_cmd} --date 2025-03-14"),
        run_cli(load_cmd),
        table.read().count(),
    ) == (0, 0, 1)
    assert (run_cli(acquire_cmd), run_cli(load_cmd), table.read().count()) == (1, 0, 3)
    assert (run_cli(f"compact --table {tmp_path}/ticks"), len(table.head().files)) == (
        0,
        1,
    )
    assert (
        run_cli(
            f"load-warehouse --root {tmp_path} --table ticks --senders 2 --dry-run {tmp_path}/kept"
        )
        == 0
    )
    assert FolderEndpoint(f"{tmp_path}/kept").read(spark, "ticks").count() == 3


@pytest.mark.parametrize(
    ("dates", "status"),
    [
        ("--date 2025-02-30", 1),
        ("--range 2025-03-17 2025-03-14", 1),
        ("--date 2025-03-15", 0),
    ],
)
def test_acquire_rejects_invalid_dates_and_skips_weekends(
    tmp_path, download, dates, status
):
    assert run_cli(f"acquire {download} --file-types T.zip {dates}") == status
    assert not (tmp_path / "landing").exists()


def test_retry_then_watch(spark, tmp_path, download):
    write_files(tmp_path, {"missed.txt": f"2025-03-18 - {URL}/5899/T.zip\n"})
    assert (
        run_cli(f"retry {download} --uncompressed --ledger {tmp_path}/missed.txt") == 0
    )
    assert run_cli(f"watch --root {tmp_path} --table {tmp_path}/ticks") == 0
    assert TickTable(spark, tmp_path / "ticks").read().count() == 2


@pytest.mark.parametrize(
    "command", ["load-table", "load-warehouse --dry-run {0}/kept --outbox {0}/outbox"]
)
def test_rejects_missing_root_and_dry_run_with_outbox(spark, tmp_path, command):
    assert (
        run_cli(
            f"{command.format(tmp_path)} --root {tmp_path}/nowhere --table {tmp_path}/ticks"
        )
        == 1
    )


def test_merge_and_replace_redelivered_day(spark, tmp_path):
    load_cmd = (
        f"load-table --root {tmp_path} --pattern landing/*.csv --table {tmp_path}/ticks"
    )
    for mode, n_delivered, n_stored in (
        ("", 2, 2),
        ("--merge", 3, 3),
        ("--replace-days", 1, 1),
    ):
        write_files(
            tmp_path, {"landing/a.csv": "\n".join([HEADER] + [LINE] * n_delivered)}
        )
        assert (
            run_cli(f"{load_cmd} {mode}"),
            TickTable(spark, tmp_path / "ticks").read().count(),
        ) == (0, n_stored)


def test_report_writes_to_new_folder(spark, awkward_dir, tmp_path):
    assert (
        run_cli(f"report top_contracts --data {awkward_dir} --output {tmp_path}/top")
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/top").filter("place = 1").count() > 0


def test_reports_read_only_current_snapshot_after_compaction(spark, tmp_path):
    root = write_files(tmp_path, {"landing/a.csv": f"{HEADER}\n{LINE}"})
    table_path = f"{tmp_path}/data/ticks.parquet"
    for _ in range(2):
        assert (
            run_cli(
                f"load-table --root {root} --pattern landing/*.csv --table {table_path}"
            )
            == 0
        )
    assert run_cli(f"compact --table {table_path}") == 0
    for i, source in enumerate([f"--data {tmp_path}/data", f"--table {table_path}"]):
        assert (
            run_cli(
                f"report daily_tick_summary {source} --output {tmp_path}/summary{i}"
            )
            == 0
        )
        assert [
            row.n_ticks
            for row in spark.read.parquet(f"{tmp_path}/summary{i}").collect()
        ] == [2]
    assert run_cli(f"report daily_tick_summary --table {tmp_path}/nowhere") == 1
    assert run_cli(f"report term_structure --table {table_path}") == 1


def test_audit_clean_and_archive(spark, tmp_path, awkward_dir):
    root = write_files(
        tmp_path / "bucket",
        {"landing/a.csv": "\n".join([HEADER, LINE, LINE.lower(), "broken"])},
    )
    commands = [
        f"audit --root {root} --output {tmp_path}/verdicts",
        f"report contract_check --landing {root} --output {tmp_path}/breaches",
        f"load-table --root {root} --pattern landing/*.csv --table {tmp_path}/raw",
        f"clean --table {tmp_path}/raw --data {awkward_dir} --into {tmp_path}/clean --quarantine {tmp_path}/bad",
        f"archive --table {tmp_path}/clean --cold {tmp_path}/cold --before 2025-04-01",
        f"load-table --root {tmp_path}/cold --pattern move-1/*.csv.zst --table {tmp_path}/restored",
    ]
    assert [run_cli(command) for command in commands] == [0] * 6
    assert spark.read.parquet(f"{tmp_path}/verdicts").first().verdict == "bad_lines"
    assert spark.read.parquet(f"{tmp_path}/breaches").first().line_text == "broken"
    assert TickTable(spark, tmp_path / "clean").read().isEmpty()
    assert [
        row.comm for row in TickTable(spark, tmp_path / "restored").read().collect()
    ] == ["AA", "AA"]
