"""Tests for batched inserts: batch sizes, deduplication tokens and recovery after a rejected batch."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
import requests
from pyspark import TaskContext
from pyspark.sql.functions import col, explode, expr, lit, sequence

from tests.support import assert_same_rows, make_df, get_partition_sizes, make_tick
from tickyard.sources import warehouse

UNAVAILABLE_RESPONSE = SimpleNamespace(status_code=503, text="unavailable")


@pytest.mark.parametrize(
    ("n_rows", "batch_size", "sizes"),
    [
        (0, 3, []),
        (2, 3, [2]),
        (3, 3, [3]),
        (7, 3, [1, 3, 3]),
        (25_000, 100_000, [25_000]),
    ],
)
def test_insert_respects_batch_size_and_keeps_identical_batches(
    spark, tmp_path, n_rows, batch_size, sizes
):
    endpoint = warehouse.FolderEndpoint(str(tmp_path / "kept"))
    ticks_df = make_df(spark, [make_tick()] * n_rows)
    report = warehouse.insert_ticks(
        ticks_df, endpoint, "ticks", tmp_path / "outbox", batch_size, senders=1
    )
    assert report == warehouse.InsertReport(n_rows, len(sizes))
    assert (
        sorted(
            len(path.read_text().split("\n")) for path in tmp_path.glob("kept/ticks/*")
        )
        == sizes
    )
    assert endpoint.read(spark, "ticks").count() == n_rows


def test_batches_spanning_row_groups_and_files_preserve_all_rows(spark, tmp_path):
    ticks_df = (
        make_df(spark, [make_tick()])
        .withColumn("volume", explode(sequence(lit(1), lit(90_000))))
        .repartition(2)
    )
    endpoint = warehouse.FolderEndpoint(str(tmp_path / "kept"))
    warehouse.insert_ticks(
        ticks_df, endpoint, "ticks", tmp_path / "outbox", batch_size=20_000, senders=3
    )
    assert [
        pq.read_metadata(path).num_row_groups
        for path in tmp_path.glob("outbox/lines/write=*/*.parquet")
    ] == [3, 3]
    assert sorted(
        endpoint.read(spark, "ticks").toArrow()["volume"].to_pylist()
    ) == list(range(1, 90_001))


def test_rejection_fails_job_and_restart_sends_only_unacknowledged_batches(
    spark, tmp_path
):
    class FlakyEndpoint(warehouse.FolderEndpoint):
        """Endpoint that, on the first attempt, rejects one batch and times out after storing another."""

        def insert(self, table, token, payload):
            attempt_log = Path(self.folder).parent / f"sent{token.split('-')[1]}"
            is_first_attempt = not attempt_log.exists()
            with attempt_log.open("a") as file:
                file.write("x")
            if is_first_attempt and token.endswith("-10"):
                return 500, "out of memory"
            response = super().insert(table, token, payload)
            return (
                (None, "ReadTimeout")
                if is_first_attempt and token.endswith("-20")
                else response
            )

    rows = [make_tick(volume=n % 3) for n in range(40)]
    endpoint = FlakyEndpoint(str(tmp_path / "kept"))
    insert_args = (
        make_df(spark, rows).coalesce(1),
        endpoint,
        "db.ticks",
        tmp_path / "outbox",
        10,
        2,
    )
    with pytest.raises(
        warehouse.BatchRejectedError, match="2 batches .* status 500: out of memory"
    ):
        warehouse.insert_ticks(*insert_args)
    for _ in range(2):
        assert warehouse.insert_ticks(*insert_args) == warehouse.InsertReport(40, 4)
    assert [path.read_text() for path in sorted(tmp_path.glob("sent*"))] == [
        "x",
        "xx",
        "xx",
        "x",
    ]
    assert_same_rows(endpoint.read(spark, "db.ticks"), rows)


def test_reusing_outbox_with_different_rows_fails(spark, tmp_path):
    endpoint = warehouse.FolderEndpoint(str(tmp_path / "kept"))
    warehouse.insert_ticks(
        make_df(spark, [make_tick()] * 10),
        endpoint,
        "ticks",
        tmp_path / "outbox",
        senders=1,
    )
    with pytest.raises(warehouse.OutboxMismatchError):
        warehouse.insert_ticks(
            make_df(spark, [make_tick(volume=4)] * 10),
            endpoint,
            "ticks",
            tmp_path / "outbox",
        )


def test_restart_after_crash_resends_only_last_wave(spark, tmp_path):
    class CrashingEndpoint(warehouse.FolderEndpoint):
        def insert(self, table, token, payload):
            if token.endswith("-50"):
                raise RuntimeError("planted loss of the job")
            return super().insert(table, token, payload)

    ticks_df = make_df(spark, [make_tick()] * 60)
    outbox_path = str(tmp_path / "outbox")
    with pytest.raises(Exception, match="planted loss"):
        warehouse.insert_ticks(
            ticks_df,
            CrashingEndpoint(str(tmp_path / "first")),
            "ticks",
            outbox_path,
            10,
            1,
            turns_per_wave=2,
        )
    retry_endpoint = warehouse.FolderEndpoint(str(tmp_path / "second"))
    assert warehouse.send_outbox(
        spark, retry_endpoint, "ticks", outbox_path
    ) == warehouse.InsertReport(60, 6)
    assert sorted(
        path.stem.split("-")[1] for path in tmp_path.glob("second/ticks/*")
    ) == ["40", "50"]


def test_each_sender_fails_fast_when_warehouse_is_unavailable(spark, tmp_path):
    endpoint = warehouse.HttpEndpoint(
        "http://warehouse.example", post=lambda url, **kwargs: UNAVAILABLE_RESPONSE
    )
    with pytest.raises(warehouse.BatchRejectedError) as exc_info:
        warehouse.insert_ticks(
            make_df(spark, [make_tick()] * 90),
            endpoint,
            "ticks",
            tmp_path,
            batch_size=5,
            senders=3,
        )
    assert (exc_info.value.n_rejected, exc_info.value.http_status) == (3, 503)


def test_skewed_input_is_balanced_across_senders(spark, tmp_path):
    class PerSenderEndpoint(warehouse.FolderEndpoint):
        def insert(self, table, token, payload):
            return super().insert(
                f"sender{TaskContext.get().partitionId()}", token, payload
            )

    skewed_df = (
        make_df(spark, [make_tick()] * 990)
        .coalesce(2)
        .union(make_df(spark, [make_tick()] * 13))
    )
    warehouse.insert_ticks(
        skewed_df,
        PerSenderEndpoint(str(tmp_path / "kept")),
        "ticks",
        tmp_path / "outbox",
        40,
        senders=10,
    )
    sender_batch_sizes = [
        [len(path.read_text().split("\n")) for path in folder.iterdir()]
        for folder in tmp_path.glob("kept/*")
    ]
    assert (
        sorted(map(sum, sender_batch_sizes)) == [100] * 7 + [101] * 3
        and max(map(max, sender_batch_sizes)) == 40
    )


def test_task_retry_after_send_does_not_duplicate_rows(spark, tmp_path):
    class CrashingEndpoint(warehouse.FolderEndpoint):
        def insert(self, table, token, payload):
            response = super().insert(table, token, payload)
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("planted loss of the task")
            return response

    rows = [make_tick(volume=n % 3) for n in range(40)]
    endpoint = CrashingEndpoint(str(tmp_path / "kept"))
    assert (
        warehouse.insert_ticks(
            make_df(spark, rows), endpoint, "ticks", tmp_path / "outbox", 7, 2
        ).n_rows
        == 40
    )
    assert_same_rows(endpoint.read(spark, "ticks"), rows)


def test_http_endpoint_posts_csv_with_deduplication_token():
    post_calls = []

    def mock_post(url, **kwargs):
        post_calls.append((url, kwargs))
        return SimpleNamespace(status_code=204, text="")

    assert warehouse.HttpEndpoint("http://warehouse.example", 5, mock_post).insert(
        "ticks", "t-1", b"a,b"
    ) == (204, "")
    expected_params = {
        "query": "INSERT INTO ticks FORMAT CSV",
        "insert_deduplication_token": "t-1",
    }
    assert post_calls == [
        (
            "http://warehouse.example",
            {"params": expected_params, "data": b"a,b", "timeout": 5},
        )
    ]


def test_connection_error_does_not_leak_url():
    def mock_post(url, **kwargs):
        raise requests.ConnectionError(url)

    # The password is a dummy test value.
    endpoint = warehouse.HttpEndpoint(
        "http://warehouse.example/?password=made-up", post=mock_post
    )
    assert endpoint.insert("ticks", "t-1", b"") == (None, "ConnectionError")


def test_rejects_sql_injection_in_table_name(spark, tmp_path):
    with pytest.raises(ValueError, match="table name"):
        warehouse.insert_ticks(
            make_df(spark, []),
            warehouse.FolderEndpoint(str(tmp_path)),
            "t SELECT 1",
            tmp_path,
        )


def test_conform_columns_casts_strings_without_dropping_rows(spark):
    raw_df = (
        make_df(spark, [make_tick(), make_tick()])
        .selectExpr("*", "monotonically_increasing_id() AS n")
        .coalesce(1)
    )
    raw_df = raw_df.select(
        *(col(name).cast("string") for name in reversed(raw_df.columns))
    )
    malformed_df = raw_df.withColumn("volume", expr("if(n = '0', 'n/a', volume)"))
    assert_same_rows(
        warehouse.conform_columns(malformed_df), [make_tick(), make_tick(volume=None)]
    )


def test_round_robin_repartition_distributes_identical_rows_evenly(spark):
    sizes = get_partition_sizes(
        warehouse.repartition_round_robin(make_df(spark, [make_tick()] * 5000))
    )
    assert len(sizes) == 100 and max(sizes) - min(sizes) <= 8
