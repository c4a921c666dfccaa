"""Tests for intermediate data locations and atomic file writes."""

import time
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tickyard import storage, workspace


def make_mock_cluster_session(application_id: str, conf: dict[str, str]):
    """Return a mock Spark session for a YARN cluster whose default file system is HDFS."""
    spark_context = SimpleNamespace(
        master="yarn", applicationId=application_id, getCheckpointDir=lambda: None
    )
    default_fs_result = SimpleNamespace(
        first=lambda: {"value": "hdfs://names.example:8020"}
    )
    return SimpleNamespace(
        sparkContext=spark_context, conf=conf, sql=lambda query: default_fs_result
    )


def test_cluster_uses_configured_checkpoint_dir():
    session = make_mock_cluster_session("app-1", {"spark.checkpoint.dir": "/shared/"})
    assert workspace.new_folder(session, "stage").startswith(
        "hdfs://names.example:8020/shared/app-1/stage-"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_mock_cluster_session("app-2", {}))


def test_materialized_rows_are_read_from_shared_folder(spark):
    materialized_df = workspace.materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        storage.split_uri(workspace.get_shared_folder(spark))[2] in name
        for name in materialized_df.inputFiles()
    )


@pytest.mark.parametrize(
    ("uri", "parts"),
    [
        ("/a b/c/", ("file", "", "/a b/c")),
        ("file:/a/5%", ("file", "", "/a/5%")),
        ("file:///a//b", ("file", "", "/a/b")),
        ("s3a://bucket", ("s3a", "bucket", "")),
        ("hdfs://names.example:8020/a/b?#", ("hdfs", "names.example:8020", "/a/b?#")),
    ],
)
def test_uris_are_split_without_unescaping(uri, parts):
    assert storage.split_uri(uri) == parts


def test_failed_write_preserves_existing_file_and_leaves_no_temp_files(tmp_path):
    def failing_chunks():
        yield b"half"
        raise OSError("planted failure")

    storage.write_chunks(f"{tmp_path}/a.zst", [b"old"])
    with pytest.raises(OSError, match="planted failure"):
        storage.write_chunks(f"{tmp_path}/a.zst", failing_chunks())
    assert {path.name: path.read_bytes() for path in tmp_path.iterdir()} == {
        "a.zst": b"old"
    }


def test_create_once_succeeds_for_exactly_one_concurrent_writer(tmp_path):
    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(
                lambda n: storage.create_once(f"{tmp_path}/a", bytes([n])), range(8)
            )
        )
    assert created.count(True) == 1 and storage.list_files(str(tmp_path)) == {"a": 1}
    assert (tmp_path / "a").read_bytes() == bytes([created.index(True)])


def test_exclusive_claim_serializes_writers_and_ignores_stale_lock(tmp_path):
    (tmp_path / "1-dead").touch()
    lock_holders = []

    def hold_lock(writer_id: int) -> int:
        with storage.exclusive_claim(str(tmp_path)):
            lock_holders.append(writer_id)
            time.sleep(0.02)
            n_holders = len(lock_holders)
            lock_holders.remove(writer_id)
            return n_holders

    with ThreadPoolExecutor(4) as pool:
        assert list(pool.map(hold_lock, range(4))) == [1] * 4
