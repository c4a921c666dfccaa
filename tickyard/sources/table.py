"""Parquet tables with atomic commits.

Spark writes every change to a new ``write=<id>`` directory. The change becomes visible when a small, versioned file
in ``_commits`` lists the files it adds and removes. A job that fails before committing leaves the table unchanged,
readers never see partial writes, and data files are never overwritten or deleted. Concurrency is optimistic: when
two writers race for a version, one succeeds and the other retries with the next, unless their changes conflict.
"""

import json
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index
from pyspark.sql.types import StringType, StructField, StructType

from tickyard import storage
from tickyard.workspace import create_empty_df, qualify_path

_MAX_RECEIPT_FOLDERS = 32
_COMMITS_PER_SNAPSHOT = 100


class CommitConflictError(RuntimeError):
    """A concurrent job changed the same files or receipts of a table. Nothing was committed."""


@dataclass(frozen=True)
class Commit:
    """Table state at one version: schema, data files and their sizes, receipts and each writer's latest batch ID.

    ``thinned`` lists the directories that contain both active and logically removed files.
    """

    version: int = 0
    schema: str = ""
    files: dict[str, int] = field(default_factory=dict)
    receipts: list[str] = field(default_factory=list)
    batches: dict[str, int] = field(default_factory=dict)
    thinned: list[str] = field(default_factory=list)

    def after(self, log_entry: dict) -> "Commit":
        """Return the state after applying a commit log entry. An entry that lists all ``files`` is a snapshot."""
        if "files" in log_entry:
            return Commit(**log_entry)
        files = self.files | log_entry["added"]
        partial_dirs = self.thinned
        for name in log_entry["retired"]:
            del files[name]
        if log_entry["retired"]:
            affected_dirs = {
                *partial_dirs,
                *map(posixpath.dirname, log_entry["retired"]),
            }
            partial_dirs = sorted(
                affected_dirs.intersection(map(posixpath.dirname, files))
            )
        return Commit(
            self.version + 1,
            log_entry["schema"],
            files,
            log_entry["receipts"],
            log_entry["batches"],
            partial_dirs,
        )


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a table, which must be read through its commit log, rather than plain Parquet.

    Uses the Hadoop FileSystem API because plain Parquet may be in a store that only Spark can access.
    """
    commits_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_commits")
    return commits_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    ).exists(commits_path)


class Table:
    """A persistent table with a fixed schema. It is empty until its first commit."""

    partition_fields: Sequence[StructField] = ()

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._head = Commit()
        self._receipts_seen: list[str] | None = None

    def head(self) -> Commit:
        """Return the current table state: the latest snapshot with all subsequent commits applied."""
        head = self._head
        if not head.version and (
            snapshots := storage.list_files(f"{self.path}/_snapshots")
        ):
            head = head.after(_read_json(f"{self.path}/_snapshots/{max(snapshots)}"))
        while storage.exists(self._commit_uri(head.version + 1)):
            head = head.after(_read_json(self._commit_uri(head.version + 1)))
        self._head = head
        return head

    def read(
        self, files: Collection[str] | None = None, with_file: bool = False
    ) -> DataFrame:
        """Read the current table version, or only the given files. Later commits do not affect the result.

        ``with_file`` adds each row's relative file path as ``stored_file``.
        """
        files = self.head().files if files is None else files
        schema = StructType([*self.schema, *self.partition_fields])
        if not files:
            df = create_empty_df(self.spark, schema)
            file_col = lit("")
        else:
            reader = self.spark.read.schema(
                StructType([*schema, StructField("write", StringType())])
            )
            df = reader.option("basePath", self.path).parquet(*self._paths(files))
            file_col = substring_index(
                "_metadata.file_path", "/", -2 - len(self.partition_fields)
            )
        return (df.withColumn("stored_file", file_col) if with_file else df).drop(
            "write"
        )

    def receipts(self, schema: str) -> DataFrame:
        """Return all committed ``receipts``, the rows that record which inputs a job has processed.

        After this read, committing new receipts fails if another job has added any in the meantime.
        """
        self._receipts_seen = self.head().receipts
        return self._read_receipts(self._receipts_seen, schema)

    def _read_receipts(self, receipt_dirs: list[str], schema: str) -> DataFrame:
        paths = [f"{self.path}/{folder}" for folder in receipt_dirs]
        if not paths:
            return create_empty_df(self.spark, StructType.fromDDL(schema))
        return self.spark.read.schema(schema).parquet(*paths)

    def files_holding(
        self,
        filter_fn: Callable[[DataFrame], DataFrame],
        among: list[str] | None = None,
    ) -> list[str]:
        """Return the files containing rows that pass ``filter_fn``. ``among`` limits which files are scanned."""
        matched_files_df = (
            filter_fn(self.read(among, with_file=True)).select("stored_file").distinct()
        )
        return [row.stored_file for row in matched_files_df.collect()]

    def unused_files(self) -> list[str]:
        """List files that were replaced or never committed. They can be expired once no job is reading them."""
        active_files = self.head().files
        stored_files = (
            name for name in storage.list_files(self.path) if name.startswith("write=")
        )
        return sorted(
            name
            for name in stored_files
            if name.endswith(".parquet") and name not in active_files
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema, so that all data files stay compatible."""
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Prepare rows for writing. Subclasses may also repartition and sort them."""
        return self.conform(rows)

    def write(
        self, df: DataFrame, options: dict | None = None, partition: str | None = None
    ) -> dict[str, int]:
        """Write prepared rows without committing them, and return the new files and their sizes.

        If ``partition`` gives a partition directory name, ``df`` must omit the partition columns and is not sorted.
        """
        folder, writer = f"write={uuid.uuid4().hex}", df.write.options(
            **(options or {})
        )
        if partition:
            folder = f"{folder}/{partition}"
        else:
            writer = writer.partitionBy(*(f.name for f in self.partition_fields))
        writer.parquet(f"{self.path}/{folder}", compression="zstd")
        written_files = storage.list_files(f"{self.path}/{folder}")
        return {
            f"{folder}/{name}": size
            for name, size in written_files.items()
            if storage.is_data_file(name)
        }

    def commit(
        self,
        added: dict[str, int],
        replaces: Collection[str] = (),
        receipts: DataFrame | None = None,
        batches: dict[str, int] | None = None,
    ) -> None:
        """Atomically add written files, logically remove those they replace, and record receipts and batch IDs."""
        expected_receipts = (
            self.head().receipts if self._receipts_seen is None else self._receipts_seen
        )
        receipt_dirs = (
            None
            if receipts is None
            else self._write_receipts(receipts, expected_receipts)
        )
        while True:
            head = self.head()
            if head.version and head.schema != self.schema.simpleString():
                raise ValueError(f"{self.path} has other columns: {head.schema}")
            if (
                not set(replaces) <= head.files.keys()
                or receipt_dirs
                and head.receipts != expected_receipts
            ):
                raise CommitConflictError(
                    f"another job has replaced files or added receipts in {self.path} meanwhile"
                )
            log_entry = {
                "schema": self.schema.simpleString(),
                "added": added,
                "retired": sorted(set(replaces)),
                "receipts": receipt_dirs or head.receipts,
                "batches": head.batches | (batches or {}),
            }
            if storage.create_once(
                self._commit_uri(head.version + 1),
                json.dumps(log_entry, indent=1).encode(),
            ):
                break
        if receipt_dirs and self._receipts_seen is not None:
            self._receipts_seen = receipt_dirs
        if (head.version + 1) % _COMMITS_PER_SNAPSHOT == 0:
            snapshot = json.dumps(asdict(head.after(log_entry))).encode()
            storage.write_chunks(
                f"{self.path}/_snapshots/{head.version + 1:010d}.json", [snapshot]
            )

    def append(self, rows: DataFrame, **commit_options) -> None:
        """Prepare, write and commit rows. ``commit_options`` are passed to :meth:`commit`."""
        self.commit(self.write(self.arrange(rows)), **commit_options)

    def _commit_uri(self, version: int) -> str:
        return f"{self.path}/_commits/{version:010d}.json"

    def _paths(self, files: Collection[str]) -> list[str]:
        """Return paths to read, using a directory when all its files are needed to avoid one request per file."""
        head = self.head()
        requested_files = set(files)
        files_by_dir = defaultdict(list)
        partial_dirs = {
            *head.thinned,
            *map(posixpath.dirname, head.files.keys() ^ requested_files),
        }
        for name in sorted(requested_files):
            files_by_dir[posixpath.dirname(name)].append(name)
        path_groups = (
            names if folder in partial_dirs else [folder]
            for folder, names in files_by_dir.items()
        )
        return [f"{self.path}/{name}" for names in path_groups for name in names]

    def _write_receipts(
        self, receipts: DataFrame, existing_dirs: list[str]
    ) -> list[str]:
        """Write new receipts and return all receipt directories, compacting them once they reach the limit."""
        folder = f"receipts/{uuid.uuid4().hex}"
        if len(existing_dirs) >= _MAX_RECEIPT_FOLDERS:
            existing_dirs, receipts = [], receipts.union(
                self._read_receipts(existing_dirs, receipts.schema.toDDL())
            )
        receipts.write.parquet(f"{self.path}/{folder}")
        return [*existing_dirs, folder]


def _read_json(uri: str) -> dict:
    return json.loads(b"".join(storage.read_chunks(uri)))
