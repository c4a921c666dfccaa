"""External sort for partitions that are too large for one task to sort in memory."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tickyard import storage
from tickyard.workspace import new_folder, ship_package

_BATCH_ROWS = 10_000


def sort_into_parts(
    rows: DataFrame,
    key: Sequence[str],
    tie_break: str,
    n_parts: int,
    runs_per_part: int,
) -> DataFrame:
    """Range-partition ``rows`` into ``n_parts`` balanced partitions sorted by ``key``, dropping ``tie_break``.

    Spark writes ``runs_per_part`` sorted runs with adjacent key ranges for each partition. Each partition then
    streams its runs in order, using Arrow because Spark's reader does not preserve file order.
    """
    spark = rows.sparkSession
    folder = new_folder(rows.sparkSession, "runs")
    ship_package(spark)
    runs = rows.repartitionByRange(n_parts * runs_per_part, *key, tie_break).drop(
        tie_break
    )
    runs.sortWithinPartitions(*key).write.option("maxRecordsPerFile", 0).parquet(
        folder, compression="zstd"
    )
    files = sorted(
        filter(storage.is_data_file, storage.list_files(folder)),
        key=lambda name: int(name.split("-")[1]),
    )
    schema = runs.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def read_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = storage.resolve_uri(folder)
        for part_id in (
            part_id for batch in batches for part_id in batch["id"].to_pylist()
        ):
            for name in files[
                part_id * len(files) // n_parts : (part_id + 1) * len(files) // n_parts
            ]:
                with filesystem.open_input_file(f"{path}/{name}") as source:
                    run = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
                    yield from (
                        batch.cast(arrow_schema)
                        for batch in run.iter_batches(_BATCH_ROWS, use_threads=False)
                    )

    return spark.range(n_parts, numPartitions=n_parts).mapInArrow(read_runs, schema)
