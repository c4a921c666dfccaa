"""Apply Python functions to whole objects (URLs, archives, files) inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickyard.workspace import ship_package

_BYTES_PER_TASK = 128 << 20
_OBJECTS_PER_TASK = 2000
_BATCH_BYTES = 16 << 20


def task_count(spark: SparkSession, n_bytes: int, n_objects: int) -> int:
    """Return a task count that uses the whole cluster and limits the bytes and files per task."""
    return max(
        spark.sparkContext.defaultParallelism,
        n_bytes // _BYTES_PER_TASK,
        n_objects // _OBJECTS_PER_TASK,
    )


def flat_map_objects(
    objects: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Call ``func`` with the ``input_cols`` of each row and emit one row per tuple it yields.

    The result has the input row's ``keep`` columns followed by the columns defined in ``output_ddl``. Arrow
    batches are flushed by byte size rather than row count, so large objects do not accumulate in worker memory.
    """
    ship_package(objects.sparkSession)
    input_cols, keep = list(input_cols), list(keep)
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)

    def build_batch(
        batch: pa.RecordBatch, source_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [batch.column(name).take(source_indices) for name in keep]
        output_arrays = [
            pa.array(values, field.type)
            for values, field in zip(zip(*results), arrow_schema)
        ]
        return pa.record_batch(
            passthrough_arrays + output_arrays, names=keep + arrow_schema.names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source_indices, results, n_bytes = [], [], 0
            for index, row in enumerate(
                zip(*(batch.column(name) for name in input_cols))
            ):
                for result in func(*(scalar.as_py() for scalar in row)):
                    source_indices.append(index)
                    results.append(result)
                    n_bytes += sum(
                        len(v) if isinstance(v, bytes | str) else 8 for v in result
                    )
                    if n_bytes >= _BATCH_BYTES:
                        yield build_batch(batch, source_indices, results)
                        source_indices, results, n_bytes = [], [], 0
            if results:
                yield build_batch(batch, source_indices, results)

    schema = StructType(
        [objects.schema[name] for name in keep] + output_schema.fields
    ).toNullable()
    return objects.select(*dict.fromkeys(keep + input_cols)).mapInArrow(
        process_batches, schema
    )


def map_objects(
    objects: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    output_ddl: str,
    keep: Sequence[str],
) -> DataFrame:
    """Like :func:`flat_map_objects`, for a ``func`` that returns exactly one tuple."""
    return flat_map_objects(
        objects, lambda *args: [func(*args)], input_cols, output_ddl, keep
    )
