"""Run Python functions on Arrow batches limited by size in bytes, since a row limit does not bound memory use."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from reeltally.session import limit_arrow_batch_size

Batches = Iterator[pa.RecordBatch]


class BroadcastTuple[T: tuple]:
    """Broadcast wrapper for a named tuple. Only the fields are broadcast, as executors cannot import its class."""

    def __init__(self, spark: SparkSession, value: T):
        self._kind = type(value)
        self._fields = spark.sparkContext.broadcast(tuple(value))

    @property
    def value(self) -> T:
        return self._kind(*self._fields.value)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def cogroup_in_arrow(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by ``key`` and apply ``func`` to each group. The caller must bound the group size."""

    def process_group(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        result = func(left_table, right_table)
        release_memory()
        return result

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_group, schema)
    )


def release_memory() -> None:
    """Release unused Arrow memory to the OS.

    Python workers are reused across tasks and would otherwise stay at their peak memory usage.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def apply_batch_udf(
    func: Callable[[pa.Array], pa.Array | list], result_type: str, value: Column | str
) -> Column:
    """Apply ``func`` to a column as a vectorized Arrow UDF, one batch at a time."""
    limit_arrow_batch_size(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(values: pa.Array) -> pa.Array:
        return pa.array(func(values), arrow_type)

    return arrow_udf(apply, result_type)(value)


def apply_text_udf(
    func: Callable[[bytes], object], result_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to the UTF-8 bytes of each text. Null text is passed as empty bytes."""
    return apply_batch_udf(
        lambda texts: [func(text_bytes or b"") for text_bytes in to_bytes_list(texts)],
        result_type,
        text,
    )


def to_bytes_list(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, yielding each as soon as its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk
