"""Distributed row numbering and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from reeltally.toolkit.scratch import materialize

# monotonically_increasing_id stores the row index in this many low bits, and the partition ID in the upper bits.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> DataFrame:
    """Add ``output_column``, a global 1-based row number in the given order.

    Each range partition is numbered in its own task. Only the partition sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialize(
        sorted_df.withColumn(output_column, monotonically_increasing_id()), "numbered"
    )
    partition_id = shiftright(output_column, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    offset = get(expr(f"array({', '.join(map(str, offsets))})"), partition_id)
    return indexed_df.withColumn(
        output_column, offset + col(output_column).bitwiseAND((1 << _ROW_BITS) - 1)
    )


def with_running_totals(
    df: DataFrame, key: str, bucket: Column, order: str, **amounts: Column
) -> DataFrame:
    """Add each named amount's cumulative sum per key, up to and including the current row.

    ``bucket`` splits a key's rows into contiguous ranges and must be non-decreasing in row order; ``order`` sorts
    the rows within a bucket. Each bucket is summed in its own task, offset by the total of the preceding buckets.
    """
    df = df.withColumns({"_bucket": bucket, **amounts})
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        df.groupBy(key, "_bucket")
        .agg(*[F.sum(name).alias(name) for name in amounts])
        .select(
            key,
            "_bucket",
            struct(
                *[F.sum(name).over(offset_window).alias(name) for name in amounts]
            ).alias("_start"),
        )
    )
    running_window = (
        Window.partitionBy(key, "_bucket")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: coalesce(f"_start.{name}", lit(0)) + F.sum(name).over(running_window)
        for name in amounts
    }
    # When tasks read the files themselves, Spark estimates size from the file names and would broadcast all the rows.
    # Force a shuffle hash join instead; the window needs this shuffle anyway.
    joined_df = df.join(offsets_df.hint("shuffle_hash"), [key, "_bucket"])
    return joined_df.withColumns(totals).drop("_bucket", "_start")
