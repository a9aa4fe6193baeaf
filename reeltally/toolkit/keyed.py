"""Skew-tolerant helpers for selecting and joining rows by key."""

from collections.abc import Sequence
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    expr,
    get,
    getbit,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from reeltally.session import get_task_count

# Maximum size of a Bloom filter bitmap, in 64-bit words (16 MB).
_BITMAP_WORDS = 1 << 21


def min_row_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key when ordered by ``columns``, with nulls sorting lowest.

    Map-side partial aggregation reduces each task to one row per key before the shuffle.
    """
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def max_row_by_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key when ordered by ``columns``, with nulls sorting lowest. See ``min_row_by_key``."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def skew_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup with few rows per key, using null-safe equality.

    Adaptive query execution broadcasts the lookup if it is small, and otherwise splits skewed partitions
    across tasks. Splitting requires that neither of the join's shuffles is shared with another operator,
    which is not the case for a plain join next to an aggregate or window on the same key. A null-safe
    comparison requires a different partitioning, so this join always gets its own shuffles.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " and ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def build_bloom_filter(keys_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches every row whose key is in ``keys_df``, with few false positives.

    It probes a bitmap of hashed keys during the scan, which avoids shuffling wide rows that a later exact join would
    drop. The bitmap size is capped: the false positive rate is under 2% up to two million keys, and rises beyond that.
    """
    bit_index = xxhash64(*keys).bitwiseAND(63).cast("int")
    word_index = (
        shiftright(xxhash64(*keys), 6).bitwiseAND(_BITMAP_WORDS - 1).cast("int")
    )
    masks_df = keys_df.groupBy(word_index).agg(
        bit_or(call_function("shiftleft", lit(1).cast("long"), bit_index))
    )
    word_indexes, masks = map(np.asarray, masks_df.toArrow().columns)
    bitmap = np.zeros(min(1 << len(word_indexes).bit_length(), _BITMAP_WORDS), np.int64)
    np.bitwise_or.at(bitmap, word_indexes % len(bitmap), masks)
    bitmap_subquery = keys_df.sparkSession.createDataFrame(
        pa.table({"bitmap": [bitmap]})
    ).scalar()
    return getbit(get(bitmap_subquery, word_index % len(bitmap)), bit_index) == 1


def diff_by_key(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Full outer join two DataFrames by key, setting ``side`` to ``left_only``, ``right_only`` or ``both``.

    ``side`` reflects key presence only; values are not compared. Conflicting right-side column names get a ``_`` suffix.
    """
    right_aliases = {
        name: f"{name}_"
        for name in right_df.columns
        if name in left_df.columns and name not in keys
    }
    joined_df = left_df.withColumn("_left", lit(True)).join(
        right_df.withColumnsRenamed(right_aliases).withColumn("_right", lit(True)),
        list(keys),
        "full",
    )
    side_expr = "case when _right is null then 'left_only' when _left is null then 'right_only' else 'both' end"
    return joined_df.withColumn("side", expr(side_expr)).drop("_left", "_right")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct non-null dates, ascending. The result size depends on date range, not row count."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores before a step that is expensive relative to its input size.

    Spark sizes partitions by bytes, so it would otherwise run such a step in only a few tasks.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys)
