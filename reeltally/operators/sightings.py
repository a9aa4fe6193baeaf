"""Sightings: the export rows whose URL contains a reel id."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    element_at,
    lag,
    lead,
    shiftright,
    size,
    sort_array,
    struct,
)

from reeltally.functions.dates import is_in_dates
from reeltally.functions.evaluation import with_optimizer_barrier
from reeltally.functions.urls import WATCH_PREFIX, reel_id_of
from reeltally.toolkit.keyed import min_row_by_key

LOAD_ORDER = ("run_date", "file_seq", "row_no")


def extract_sightings(
    export_rows: DataFrame, url_prefix: str = WATCH_PREFIX
) -> DataFrame:
    """Parse ``reel_id`` from the URL, and drop the rows that have none."""
    return export_rows.withColumn(
        "reel_id", with_optimizer_barrier(reel_id_of("url", url_prefix))
    ).filter("reel_id != ''")


def rows_without_id(
    export_rows: DataFrame, url_prefix: str = WATCH_PREFIX
) -> DataFrame:
    """Return the rows that ``extract_sightings`` drops."""
    return export_rows.filter(
        col("url").isNull() | (reel_id_of("url", url_prefix) == "")
    )


def get_first_sightings(
    sightings: DataFrame, keys: Sequence[str], columns: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in load order, with its load position and ``columns``."""
    return min_row_by_key(
        sightings, keys, [*(name for name in LOAD_ORDER if name not in keys), *columns]
    )


def filter_by_run_dates(df: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Keep the rows whose ``run_date`` is in ``run_dates``."""
    return df.filter(is_in_dates("run_date", run_dates))


def sequence_channel_files(df: DataFrame, *columns: str) -> DataFrame:
    """Return the distinct files, each with its ``file_no`` and the ``previous`` and ``next`` file in its channel.

    Files are first bucketed by ranges of 65,536 sequence numbers, and only the buckets are sorted per
    channel. This keeps the sort small even when the files are heavily skewed towards one channel.
    """
    buckets = df.groupBy(
        "channel_id", "run_date", shiftright("file_seq", 16).alias("group_no")
    ).agg(
        sort_array(collect_set(struct("run_date", "file_seq", *columns))).alias("files")
    )
    channel_window = Window.partitionBy("channel_id").orderBy("run_date", "group_no")
    linked_buckets = buckets.withColumns(
        {
            "earlier_files": F.sum(size("files")).over(channel_window) - size("files"),
            "before_group": lag(element_at("files", -1)).over(channel_window),
            "after_group": lead(element_at("files", 1)).over(channel_window),
        }
    )
    explode_expr = """
        inline(transform(files, (file, place) -> struct(
            file as file,
            earlier_files + place + 1 as file_no,
            coalesce(get(files, place - 1), before_group) as previous,
            coalesce(get(files, place + 1), after_group) as next)))"""
    return linked_buckets.selectExpr("channel_id", explode_expr).select(
        "channel_id", "file.*", "file_no", "previous", "next"
    )
