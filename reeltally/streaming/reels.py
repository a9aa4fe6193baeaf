"""Track reels as export rows arrive, without waiting for their run to be loaded.

Per-reel state never expires and has downstream readers, so it is kept in store tables rather than
in Spark's state store. Each micro-batch is pre-aggregated per reel before the shuffle and then
appended. Batches are merged on read, and ``compact_tables`` persists the merged result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    countDistinct,
    datediff,
    expr,
    lag,
    struct,
    unix_date,
)
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.text import extract_raw_title, title_of
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.sightings import LOAD_ORDER, get_first_sightings
from reeltally.operators.statistics import METRIC_COLUMNS
from reeltally.operators.tagging import with_labels
from reeltally.schemas import DATE, DOUBLE, LONG, REELS, TEXT, Table, build_schema
from reeltally.sources.store import Change, Store
from reeltally.streaming.sink import MergeOnReadTable, create_store_writer
from reeltally.toolkit.keyed import max_row_by_key, min_row_by_key, build_bloom_filter
from reeltally.toolkit.scratch import materialize


def _merge_announcements(announcements: DataFrame) -> DataFrame:
    return min_row_by_key(
        announcements,
        ["reel_id"],
        [*LOAD_ORDER, "channel_id", "views", "reel_name", "cartoon"],
    )


def _merge_counters(counters: DataFrame) -> DataFrame:
    newest_first = struct(
        -unix_date("last_seen"),
        "file_seq",
        "row_no",
        "last_seen",
        "channel_id",
        *METRIC_COLUMNS
    )
    return (
        counters.groupBy("reel_id")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.min(newest_first).alias("newest"),
            F.max("peak_views").alias("peak_views"),
        )
        .select("*", "newest.*")
    )


def _merge_readings(readings: DataFrame) -> DataFrame:
    return max_row_by_key(
        readings, ["reel_id", "counter"], ["run_date", "current_value"]
    )


_ANNOUNCEMENT_SCHEMA = build_schema(
    reel_id=TEXT,
    run_date=DATE,
    file_seq=LONG,
    row_no=LONG,
    channel_id=TEXT,
    views=LONG,
    reel_name=TEXT,
    cartoon=TEXT,
)
_COUNTERS_SCHEMA = build_schema(
    reel_id=TEXT,
    first_seen=DATE,
    last_seen=DATE,
    file_seq=LONG,
    row_no=LONG,
    channel_id=TEXT,
    views=LONG,
    likes=LONG,
    comments=LONG,
    er=DOUBLE,
    peak_views=LONG,
)
_READING_SCHEMA = build_schema(
    reel_id=TEXT, run_date=DATE, counter=TEXT, current_value=LONG
)

ANNOUNCEMENTS = MergeOnReadTable(
    Table("announcements", _ANNOUNCEMENT_SCHEMA), _merge_announcements
)
LATEST_COUNTERS = MergeOnReadTable(
    Table("latest_counters", _COUNTERS_SCHEMA), _merge_counters
)
LAST_READINGS = MergeOnReadTable(
    Table("last_readings", _READING_SCHEMA), _merge_readings
)
COUNTER_DROPS = Table(
    "counter_drops",
    build_schema(
        reel_id=TEXT,
        run_date=DATE,
        counter=TEXT,
        previous_date=DATE,
        previous_value=LONG,
        current_value=LONG,
    ),
)


def announce_new_reels(
    sightings: DataFrame, store: Store, vocabulary: DataFrame
) -> DataStreamWriter:
    """Upsert one labelled announcement per uncatalogued reel. A late-arriving earlier sighting replaces it."""

    def upsert_batch(batch_df: DataFrame, change: Change) -> None:
        first_df = get_first_sightings(
            batch_df,
            ["reel_id"],
            ["channel_id", "views", extract_raw_title("text").alias("raw")],
        )
        first_df = materialize(first_df, "first-sightings")
        existing_df = select_distinct_reels(
            store.read(REELS).filter(build_bloom_filter(first_df, ["reel_id"]))
        )
        new_df = first_df.join(existing_df, "reel_id", "left_anti")
        ANNOUNCEMENTS.upsert(
            change,
            with_labels(new_df.withColumn("reel_name", title_of("raw")), vocabulary),
        )

    return create_store_writer(sightings, store, ANNOUNCEMENTS.table.name, upsert_batch)


def summarize_announcements(announcements: DataFrame) -> DataFrame:
    """Return the new reel count, distinct channel count and total initial views per run and label."""
    return announcements.groupBy("run_date", "cartoon").agg(
        count("*").alias("new_reels"),
        countDistinct("channel_id").alias("channels"),
        expr("coalesce(sum(views), 0) as first_views"),
    )


def track_latest_counters(sightings: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert each reel's latest counters. The merge uses only min and max, so arrival order does not matter."""

    def upsert_batch(batch_df: DataFrame, change: Change) -> None:
        updates_df = batch_df.selectExpr(
            "*",
            "run_date as first_seen",
            "run_date as last_seen",
            "views as peak_views",
        )
        LATEST_COUNTERS.upsert(change, updates_df)

    return create_store_writer(
        sightings, store, LATEST_COUNTERS.table.name, upsert_batch
    )


def with_vanished_flag(
    latest_counters_df: DataFrame, after_days: int = 14
) -> DataFrame:
    """Flag reels that were last seen more than ``after_days`` days before the latest run."""
    latest_run_date = latest_counters_df.select(F.max("last_seen")).scalar()
    is_vanished = datediff(latest_run_date, "last_seen") > after_days
    return latest_counters_df.drop("file_seq", "row_no").withColumn(
        "vanished", is_vanished
    )


def alert_on_counter_drops(sightings: DataFrame, store: Store) -> DataStreamWriter:
    """Append an alert whenever views or likes fall below a reel's last valid reading.

    Each run must arrive in a single micro-batch, and runs must arrive in date order.
    """
    counter_window = Window.partitionBy("reel_id", "counter").orderBy("run_date")

    def detect_drops(batch_df: DataFrame, change: Change) -> None:
        first_df = get_first_sightings(
            batch_df, ["reel_id", "run_date"], ["views", "likes"]
        )
        readings_df = first_df.unpivot(
            ["reel_id", "run_date"], ["views", "likes"], "counter", "current_value"
        )
        readings_df = materialize(readings_df.filter("current_value >= 0"), "readings")
        previous_df = _merge_readings(
            store.read(LAST_READINGS.table).filter(
                build_bloom_filter(readings_df, ["reel_id"])
            )
        )
        lagged_df = readings_df.unionByName(previous_df).withColumns(
            {
                "previous_date": lag("run_date").over(counter_window),
                "previous_value": lag("current_value").over(counter_window),
            }
        )
        change.append(
            COUNTER_DROPS,
            lagged_df.filter("current_value < previous_value").select(
                *COUNTER_DROPS.columns
            ),
        )
        LAST_READINGS.upsert(change, readings_df)

    return create_store_writer(sightings, store, COUNTER_DROPS.name, detect_drops)


def compact_tables(store: Store) -> None:
    """Compact the merge-on-read tables written by these streams. Run periodically, between micro-batches."""
    for table in (ANNOUNCEMENTS, LATEST_COUNTERS, LAST_READINGS):
        table.compact(store)
