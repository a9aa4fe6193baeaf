"""Queries that replay the archived tables through the streaming jobs, restarting the job after each delivery."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from reeltally.functions.dates import date_literal, to_local_micros
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.memberships import with_channel_counts
from reeltally.operators.sightings import LOAD_ORDER, extract_sightings
from reeltally.operators.statistics import METRIC_COLUMNS
from reeltally.plans.loader import STORED_TABLES, get_latest_stored_date
from reeltally.queries.inputs import create_scratch_store
from reeltally.schemas import (
    CHANNEL_REELS,
    CHANNELS,
    EXPORT_ROWS,
    MANIFEST_LINES,
    REEL_STATS,
    REELS,
    VOCABULARY,
    WORKBOOK_FILES,
)
from reeltally.session import run_concurrently
from reeltally.sources.files import list_archive_files, relativize_path, extract_archive
from reeltally.sources.tables import read_table
from reeltally.streaming import arrivals, loading, reels
from reeltally.streaming.replay import (
    ReplaySource,
    assign_delivery_index,
    replay,
    use_replay_settings,
)
from reeltally.streaming.sink import run_available_now
from reeltally.toolkit.scratch import make_scratch_path


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load each run as its manifest arrives, and return the appended statistics with final labels and open channel counts."""
    store = create_scratch_store(spark, folder, *STORED_TABLES)
    is_already_loaded = col("data_date") <= date_literal(get_latest_stored_date(store))
    vocabulary = read_table(spark, folder, VOCABULARY)
    manifest_source = ReplaySource(
        read_table(spark, folder, MANIFEST_LINES),
        unix_date("run_date"),
        file_per="run_date",
    )
    read_export_rows = partial(read_table, spark, folder, EXPORT_ROWS)
    replay(
        [manifest_source],
        lambda lines: loading.load_landed_runs(
            lines, store, read_export_rows, vocabulary
        ),
    )
    appended = store.read(REEL_STATS).filter(~is_already_loaded.eqNullSafe(True))
    labelled = appended.join(
        select_distinct_reels(store.read(REELS), "cartoon"), "reel_id", "left"
    )
    return with_channel_counts(labelled, store.read(CHANNEL_REELS)).drop(
        "closed_channels"
    )


def stream_landed_workbooks(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Stage workbooks as they land in a watched directory and report each file's staging status."""
    archive = read_table(spark, folder, WORKBOOK_FILES)
    store = create_scratch_store(spark, folder)
    watch_dir = make_scratch_path(spark, "downloads")
    delivery_index = assign_delivery_index(
        archive, to_local_micros("modified_at"), deliveries
    )
    with use_replay_settings(spark):
        for index in range(deliveries):
            extract_archive(archive.filter(delivery_index == index), watch_dir)
            loading.discover_landed_files(store, [watch_dir])
            run_available_now(
                loading.stage_workbooks(loading.read_discovered_files(store), store)
            )
    return loading.build_staging_report(
        store, list_archive_files(archive, watch_dir)
    ).withColumn("path", relativize_path("path", watch_dir))


def stream_new_reels(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an announcement for each new reel as its rows arrive, and aggregate the announcements by run and label."""
    store = create_scratch_store(spark, folder, REELS)
    vocabulary = read_table(spark, folder, VOCABULARY)
    source = _create_export_source(spark, folder, "url", "views", "text")
    replay(
        [source],
        lambda rows: reels.announce_new_reels(
            extract_sightings(rows), store, vocabulary
        ),
    )
    return reels.summarize_announcements(reels.ANNOUNCEMENTS.read(store))


def stream_latest_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each reel's latest counters from late and out-of-order rows."""
    store = create_scratch_store(spark, folder)
    source = _create_export_source(spark, folder, "url", *METRIC_COLUMNS)
    replay(
        [source],
        lambda rows: reels.track_latest_counters(extract_sightings(rows), store),
    )
    return reels.with_vanished_flag(reels.LATEST_COUNTERS.read(store))


def stream_counter_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Emit an alert whenever a reel's views or likes decrease between runs."""
    store = create_scratch_store(spark, folder)
    export_rows = read_table(spark, folder, EXPORT_ROWS).select(
        *LOAD_ORDER, "url", "views", "likes"
    )
    source = ReplaySource(export_rows, unix_date("run_date"))
    replay(
        [source],
        lambda rows: reels.alert_on_counter_drops(extract_sightings(rows), store),
    )
    return store.read(reels.COUNTER_DROPS)


def stream_landing_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Count landed files and rows per hour and channel type, deduplicating redelivered rows."""
    store = create_scratch_store(spark, folder)
    replay(
        [_create_export_source(spark, folder)],
        lambda rows: arrivals.log_arrivals(rows, store),
    )
    return arrivals.compute_hourly_volume(
        store.read(arrivals.FILE_ARRIVALS), read_table(spark, folder, CHANNELS)
    )


def stream_file_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the downloads listed in manifests against landed rows to find overdue files."""
    store = create_scratch_store(spark, folder)
    create_manifest_source = partial(
        ReplaySource,
        read_table(spark, folder, MANIFEST_LINES),
        to_local_micros("logged_at"),
    )
    sources = run_concurrently(
        spark, create_manifest_source, partial(_create_export_source, spark, folder)
    )
    replay(sources, lambda lines, rows: arrivals.log_file_events(lines, rows, store))
    return arrivals.reconcile_file_events(store.read(arrivals.FILE_EVENTS))


def _create_export_source(
    spark: SparkSession, folder: str, *columns: str
) -> ReplaySource:
    export_rows = read_table(spark, folder, EXPORT_ROWS).select(
        *LOAD_ORDER, "channel_id", "landed_at", *columns
    )
    return ReplaySource(export_rows, to_local_micros("landed_at"))
