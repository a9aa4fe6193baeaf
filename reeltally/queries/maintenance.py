"""Queries that rebuild, repair and roll back the stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.dates import date_literal
from reeltally.operators.statistics import get_latest_rows
from reeltally.plans import maintenance, migrations
from reeltally.plans.loader import STORED_TABLES, get_latest_stored_date
from reeltally.queries.inputs import (
    read_all_sightings,
    union_tables,
    create_scratch_store,
)
from reeltally.schemas import CHANNEL_REELS, CHANNELS, REEL_STATS, REELS, VOCABULARY
from reeltally.sources.tables import read_table
from reeltally.toolkit.keyed import skew_join


def catalogue_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the catalogue with new reels from all exports, using each reel's first sighting."""
    vocabulary = read_table(spark, folder, VOCABULARY)
    return maintenance.backfill_catalogue(
        create_scratch_store(spark, folder, REELS),
        read_all_sightings(spark, folder),
        vocabulary,
    )


def retag_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Relabel the catalogue with the current vocabulary and list the reels whose labels changed."""
    return maintenance.retag(
        create_scratch_store(spark, folder, REELS),
        read_table(spark, folder, VOCABULARY),
    )


def stats_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the statistics from all exports, including each reel's run-over-run deltas and removals."""
    return maintenance.rebuild_statistics(
        create_scratch_store(spark, folder), read_all_sightings(spark, folder)
    )


def membership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the memberships from all exports, exactly matching the result of loading each run incrementally."""
    return maintenance.rebuild_memberships(
        create_scratch_store(spark, folder), read_all_sightings(spark, folder)
    )


def membership_history_repaired(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the memberships from all exports with their actual validity intervals."""
    return maintenance.rebuild_memberships(
        create_scratch_store(spark, folder),
        read_all_sightings(spark, folder),
        repair=True,
    )


def tombstone_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a tombstone for every reel that has no row on the latest stored date."""
    return maintenance.sweep_tombstones(create_scratch_store(spark, folder, REEL_STATS))


def late_files_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge files that arrived after their run was loaded and return the timelines of the affected reels."""
    return maintenance.merge_late_files(
        create_scratch_store(spark, folder, REEL_STATS),
        read_all_sightings(spark, folder),
    )


def stats_compact(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the statistics to one row per reel and date, and rewrite them partitioned by date."""
    return maintenance.compact_statistics(
        create_scratch_store(spark, folder, REEL_STATS)
    )


def stats_delta_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair stored deltas that are inconsistent with the counters and list the repaired rows."""
    return maintenance.repair_deltas(create_scratch_store(spark, folder, REEL_STATS))


def store_rollback(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """Roll the store back (two weeks by default) and list the memberships open then, with their latest statistics."""
    store = create_scratch_store(spark, folder, CHANNEL_REELS, REEL_STATS)
    latest_date = get_latest_stored_date(store)
    as_of = latest_date and latest_date - timedelta(days)
    if as_of:
        maintenance.roll_back(store, as_of)
    memberships = store.read(CHANNEL_REELS).withColumn("as_of", date_literal(as_of))
    memberships = memberships.filter(
        "as_of is not null and date_removed is null"
    ).distinct()
    return skew_join(
        memberships, get_latest_rows(store.read(REEL_STATS)), ["reel_id"], "left"
    ).select(
        "reel_id",
        "channel_id",
        "as_of",
        "date_add",
        "data_date",
        "views",
        "likes",
        "removed",
    )


def merge_reel_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the histories of videos tracked under multiple ids and return the merged rows from all tables."""
    return union_tables(
        migrations.merge_reel_ids(create_scratch_store(spark, folder, *STORED_TABLES))
    )


def stats_retention(spark: SparkSession, folder: str, full_days: int = 28) -> DataFrame:
    """Downsample old statistics (over four weeks by default) to weekly rows and return the full table."""
    return migrations.downsample_statistics(
        create_scratch_store(spark, folder, REEL_STATS), full_days
    )


def archive_closed_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Archive closed channels' memberships and the reels exclusive to them, and return a summary per reel."""
    store = create_scratch_store(spark, folder, *STORED_TABLES)
    return migrations.archive_closed_channels(
        store, read_table(spark, folder, CHANNELS)
    )
