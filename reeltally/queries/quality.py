"""Data quality checks on the registry, collections, exports and stored tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reeltally.queries.inputs import read_all_sightings
from reeltally.reports import collection, registry, store
from reeltally.schemas import (
    CHANNEL_REELS,
    CHANNELS,
    EXPORT_ROWS,
    MANIFEST_LINES,
    REEL_STATS,
    REELS,
)
from reeltally.sources.tables import read_table, read_tables, write_table
from reeltally.toolkit.scratch import make_scratch_path

log = logging.getLogger(__name__)


def registry_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Find unregistered channels and registry rows that make the collector skip, duplicate or corrupt a channel."""
    return registry.registry_problems(
        *read_tables(spark, folder, CHANNELS, EXPORT_ROWS)
    )


def status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each run's failed and total downloads, and the channels recovered by a retry."""
    return collection.status_counts(read_table(spark, folder, MANIFEST_LINES))


def channel_failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find channels whose downloads failed in consecutive runs."""
    return collection.find_failure_streaks(read_table(spark, folder, MANIFEST_LINES))


def validate_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Write invalid export rows to a quarantine table and list each row's validation failures."""
    quarantine_path = make_scratch_path(spark, "quarantine")
    invalid_rows = write_table(
        collection.find_invalid_rows(read_table(spark, folder, EXPORT_ROWS)),
        quarantine_path,
    )
    violations = invalid_rows.selectExpr(
        "file_seq", "row_no", "explode(reasons) as reason", "run_date", "channel_id"
    )
    if counts := dict(violations.groupBy("reason").count().collect()):
        log.warning(
            "faulty export rows by reason: %s, set aside in %s", counts, quarantine_path
        )
    return violations


def short_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Find exports with a sudden drop in reel count, which would incorrectly close memberships."""
    return collection.short_exports(read_all_sightings(spark, folder))


def absence_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each reel absence as a real removal, a failed download or a skipped download."""
    return collection.absence_causes(
        read_all_sightings(spark, folder), read_table(spark, folder, MANIFEST_LINES)
    )


def reel_id_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find videos that are tracked under multiple ids."""
    return collection.find_id_variants(read_all_sightings(spark, folder))


def view_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find reels with conflicting view counts within a run, where the loader keeps only the first."""
    return collection.view_conflicts(read_all_sightings(spark, folder))


def closed_but_listed(spark: SparkSession, folder: str) -> DataFrame:
    """Find closed memberships whose channel still lists the reel."""
    return store.closed_but_listed(
        read_table(spark, folder, CHANNEL_REELS), read_all_sightings(spark, folder)
    )


def store_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check the three stored tables for cross-table inconsistencies and duplicates."""
    return store.check_integrity(
        *read_tables(spark, folder, REELS, CHANNEL_REELS, REEL_STATS)
    )


def current_reels(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of each reel's latest statistics, title, label and channels."""
    return store.current_reels(
        *read_tables(spark, folder, REEL_STATS, REELS, CHANNEL_REELS)
    )
