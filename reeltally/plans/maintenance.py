"""Jobs that rebuild, repair or roll back a store. Each is a single atomic commit and is idempotent."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reeltally.functions.dates import date_literal
from reeltally.operators import statistics
from reeltally.operators.catalogue import build_new_catalogue_rows, relabel
from reeltally.operators.memberships import (
    compute_membership_intervals,
    memberships_as_of,
    merge_memberships,
)
from reeltally.plans.loader import (
    COMPLETE_DATES,
    drop_runs_after,
    get_latest_stored_date,
    mark_dates_complete,
    read_statistics_as_of,
)
from reeltally.schemas import CHANNEL_REELS, REEL_STATS, REELS
from reeltally.sources.store import Store
from reeltally.sources.tables import rebalance_by_date
from reeltally.toolkit.keyed import collect_distinct_dates, skew_join
from reeltally.toolkit.scratch import materialize


def backfill_catalogue(
    store: Store, sightings: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Append new reels from any run, including late-arriving ones, to the catalogue and return the new rows."""
    with store.change() as change:
        return change.append(
            REELS, build_new_catalogue_rows(sightings, store.read(REELS), vocabulary)
        )


def retag(store: Store, vocabulary: DataFrame) -> DataFrame:
    """Relabel the catalogue with a vocabulary and return the old and new labels of the reels that changed."""
    with store.change() as change:
        written = change.replace(REELS, relabel(store.read(REELS), vocabulary))
    label_columns = ["old_cartoon", "old_collection", "cartoon", "cartoon_collection"]
    return written.filter("relabelled").select("reel_id", *label_columns).distinct()


def rebuild_statistics(store: Store, sightings: DataFrame) -> DataFrame:
    """Rebuild the statistics table from the sightings and return its rows, including both removal flags."""
    run_dates = collect_distinct_dates(sightings, "run_date")
    history = statistics.compute_run_statistics(
        sightings, run_dates, REEL_STATS.empty(store.spark), None
    )
    with store.change() as change:
        mark_dates_complete(change, run_dates)
        return change.replace(
            REEL_STATS, rebalance_by_date(history.drop("change"), "data_date")
        )


def rebuild_memberships(
    store: Store, sightings: DataFrame, repair: bool = False
) -> DataFrame:
    """Rebuild and return the memberships from the sightings. With ``repair``, compute their actual validity intervals."""
    if repair:
        history = compute_membership_intervals(sightings)
    else:
        history = merge_memberships(CHANNEL_REELS.empty(store.spark), sightings).select(
            *CHANNEL_REELS.columns
        )
    with store.change() as change:
        return change.replace(CHANNEL_REELS, history)


def sweep_tombstones(store: Store) -> DataFrame:
    """Insert a tombstone for every reel that has no row on the latest date, and return the new tombstones.

    The loader normally does this; the sweep completes histories whose last load was interrupted.
    """
    latest_date = get_latest_stored_date(store)
    existing = store.read(REEL_STATS, [latest_date]).withColumn("swept", lit(False))
    tombstones = statistics.build_tombstones(
        read_statistics_as_of(store, latest_date), latest_date
    ).withColumn("swept", lit(True))
    with store.change() as change:
        mark_dates_complete(change, [latest_date] if latest_date else [])
        return (
            change.put_dates(REEL_STATS, existing.unionByName(tombstones))
            .filter("swept")
            .drop("swept")
        )


def merge_late_files(
    store: Store, sightings: DataFrame, before: date | None = None
) -> DataFrame:
    """Upsert sightings dated before ``before`` (default: the latest stored date) and recompute the adjacent deltas.

    Only date partitions with changed rows are rewritten. Returns the timelines of the affected reels.
    """
    late_sightings = sightings.filter(
        col("run_date") < date_literal(before or get_latest_stored_date(store))
    )
    timelines = materialize(
        statistics.merge_late_sightings(store.read(REEL_STATS), late_sightings),
        "late-timelines",
    )
    upserts = timelines.filter("mended").select(*REEL_STATS.columns)
    affected_partitions = store.read(
        REEL_STATS, collect_distinct_dates(upserts, "data_date")
    )
    unchanged = skew_join(
        affected_partitions, upserts, statistics.STATS_KEY, "left_anti"
    )
    with store.change() as change:
        # A late file may introduce a reel with no rows on later dates, so those dates may no longer be complete.
        change.version.notes.pop(COMPLETE_DATES, None)
        change.put_dates(REEL_STATS, unchanged.unionByName(upserts))
    return timelines.drop("mended")


def compact_statistics(store: Store) -> DataFrame:
    """Deduplicate the statistics to one row per reel and date, and return the rows with their duplicate counts."""
    with store.change() as change:
        return change.replace(
            REEL_STATS,
            rebalance_by_date(
                statistics.deduplicate_with_counts(store.read(REEL_STATS)), "data_date"
            ),
        )


def repair_deltas(store: Store) -> DataFrame:
    """Recompute all deltas from the counters and return the old and new deltas of the rows that changed."""
    recomputed = statistics.with_repaired_deltas(store.read(REEL_STATS))
    with store.change() as change:
        written = change.replace(REEL_STATS, rebalance_by_date(recomputed, "data_date"))
    old_delta_columns = [f"old_{name}" for name in statistics.DELTA_COLUMNS]
    return written.filter("repaired").select(
        *statistics.STATS_KEY, *old_delta_columns, *statistics.DELTA_COLUMNS
    )


def roll_back(store: Store, as_of: date) -> None:
    """Roll back all runs after ``as_of`` so that they can be reloaded. The catalogue is left unchanged.

    Later statistics partitions are only omitted from the new version, so the cost does not depend on their size.
    """
    with store.change() as change:
        change.replace(
            CHANNEL_REELS, memberships_as_of(store.read(CHANNEL_REELS), as_of)
        )
        drop_runs_after(store, change, after=as_of)
