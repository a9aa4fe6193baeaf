"""Migrations that rewrite a store's history. Each is a single atomic commit, so an interruption loses no data."""

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from reeltally.functions.text import null_if_empty
from reeltally.functions.urls import base_id_of
from reeltally.operators.memberships import one_per_pair
from reeltally.operators.statistics import (
    STATS_KEY,
    VALUE_COLUMNS,
    roll_up_by_week,
    with_repaired_deltas,
)
from reeltally.plans.loader import COMPLETE_DATES, STORED_TABLES, get_latest_stored_date
from reeltally.schemas import CHANNEL_REELS, LANDED_ROWS, REEL_STATS, REELS, Table
from reeltally.session import run_concurrently
from reeltally.sources.store import Change, Store
from reeltally.sources.tables import rebalance_by_date
from reeltally.toolkit.keyed import (
    max_row_by_key,
    min_row_by_key,
    build_bloom_filter,
    skew_join,
)
from reeltally.toolkit.scratch import materialize

ARCHIVE_TABLES = {
    table: Table(f"archived_{table.name}", table.schema) for table in STORED_TABLES
}


def merge_reel_ids(store: Store) -> dict[Table, DataFrame]:
    """Normalize reel ids to their base id, merging histories that were split by URL parameters or other URL formats.

    Counters are never summed, because the id variants all measure the same video. Returns each table's merged rows.
    """
    tables = {table: store.read(table) for table in STORED_TABLES}
    base_id = coalesce(null_if_empty(base_id_of(col("reel_id"))), "reel_id")
    reel_ids = reduce(
        DataFrame.union, (rows.select("reel_id") for rows in tables.values())
    )
    affected_base_ids = materialize(
        reel_ids.filter(base_id != col("reel_id"))
        .select(base_id.alias("base"))
        .distinct(),
        "bases",
    )
    split_affected = _make_key_splitter(affected_base_ids, "base")

    def merge_table(change: Change, table: Table) -> DataFrame:
        affected, unaffected = split_affected(tables[table].withColumn("base", base_id))
        rekeyed = affected.withColumnsRenamed({"reel_id": "old_id", "base": "reel_id"})
        merged = materialize(
            _DEDUPLICATORS[table](rekeyed).select(*table.columns), "merged"
        )
        _overwrite_table(change, table, unaffected.drop("base").unionByName(merged))
        return merged

    with store.change() as change:
        return dict(
            zip(
                tables,
                run_concurrently(
                    store.spark,
                    *(partial(merge_table, change, table) for table in tables),
                ),
            )
        )


def downsample_statistics(store: Store, full_days: int = 28) -> DataFrame:
    """Downsample weeks that end before the last ``full_days`` days to one row per reel and week. Returns the table."""
    latest_date = get_latest_stored_date(store)
    cutoff = latest_date and latest_date - timedelta(
        full_days + (latest_date.weekday() - full_days) % 7
    )
    with store.change() as change:
        metadata = change.version.notes
        metadata[COMPLETE_DATES] = [
            day
            for day in metadata.get(COMPLETE_DATES, ())
            if cutoff and day >= cutoff.isoformat()
        ]
        return _overwrite_table(
            change,
            REEL_STATS,
            rebalance_by_date(
                roll_up_by_week(store.read(REEL_STATS), cutoff), "data_date"
            ),
        )


def archive_closed_channels(store: Store, channels: DataFrame) -> DataFrame:
    """Move closed channels' memberships, and all rows of reels with no other membership, to ``ARCHIVE_TABLES``.

    Later loads stop writing a tombstone for these ``retired`` reels on every run. Returns archived row counts per reel.
    """
    closed_channels = (
        channels.filter("flag_closed != 0")
        .select("channel_id", lit(True).alias("moves"))
        .distinct()
    )
    memberships = materialize(
        skew_join(store.read(CHANNEL_REELS), closed_channels, ["channel_id"], "left"),
        "memberships",
    )
    reels = memberships.groupBy("reel_id").agg(
        count("moves").alias("membership_rows"),
        expr("count(distinct if(moves, null, channel_id)) as channels_left"),
    )
    reels = materialize(
        reels.filter("membership_rows > 0").withColumn(
            "retired", expr("channels_left = 0")
        ),
        "reels",
    )
    split_retired = _make_key_splitter(
        reels.filter("retired").select("reel_id"), "reel_id"
    )

    def archive_rows(
        change: Change, table: Table, to_archive: DataFrame, to_retain: DataFrame
    ) -> DataFrame:
        _overwrite_table(change, table, table.conform(to_retain))
        return change.append(ARCHIVE_TABLES[table], table.conform(to_archive))

    with store.change() as change:
        catalogue, stats, _ = run_concurrently(
            store.spark,
            partial(archive_rows, change, REELS, *split_retired(store.read(REELS))),
            partial(
                archive_rows, change, REEL_STATS, *split_retired(store.read(REEL_STATS))
            ),
            partial(
                archive_rows,
                change,
                CHANNEL_REELS,
                memberships.filter("moves"),
                memberships.filter("moves is null"),
            ),
        )
    catalogue = catalogue.groupBy("reel_id").agg(count("*").alias("catalogue_rows"))
    stats = stats.groupBy("reel_id").agg(
        count("*").alias("stats_rows"), F.max("data_date").alias("last_date")
    )
    return (
        reels.join(catalogue, "reel_id", "left")
        .join(stats, "reel_id", "left")
        .fillna(0, ["catalogue_rows", "stats_rows"])
        .select(
            "reel_id",
            "retired",
            "membership_rows",
            "catalogue_rows",
            "stats_rows",
            "last_date",
            "channels_left",
        )
    )


def _make_key_splitter(
    target_keys: DataFrame, key: str
) -> Callable[[DataFrame], tuple[DataFrame, DataFrame]]:
    """Return a function that splits rows into (matched, unmatched) by a small key set, shuffling only Bloom filter hits."""
    might_match = build_bloom_filter(target_keys, [key])

    def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        matched, false_positives = (
            skew_join(rows.filter(might_match), target_keys, [key], how)
            for how in ("left_semi", "left_anti")
        )
        return matched, rows.filter(~might_match).unionByName(false_positives)

    return split


def _overwrite_table(change: Change, table: Table, rows: DataFrame) -> DataFrame:
    # Drop the landed rows, because reloading past runs from them would undo the migration.
    change.version.dates.pop(LANDED_ROWS.name, None)
    return change.replace(table, rows)


def _deduplicate_catalogue(rows: DataFrame) -> DataFrame:
    return min_row_by_key(
        rows,
        ["reel_id"],
        [expr("old_id != reel_id as is_variant"), "old_id", *REELS.columns[1:]],
    )


def _deduplicate_statistics(rows: DataFrame) -> DataFrame:
    return with_repaired_deltas(
        max_row_by_key(rows, STATS_KEY, [expr("-removed as present"), *VALUE_COLUMNS])
    )


_DEDUPLICATORS = {
    REELS: _deduplicate_catalogue,
    CHANNEL_REELS: one_per_pair,
    REEL_STATS: _deduplicate_statistics,
}
