"""Tests for the store's state after maintenance jobs. Their return values are compared with SQL in test_queries."""

import pytest

from reeltally.operators.sightings import extract_sightings
from reeltally.plans import maintenance, migrations
from reeltally.plans.loader import STORED_TABLES, load_runs, get_pending_runs
from reeltally.schemas import (
    CHANNELS,
    EXPORT_ROWS,
    LOAD_INPUT,
    MANIFEST_LINES,
    REEL_STATS,
    REELS,
    VOCABULARY,
)
from reeltally.sources.store import Store
from reeltally.sources.tables import read_table, read_tables
from tests.generated import STORED_DATES
from tests.support import create_df, sort_rows, march_date, collect_sorted


@pytest.fixture
def store(spark, dirty_folder, tmp_path):
    return Store.copy_of(spark, dirty_folder, str(tmp_path), *STORED_TABLES)


def test_tombstone_sweep_preserves_existing_rows_and_is_idempotent(dirty, store):
    tombstones = collect_sorted(maintenance.sweep_tombstones(store))
    assert tombstones and maintenance.sweep_tombstones(store).isEmpty()
    assert collect_sorted(store.read(REEL_STATS)) == sort_rows(
        dirty.rows["reel_stats"] + tombstones
    )


def test_late_file_merge_updates_only_affected_reels_and_is_idempotent(
    spark, dirty, dirty_folder, store
):
    sightings_df = extract_sightings(read_table(spark, dirty_folder, EXPORT_ROWS))
    timelines = collect_sorted(
        maintenance.merge_late_files(store, sightings_df).drop("late")
    )
    merged_rows = collect_sorted(store.read(REEL_STATS))
    late_reel_ids = {row[0] for row in timelines}
    assert set(timelines) <= set(merged_rows)
    unaffected_rows = [
        row for row in dirty.rows["reel_stats"] if row[0] not in late_reel_ids
    ]
    assert unaffected_rows and [
        row for row in merged_rows if row[0] not in late_reel_ids
    ] == sort_rows(unaffected_rows)

    maintenance.merge_late_files(store, sightings_df)
    assert collect_sorted(store.read(REEL_STATS)) == merged_rows


def test_next_load_tombstones_reel_seen_only_in_late_file(spark, store):
    maintenance.sweep_tombstones(store)
    exports_df = create_df(
        spark,
        LOAD_INPUT,
        [(1, 1, STORED_DATES[0], "A", "late"), (2, 1, march_date(9), "A", "r1")],
    )
    maintenance.merge_late_files(store, extract_sightings(exports_df))
    result = load_runs(
        store, get_pending_runs(store, exports_df), VOCABULARY.empty(spark)
    )
    assert collect_sorted(
        result.statistics.filter("reel_id = 'late'"), "data_date", "removed"
    ) == [(march_date(9), 1)]


def test_compaction_is_idempotent(store):
    maintenance.compact_statistics(store)
    compacted_rows = collect_sorted(store.read(REEL_STATS))
    assert set(
        collect_sorted(maintenance.compact_statistics(store), "copies", "variants")
    ) == {(1, 1)}
    assert (
        collect_sorted(store.read(REEL_STATS)) == compacted_rows
        and store.dates(REEL_STATS) == STORED_DATES
    )


def test_delta_repair_is_idempotent(store):
    assert not maintenance.repair_deltas(store).isEmpty()
    assert maintenance.repair_deltas(store).isEmpty()


def test_retag_updates_only_changed_labels(spark, dirty, dirty_folder, store):
    vocabulary_df = read_table(spark, dirty_folder, VOCABULARY)
    new_labels = {
        row.reel_id: row[3:]
        for row in maintenance.retag(store, vocabulary_df).collect()
    }
    expected = [
        (*row[:3], *new_labels.get(row[0], row[3:5]), *row[5:])
        for row in dirty.rows["reels"]
    ]
    assert new_labels and collect_sorted(store.read(REELS)) == sort_rows(expected)
    assert maintenance.retag(store, vocabulary_df).isEmpty()


def test_catalogue_backfill_is_idempotent(spark, dirty, dirty_folder, store):
    exports_df, vocabulary_df = read_tables(
        spark, dirty_folder, EXPORT_ROWS, VOCABULARY
    )
    added_rows = collect_sorted(
        maintenance.backfill_catalogue(
            store, extract_sightings(exports_df), vocabulary_df
        ),
        *REELS.columns
    )
    assert (
        added_rows
        and maintenance.backfill_catalogue(
            store, extract_sightings(exports_df), vocabulary_df
        ).isEmpty()
    )
    assert collect_sorted(store.read(REELS)) == sort_rows(
        dirty.rows["reels"] + added_rows
    )


def test_id_merge_replaces_only_reels_with_multiple_ids_and_is_idempotent(dirty, store):
    id_variants = {"r1", "r1&t=5"}
    for table, merged_df in migrations.merge_reel_ids(store).items():
        unaffected_rows = [
            row for row in dirty.rows[table.name] if row[0] not in id_variants
        ]
        assert set(collect_sorted(merged_df, "reel_id")) == {
            ("r1",) for row in dirty.rows[table.name] if row[0] in id_variants
        }
        assert collect_sorted(store.read(table)) == sort_rows(
            [*unaffected_rows, *merged_df.collect()]
        )
    assert all(
        merged_df.isEmpty() for merged_df in migrations.merge_reel_ids(store).values()
    )


def test_downsampling_keeps_whole_recent_weeks_at_full_resolution_and_is_idempotent(
    spark, tmp_path
):
    # 4, 11 and 18 March are Mondays.
    deltas_by_day = {
        4: (0, 100),
        5: (1, 7),
        10: (5, -2),
        11: (1, None),
        17: (6, None),
        18: (1, 1),
        19: (1, 1),
        26: (7, 1),
    }
    rows = [
        ("r", march_date(day), day, None, None, None, None, gain, gap, 0)
        for day, (gap, gain) in deltas_by_day.items()
    ]
    store = Store(spark, str(tmp_path))
    with store.change() as change:
        change.put_dates(REEL_STATS, create_df(spark, REEL_STATS, rows))
    for _ in range(2):
        migrations.downsample_statistics(store, full_days=2)
        assert collect_sorted(
            store.read(REEL_STATS), "views", "delta_days", "views_delta"
        ) == [
            (4, 0, 100),
            (10, 6, 5),
            (17, 7, None),
            (18, 1, 1),
            (19, 1, 1),
            (26, 7, 1),
        ]


def test_archiving_loses_no_rows_and_is_idempotent(spark, dirty, store):
    closed_flags = {"A": 1, "B": 2, "C": 0, "E": None}
    channels_df = create_df(
        spark,
        CHANNELS,
        [
            {"channel_id": channel_id, "flag_closed": flag}
            for channel_id, flag in closed_flags.items()
        ],
    )
    assert set(
        collect_sorted(
            migrations.archive_closed_channels(store, channels_df), "retired"
        )
    ) == {(False,), (True,)}
    assert migrations.archive_closed_channels(store, channels_df).isEmpty()
    for table, archive_table in migrations.ARCHIVE_TABLES.items():
        assert not store.read(archive_table).isEmpty()
        assert collect_sorted(
            store.read(table).union(store.read(archive_table))
        ) == sort_rows(dirty.rows[table.name])
