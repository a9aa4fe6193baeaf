"""Tests for stream restarts and micro-batch boundaries. test_queries compares the streaming results with SQL."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from reeltally.operators.sightings import extract_sightings
from reeltally.plans.loader import STORED_TABLES
from reeltally.schemas import CHANNELS, EXPORT_ROWS, MANIFEST_LINES, VOCABULARY
from reeltally.sources.store import Store
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.workbooks import PARSED_WORKBOOKS
from reeltally.streaming import arrivals, loading, reels
from reeltally.streaming.replay import ReplaySource, replay
from reeltally.streaming.sink import run_available_now
from reeltally.toolkit.filesystem import Folder
from tests.support import (
    assert_matches_sql,
    create_df,
    march_date,
    collect_sorted,
    clone_session,
)
from tests.workbook_builder import build_export_workbook


@pytest.fixture
def store(spark, dirty_folder, tmp_path):
    return Store.copy_of(spark, dirty_folder, str(tmp_path), *STORED_TABLES)


@pytest.fixture
def export_rows(spark, dirty_folder):
    return read_table(spark, dirty_folder, EXPORT_ROWS)


@pytest.fixture
def replay_with_crashes(monkeypatch):
    """Return a ``replay`` variant whose last delivery crashes just before the store commit, then just after it."""
    commit = Folder.create_text

    def crash_before_commit(*_):
        raise OSError("power cut")

    def crash_after_commit(*args):
        commit(*args)
        crash_before_commit()

    def run_replay(source, job):
        for delivery_no in range(source.deliveries):
            source.deliver(delivery_no)
            for crash in (
                (crash_before_commit, crash_after_commit)
                if delivery_no == source.deliveries - 1
                else ()
            ):
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(Folder, "create_text", crash)
                    run_available_now(job(source.stream()))
            run_available_now(job(source.stream()))

    return run_replay


def test_alerts_are_emitted_exactly_once_across_crashes(
    dirty_folder, store, export_rows, replay_with_crashes
):
    source = ReplaySource(export_rows, unix_date("run_date"), deliveries=4)
    replay_with_crashes(
        source, lambda df: reels.alert_on_counter_drops(extract_sightings(df), store)
    )
    assert_matches_sql(
        store.read(reels.COUNTER_DROPS), "stream_counter_drops", dirty_folder
    )


def test_split_and_redelivered_files_are_counted_once_in_any_time_zone(
    spark, dirty_folder, tmp_path, replay_with_crashes
):
    # Some files land at 02:00 on 10 March 2024, which does not exist in this time zone (DST gap).
    session = clone_session(spark, {"spark.sql.session.timeZone": "America/New_York"})
    store = Store(session, str(tmp_path))
    export_rows, channels = read_tables(session, dirty_folder, EXPORT_ROWS, CHANNELS)
    redelivered_df = (
        export_rows.filter("row_no < 9")
        .withColumn("turn", lit(0))
        .union(export_rows.withColumn("turn", lit(1)))
    )
    source = ReplaySource(redelivered_df, col("turn"))
    replay_with_crashes(source, lambda df: arrivals.log_arrivals(df, store))
    volume = arrivals.compute_hourly_volume(
        store.read(arrivals.FILE_ARRIVALS), channels
    )
    assert_matches_sql(volume, "stream_landing_volume", dirty_folder)


def test_upserts_are_independent_of_arrival_order(
    spark, dirty_folder, store, export_rows
):
    vocabulary = read_table(spark, dirty_folder, VOCABULARY)
    shuffled_order = F.hash("file_seq", "row_no").cast("long")
    counters_source = ReplaySource(export_rows, shuffled_order, 3)
    announcements_source = ReplaySource(export_rows, shuffled_order, 3)
    replay(
        [counters_source],
        lambda df: reels.track_latest_counters(extract_sightings(df), store),
    )
    replay(
        [announcements_source],
        lambda df: reels.announce_new_reels(extract_sightings(df), store, vocabulary),
    )
    for expected_unused_count in (0, 6):
        counters = reels.LATEST_COUNTERS.read(store)
        announcements = reels.ANNOUNCEMENTS.read(store)
        assert_matches_sql(
            reels.with_vanished_flag(counters), "stream_latest_counters", dirty_folder
        )
        assert_matches_sql(
            reels.summarize_announcements(announcements),
            "stream_new_reels",
            dirty_folder,
        )
        assert len(store.unused_batches()) == expected_unused_count
        reels.compact_tables(store)
    assert store.read(reels.LATEST_COUNTERS.table).count() == counters.count()


@pytest.mark.parametrize(
    "table, job",
    [
        (reels.LATEST_COUNTERS, reels.track_latest_counters),
        (reels.LAST_READINGS, reels.alert_on_counter_drops),
        (
            reels.ANNOUNCEMENTS,
            lambda df, store: reels.announce_new_reels(
                df, store, VOCABULARY.empty(store.spark)
            ),
        ),
    ],
)
def test_single_row_batch_writes_one_row_regardless_of_table_size(
    spark, store, table, job
):
    rows = [
        (1, row_no, march_date(1), "A", None, None, f"new{row_no}", 5)
        for row_no in range(500)
    ]
    source = ReplaySource(
        create_df(
            spark,
            EXPORT_ROWS,
            [*rows, (2, 0, march_date(2), "A", None, None, "new0", 6)],
        ),
        col("file_seq"),
    )
    replay([source], lambda df: job(extract_sightings(df), store))
    batches = store.version().batches[table.table.name]
    assert [
        spark.read.parquet(f"{store.folder.uri}/{batch}").count() for batch in batches
    ] == [500, 1]


def test_file_arriving_a_month_late_is_counted(spark, store):
    rows = [
        (file_seq, 1, march_date(day), "A", datetime(2024, 3, day))
        for file_seq, day in enumerate([30, 31, 1])
    ]
    replay(
        [ReplaySource(create_df(spark, EXPORT_ROWS, rows), col("file_seq"), 3)],
        lambda df: arrivals.log_arrivals(df, store),
    )
    volume = arrivals.compute_hourly_volume(
        store.read(arrivals.FILE_ARRIVALS), CHANNELS.empty(spark)
    )
    assert collect_sorted(volume, "hour_start", "sheet_rows") == [
        (datetime(2024, 3, day), 1) for day in (1, 30, 31)
    ]


def test_rediscovered_workbook_is_staged_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    landing_dir = tmp_path / "downloads"
    landing_dir.mkdir()
    for filename in ("_first.xlsx", ".second.xlsx"):
        (landing_dir / filename).write_bytes(
            build_export_workbook([(filename, 1, 0, 0, 0.0, "text", None)])
        )
        for _ in range(2):
            loading.discover_landed_files(store, [str(landing_dir)])
        run_available_now(
            loading.stage_workbooks(loading.read_discovered_files(store), store)
        )
    assert collect_sorted(store.read(PARSED_WORKBOOKS), "url") == [
        (".second.xlsx",),
        ("_first.xlsx",),
    ]
