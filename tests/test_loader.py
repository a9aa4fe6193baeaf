import pytest
from pyspark.sql.functions import col, lit

from reeltally.functions.urls import WATCH_PREFIX
from reeltally.plans.loader import (
    STORED_TABLES,
    load_runs,
    read_statistics_as_of,
    get_pending_runs,
)
from reeltally.schemas import (
    CHANNEL_REELS,
    EXPORT_ROWS,
    LOAD_INPUT,
    MANIFEST_LINES,
    REEL_STATS,
    REELS,
    REJECTED_ROWS,
    VOCABULARY,
    SchemaError,
)
from reeltally.sources.store import Store
from reeltally.sources.tables import read_tables
from tests.generated import PENDING_DATES
from tests.naive import naive_load
from tests.support import create_df, sort_rows, march_date, collect_sorted

# (day in March, channel ID, {reel ID: (views, likes)}). r2 is removed and reappears; r3 moves from A to B.
THREE_RUNS = [
    (1, "A", {"r1": (100, 10), "r2": (50, 5), "r3": (10, 1)}),
    (1, "B", {"r4": (200, 20)}),
    (4, "A", {"r1": (150, 9)}),
    (4, "B", {"r3": (30, 2), "r4": (260, 25)}),
    (5, "A", {"r1": (150, 9), "r2": (70, 6)}),
    (5, "B", {"r3": (35, 2), "r5": (5, 0)}),
]


def create_exports_df(spark, files, prefix=WATCH_PREFIX):
    return create_df(
        spark,
        LOAD_INPUT,
        [
            (
                file_seq,
                row_no,
                march_date(day),
                channel_id,
                prefix + reel_id,
                *counters,
                0,
                0.5,
                f"[day {day}]",
            )
            for file_seq, (day, channel_id, counters_by_reel) in enumerate(files)
            for row_no, (reel_id, counters) in enumerate(counters_by_reel.items())
        ],
    )


def load(store, exports_df, **options):
    return load_runs(
        store,
        get_pending_runs(store, exports_df, **options),
        VOCABULARY.empty(store.spark),
    )


def read_with_day_numbers(store, table, *columns):
    return [
        tuple(getattr(value, "day", value) for value in row)
        for row in collect_sorted(store.read(table), *columns)
    ]


@pytest.mark.parametrize("repair", [False, True])
def test_three_runs_match_hand_computed_results(spark, store, repair):
    load(store, create_exports_df(spark, THREE_RUNS), repair=repair)

    first_titles = dict(read_with_day_numbers(store, REELS, "reel_id", "reel_name"))
    assert first_titles == {
        "r1": "day 1",
        "r2": "day 1",
        "r3": "day 1",
        "r4": "day 1",
        "r5": "day 5",
    }
    columns = (
        "reel_id",
        "data_date",
        "views",
        "views_delta",
        "likes_delta",
        "delta_days",
        "removed",
    )
    assert read_with_day_numbers(store, REEL_STATS, *columns) == [
        ("r1", 1, 100, 100, 10, 0, 0),
        ("r1", 4, 150, 50, -1, 3, 0),
        ("r1", 5, 150, 0, 0, 1, 0),
        ("r2", 1, 50, 50, 5, 0, 0),
        ("r2", 4, 50, 0, 0, 3, 1),
        ("r2", 5, 70, 20, 1, 1, 0 if repair else 1),
        ("r3", 1, 10, 10, 1, 0, 0),
        ("r3", 4, 30, 20, 1, 3, 0),
        ("r3", 5, 35, 5, 0, 1, 0),
        ("r4", 1, 200, 200, 20, 0, 0),
        ("r4", 4, 260, 60, 5, 3, 0),
        ("r4", 5, 260, 0, 0, 1, 1),
        ("r5", 5, 5, 5, 0, 0, 0),
    ]
    common_memberships = [
        ("r1", "A", 1, None),
        ("r2", "A", 1, 4),
        ("r3", "A", 1, 4),
        ("r4", "B", 1, 5),
        ("r5", "B", 5, None),
    ]
    mode_specific_memberships = (
        [("r2", "A", 5, None), ("r3", "B", 4, None)] if repair else [("r3", "B", 4, 5)]
    )
    assert read_with_day_numbers(store, CHANNEL_REELS) == sort_rows(
        common_memberships + mode_specific_memberships
    )


@pytest.mark.parametrize("repair", [False, True])
def test_replace_latest_fully_overwrites_partial_run(
    spark, dirty, dirty_folder, tmp_path, repair
):
    store = Store.copy_of(spark, dirty_folder, str(tmp_path), *STORED_TABLES)
    exports_df, vocabulary_df = read_tables(
        spark, dirty_folder, EXPORT_ROWS, VOCABULARY
    )
    partial_df = exports_df.filter(
        (col("run_date") != PENDING_DATES[1]) | (col("row_no") < 4)
    )
    load_runs(
        store,
        get_pending_runs(store, partial_df, max_runs=2, repair=repair),
        vocabulary_df,
    )
    load_runs(
        store,
        get_pending_runs(store, exports_df, replace_latest=True, repair=repair),
        vocabulary_df,
    )

    expected = naive_load(dirty, repair)
    assert collect_sorted(store.read(REEL_STATS)) == sort_rows(expected.stats)
    assert collect_sorted(store.read(CHANNEL_REELS)) == sort_rows(expected.memberships)
    assert collect_sorted(store.read(REELS), "reel_id") == sort_rows(
        reel[:1] for reel in expected.reels
    )


def test_skips_old_runs_and_runs_without_valid_reels(spark, store, caplog):
    load(store, create_exports_df(spark, THREE_RUNS[2:4]))
    version_before = store.version()
    second_load = load(
        store, create_exports_df(spark, [*THREE_RUNS[:4], (9, "A", {" ": (1, 1)})])
    )
    assert (
        second_load.runs.skipped == [march_date(1), march_date(4)]
        and second_load.changes().isEmpty()
    )
    assert store.version() == version_before
    assert (
        "skipping runs that are not after 2024-03-04: 2024-03-01, 2024-03-04"
        in caplog.text
    )
    assert "skipping the run of 2024-03-09" in caplog.text


def test_rejects_rows_without_id_using_custom_url_prefix(spark, store):
    load(
        store,
        create_exports_df(
            spark, [(1, "A", {"r1": (1, 1), "\t": (2, 2)})], prefix="tv://"
        ),
        url_prefix="tv://",
    )
    assert read_with_day_numbers(store, REEL_STATS, "reel_id") == [("r1",)]
    assert read_with_day_numbers(store, REJECTED_ROWS, "url", "views") == [
        ("tv://\t", 2)
    ]


def test_incremental_loads_read_only_latest_stored_date(spark, store):
    load(store, create_exports_df(spark, THREE_RUNS))
    assert set(
        collect_sorted(read_statistics_as_of(store, march_date(5)), "data_date")
    ) == {(march_date(5),)}


def test_rejects_stale_pending_runs(spark, store):
    stale_runs = get_pending_runs(store, create_exports_df(spark, THREE_RUNS[4:]))
    load(store, create_exports_df(spark, THREE_RUNS[:2]))
    with pytest.raises(ValueError, match="no longer ends"):
        load_runs(store, stale_runs, VOCABULARY.empty(spark))


def test_rejects_exports_with_schema_mismatch(spark, store):
    with pytest.raises(SchemaError, match="views should be bigint but is string"):
        load(
            store, create_exports_df(spark, THREE_RUNS).withColumn("views", lit("many"))
        )


def test_later_loads_preserve_identical_intervals_from_different_files(spark, store):
    same_day_rows = [
        (file_seq, 1, march_date(1), "A", reel)
        for file_seq, reel in enumerate(["r1", "r2", "r1", "r2"])
    ]
    for rows in (same_day_rows, [(9, 1, march_date(2), "A", "r2")]):
        load(store, create_df(spark, LOAD_INPUT, rows), repair=True)
    assert (
        collect_sorted(store.read(CHANNEL_REELS).filter("reel_id = 'r1'"))
        == [("r1", "A", march_date(1), march_date(1))] * 2
    )
