from pathlib import Path

import pytest

from reeltally.schemas import REEL_STATS, REELS, SchemaError
from reeltally.sources.store import Store
from reeltally.sources.tables import read_table
from tests.generated import STORED_DATES
from tests.support import create_df, march_date, collect_sorted


def test_missing_tables_are_empty(store):
    assert store.read(REEL_STATS).dtypes == [
        (field.name, field.dataType.simpleString()) for field in REEL_STATS.schema
    ]
    assert store.read(REEL_STATS).isEmpty() and store.dates(REEL_STATS) == []


def test_transaction_is_visible_only_after_commit(spark, store):
    with store.change() as txn:
        txn.append(REELS, create_df(spark, REELS, [("r1",)]))
        assert store.read(REELS).isEmpty()
    snapshot_df = store.read(REELS)
    with pytest.raises(KeyboardInterrupt), store.change() as txn:
        txn.replace(REELS, create_df(spark, REELS, [("lost",)]))
        raise KeyboardInterrupt
    with store.change() as txn:
        txn.append(REELS, create_df(spark, REELS, [("r2",)]))
    assert collect_sorted(store.read(REELS), "reel_id") == [("r1",), ("r2",)]
    assert collect_sorted(snapshot_df, "reel_id") == [("r1",)]
    assert collect_sorted(
        spark.read.parquet(*store.unused_batches(REELS)), "reel_id"
    ) == [("lost",)]


def test_batch_stays_in_use_until_all_its_dates_are_overwritten(spark, store):
    unused_counts = []
    for days in ([1, 2], [2], [1]):
        with store.change() as txn:
            txn.put_dates(
                REEL_STATS,
                create_df(spark, REEL_STATS, [("r1", march_date(day)) for day in days]),
            )
        unused_counts.append(len(store.unused_batches(REEL_STATS)))
    assert unused_counts == [0, 0, 1]


def test_second_of_two_concurrent_commits_fails(spark, store):
    with pytest.raises(FileExistsError), store.change() as slow_txn:
        slow_txn.append(REELS, create_df(spark, REELS, [("slower",)]))
        with store.change() as fast_txn:
            fast_txn.append(REELS, create_df(spark, REELS, [("faster",)]))
    assert collect_sorted(store.read(REELS), "reel_id") == [("faster",)]


def test_copy_can_overwrite_and_drop_dates_without_modifying_source(
    spark, dirty_folder, tmp_path
):
    source_files = {path: path.read_bytes() for path in Path(dirty_folder).iterdir()}
    source_rows = collect_sorted(read_table(spark, dirty_folder, REEL_STATS))
    store = Store.copy_of(spark, dirty_folder, str(tmp_path), REEL_STATS)
    assert (
        collect_sorted(store.read(REEL_STATS)) == source_rows
        and store.dates(REEL_STATS) == STORED_DATES
    )

    with store.change() as txn:
        txn.drop_dates(REEL_STATS, after=STORED_DATES[1])
        txn.put_dates(
            REEL_STATS,
            create_df(
                spark, REEL_STATS, [("new", STORED_DATES[1]), ("new", march_date(9))]
            ),
        )
    unchanged_rows = [row[:2] for row in source_rows if row[1] == STORED_DATES[0]]
    expected = [*unchanged_rows, ("new", STORED_DATES[1]), ("new", march_date(9))]
    assert collect_sorted(store.read(REEL_STATS), "reel_id", "data_date") == sorted(
        expected
    )
    assert {
        path: path.read_bytes() for path in Path(dirty_folder).iterdir()
    } == source_files

    with pytest.raises(FileExistsError):
        Store.copy_of(spark, dirty_folder, str(tmp_path), REELS)


def test_append_rejects_schema_mismatch(spark, store):
    invalid_df = create_df(spark, REELS, []).selectExpr(
        "* except (cartoon, text)", "1 as cartoon"
    )
    with pytest.raises(
        SchemaError,
        match="cartoon should be string but is int; text should be string but is missing",
    ):
        with store.change() as txn:
            txn.append(REELS, invalid_df)
