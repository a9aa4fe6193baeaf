import os
from collections import namedtuple
from datetime import UTC, datetime

import pytest
from reeltally.plans.landing import load_landing
from reeltally.plans.loader import load_runs, get_pending_runs
from reeltally.plans.maintenance import roll_back
from reeltally.queries import files
from reeltally.queries.sql import load_sql
from reeltally.schemas import CHANNEL_REELS, LOAD_INPUT, REEL_STATS, REELS, VOCABULARY
from tests.naive import ExportRow, NaiveStore, expected_sheet_rows, reel_id
from tests.support import (
    connect_duckdb,
    create_df,
    sort_rows,
    march_date,
    collect_sorted,
)
from tests.workbook_builder import build_export_workbook

Entry = namedtuple(
    "Entry", "manifest_path line_no flag path channel_id workbook run_date"
)


@pytest.fixture(scope="module")
def entries(dirty_folder):
    conn = connect_duckdb(dirty_folder)
    run_dates = {
        row[:2]: row[5]
        for row in conn.execute(load_sql("manifest_run_dates")).fetchall()
    }
    manifest_entries = []
    for manifest, line_no, section, _, flag, path, _, _, channel_id in conn.execute(
        load_sql("read_manifest")
    ).fetchall():
        workbook = path and f"{os.path.dirname(manifest)}/{path.removeprefix('./')}"
        manifest_entries.append(
            Entry(
                manifest,
                line_no,
                flag,
                path,
                channel_id,
                workbook,
                run_dates[manifest, section],
            )
        )
    return sorted(manifest_entries)


@pytest.fixture(scope="module")
def loadable(entries):
    return [entry for entry in entries if entry.flag == "OK" and entry.channel_id]


def test_reports_file_status_for_each_manifest_entry(
    spark, dirty, dirty_folder, entries
):
    def get_expected_status(entry):
        if entry.flag != "OK":
            return "failed", 0
        if entry.path in (None, "none"):
            return "no_path", 0
        if dirty.sheets.get(entry.workbook) is None:
            return "unreadable" if entry.workbook in dirty.sheets else "missing", 0
        rows = expected_sheet_rows(dirty, entry.workbook)
        return "loadable" if rows else "empty", len(rows)

    expected = [
        (*entry[:2], entry.channel_id, *get_expected_status(entry)) for entry in entries
    ]
    assert {row[3] for row in expected} == {
        "failed",
        "no_path",
        "missing",
        "unreadable",
        "empty",
        "loadable",
    }
    assert collect_sorted(files.export_file_status(spark, dirty_folder)) == sort_rows(
        expected
    )


def test_joins_each_workbook_row_to_its_manifest_entry(
    spark, dirty, dirty_folder, loadable
):
    expected = [
        (
            *entry[:2],
            row_no,
            entry.run_date,
            entry.channel_id,
            reel_id(url),
            url,
            *cells,
        )
        for entry in loadable
        for row_no, url, *cells in expected_sheet_rows(dirty, entry.workbook)
        if reel_id(url)
    ]
    assert collect_sorted(files.attach_manifest(spark, dirty_folder)) == sort_rows(
        expected
    )


def collect(folder, downloads):
    """Append a manifest section and write each channel's workbook with the given March modification time."""
    (folder / "data").mkdir(parents=True, exist_ok=True)
    lines = ["+++;+;+;+;"]
    for channel_id, (day, hour, content) in downloads.items():
        path = folder / "data" / f"{channel_id} ({day}-{hour}).xlsx"
        if isinstance(content, dict):
            content = build_export_workbook(
                [
                    (reel, content[reel], 0, 0, 0.0, f"[{reel} ёжики]", None)
                    for reel in content
                ]
            )
        path.write_bytes(content)
        os.utime(path, (0, datetime(2024, 3, day, hour, tzinfo=UTC).timestamp()))
        lines.append(f"u;OK;.\\data\\{path.name};Канал;песни;{channel_id};")
    with open(folder / "manifest.csv", "a", encoding="cp1251") as manifest:
        manifest.write("\n".join(lines) + "\ncut;li\n")


def test_loads_landing_folder_incrementally(spark, store, tmp_path):
    landing_dir = tmp_path / "landing" / "desk 1"
    rules_path = tmp_path / "rules.csv"
    rules_path.write_text("key;project;channel\nёжик;Ёжики;any\n", encoding="utf-8")

    def load():
        return load_landing(store, [str(landing_dir)], str(rules_path)).runs.dates

    def read_stats():
        return collect_sorted(
            store.read(REEL_STATS), "data_date", "reel_id", "views_delta", "removed"
        )

    collect(landing_dir, {"A": (1, 23, {"r1": 10}), "B": (2, 0, {"r2": 20})})
    assert load() == [march_date(2)], "a collection across midnight is one run"
    first_run_stats = [(march_date(2), "r1", 10, 0), (march_date(2), "r2", 20, 0)]
    assert read_stats() == first_run_stats
    assert collect_sorted(store.read(REELS), "cartoon") == [("Ёжики",)] * 2

    collect(landing_dir, {"A": (5, 9, {"r1": 15}), "B": (5, 9, b"")})
    assert load() == [march_date(5)]
    assert read_stats() == [
        *first_run_stats,
        (march_date(5), "r1", 5, 0),
        (march_date(5), "r2", 0, 1),
    ]
    assert (
        collect_sorted(store.read(CHANNEL_REELS), "date_removed") == [(None,)] * 2
    ), "a broken file closes nothing"
    quarantine_glob = f"{store.folder.uri}/quarantine/*"
    assert collect_sorted(
        spark.read.parquet(f"{quarantine_glob}/workbooks"), "channel_id", "status"
    ) == [("B", "unreadable")]
    truncated_lines_df = spark.read.parquet(f"{quarantine_glob}/manifest_lines")
    assert collect_sorted(truncated_lines_df, "line_no", "line") == [
        (4, "cut;li"),
        (8, "cut;li"),
    ]

    collect(landing_dir, {"B": (5, 14, {"r2": 26})})
    assert load() == [march_date(5)], "a retry on the same day replaces the run"
    assert read_stats() == [
        *first_run_stats,
        (march_date(5), "r1", 5, 0),
        (march_date(5), "r2", 6, 0),
    ]

    version = store.version()
    assert load() == [] and store.version() == version


@pytest.fixture
def no_rules(tmp_path) -> str:
    (tmp_path / "_rules.csv").write_text("key;project;channel\n")
    return str(tmp_path / "_rules.csv")


def build_expected_store(
    files: list[tuple[int, str, dict]], repair: bool = False
) -> NaiveStore:
    """Return the reference store after loading files given as (day in March, channel ID, views by reel), in order."""
    return NaiveStore([], repair).load(
        [
            ExportRow(
                file_seq,
                row_no,
                march_date(day),
                channel_id,
                reel,
                views[reel],
                0,
                0,
                0.0,
                f"[{reel} ёжики]",
                None,
            )
            for file_seq, (day, channel_id, views) in enumerate(files)
            for row_no, reel in enumerate(views)
        ]
    )


def test_late_file_is_merged_into_statistics_loaded_from_another_source(
    spark, store, tmp_path, no_rules
):
    other_source_df = create_df(
        spark, LOAD_INPUT, [(1, 1, march_date(3), "A", "r1", 30)]
    )
    load_runs(store, get_pending_runs(store, other_source_df), VOCABULARY.empty(spark))
    collect(tmp_path / "desk", {"A": (2, 9, {"r1": 20, "r2": 1})})
    collect(tmp_path / "desk", {"A": (4, 9, {"r1": 34})})
    assert load_landing(store, [str(tmp_path / "desk")], no_rules).runs.dates == [
        march_date(4)
    ]
    assert collect_sorted(
        store.read(REEL_STATS), "reel_id", "data_date", "views_delta"
    ) == [
        ("r1", march_date(2), 20),
        ("r1", march_date(3), 10),
        ("r1", march_date(4), 4),
        ("r2", march_date(2), 1),
        ("r2", march_date(4), 0),
    ]
    assert collect_sorted(store.read(REELS), "reel_id") == [("r1",), ("r2",)]
