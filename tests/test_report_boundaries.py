"""Boundary tests for every report, using small inputs and hand-computed results. Day 0 is a Monday."""

from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from reeltally.models.removal import predict_removal_risks
from reeltally.queries.index import discover_queries
from reeltally.schemas import CHANNEL_REELS, CHANNELS
from tests.generated import TABLES
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    create_df,
    collect_sorted,
)

QUERIES = discover_queries()


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(
        query_name: str, expected: list[tuple], columns: str = "*", **tables: list
    ) -> None:
        for table in TABLES:
            pq.write_table(
                create_arrow_table(table, tables.get(table.name, [])),
                tmp_path / f"{table.name}.parquet",
            )
        assert_same_rows(
            QUERIES[query_name](spark, str(tmp_path))
            .select(*columns.split())
            .collect(),
            expected,
        )

    return assert_query_result


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2024, 1, 1) + timedelta(offset)


def make_stat(
    reel_id: str, offset: int, gain: int | None = 0, delta_days: int = 1, **overrides
) -> dict:
    return {
        "reel_id": reel_id,
        "data_date": day(offset),
        "views_delta": gain,
        "delta_days": delta_days,
        "removed": 0,
    } | overrides


def make_reel(
    reel_id: str,
    label: str = "none",
    title: str | None = None,
    published: int | None = None,
    of="none",
) -> tuple:
    return reel_id, day(published), title, label, of


def make_membership(
    reel_id: str, channel_id: str, added: int = 0, removed: int | None = None
) -> tuple:
    return reel_id, channel_id, day(added), day(removed)


def make_export_rows(
    file_seq: int, offset: int, channel_id: str, urls: str, **overrides
) -> list[dict]:
    file_metadata = {
        "file_seq": file_seq,
        "run_date": day(offset),
        "channel_id": channel_id,
    }
    return [
        file_metadata | {"row_no": row_no, "url": url} | overrides
        for row_no, url in enumerate(urls.split())
    ]


def entries(*downloads: tuple[int, str, str, str]) -> list[dict]:
    """Build manifest lines from (day offset, channel ID, flag, path) tuples."""
    return [
        {
            "file_seq": file_seq,
            "run_date": day(offset),
            "channel_id": channel_id,
            "flag": flag,
            "path": path,
        }
        for file_seq, (offset, channel_id, flag, path) in enumerate(downloads)
    ]


def rules(*keywords: str) -> list[tuple]:
    return [
        (rule_no, keyword, keyword.upper()) for rule_no, keyword in enumerate(keywords)
    ]


def test_channel_move_window_includes_day_14(check):
    arrivals = {"early": 4, "same": 5, "edge": 19, "late": 20}
    rows = [
        row
        for reel_id, offset in arrivals.items()
        for row in (
            make_membership(reel_id, "A", 0, 5),
            make_membership(reel_id, "C", offset),
        )
    ]
    expected = [
        ("same", "A", "B", day(5), day(5), 0),
        ("edge", "A", "C", day(5), day(19), 14),
    ]
    check(
        "channel_moves",
        expected,
        channel_reels=[*rows, make_membership("same", "B", 5)],
    )


# Simulates a store loaded in repair mode: the reel is removed from A, re-added on the day it is added to B,
# and later removed from and re-added to B as well.
REOPENED_MEMBERSHIPS = [
    make_membership("r", "A", 0, 2),
    make_membership("r", "A", 4),
    make_membership("r", "B", 4, 30),
    make_membership("r", "B", 31),
]


@pytest.mark.parametrize(
    "name, columns, expected",
    [
        (
            "channel_moves",
            "from_channel_id to_channel_id arrived_on",
            [("A", "B", day(4))],
        ),
        ("channel_overlap", "*", [("A", "B", 1, 1, 1, 1.0, 1, 0)]),
        ("channel_profiles", "channel_id reels open_reels", [("A", 1, 1)]),
        ("channel_source_rank", "channel_id reels_taken", [("A", 1), ("B", 0)]),
    ],
)
def test_reopened_membership_counts_once_and_is_not_a_move(
    check, name, columns, expected
):
    check(
        name,
        expected,
        columns,
        channel_reels=REOPENED_MEMBERSHIPS,
        reels=[make_reel("r")],
        channels=[("A",)],
    )


def test_reopened_membership_does_not_increase_removal_risk(spark):
    memberships = create_df(
        spark, CHANNEL_REELS, [*REOPENED_MEMBERSHIPS[:2], make_membership("s", "A")]
    )
    (first_risk,), (second_risk,) = collect_sorted(
        predict_removal_risks(memberships, CHANNELS.empty(spark), day(9), days=3),
        "risk",
    )
    assert first_risk == second_risk


def test_overlap_counts_same_day_addition_as_first_in_neither_channel(check):
    rows = [
        make_membership("tie", "A"),
        make_membership("tie", "B"),
        make_membership("b", "A", 2),
        make_membership("b", "B", 1, 3),
        make_membership("own", "B"),
    ]
    check("channel_overlap", [("A", "B", 2, 2, 3, 2 / 3, 0, 1)], channel_reels=rows * 2)


def test_membership_includes_added_date_and_excludes_removed_date(check):
    stats = [
        make_stat("r", 0, 9, 0, views=9),
        make_stat("r", 1, 50, 0, views=50),
        make_stat("r", 2, -1, views=49),
        make_stat("r", 3, 7),
    ]
    expected = [
        ("A", day(1), None, 1, 1, 50, 0, 0),
        ("A", day(2), None, 1, 0, 49, -1, 0),
    ]
    check(
        "channel_daily_stats",
        expected,
        reel_stats=stats,
        channel_reels=[make_membership("r", "A", 1, 3)],
    )


def test_median_publishing_gap_handles_even_and_odd_counts(check):
    labels = {0: "Y", 1: "X", 5: "сборник", 15: "none"}
    reels = [
        make_reel(f"r{offset}", label, published=offset)
        for offset, label in labels.items()
    ]
    rows = [make_membership(f"r{offset}", "odd") for offset in labels] + [
        make_membership(f"r{offset}", "even", 0, 1) for offset in (0, 1, 5)
    ]
    expected = [
        ("odd", 4, 4, 1, "X", day(15), 4.0, 10),
        ("even", 3, 0, 1, "X", day(5), 2.5, 4),
        ("new", 0, 0, 0, *[None] * 4),
    ]
    check(
        "channel_profiles",
        expected,
        channel_reels=rows,
        reels=reels,
        channels=[("odd",), ("even",), ("new",)],
    )


def test_open_memberships_are_censored_at_last_known_date(check):
    intervals = [(0, 2), (3, None), (0, 5), (4, 3)]
    rows = [
        make_membership(f"r{i}", "A", *interval) for i, interval in enumerate(intervals)
    ]
    check(
        "membership_survival",
        [("none", 2, 3, 1, 1, 2 / 3), ("none", 5, 1, 1, 0, 0.0)],
        channel_reels=rows,
    )


def test_stored_and_pending_memberships_form_one_network(check):
    rows = [
        make_membership("x", "A", 0, 1),
        make_membership("x", "B"),
        make_membership("y", "C"),
        make_membership("z", "D"),
    ]
    expected = [("A", "A", 3, 2), ("B", "A", 3, 2), ("C", "A", 3, 2), ("D", "D", 1, 1)]
    check(
        "channel_networks",
        expected,
        channel_reels=rows,
        export_rows=make_export_rows(1, 0, "B", "y"),
    )


def test_source_rank_ignores_same_day_additions(check):
    check(
        "channel_source_rank",
        [("A", 0, 0.5), ("B", 0, 0.5)],
        channel_reels=[make_membership("r", "A"), make_membership("r", "B")],
    )


def test_compilation_counts_fully_in_each_project_but_splits_its_gain(check):
    stats = [
        make_stat("both", 0, 9, views=20, removed=1),
        make_stat("first", 0, 5, 0, views=5),
        make_stat("unknown", 0, None),
    ]
    expected = [
        ("X", day(0), 2, 1, 25, 9, 0, 4.5),
        ("Y", day(0), 1, 1, 20, 9, 0, 4.5),
        ("none", day(0), 1, 0, 0, 0, 0, 0.0),
    ]
    reels = [make_reel("both", "сборник", of="Y|X|Y"), make_reel("first", "X")]
    check("project_daily_stats", expected, reel_stats=stats, reels=reels)


def test_weekly_rank_is_shared_by_ties_and_not_carried_over_missing_week(check):
    stats = [
        make_stat("X", 0, 4),
        make_stat("Y", 6, 4),
        make_stat("Z", 6, 2),
        make_stat("X", 7, 3),
        make_stat("Z", 13, -3),
        make_stat("Y", 14, 1),
    ]
    expected = [
        (day(0), "X", 4, 0.4, 1, None, None),
        (day(0), "Y", 4, 0.4, 1, None, None),
        (day(0), "Z", 2, 0.2, 3, None, None),
        (day(7), "X", 3, None, 1, 1, 4),
        (day(7), "Z", -3, None, 2, 3, 2),
        (day(14), "Y", 1, 1.0, 1, None, None),
    ]
    check(
        "project_weekly_share",
        expected,
        reel_stats=stats,
        reels=[make_reel(name, name) for name in "XYZ"],
    )


def test_monthly_rollup_counts_reel_once_under_its_first_channel(check):
    levels = [
        ("both", "songs", "X"),
        ("type", "songs", "*"),
        ("cartoon", "*", "X"),
        ("month", "*", "*"),
    ]
    check(
        "monthly_rollup",
        [
            (day(month_start), *level, 1, gain, 0)
            for month_start, gain in ((0, 2), (31, 4))
            for level in levels
        ],
        reel_stats=[
            make_stat("r", 0, 9, 0),
            make_stat("r", 30, 2),
            make_stat("r", 31, 4),
        ],
        reels=[make_reel("r", "X")],
        channel_reels=[
            make_membership("r", "A", 1),
            make_membership("r", "B", 0, 1),
            make_membership("r", "C", 0),
        ],
        channels=[("A", None, None, "news"), ("B", None, None, "songs\t")],
    )


def test_top_gainers_keeps_ten_and_breaks_ties_by_reel_id(check):
    stats = [
        *(make_stat(reel_id, 0, 3, 2) for reel_id in "abcdefghij"),
        make_stat("z", 0, 2),
        make_stat("flat", 1, 0),
    ]
    check(
        "top_gainers",
        list(enumerate("zabcdefghi", 1)),
        "position reel_id",
        reel_stats=stats,
    )


def test_gain_is_spread_over_interval_ending_on_data_date(check):
    expected = [("none", day(1), 1.5, 1), ("none", day(2), 0.5, 2)]
    check(
        "calendar_day_views",
        expected,
        reel_stats=[
            make_stat("r", 0, 9, 0),
            make_stat("r", 2, 3, 2),
            make_stat("s", 2, -1),
        ],
    )


def test_rolling_windows_look_back_6_13_and_27_days(check):
    gains = {0: 1, 1: 2, 14: 4, 15: 8, 21: 16, 22: 32, 28: 64}
    window_sums = {
        0: (1, 0, 1, None),
        1: (3, 0, 3, None),
        14: (4, 2, 7, 2.0),
        15: (12, 0, 15, None),
        21: (24, 4, 31, 6.0),
        22: (48, 12, 63, 4.0),
        28: (96, 24, 126, 4.0),
    }
    expected = [("r", day(offset), *values) for offset, values in window_sums.items()]
    check(
        "rolling_gains",
        expected,
        reel_stats=[make_stat("r", offset, gain) for offset, gain in gains.items()],
    )


def test_views_at_age_are_interpolated_but_not_extrapolated(check):
    stats = [
        make_stat("r", 7, views=70),
        make_stat("r", 14, views=70, removed=1),
        make_stat("r", 27, views=100),
    ]
    expected = [
        ("r", 7, "X", day(7), day(7), 70.0),
        ("r", 14, "X", day(7), day(27), 80.5),
    ]
    check(
        "views_at_age",
        expected,
        reel_stats=stats,
        reels=[make_reel("r", "X", published=0)],
    )


def test_engagement_median_handles_even_and_odd_counts(check):
    views = {"X1": 1, "X2": 2, "X3": 5, "Y1": 1, "Y2": 4, "Y0": 0}
    stats = [
        make_stat(reel_id, 1, views=count, likes=1 if reel_id == "Y2" else None)
        for reel_id, count in views.items()
    ]
    expected = [
        ("X", 3, 2.0, None, None, None, 5 / 8),
        ("Y", 2, 2.5, 250.0, None, None, 0.8),
    ]
    reels = [make_reel(reel_id, reel_id[0]) for reel_id in views]
    check(
        "engagement_by_project",
        expected,
        reel_stats=[*stats, make_stat("Y0", 0, views=9)],
        reels=reels,
    )


def test_spike_requires_5_prior_rows_20_views_and_over_5x_baseline(check):
    series = {
        "spike": [3] * 5 + [20],
        "few": [3] * 5 + [19],
        "fivefold": [4] * 5 + [20],
        "young": [1] * 4 + [99],
    }
    stats = [
        make_stat(reel_id, offset, gain)
        for reel_id, gains in series.items()
        for offset, gain in enumerate(gains)
    ]
    check("view_spikes", [("spike", day(5), 20, 20, 3)], reel_stats=stats)


def test_gain_quantiles_exclude_tombstones_and_first_observations(check):
    stats = [
        make_stat("r", 0, 99, 0),
        make_stat("r", 1, -3, 2),
        make_stat("r", 2, 0, removed=1),
    ]
    check(
        "approx_gain_quantiles",
        [("none", percentile, 1, -1.5) for percentile in (50, 90, 99)],
        reel_stats=stats,
    )


def test_reel_listed_sunday_and_monday_counts_in_two_weeks_and_one_month(check):
    periods = [
        ("week", day(0), 2),
        ("week", day(7), 1),
        ("month", day(0), 2),
        ("all", day(6), 2),
    ]
    rows = make_export_rows(1, 6, "A", "r s") + make_export_rows(2, 7, "A", "r r")
    check(
        "approx_distinct_reels",
        [("none", *period) for period in periods],
        export_rows=rows,
    )


def test_only_success_after_failure_counts_as_recovery(check):
    manifest_lines = entries(
        (0, "A", "failed", "none"),
        (0, " A", "OK", "none"),
        (0, "B", "OK", "b"),
        (0, "B", "failed", "none"),
        (0, "C", "ok", "c"),
    )
    check(
        "status_counts", [(day(0), 5, 2, 2, 1, 3, 1, 1)], manifest_lines=manifest_lines
    )


def test_failure_streak_requires_two_consecutive_failed_runs(check):
    paths = {0: "none", 1: "a", 2: "none", 9: "none", 10: "a", 11: "none", 12: "none"}
    expected = [("A", day(2), day(9), 2, day(10)), ("A", day(11), day(12), 2, None)]
    check(
        "channel_failure_streaks",
        expected,
        manifest_lines=entries(
            *((offset, "A", "OK", paths[offset]) for offset in paths)
        ),
    )


def test_validation_reports_every_error_in_a_row(check):
    valid_fields = {"views": 0, "text": "[]", "published": "2024-02-29 23:59:59"}
    rows = make_export_rows(1, 0, "A", "r r r?", **valid_fields) + make_export_rows(
        2, 0, "A", "r", **valid_fields | {"likes": -1, "text": "["}
    )
    expected = [
        (1, 1, "repeat_in_file"),
        (1, 2, "odd_id"),
        (2, 0, "negative_counter"),
        (2, 0, "no_title"),
        *((3, 0, reason) for reason in ("no_id", "no_views", "no_text", "bad_date")),
    ]
    check(
        "validate_exports",
        expected,
        "file_seq row_no reason",
        export_rows=rows * 2 + make_export_rows(3, 0, "A", "x", url=""),
    )


def test_export_of_exactly_half_previous_size_is_not_truncated(check):
    files = ["a b c d", "a b", "a b c d", "a", "a b c", "a", "a b c d e", "a z"]
    rows = [
        row
        for file_seq, urls in enumerate(files)
        for row in make_export_rows(file_seq, 0, "A", urls)
    ]
    check(
        "short_exports",
        [(3, day(0), "A", 1, 4, 3, 2), (7, day(0), "A", 2, 5, 4, None)],
        export_rows=rows,
    )


def test_failed_download_takes_precedence_over_other_absence_causes(check):
    rows = (
        make_export_rows(1, 0, "A", "a ab abc")
        + make_export_rows(2, 0, "B", "ab abc")
        + make_export_rows(3, 0, "C", "abc")
    )
    rows += make_export_rows(4, 1, "A", "other") + make_export_rows(
        5, 2, "A", "other ab"
    )
    expected = [
        ("a", day(1), "removed", None),
        ("ab", day(1), "not_collected", day(2)),
        ("abc", day(1), "download_failed", None),
    ]
    check(
        "absence_causes",
        expected,
        export_rows=rows,
        manifest_lines=entries((1, "C ", "OK", "c")),
    )


def test_reel_id_variants_require_shared_non_empty_base_id(check):
    expected = [("r", "r", 2, 1, day(0)), ("r&t=1", "r", 2, 1, day(0))]
    check(
        "reel_id_variants",
        expected,
        export_rows=make_export_rows(1, 0, "A", "r r r&t=1 R?x #a #b"),
    )


def test_view_conflicts_are_detected_only_within_a_run(check):
    rows = (
        make_export_rows(1, 0, "A", "r s", views=5)
        + make_export_rows(2, 0, "B", "r", views=8)
        + make_export_rows(3, 1, "A", "s", views=9)
    )
    check("view_conflicts", [("r", day(0), 5, 5, 8, 3)], export_rows=rows)


def test_listing_on_membership_close_date_is_not_a_relisting(check):
    rows = make_export_rows(1, 2, "A", "r s") + make_export_rows(2, 3, "A", "r")
    memberships = [make_membership("r", "A", 0, 2), make_membership("s", "A", 0, 2)]
    check(
        "closed_but_listed",
        [("r", "A", day(2), day(3), day(3), 1)],
        export_rows=rows,
        channel_reels=memberships,
    )


def test_dates_before_first_observation_are_not_reported_as_skipped(check):
    check(
        "store_integrity",
        [
            ("r", "skipped_date", 1),
            ("r", "repeated_date", 1),
            ("r", "empty_interval", 1),
            ("s", "not_in_catalogue", 1),
        ],
        reel_stats=[make_stat("r", 0), make_stat("r", 0), make_stat("s", 1)],
        reels=[make_reel("r")],
        channel_reels=[
            make_membership("r", "A", 1, 1),
            make_membership("s", "A", 1, 2),
        ],
    )


def test_reel_snapshot_uses_latest_row_including_nulls(check):
    check(
        "current_reels",
        [("r", None, False, "B|a"), ("s", 2, True, None)],
        "reel_id views stale open_channels",
        reel_stats=[
            make_stat("r", 0, views=9),
            make_stat("r", 1),
            make_stat("s", 0, views=2),
            make_stat("s", 0),
        ],
        channel_reels=[
            make_membership("r", "a"),
            make_membership("r", "B"),
            make_membership("r", "B"),
            make_membership("s", "A", 0, 1),
        ],
    )


def test_reverted_title_creates_new_version(check):
    texts = ["[a] one", None, "[a!] two", "[b]", "[a]"]
    rows = [
        row
        for offset, text in enumerate(texts)
        for row in make_export_rows(offset, offset, "A", "r", text=text)
    ]
    expected = [
        ("r", 1, "a", day(0), day(3), 2),
        ("r", 2, "b", day(3), day(4), 1),
        ("r", 3, "a", day(4), None, 1),
    ]
    check(
        "title_edits",
        expected,
        export_rows=rows + make_export_rows(9, 0, "A", "unedited", text="[a]"),
    )


def test_lift_is_computed_over_all_compilations(check):
    reels = [
        make_reel("1", of="Y|X||Y"),
        make_reel("2", of="X"),
        make_reel("3", of=""),
        make_reel("4"),
    ]
    check("project_pairs", [("X", "Y", 1, 2, 1, 1.5)], reels=reels)


def test_reupload_requires_ten_character_title_and_different_channel(check):
    reels = [
        make_reel("first", title="Abcde 12345", published=1),
        make_reel("copy", title="abcde12345!"),
        make_reel("own", title="abcde12345", published=2),
        make_reel("nine", title="abcde1234"),
        make_reel("too", title="abcde1234"),
    ]
    memberships = [make_membership("first", "A", 0, 1), make_membership("own", "A")]
    check(
        "reupload_candidates",
        [("copy", "first", "abcde12345", None)],
        reels=reels,
        channel_reels=memberships,
    )


def test_removing_matched_keyword_hides_one_match_and_creates_another(check):
    tables = {
        "reels": [make_reel("r", title="GeColdar!")],
        "vocabulary": rules("cold", "old", "gear", "a-b", "new"),
    }
    check("tag_titles", [("r", "cold|gear", "COLD|GEAR", 2, "!")], **tables)
    expected_usage = [
        (0, 1, 0, 0, "used"),
        (1, 0, 1, 0, "hidden"),
        (2, 1, 0, 1, "used"),
        (3, 0, 0, 0, "dead"),
    ]
    check(
        "rule_usage",
        [*expected_usage, (4, 0, 0, 0, "unused")],
        "rule_no fired hidden spliced verdict",
        **tables,
    )


def test_channel_scoped_rule_applies_only_to_its_channel(check):
    check(
        "tag_titles_by_channel",
        [("r", "A", "Cold", 1), ("r", "B", "Old", 0)],
        reels=[make_reel("r", title="cold")],
        vocabulary=[(1, "cold", "Cold", " КАНАЛ"), (2, "old", "Old", "any")],
        channels=[("A", "канал\t")],
        channel_reels=[make_membership("r", "A"), make_membership("r", "B")],
    )


def test_empty_vocabulary_draft_removes_all_labels(check):
    check(
        "vocabulary_draft_impact",
        [("empty.csv", "OLD", "none", 1), ("empty.csv", "none", "none", 1)],
        reels=[make_reel("r", title="old"), make_reel("s", "OLD")],
        vocabulary=rules("old"),
        vocabulary_files=[("empty.csv", datetime(2024, 1, 1), b"key;project;channel")],
    )


def test_untagged_term_requires_four_letters_and_4x_untagged_to_tagged_ratio(check):
    titles = ["four rare the", "FOUR rare the", "four rare", "four once once"]
    reels = [
        *(make_reel(f"r{i}", title=title) for i, title in enumerate(titles)),
        make_reel("x", "X", "four rare"),
    ]
    check("untagged_terms", [("four", 4, 1, "r0", 1)], reels=reels)


def test_misspelling_has_edit_distance_one_and_does_not_contain_keyword(check):
    reels = [make_reel("r", title="gizmo gizmos gismo gizo gimzo gea")]
    expected = [("r", word, 0, "gizmo", "GIZMO") for word in ("gismo", "gizo")]
    check("misspelt_keywords", expected, reels=reels, vocabulary=rules("gizmo", "gear"))


def test_shared_url_check_and_worklist_ignore_inactive_channels(check):
    channels = [
        (channel_id, None, url, None, None, int(channel_id == "D"))
        for channel_id, url in zip("ABCD", ["u", "u ", "v", "v"])
    ]
    check(
        "registry_problems",
        [("A", "shared_url"), ("B", "shared_url")],
        channels=channels,
    )
    manifest_lines = entries(
        (0, "A", "failed", "none"),
        (1, "A", "OK", "a"),
        (0, "B", "OK", "b"),
        (1, "B", "OK", "none"),
    )
    expected = [(1, "C", 0), (2, "B", 1), (3, "A", 0)]
    check(
        "channel_worklist",
        expected,
        "position channel_id runs_lost",
        channels=channels,
        manifest_lines=manifest_lines,
    )
