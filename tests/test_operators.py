"""Tests that compare the general-purpose operators with brute-force results."""

import random
from datetime import timedelta
from itertools import accumulate, groupby, pairwise, product

import pytest
from pyspark.sql.functions import col, desc, expr, levenshtein

from reeltally.operators.memberships import compute_membership_intervals
from reeltally.operators.sightings import sequence_channel_files
from reeltally.reports.channels import compute_channel_overlap
from reeltally.schemas import (
    CHANNEL_REELS,
    DATE,
    LOAD_INPUT,
    LONG,
    TEXT,
    Table,
    build_schema,
)
from reeltally.sources.tables import read_table
from reeltally.toolkit.graph import connected_components
from reeltally.toolkit.keyed import diff_by_key
from reeltally.toolkit.ordering import number_rows, with_running_totals
from reeltally.toolkit.spelling import with_edit_patterns
from tests.support import (
    assert_matches_sql,
    create_df,
    march_date,
    collect_sorted,
    clone_session,
)

PAIRS = Table("pairs", build_schema(a=LONG, b=LONG))


def test_diff_compares_key_presence_and_keeps_conflicting_columns(spark):
    diff_df = diff_by_key(
        create_df(spark, PAIRS, [(1, None), (2, 20)]),
        create_df(spark, PAIRS, [(2, None), (3, None)]),
        ["a"],
    )
    assert diff_df.columns == ["a", "b", "b_", "side"]
    assert collect_sorted(diff_df) == [
        (1, None, None, "left_only"),
        (2, 20, None, "both"),
        (3, None, None, "right_only"),
    ]


def test_rows_are_numbered_across_partitions(spark):
    session = clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    numbered_df = number_rows(
        session.range(1000).repartition(3), [desc("id")], "position"
    )
    assert collect_sorted(numbered_df) == [(i, 1000 - i) for i in range(1000)]


def test_running_totals_accumulate_across_buckets(spark):
    values = {1: range(0, 100, 3), 2: [5, 70]}
    df = create_df(
        spark, PAIRS, [(key, value) for key in values for value in values[key]]
    )
    totals_df = with_running_totals(df, "a", expr("b div 10"), "b", total=col("b"))
    assert collect_sorted(totals_df) == [
        (key, *value_and_total)
        for key in values
        for value_and_total in zip(values[key], accumulate(values[key]))
    ]


def test_channel_files_are_linked_across_runs_and_sequence_gaps(spark):
    file_keys = [
        (march_date(1), file_seq) for file_seq in (-1, 0, 5, 2**16, 2**40)
    ] + [(march_date(2), 3)]
    rows = [(file_seq, 1, day, "A") for day, file_seq in file_keys] * 2 + [
        (4, 1, march_date(1), "B")
    ]
    padded_keys = [None, *file_keys, None]
    expected = [
        ("A", *key, file_no, padded_keys[file_no - 1], padded_keys[file_no + 1])
        for file_no, key in enumerate(file_keys, 1)
    ]
    assert collect_sorted(
        sequence_channel_files(create_df(spark, LOAD_INPUT, rows))
    ) == [*expected, ("B", march_date(1), 4, 1, None, None)]


@pytest.mark.parametrize("files", [62, 63, 200])
def test_membership_intervals_can_start_and_end_at_any_file_in_long_history(
    spark, files
):
    days = [march_date(1) + timedelta(days=i) for i in range(files)]
    rng = random.Random(files)
    histories = {"always": [True] * files}
    for position in range(files):
        histories[f"only {position}"] = [i == position for i in range(files)]
        histories[f"all but {position}"] = [i != position for i in range(files)]
        histories[f"random {position}"] = [
            rng.random() < position / files for _ in days
        ]

    expected = []
    for reel, history in histories.items():
        intervals = [
            list(indices)
            for is_present, indices in groupby(range(files), history.__getitem__)
            if is_present
        ]
        expected += (
            (
                reel,
                "A",
                interval_no,
                days[indices[0]],
                [*days, None][indices[-1] + 1],
                len(indices),
            )
            for interval_no, indices in enumerate(intervals, 1)
        )
    table = Table(
        "sightings",
        build_schema(reel_id=TEXT, channel_id=TEXT, run_date=DATE, file_seq=LONG),
    )
    rows = [
        (reel, "A", day, seq)
        for reel in histories
        for seq, day in enumerate(days)
        if histories[reel][seq]
    ]
    assert collect_sorted(
        compute_membership_intervals(create_df(spark, table, rows + rows[::7]))
    ) == sorted(expected)


def test_words_share_pattern_iff_edit_distance_is_at_most_one(spark):
    all_words = [
        ("".join(letters),)
        for length in range(1, 5)
        for letters in product("aж𐐨", repeat=length)
    ]
    left_df, right_df = (
        create_df(spark, Table("words", build_schema(**{name: TEXT})), all_words)
        for name in ("one", "other")
    )
    pattern_matches_df = with_edit_patterns(left_df, "one").join(
        with_edit_patterns(right_df, "other"), "pattern"
    )
    expected_df = left_df.join(right_df, levenshtein("one", "other") <= 1)
    assert collect_sorted(
        pattern_matches_df.select("one", "other").distinct()
    ) == collect_sorted(expected_df)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(1).sample(range(1000), 700)
    chain = nodes[:300]
    star = nodes[300:650]
    cycle = nodes[650:699]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise(cycle + cycle[:1]),
        (nodes[-1],) * 2,
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    ]
    assert collect_sorted(
        connected_components(create_df(spark, PAIRS, edges * 2))
    ) == sorted(expected)


@pytest.mark.parametrize("channels_per_block", [1, 3])
def test_channel_overlap_is_independent_of_block_size(
    spark, dirty_folder, channels_per_block
):
    memberships_df = read_table(spark, dirty_folder, CHANNEL_REELS)
    assert_matches_sql(
        compute_channel_overlap(memberships_df, channels_per_block),
        "channel_overlap",
        dirty_folder,
    )
