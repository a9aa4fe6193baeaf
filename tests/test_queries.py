"""Tests that compare each query with its reference SQL, where one exists."""

import pytest

from reeltally.queries.index import discover_queries
from reeltally.queries.sql import list_sql_queries
from tests.generated import TABLES
from tests.support import assert_matches_sql

QUERIES = discover_queries()

# Queries that inspect the data before building their plan.
DATA_DEPENDENT = [
    "absence_causes",
    "approx_distinct_reels",
    "channel_networks",
    "channel_segments",
    "collect_from_channel_lists",
    "gain_forecast",
    "late_files_merge",
    "project_classifier",
    "removal_risk",
    "stats_history",
    "store_integrity",
    "store_rollback",
    "stream_landed_workbooks",
    "stream_latest_counters",
    "tombstone_sweep",
    "vocabulary_draft_impact",
    "write_manifests",
    "write_retry_list",
    "merge_reel_ids",
    "stats_retention",
    "archive_closed_channels",
]


@pytest.fixture(scope="module")
def empty_folder(dirty, tmp_path_factory):
    return dirty.write(tmp_path_factory.mktemp("empty"), leave_empty=TABLES)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_sample_tables(spark, sample_data, name):
    folder = str(sample_data / "sf0.01")
    assert_matches_sql(QUERIES[name](spark, folder), name, folder)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_sql_on_dirty_tables(spark, dirty_folder, name):
    assert_matches_sql(QUERIES[name](spark, dirty_folder), name, dirty_folder)


@pytest.mark.parametrize("name", DATA_DEPENDENT)
def test_returns_no_rows_on_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
