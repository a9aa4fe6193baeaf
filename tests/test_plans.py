"""Tests for physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from reeltally.operators.catalogue import find_new_reels
from reeltally.operators.sightings import extract_sightings
from reeltally.operators.tagging import with_labels
from reeltally.plans.loader import (
    STORED_TABLES,
    load_runs,
    read_statistics_as_of,
    get_pending_runs,
)
from reeltally.queries.index import discover_queries
from reeltally.reports.collection import find_invalid_rows
from reeltally.schemas import EXPORT_ROWS, REELS, VOCABULARY
from reeltally.sources.store import Store
from reeltally.sources.tables import read_tables
from reeltally.toolkit.keyed import skew_join
from tests.support import clone_session


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def test_skew_join_splits_hot_key_when_joined_to_own_aggregate(
    without_broadcasts, plan_of
):
    session = clone_session(
        without_broadcasts,
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        },
    )
    skewed_df = session.range(90_000, numPartitions=8).selectExpr(
        "id", "if(pmod(id, 3) = 0, 0, id) as key"
    )
    joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    result_df = (
        joined_df.groupBy("key")
        .agg(expr("sum(id * count) as total"))
        .agg(F.max("total"))
    )
    result_df.collect()
    assert "skew=true" in plan_of(result_df)


def test_top_gainers_are_limited_before_the_shuffle(spark, dirty_folder, plan_of):
    plan = plan_of(discover_queries()["top_gainers"](spark, dirty_folder))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_tagging_evaluates_titles_once_with_constant_folded_rules_and_no_shuffle(
    spark, dirty_folder, plan_of
):
    plan = plan_of(
        with_labels(*read_tables(spark, dirty_folder, REELS, VOCABULARY)).filter(
            "cartoon != 'none'"
        )
    )
    assert (
        plan.count("aggregate(_candidates") == 1
        and "from_json" not in plan
        and "Exchange" not in plan
    )


def test_daily_load_pushes_down_run_filter_and_prunes_text_column_and_partitions(
    spark, dirty_folder, tmp_path, plan_of
):
    store = Store.copy_of(spark, dirty_folder, str(tmp_path), *STORED_TABLES)
    exports_df, vocabulary_df = read_tables(
        spark, dirty_folder, EXPORT_ROWS, VOCABULARY
    )
    load_runs(store, get_pending_runs(store, exports_df, max_runs=2), vocabulary_df)
    pending_run = get_pending_runs(store, exports_df, max_runs=1)
    stored_stats_df = read_statistics_as_of(store, pending_run.latest_stored)
    assert {path.split("/")[-2] for path in stored_stats_df.inputFiles()} == {
        "data_date=2024-03-05"
    }

    plan = plan_of(pending_run.statistics(stored_stats_df), "formatted")
    assert "EqualTo(run_date,2024-03-10)" in plan and not re.search(
        "ReadSchema:.*text", plan
    )


def get_max_shuffled_rows(column: str, node) -> int:
    """Return the maximum row count written by any shuffle in an executed plan whose output includes `column`."""
    rows_written = 0
    node_type = node.getClass().getSimpleName()
    if node_type == "ShuffleExchangeExec" and f"{column}#" in node.output().toString():
        rows_written = node.metrics().apply("shuffleRecordsWritten").value()
    children = [node.children().apply(i) for i in range(node.children().size())]
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        children = [
            node.executedPlan() if node_type == "AdaptiveSparkPlanExec" else node.plan()
        ]
    return max(
        [rows_written, *(get_max_shuffled_rows(column, child) for child in children)]
    )


def test_text_column_is_shuffled_only_for_candidate_rows(without_broadcasts):
    exports_df = without_broadcasts.range(20_000).selectExpr(
        "id div 100 as file_seq",
        "id % 100 as row_no",
        "date'2024-03-01' as run_date",
        "'A' as channel_id",
        "'r' || if(id % 500 = 1, id - 1, id) as url",
        "1L as views",
        "1L as likes",
        "1L as comments",
        "'[title] ' || id as text",
        "'2024-01-01 10:00:00' as published",
    )
    sightings_df = extract_sightings(exports_df)
    for result_df in (
        find_new_reels(
            sightings_df, sightings_df.filter("row_no != 7 or file_seq >= 40")
        ),
        find_invalid_rows(exports_df),
    ):
        assert len(result_df.collect()) == 40
        assert (
            40
            <= get_max_shuffled_rows(
                "text", result_df._jdf.queryExecution().executedPlan()
            )
            < 40 + 0.02 * 20_000
        )
