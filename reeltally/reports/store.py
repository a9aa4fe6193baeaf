"""Snapshots and integrity checks of the stored tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    collect_set,
    count_if,
    expr,
    sort_array,
)

from reeltally.functions.dates import date_array
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.memberships import MEMBERSHIP_KEY
from reeltally.operators.statistics import STATS_KEY, METRIC_COLUMNS, get_latest_rows
from reeltally.toolkit.keyed import collect_distinct_dates


def current_reels(
    stats: DataFrame, reels: DataFrame, memberships: DataFrame
) -> DataFrame:
    """Return each reel's latest statistics, title, label and open channels.

    A reel is ``stale`` if it has no row for the latest date in ``stats``.
    """
    is_stale = col("data_date") < stats.select(F.max("data_date")).scalar()
    open_channels = (
        memberships.filter("date_removed is null")
        .groupBy("reel_id")
        .agg(
            array_join(sort_array(collect_set("channel_id")), "|").alias(
                "open_channels"
            )
        )
    )
    return (
        get_latest_rows(stats)
        .select(*STATS_KEY, *METRIC_COLUMNS, "removed", is_stale.alias("stale"))
        .join(select_distinct_reels(reels, "reel_name", "cartoon"), "reel_id", "left")
        .join(open_channels, "reel_id", "left")
    )


def check_integrity(
    reels: DataFrame, memberships: DataFrame, stats: DataFrame
) -> DataFrame:
    """Find inconsistencies from lost writes and duplicate loads, counting the ``cases`` per reel and ``problem``."""
    data_dates = collect_distinct_dates(stats, "data_date")
    table_counts = [
        reels.selectExpr("reel_id", "1L as catalogue_rows"),
        memberships.groupBy(*MEMBERSHIP_KEY).agg(
            F.count("*").alias("pair_rows"),
            expr("bool_or(date_removed <= date_add) as is_empty"),
        ),
        stats.groupBy(*STATS_KEY).agg(F.count("*").alias("date_rows")),
    ]
    expected_date_count = (
        len(data_dates) + 1 - array_position(date_array(data_dates), F.min("data_date"))
    )
    violation_counts = {
        "not_in_catalogue": expr("count(catalogue_rows) = 0"),
        "no_membership": expr("count(pair_rows) = 0"),
        "no_statistics": expr("count(date_rows) = 0"),
        "repeated_in_catalogue": expr(
            "if(count(catalogue_rows) > 1, count(catalogue_rows), 0)"
        ),
        "repeated_membership": expr("count_if(pair_rows > 1)"),
        "empty_interval": count_if("is_empty"),
        "repeated_date": expr("count_if(date_rows > 1)"),
        "skipped_date": expected_date_count - F.count("date_rows"),
    }
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), table_counts)
        .groupBy("reel_id")
        .agg(
            *[
                count.cast("long").alias(problem)
                for problem, count in violation_counts.items()
            ]
        )
        .unpivot("reel_id", list(violation_counts), "problem", "cases")
        .filter("cases > 0")
    )


def closed_but_listed(memberships: DataFrame, sightings: DataFrame) -> DataFrame:
    """Find memberships that remain closed although the channel has since listed the reel again.

    By default a load never reopens a membership, and also closes it when the reel is missing from another
    channel. Per-channel reports omit the reels found here.
    """
    closed_memberships = (
        memberships.groupBy(*MEMBERSHIP_KEY)
        .agg(
            F.max("date_removed").alias("date_removed"),
            expr("bool_or(date_removed is null) as is_open"),
        )
        .filter("not is_open")
    )
    return (
        sightings.select(*MEMBERSHIP_KEY, "run_date")
        .distinct()
        .join(closed_memberships, list(MEMBERSHIP_KEY))
        .filter("run_date > date_removed")
        .groupBy(*MEMBERSHIP_KEY, "date_removed")
        .agg(
            F.min("run_date").alias("listed_from"),
            F.max("run_date").alias("listed_to"),
            F.count("*").alias("runs"),
        )
    )
