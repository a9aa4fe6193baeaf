"""Tests that compare approximate aggregations against exact results."""

import math

import pytest

from reeltally.queries import growth
from reeltally.queries.sql import load_sql
from tests.support import connect_duckdb

EXACT_DISTINCT_REELS_SQL = """
SELECT coalesce(known_type, 'none'), period,
    CASE period WHEN 'all' THEN (SELECT min(run_date) FROM sightings) ELSE date_trunc(period, run_date)::DATE END,
    count(DISTINCT reel_id)
FROM (SELECT *, unnest(['week', 'month', 'all']) AS period FROM sightings) LEFT JOIN channel_types USING (channel_id)
GROUP BY 1, 2, 3
"""
SORTED_RATES_SQL = """
SELECT cartoon, list_sort(list(views_delta / delta_days)) FROM labelled_stats
WHERE removed = 0 AND delta_days > 0 AND views_delta IS NOT NULL GROUP BY cartoon
"""


@pytest.fixture(params=["dirty", "sf0.1"])
def folder(request, dirty_folder, sample_data):
    return (
        dirty_folder if request.param == "dirty" else str(sample_data / request.param)
    )


def exact(data_dir, sql):
    return (
        connect_duckdb(data_dir)
        .execute(f"WITH {load_sql('shared/tables')} {sql}")
        .fetchall()
    )


def test_approx_distinct_reels_are_within_five_percent(spark, folder):
    expected = {row[:3]: row[3] for row in exact(folder, EXACT_DISTINCT_REELS_SQL)}
    estimated = {
        row[:3]: row[3] for row in growth.approx_distinct_reels(spark, folder).collect()
    }
    assert estimated == pytest.approx(expected, rel=0.05, abs=2)


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, folder):
    rates = dict(exact(folder, SORTED_RATES_SQL))
    estimates = growth.approx_gain_quantiles(spark, folder).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (label, p) for label in rates for p in (50, 90, 99)
    )
    for label, percentile, count, estimate in estimates:
        min_rank = max(math.floor((percentile / 100 - 0.005) * count), 1)
        max_rank = min(math.ceil((percentile / 100 + 0.005) * count), count)
        assert (
            count == len(rates[label])
            and rates[label][min_rank - 1] <= estimate <= rates[label][max_rank - 1]
        )
