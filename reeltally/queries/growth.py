"""Queries on audience growth and engagement."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.queries.inputs import read_all_sightings, create_scratch_store
from reeltally.reports import estimates, growth
from reeltally.schemas import CHANNEL_REELS, CHANNELS, REEL_STATS, REELS
from reeltally.sources.tables import read_table, read_tables


def project_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute views and likes gained per project and run date, allocating compilations across their projects."""
    return growth.compute_project_daily_totals(
        *read_tables(spark, folder, REEL_STATS, REELS)
    )


def project_weekly_share(spark: SparkSession, folder: str) -> DataFrame:
    """Rank labels by views gained in each week."""
    return growth.compute_weekly_share(*read_tables(spark, folder, REEL_STATS, REELS))


def monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly gains by channel type and label, with subtotals."""
    return growth.monthly_rollup(
        *read_tables(spark, folder, REEL_STATS, REELS, CHANNEL_REELS, CHANNELS)
    )


def top_gainers(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten fastest-growing reels per label and run date."""
    return growth.top_gainers(*read_tables(spark, folder, REEL_STATS, REELS))


def calendar_day_views(spark: SparkSession, folder: str) -> DataFrame:
    """Resample irregularly spaced runs into a daily time series of views per label."""
    return growth.calendar_day_views(*read_tables(spark, folder, REEL_STATS, REELS))


def rolling_gains(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each reel's trailing 7-day and 28-day gains and its momentum."""
    return growth.rolling_gains(read_table(spark, folder, REEL_STATS))


def views_at_age(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate each reel's views at 7, 14 and 28 days after publication."""
    return growth.views_at_age(*read_tables(spark, folder, REEL_STATS, REELS))


def engagement_by_project(spark: SparkSession, folder: str) -> DataFrame:
    """Compare labels by typical view count and reactions per thousand views."""
    return growth.compute_engagement(*read_tables(spark, folder, REEL_STATS, REELS))


def view_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect runs in which a reel's growth far exceeded its recent baseline, suggesting viral or purchased views."""
    return growth.view_spikes(read_table(spark, folder, REEL_STATS))


def approx_distinct_reels(spark: SparkSession, folder: str) -> DataFrame:
    """Store a sketch per run and channel type, then use the sketches to estimate distinct reels per period."""
    sketches = estimates.build_reel_sketches(
        read_all_sightings(spark, folder), read_table(spark, folder, CHANNELS)
    )
    store = create_scratch_store(spark, folder)
    with store.change() as change:
        change.append(estimates.REEL_SKETCHES, sketches)
    return estimates.estimate_distinct_reels(store.read(estimates.REEL_SKETCHES))


def approx_gain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of daily view gains per label, as benchmarks for individual reels."""
    return estimates.estimate_gain_percentiles(
        *read_tables(spark, folder, REEL_STATS, REELS)
    )
