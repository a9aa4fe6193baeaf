"""Queries on channels and the reels they share."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.memberships import MEMBERSHIP_KEY
from reeltally.queries.inputs import read_all_sightings
from reeltally.reports import channels
from reeltally.schemas import CHANNEL_REELS, CHANNELS, REEL_STATS, REELS
from reeltally.sources.tables import read_table, read_tables


def channel_daily_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each channel's size and gains per run date."""
    return channels.compute_channel_daily_totals(
        *read_tables(spark, folder, REEL_STATS, CHANNEL_REELS, CHANNELS)
    )


def channel_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Find reels that were removed from one channel and added to another within two weeks."""
    return channels.find_channel_moves(read_table(spark, folder, CHANNEL_REELS))


def channel_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the catalogue overlap between pairs of channels."""
    return channels.compute_channel_overlap(read_table(spark, folder, CHANNEL_REELS))


def channel_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each registered channel's size, main project and publishing frequency."""
    return channels.build_channel_profiles(
        *read_tables(spark, folder, CHANNELS, CHANNEL_REELS, REELS)
    )


def membership_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Compute survival curves for how long reels stay on a channel, by channel type."""
    return channels.compute_survival_curves(
        *read_tables(spark, folder, CHANNEL_REELS, CHANNELS)
    )


def channel_networks(spark: SparkSession, folder: str) -> DataFrame:
    """Find networks of channels connected by shared reels, across the stored tables and pending exports."""
    stored_memberships = read_table(spark, folder, CHANNEL_REELS).select(
        *MEMBERSHIP_KEY
    )
    return channels.find_channel_networks(
        stored_memberships.union(
            read_all_sightings(spark, folder).select(*MEMBERSHIP_KEY)
        )
    )


def channel_source_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank channels as sources of reels that later appear on other channels."""
    return channels.rank_source_channels(read_table(spark, folder, CHANNEL_REELS))
