"""Queries that fit models. The predictive models log an evaluation metric on held-out data."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from reeltally.models import classifier, decay, discovery, forecast, removal, segments
from reeltally.operators.statistics import get_latest_date
from reeltally.schemas import CHANNEL_REELS, CHANNELS, REEL_STATS, REELS, VOCABULARY
from reeltally.sources.tables import read_table, read_tables
from reeltally.toolkit.scratch import materialize

log = logging.getLogger(__name__)


def view_decay_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the decay rate of daily views over reel age for each label."""
    return decay.fit_view_decay(*read_tables(spark, folder, REEL_STATS, REELS))


def project_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a project for each unlabelled or held-out reel from its description."""
    descriptions = materialize(
        classifier.split_descriptions(read_table(spark, folder, REELS)), "descriptions"
    )
    predictions = materialize(classifier.predict_projects(descriptions), "predictions")
    log.info(
        "accuracy on the held-out reels: %s", classifier.held_out_accuracy(predictions)
    )
    return predictions


def gain_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each reel's gain in the latest stored run from the preceding runs."""
    stats, reels = read_tables(spark, folder, REEL_STATS, REELS)
    forecasts = forecast.forecast_gains(stats, reels, get_latest_date(stats))
    log.info(
        "mean absolute log error on the latest run: %s",
        forecast.mean_log_error(forecasts),
    )
    return forecasts


def removal_risk(spark: SparkSession, folder: str, days: int = 21) -> DataFrame:
    """Score memberships open on a past date (three weeks back by default) by their risk of having closed since."""
    memberships, channels, stats = read_tables(
        spark, folder, CHANNEL_REELS, CHANNELS, REEL_STATS
    )
    latest_date = get_latest_date(stats)
    as_of = latest_date and latest_date - timedelta(days)
    risks = materialize(
        removal.predict_removal_risks(memberships, channels, as_of, days), "risks"
    )
    log.info("area under the ROC curve: %s", removal.area_under_roc(risks))
    return risks


def channel_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster channels into eight segments by project mix."""
    return segments.segment_channels(*read_tables(spark, folder, CHANNEL_REELS, REELS))


def discover_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Group unlabelled reels into series missing from the vocabulary and draft a labelling rule for each."""
    return discovery.discover_new_series(
        *read_tables(spark, folder, REELS, VOCABULARY, CHANNEL_REELS)
    )


def missing_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Draft rules for transliterations and spelling variants of known projects that the vocabulary misses."""
    return discovery.find_missing_spellings(
        *read_tables(spark, folder, REELS, VOCABULARY)
    )
