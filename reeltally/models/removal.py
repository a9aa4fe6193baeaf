"""Estimate the risk that an open membership closes soon.

Each channel removes reels at its own daily rate. Few channels have enough history for a reliable estimate,
so a channel's rate is smoothed towards its type's rate, and a type's rate towards the global rate. A reel that
goes missing from any of its channels has all of its memberships closed, so the channels' rates are summed.
"""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expm1, expr, greatest, lit

from reeltally.functions.dates import date_literal, days_between
from reeltally.operators.memberships import (
    MEMBERSHIP_KEY,
    is_open_on,
    memberships_as_of,
)
from reeltally.operators.worklist import with_channel_type
from reeltally.toolkit.keyed import skew_join
from reeltally.toolkit.scratch import materialize

# Weight of the prior rate at each level, as a pseudo-count of closings.
_TYPE_PRIOR = 20
_CHANNEL_PRIOR = 2


def estimate_closing_rates(
    memberships: DataFrame, channels: DataFrame, as_of: date | None
) -> DataFrame:
    """Estimate each channel's closings per membership per day, using only the data available on ``as_of``."""
    days_open = greatest(
        days_between("date_add", coalesce("date_removed", date_literal(as_of))), lit(0)
    )
    history = (
        memberships_as_of(memberships.distinct(), as_of)
        .groupBy("channel_id")
        .agg(count("date_removed").alias("closings"), F.sum(days_open).alias("days"))
    )
    history = materialize(with_channel_type(history, channels), "closings")
    global_rate = history.agg(
        expr("coalesce((sum(closings) + 1) / (sum(days) + 1), 1)")
    ).first()[0]
    type_rates = history.groupBy("channel_type").agg(
        _smoothed_rate(
            F.sum("closings"), F.sum("days"), lit(global_rate), _TYPE_PRIOR
        ).alias("type_rate")
    )
    rate = _smoothed_rate(
        col("closings"), col("days"), col("type_rate"), _CHANNEL_PRIOR
    )
    return skew_join(history, type_rates, ["channel_type"]).select(
        "channel_id", rate.alias("rate")
    )


def predict_removal_risks(
    memberships: DataFrame, channels: DataFrame, as_of: date | None, days: int
) -> DataFrame:
    """Return memberships open on ``as_of``, with the ``risk`` of closing within ``days`` and a ``closed_later`` flag."""
    existing = memberships.distinct().filter(col("date_add") <= date_literal(as_of))
    membership_rates = skew_join(
        existing.select(*MEMBERSHIP_KEY).distinct(),
        estimate_closing_rates(memberships, channels, as_of),
        ["channel_id"],
    )
    risks = membership_rates.groupBy("reel_id").agg(
        F.round(-expm1(-days * F.sum("rate")), 12).alias("risk")
    )
    return skew_join(
        existing.filter(is_open_on(date_literal(as_of))), risks, ["reel_id"]
    ).selectExpr(*MEMBERSHIP_KEY, "date_removed is not null as closed_later", "risk")


def area_under_roc(risks: DataFrame) -> float | None:
    """Return the ROC AUC of ``risk`` against ``closed_later``, or None unless both classes are present."""
    outcomes = risks.selectExpr("risk", "double(closed_later) as label")
    if outcomes.select("label").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0).evaluate(
        outcomes
    )


def _smoothed_rate(
    closings: Column, days: Column, prior_rate: Column, prior_closings: int
) -> Column:
    return (closings + prior_closings) / (days + prior_closings / prior_rate)
