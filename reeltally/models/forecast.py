"""Forecast the views that a reel gains by the next run.

Gains span many orders of magnitude, so the target is the log of the daily rate. The baseline is the reel's
historical mean rate, or the global mean for a reel with no history, and a ridge regression fits the residual.
A row's features use only the reel's earlier rows, its age and the days since the last run.
"""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, last, lit, log1p

from reeltally.functions.dates import date_literal
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.statistics import (
    STATS_KEY,
    deduplicate_by_date,
    reel_timeline_window,
)
from reeltally.toolkit.scratch import materialize

# Missing feature values are imputed with 0, and indicator features let the model compensate.
FEATURES = {
    "mean_rate": "mean_rate",
    "recent_rate": "recent_rate - mean_rate",
    "last_rate": "last_rate - mean_rate",
    "lifetime_rate": "log_views - log_age - mean_rate",
    "ageing": "log_age - mean_log_age",
    "run_gap": "ln(delta_days)",
    "undated": "log_age is null",
    "newcomer": "mean_rate is null",
    "newcomer_views": "if(mean_rate is null, log_views, 0)",
    "newcomer_age": "if(mean_rate is null, log_age, 0)",
    "newcomer_undated": "mean_rate is null and log_age is null",
    "newcomer_uncounted": "mean_rate is null and log_views is null",
}

# The ridge penalty has the weight of this many zero-residual rows, so its effect shrinks as the training set grows.
_PRIOR_ROWS = 5
# Upper bound on the log growth rate of a 64-bit counter.
_MAX_LOG_RATE = 44


def forecast_gains(
    stats: DataFrame, reels: DataFrame, target_date: date | None
) -> DataFrame:
    """Train on the rows before a stored date, and return each reel's predicted and actual gain for that date."""
    examples = materialize(
        _build_examples(
            stats.filter(col("data_date") <= date_literal(target_date)), reels
        ),
        "examples",
    )
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    training = examples.filter(col("data_date") < date_literal(target_date))
    holdout = examples.filter(col("data_date") == date_literal(target_date))
    training_count, global_mean_rate = training.agg(
        count("*"), expr("coalesce(avg(rate), 0)")
    ).first()
    baseline = f"if(newcomer = 1, {global_mean_rate}d, mean_rate)"
    if training_count:
        ridge = LinearRegression(
            regParam=_PRIOR_ROWS / training_count,
            standardization=False,
            solver="normal",
        )
        holdout = ridge.fit(
            training.withColumn("label", expr(f"rate - {baseline}"))
        ).transform(holdout)
    else:
        holdout = holdout.withColumn("prediction", lit(0.0))
    gain = f"greatest(exp(least({baseline} + prediction, {_MAX_LOG_RATE})) * delta_days - 0.5, 0)"
    return holdout.selectExpr(
        "reel_id",
        "delta_days",
        "views_delta as actual_gain",
        f"{gain} as predicted_gain",
    )


def mean_log_error(forecasts: DataFrame) -> float | None:
    """Return the mean absolute log error of the forecasts. A value of 0.2 is roughly a 20% error."""
    return forecasts.agg(
        expr("avg(abs(log1p(predicted_gain) - log1p(actual_gain)))")
    ).first()[0]


def _build_examples(stats: DataFrame, reels: DataFrame) -> DataFrame:
    """Return the rows that have a measured gain, with their log ``rate`` and their features."""
    history_window = reel_timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    rows = (
        deduplicate_by_date(stats)
        .join(select_distinct_reels(reels, "publish_date"), "reel_id", "left")
        .withColumns(
            {
                "rate": expr(
                    "if(removed = 0 and delta_days > 0, ln((views_delta + 0.5d) / delta_days), null)"
                ),
                "age": expr("datediff(data_date, publish_date) - delta_days / 2"),
            }
        )
        .withColumn("log_age", expr("ln(if(age < 0, 0, age) + 2)"))
        .withColumns(
            {
                "mean_rate": avg("rate").over(history_window),
                "recent_rate": avg("rate").over(
                    reel_timeline_window().rowsBetween(-6, -1)
                ),
                "last_rate": last("rate", ignorenulls=True).over(history_window),
                "mean_log_age": avg(expr("if(rate is null, null, log_age)")).over(
                    history_window
                ),
                "log_views": last(log1p("views"), ignorenulls=True).over(
                    history_window
                ),
            }
        )
    )
    features = [
        f"coalesce(double({expression}), 0) as {name}"
        for name, expression in FEATURES.items()
    ]
    return rows.filter("rate is not null").selectExpr(
        *STATS_KEY, "delta_days", "views_delta", "rate", *features
    )
