"""Model the decay of a reel's daily views with age."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.statistics import deduplicate_by_date
from reeltally.toolkit.keyed import skew_join

# Results with a smaller magnitude are treated as floating-point noise.
_EPSILON = 1e-9


def fit_view_decay(
    stats: DataFrame, reels: DataFrame, min_observations: int = 10
) -> DataFrame:
    """Fit ``ln(daily views) = intercept + slope * ln(age)`` per label by least squares, with an intercept per reel.

    Mean-centring each reel's observations eliminates its intercept, so the fit needs two aggregations and
    no design matrix, regardless of the number of reels per label.
    """
    reel_window = Window.partitionBy("reel_id")
    observations = (
        deduplicate_by_date(stats)
        .join(select_distinct_reels(reels, "cartoon", "publish_date"), "reel_id")
        .filter(
            "removed = 0 and delta_days > 0 and views_delta > 0 and data_date > publish_date"
        )
        .selectExpr(
            "*",
            "ln(datediff(data_date, publish_date)) as x",
            "ln(views_delta / delta_days) as y",
        )
        .withColumns(
            {
                "x": col("x") - avg("x").over(reel_window),
                "y": col("y") - avg("y").over(reel_window),
                "starts_reel": col("data_date") == F.min("data_date").over(reel_window),
            }
        )
    )
    slopes = (
        observations.groupBy("cartoon")
        .agg(
            count("*").alias("observations"),
            count_if("starts_reel").alias("reels"),
            expr("try_divide(sum(x * y), sum(x * x)) as slope"),
        )
        .filter(
            (col("observations") >= min_observations) & expr("observations > reels")
        )
    )
    return (
        skew_join(observations, slopes, ["cartoon"])
        .groupBy(*slopes.columns)
        .agg(expr("sqrt(avg(pow(y - slope * x, 2))) as rmse"))
        .withColumns({name: _snap_to_zero(col(name)) for name in ("slope", "rmse")})
    )


def _snap_to_zero(value: Column) -> Column:
    return when(F.abs(value) < _EPSILON, 0.0).otherwise(value)
