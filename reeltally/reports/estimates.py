"""Approximate aggregations using fixed-size sketches, which merge before the shuffle regardless of group size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from reeltally.operators.catalogue import with_label
from reeltally.operators.statistics import deduplicate_by_date
from reeltally.operators.worklist import with_channel_type
from reeltally.schemas import BINARY, DATE, TEXT, Table, build_schema

REEL_SKETCHES = Table(
    "reel_sketches", build_schema(run_date=DATE, channel_type=TEXT, sketch=BINARY)
)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 2_000


def build_reel_sketches(sightings: DataFrame, channels: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the reel IDs per run and channel type. Merging sketches is idempotent."""
    return (
        with_channel_type(sightings, channels)
        .groupBy("run_date", "channel_type")
        .agg(hll_sketch_agg("reel_id", SKETCH_BITS).alias("sketch"))
    )


def estimate_distinct_reels(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct reels per channel type: by week, by month and overall."""
    period_starts = {
        "week": trunc("run_date", "week"),
        "month": trunc("run_date", "month"),
        "all": sketches.select(F.min("run_date")).scalar(),
    }
    return (
        sketches.withColumns(period_starts)
        .unpivot(
            ["channel_type", "sketch"], list(period_starts), "period", "period_start"
        )
        .groupBy("channel_type", "period", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("reels"))
    )


def estimate_gain_percentiles(
    stats: DataFrame, reels: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the daily view gains of each label's reels."""
    gains = deduplicate_by_date(stats).filter(
        "removed = 0 and delta_days > 0 and views_delta is not null"
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        expr("views_delta / delta_days"), quantiles, PERCENTILE_ACCURACY
    )
    estimates_by_percentile = map_from_arrays(
        lit(list(percentiles)).cast("array<bigint>"), "estimates"
    )
    return (
        with_label(gains, reels)
        .groupBy("cartoon")
        .agg(count("*").alias("observations"), estimates.alias("estimates"))
        .select(
            "cartoon",
            "observations",
            explode(estimates_by_percentile).alias("percentile", "views_per_day"),
        )
        .select("cartoon", "percentile", "observations", "views_per_day")
    )
