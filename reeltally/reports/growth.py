"""Views and likes gained, by reel, project and period.

The deltas of a reel's first observation are lifetime totals rather than gains, so gains include only
rows with ``delta_days`` above 0.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    date_add,
    desc,
    explode,
    expr,
    first,
    floor,
    lead,
    lit,
    log2,
    rank,
    row_number,
    size,
    sort_array,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from reeltally.functions.labels import NO_LABEL, parse_project_collection
from reeltally.operators.catalogue import select_distinct_reels, with_label
from reeltally.operators.statistics import (
    STATS_KEY,
    get_latest_rows,
    deduplicate_by_date,
    reel_timeline_window,
)
from reeltally.operators.worklist import with_channel_type
from reeltally.toolkit.keyed import min_row_by_key, skew_join
from reeltally.toolkit.ordering import with_running_totals
from reeltally.toolkit.scratch import materialize

_HAS_GAIN = "delta_days > 0 and views_delta is not null"


def build_gain_aggregates() -> list[Column]:
    """Return aggregate expressions for ``views``, ``views_gained`` and ``likes_gained``, each defaulting to 0."""
    return [
        expr("coalesce(sum(views), 0) as views"),
        expr(
            "coalesce(sum(views_delta) filter (where delta_days > 0), 0) as views_gained"
        ),
        expr(
            "coalesce(sum(likes_delta) filter (where delta_days > 0), 0) as likes_gained"
        ),
    ]


def compute_project_daily_totals(stats: DataFrame, reels: DataFrame) -> DataFrame:
    """Aggregate statistics per project and date.

    A compilation counts fully in each of its projects, except in ``shared_views_gained``, where it is split evenly.
    """
    label_totals = (
        with_label(deduplicate_by_date(stats), reels, "cartoon_collection")
        .groupBy("cartoon", "cartoon_collection", "data_date")
        .agg(
            count("*").alias("reels"),
            expr("count_if(removed = 1) as flagged_reels"),
            *build_gain_aggregates(),
        )
    )
    is_compilation = col("cartoon_collection") != NO_LABEL
    projects = when(
        is_compilation, parse_project_collection("cartoon_collection")
    ).otherwise(array("cartoon"))
    return (
        label_totals.select(
            "*", size(projects).alias("projects"), explode(projects).alias("project")
        )
        .groupBy("project", "data_date")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (
                    "reels",
                    "flagged_reels",
                    "views",
                    "views_gained",
                    "likes_gained",
                )
            ],
            expr("sum(views_gained / projects) as shared_views_gained"),
        )
    )


def compute_weekly_share(stats: DataFrame, reels: DataFrame) -> DataFrame:
    """Compute each label's weekly view gain, share and rank, along with the previous week's gain and rank."""
    weekly_gains = (
        with_label(deduplicate_by_date(stats).filter(_HAS_GAIN), reels)
        .groupBy(trunc("data_date", "week").alias("week_start"), "cartoon")
        .agg(F.sum("views_delta").alias("views_gained"))
    )
    week_window = Window.partitionBy("week_start")
    previous_week_window = (
        Window.partitionBy("cartoon")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_gains.withColumns(
        {
            "share": try_divide(
                "views_gained", F.sum("views_gained").over(week_window)
            ),
            "position": rank()
            .over(week_window.orderBy(desc("views_gained")))
            .cast("long"),
        }
    ).withColumns(
        {
            "previous_position": first("position").over(previous_week_window),
            "previous_gained": first("views_gained").over(previous_week_window),
        }
    )


def monthly_rollup(
    stats: DataFrame, reels: DataFrame, memberships: DataFrame, channels: DataFrame
) -> DataFrame:
    """Roll up monthly gains by channel type and label, with subtotals marked ``*``.

    Each reel is attributed to its first channel.
    """
    month_start = trunc("data_date", "month").alias("month_start")
    monthly_gains = (
        deduplicate_by_date(stats)
        .groupBy("reel_id", month_start)
        .agg(*build_gain_aggregates())
    )
    first_channels = min_row_by_key(
        memberships, ["reel_id"], ["date_add", "channel_id"]
    )
    level = "elt(int(grouping(channel_type) * 2 + grouping(cartoon) + 1), 'both', 'type', 'cartoon', 'month') as level"
    grouping_sets = [
        ["month_start", *dimensions]
        for dimensions in (
            ["channel_type", "cartoon"],
            ["channel_type"],
            ["cartoon"],
            [],
        )
    ]
    gain_columns = ("views_gained", "likes_gained")
    return (
        with_channel_type(
            with_label(monthly_gains, reels).join(first_channels, "reel_id", "left"),
            channels,
        )
        .groupingSets(grouping_sets, "month_start", "channel_type", "cartoon")
        .agg(
            expr(level),
            count("*").alias("reels"),
            *[F.sum(name).alias(name) for name in gain_columns],
        )
        .fillna("*", ["channel_type", "cartoon"])
        .select(
            "month_start", "level", "channel_type", "cartoon", "reels", *gain_columns
        )
    )


def top_gainers(stats: DataFrame, reels: DataFrame, top_n: int = 10) -> DataFrame:
    """Find the ``top_n`` fastest-growing reels per label and date. Each task applies the limit before the shuffle."""
    gains = deduplicate_by_date(stats).filter("delta_days > 0 and views_delta > 0")
    rank_window = Window.partitionBy("data_date", "cartoon").orderBy(
        desc("views_per_day"), "reel_id"
    )
    return (
        with_label(
            gains.withColumn("views_per_day", expr("views_delta / delta_days")),
            reels,
            "reel_name",
        )
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .selectExpr(
            "data_date",
            "cartoon",
            "bigint(position)",
            "reel_id",
            "reel_name",
            "views_delta",
            "views_per_day",
        )
    )


def calendar_day_views(stats: DataFrame, reels: DataFrame) -> DataFrame:
    """Compute views gained per label and calendar day, spreading each delta evenly over the days it covers.

    Rows that cover the same date range are pre-aggregated, so only their sums are exploded into days.
    """
    interval_totals = (
        with_label(deduplicate_by_date(stats).filter(_HAS_GAIN), reels)
        .groupBy("cartoon", "data_date", "delta_days")
        .agg(expr("sum(views_delta) / delta_days as per_day"), count("*").alias("rows"))
    )
    covered_days = (
        "explode(sequence(date_sub(data_date, int(delta_days) - 1), data_date))"
    )
    return (
        interval_totals.withColumn("calendar_day", expr(covered_days))
        .groupBy("cartoon", "calendar_day")
        .agg(
            F.sum("per_day").alias("views_gained"), F.sum("rows").alias("covering_rows")
        )
    )


def rolling_gains(stats: DataFrame) -> DataFrame:
    """Compute each reel's gains over trailing calendar windows; ``momentum`` is the week-over-week ratio."""
    reel_window = Window.partitionBy("reel_id").orderBy("day_no")

    def sum_gains(min_days_ago: int, max_days_ago: int) -> Column:
        return coalesce(
            F.sum("gain").over(reel_window.rangeBetween(-max_days_ago, -min_days_ago)),
            lit(0),
        )

    return (
        deduplicate_by_date(stats)
        .selectExpr(
            *STATS_KEY,
            "unix_date(data_date) as day_no",
            "if(delta_days > 0, views_delta, 0) as gain",
        )
        .withColumns(
            {
                "gained_7d": sum_gains(0, 6),
                "gained_previous_7d": sum_gains(7, 13),
                "gained_28d": sum_gains(0, 27),
            }
        )
        .withColumn(
            "momentum",
            expr("if(gained_previous_7d > 0, gained_7d / gained_previous_7d, null)"),
        )
        .drop("day_no", "gain")
    )


def views_at_age(
    stats: DataFrame, reels: DataFrame, ages: Sequence[int] = (7, 14, 28)
) -> DataFrame:
    """Linearly interpolate each reel's views at the given ages (days since publication) from the surrounding runs."""
    observations = deduplicate_by_date(stats).filter(
        "removed = 0 and views is not null"
    )
    intervals = observations.select(
        "reel_id",
        struct("data_date", "views").alias("before"),
        lead(struct("data_date", "views")).over(reel_timeline_window()).alias("after"),
    )
    elapsed_fraction = "coalesce(try_divide(datediff(target, before.data_date), datediff(after.data_date, before.data_date)), 0)"
    return (
        intervals.join(
            select_distinct_reels(reels, "publish_date", "cartoon"), "reel_id"
        )
        .withColumn("age_days", explode(lit(list(ages))))
        .withColumn("target", date_add("publish_date", "age_days"))
        .filter(
            "target = before.data_date or (target > before.data_date and target < after.data_date)"
        )
        .withColumn("after", expr("if(target = before.data_date, before, after)"))
        .selectExpr(
            "reel_id",
            "bigint(age_days)",
            "cartoon",
            "before.data_date as before_date",
            "after.data_date as after_date",
            f"before.views + (after.views - before.views) * {elapsed_fraction} as views",
        )
    )


def compute_engagement(stats: DataFrame, reels: DataFrame) -> DataFrame:
    """Compute each label's median views, engagement rates and top reel's view share from each reel's latest row."""
    latest_stats = with_label(get_latest_rows(stats).filter("views > 0"), reels).select(
        "cartoon", "views", "likes", "comments", "er"
    )
    latest_stats = materialize(latest_stats, "last-rows")
    totals = latest_stats.groupBy("cartoon").agg(
        count("*").alias("reels"),
        *[
            expr(
                f"sum({name}) / sum(views) filter (where {name} is not null) * 1000 as {name}_per_1000"
            )
            for name in ("likes", "comments")
        ],
        avg("er").alias("mean_er"),
        expr("max(views) / sum(views) as top_reel_share"),
    )
    # Spark's exact median would hold all values of a label in one task. Instead, rank them in narrow
    # logarithmic buckets and select the one or two middle values.
    value_counts = latest_stats.groupBy("cartoon", "views").count()
    ranked = with_running_totals(
        value_counts, "cartoon", floor(log2("views") * 256), "views", rank=col("count")
    )
    return (
        skew_join(ranked, totals, ["cartoon"])
        .filter("2 * rank >= reels and 2 * (rank - count) <= reels")
        .groupBy(*totals.columns)
        .agg(avg("views").alias("median_views"))
        .select(
            "cartoon",
            "reels",
            "median_views",
            "likes_per_1000",
            "comments_per_1000",
            "mean_er",
            "top_reel_share",
        )
    )


def view_spikes(
    stats: DataFrame, factor: int = 5, min_daily_views: int = 20
) -> DataFrame:
    """Find dates on which a reel's daily views exceeded ``factor`` times the median of its previous five daily rates."""
    recent_rates = sort_array(
        collect_list("daily_views").over(reel_timeline_window().rowsBetween(-5, -1))
    )
    return (
        deduplicate_by_date(stats)
        .filter("removed = 0 and delta_days > 0 and views_delta >= 0")
        .selectExpr(
            "reel_id",
            "data_date",
            "views_delta",
            "views_delta div delta_days as daily_views",
        )
        .withColumn("recent", recent_rates)
        .withColumn("usual_daily_views", expr("if(size(recent) = 5, recent[2], null)"))
        .filter(
            (col("daily_views") >= min_daily_views)
            & (col("daily_views") > factor * col("usual_daily_views"))
        )
        .drop("recent")
    )
