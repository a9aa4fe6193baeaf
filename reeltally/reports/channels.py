"""Channel reports: size, publishing frequency, overlap, and movement of reels between channels."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    desc,
    expr,
    greatest,
    lag,
    least,
    median,
    pmod,
    product,
    row_number,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.dates import days_between
from reeltally.functions.labels import COMPILATION, is_single_project
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.memberships import MEMBERSHIP_KEY, is_open_on, one_per_pair
from reeltally.operators.statistics import deduplicate_by_date
from reeltally.operators.worklist import with_channel_type
from reeltally.reports.growth import build_gain_aggregates
from reeltally.toolkit.graph import connected_components, page_rank
from reeltally.toolkit.keyed import min_row_by_key, skew_join, repartition_across_cores
from reeltally.toolkit.scratch import materialize

# Approximate block size for pairing a reel's channels. Limits each block pair to about its square in rows.
CHANNELS_PER_BLOCK = 256


def compute_channel_daily_totals(
    stats: DataFrame, memberships: DataFrame, channels: DataFrame
) -> DataFrame:
    """Aggregate statistics per channel and date, over the reels with an open membership on that date."""
    return (
        skew_join(memberships.distinct(), deduplicate_by_date(stats), ["reel_id"])
        .filter(is_open_on(col("data_date")))
        .groupBy("channel_id", "data_date")
        .agg(
            count("*").alias("reels"),
            expr("count_if(date_add = data_date) as reels_added"),
            *build_gain_aggregates(),
        )
        .join(channels, "channel_id", "left")
        .select(
            "channel_id",
            "data_date",
            "channel_name",
            "reels",
            "reels_added",
            "views",
            "views_gained",
            "likes_gained",
        )
    )


def find_channel_moves(memberships: DataFrame, within_days: int = 14) -> DataFrame:
    """For each closed membership, find the first other channel that added the reel within ``within_days`` days.

    A reel's arrivals are collected into an array, which avoids a self-join of its memberships.
    Two arrivals per date are enough, since at most one of them is a return to the same channel.
    """
    arrivals = (
        memberships.select(*MEMBERSHIP_KEY, "date_add")
        .distinct()
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("reel_id", "date_add").orderBy("channel_id")
            ),
        )
        .filter("place <= 2")
        .groupBy("reel_id")
        .agg(collect_list(struct("date_add", "channel_id")).alias("arrivals"))
        .filter("size(arrivals) > 1")
    )
    candidate_arrivals = F.filter(
        "arrivals",
        lambda arrival: (arrival["date_add"] > col("date_add"))
        & (arrival["channel_id"] != col("channel_id"))
        & datediff(arrival["date_add"], "date_removed").between(0, within_days),
    )
    return (
        skew_join(
            memberships.filter("date_removed is not null").distinct(),
            arrivals,
            ["reel_id"],
        )
        .withColumn("arrival", array_min(candidate_arrivals))
        .filter("arrival is not null")
        .selectExpr(
            "reel_id",
            "channel_id as from_channel_id",
            "arrival.channel_id as to_channel_id",
            "date_removed as left_on",
            "arrival.date_add as arrived_on",
        )
        .withColumn("gap_days", days_between("left_on", "arrived_on"))
    )


def compute_channel_overlap(
    memberships: DataFrame, channels_per_block: int = CHANNELS_PER_BLOCK
) -> DataFrame:
    """For each pair of channels that share a reel, compute their overlap and how often each added a reel first.

    A reel in n channels contributes about n^2 / 2 pairs to the output, so that work can be distributed but
    not avoided. Its channels are hashed into blocks, and the block pairs are repartitioned across all tasks.
    Reels added to the same channels on the same dates are grouped, so their pairs are generated only once.
    """
    reel_channels = materialize(
        one_per_pair(memberships).drop("date_removed"), "carried"
    )
    shared_reels = reel_channels.groupBy("reel_id").count().filter("count > 1")
    with_block_counts = skew_join(reel_channels, shared_reels, ["reel_id"]).withColumn(
        "blocks", ceil(col("count") / channels_per_block)
    )
    # Replicate each channel to every block pair in its block's row and column of the upper triangular matrix.
    block_pairs = (
        with_block_counts.withColumn("own", pmod(xxhash64("channel_id"), "blocks"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .groupBy(
            "reel_id",
            least("own", "other"),
            greatest("own", "other"),
            expr("own = other as diagonal"),
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(channel_id, date_add)) filter (where own <= other)) as lefts"
            ),
            expr(
                "sort_array(collect_list(struct(channel_id, date_add)) filter (where own >= other)) as rights"
            ),
        )
        .groupBy("lefts", "rights", "diagonal")
        .agg(count("*").alias("reels"))
    )
    channel_pairs = (
        repartition_across_cores(block_pairs, "lefts", "rights")
        .selectExpr("rights", "diagonal", "reels", "explode(lefts) as one")
        .selectExpr("one", "diagonal", "reels", "explode(rights) as another")
        .filter("not diagonal or one.channel_id < another.channel_id")
        .selectExpr("least(one, another) as a", "greatest(one, another) as b", "reels")
        .groupBy(
            col("a.channel_id").alias("channel_a"),
            col("b.channel_id").alias("channel_b"),
        )
        .agg(
            F.sum("reels").alias("shared_reels"),
            expr("sum(if(a.date_add < b.date_add, reels, 0)) as a_first"),
            expr("sum(if(b.date_add < a.date_add, reels, 0)) as b_first"),
        )
    )
    channel_sizes = reel_channels.groupBy("channel_id").count()
    for side in "ab":
        channel_pairs = skew_join(
            channel_pairs,
            channel_sizes.toDF(f"channel_{side}", f"reels_{side}"),
            [f"channel_{side}"],
        )
    jaccard = "shared_reels / (reels_a + reels_b - shared_reels) as jaccard"
    return channel_pairs.selectExpr(
        "channel_a",
        "channel_b",
        "shared_reels",
        "reels_a",
        "reels_b",
        jaccard,
        "a_first",
        "b_first",
    )


def build_channel_profiles(
    channels: DataFrame, memberships: DataFrame, reels: DataFrame
) -> DataFrame:
    """Return the reel counts, main project and publishing frequency of each registered channel."""
    channel_reels = skew_join(
        one_per_pair(memberships),
        select_distinct_reels(reels, "cartoon", "publish_date"),
        ["reel_id"],
    )
    top_project = F.min(
        when(is_single_project(col("cartoon")), struct(-col("reels"), "cartoon"))
    )
    channel_sizes = (
        channel_reels.groupBy("channel_id", "cartoon")
        .agg(
            count("*").alias("reels"),
            expr("count_if(date_removed is null) as open_reels"),
        )
        .groupBy("channel_id")
        .agg(
            F.sum("reels").alias("reels"),
            F.sum("open_reels").alias("open_reels"),
            F.sum(when(col("cartoon") == COMPILATION, col("reels"))).alias(
                "compilations"
            ),
            top_project["cartoon"].alias("main_project"),
        )
    )
    # A channel has at most one row per calendar day here, so an exact median of the gaps fits in memory.
    previous_date = lag("publish_date").over(
        Window.partitionBy("channel_id").orderBy("publish_date")
    )
    publish_gaps = (
        channel_reels.select("channel_id", "publish_date")
        .distinct()
        .withColumn("gap", days_between(previous_date, "publish_date"))
        .groupBy("channel_id")
        .agg(
            F.max("publish_date").alias("last_published"),
            median("gap").alias("median_gap_days"),
            F.max("gap").alias("longest_gap_days"),
        )
    )
    profiles = (
        channels.select("channel_id")
        .join(channel_sizes, "channel_id", "left")
        .join(publish_gaps, "channel_id", "left")
    )
    return profiles.fillna(0, ["reels", "open_reels", "compilations"])


def compute_survival_curves(memberships: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of membership duration per channel type. Open memberships are right-censored."""
    censor_date = memberships.select(
        greatest(F.max("date_add"), F.max("date_removed"))
    ).scalar()
    duration = days_between("date_add", coalesce("date_removed", censor_date))
    durations = memberships.distinct().withColumn("duration_days", duration)
    type_window = Window.partitionBy("channel_type")
    return (
        with_channel_type(durations.filter("duration_days >= 0"), channels)
        .groupBy("channel_type", "duration_days")
        .agg(
            count("date_removed").alias("closed"),
            expr("count_if(date_removed is null) as still_open"),
        )
        .withColumn(
            "at_risk",
            F.sum(expr("closed + still_open")).over(
                type_window.orderBy(desc("duration_days"))
            ),
        )
        .withColumn(
            "survival",
            product(expr("1 - closed / at_risk")).over(
                type_window.orderBy("duration_days")
            ),
        )
        .select(
            "channel_type",
            "duration_days",
            "at_risk",
            "closed",
            "still_open",
            "survival",
        )
    )


def find_channel_networks(reel_channels: DataFrame) -> DataFrame:
    """Find the connected components of channels that share reels, from rows of ``reel_id`` and ``channel_id``.

    Linking each of a reel's channels to its hub (the minimum channel ID) gives the same components as linking all pairs.
    """
    reel_channels = materialize(
        reel_channels.select(*MEMBERSHIP_KEY).distinct(), "carried"
    )
    hubs = reel_channels.groupBy("reel_id").agg(F.min("channel_id").alias("hub"))
    edges = materialize(
        skew_join(reel_channels, hubs, ["reel_id"])
        .groupBy("channel_id", "hub")
        .count(),
        "channel-links",
    )
    components = connected_components(
        edges.selectExpr("channel_id as a", "hub as b")
    ).toDF("channel_id", "network_id")
    # Count each reel only at its hub, so that it is counted once per network.
    members = (
        edges.groupBy("channel_id")
        .agg(expr("sum(if(channel_id = hub, count, 0)) as reels"))
        .join(components, "channel_id", "left")
        .withColumn("network_id", coalesce("network_id", "channel_id"))
    )
    network_sizes = members.groupBy("network_id").agg(
        count("*").alias("network_channels"), F.sum("reels").alias("network_reels")
    )
    return skew_join(members.drop("reels"), network_sizes, ["network_id"])


def rank_source_channels(memberships: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank channels by PageRank, with edges from each channel that added a reel later to the one that added it first."""
    reel_channels = one_per_pair(memberships)
    first_channels = min_row_by_key(
        memberships, ["reel_id"], ["date_add", "channel_id"]
    ).toDF("reel_id", "first_added", "target")
    edges = (
        skew_join(reel_channels, first_channels, ["reel_id"])
        .filter("date_add > first_added")
        .groupBy(col("channel_id").alias("source"), "target")
        .agg(count("*").alias("weight"))
    )
    edges = materialize(edges, "votes")
    nodes = (
        memberships.selectExpr("channel_id as node", "0L as weight")
        .union(edges.select("target", "weight"))
        .groupBy("node")
        .agg(F.sum("weight").alias("reels_taken"))
    )
    return page_rank(nodes, edges, iterations).withColumnRenamed("node", "channel_id")
