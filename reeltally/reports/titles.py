"""Reports on title changes, re-uploads and compilations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    length,
    posexplode,
)

from reeltally.functions.dates import days_between
from reeltally.functions.evaluation import with_optimizer_barrier
from reeltally.functions.labels import NO_LABEL, parse_project_collection
from reeltally.functions.text import extract_raw_title, title_key, title_of
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.memberships import MEMBERSHIP_KEY
from reeltally.operators.sightings import get_first_sightings
from reeltally.toolkit.keyed import skew_join
from reeltally.toolkit.scratch import materialize


def build_title_history(sightings: DataFrame) -> DataFrame:
    """Build the title history (SCD Type 2) of every renamed reel, with each version's validity dates."""
    reel_window = Window.partitionBy("reel_id")
    run_window = reel_window.orderBy("run_date")
    version_window = reel_window.orderBy("version_no")
    title_changed = ~col("reel_name").eqNullSafe(lag("reel_name").over(run_window))
    return (
        get_first_sightings(
            sightings, ["reel_id", "run_date"], [extract_raw_title("text").alias("raw")]
        )
        .filter("raw is not null")
        # Title cleaning is expensive, so first filter to the few reels whose raw title ever changed.
        .withColumn(
            "edited", F.min("raw").over(reel_window) != F.max("raw").over(reel_window)
        )
        .filter("edited")
        .withColumn("reel_name", title_of("raw"))
        .withColumn("renamed", title_changed)
        .withColumn("version_no", count_if("renamed").over(run_window))
        .groupBy("reel_id", "version_no", "reel_name")
        .agg(F.min("run_date").alias("valid_from"), count("*").alias("sightings"))
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .filter("version_no > 1 or valid_to is not null")
        .select(
            "reel_id", "version_no", "reel_name", "valid_from", "valid_to", "sightings"
        )
    )


def reupload_candidates(
    reels: DataFrame, memberships: DataFrame, min_key_length: int = 10
) -> DataFrame:
    """Find reels that duplicate an earlier reel's title and share no channel with it.

    Each reel is compared only with the earliest reel that has its title key, never with the other duplicates.
    """
    keyed_reels = (
        select_distinct_reels(reels, "reel_name", "publish_date")
        .select(
            "reel_id",
            "publish_date",
            with_optimizer_barrier(title_key("reel_name")).alias("title_key"),
        )
        .filter(length("title_key") >= min_key_length)
    )
    earliest_reel = (
        "min(struct(publish_date is null, publish_date, reel_id)) as original"
    )
    originals = (
        keyed_reels.groupBy("title_key")
        .agg(expr(earliest_reel), count("*").alias("reels"))
        .filter("reels > 1")
    )
    duplicates = (
        skew_join(keyed_reels, originals, ["title_key"])
        .filter("reel_id != original.reel_id")
        .select(
            "reel_id",
            col("original.reel_id").alias("original_reel_id"),
            "title_key",
            days_between("original.publish_date", "publish_date").alias("days_later"),
        )
    )
    duplicates = materialize(duplicates, "copies")
    reel_channels = memberships.select(*MEMBERSHIP_KEY).distinct()
    original_channels = reel_channels.withColumnRenamed("reel_id", "original_reel_id")
    same_channel_duplicates = skew_join(
        skew_join(reel_channels, duplicates, ["reel_id"]),
        original_channels,
        ["original_reel_id", "channel_id"],
        "left_semi",
    )
    return duplicates.join(
        same_channel_duplicates.select("reel_id").distinct(), "reel_id", "left_anti"
    )


def project_pairs(reels: DataFrame) -> DataFrame:
    """Count project pairs that co-occur in compilations; ``lift`` is the ratio to the count expected by chance.

    Compilations with the same projects are pre-aggregated, so pairs are generated once per distinct set.
    """
    compilations = select_distinct_reels(
        reels.filter(col("cartoon_collection") != NO_LABEL), "cartoon_collection"
    )
    project_sets = compilations.groupBy(
        array_remove(parse_project_collection("cartoon_collection"), "").alias(
            "projects"
        )
    ).count()
    exploded_projects = project_sets.select(
        "*", posexplode("projects").alias("place", "project_a")
    )
    project_counts = exploded_projects.groupBy("project_a").agg(
        F.sum("count").alias("compilations_a")
    )
    pair_counts = (
        exploded_projects.selectExpr(
            "project_a",
            "count",
            "explode(slice(projects, place + 2, size(projects))) as project_b",
        )
        .groupBy("project_a", "project_b")
        .agg(F.sum("count").alias("compilations"))
    )
    lift = (
        expr("compilations / compilations_a / compilations_b")
        * project_sets.select(F.sum("count")).scalar()
    )
    return (
        pair_counts.join(project_counts, "project_a")
        .join(project_counts.toDF("project_b", "compilations_b"), "project_b")
        .select(
            "project_a",
            "project_b",
            "compilations",
            "compilations_a",
            "compilations_b",
            lift.alias("lift"),
        )
    )
