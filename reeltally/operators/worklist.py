"""Work lists: the channels in a collection and the download status of each."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from reeltally.functions.text import normalize_slashes, rstrip, strip
from reeltally.sources.manifests import FAILED, NO_PATH, OK
from reeltally.toolkit.keyed import max_row_by_key, skew_join

UNKNOWN_TYPE = "none"


def get_active_channels(channels_df: DataFrame) -> DataFrame:
    """Return the registry channels with ``flag_closed = 0`` as work items. Null flags are excluded."""
    return channels_df.filter("flag_closed = 0").select(
        "channel_id", rstrip("url").alias("url"), "channel_name", "channel_type"
    )


def with_channel_ids(
    listed_channels_df: DataFrame, channels_df: DataFrame
) -> DataFrame:
    """Look up ``channel_id`` in the registry by URL, using the lowest id when channels share a URL."""
    id_lookup_df = channels_df.groupBy(rstrip("url").alias("url")).agg(
        F.min("channel_id").alias("channel_id")
    )
    return skew_join(listed_channels_df, id_lookup_df, ["url"], "left")


def with_outcomes(items_df: DataFrame, downloads_df: DataFrame) -> DataFrame:
    """Add each work item's ``flag``, ``path`` and number of ``attempts`` from the download log.

    The first successful attempt is used. An item without a channel id is always marked as failed,
    because its rows could not be loaded.
    """
    outcomes_df = downloads_df.groupBy("url").agg(
        count("*").alias("attempts"),
        expr("min(if(succeeded, struct(attempt_id, path), null)) as success"),
    )
    succeeded = expr("success is not null and channel_id is not null")
    return (
        skew_join(items_df, outcomes_df, ["url"], "left")
        .withColumns(
            {
                "flag": when(succeeded, OK).otherwise(FAILED),
                "path": coalesce(
                    when(succeeded, normalize_slashes("success.path")), lit(NO_PATH)
                ),
                "attempts": coalesce("attempts", lit(0)),
            }
        )
        .drop("success")
    )


def get_failed_items(worklist_df: DataFrame) -> DataFrame:
    return worklist_df.filter(col("flag") == FAILED)


def with_clean_ids(manifest_lines_df: DataFrame) -> DataFrame:
    """Trim surrounding whitespace from ``channel_id``."""
    return manifest_lines_df.withColumn("channel_id", strip("channel_id"))


def aggregate_channel_runs(manifest_lines_df: DataFrame) -> DataFrame:
    """Aggregate to one row per channel and run, with ``got_file`` true if any attempt produced a file."""
    has_file = (col("flag") == OK) & (col("path") != NO_PATH)
    return (
        with_clean_ids(manifest_lines_df)
        .groupBy("channel_id", "run_date")
        .agg(bool_or(has_file).alias("got_file"))
    )


def get_latest_failed_channels(manifest_lines_df: DataFrame) -> DataFrame:
    """Return the channels whose last entry in the latest run is a failure."""
    latest_run_df = manifest_lines_df.filter(
        col("run_date") == manifest_lines_df.select(F.max("run_date")).scalar()
    )
    columns = ["file_seq", "flag", "url", "channel_name", "channel_type"]
    return get_failed_items(
        max_row_by_key(with_clean_ids(latest_run_df), ["channel_id"], columns)
    )


def with_channel_type(df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Add ``channel_type`` from the registry, defaulting to ``none`` if the channel or its type is unknown."""
    type_lookup_df = channels_df.select(
        "channel_id", rstrip("channel_type").alias("channel_type")
    )
    joined_df = skew_join(df, type_lookup_df, ["channel_id"], "left")
    return joined_df.withColumn(
        "channel_type", coalesce("channel_type", lit(UNKNOWN_TYPE))
    )
