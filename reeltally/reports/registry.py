"""Download prioritization and validation for the manually maintained channel registry."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, expr, lit, nullif

from reeltally.functions.charsets import DEFAULT_ENCODING, sanitize_field
from reeltally.functions.text import rstrip
from reeltally.operators.worklist import get_active_channels, aggregate_channel_runs
from reeltally.toolkit.keyed import skew_join
from reeltally.toolkit.ordering import number_rows


def prioritize_downloads(channels: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Build the next run's work list, least recently collected first, to minimize gaps if the run is interrupted.

    ``runs_lost`` counts the runs that failed to download a channel since ``last_collected``.
    """
    history = (
        aggregate_channel_runs(manifest_lines)
        .groupBy("channel_id")
        .agg(
            expr("max(if(got_file, run_date, null)) as last_collected"),
            collect_list("run_date").alias("tried"),
        )
    )
    failed_run_count = "size(filter(coalesce(tried, array()), day -> last_collected is null or day > last_collected))"
    work_items = (
        get_active_channels(channels)
        .filter("url != ''")
        .join(history, "channel_id", "left")
    )
    work_items = work_items.withColumn(
        "runs_lost", expr(failed_run_count).cast("long")
    ).drop("tried")
    return number_rows(work_items, ["last_collected", "channel_id"], "position")


def registry_problems(
    channels: DataFrame, export_rows: DataFrame, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Return one row per channel and ``problem`` that causes a run to skip, duplicate or garble the channel."""
    normalized_channels = channels.withColumn("url", nullif(rstrip("url"), lit("")))
    url_counts = (
        normalized_channels.filter("flag_closed = 0")
        .groupBy("url")
        .agg(count("url").alias("active_uses"))
    )
    exported_channels = export_rows.selectExpr(
        "channel_id", "true as delivers"
    ).distinct()
    garbled_checks = [
        col(name) != sanitize_field(name, encoding)
        for name in ("channel_name", "channel_type")
    ]
    checks = {
        "unregistered": expr("registered is null"),
        "unknown_state": expr("registered and flag_closed is null"),
        "closed_but_delivering": expr("flag_closed != 0 and delivers"),
        "no_url": expr("flag_closed = 0 and url is null"),
        "shared_url": expr("flag_closed = 0 and active_uses > 1"),
        "garbled_in_manifests": garbled_checks[0] | garbled_checks[1],
    }
    return (
        skew_join(
            normalized_channels.withColumn("registered", lit(True)),
            url_counts,
            ["url"],
            "left",
        )
        .join(exported_channels, "channel_id", "full")
        .withColumns(checks)
        .unpivot("channel_id", list(checks), "problem", "applies")
        .filter("applies")
        .drop("applies")
    )
