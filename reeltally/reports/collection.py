"""Data quality reports on collection runs: failed downloads and unreliable exports."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    concat_ws,
    count_if,
    desc,
    expr,
    get,
    lead,
    split,
    when,
)

from reeltally.functions.dates import date_array, publish_date_of
from reeltally.functions.evaluation import with_optimizer_barrier
from reeltally.functions.urls import SHORTS_PREFIX, WATCH_PREFIX, base_id_of, reel_id_of
from reeltally.operators.sightings import sequence_channel_files
from reeltally.operators.worklist import aggregate_channel_runs, with_clean_ids
from reeltally.sources.manifests import FAILED, NO_PATH, OK
from reeltally.toolkit.keyed import (
    collect_distinct_dates,
    build_bloom_filter,
    skew_join,
)
from reeltally.toolkit.scratch import materialize


def status_counts(manifest_lines: DataFrame) -> DataFrame:
    """Count each run's manifest entries by status, its channels, and the channels that succeeded on a retry."""
    is_ok = col("flag") == OK
    is_failed = col("flag") == FAILED
    entry_counts = {
        "entries": F.count("*"),
        "ok": count_if(is_ok),
        "failed": count_if(is_failed),
        "ok_without_path": count_if(is_ok & (col("path") == NO_PATH)),
    }
    is_recovered = F.max(when(is_ok, col("file_seq"))) > F.min(
        when(is_failed, col("file_seq"))
    )
    per_channel = (
        with_clean_ids(manifest_lines)
        .groupBy("run_date", "channel_id")
        .agg(
            *[count.alias(name) for name, count in entry_counts.items()],
            is_recovered.alias("recovered"),
        )
    )
    return per_channel.groupBy("run_date").agg(
        *[F.sum(name).alias(name) for name in entry_counts],
        F.count("*").alias("channels"),
        expr("count_if(ok = 0) as channels_without_ok"),
        count_if("recovered").alias("channels_recovered"),
    )


def find_failure_streaks(manifest_lines: DataFrame, min_runs: int = 2) -> DataFrame:
    """Find each channel's streaks of consecutive runs that downloaded no workbook, with their recovery dates."""
    # Failed runs in the same streak share the next successful run, so its date serves as the grouping key.
    latest_first_window = Window.partitionBy("channel_id").orderBy(desc("run_date"))
    return (
        aggregate_channel_runs(manifest_lines)
        .withColumn(
            "recovered_on",
            F.min(expr("if(got_file, run_date, null)")).over(latest_first_window),
        )
        .filter("not got_file")
        .groupBy("channel_id", "recovered_on")
        .agg(
            F.min("run_date").alias("first_date"),
            F.max("run_date").alias("last_date"),
            F.count("*").alias("runs"),
        )
        .filter(col("runs") >= min_runs)
        .select("channel_id", "first_date", "last_date", "runs", "recovered_on")
    )


def find_invalid_rows(
    export_rows: DataFrame, url_prefix: str = WATCH_PREFIX
) -> DataFrame:
    """Return the distinct export rows that fail validation, with all their columns and a ``reasons`` array."""
    rows = export_rows.withColumn(
        "reel_id", with_optimizer_barrier(reel_id_of("url", url_prefix))
    )
    duplicate_keys = (
        rows.filter("reel_id != ''")
        .groupBy("file_seq", "reel_id")
        .agg(
            F.min("row_no").alias("first_row_no"), F.max("row_no").alias("last_row_no")
        )
        .filter("last_row_no > first_row_no")
    )
    duplicate_keys = materialize(duplicate_keys, "repeats")
    checks = {
        "no_id": expr("reel_id is null or reel_id = ''"),
        "odd_id": col("reel_id").rlike("[^A-Za-z0-9_-]"),
        "repeat_in_file": expr("row_no > first_row_no"),
        "no_views": expr("views is null"),
        "negative_counter": expr("least(views, likes, comments) < 0"),
        "no_text": expr("text is null or text = ''"),
        "no_title": expr(
            "text != '' and not (startswith(text, '[') and contains(text, ']'))"
        ),
        "bad_date": publish_date_of("published").isNull(),
    }
    reasons = concat_ws(
        " ", *[when(is_invalid, reason) for reason, is_invalid in checks.items()]
    )
    # Only the duplicate check needs the join. Rows are wide, so first drop those that pass every other
    # check and that the Bloom filter rules out as duplicates.
    row_level_checks = [
        is_invalid
        for reason, is_invalid in checks.items()
        if reason != "repeat_in_file"
    ]
    candidate_rows = rows.filter(
        reduce(
            or_,
            row_level_checks,
            build_bloom_filter(duplicate_keys, ["file_seq", "reel_id"]),
        )
    )
    return (
        skew_join(candidate_rows, duplicate_keys, ["file_seq", "reel_id"], "left")
        .select(*export_rows.columns, reasons.alias("reasons"))
        .filter("reasons != ''")
        .distinct()
        .withColumn("reasons", split("reasons", " "))
    )


def short_exports(sightings: DataFrame, min_previous_reels: int = 4) -> DataFrame:
    """Find files that list fewer than half as many reels as their channel's previous file.

    ``reels_back`` counts the missing reels that reappear in the next file, which distinguishes a
    truncated download from a real bulk removal.
    """
    file_reels = sightings.select(
        "file_seq", "run_date", "channel_id", "reel_id"
    ).distinct()
    reel_counts = file_reels.groupBy("file_seq", "run_date", "channel_id").agg(
        F.count("*").alias("reels")
    )
    short_files = sequence_channel_files(reel_counts, "reels").filter(
        (col("previous.reels") >= min_previous_reels)
        & expr("2 * reels < previous.reels")
    )
    # Limit the reel-level comparison to each short file and its previous and next files.
    files_to_compare = short_files.selectExpr(
        "struct(file_seq, run_date, channel_id, reels, previous.reels as previous_reels) as short",
        "next is not null as has_next",
        "posexplode(array(previous.file_seq, file_seq, next.file_seq)) as (role, file_seq)",
    )
    return (
        skew_join(file_reels, files_to_compare, ["file_seq"])
        .groupBy("short", "has_next", "reel_id")
        .agg(
            expr("bool_or(role = 0) and not bool_or(role = 1) as lost"),
            expr("bool_or(role = 2) as back"),
        )
        .groupBy("short", "has_next")
        .agg(
            count_if("lost").alias("reels_lost"),
            expr("if(has_next, count_if(lost and back), null) as reels_back"),
        )
        .select("short.*", "reels_lost", "reels_back")
    )


def absence_causes(sightings: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Classify why each reel went missing from a run: download failed, download not attempted, or reel removed."""
    export_runs = sightings.selectExpr("channel_id", "run_date", "true as has_rows")
    manifest_runs = with_clean_ids(manifest_lines).selectExpr(
        "channel_id", "run_date", "false as has_rows"
    )
    outcomes = (
        export_runs.union(manifest_runs)
        .groupBy("channel_id", "run_date")
        .agg(F.max("has_rows").alias("has_rows"))
    )
    outcomes = materialize(outcomes, "outcomes")
    run_dates = date_array(
        collect_distinct_dates(outcomes.filter("has_rows"), "run_date")
    )

    next_run_date = get(
        run_dates, array_position(run_dates, col("run_date")).cast("int")
    )
    expected_sightings = sightings.select(
        "reel_id",
        "channel_id",
        col("run_date").alias("seen_on"),
        next_run_date.alias("run_date"),
    )
    cause = """
        case when bool_or(not has_rows) then 'download_failed'
             when bool_or(has_rows is null) then 'not_collected'
             else 'removed' end"""
    return (
        skew_join(expected_sightings, outcomes, ["channel_id", "run_date"], "left")
        .groupBy("reel_id", "seen_on", "run_date")
        .agg(expr(cause).alias("cause"))
        .withColumn(
            "back_on",
            lead("seen_on").over(Window.partitionBy("reel_id").orderBy("seen_on")),
        )
        .filter("run_date is distinct from back_on")
        .select("reel_id", "run_date", "cause", "back_on")
    )


def find_id_variants(
    sightings: DataFrame, shorts_prefix: str = SHORTS_PREFIX
) -> DataFrame:
    """Find reel IDs that refer to the same video but differ because of their URL format."""
    reel_ids = (
        sightings.select("reel_id", "run_date")
        .distinct()
        .groupBy("reel_id")
        .agg(F.count("*").alias("runs"), F.min("run_date").alias("first_seen"))
        .withColumn("base_id", base_id_of(col("reel_id"), shorts_prefix))
    )
    shared_base_ids = (
        reel_ids.groupBy("base_id")
        .agg(expr("count_if(base_id != '') as variants"))
        .filter("variants > 1")
    )
    return skew_join(reel_ids, shared_base_ids, ["base_id"]).select(
        "reel_id", "base_id", "variants", "runs", "first_seen"
    )


def view_conflicts(sightings: DataFrame) -> DataFrame:
    """Find reels with conflicting view counts within a run, and how far the loaded count is below the highest."""
    return (
        sightings.groupBy("reel_id", "run_date")
        .agg(
            expr("min(struct(file_seq, row_no, views)).views as loaded_views"),
            F.min("views").alias("lowest_views"),
            F.max("views").alias("highest_views"),
        )
        .filter(
            "lowest_views < highest_views or loaded_views is distinct from highest_views"
        )
        .withColumn("shortfall", expr("highest_views - loaded_views"))
    )
