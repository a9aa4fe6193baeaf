"""Match a landing area's manifest entries with its workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    lit,
    regexp_extract,
    sort_array,
    when,
)

from reeltally.functions.urls import remove_prefix
from reeltally.sources.manifests import NO_PATH, OK
from reeltally.sources.workbooks import sheet_rows, summarize_workbooks
from reeltally.toolkit.keyed import skew_join

SECTION_KEY = ("manifest_path", "section_no")
LOADABLE = "loadable"


def resolve_workbook_path() -> Column:
    """Resolve an entry's workbook ``path`` relative to the folder of its manifest."""
    folder = regexp_extract("manifest_path", r"(?s)^(.*/)?", 0)
    return concat(folder, remove_prefix(col("path"), "./"))


def compute_section_dates(entries: DataFrame, listing: DataFrame) -> DataFrame:
    """Derive each section's run date from the most recently modified workbook of its ``OK`` entries.

    With a date per file, a collection that crosses midnight would tombstone its own earlier reels.
    """
    entry_paths = entries.select(
        *SECTION_KEY, when(col("flag") == OK, resolve_workbook_path()).alias("path")
    )
    return (
        skew_join(entry_paths, listing, ["path"], "left")
        .groupBy(*SECTION_KEY)
        .agg(
            count("*").alias("entries"),
            count("modified_at").alias("files_found"),
            expr("date(min(modified_at)) as first_file_date"),
            expr("date(max(modified_at)) as run_date"),
        )
    )


def with_run_numbers(sections: DataFrame) -> DataFrame:
    """Number the distinct run dates from 1, so that sections with the same date form one run."""
    run_dates = sections.select(sort_array(collect_set("run_date"))).scalar()
    return sections.withColumn("run_no", array_position(run_dates, col("run_date")))


def select_files_to_load(entries: DataFrame, sections: DataFrame) -> DataFrame:
    """Return the ``OK`` entries that have a channel, with their run date and resolved workbook ``path``."""
    valid_entries = entries.filter((col("flag") == OK) & col("channel_id").isNotNull())
    return (
        skew_join(valid_entries, sections, SECTION_KEY)
        .filter("run_date is not null")
        .select(
            *SECTION_KEY,
            "line_no",
            "run_date",
            "channel_id",
            resolve_workbook_path().alias("path")
        )
    )


def join_sheet_rows(files: DataFrame, parsed_workbooks: DataFrame) -> DataFrame:
    """Return every sheet row once for each entry that references its workbook."""
    return skew_join(sheet_rows(parsed_workbooks), files, ["path"]).drop("path")


def compute_entry_status(entries: DataFrame, parsed_workbooks: DataFrame) -> DataFrame:
    """Compute each entry's ``status``: either loadable, or the reason its workbook cannot be loaded."""
    status = (
        when(~col("flag").eqNullSafe(OK), "failed")
        .when(coalesce("path", lit(NO_PATH)) == NO_PATH, "no_path")
        .when(expr("sheet_rows is null"), "missing")
        .when(expr("error is not null"), "unreadable")
        .when(expr("sheet_rows = 0"), "empty")
        .otherwise(LOADABLE)
    )
    summaries = summarize_workbooks(parsed_workbooks).withColumnRenamed(
        "path", "workbook"
    )
    return skew_join(
        entries.withColumn("workbook", resolve_workbook_path()),
        summaries,
        ["workbook"],
        "left",
    ).select(
        "manifest_path",
        "line_no",
        "channel_id",
        status.alias("status"),
        when(status == LOADABLE, col("sheet_rows")).otherwise(0).alias("sheet_rows"),
        "workbook",
        "error",
    )


def find_unlisted_workbooks(listing: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the workbooks that no manifest entry references, regardless of the entry's flag."""
    referenced_paths = entries.select(resolve_workbook_path().alias("path")).distinct()
    return listing.filter(col("path").endswith(".xlsx")).join(
        referenced_paths, "path", "left_anti"
    )
