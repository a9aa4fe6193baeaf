"""Incrementally update the store and the staging table as manifests and workbooks land."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.urls import WATCH_PREFIX
from reeltally.operators.sightings import filter_by_run_dates
from reeltally.plans.loader import apply_runs, get_latest_stored_date, get_pending_runs
from reeltally.schemas import DATE, LOAD_INPUT, LONG, TEXT, Table, build_schema
from reeltally.sources.files import list_files, read_files
from reeltally.sources.manifests import OK
from reeltally.sources.store import Change, Store
from reeltally.sources.workbooks import (
    PARSED_WORKBOOKS,
    parse_workbooks,
    summarize_workbooks,
)
from reeltally.streaming.sink import create_store_writer
from reeltally.toolkit.keyed import build_bloom_filter, skew_join
from reeltally.toolkit.scratch import materialize

# The files listed in the manifests of the runs that the stream has loaded.
ANNOUNCED_FILES = Table(
    "announced_files", build_schema(file_seq=LONG, run_date=DATE), divided_by="run_date"
)

# One row per staged file, with ``error`` set if it is unreadable. The parsed rows are in ``PARSED_WORKBOOKS``.
STAGED_FILES = Table(
    "staged_files", build_schema(path=TEXT, error=TEXT, sheet_rows=LONG, views=LONG)
)

_DISCOVERED_FILES_PATH = "streams/noticed_files"


def load_landed_runs(
    manifest_lines_df: DataFrame,
    store: Store,
    read_export_rows: Callable[[], DataFrame],
    vocabulary: DataFrame,
    url_prefix: str = WATCH_PREFIX,
    repair: bool = False,
) -> DataStreamWriter:
    """Load each run when its manifest lands, which must be after its rows. Older runs are skipped and reported.

    A missing reel is only meaningful in a complete run, so the load is triggered by manifests rather than by
    individual exports. Another manifest for the latest loaded run, such as one from a retry, replaces that run.
    ``read_export_rows`` is called once per micro-batch to pick up rows that have landed since the previous one.
    """

    def load_batch(batch_df: DataFrame, change: Change) -> None:
        observation = Observation()
        files_df = batch_df.filter(col("flag") == OK).select(*ANNOUNCED_FILES.columns)
        files_df = materialize(
            files_df.observe(observation, collect_set("run_date").alias("dates")),
            "announced",
        )
        latest_date = get_latest_stored_date(store)
        is_retry = latest_date in observation.get[
            "dates"
        ] and latest_date in store.dates(ANNOUNCED_FILES)
        if is_retry:
            files_df = files_df.union(
                store.read(ANNOUNCED_FILES, [latest_date])
            ).distinct()
        landed_df = filter_by_run_dates(
            LOAD_INPUT.conform(read_export_rows()), observation.get["dates"]
        )
        matched_df = skew_join(
            landed_df, files_df, ANNOUNCED_FILES.columns, "left_semi"
        )
        runs = get_pending_runs(
            store,
            matched_df,
            replace_latest=is_retry,
            url_prefix=url_prefix,
            repair=repair,
        )
        loaded_files_df = filter_by_run_dates(files_df, runs.dates)
        apply_runs(
            store,
            change,
            runs,
            vocabulary,
            lambda: change.put_dates(ANNOUNCED_FILES, loaded_files_df),
        )

    return create_store_writer(manifest_lines_df, store, "load", load_batch)


def discover_landed_files(store: Store, folders: Sequence[str]) -> None:
    """List the folders and append the paths of unstaged files to the discovered-files stream. Call periodically.

    Files are picked up regardless of name, so they must appear atomically, e.g. written elsewhere and then moved in.
    Spark's built-in file source would track every path on the driver, and skip empty files and certain file names.
    """
    pending_df = (
        list_files(store.spark, folders)
        .select("path")
        .join(store.read(STAGED_FILES), "path", "left_anti")
    )
    pending_df.hint("rebalance").write.parquet(
        f"{store.folder.uri}/{_DISCOVERED_FILES_PATH}", mode="append"
    )


def read_discovered_files(store: Store) -> DataFrame:
    """Return a stream of the paths found by ``discover_landed_files``."""
    store.folder.make(_DISCOVERED_FILES_PATH)
    return store.spark.readStream.schema("path string").parquet(
        f"{store.folder.uri}/{_DISCOVERED_FILES_PATH}"
    )


def stage_workbooks(files_df: DataFrame, store: Store) -> DataStreamWriter:
    """Parse each distinct ``path`` in the stream once, and append the file's rows or its error."""

    def stage_batch(batch_df: DataFrame, change: Change) -> None:
        staged_df = store.read(STAGED_FILES).filter(
            build_bloom_filter(batch_df, ["path"])
        )
        new_df = batch_df.select("path").distinct().join(staged_df, "path", "left_anti")
        change.append(
            STAGED_FILES,
            summarize_workbooks(
                change.append(PARSED_WORKBOOKS, parse_workbooks(read_files(new_df)))
            ),
        )

    return create_store_writer(files_df, store, STAGED_FILES.name, stage_batch)


def build_staging_report(store: Store, listing_df: DataFrame) -> DataFrame:
    """Return the staging status, row count and views of each listed file."""
    status_expr = """
        case when error is not null then 'unreadable'
             when sheet_rows is null then 'waiting'
             when sheet_rows = 0 then 'empty'
             else 'staged' end"""
    return (
        listing_df.join(store.read(STAGED_FILES), "path", "left")
        .selectExpr(
            "path",
            "date(modified_at) as file_date",
            f"{status_expr} as status",
            "sheet_rows",
            "views",
        )
        .fillna(0, ["sheet_rows", "views"])
    )
