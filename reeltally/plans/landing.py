"""Ingest manifests, workbooks and a vocabulary file directly from landing folders."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from reeltally.functions.charsets import DEFAULT_ENCODING
from reeltally.functions.dates import date_literal
from reeltally.functions.urls import WATCH_PREFIX
from reeltally.operators import landing
from reeltally.operators.sightings import extract_sightings
from reeltally.plans.loader import Load, Runs, apply_runs
from reeltally.plans.maintenance import backfill_catalogue, merge_late_files
from reeltally.schemas import LANDED_FILES, LANDED_ROWS, LOAD_INPUT, REEL_STATS
from reeltally.session import run_concurrently
from reeltally.sources.files import list_files, read_files
from reeltally.sources.lines import read_listing_lines
from reeltally.sources.manifests import (
    MANIFEST_NAME,
    get_malformed_entries,
    get_manifest_entries,
    parse_manifests,
)
from reeltally.sources.quarantine import quarantine_rows
from reeltally.sources.store import Store
from reeltally.sources.vocabulary import (
    get_incomplete_rules,
    read_vocabulary_files,
    get_complete_rules,
)
from reeltally.sources.workbooks import parse_workbooks, sheet_rows
from reeltally.toolkit.keyed import skew_join
from reeltally.toolkit.ordering import number_rows
from reeltally.toolkit.scratch import materialize

log = logging.getLogger(__name__)

# Manifests are append-only, so the path and line number form a stable key for a download.
_MANIFEST_ENTRY_KEY = ["manifest_path", "line_no"]
_FILE_METADATA_COLUMNS = ("file_seq", "run_date", "channel_id")


@dataclass(frozen=True)
class LandingArea:
    """Landing folder metadata, read without opening any workbook, and the vocabulary for the load."""

    listing: DataFrame
    lines: DataFrame
    sections: DataFrame
    rule_lines: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folders: Sequence[str],
        vocabulary_file: str,
        encoding: str = DEFAULT_ENCODING,
        manifest_name: str = MANIFEST_NAME,
        listing: DataFrame | None = None,
    ) -> "LandingArea":
        """Run dates come from file timestamps. If a copy has reset them, pass the folders' original ``listing``."""

        def read_folders() -> tuple[DataFrame, ...]:
            files_df = materialize(
                list_files(spark, folders) if listing is None else listing, "listing"
            )
            manifests_df = files_df.filter(col("path").endswith(f"/{manifest_name}"))
            lines_df = materialize(
                parse_manifests(read_listing_lines(manifests_df, encoding)), "manifests"
            )
            return (
                files_df,
                lines_df,
                landing.compute_section_dates(get_manifest_entries(lines_df), files_df),
            )

        def read_rules() -> DataFrame:
            return materialize(read_vocabulary_files(spark, vocabulary_file), "rules")

        metadata_dfs, rule_lines_df = run_concurrently(spark, read_folders, read_rules)
        return cls(*metadata_dfs, rule_lines_df)

    def vocabulary(self) -> DataFrame:
        return get_complete_rules(self.rule_lines)

    def files(self) -> DataFrame:
        """Return the manifest entries to load whose workbook exists, with the file size."""
        entries_df = landing.select_files_to_load(
            get_manifest_entries(self.lines), self.sections
        )
        return skew_join(
            entries_df, self.listing.select("path", "size_bytes"), ["path"]
        )

    def report_faults(
        self, files_df: DataFrame, parsed_df: DataFrame, quarantine_path: str
    ) -> None:
        """Quarantine invalid records, skipping the sections of ``files_df`` that have no pending (``is_due``) file."""
        loaded_sections_df = (
            files_df.groupBy(*landing.SECTION_KEY)
            .agg(F.max("is_due").alias("is_due"))
            .filter("not is_due")
        )
        lines_df = skew_join(
            self.lines, loaded_sections_df, landing.SECTION_KEY, "left_anti"
        )
        entries_df = get_manifest_entries(lines_df).join(
            files_df.filter("not is_due"), _MANIFEST_ENTRY_KEY, "left_anti"
        )
        unloadable_df = landing.compute_entry_status(entries_df, parsed_df).filter(
            col("status") != landing.LOADABLE
        )
        quarantine_rows(
            get_malformed_entries(lines_df),
            f"{quarantine_path}/manifest_lines",
            "malformed manifest lines",
        )
        quarantine_rows(
            unloadable_df,
            f"{quarantine_path}/workbooks",
            "entries without a loadable workbook",
        )
        quarantine_rows(
            get_incomplete_rules(self.rule_lines),
            f"{quarantine_path}/rules",
            "rules without a key or project",
        )


def parse_pending_files(files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the files with their ``file_seq``, and the parsed rows of the pending (``is_due``) files.

    The parsed rows are the only materialized copy of the text columns.
    """
    numbered_df = number_rows(files_df, _MANIFEST_ENTRY_KEY, "file_seq")
    return numbered_df, materialize(
        parse_workbooks(
            read_files(numbered_df.filter("is_due"), *_FILE_METADATA_COLUMNS),
            *_FILE_METADATA_COLUMNS,
        ),
        "workbooks",
    )


def load_landing(
    store: Store,
    folders: Sequence[str],
    vocabulary_file: str,
    encoding: str = DEFAULT_ENCODING,
    url_prefix: str = WATCH_PREFIX,
    repair: bool = False,
    manifest_name: str = MANIFEST_NAME,
    listing: DataFrame | None = None,
) -> Load:
    """Incrementally load every workbook under the folders that is not yet in the store, regardless of run date.

    The store records each loaded file and its rows, excluding the text columns. No workbook is read twice, and
    old folders can be deleted. When a retry or a late folder adds data for a past date, all runs from that date on
    are replayed from those records, with the same result as if the data had arrived on time. Existing catalogue
    rows are unchanged.

    Runs that reached the store by other means cannot be replayed. A file that is not newer than those runs is
    merged into the catalogue and the statistics, without updating the memberships.

    Late files and invalid lines or files are reported under ``<store>/quarantine`` and do not fail the load.
    """
    landing_area = LandingArea.read(
        store.spark, folders, vocabulary_file, encoding, manifest_name, listing
    )
    files_df, start_date = _flag_pending_files(
        landing_area.files(), store.read(LANDED_FILES)
    )
    recorded_df = store.read(
        LANDED_FILES,
        [day for day in store.dates(LANDED_FILES) if start_date and day >= start_date],
    )
    unchanged_df = recorded_df.join(
        files_df.filter("is_due"), _MANIFEST_ENTRY_KEY, "left_anti"
    ).withColumnRenamed("file_seq", "recorded_seq")
    numbered_df, parsed_df = parse_pending_files(
        files_df.filter("is_due").unionByName(unchanged_df, allowMissingColumns=True)
    )
    latest_stored_date = max(store.dates(REEL_STATS), default=None)

    def load_pending_files() -> Load:
        if start_date is None:
            log.info("no file is waiting")
            return Load.without_changes(
                Runs.after(latest_stored_date, LOAD_INPUT.empty(store.spark))
            )
        return _reload_runs_since(
            store,
            start_date,
            numbered_df,
            sheet_rows(parsed_df),
            landing_area.vocabulary(),
            url_prefix,
            repair,
        )

    def write_quarantine_reports() -> None:
        quarantine_path = f"{store.folder.uri}/quarantine/{uuid4().hex}"
        landing_area.report_faults(files_df, parsed_df, quarantine_path)
        if start_date and latest_stored_date and start_date < latest_stored_date:
            late_files_df = files_df.filter(
                col("is_due") & (col("run_date") < date_literal(latest_stored_date))
            ).drop("is_due")
            quarantine_rows(
                late_files_df,
                f"{quarantine_path}/late_files",
                "files that landed after newer runs were loaded",
            )

    return run_concurrently(store.spark, load_pending_files, write_quarantine_reports)[
        0
    ]


def _flag_pending_files(
    files_df: DataFrame, recorded_df: DataFrame
) -> tuple[DataFrame, date | None]:
    """Return the files with an ``is_due`` flag on the pending ones, and the earliest run date those affect.

    A loaded file becomes pending again if it was replaced, or if a late-arriving file moved its section to a later date.
    """
    previous_df = recorded_df.select(
        *_MANIFEST_ENTRY_KEY, struct("path", "size_bytes", "run_date").alias("before")
    )
    is_unchanged = "before.path = path and before.size_bytes = size_bytes and before.run_date >= run_date"
    flagged_df = files_df.join(previous_df, _MANIFEST_ENTRY_KEY, "left").withColumn(
        "is_due", expr(f"({is_unchanged}) is not true")
    )
    observation = Observation()
    min_affected_date = expr(
        "min(if(is_due, least(run_date, before.run_date), null)) as since"
    )
    return (
        materialize(
            flagged_df.observe(observation, min_affected_date).drop("before"), "files"
        ),
        observation.get["since"],
    )


def _reload_runs_since(
    store: Store,
    start_date: date,
    files_df: DataFrame,
    new_rows_df: DataFrame,
    rules_df: DataFrame,
    url_prefix: str,
    repair: bool,
) -> Load:
    """Reload the runs of the given files, all of which are dated on or after ``start_date``."""
    stored_dates = store.dates(REEL_STATS)
    recorded_dates = store.dates(LANDED_ROWS)
    replay_start_date = max(
        [
            start_date,
            *(
                day + timedelta(days=1)
                for day in set(stored_dates) - set(recorded_dates)
            ),
        ]
    )
    is_replayable = col("run_date") >= date_literal(replay_start_date)
    if replay_start_date > start_date:
        late_sightings_df = extract_sightings(
            new_rows_df.filter(~is_replayable), url_prefix
        )
        backfill_catalogue(store, late_sightings_df, rules_df)
        merge_late_files(store, late_sightings_df, before=replay_start_date)

    seq_mapping_df = files_df.filter("recorded_seq is not null").select(
        "run_date", "recorded_seq", "file_seq"
    )
    recorded_rows_df = store.read(
        LANDED_ROWS, [day for day in recorded_dates if day >= replay_start_date]
    )
    recorded_rows_df = recorded_rows_df.withColumnRenamed("file_seq", "recorded_seq")
    recorded_rows_df = skew_join(
        recorded_rows_df, seq_mapping_df, ["run_date", "recorded_seq"]
    )
    input_df = LOAD_INPUT.conform(
        new_rows_df.filter(is_replayable).unionByName(
            recorded_rows_df, allowMissingColumns=True
        )
    )
    previous_date = max(
        (day for day in store.dates(REEL_STATS) if day < replay_start_date),
        default=None,
    )
    runs = Runs.after(previous_date, input_df, url_prefix=url_prefix, repair=repair)
    dfs_by_table = {LANDED_FILES: files_df, LANDED_ROWS: input_df}
    with store.change() as transaction:
        for table in dfs_by_table:
            transaction.drop_dates(table, after=start_date - timedelta(days=1))
        writes = [
            partial(transaction.put_dates, table, table.conform(dfs_by_table[table]))
            for table in dfs_by_table
        ]
        return apply_runs(store, transaction, runs, rules_df, *writes)
