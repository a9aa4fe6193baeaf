"""Queries that record collections and read or write landing area files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, substring_index, to_date

from reeltally.functions.charsets import DEFAULT_ENCODING
from reeltally.operators import landing
from reeltally.operators.sightings import extract_sightings
from reeltally.plans.collector import (
    record_collection,
    rewrite_retry_list,
    write_run_manifests,
)
from reeltally.queries.inputs import unpacked
from reeltally.reports.registry import prioritize_downloads
from reeltally.schemas import (
    CHANNEL_LIST_FILES,
    CHANNELS,
    DOWNLOADS,
    MANIFEST_FILES,
    MANIFEST_LINES,
    VOCABULARY_FILES,
    WORKBOOK_FILES,
)
from reeltally.sources import manifests, vocabulary, workbooks
from reeltally.sources.files import (
    list_files,
    list_archive_files,
    read_files,
    relativize_path,
)
from reeltally.sources.lines import read_archive_lines, number_lines, read_lines
from reeltally.sources.quarantine import quarantine_rows
from reeltally.sources.tables import (
    rebalance_by_date,
    read_table,
    read_tables,
    write_table,
)
from reeltally.toolkit.keyed import repartition_across_cores
from reeltally.toolkit.scratch import materialize, make_scratch_path


def channel_worklist(spark: SparkSession, folder: str) -> DataFrame:
    """List the active channels to download next, most overdue first."""
    return prioritize_downloads(*read_tables(spark, folder, CHANNELS, MANIFEST_LINES))


def collect_from_registry(spark: SparkSession, folder: str) -> DataFrame:
    """Record the latest collection for the registry's active channels and return its work list."""
    collection = record_collection(
        *read_tables(spark, folder, CHANNELS, DOWNLOADS),
        make_scratch_path(spark, "landing")
    )
    return collection.worklist.select(
        "channel_id", "url", "flag", "path", "channel_name", "channel_type", "attempts"
    )


def collect_from_channel_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Record the latest collection for the channels in the list files and return its work list."""
    channels, downloads = read_tables(spark, folder, CHANNELS, DOWNLOADS)
    lists_dir = unpacked(spark, folder, CHANNEL_LIST_FILES)
    collection = record_collection(
        channels, downloads, make_scratch_path(spark, "landing"), [lists_dir]
    )
    worklist = collection.worklist.withColumn(
        "list_path", relativize_path("list_path", lists_dir)
    )
    return worklist.select("list_path", "line_no", *manifests.FIELDS)


def write_manifests(spark: SparkSession, folder: str) -> DataFrame:
    """Write one manifest file per run, then read the files back and return their lines."""
    output_dir = make_scratch_path(spark, "manifests")
    write_run_manifests(read_table(spark, folder, MANIFEST_LINES), output_dir)
    return number_lines(read_lines(spark, [output_dir], DEFAULT_ENCODING)).select(
        to_date(substring_index(relativize_path("path", output_dir), ".", 1)).alias(
            "run_date"
        ),
        "line_no",
        "line",
        # The encoding is single-byte, so the character count equals the size in bytes.
        length("line").cast("long").alias("size_bytes"),
    )


def write_retry_list(spark: SparkSession, folder: str) -> DataFrame:
    """Write the list of channels that failed to download in the latest run and return its lines."""
    return rewrite_retry_list(
        read_table(spark, folder, MANIFEST_LINES), make_scratch_path(spark, "landing")
    )


def read_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the vocabulary files into ordered rules, quarantining incomplete lines."""
    input_dir = unpacked(spark, folder, VOCABULARY_FILES)
    parsed = vocabulary.read_vocabulary_files(spark, input_dir)
    quarantine_rows(
        vocabulary.get_incomplete_rules(parsed),
        make_scratch_path(spark, "quarantine"),
        "rules without a key or project",
    )
    return vocabulary.get_complete_rules(parsed).withColumn(
        "path", relativize_path("path", input_dir)
    )


def read_manifest(
    spark: SparkSession, folder: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Parse the manifest files into entries with their sections, quarantining malformed lines."""
    input_dir = unpacked(spark, folder, MANIFEST_FILES)
    parsed = materialize(
        manifests.parse_manifests(read_lines(spark, [input_dir], encoding)), "manifests"
    )
    quarantine_rows(
        manifests.get_malformed_entries(parsed),
        make_scratch_path(spark, "quarantine"),
        "malformed manifest lines",
    )
    return manifests.get_manifest_entries(parsed).withColumn(
        "manifest_path", relativize_path("manifest_path", input_dir)
    )


def read_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a folder of workbooks into typed rows, quarantining unreadable files with their errors."""
    input_dir = unpacked(spark, folder, WORKBOOK_FILES)
    parsed = materialize(
        workbooks.parse_workbooks(read_files(list_files(spark, [input_dir]))),
        "workbooks",
    )
    quarantine_rows(
        workbooks.get_unreadable_workbooks(parsed),
        make_scratch_path(spark, "quarantine"),
        "unreadable workbooks",
    )
    return workbooks.sheet_rows(parsed).withColumn(
        "path", relativize_path("path", input_dir)
    )


def manifest_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each manifest section's date from its workbooks and assign run numbers to the sections."""
    listing = list_archive_files(read_table(spark, folder, WORKBOOK_FILES))
    return landing.with_run_numbers(
        materialize(
            landing.compute_section_dates(
                _read_manifest_entries(spark, folder), listing
            ),
            "sections",
        )
    )


def export_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each manifest entry can be loaded, quarantining those that cannot."""
    parsed = workbooks.parse_workbooks(
        repartition_across_cores(read_table(spark, folder, WORKBOOK_FILES), "path")
    )
    status = materialize(
        landing.compute_entry_status(_read_manifest_entries(spark, folder), parsed),
        "status",
    )
    unloadable = status.filter(col("status") != landing.LOADABLE)
    quarantine_rows(
        unloadable,
        make_scratch_path(spark, "quarantine"),
        "entries without a loadable workbook",
    )
    return status.drop("workbook", "error")


def attach_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all workbook rows, with their reel, channel and source position, as one table partitioned by run date."""
    archive = read_table(spark, folder, WORKBOOK_FILES)
    entries = materialize(_read_manifest_entries(spark, folder), "entries")
    files = landing.select_files_to_load(
        entries, landing.compute_section_dates(entries, list_archive_files(archive))
    )
    parsed = workbooks.parse_workbooks(repartition_across_cores(archive, "path"))
    snapshot = extract_sightings(landing.join_sheet_rows(files, parsed)).select(
        "manifest_path",
        "line_no",
        "row_no",
        "run_date",
        "channel_id",
        "reel_id",
        "url",
        "views",
        "likes",
        "comments",
        "er",
        "text",
        "published",
    )
    return write_table(
        rebalance_by_date(snapshot, "run_date"),
        make_scratch_path(spark, "snapshot"),
        divided_by="run_date",
    )


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed workbooks that no manifest references yet."""
    return landing.find_unlisted_workbooks(
        list_archive_files(read_table(spark, folder, WORKBOOK_FILES)),
        _read_manifest_entries(spark, folder),
    )


def _read_manifest_entries(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_archive_lines(
        read_table(spark, folder, MANIFEST_FILES), DEFAULT_ENCODING
    )
    return manifests.get_manifest_entries(manifests.parse_manifests(lines))
