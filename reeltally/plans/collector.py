"""Build the collector's manifest and retry list from a download log.

The downloads themselves run outside Spark and produce workbooks and a log of attempts.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from reeltally.functions.charsets import DEFAULT_ENCODING
from reeltally.operators.worklist import (
    get_active_channels,
    get_failed_items,
    get_latest_failed_channels,
    with_channel_ids,
    with_outcomes,
)
from reeltally.schemas import CHANNELS, DOWNLOADS
from reeltally.sources.channel_lists import (
    RETRY_LIST_NAME,
    get_listed_channels,
    parse_channel_lists,
    format_retry_line,
    get_incomplete_lines,
)
from reeltally.sources.lines import read_lines, write_lines
from reeltally.sources.manifests import (
    FAILED,
    LINE_ORDER,
    MANIFEST_NAME,
    format_manifest_sections,
)
from reeltally.sources.quarantine import quarantine_rows
from reeltally.toolkit.ordering import number_rows
from reeltally.toolkit.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CollectionResult:
    """The result of a collection: the work list with download outcomes, and the failed and total counts."""

    worklist: DataFrame
    failed: int
    total: int


def record_collection(
    channels_df: DataFrame,
    downloads_df: DataFrame,
    folder: str,
    channel_lists: Sequence[str] = (),
    encoding: str = DEFAULT_ENCODING,
) -> CollectionResult:
    """Append a collection to the folder's manifest and overwrite its retry list.

    Channels are read from the ``channel_lists`` files, with one manifest section per list. If no lists
    are given, the registry's active channels are written as a single section.
    """
    spark = channels_df.sparkSession
    channels_df = CHANNELS.conform(channels_df)
    downloads_df = DOWNLOADS.conform(downloads_df)
    if channel_lists:
        parsed_df = materialize(
            parse_channel_lists(read_lines(spark, channel_lists, encoding)), "lists"
        )
        quarantine_rows(
            get_incomplete_lines(parsed_df),
            f"{folder}/quarantine/{uuid4().hex}",
            "channel list lines with too few fields",
        )
        sections_df = parsed_df.selectExpr("path as section")
        items_df = with_channel_ids(get_listed_channels(parsed_df), channels_df)
        items_df = items_df.selectExpr(
            "*", "list_path as section", "line_no as position"
        )
    else:
        sections_df = spark.sql("select 'registry' as section")
        items_df = get_active_channels(channels_df).selectExpr(
            "*", "'registry' as section", "channel_id as position"
        )
    worklist_df = materialize(with_outcomes(items_df, downloads_df), "worklist")

    manifest_df = format_manifest_sections(
        sections_df, worklist_df, encoding
    ).withColumn("name", lit(MANIFEST_NAME))
    retries_df = get_failed_items(worklist_df).select(
        *LINE_ORDER, format_retry_line(encoding).alias("line")
    )
    lines_df = manifest_df.unionByName(
        retries_df.withColumn("name", lit(RETRY_LIST_NAME))
    )
    write_lines(
        lines_df,
        folder,
        LINE_ORDER,
        encoding,
        append_to=[MANIFEST_NAME],
        always=[RETRY_LIST_NAME],
    )

    failed_count, total_count = worklist_df.agg(
        count_if(col("flag") == FAILED), count("*")
    ).first()
    log.info("%d of %d downloads failed", failed_count, total_count)
    return CollectionResult(worklist_df.drop(*LINE_ORDER), failed_count, total_count)


def write_run_manifests(
    manifest_lines_df: DataFrame, folder: str, encoding: str = DEFAULT_ENCODING
) -> None:
    """Write each run's entries, in load order, to a manifest named ``<run date>.csv``."""
    worklist_df = manifest_lines_df.withColumnsRenamed(
        {"run_date": "section", "file_seq": "position"}
    )
    lines_df = format_manifest_sections(worklist_df, worklist_df, encoding)
    write_lines(
        lines_df.withColumn("name", expr("string(section) || '.csv'")),
        folder,
        LINE_ORDER,
        encoding,
    )


def rewrite_retry_list(
    manifest_lines_df: DataFrame, folder: str, encoding: str = DEFAULT_ENCODING
) -> DataFrame:
    """Overwrite the retry list with the channels still failing in the latest run, and return its lines."""
    lines_df = get_latest_failed_channels(manifest_lines_df).select(
        "file_seq", "channel_id", format_retry_line(encoding).alias("line")
    )
    numbered_df = number_rows(lines_df, ["file_seq"], "line_no").select(
        "line_no", "channel_id", "line"
    )
    output_df = numbered_df.withColumn("name", lit(RETRY_LIST_NAME))
    write_lines(output_df, folder, ["line_no"], encoding, always=[RETRY_LIST_NAME])
    return numbered_df
