"""Parse and format lists of channels to collect: unquoted ``name;unused url;url;type``, with optional extra fields.

Retry lists use the same format, so they can be fed back to the collector.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, split

from reeltally.functions.charsets import format_delimited_line
from reeltally.functions.text import is_blank, rstrip
from reeltally.sources.lines import number_lines

RETRY_LIST_NAME = "retry.csv"

_HAS_ALL_FIELDS = "size(fields) >= 4"


def parse_channel_lists(lines_df: DataFrame) -> DataFrame:
    """Number the lines, drop blank ones and split the rest into a ``fields`` array."""
    return (
        number_lines(lines_df)
        .filter(~is_blank("line"))
        .withColumn("fields", split("line", ";"))
    )


def get_listed_channels(parsed_df: DataFrame) -> DataFrame:
    """Return one work item per line that has all four fields, without deduplicating."""
    return parsed_df.filter(_HAS_ALL_FIELDS).select(
        col("path").alias("list_path"),
        "line_no",
        get("fields", 0).alias("channel_name"),
        rstrip(get("fields", 2)).alias("url"),
        rstrip(get("fields", 3)).alias("channel_type"),
    )


def get_incomplete_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines with fewer than four fields."""
    return parsed_df.filter(f"not {_HAS_ALL_FIELDS}").select("path", "line_no", "line")


def format_retry_line(encoding: str) -> Column:
    """Format a work item as a retry list line."""
    return format_delimited_line(
        [rstrip("channel_name"), "url", "url", "channel_type"], encoding
    )
