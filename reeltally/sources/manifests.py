"""Parse and format manifests, the append-only logs of which workbook was downloaded for each channel.

Each collection run appends a separator line followed by one unquoted line per channel::

    +++;+;+;+;
    url;flag;path;channel name;channel type;channel id;
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, lit, size

from reeltally.functions.charsets import format_delimited_line
from reeltally.functions.text import (
    normalize_slashes,
    is_blank,
    null_if_empty,
    rstrip,
    strip,
)
from reeltally.sources.lines import number_lines

MANIFEST_NAME = "manifest.csv"

# Format literals: the line that starts a section, the two status flags, and the placeholder for a missing path.
SECTION_SEPARATOR = "+++;+;+;+;"
OK, FAILED = "OK", "failed"
NO_PATH = "none"

FIELDS = ("url", "flag", "path", "channel_name", "channel_type", "channel_id")
LINE_ORDER = ("section", "position")


def parse_manifests(lines_df: DataFrame) -> DataFrame:
    """Assign section numbers, drop blank and separator lines, and split the rest into a ``fields`` array."""
    is_separator = col("line").startswith("+++")
    return (
        number_lines(lines_df, section_no=is_separator)
        .filter(~is_separator & ~is_blank("line"))
        .selectExpr(
            "path as manifest_path",
            "line_no",
            "section_no",
            "line",
            "split(line, ';') as fields",
        )
    )


def get_manifest_entries(parsed_df: DataFrame) -> DataFrame:
    """Return one row per well-formed line, regardless of its flag. Empty fields become null."""
    field_exprs = {name: get("fields", index) for index, name in enumerate(FIELDS)}
    field_exprs |= {
        "path": normalize_slashes(field_exprs["path"]),
        "channel_id": strip(field_exprs["channel_id"]),
    }
    columns = [null_if_empty(expr).alias(name) for name, expr in field_exprs.items()]
    return parsed_df.filter(_is_well_formed()).select(
        "manifest_path", "line_no", "section_no", *columns
    )


def get_malformed_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the lines that are truncated or have a ``;`` inside a field."""
    return parsed_df.filter(~_is_well_formed()).selectExpr(
        "manifest_path as path", "line_no", "line"
    )


def format_manifest_sections(
    sections_df: DataFrame, worklist_df: DataFrame, encoding: str
) -> DataFrame:
    """Format a work list as manifest lines, to be sorted by ``section`` and ``position`` when written.

    Each distinct ``section`` in ``sections_df`` gets a separator with a null position, which sorts first.
    """
    line = format_delimited_line([rstrip("url"), *FIELDS[1:]], encoding)
    separators_df = (
        sections_df.select("section")
        .distinct()
        .withColumn("line", lit(SECTION_SEPARATOR))
    )
    return worklist_df.select(*LINE_ORDER, line.alias("line")).unionByName(
        separators_df, allowMissingColumns=True
    )


def _is_well_formed() -> Column:
    return size("fields") == len(FIELDS) + 1
