"""Vocabulary files: UTF-8, a ``key;project;channel`` header, double-quote quoting.

Rules apply in file order, and spaces at the edge of a keyword are part of it.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    from_csv,
    lit,
    replace,
    row_number,
    when,
)

from reeltally.functions.text import is_blank, null_if_empty
from reeltally.sources.lines import read_lines, write_lines

ENCODING = "utf-8"
HEADER = "key;project;channel"

_CSV_OPTIONS = {"sep": ";", "quote": '"', "escape": '"', "lineSep": "\n"}


def parse_vocabulary(lines_df: DataFrame) -> DataFrame:
    """Parse the lines after each file's header into a ``rule`` struct and an ``is_complete`` flag.

    Vocabularies are maintained manually and do not grow with the data, so one window partition per file is safe.
    """
    line_no = row_number().over(Window.partitionBy("path").orderBy("block", "position"))
    return (
        lines_df.select("path", line_no.cast("long").alias("line_no"), "line")
        .filter("line_no > 1")
        .withColumn(
            "rule",
            from_csv(
                "line", "keyword string, project string, channel string", _CSV_OPTIONS
            ),
        )
        .withColumn(
            "is_complete", expr("(rule.keyword != '' and rule.project != '') is true")
        )
    )


def read_vocabulary_files(spark: SparkSession, path: str) -> DataFrame:
    """Read and parse one vocabulary file, or all files under a folder."""
    return parse_vocabulary(read_lines(spark, [path], ENCODING))


def get_complete_rules(parsed_df: DataFrame) -> DataFrame:
    """Return the complete rules, numbered from 1 within each file."""
    rule_no = row_number().over(Window.partitionBy("path").orderBy("line_no"))
    return parsed_df.filter("is_complete").select(
        "path",
        rule_no.cast("long").alias("rule_no"),
        "rule.keyword",
        "rule.project",
        null_if_empty("rule.channel").alias("channel"),
    )


def get_incomplete_rules(parsed_df: DataFrame) -> DataFrame:
    """Return the non-blank lines that are missing a keyword or a project."""
    return parsed_df.filter(~col("is_complete") & ~is_blank("line")).select(
        "path", "line_no", "line"
    )


def write_vocabulary(rules_df: DataFrame, folder: str, file_name: str) -> None:
    """Write rules to a vocabulary file, ordered by ``rule_no``."""
    line = concat_ws(";", *map(_quote_csv_field, ("keyword", "project", "channel")))
    header_df = rules_df.sparkSession.range(1).select(lit(HEADER).alias("line"))
    lines_df = rules_df.select("rule_no", line.alias("line")).unionByName(
        header_df, allowMissingColumns=True
    )
    write_lines(
        lines_df.withColumn("name", lit(file_name)), folder, ["rule_no"], ENCODING
    )


def _quote_csv_field(field: str) -> Column:
    text = coalesce(field, lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike('[;"]'), quoted).otherwise(text)
