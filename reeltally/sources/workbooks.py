"""Parse exported XLSX workbooks into a single DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from reeltally.schemas import DOUBLE, LONG, TEXT, Table, build_schema
from reeltally.session import limit_arrow_batch_size
from reeltally.sources import xlsx

PARSED_WORKBOOKS = Table(
    "parsed_workbooks",
    build_schema(
        path=TEXT,
        row_no=LONG,
        url=TEXT,
        views=LONG,
        likes=LONG,
        comments=LONG,
        er=DOUBLE,
        text=TEXT,
        published=TEXT,
        error=TEXT,
    ),
)


def parse_workbooks(files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse files (``path`` and ``content``) into typed sheet rows, each with its file's passthrough columns.

    Every file appears in the output: one with no rows yields a single row with a null ``row_no``, and
    with ``error`` set if it is unreadable. Memory use is bounded because a task buffers a few megabytes
    of files and opens one at a time, and XLSX limits a sheet to about a million rows.
    """
    limit_arrow_batch_size(files_df.sparkSession)
    output_table = PARSED_WORKBOOKS.with_fields(
        **{name: files_df.schema[name].dataType for name in passthrough_cols}
    )
    return files_df.select("path", "content", *passthrough_cols).mapInArrow(
        xlsx.parse_batches, output_table.schema
    )


def sheet_rows(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("row_no is not null").drop("error")


def get_unreadable_workbooks(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("error is not null").select("path", "error")


def summarize_workbooks(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its ``error`` (if any), row count (``sheet_rows``) and total ``views``."""
    return parsed_df.groupBy("path").agg(
        F.max("error").alias("error"),
        count("row_no").alias("sheet_rows"),
        expr("coalesce(sum(views), 0) as views"),
    )
