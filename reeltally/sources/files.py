"""List, read and write raw files using DataFrames.

A *listing* has ``path``, ``modified_at`` (local time) and ``size_bytes``. An *archive* has ``path``,
``modified_at`` and ``content``, with paths relative to the folder that was archived.

Files are listed and read on the executors. Spark's ``binaryFile`` source is not used because it holds
every file name on the driver, cannot prune files based on a join, and ignores empty downloads and
names that start with ``_`` or ``.``.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, expr, lit, raise_error, when
from pyspark.sql.types import StructType

from reeltally.functions.urls import remove_prefix
from reeltally.session import limit_arrow_batch_size, force_evaluation
from reeltally.sources import task_io
from reeltally.toolkit.filesystem import Folder
from reeltally.toolkit.keyed import repartition_across_cores


def list_files(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Recursively list the files in the folders, scanning subfolders in parallel. File paths are also accepted."""
    uris = sorted({Folder(spark, folder).uri for folder in folders})
    roots_df = spark.range(1, numPartitions=1).select(
        explode(lit(uris).cast("array<string>")).alias("path"),
        expr("cast(null as timestamp) as modified_at"),
        expr("cast(null as bigint) as size_bytes"),
    )
    schema = "path string, modified_at timestamp, size_bytes bigint"
    return (
        repartition_across_cores(
            roots_df.mapInArrow(partial(task_io.list_batches, recursive=False), schema),
            "path",
        )
        .mapInArrow(partial(task_io.list_batches, recursive=True), schema)
        .filter("size_bytes is not null")
        .withColumn("modified_at", col("modified_at").cast("timestamp_ntz"))
    )


def read_files(listing_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Read the listed files, returning ``path``, the passthrough columns and ``content``."""
    files_df = repartition_across_cores(
        listing_df.select("path", *passthrough_cols), "path", *passthrough_cols
    )
    return files_df.mapInArrow(
        task_io.read_batches, StructType([*files_df.schema]).add("content", "binary")
    )


def list_archive_files(archive_df: DataFrame, folder: str | None = None) -> DataFrame:
    """List an archive's files, optionally resolving paths against the folder it was extracted to.

    Unlike ``list_files``, this returns the original modification times, which most shared file systems cannot restore.
    """
    files_df = _resolve_archive_paths(archive_df, folder) if folder else archive_df
    return files_df.selectExpr(
        "path", "modified_at", "cast(length(content) as bigint) as size_bytes"
    )


def extract_archive(archive_df: DataFrame, folder: str) -> None:
    """Write an archive's files into a folder."""
    Folder(archive_df.sparkSession, folder).make()
    limit_arrow_batch_size(archive_df.sparkSession)
    force_evaluation(
        repartition_across_cores(
            _resolve_archive_paths(archive_df, folder), "path"
        ).mapInArrow(task_io.write_batches, "path string")
    )


def relativize_path(path_col: str, folder_uri: str) -> Column:
    """Make a column of fully qualified paths relative to a folder that contains them."""
    return remove_prefix(col(path_col), f"{folder_uri}/")


def _resolve_archive_paths(archive_df: DataFrame, folder: str) -> DataFrame:
    resolved_path = concat(
        lit(f"{Folder(archive_df.sparkSession, folder).uri}/"), "path"
    )
    is_path_traversal = col("path").rlike(r"^/|(^|/)\.\.(/|\z)")
    traversal_error = raise_error(
        concat(lit("archived path leaves its folder: "), "path")
    )
    return archive_df.withColumn(
        "path", when(is_path_traversal, traversal_error).otherwise(resolved_path)
    )
