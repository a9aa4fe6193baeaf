"""Shared helpers for preparing query inputs and combining tables into reports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from reeltally.operators.memberships import with_channel_counts
from reeltally.operators.sightings import extract_sightings
from reeltally.schemas import (
    CHANNEL_REELS,
    EXPORT_ROWS,
    REEL_STATS,
    REELS,
    VOCABULARY_FILES,
    Table,
)
from reeltally.sources.files import extract_archive
from reeltally.sources.store import Store
from reeltally.sources.tables import read_table
from reeltally.toolkit.scratch import make_scratch_path


def read_all_sightings(spark: SparkSession, folder: str) -> DataFrame:
    return extract_sightings(read_table(spark, folder, EXPORT_ROWS))


def create_scratch_store(spark: SparkSession, folder: str, *tables: Table) -> Store:
    """Create a scratch store containing copies of the given tables."""
    return Store.copy_of(spark, folder, make_scratch_path(spark, "store"), *tables)


def unpacked(spark: SparkSession, folder: str, archive: Table) -> str:
    """Extract an archive table's files to a new scratch directory and return its path."""
    output_dir = make_scratch_path(spark, archive.name)
    extract_archive(read_table(spark, folder, archive), output_dir)
    return output_dir


def restore_latest_draft(spark: SparkSession, folder: str) -> str:
    """Extract the archived vocabulary files and return the path of the one that sorts last."""
    draft_path = (
        read_table(spark, folder, VOCABULARY_FILES).agg(F.max("path")).first()[0]
    )
    return f"{unpacked(spark, folder, VOCABULARY_FILES)}/{draft_path or ''}"


def read_enriched_statistics(store: Store) -> DataFrame:
    """Read a store's statistics, joined with each reel's catalogue entry and open membership count."""
    catalogue = store.read(REELS).select(
        "reel_id", "publish_date", "reel_name", "cartoon"
    )
    enriched = store.read(REEL_STATS).join(catalogue, "reel_id", "left")
    return with_channel_counts(enriched, store.read(CHANNEL_REELS)).drop(
        "closed_channels"
    )


def union_tables(tables: dict[Table, DataFrame]) -> DataFrame:
    """Union several tables by column name, adding a ``table_name`` column. Missing columns are filled with null."""
    tagged_tables = (
        rows.select(lit(table.name).alias("table_name"), *table.columns)
        for table, rows in tables.items()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_tables
    )
