"""A versioned store of Parquet tables with atomic multi-table commits.

Parquet has no transactions, so a change writes new folders and then commits them by adding one
small version file, which lists the folders in use::

    versions/0000000002.json
    reels/batch=<id>/
    reel_stats/batch=<id>/data_date=2024-03-17/

If a job fails before committing, the previous version remains current. Nothing is ever overwritten
or deleted. The store assumes a single writer.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import partial
from itertools import chain
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.dates import is_in_dates
from reeltally.schemas import Table
from reeltally.session import run_concurrently
from reeltally.sources.tables import read_table_strict, get_table_path, write_table
from reeltally.toolkit.filesystem import Folder
from reeltally.toolkit.keyed import collect_distinct_dates


@dataclass
class Version:
    """Metadata for one snapshot of the tables. Paths in ``batches`` and ``dates`` are relative to the store."""

    number: int = 0
    # Table name -> the source Parquet table it was cloned from, which is read in place.
    origins: dict[str, str] = field(default_factory=dict)
    # Unpartitioned table name -> its batch folders.
    batches: dict[str, list[str]] = field(default_factory=dict)
    # Partitioned table name -> ISO date -> partition folder, or None if it is still read from the source table.
    dates: dict[str, dict[str, str | None]] = field(default_factory=dict)
    # Job metadata, committed atomically with the data it describes.
    notes: dict[str, object] = field(default_factory=dict)


class Store:
    """A versioned table store rooted at a folder. All tables read as empty until the first commit."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        self._last_seen = 0

    @classmethod
    def existing(cls, spark: SparkSession, location: str) -> "Store":
        """Open a store, raising if it does not exist so that a mistyped path is not a silent no-op."""
        store = cls(spark, location)
        if not store.version().number:
            raise FileNotFoundError(f"{location} holds no store")
        return store

    @classmethod
    def copy_of(
        cls, spark: SparkSession, source_folder: str, location: str, *tables: Table
    ) -> "Store":
        """Create a store as a copy-on-write shallow clone of the plain Parquet tables in ``source_folder``.

        No data is copied, regardless of table size. The source is never modified and must remain available.
        """

        def register_source_table(version: Version, table: Table) -> None:
            df = read_table_strict(spark, source_folder, table)
            version.origins[table.name] = Folder(
                spark, get_table_path(source_folder, table)
            ).uri
            if table.divided_by:
                version.dates[table.name] = {
                    day.isoformat(): None
                    for day in collect_distinct_dates(df, table.divided_by)
                }

        store = cls(spark, location)
        with store.change() as change:
            if change.version.number > 1:
                raise FileExistsError(f"{location} holds a store already")
            run_concurrently(
                spark,
                *[
                    partial(register_source_table, change.version, table)
                    for table in tables
                ],
            )
        return store

    def version(self) -> Version:
        """Return the current version. Version numbers are contiguous, so exponential search finds the latest."""
        number, step = self._last_seen, 1
        while step:
            if self.folder.has(_get_version_path(number + step)):
                number, step = number + step, 2 * step
            else:
                step //= 2
        self._last_seen = number
        return (
            Version(**json.loads(self.folder.read_text(_get_version_path(number))))
            if number
            else Version()
        )

    def dates(self, table: Table) -> list[date]:
        """Return a table's partition dates in ascending order, reading only metadata."""
        return sorted(map(date.fromisoformat, self.version().dates.get(table.name, ())))

    def read(self, table: Table, dates: Collection[date] | None = None) -> DataFrame:
        """Read a snapshot of the table that is unaffected by later commits. A missing table reads as empty.

        For a partitioned table, passing ``dates`` prunes the other partitions and avoids listing their files.
        """
        version = self.version()
        df = table.empty(self.spark)
        if table.name in version.origins:
            df = self.spark.read.schema(table.schema).parquet(
                version.origins[table.name]
            )
        folders = version.batches.get(table.name, [])
        if table.divided_by:
            partitions = {
                date.fromisoformat(day): folder
                for day, folder in version.dates.get(table.name, {}).items()
            }
            selected_dates = sorted(
                partitions if dates is None else partitions.keys() & set(dates)
            )
            df = df.filter(
                is_in_dates(
                    table.divided_by,
                    [day for day in selected_dates if not partitions[day]],
                )
            )
            folders = [partitions[day] for day in selected_dates if partitions[day]]
        if folders:
            reader = self.spark.read.schema(table.schema).option(
                "basePath", f"{self.folder.uri}/{table.name}"
            )
            batches_df = reader.parquet(
                *[f"{self.folder.uri}/{folder}" for folder in folders]
            )
            df = df.unionByName(batches_df.drop("batch"))
        return df.selectExpr(*table.columns)

    def unused_batches(self, *tables: Table) -> list[str]:
        """List the batch folders of the given tables (default: all) that the current version does not reference.

        They are left over from earlier versions or failed changes, and are safe to delete while the store is idle.
        """
        version = self.version()
        folders = chain(
            *version.batches.values(), *map(dict.values, version.dates.values())
        )
        referenced_batches = {
            tuple(folder.split("/")[:2]) for folder in folders if folder
        }
        return [
            f"{self.folder.uri}/{table}/{batch}"
            for table in [table.name for table in tables] or self.folder.names("")
            if table != "versions"
            for batch in self.folder.names(table)
            if batch.startswith("batch=") and (table, batch) not in referenced_batches
        ]

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Open a transaction. Its writes are committed atomically, and only if the block exits without an error."""
        version = self.version()
        version.number += 1
        yield Change(self.folder, version)
        self.folder.create_text(
            _get_version_path(version.number), json.dumps(asdict(version), indent=1)
        )


class Change:
    """A transaction that stages writes for the next version. Each write returns its rows, read back from storage.

    Different tables may be written from different threads. Columns that are not in a table's schema
    are also stored, and can be read using ``Table.with_fields``.
    """

    def __init__(self, folder: Folder, version: Version):
        self._folder = folder
        self.version = version

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to an unpartitioned table."""
        if table.divided_by:
            raise ValueError(f"{table.name} is divided by date: use put_dates")
        batch_path, written_df = self._write(table, df)
        self.version.batches.setdefault(table.name, []).append(batch_path)
        return written_df

    def put_dates(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite only the date partitions present in ``df`` (dynamic partition overwrite)."""
        batch_path, written_df = self._write(table, df)
        partitions = {
            name.split("=")[1]: f"{batch_path}/{name}"
            for name in self._folder.names(batch_path)
        }
        self.version.dates.setdefault(table.name, {}).update(partitions)
        return written_df

    def drop_dates(self, table: Table, after: date) -> None:
        partitions = self.version.dates.get(table.name, {})
        self.version.dates[table.name] = {
            day: partitions[day]
            for day in partitions
            if date.fromisoformat(day) <= after
        }

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the entire table with ``df``."""
        for paths_by_table in (
            self.version.origins,
            self.version.batches,
            self.version.dates,
        ):
            paths_by_table.pop(table.name, None)
        return self.put_dates(table, df) if table.divided_by else self.append(table, df)

    def _write(self, table: Table, df: DataFrame) -> tuple[str, DataFrame]:
        table.conform(df)
        batch_path = f"{table.name}/batch=v{self.version.number}-{uuid4().hex[:12]}"
        return batch_path, write_table(
            df, f"{self._folder.uri}/{batch_path}", table.divided_by
        )


def _get_version_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"
