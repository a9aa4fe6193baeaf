"""The command line: ``python -m reeltally --help``."""

import argparse
import logging
import tomllib
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from reeltally.functions.charsets import DEFAULT_ENCODING
from reeltally.functions.urls import WATCH_PREFIX
from reeltally.models.discovery import extend_vocabulary
from reeltally.operators.sightings import extract_sightings
from reeltally.plans import maintenance, migrations
from reeltally.plans.collector import record_collection
from reeltally.plans.database_loader import load_database, load_landing_into_database
from reeltally.plans.landing import LandingArea, load_landing
from reeltally.plans.loader import STORED_TABLES, load_runs, get_pending_runs
from reeltally.queries.index import discover_queries
from reeltally.schemas import (
    CHANNELS,
    DOWNLOADS,
    LOAD_INPUT,
    MANIFEST_LINES,
    REELS,
    VOCABULARY,
)
from reeltally.session import start_session
from reeltally.sources.database import Database
from reeltally.sources.manifests import MANIFEST_NAME
from reeltally.sources.store import Store
from reeltally.sources.tables import read_table_strict, get_table_path, write_table
from reeltally.sources.vocabulary import write_vocabulary
from reeltally.streaming.reels import compact_tables

Arguments = argparse.Namespace

_CLI_ARGUMENTS = {
    "store": {"help": "the store's folder"},
    "--tables": {
        "required": True,
        "metavar": "FOLDER",
        "help": "a folder of <table>.parquet inputs",
    },
    "--encoding": {
        "default": DEFAULT_ENCODING,
        "help": "of manifests and channel lists (default: %(default)s)",
    },
    "--url-prefix": {
        "default": WATCH_PREFIX,
        "help": "what precedes a reel's id in its URL (default: %(default)s)",
    },
    "--repair": {
        "action": "store_true",
        "help": "keep true intervals, and clear the removed flag of returning reels",
    },
    "--max-runs": {
        "type": int,
        "metavar": "N",
        "help": "load only the N oldest waiting runs",
    },
    "folders": {"nargs": "+", "help": "landing folders, or folders above them"},
    "--vocabulary": {"required": True, "metavar": "FILE"},
    "--manifest-name": {"default": MANIFEST_NAME, "help": "default: %(default)s"},
    "database": {
        "help": "a JDBC URL, or a TOML file of url, connections, [properties] and [names]"
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reeltally").setLevel(logging.INFO)
    args.run(start_session(), args)


def collect(spark: SparkSession, args: Arguments) -> None:
    """Turn the download log into a manifest section and a retry list."""
    if args.registry:
        channels = _load_database(spark, args.registry).read(CHANNELS)
    else:
        channels = read_table_strict(spark, args.tables, CHANNELS)
    record_collection(
        channels,
        read_table_strict(spark, args.tables, DOWNLOADS),
        args.folder,
        args.lists,
        args.encoding,
    )


def init(spark: SparkSession, args: Arguments) -> None:
    """Start a store from existing reels, channel_reels and reel_stats tables, without copying them."""
    Store.copy_of(spark, args.tables, args.store, *STORED_TABLES)


def load_folders(spark: SparkSession, args: Arguments) -> None:
    """Load the new and the late files of landing folders into a store."""
    store = Store(spark, args.store)
    load_landing(
        store,
        args.folders,
        args.vocabulary,
        args.encoding,
        args.url_prefix,
        args.repair,
        args.manifest_name,
    )


def load(spark: SparkSession, args: Arguments) -> None:
    """Load the waiting runs of an export_rows table into a store."""
    store = Store(spark, args.store)
    export_rows, vocabulary = (
        read_table_strict(spark, args.tables, table)
        for table in (LOAD_INPUT, VOCABULARY)
    )
    options = {
        "max_runs": args.max_runs,
        "url_prefix": args.url_prefix,
        "repair": args.repair,
    }
    runs = get_pending_runs(store, export_rows, args.replace_latest, **options)
    load_runs(
        store,
        runs,
        vocabulary,
        read_table_strict(spark, args.tables, MANIFEST_LINES) if args.audit else None,
    )


def load_jdbc(spark: SparkSession, args: Arguments) -> None:
    """Load the waiting runs of an export_rows table into a SQL database."""
    export_rows, vocabulary = (
        read_table_strict(spark, args.tables, table)
        for table in (LOAD_INPUT, VOCABULARY)
    )
    load_database(
        _load_database(spark, args.database),
        export_rows,
        vocabulary,
        args.max_runs,
        args.url_prefix,
        args.repair,
    )


def load_folders_jdbc(spark: SparkSession, args: Arguments) -> None:
    """Load the new runs of landing folders into a SQL database."""
    area = LandingArea.read(
        spark, args.folders, args.vocabulary, args.encoding, args.manifest_name
    )
    load_landing_into_database(
        _load_database(spark, args.database),
        area,
        args.quarantine,
        args.url_prefix,
        args.repair,
    )


def maintain(spark: SparkSession, args: Arguments) -> None:
    """Tombstone stale reels, remove duplicate statistics, mend deltas, unite split ids, or compact stream tables."""
    _MAINTENANCE_COMMANDS[args.job](Store.existing(spark, args.store))


def thin(spark: SparkSession, args: Arguments) -> None:
    """Fold a store's older statistics into weekly rows."""
    migrations.downsample_statistics(Store.existing(spark, args.store), args.full_days)


def archive(spark: SparkSession, args: Arguments) -> None:
    """Move the closed channels of the channels table, and the reels that only they carried, to a store's archive."""
    migrations.archive_closed_channels(
        Store.existing(spark, args.store),
        read_table_strict(spark, args.tables, CHANNELS),
    )


def retag(spark: SparkSession, args: Arguments) -> None:
    """Relabel a store's catalogue with the vocabulary table."""
    maintenance.retag(
        Store.existing(spark, args.store),
        read_table_strict(spark, args.tables, VOCABULARY),
    )


def draft_vocabulary(spark: SparkSession, args: Arguments) -> None:
    """Write draft.csv: the vocabulary, plus suggested rules for the reels that it leaves unlabelled."""
    reels, vocabulary = (
        read_table_strict(spark, args.tables, table) for table in (REELS, VOCABULARY)
    )
    write_vocabulary(extend_vocabulary(reels, vocabulary), args.folder, "draft.csv")


def merge_late(spark: SparkSession, args: Arguments) -> None:
    """Merge export rows that came after their run was loaded into a store's statistics."""
    sightings = extract_sightings(
        read_table_strict(spark, args.tables, LOAD_INPUT), args.url_prefix
    )
    maintenance.merge_late_files(Store.existing(spark, args.store), sightings)


def roll_back(spark: SparkSession, args: Arguments) -> None:
    """Undo a store's runs after a date."""
    maintenance.roll_back(Store.existing(spark, args.store), args.date)


def unused(spark: SparkSession, args: Arguments) -> None:
    """Print the folders of a store's tables that are no longer needed."""
    for folder in Store.existing(spark, args.store).unused_batches():
        print(folder)


def export(spark: SparkSession, args: Arguments) -> None:
    """Write a store's three tables to a folder as plain Parquet."""
    store = Store.existing(spark, args.store)
    for table in STORED_TABLES:
        write_table(
            store.read(table), get_table_path(args.folder, table), table.divided_by
        )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.out:
        write_table(result, args.out)
    else:
        result.show()


_MAINTENANCE_COMMANDS = {
    "sweep": maintenance.sweep_tombstones,
    "compact": maintenance.compact_statistics,
    "repair-deltas": maintenance.repair_deltas,
    "merge-ids": migrations.merge_reel_ids,
    "compact-streams": compact_tables,
}


def _load_database(spark: SparkSession, location: str) -> Database:
    """Passwords belong in the file, where other users of the machine cannot see them as they can a command line."""
    if location.startswith("jdbc:"):
        return Database(spark, location)
    with open(location, "rb") as file:
        return Database(spark, **tomllib.load(file))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "reeltally", description="Keep, and report on, the history of videos."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Arguments], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for option in options:
            subparser.add_argument(option, **_CLI_ARGUMENTS[option])
        return subparser

    collecting = command(collect, "--tables", "--encoding")
    collecting.add_argument("folder", help="the landing folder")
    collecting.add_argument(
        "--lists",
        nargs="+",
        default=(),
        metavar="FILE",
        help="use these instead of the registry",
    )
    collecting.add_argument(
        "--registry", metavar="DATABASE", **_CLI_ARGUMENTS["database"]
    )

    command(init, "store", "--tables")

    landing = (
        "folders",
        "--vocabulary",
        "--manifest-name",
        "--encoding",
        "--url-prefix",
        "--repair",
    )
    command(load_folders, "store", *landing)
    command(load_folders_jdbc, "database", *landing).add_argument(
        "--quarantine", required=True, metavar="FOLDER"
    )

    loading = command(
        load, "store", "--tables", "--max-runs", "--url-prefix", "--repair"
    )
    loading.add_argument(
        "--replace-latest",
        action="store_true",
        help="load the latest stored date again",
    )
    loading.add_argument(
        "--audit",
        action="store_true",
        help="keep an audit row per run; needs manifest_lines",
    )

    command(load_jdbc, "database", "--tables", "--max-runs", "--url-prefix", "--repair")
    command(maintain, "store").add_argument("job", choices=_MAINTENANCE_COMMANDS)
    command(thin, "store").add_argument(
        "--full-days", type=int, default=28, help="default: %(default)s"
    )
    command(archive, "store", "--tables")
    command(retag, "store", "--tables")
    command(draft_vocabulary, "--tables").add_argument("folder")
    command(merge_late, "store", "--tables", "--url-prefix")
    command(roll_back, "store").add_argument(
        "date", type=date.fromisoformat, help="the last day to keep: YYYY-MM-DD"
    )
    command(unused, "store")
    command(export, "store").add_argument("folder")

    querying = command(query, "--tables")
    querying.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    querying.add_argument(
        "--out",
        metavar="PATH",
        help="write the result here instead of showing its first rows",
    )
    return parser
