"""Apply pending runs of export rows to the catalogue, memberships and statistics tables."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, collect_set, count, count_if, expr, when

from reeltally.functions.dates import date_literal
from reeltally.functions.urls import WATCH_PREFIX, reel_id_of
from reeltally.operators.catalogue import build_catalogue_rows, find_new_reels
from reeltally.operators.memberships import (
    MERGED_MEMBERSHIPS,
    memberships_as_of,
    merge_memberships,
    roll_back_run,
)
from reeltally.operators.sightings import (
    LOAD_ORDER,
    filter_by_run_dates,
    rows_without_id,
    extract_sightings,
)
from reeltally.operators.statistics import (
    FIRST,
    METRIC_COLUMNS,
    TOMBSTONE,
    UPDATED,
    compute_run_statistics,
)
from reeltally.schemas import (
    CHANNEL_REELS,
    DATE,
    LANDED_FILES,
    LANDED_ROWS,
    LOAD_AUDIT,
    LOAD_INPUT,
    REEL_STATS,
    REELS,
    REJECTED_ROWS,
    TEXT,
    VOCABULARY,
)
from reeltally.session import run_concurrently
from reeltally.sources.store import Change, Store
from reeltally.sources.tables import rebalance_by_date
from reeltally.toolkit.keyed import collect_distinct_dates
from reeltally.toolkit.scratch import materialize, short_lived_scratch

log = logging.getLogger(__name__)

STORED_TABLES = (REELS, CHANNEL_REELS, REEL_STATS)

# The same tables as written by a load, with additional change-tracking columns.
_WRITTEN_TABLES = (
    REELS.with_fields(first_seen=DATE),
    MERGED_MEMBERSHIPS,
    REEL_STATS.with_fields(change=TEXT),
)

_SIGHTING_COLUMNS = (*LOAD_ORDER, "channel_id", *METRIC_COLUMNS)

# Store metadata key for the dates on which every reel known at the time has a statistics row.
COMPLETE_DATES = "complete_dates"

# Maps each audit table column to the change type it counts.
_AUDIT_COUNTS = {
    "reels_added": "reel_added",
    "memberships_added": "membership_added",
    "memberships_closed": "membership_closed",
    "stats_first": FIRST,
    "stats_updated": UPDATED,
    "stats_tombstones": TOMBSTONE,
}


@dataclass(frozen=True)
class Runs:
    """The batch of runs processed by one load, with methods that compute the changes to each table.

    The methods do not write to any table, so they can be used for the store, a database or a preview.
    ``listed`` holds the sightings without their text columns. It is computed once and reused for every table.
    """

    export_rows: DataFrame
    listed: DataFrame
    dates: list[date]
    latest_stored: date | None
    url_prefix: str = WATCH_PREFIX
    repair: bool = False
    skipped: list[date] = field(default_factory=list)
    has_rejects: bool = False

    @classmethod
    def after(
        cls,
        latest_stored_date: date | None,
        export_rows: DataFrame,
        max_runs: int | None = None,
        url_prefix: str = WATCH_PREFIX,
        repair: bool = False,
    ) -> "Runs":
        """Select the earliest runs after the latest stored date, up to ``max_runs``.

        A run in which no row has a reel id is skipped and not counted, as loading it would tombstone every reel.
        """
        export_rows = LOAD_INPUT.conform(export_rows)
        all_dates = collect_distinct_dates(export_rows, "run_date")
        skipped_dates = [
            day for day in all_dates if latest_stored_date and day <= latest_stored_date
        ]
        if skipped_dates:
            log.warning(
                "skipping runs that are not after %s: %s",
                latest_stored_date,
                ", ".join(map(str, skipped_dates)),
            )

        keyed_df = export_rows.select(
            reel_id_of("url", url_prefix).alias("reel_id"), *_SIGHTING_COLUMNS
        )
        has_reel_id = expr("nvl(reel_id, '') != ''")
        pending_dates = iter(all_dates[len(skipped_dates) :])
        sightings_df = keyed_df.filter("false")
        run_dates = []
        rejected_count = 0
        while candidate_dates := list(
            islice(
                pending_dates, None if max_runs is None else max_runs - len(run_dates)
            )
        ):
            observation = Observation()
            metrics = collect_set(when(has_reel_id, col("run_date"))).alias(
                "dates"
            ), count_if(~has_reel_id).alias("n")
            sightings_df = sightings_df.union(
                materialize(
                    filter_by_run_dates(keyed_df, candidate_dates).observe(
                        observation, *metrics
                    ),
                    "sightings",
                )
            )
            run_dates = run_dates + sorted(observation.get["dates"])
            rejected_count = rejected_count + observation.get["n"]
            for day in sorted(set(candidate_dates) - set(run_dates)):
                log.warning("skipping the run of %s, in which no row names a reel", day)
        sightings_df = filter_by_run_dates(sightings_df, run_dates).filter(has_reel_id)
        return cls(
            export_rows,
            sightings_df,
            run_dates,
            latest_stored_date,
            url_prefix,
            repair,
            skipped_dates,
            rejected_count > 0,
        )

    def rows(self) -> DataFrame:
        return filter_by_run_dates(self.export_rows, self.dates)

    def sightings(self) -> DataFrame:
        return extract_sightings(self.rows(), self.url_prefix)

    def new_reels(self, reels_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
        return build_catalogue_rows(
            find_new_reels(self.sightings(), reels_df, self.listed),
            VOCABULARY.conform(vocabulary),
        )

    def memberships(self, stored_df: DataFrame) -> DataFrame:
        return merge_memberships(stored_df, self.listed, self.repair)

    def statistics(self, stored_df: DataFrame) -> DataFrame:
        stats_df = compute_run_statistics(
            self.listed, self.dates, stored_df, self.latest_stored
        )
        if self.repair:
            stats_df = stats_df.withColumn("removed", col("removed_repaired"))
        return stats_df.drop("removed_repaired")


@dataclass(frozen=True)
class Load:
    """The output of a load, read back from storage: new catalogue and statistics rows, and merged memberships."""

    runs: Runs
    new_reels: DataFrame
    memberships: DataFrame
    statistics: DataFrame

    @classmethod
    def without_changes(cls, runs: Runs) -> "Load":
        return cls(
            runs, *[table.empty(runs.listed.sparkSession) for table in _WRITTEN_TABLES]
        )

    def changes(self) -> DataFrame:
        """Return one row per change. ``channel_id`` is ``none`` except for membership changes."""

        def select_changes(
            df: DataFrame,
            change_expr: str,
            date_expr: str,
            channel_expr: str = "'none'",
            delta_expr: str = "0L",
        ) -> DataFrame:
            return df.selectExpr(
                f"{change_expr} as change",
                "reel_id",
                f"{channel_expr} as channel_id",
                f"{date_expr} as run_date",
                f"{delta_expr} as views_delta",
            )

        return reduce(
            DataFrame.union,
            [
                select_changes(self.new_reels, "'reel_added'", "first_seen"),
                select_changes(
                    self.memberships.filter("added"),
                    "'membership_added'",
                    "date_add",
                    "channel_id",
                ),
                select_changes(
                    self.memberships.filter("closed"),
                    "'membership_closed'",
                    "date_removed",
                    "channel_id",
                ),
                select_changes(
                    self.statistics, "change", "data_date", delta_expr="views_delta"
                ),
            ],
        )

    def audit(self, manifest_lines_df: DataFrame) -> DataFrame:
        """Return one row of audit counts per run, including the number of manifest files that produced no rows."""
        files_with_rows_df = self.runs.export_rows.select("file_seq").distinct()
        files_without_rows_df = filter_by_run_dates(
            manifest_lines_df, self.runs.dates
        ).join(files_with_rows_df, "file_seq", "left_anti")
        events_df = self.changes().unionByName(
            files_without_rows_df.select("run_date"), allowMissingColumns=True
        )
        return events_df.groupBy("run_date").agg(
            *[
                expr(f"count_if(change = '{change_type}') as {name}")
                for name, change_type in _AUDIT_COUNTS.items()
            ],
            expr("coalesce(sum(views_delta), 0) as views_delta"),
            expr("count_if(change is null) as files_without_rows"),
        )


def get_latest_stored_date(store: Store) -> date | None:
    return max(store.dates(REEL_STATS), default=None)


def get_pending_runs(
    store: Store, export_rows: DataFrame, replace_latest: bool = False, **options
) -> Runs:
    """Return the runs not yet loaded into the store. ``options`` are passed to ``Runs.after``.

    With ``replace_latest``, the runs start at the latest stored date, to pick up files that have since
    arrived for it. ``export_rows`` must then contain that entire run.
    """
    *_, previous_date, latest_date = None, None, *store.dates(REEL_STATS)
    if replace_latest and latest_date:
        runs = Runs.after(
            previous_date,
            export_rows.filter(col("run_date") >= date_literal(latest_date)),
            **options,
        )
        if latest_date in runs.dates:
            return runs
    return Runs.after(latest_date, export_rows, **options)


def load_runs(
    store: Store,
    runs: Runs,
    vocabulary: DataFrame,
    manifest_lines_df: DataFrame | None = None,
) -> Load:
    """Apply runs to the store, with the same result as loading them sequentially.

    All tables are committed atomically, so an interrupted job can simply be
    rerun. If ``manifest_lines_df`` is given, an audit row per run is also written.

    A run on the latest stored date replaces the earlier attempt, whose statistics and membership
    additions and closures are rolled back. Its catalogue rows remain, as first sightings are always kept.
    """
    later_dates = _get_stored_dates_after(store, runs.latest_stored)
    if later_dates not in ([], runs.dates[:1]) or runs.latest_stored not in (
        None,
        *store.dates(REEL_STATS),
    ):
        raise ValueError(
            f"the store no longer ends on {runs.latest_stored}, which these runs follow"
        )
    if not runs.dates:
        log.info("no run is waiting")
        return Load.without_changes(runs)
    with short_lived_scratch(store.spark), store.change() as transaction:
        load = apply_runs(store, transaction, runs, vocabulary)
        if manifest_lines_df is not None:
            transaction.append(LOAD_AUDIT, load.audit(manifest_lines_df))
    return load


def apply_runs(
    store: Store,
    transaction: Change,
    runs: Runs,
    vocabulary: DataFrame,
    *extra_writes: Callable[[], object],
) -> Load:
    """Write runs within a transaction, replacing any stored runs after ``runs.latest_stored``.

    ``extra_writes`` are the caller's own writes for these runs, executed concurrently with the table writes.
    """
    memberships_df, replaced_dates = store.read(
        MERGED_MEMBERSHIPS
    ), _get_stored_dates_after(store, runs.latest_stored)
    if replaced_dates:
        rollback_date = replaced_dates[0] - timedelta(days=1)
        drop_runs_after(store, transaction, after=rollback_date)
        replaces_only_latest = len(replaced_dates) == 1
        memberships_df = (
            roll_back_run(memberships_df, *replaced_dates)
            if replaces_only_latest
            else memberships_as_of(memberships_df, rollback_date)
        )
    elif not runs.dates:
        run_concurrently(store.spark, *extra_writes)
        return Load.without_changes(runs)
    new_reels_df, merged_memberships_df, stats_df, *_ = run_concurrently(
        store.spark,
        lambda: transaction.append(
            REELS, runs.new_reels(store.read(REELS), vocabulary)
        ),
        lambda: transaction.replace(CHANNEL_REELS, runs.memberships(memberships_df)),
        lambda: _append_statistics(store, transaction, runs),
        lambda: _quarantine_rejected_rows(transaction, runs),
        *extra_writes,
    )
    mark_dates_complete(transaction, runs.dates)
    log.info(
        "wrote %d run(s), in place of %d stored", len(runs.dates), len(replaced_dates)
    )
    return Load(runs, new_reels_df, merged_memberships_df, stats_df)


def drop_runs_after(store: Store, transaction: Change, after: date) -> None:
    """Drop the statistics and all load records of runs later than ``after`` from the next store version."""
    for table in (REEL_STATS, LANDED_FILES, LANDED_ROWS):
        transaction.drop_dates(table, after)
    for table in (REJECTED_ROWS, LOAD_AUDIT):
        if table.name in transaction.version.batches:
            transaction.replace(
                table, store.read(table).filter(col("run_date") <= date_literal(after))
            )


def mark_dates_complete(transaction: Change, dates: Sequence[date]) -> None:
    """Record that every known reel has a row on these dates, which ``read_statistics_as_of`` relies on."""
    metadata = transaction.version.notes
    metadata[COMPLETE_DATES] = sorted(
        {*metadata.get(COMPLETE_DATES, ()), *map(date.isoformat, dates)}
    )


def read_statistics_as_of(store: Store, as_of_date: date | None) -> DataFrame:
    """Read as few stored rows as possible while including each reel's latest row as of the given date.

    After a load, every reel has a row on the latest date, so the next load reads only that partition
    instead of scanning the full history.
    """
    if str(as_of_date) in store.version().notes.get(COMPLETE_DATES, ()):
        return store.read(REEL_STATS, [as_of_date])
    return store.read(REEL_STATS).filter(col("data_date") <= date_literal(as_of_date))


def _get_stored_dates_after(store: Store, cutoff_date: date | None) -> list[date]:
    return [
        stored_date
        for stored_date in store.dates(REEL_STATS)
        if cutoff_date is None or stored_date > cutoff_date
    ]


def _append_statistics(store: Store, transaction: Change, runs: Runs) -> DataFrame:
    stats_df = runs.statistics(read_statistics_as_of(store, runs.latest_stored))
    return transaction.put_dates(
        REEL_STATS,
        rebalance_by_date(stats_df, "data_date") if len(runs.dates) > 1 else stats_df,
    )


def _quarantine_rejected_rows(transaction: Change, runs: Runs) -> None:
    if runs.has_rejects:
        observation = Observation()
        rejected_df = rows_without_id(runs.rows(), runs.url_prefix).hint("rebalance")
        transaction.append(
            REJECTED_ROWS, rejected_df.observe(observation, count("*").alias("rows"))
        )
        log.warning(
            "rows without a reel id: %d, set aside in %s",
            observation.get["rows"],
            REJECTED_ROWS.name,
        )
