"""The statistics table: cumulative metrics per reel and run, with deltas and tombstones.

A reel's first observation has deltas equal to its metrics and ``delta_days`` 0. Later observations hold
the change since the previous row, which may be negative. A known reel that is missing from a run gets
a tombstone: its last metrics carried forward, with deltas 0 and ``removed`` 1.

All windows are partitioned by reel and applied after deduplicating by date, so partition size is
bounded by the number of dates, regardless of how often the reel was listed or stored.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    get,
    lag,
    lead,
    lit,
    struct,
    trunc,
    when,
)

from reeltally.functions.dates import date_array, date_literal, days_between
from reeltally.operators.sightings import get_first_sightings
from reeltally.schemas import REEL_STATS
from reeltally.toolkit.keyed import max_row_by_key, skew_join
from reeltally.toolkit.scratch import materialize

STATS_KEY = ("reel_id", "data_date")
METRIC_COLUMNS = ("views", "likes", "comments", "er")
DELTA_COLUMNS = ("likes_delta", "views_delta", "delta_days")
VALUE_COLUMNS = (*METRIC_COLUMNS, *DELTA_COLUMNS, "removed")

FIRST = "stat_first"
UPDATED = "stat_updated"
TOMBSTONE = "stat_tombstone"


def reel_timeline_window() -> WindowSpec:
    return Window.partitionBy("reel_id").orderBy("data_date")


def deduplicate_by_date(stats_df: DataFrame) -> DataFrame:
    """Keep one row per reel and date, the maximum by ``VALUE_COLUMNS``. Older loads stored one row per file."""
    return max_row_by_key(stats_df, STATS_KEY, VALUE_COLUMNS)


def get_latest_rows(stats_df: DataFrame) -> DataFrame:
    """Return the latest row for each reel, including tombstones."""
    return max_row_by_key(stats_df, ["reel_id"], ["data_date", *VALUE_COLUMNS])


def get_latest_date(stats_df: DataFrame) -> date | None:
    return stats_df.agg(F.max("data_date")).first()[0]


def extract_observations(sightings_df: DataFrame) -> DataFrame:
    """Return the metrics per reel and run, using the first sighting when there are duplicates."""
    first_sightings_df = get_first_sightings(
        sightings_df, ["reel_id", "run_date"], METRIC_COLUMNS
    )
    return first_sightings_df.selectExpr(
        "reel_id", "run_date as data_date", *METRIC_COLUMNS, "0L as removed"
    )


def compute_run_statistics(
    sightings_df: DataFrame,
    run_dates: Sequence[date],
    stored_df: DataFrame,
    latest_stored_date: date | None,
) -> DataFrame:
    """Compute in a single pass the rows that loading the runs sequentially would append.

    ``run_dates`` are the dates of the sightings, ascending. ``stored_df`` must contain the latest row of
    each known reel. A reel that appears in the first run but has no row on ``latest_stored_date`` is
    treated as a first observation.

    ``removed`` stays 1 after a reel reappears, as in the stored history; ``removed_repaired`` is 1 only
    while it is absent. ``change`` gives the row type: first observation, update or tombstone.
    """
    run_date_array = date_array(run_dates)
    reel_window = reel_timeline_window()
    # Stored rows have run_no 0. They are not output, but serve as the baseline for subsequent rows.
    events_df = (
        extract_observations(sightings_df)
        .unionByName(get_latest_rows(stored_df).drop(*DELTA_COLUMNS))
        .withColumn(
            "run_no", array_position(run_date_array, col("data_date")).cast("int")
        )
        .withColumns(
            {
                "previous": lag(
                    struct("run_no", "data_date", "views", "likes", "removed")
                ).over(reel_window),
                "next_run_no": lead("run_no", 1, len(run_dates) + 1).over(reel_window),
            }
        )
        .filter("next_run_no > 1")
    )
    was_stale = expr("run_no = 1") & (
        col("previous.data_date") < date_literal(latest_stored_date)
    )
    was_absent = "case when is_first then 0 when run_no > previous.run_no + 1 then 1 else previous.removed end"
    events_df = events_df.withColumn(
        "is_first", col("previous").isNull() | was_stale
    ).withColumn("removed", F.max(expr(was_absent)).over(reel_window))

    # Explode each event into its own row plus a tombstone for every run before the reel's next sighting.
    exploded_df = events_df.withColumn(
        "step", explode(expr("sequence(greatest(run_no, 1), next_run_no - 1)"))
    )
    exploded_df = exploded_df.withColumns(
        {
            "listed": expr("step = run_no"),
            "since": coalesce(
                get(run_date_array, expr("step - 2")), "previous.data_date", "data_date"
            ),
            "data_date": get(run_date_array, expr("step - 1")),
        }
    )

    def choose_by_row_type(
        if_tombstone: object, if_first: object, if_updated: object
    ) -> Column:
        return (
            when(~col("listed"), if_tombstone)
            .when(col("is_first"), if_first)
            .otherwise(if_updated)
        )

    return exploded_df.withColumns(
        {
            "likes_delta": choose_by_row_type(
                0, col("likes"), expr("likes - previous.likes")
            ),
            "views_delta": choose_by_row_type(
                0, col("views"), expr("views - previous.views")
            ),
            "delta_days": when(expr("listed and is_first"), 0).otherwise(
                days_between("since", "data_date")
            ),
            "removed": expr("if(listed, removed, 1L)"),
            "removed_repaired": expr("if(listed, 0L, 1L)"),
            "change": choose_by_row_type(TOMBSTONE, FIRST, UPDATED),
        }
    ).select(*REEL_STATS.columns, "removed_repaired", "change")


def build_tombstones(stats_df: DataFrame, as_of_date: date | None) -> DataFrame:
    """Build a tombstone dated ``as_of_date`` for every reel whose latest row is older than that date."""
    tombstone_date = date_literal(as_of_date)
    return (
        get_latest_rows(stats_df)
        .filter(col("data_date") < tombstone_date)
        .withColumns(
            {
                "data_date": tombstone_date,
                "likes_delta": expr("0L"),
                "views_delta": expr("0L"),
                "delta_days": days_between("data_date", tombstone_date),
                "removed": expr("1L"),
            }
        )
    )


def deduplicate_with_counts(stats_df: DataFrame) -> DataFrame:
    """Deduplicate like ``deduplicate_by_date``, adding total (``copies``) and distinct (``variants``) row counts."""
    variants_df = stats_df.groupBy(*STATS_KEY, *VALUE_COLUMNS).count()
    return (
        variants_df.groupBy(*STATS_KEY)
        .agg(
            F.max(struct(*VALUE_COLUMNS)).alias("kept"),
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
        )
        .select(*STATS_KEY, "kept.*", "copies", "variants")
    )


def roll_up_by_week(stats_df: DataFrame, cutoff_date: date | None) -> DataFrame:
    """Deduplicate by date, then aggregate rows before the cutoff to one per reel and week, summing the deltas.

    First observations are not rolled up, because their deltas do not represent growth. ``source_rows`` is
    the number of deduplicated rows aggregated into each output row.
    """
    should_roll_up = (col("data_date") < date_literal(cutoff_date)) & (
        col("delta_days") > 0
    )
    period = when(should_roll_up, trunc("data_date", "week")).otherwise(
        col("data_date")
    )
    return (
        deduplicate_by_date(stats_df)
        .groupBy("reel_id", should_roll_up, period)
        .agg(
            F.max(struct("data_date", *METRIC_COLUMNS, "removed")).alias("last"),
            *[F.sum(name).alias(name) for name in DELTA_COLUMNS],
            count("*").alias("source_rows"),
        )
        .select("*", "last.*")
        .select(*REEL_STATS.columns, "source_rows")
    )


def with_repaired_deltas(stats_df: DataFrame) -> DataFrame:
    """Deduplicate by date and recompute the deltas from the cumulative metrics.

    The stored deltas are preserved as ``old_*``, and ``repaired`` flags rows where they differ. If a
    metric is null, its delta cannot be recomputed and falls back to the stored value.
    """
    old_deltas = {f"old_{name}": col(name) for name in DELTA_COLUMNS}
    new_deltas = {
        name: coalesce(delta, name) for name, delta in _deltas_from_counters().items()
    }
    is_repaired = " or ".join(
        f"{name} is distinct from old_{name}" for name in DELTA_COLUMNS
    )
    return (
        deduplicate_by_date(stats_df)
        .withColumns(old_deltas)
        .withColumns(new_deltas)
        .withColumn("repaired", expr(is_repaired))
    )


def merge_late_sightings(
    stats_df: DataFrame, late_sightings_df: DataFrame
) -> DataFrame:
    """Upsert late-arriving sightings and return the full history of each affected reel.

    ``late`` flags the new rows. ``mended`` flags those rows and the row following each, whose deltas
    are recomputed; all other rows are unchanged.
    """
    # Materialize so that Spark knows the late data is small and can semi-join without shuffling the history.
    late_df = materialize(
        extract_observations(late_sightings_df).withColumn("late", lit(True)),
        "late-rows",
    )
    stored_df = deduplicate_by_date(
        skew_join(stats_df, late_df, ["reel_id"], "left_semi")
    ).withColumn("late", lit(False))
    merged_df = max_row_by_key(
        stored_df.unionByName(late_df, allowMissingColumns=True),
        STATS_KEY,
        ["late", *VALUE_COLUMNS],
    )
    needs_recompute = col("late") | lag("late", 1, False).over(reel_timeline_window())
    deltas = {
        name: when(needs_recompute, delta).otherwise(col(name))
        for name, delta in _deltas_from_counters().items()
    }
    return merged_df.withColumns({**deltas, "mended": needs_recompute}).select(
        *REEL_STATS.columns, "late", "mended"
    )


def _deltas_from_counters() -> dict[str, Column]:
    """Return expressions that compute each row's deltas against the reel's previous row."""
    previous_row = lag(struct("data_date", "views", "likes")).over(
        reel_timeline_window()
    )

    def compute_delta(metric: str) -> Column:
        return when(previous_row.isNull(), col(metric)).otherwise(
            col(metric) - previous_row[metric]
        )

    return {
        "likes_delta": compute_delta("likes"),
        "views_delta": compute_delta("views"),
        "delta_days": coalesce(
            days_between(previous_row["data_date"], "data_date"), lit(0)
        ),
    }
