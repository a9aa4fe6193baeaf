"""Memberships: the date ranges during which each channel listed each reel.

Each file is a full snapshot of its channel, and files are applied in (``run_date``, ``file_seq``) order.
Any number of files and runs is merged at once, without a loop, as a gaps-and-islands problem: a *streak* is
a sequence of a channel's consecutive files that list a reel. The stored table is treated as one extra
file per channel, with the position (null, null), which sorts before all others.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lead, when

from reeltally.functions.dates import date_literal
from reeltally.operators.sightings import get_first_sightings, sequence_channel_files
from reeltally.schemas import BOOLEAN, CHANNEL_REELS
from reeltally.toolkit.keyed import diff_by_key, skew_join
from reeltally.toolkit.scratch import materialize

MEMBERSHIP_KEY = ("reel_id", "channel_id")
_FILE_KEY = ("channel_id", "run_date", "file_seq")

# Each bitmask has one bit per file, and reserves one more bit for the following file.
_FILES_PER_MASK = 63

# Output schema of a merge. The flags mark the rows that the merge added and the rows that it closed.
MERGED_MEMBERSHIPS = CHANNEL_REELS.with_fields(added=BOOLEAN, closed=BOOLEAN)


def merge_memberships(
    stored: DataFrame, sightings: DataFrame, repair: bool = False
) -> DataFrame:
    """Merge the sightings into the stored table and return the full result as ``MERGED_MEMBERSHIPS``.

    By default, the merge follows the rules that produced the stored history. A reel has one row per
    channel, which never reopens. A file that *misses* a reel, by omitting one that its channel has
    listed before, closes that reel's open rows in all channels.

    With ``repair``, rows are true intervals: only their own channel closes them, and a reel that
    reappears gets a new row.
    """
    if repair:
        return _merge_as_intervals(stored, sightings)
    return _merge_with_cross_channel_close(
        stored.select(*CHANNEL_REELS.columns), sightings
    )


def one_per_pair(stored: DataFrame) -> DataFrame:
    """Collapse to one row per reel and channel, from first addition to last removal, or open if any row is open."""
    return stored.groupBy(*MEMBERSHIP_KEY).agg(
        F.min("date_add").alias("date_add"),
        expr(
            "if(count(date_removed) = count(*), max(date_removed), null) as date_removed"
        ),
    )


def deduplicate_memberships(stored: DataFrame) -> DataFrame:
    """Drop duplicate rows, except those written by a merge, which are separate intervals opened by different files."""
    is_merged = expr("added is not null" if "added" in stored.columns else "false")
    merged, legacy = (
        stored.filter(condition).select(*CHANNEL_REELS.columns)
        for condition in (is_merged, ~is_merged)
    )
    return merged.union(legacy.distinct())


def compute_membership_intervals(sightings: DataFrame) -> DataFrame:
    """Compute the true intervals in the sightings, numbered per reel and channel, with their file counts."""
    listings = _build_listings(CHANNEL_REELS.empty(sightings.sparkSession), sightings)
    streaks = _compute_listing_streaks(listings, _sequence_files(listings))
    return streaks.selectExpr(
        *MEMBERSHIP_KEY, "interval_no", "date_add", "missed_on as date_removed", "files"
    )


def filter_to_sighted_channels(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Return the distinct stored rows, open and closed, of the channels that have sightings."""
    return skew_join(
        stored.distinct(),
        sightings.select("channel_id").distinct(),
        ["channel_id"],
        "left_semi",
    )


def preview_merge(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Diff one run against its channels' stored rows, marking each pair as new, missing from the run, or in both."""
    incoming = get_first_sightings(sightings, MEMBERSHIP_KEY, ["views"])
    diff = diff_by_key(
        incoming, filter_to_sighted_channels(stored, sightings), MEMBERSHIP_KEY
    )
    return diff.select(
        "channel_id", "reel_id", "side", "views", "date_add", "date_removed"
    )


def memberships_as_of(stored: DataFrame, day: date | None) -> DataFrame:
    """Return the table as of the end of ``day``, dropping later additions and reverting later closings."""
    cutoff = date_literal(day)
    date_removed_as_of = when(col("date_removed") <= cutoff, col("date_removed"))
    return stored.filter(col("date_add") <= cutoff).withColumn(
        "date_removed", date_removed_as_of
    )


def roll_back_run(merged: DataFrame, run_date: date) -> DataFrame:
    """Revert the additions and closings of the last merged run. Rows without merge flags are matched by date alone."""
    day = date_literal(run_date)
    added_in_run = expr("added is not false") & (col("date_add") == day)
    closed_in_run = expr("closed is not false") & col("date_removed").eqNullSafe(day)
    return merged.filter(~added_in_run).withColumn(
        "date_removed", when(~closed_in_run, col("date_removed"))
    )


def is_open_on(day: Column) -> Column:
    """Check whether a membership is open on ``day``, from ``date_add`` inclusive to ``date_removed`` exclusive."""
    return (col("date_add") <= day) & (
        col("date_removed").isNull() | (col("date_removed") > day)
    )


def with_channel_counts(df: DataFrame, memberships: DataFrame) -> DataFrame:
    """Add each reel's counts of distinct channels with an open membership and with a closed one."""
    states = memberships.selectExpr(
        *MEMBERSHIP_KEY, "date_removed is null as is_open"
    ).distinct()
    counts = states.groupBy("reel_id").agg(
        expr("count_if(is_open) as open_channels"),
        expr("count_if(not is_open) as closed_channels"),
    )
    return df.join(counts, "reel_id", "left").fillna(
        0, ["open_channels", "closed_channels"]
    )


def _merge_as_intervals(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    open_rows = stored.filter("date_removed is null")
    closed_rows = stored.filter("date_removed is not null")
    listings = _build_listings(open_rows, sightings)
    intervals = _compute_listing_streaks(
        listings, _sequence_files(listings)
    ).selectExpr(
        *MEMBERSHIP_KEY,
        "date_add",
        "missed_on as date_removed",
        "added_by is not null as added",
        "missed_on is not null as closed",
    )
    return intervals.unionByName(
        deduplicate_memberships(closed_rows).selectExpr(
            "*", "false as added", "false as closed"
        )
    )


def _merge_with_cross_channel_close(
    stored: DataFrame, sightings: DataFrame
) -> DataFrame:
    listings = _build_listings(stored, sightings)
    files = _sequence_files(listings)
    # Most streaks continue a stored row through the channel's last file. They change nothing, so filter them out.
    is_new_pair = "interval_no = 1 and added_by is not null"
    streaks = materialize(
        _compute_listing_streaks(listings, files).filter(
            f"{is_new_pair} or missed_on is not null"
        ),
        "stretches",
    )

    new_rows = streaks.filter(is_new_pair).select(
        *MEMBERSHIP_KEY, "date_add", "added_by"
    )
    all_rows = stored.distinct().unionByName(new_rows, allowMissingColumns=True)
    first_miss_after_add = "array_min(filter(misses, miss -> added_by is null or miss > added_by)).run_date"
    return (
        skew_join(all_rows, _find_daily_misses(streaks, files), ["reel_id"], "left")
        .withColumn("missed_on", expr(first_miss_after_add))
        .selectExpr(
            *MEMBERSHIP_KEY,
            "date_add",
            "coalesce(date_removed, missed_on) as date_removed",
            "added_by is not null as added",
            "date_removed is null and missed_on is not null as closed",
        )
    )


def _find_daily_misses(streaks: DataFrame, files: DataFrame) -> DataFrame:
    """Collect ``misses`` per reel: for each run, the last file that misses the reel.

    A row needs only the date of the first miss after the file that added it, so one miss per run is
    enough. This bounds the array by the number of runs and avoids a self-join across a reel's channels.
    """
    last_files = files.filter("next_date is distinct from run_date").select(*_FILE_KEY)
    return (
        skew_join(streaks, last_files, ["channel_id"])
        .filter(
            "run_date >= missed_on and (missed_until is null or run_date <= missed_until.run_date)"
        )
        .groupBy("reel_id", "run_date")
        .agg(
            expr(
                "max(if(run_date = missed_until.run_date, missed_until.file_seq, file_seq)) as file_seq"
            )
        )
        .groupBy("reel_id")
        .agg(expr("collect_list(struct(run_date, file_seq)) as misses"))
    )


def _build_listings(stored: DataFrame, sightings: DataFrame) -> DataFrame:
    """Union sightings and stored rows as (reel, file) pairs. Stored rows have a ``date_add`` but no load position."""
    return sightings.select("reel_id", *_FILE_KEY).unionByName(
        stored.select(*MEMBERSHIP_KEY, "date_add"), allowMissingColumns=True
    )


def _sequence_files(listings: DataFrame) -> DataFrame:
    """Number each channel's files and link each to the previous and next file."""
    files = sequence_channel_files(listings).selectExpr(
        *_FILE_KEY,
        "file_no",
        "previous.run_date as previous_date",
        "previous.file_seq as previous_seq",
        "next.run_date as next_date",
        "next is null as is_last",
    )
    return materialize(files, "channel-files")


def _compute_listing_streaks(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per streak, numbered per reel and channel, with its ``date_add`` and its number of ``files``.

    ``added_by`` is the load position of its first file, or null if it starts in the stored table. The gap
    after the streak runs from the date ``missed_on`` to the load position ``missed_until``. The former
    is null if there is no gap, and the latter is null if the reel never reappears.
    """
    pair_window = Window.partitionBy(*MEMBERSHIP_KEY).orderBy("file_no")
    previous_file = expr("struct(previous_date as run_date, previous_seq as file_seq)")
    transitions = _find_listing_transitions(listings, files).withColumns(
        {
            "interval_no": count_if("is_listed").over(pair_window),
            "files": coalesce(lead("file_no").over(pair_window), col("last_no") + 1)
            - col("file_no"),
            "missed_on": lead("run_date").over(pair_window),
            "missed_until": lead(previous_file, 2).over(pair_window),
        }
    )
    return transitions.filter("is_listed").selectExpr(
        *MEMBERSHIP_KEY,
        "interval_no",
        "coalesce(run_date, date_add, if(files > 1, next_date, null)) as date_add",
        "files",
        "if(run_date is null, null, struct(run_date, file_seq)) as added_by",
        "missed_on",
        "missed_until",
    )


def _find_listing_transitions(listings: DataFrame, files: DataFrame) -> DataFrame:
    """Find the files where a channel starts or stops listing a reel. ``last_no`` is the last file that lists it.

    A single aggregation deduplicates the listings and packs them into bitmasks. Only the positions where a mask's
    bits flip are sorted, which is one row for a continuously listed reel, however many files list it.
    """
    bit_index = f"int(file_no % {_FILES_PER_MASK})"
    masks = (
        skew_join(listings, files.select(*_FILE_KEY, "file_no", "is_last"), _FILE_KEY)
        .groupBy(*MEMBERSHIP_KEY, expr(f"file_no - {bit_index} as first_no"))
        .agg(
            expr(f"bit_or(shiftleft(1L, {bit_index})) as listed"),
            F.max("file_no").alias("last_no"),
            F.max("is_last").alias("never_stops"),
            F.min("date_add").alias("date_add"),
        )
    )
    bit_positions = "sequence(0, int(last_no - first_no) + if(never_stops, 0, 1))"
    flip_position = expr(
        f"explode(filter({bit_positions}, place -> getbit(listed ^ shiftleft(listed, 1), place) = 1))"
    )
    changes = masks.withColumn("place", flip_position).selectExpr(
        *MEMBERSHIP_KEY,
        "first_no + place as file_no",
        "getbit(listed, place) = 1 as is_listed",
        "last_no",
        "date_add",
    )
    pair_window = Window.partitionBy(*MEMBERSHIP_KEY)
    # A streak that crosses a mask boundary produces a spurious stop and start at the same file. Drop both.
    is_transition = (
        count("*").over(pair_window.orderBy("file_no").rangeBetween(0, 0)) == 1
    )
    return (
        skew_join(changes, files, ["channel_id", "file_no"])
        .withColumns(
            {"is_turn": is_transition, "last_no": F.max("last_no").over(pair_window)}
        )
        .filter("is_turn")
    )
