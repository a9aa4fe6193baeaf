"""Column expressions for dates and local timestamps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    expr,
    lit,
    rlike,
    substring_index,
    timestamp_diff,
    when,
)

# The export timestamp format, yyyy-MM-dd HH:mm:ss. A Spark cast alone would accept looser formats.
_EXPORT_TIME_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"


def publish_date_of(published: Column | str) -> Column:
    """Parse the date from an export's publish timestamp. Return null if the format or the date is invalid."""
    return when(
        rlike(published, lit(_EXPORT_TIME_PATTERN)),
        substring_index(published, " ", 1).try_cast("date"),
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    return datediff(end, start).cast("long")


def date_literal(day: date | None) -> Column:
    """Return a date literal. None becomes null, so before/after comparisons against it match no rows."""
    return expr(_date_to_sql(day))


def date_array(days: Sequence[date]) -> Column:
    """Return an array literal of dates."""
    return expr(f"cast(array({', '.join(map(_date_to_sql, days))}) as array<date>)")


def is_in_dates(column: str, days: Sequence[date]) -> Column:
    """Build an ``IN`` predicate on date literals, which Spark pushes down to the scan to skip other dates."""
    return expr(
        f"{column} in ({', '.join(map(_date_to_sql, days))})" if days else "false"
    )


def to_local_micros(local_time: Column | str) -> Column:
    """Convert a timezone-naive timestamp to epoch microseconds, unaffected by the session time zone's DST."""
    return timestamp_diff(
        "MICROSECOND", expr("timestamp_ntz'1970-01-01 00:00:00'"), local_time
    )


def _date_to_sql(day: date | None) -> str:
    return f"date'{day.isoformat()}'" if day else "cast(null as date)"
