"""Monitor the landing area for ingestion volume and for files that are listed in a manifest but overdue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, shiftright, when
from pyspark.sql.streaming import DataStreamWriter

from reeltally.functions.dates import to_local_micros
from reeltally.operators.worklist import with_channel_type, with_clean_ids
from reeltally.schemas import DATE, LOCAL_TIME, LONG, TEXT, Table, build_schema
from reeltally.sources.manifests import OK
from reeltally.sources.store import Change, Store
from reeltally.streaming.sink import create_store_writer

# Both tables are append-only. A block covers 64 row numbers of a file; ``arrived`` is a bitmask of those in a batch.
FILE_ARRIVALS = Table(
    "file_arrivals",
    build_schema(
        file_seq=LONG,
        run_date=DATE,
        channel_id=TEXT,
        landed_at=LOCAL_TIME,
        block=LONG,
        arrived=LONG,
    ),
)
FILE_EVENTS = Table("file_events", FILE_ARRIVALS.schema).with_fields(
    logged_at=LOCAL_TIME
)

_FILE_KEY = ("file_seq", "run_date", "channel_id", "landed_at")


def aggregate_file_arrivals(export_rows_df: DataFrame) -> DataFrame:
    """Aggregate a batch into one bitmask of received rows per file and block.

    Readers OR the bitmasks of all batches, so duplicate or late rows are counted once and the stream stays
    stateless. Duplicates are combined before the shuffle, and a very large file is distributed across all tasks.
    """
    arrived_mask = expr("bit_or(shiftleft(1L, int(row_no & 63))) as arrived")
    return export_rows_df.groupBy(
        *_FILE_KEY, shiftright("row_no", 6).alias("block")
    ).agg(arrived_mask)


def log_arrivals(export_rows_df: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that appends each micro-batch's arrivals to ``FILE_ARRIVALS``."""

    def append_batch(batch_df: DataFrame, change: Change) -> None:
        change.append(FILE_ARRIVALS, aggregate_file_arrivals(batch_df))

    return create_store_writer(export_rows_df, store, FILE_ARRIVALS.name, append_batch)


def compute_hourly_volume(arrivals_df: DataFrame, channels_df: DataFrame) -> DataFrame:
    """Count files and rows per landing hour and channel type. Rows are late if they land after their run date."""
    hour_start = "cast(date(landed_at) as timestamp_ntz) + make_dt_interval(0, hour(landed_at)) as hour_start"
    return (
        with_channel_type(_count_rows_per_file(arrivals_df), channels_df)
        .groupBy(expr(hour_start), "channel_type")
        .agg(
            count("*").alias("files"),
            F.sum("rows").alias("sheet_rows"),
            expr("sum(if(date(landed_at) > run_date, rows, 0)) as late_rows"),
        )
    )


def log_file_events(
    manifest_lines_df: DataFrame, export_rows_df: DataFrame, store: Store
) -> DataStreamWriter:
    """Return a writer that appends each file's manifest entry and arrivals to ``FILE_EVENTS``, in either order.

    A stream-stream outer join would buffer each unmatched entry until the watermark passed it,
    so it would emit nothing if deliveries stopped altogether.
    """

    def append_batch(batch_df: DataFrame, change: Change) -> None:
        arrivals_df = aggregate_file_arrivals(batch_df.filter("row_no is not null"))
        manifest_events_df = batch_df.filter("row_no is null").drop("row_no")
        change.append(
            FILE_EVENTS,
            arrivals_df.unionByName(manifest_events_df, allowMissingColumns=True),
        )

    entries_df = with_clean_ids(manifest_lines_df.filter(col("flag") == OK))
    expected_df = entries_df.select("file_seq", "run_date", "channel_id", "logged_at")
    events_df = expected_df.unionByName(
        export_rows_df.select(*_FILE_KEY, "row_no"), allowMissingColumns=True
    )
    return create_store_writer(events_df, store, FILE_EVENTS.name, append_batch)


def reconcile_file_events(
    file_events_df: DataFrame, within_hours: int = 24
) -> DataFrame:
    """Classify each expected file as ``arrived`` in time, with its row count and latency, or as ``overdue``."""
    landed_df = _count_rows_per_file(file_events_df.filter("logged_at is null")).select(
        "file_seq", "landed_at", "rows"
    )
    wait_micros = to_local_micros("landed_at") - to_local_micros("logged_at")
    return (
        file_events_df.filter("logged_at is not null")
        .drop("landed_at")
        .join(landed_df, "file_seq", "left")
        .withColumn(
            "wait",
            when(wait_micros.between(0, within_hours * 3_600_000_000), wait_micros),
        )
        .selectExpr(
            "file_seq",
            "run_date",
            "channel_id",
            "if(wait is null, 'overdue', 'arrived') as status",
            "if(wait is null, 0, rows) as sheet_rows",
            "wait div 1000000 as wait_seconds",
        )
    )


def _count_rows_per_file(arrivals_df: DataFrame) -> DataFrame:
    block_counts_df = arrivals_df.groupBy(*_FILE_KEY, "block").agg(
        bit_count(bit_or("arrived")).alias("rows")
    )
    return block_counts_df.groupBy(*_FILE_KEY).agg(F.sum("rows").alias("rows"))
