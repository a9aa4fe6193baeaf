"""Schema definitions for every table that the jobs read or write."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
BINARY = BinaryType()
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a declared column is missing from a DataFrame or has the wrong type."""


def build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table name and schema. ``divided_by`` is the date partition column, if any."""

    name: str
    schema: StructType
    divided_by: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def with_fields(self, **column_types: DataType) -> "Table":
        """Return a copy of this table with extra columns, which read as null from files that lack them."""
        return Table(
            self.name,
            StructType([*self.schema, *build_schema(**column_types)]),
            self.divided_by,
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns, or raise ``SchemaError`` listing every missing or mistyped column."""
        actual_types = dict(df.dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in self.schema
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{self.name}: {'; '.join(mismatches)}")
        return df.selectExpr(*self.columns)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame, built so that the optimizer can eliminate joins and unions with it."""
        null_columns = [
            f"cast(null as {field.dataType.simpleString()}) as {field.name}"
            for field in self.schema
        ]
        return spark.range(0).selectExpr(*null_columns).filter("false")


# Manually maintained reference tables.
CHANNELS = Table(
    "channels",
    build_schema(
        channel_id=TEXT,
        channel_name=TEXT,
        url=TEXT,
        channel_type=TEXT,
        tier=INT,
        flag_closed=INT,
    ),
)
VOCABULARY = Table(
    "vocabulary", build_schema(rule_no=LONG, keyword=TEXT, project=TEXT, channel=TEXT)
)

# Tables maintained by the loader.
REELS = Table(
    "reels",
    build_schema(
        reel_id=TEXT,
        publish_date=DATE,
        reel_name=TEXT,
        cartoon=TEXT,
        cartoon_collection=TEXT,
        url=TEXT,
        text=TEXT,
    ),
)
CHANNEL_REELS = Table(
    "channel_reels",
    build_schema(reel_id=TEXT, channel_id=TEXT, date_add=DATE, date_removed=DATE),
)
REEL_STATS = Table(
    "reel_stats",
    build_schema(
        reel_id=TEXT,
        data_date=DATE,
        views=LONG,
        likes=LONG,
        comments=LONG,
        er=DOUBLE,
        likes_delta=LONG,
        views_delta=LONG,
        delta_days=LONG,
        removed=LONG,
    ),
    divided_by="data_date",
)
LOAD_AUDIT = Table(
    "load_audit",
    build_schema(
        run_date=DATE,
        reels_added=LONG,
        memberships_added=LONG,
        memberships_closed=LONG,
        stats_first=LONG,
        stats_updated=LONG,
        stats_tombstones=LONG,
        views_delta=LONG,
        files_without_rows=LONG,
    ),
)

# Tables produced by the collector.
DOWNLOADS = Table(
    "downloads",
    build_schema(
        attempt_id=LONG,
        url=TEXT,
        pass_no=INT,
        started_at=LOCAL_TIME,
        succeeded=BOOLEAN,
        path=TEXT,
    ),
)
MANIFEST_LINES = Table(
    "manifest_lines",
    build_schema(
        file_seq=LONG,
        run_date=DATE,
        logged_at=LOCAL_TIME,
        url=TEXT,
        flag=TEXT,
        path=TEXT,
        channel_name=TEXT,
        channel_type=TEXT,
        channel_id=TEXT,
    ),
)
EXPORT_ROWS = Table(
    "export_rows",
    build_schema(
        file_seq=LONG,
        row_no=LONG,
        run_date=DATE,
        channel_id=TEXT,
        landed_at=LOCAL_TIME,
        social=TEXT,
        url=TEXT,
        views=LONG,
        likes=LONG,
        comments=LONG,
        er=DOUBLE,
        text=TEXT,
        published=TEXT,
    ),
)

# The export columns that a load requires, and the quarantine table for rows that do not identify a reel.
LOAD_INPUT = Table(
    "export_rows",
    StructType(
        [
            field
            for field in EXPORT_ROWS.schema
            if field.name not in ("landed_at", "social")
        ]
    ),
)
REJECTED_ROWS = Table("rejected_rows", LOAD_INPUT.schema)

# Raw file archives, with one row per file.
_FILE_ARCHIVE_SCHEMA = build_schema(path=TEXT, modified_at=LOCAL_TIME, content=BINARY)
MANIFEST_FILES = Table("manifest_files", _FILE_ARCHIVE_SCHEMA)
WORKBOOK_FILES = Table("workbook_files", _FILE_ARCHIVE_SCHEMA)
CHANNEL_LIST_FILES = Table("channel_list_files", _FILE_ARCHIVE_SCHEMA)
VOCABULARY_FILES = Table("vocabulary_files", _FILE_ARCHIVE_SCHEMA)

# Data loaded from landing folders, minus the text columns: enough to replay later runs when an older file arrives late.
LANDED_FILES = Table(
    "landed_files",
    build_schema(
        manifest_path=TEXT,
        line_no=LONG,
        run_date=DATE,
        channel_id=TEXT,
        path=TEXT,
        size_bytes=LONG,
        file_seq=LONG,
    ),
    divided_by="run_date",
)
LANDED_ROWS = Table(
    "landed_rows",
    StructType(
        [
            field
            for field in LOAD_INPUT.schema
            if field.name not in ("text", "published")
        ]
    ),
    divided_by="run_date",
)
