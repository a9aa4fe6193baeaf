"""Read and write plain Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.schemas import Table


def get_table_path(folder: str, table: Table) -> str:
    return f"{folder}/{table.name}.parquet"


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(table.schema).parquet(get_table_path(folder, table))


def read_tables(spark: SparkSession, folder: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, folder, table) for table in tables]


def read_table_strict(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Like ``read_table``, but validate the schema so that a missing column raises instead of reading as null."""
    return table.conform(spark.read.parquet(get_table_path(folder, table)))


def write_table(df: DataFrame, path: str, divided_by: str | None = None) -> DataFrame:
    """Write a DataFrame to a path that must not already exist, and return the data read back from that path."""
    df.write.parquet(path, mode="errorifexists", partitionBy=divided_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).selectExpr(*df.columns)


def rebalance_by_date(df: DataFrame, date_column: str) -> DataFrame:
    """Rebalance a DataFrame that spans many dates before a partitioned write.

    Otherwise every task writes a small file for every date. Spark splits skewed dates across multiple tasks.
    """
    return df.hint("rebalance", date_column)
