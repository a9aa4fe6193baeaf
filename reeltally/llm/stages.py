"""Materialize intermediate results to shared storage and clean up their shuffle files to free disk space."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reeltally.session import overridden
from reeltally.toolkit.scratch import make_scratch_path, short_lived_scratch

# By default, Spark keeps shuffle files until their plan is garbage collected.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# A single row can be several megabytes, so use small row groups and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to scratch storage and read it back. The data survives executor loss until the application ends."""
    return _write_and_reload(df, make_scratch_path(df.sparkSession, name))


def materialize_and_clean_up(
    spark: SparkSession, name: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete any intermediate results it materialized."""
    path = make_scratch_path(spark, name)
    with short_lived_scratch(spark):
        return _write_and_reload(build_df(), path)


def materialize_bucketed(df: DataFrame, name: str, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that a join on ``key`` shuffles only the other side."""
    spark = df.sparkSession
    limit_conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(conf_key)) for conf_key in limit_conf_keys)
    table = f"{name}_{uuid4().hex}"
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table, "parquet", path=make_scratch_path(spark, name), **_PARQUET_OPTIONS
    )
    try:
        return spark.table(table)
    finally:
        # Bucketing needs a catalog table. The plan retains the bucket spec, and dropping an external table keeps its files.
        spark.sql(f"drop table {table}")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
