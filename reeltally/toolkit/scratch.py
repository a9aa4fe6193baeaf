"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

They outlive any executor, so that losing one never fails a job that has cut its lineage.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from reeltally.toolkit.filesystem import Folder

# Each Spark application's scratch subfolder, keyed by application start time and shared folder.
_application_folders: dict[tuple[int, str], str] = {}

_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors. It is deleted no later than application exit."""
    return f"{_block_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, to truncate lineage and give the optimizer its size."""
    path = make_scratch_path(df.sparkSession, prefix)
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(
        path
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the context's intermediate results on exit, so they do not accumulate in a long-running stream."""
    with Folder(spark, _get_application_folder(spark)).temporary_subfolder(
        "block"
    ) as folder:
        token = _block_folder.set(folder)
        try:
            yield
        finally:
            _block_folder.reset(token)


def _get_application_folder(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    cache_key = spark.sparkContext.startTime, shared_folder
    if cache_key not in _application_folders:
        _application_folders[cache_key] = Folder(
            spark, shared_folder
        ).subfolder_until_exit("reeltally")
    return _application_folders[cache_key]


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reeltally-"))
    return sc.getCheckpointDir()
