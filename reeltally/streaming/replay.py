"""Replay archived tables through the streaming jobs to backfill a new store or test a change."""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor, least, lit
from pyspark.sql.streaming import DataStreamWriter

from reeltally.session import overridden, get_task_count
from reeltally.streaming.sink import run_available_now
from reeltally.toolkit.filesystem import Folder
from reeltally.toolkit.scratch import make_scratch_path


def assign_delivery_index(df: DataFrame, event_time: Column, deliveries: int) -> Column:
    """Split the integer ``event_time`` range into equal-width buckets and return each row's zero-based bucket index."""
    min_time, max_time = df.agg(
        coalesce(F.min(event_time), lit(0)), coalesce(F.max(event_time), lit(0))
    ).first()
    return least(
        floor((event_time - min_time) / (max_time - min_time + 1) * deliveries),
        lit(deliveries - 1),
    )


class ReplaySource:
    """A file stream source that replays a table in a fixed number of deliveries, ordered by ``event_time``.

    Rows with the same event time arrive together. If ``file_per`` is set, files are also partitioned by that column.
    """

    def __init__(
        self,
        df: DataFrame,
        event_time: Column,
        deliveries: int = 2,
        file_per: str | None = None,
    ):
        self.deliveries = deliveries
        self.spark = df.sparkSession
        self._schema = df.schema
        self._folder = Folder(self.spark, make_scratch_path(self.spark, "feed"))
        partition_columns = {
            "delivery": assign_delivery_index(df, event_time, deliveries)
        }
        if file_per:
            partition_columns["file"] = col(file_per)
        df.withColumns(partition_columns).write.partitionBy(*partition_columns).parquet(
            f"{self._folder.uri}/waiting"
        )
        self._folder.make("inbox")

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self._schema)
        return reader.parquet(f"{self._folder.uri}/inbox", recursiveFileLookup=True)

    def deliver(self, delivery_index: int) -> None:
        partition_dir = f"delivery={delivery_index}"
        if partition_dir in self._folder.names("waiting"):
            self._folder.move(f"waiting/{partition_dir}", f"inbox/{partition_dir}")


def replay(
    sources: Sequence[ReplaySource], job: Callable[..., DataStreamWriter]
) -> None:
    """Run ``job(*streams)`` after each delivery, restarting it from its checkpoint as a scheduler would."""
    with use_replay_settings(sources[0].spark):
        for delivery_index in range(max(source.deliveries for source in sources)):
            for source in sources:
                source.deliver(delivery_index)
            run_available_now(job(*[source.stream() for source in sources]))


def use_replay_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for streams that process a few large batches and then stop."""
    return overridden(
        spark,
        {
            # Each shuffle partition creates a state store with its own files.
            "spark.sql.shuffle.partitions": get_task_count(spark),
            # Each batch's files are listed again, by default with one task per file.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_task_count(
                spark
            ),
            # State eviction can wait until the next delivery.
            "spark.sql.streaming.noDataMicroBatches.enabled": False,
        },
    )
