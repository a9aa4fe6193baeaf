"""Write streams to the store with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reeltally.schemas import Table
from reeltally.session import force_evaluation
from reeltally.sources.store import Change, Store
from reeltally.toolkit.scratch import short_lived_scratch


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table with one row per key, stored as an append-only log so that upsert cost depends only on batch size.

    ``merge`` reduces rows to one per key. It must give the same result whether applied at once or incrementally.
    """

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def upsert(self, change: Change, df: DataFrame) -> None:
        change.append(self.table, self._merged(df))

    def read(self, store: Store) -> DataFrame:
        return self._merged(store.read(self.table))

    def compact(self, store: Store) -> None:
        """Replace the log with its merged rows to reduce read cost."""
        if len(store.version().batches.get(self.table.name, ())) > 1:
            with store.change() as change:
                change.replace(self.table, self.read(store))

    def _merged(self, df: DataFrame) -> DataFrame:
        return self.merge(df).select(*self.table.columns)


def create_checkpointed_writer(
    stream_df: DataFrame, store: Store, name: str
) -> DataStreamWriter:
    """Return a writer that checkpoints to the store's folder, so it resumes where it stopped."""
    return stream_df.writeStream.option(
        "checkpointLocation", f"{store.folder.uri}/streams/{name}"
    )


def create_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Change], None],
) -> DataStreamWriter:
    """Return a writer that commits each micro-batch to the store as a single transaction.

    The batch ID is committed together with the data, which makes writes idempotent. If the job stops between
    the store commit and Spark's checkpoint commit, the replayed batch is skipped.
    """
    last_batch_key = f"last_batch_of_{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.version().notes.get(last_batch_key) == batch_id:
            # Stateful operators must still process the whole batch to commit their state.
            force_evaluation(batch_df)
            return
        with short_lived_scratch(store.spark), store.change() as change:
            process_batch(batch_df, change)
            change.version.notes[last_batch_key] = batch_id

    return create_checkpointed_writer(stream_df, store, name).foreachBatch(write_batch)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data, then stop. Call ``writer.start()`` instead to run continuously."""
    writer.trigger(availableNow=True).start().awaitTermination()
