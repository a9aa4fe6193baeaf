"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from reeltally.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    segment_local_indices,
)
from reeltally.llm.batches import map_batches
from reeltally.llm.bpe import TokenTransform, ids_to_bytes
from reeltally.llm.stages import materialize
from reeltally.toolkit.keyed import skew_join


def make_chunk_transform(
    capacity: int = 2048, end_id: int = 0, keep_ids: bool = True
) -> TokenTransform:
    """Build a transform that appends ``end_id`` to each document's ids and splits them into pieces that fit a sequence.

    Each piece has ``doc_id``, a zero-based ``piece`` index, ``start``, ``length``, ``ids_crc32`` and, if ``keep_ids``
    is set, ``ids``. Only a document's first piece can be shorter than ``capacity``. Null or empty ids produce one
    piece containing only ``end_id``. Rows are processed independently.
    """

    def split_batch(encoded: pa.RecordBatch) -> pa.RecordBatch:
        token_counts = encoded["ids"].value_lengths().fill_null(0).to_numpy()
        terminated_ids = np.insert(
            encoded["ids"].flatten().to_numpy(),
            lengths_to_offsets(token_counts)[1:],
            end_id,
        )
        piece_counts = token_counts // capacity + 1
        doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
        piece_indices = segment_local_indices(piece_counts)
        ends = token_counts[doc_indices] % capacity + 1 + piece_indices * capacity
        lengths = np.minimum(ends, capacity)
        ids = build_list_array(lengths, pa.array(terminated_ids))
        pieces = pa.record_batch(
            {
                "doc_id": encoded["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": pa.array(map(zlib.crc32, ids_to_bytes(ids)), pa.int64()),
            }
        )
        return pieces.append_column("ids", ids) if keep_ids else pieces

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return TokenTransform(
        split_batch, f"{schema}, ids array<int>" if keep_ids else schema
    )


def split_into_pieces(
    encoded: DataFrame, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Split a DataFrame of ``doc_id`` and ``ids`` using ``make_chunk_transform``. Other columns are ignored."""
    transform = make_chunk_transform(capacity, end_id)
    typed = encoded.select(col("doc_id").cast("long"), col("ids").cast("array<int>"))
    return map_batches(typed, partial(map, transform.apply), transform.schema)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 100_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, using best-fit decreasing bin packing.

    Pieces must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length raises an error.
    Ties in length are broken by ``doc_id`` and ``piece``. Every row is assigned, even if its id is null or duplicated.
    Existing ``sequence_id`` and ``offset`` columns are replaced and all others are kept. Empty input returns no rows.

    Pieces are hash-partitioned into shards of about ``shard_pieces`` rows, which are packed in parallel. Each shard
    has the same length distribution as the full dataset, so sharding costs about one extra sequence per shard. Only
    keys and lengths are shuffled to the packing tasks.
    """
    row_struct = struct("*").alias("columns")
    with_row_ids = pieces.drop("sequence_id", "offset").select(
        row_struct, monotonically_increasing_id().alias("row")
    )
    rows = materialize(with_row_ids, "pieces")
    num_shards = max(ceil(rows.count() / shard_pieces), 1)
    lengths = rows.selectExpr(
        "row", "columns.doc_id", "columns.piece", "bigint(columns.length) as length"
    )
    by_shard = _assign_shards(lengths, num_shards).groupBy("shard")
    schema = "row long, sequence_id long, offset long"
    assignments = by_shard.applyInArrow(
        lambda shard: _pack_shard(shard, capacity, num_shards), schema
    )
    return rows.join(assignments, "row").select("columns.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one training row per ``sequence_id``, with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "flatten(pieces.ids) as ids",
            "pieces.doc_id as doc_ids",
            "pieces.offset as offsets",
        )
    )


class OpenBins:
    """Open bins indexed by free space, with a max segment tree for best-fit lookups."""

    def __init__(self, capacity: int):
        self._first_leaf = 1 << capacity.bit_length()
        self._greatest = [0] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = {}

    def add(self, bin_id: int, free_space: int) -> None:
        if free_space:
            self._bins.setdefault(free_space, []).append(bin_id)
            self._set_leaf(free_space, free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Remove the best-fitting bin for ``length`` and return its id and free space, or ``None`` if no bin fits."""
        if self._greatest[1] < length:
            return None
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._greatest[2 * node] < length)
        free_space = node - self._first_leaf
        bin_id = self._bins[free_space].pop()
        if not self._bins[free_space]:
            self._set_leaf(free_space, 0)
        return bin_id, free_space

    def _set_leaf(self, free_space: int, value: int) -> None:
        node = self._first_leaf + free_space
        while node and self._greatest[node] != value:
            self._greatest[node] = value
            node, value = node // 2, max(value, self._greatest[node ^ 1])


def best_fit(lengths: Iterable[int], capacity: int) -> Iterator[tuple[int, int]]:
    """Yield the best-fit ``(bin_id, offset)`` for each length in order, in O(log capacity) time per item."""
    bins, num_bins = OpenBins(capacity), 0
    for length in lengths:
        if length is None or not 1 <= length <= capacity:
            raise ValueError(
                f"a piece of length {length} does not fit a sequence of {capacity}"
            )
        bin_id, free_space = bins.take_tightest(length) or (num_bins, capacity)
        num_bins = max(num_bins, bin_id + 1)
        bins.add(bin_id, free_space - length)
        yield bin_id, capacity - free_space


def _assign_shards(lengths: DataFrame, num_shards: int) -> DataFrame:
    """Add a ``shard`` column by hashing ``doc_id`` and ``piece``, so it is independent of the input partitioning.

    Duplicate keys, including those caused by null ids, can be arbitrarily skewed, so those rows are hashed by row id.
    """
    keyed = lengths.withColumn("key", xxhash64("doc_id", "piece"))
    duplicate_keys = (
        keyed.groupBy("key").agg(count("*").alias("rows")).filter("rows > 1")
    )
    shard_hash = when(col("rows").isNull(), col("key")).otherwise(xxhash64("row"))
    return (
        skew_join(keyed, duplicate_keys, ["key"], "left")
        .withColumn("shard", pmod(shard_hash, lit(num_shards)))
        .drop("key", "rows")
    )


def _pack_shard(pieces: pa.Table, capacity: int, num_shards: int) -> pa.Table:
    pieces = pieces.sort_by(
        [
            ("length", "descending"),
            *((name, "ascending") for name in ("doc_id", "piece", "row")),
        ]
    )
    bin_ids, offsets = np.array(
        list(best_fit(pieces["length"].to_pylist(), capacity))
    ).T
    sequence_ids = bin_ids * num_shards + pieces["shard"].to_numpy()
    return pa.table(
        {"row": pieces["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
