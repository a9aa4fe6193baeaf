import random
import struct
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import queries
from reeltally.llm.packing import (
    best_fit,
    split_into_pieces,
    pack_pieces,
    assemble_sequences,
)
from tests.support import collect_sorted


def reference_offsets(lengths: list[int], capacity: int) -> list[int]:
    bin_loads, offsets = [], []
    for length in lengths:
        offsets.append(
            max((load for load in bin_loads if load + length <= capacity), default=0)
        )
        if offsets[-1]:
            bin_loads.remove(offsets[-1])
        bin_loads.append(offsets[-1] + length)
    return offsets


def count_gapless_sequences(placements, capacity: int) -> int:
    """Assert that ``(sequence_id, offset, length)`` placements are contiguous and fit, and count the sequences."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


@settings(deadline=None, database=None)
@given(st.data(), st.integers(1, 33))
def test_best_fit_selects_tightest_bin(data, capacity):
    lengths = data.draw(st.lists(st.integers(1, capacity), max_size=80))
    placements = list(best_fit(lengths, capacity))
    assert [offset for _, offset in placements] == reference_offsets(lengths, capacity)
    count_gapless_sequences(
        [(*placement, length) for placement, length in zip(placements, lengths)],
        capacity,
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_best_fit_rejects_invalid_piece_length(length):
    with pytest.raises(ValueError, match="does not fit"):
        list(best_fit([length], capacity=8))


def test_splits_only_documents_over_capacity_with_remainder_first(spark):
    rows = [(1, None), (2, []), (3, [1, 2]), (4, [1, 2, 3]), (5, [1, 2, 3, 4, 5])]
    pieces_df = split_into_pieces(
        spark.createDataFrame(rows, "doc_id long, ids array<int>"), capacity=3, end_id=9
    )
    assert collect_sorted(pieces_df.drop("ids_crc32")) == [
        (1, 0, 0, 1, [9]),
        (2, 0, 0, 1, [9]),
        (3, 0, 0, 3, [1, 2, 9]),
        (4, 0, 0, 1, [1]),
        (4, 1, 1, 3, [2, 3, 9]),
        (5, 0, 0, 3, [1, 2, 3]),
        (5, 1, 3, 3, [4, 5, 9]),
    ]
    assert collect_sorted(
        assemble_sequences(pack_pieces(pieces_df, capacity=3)),
        "doc_ids",
        "offsets",
        "ids",
    )[0] == ([1, 2, 4], [0, 1, 2], [9, 9, 1])


def test_sharding_overhead_is_about_one_sequence_per_shard(cramped):
    rng = random.Random(13)
    rows = [
        (doc_id, 0, min(int(rng.expovariate(1 / 20)) + 1, 64), "old")
        for doc_id in range(4000)
    ]
    pieces_df = cramped.createDataFrame(
        rows, "doc_id long, piece int, length int, offset string"
    )
    placements = collect_sorted(
        pack_pieces(pieces_df, capacity=64, shard_pieces=500),
        "sequence_id",
        "offset",
        "length",
    )
    unsharded_count = reference_offsets(
        sorted((row[2] for row in rows), reverse=True), 64
    ).count(0)
    assert (
        len(placements) == len(rows)
        and count_gapless_sequences(placements, 64) <= unsharded_count + 8
    )


@pytest.mark.parametrize("crowded_id", [7, None])
def test_skewed_doc_id_is_distributed_across_shards(cramped, crowded_id):
    rows = [(crowded_id if index % 3 == 0 else index, 0, 64) for index in range(3000)]
    pieces_df = cramped.createDataFrame(rows, "doc_id long, piece int, length int")
    sequence_ids = collect_sorted(
        pack_pieces(pieces_df, capacity=64, shard_pieces=300), "sequence_id"
    )
    assert len(set(sequence_ids)) == len(rows)
    assert (
        max(Counter(sequence_id % 10 for (sequence_id,) in sequence_ids).values()) < 400
    )


def test_packing_is_independent_of_input_partitioning(cramped):
    pieces_df = cramped.range(600).selectExpr(
        "id as doc_id", "0 as piece", "pmod(hash(id), 64) + 1 as length"
    )
    single_partition_rows, multi_partition_rows = (
        collect_sorted(
            pack_pieces(pieces_df.repartition(num_partitions), 64, shard_pieces=100)
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows


def test_packed_pieces_query_packs_each_token_once_with_low_padding(
    spark, samples, library
):
    expected = []
    for row in pq.read_table(f"{samples}/documents.parquet").to_pylist():
        ids = [*library.encode(row["text"], add_special_tokens=False).ids, 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -2048))):
            piece_ids = ids[max(end - 2048, 0) : end]
            checksum = zlib.crc32(struct.pack(f"<{len(piece_ids)}I", *piece_ids))
            expected.append(
                (row["doc_id"], piece, end - len(piece_ids), len(piece_ids), checksum)
            )
    packed_df = queries.packed_pieces(spark, samples)
    assert collect_sorted(
        packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    num_sequences = count_gapless_sequences(
        collect_sorted(packed_df, "sequence_id", "offset", "length"), 2048
    )
    assert num_sequences <= 1.01 * sum(piece[3] for piece in expected) / 2048
