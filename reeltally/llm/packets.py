"""Serialize many small records into a single shuffle row.

Some operators shuffle one record per word of the corpus. As individual rows, these are several times the size of the
text. Each task therefore batches the records for one destination into a *packet*: a columnar binary value in which
each integer column is split into byte planes, so the mostly zero high bytes compress well.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from reeltally.llm.arrays import group_indices, mix64
from reeltally.llm.batches import Batches, to_bytes_list, map_batches

PACKET_SCHEMA = "address long, packet binary"

# Maximum number of packets per batch, chosen so each packet still holds several hundred records.
FAN_OUT = 1024


@dataclass(frozen=True)
class ShuffleRoute:
    """Defines how one record type is partitioned, serialized and shuffled to ``destinations`` partitions.

    With more destinations than records in a batch, packets would degenerate to one record each, so a batch is split
    into at most ``fan_out`` packets. Wider shuffles use relays: intermediate partitions that each serve a subset of
    the destinations, merge packets from many batches, and repartition them more finely. A thousand destinations take
    one hop, and a million take two.

    The destination must be a deterministic function of the record. Each destination then receives the same records
    even if a retried task batches them differently.
    """

    destinations: int
    destination_of: Callable[[pa.RecordBatch], np.ndarray]
    packed: Callable[[pa.RecordBatch], bytes]
    unpacked: Callable[[list], pa.RecordBatch]
    fan_out: int = field(default_factory=lambda: FAN_OUT)

    def send(self, records: pa.RecordBatch, hop: int = 1) -> pa.RecordBatch:
        """Partition and serialize records into ``PACKET_SCHEMA`` rows addressed for the given hop."""
        addresses = self.destination_of(records)
        if self.fan_out**hop < self.destinations:
            addresses = mix64(addresses) % self.fan_out**hop
        return addressed(
            (address, self.packed(records.take(indices)))
            for address, indices in group_indices(addresses)
        )

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Relay packets until every address is a final destination. Negative addresses pass through unchanged."""
        hop = 1
        while self.fan_out**hop < self.destinations:
            hop += 1
            # The rebalance hint lets Spark split a large relay partition across multiple tasks.
            rebalanced = packets.hint("rebalance", "address").sortWithinPartitions(
                "address"
            )
            packets = map_batches(
                rebalanced, partial(self._relay, hop=hop), PACKET_SCHEMA
            )
        return packets

    def _relay(self, batches: Batches, hop: int) -> Batches:
        for batch in batches:
            is_passthrough = batch["address"].to_numpy() < 0
            yield batch.filter(is_passthrough)
            if records := list(
                map(self.unpacked, iter_packets([batch.filter(~is_passthrough)]))
            ):
                yield self.send(pa.concat_batches(records), hop)


def pack(*columns: np.ndarray | bytes) -> bytes:
    """Serialize integer arrays and byte strings into a compressed packet. Columns may differ in length."""
    shapes, planes = [], []
    for column in columns:
        if isinstance(column, bytes):
            shapes += len(column), 0
            planes.append(column)
        else:
            values = column.astype("<u8")
            width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
            shapes += len(values), width
            planes += (
                values.view(np.uint8)[byte::8].tobytes() for byte in range(width)
            )
    planes.insert(0, bytes([len(columns)]) + np.array(shapes, "<u4").tobytes())
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=sum(map(len, planes)))
    blocks = [
        stream.compress(plane) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([*blocks, stream.flush()])


def unpack(packet: bytes) -> list[np.ndarray | bytes]:
    """Deserialize a packet into its columns. Integer columns are returned as signed 64-bit arrays."""
    data = zstandard.ZstdDecompressor().decompress(packet)
    columns, offset = [], 1 + 8 * data[0]
    for length, width in (
        np.frombuffer(data, "<u4", 2 * data[0], 1).reshape(-1, 2).tolist()
    ):
        if width:
            values = np.zeros(length, "<i8")
            for byte in range(width):
                values.view(np.uint8)[byte::8] = np.frombuffer(
                    data, np.uint8, length, offset + byte * length
                )
            columns.append(values)
        else:
            columns.append(data[offset : offset + length])
        offset += length * max(width, 1)
    return columns


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Return consecutive differences, which are small for ascending input. ``cumsum`` decodes them, sorted or not."""
    return np.diff(values, prepend=0)


def iter_packets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray | bytes]]:
    """Lazily deserialize each value in the ``packet`` column."""
    return (
        unpack(packet) for batch in batches for packet in to_bytes_list(batch["packet"])
    )


def addressed(packets: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    """Build a ``PACKET_SCHEMA`` batch from ``(address, packet)`` pairs."""
    addresses, payloads = list(zip(*packets)) or ((), ())
    return pa.record_batch(
        {
            "address": pa.array(addresses, pa.int64()),
            "packet": pa.array(payloads, pa.binary()),
        }
    )
