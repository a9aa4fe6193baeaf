"""NumPy and Arrow array helpers shared by executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_local_indices(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal values."""
    starts = np.flatnonzero(
        np.concatenate([np.ones(min(len(values), 1), bool), values[1:] != values[:-1]])
    )
    return starts, np.diff(starts, append=len(values))


def group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with its indices in ascending order. Keys must be non-negative."""
    order = np.argsort(
        keys.astype(np.min_scalar_type(keys.max(initial=0))), kind="stable"
    )
    for start, length in zip(*find_runs(keys[order])):
        yield int(keys[order[start]]), order[start : start + length]


def sum_by_key(keys: np.ndarray, *value_arrays: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in ascending order, followed by the per-key sums of each value array."""
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(values[order], starts) for values in value_arrays
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def strings_to_buffers(strings: pa.Array) -> tuple[np.ndarray, bytes]:
    """Return the byte lengths and concatenated bytes of a string array. The array must not contain nulls."""
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    return np.diff(offsets), data[offsets[0] : offsets[-1]].to_pybytes()


def strings_from_buffers(lengths: np.ndarray, data: bytes) -> pa.BinaryArray:
    """Build a binary array from lengths and concatenated bytes. This is the inverse of ``strings_to_buffers``."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def build_list_array(lengths: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )
