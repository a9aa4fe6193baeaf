"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reeltally.llm.arrays import (
    lengths_to_offsets,
    segment_local_indices,
    mix64,
    strings_to_buffers,
)

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class WordSpans:
    """Byte offsets of the words in a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and ``counts`` holds the number of words per text.
    """

    def __init__(self, texts: pa.Array):
        # Pad each text with eight spaces to separate the texts and keep 8-byte reads of any word in bounds.
        padded = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b" " * 8
        )
        lengths, self.data = strings_to_buffers(padded)
        byte_values = np.frombuffer(self.data, np.uint8)
        in_word = (byte_values != 0x20) & ((byte_values < 0x09) | (byte_values > 0x0D))
        self.starts, self.ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.counts = np.diff(np.searchsorted(self.starts, lengths_to_offsets(lengths)))

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word, covering all of its bytes."""
        lengths = self.ends - self.starts
        hashes = self._hashed_bytes(self.starts, lengths)
        long_indices = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, extra_block_counts)
        block_offsets = 8 + 8 * segment_local_indices(extra_block_counts)
        block_hashes = self._hashed_bytes(
            self.starts[word_indices] + block_offsets,
            lengths[word_indices] - block_offsets,
        )
        hashes[long_indices] += np.add.reduceat(
            block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return hashes

    def _hashed_bytes(self, starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        """Hash a block of up to eight bytes at each offset, mixing in the number of bytes remaining in the word."""
        uint64_view = np.ndarray(
            max(len(self.data) - 7, 0), "<u8", self.data, strides=1
        )
        masked_blocks = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        return mix64(masked_blocks + remaining.view(np.uint64) * _GOLDEN_RATIO)
