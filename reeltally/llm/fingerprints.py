"""Context-triggered piecewise hashing (CTPH): fuzzy hashes in which a local edit causes only a local change.

Based on Kornblum, "Identifying almost identical files using context triggered piecewise hashing" (2006). A rolling hash
over a seven-byte window splits a text into chunks, and each chunk hashes to one character of a *signature*. Chunk
boundaries are content-defined, so an edit does not affect the other chunks. A fingerprint has the format
``size:fine:coarse``: the block size (mean chunk length), then the signatures at that size and at twice that size.
"""

from itertools import pairwise
from string import ascii_letters, digits

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import greatest, length, levenshtein, lit, split_part, when
from xxhash import xxh32_intdigest

from reeltally.llm.batches import apply_text_udf

_ALPHABET = ascii_letters + digits + "+/"
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_MIN_BLOCK_SIZE = 2

# Target chunk count, and the lower and upper bounds that trigger a block size adjustment.
_AIMED_CHUNKS = 64
_FEW_CHUNKS = 32
_MOST_CHUNKS = 256


def with_fingerprints(
    documents: DataFrame, text: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add a column with the fingerprint of each row's full text, replacing any existing column of that name.

    Identical texts have identical fingerprints, and null is treated as the empty string. Rows are processed
    independently, so the result does not depend on ids, other columns or the row count.
    """
    return documents.withColumn(name, apply_text_udf(piecewise_hash, "string", text))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1, or null if either is null.

    The score is one minus the Levenshtein distance divided by the longer signature's length, maximized over the
    block sizes the fingerprints share. It is 0 if their block sizes differ by more than a factor of two.
    """
    (size_a, fine_a, coarse_a), (size_b, fine_b, coarse_b) = _fields(left), _fields(
        right
    )
    return (
        when(left == right, 1.0)
        .when(
            size_a == size_b,
            greatest(
                _edit_similarity(fine_a, fine_b), _edit_similarity(coarse_a, coarse_b)
            ),
        )
        .when(size_a * 2 == size_b, _edit_similarity(coarse_a, fine_b))
        .when(size_a == size_b * 2, _edit_similarity(fine_a, coarse_b))
        .when(left != right, 0.0)
    )


def piecewise_hash(text: bytes) -> str:
    """Compute a text's fingerprint. Signatures are never truncated; too many chunks increase the block size instead."""
    # Pack the seven-byte sliding window ending at each position into an integer, then mix it across all 64 bits.
    windows = np.ndarray(len(text), "<u8", bytes(8) + text, offset=1, strides=1) >> 8
    rolling_hashes = (windows + 1) * _HASH_MULTIPLIER

    def find_boundaries(block_size: int) -> np.ndarray:
        return np.flatnonzero(rolling_hashes[:-1] < (1 << 64) // block_size) + 1

    def build_signature(block_size: int) -> str:
        chunks = pairwise(
            [0, *find_boundaries(block_size).tolist(), len(text)] if text else []
        )
        return "".join(
            [
                _ALPHABET[xxh32_intdigest(text[start:end], block_size) % 64]
                for start, end in chunks
            ]
        )

    size = _MIN_BLOCK_SIZE
    while (
        size * _AIMED_CHUNKS < len(text) or len(find_boundaries(size)) >= _MOST_CHUNKS
    ):
        size *= 2
    while (
        size > _MIN_BLOCK_SIZE
        and len(find_boundaries(size)) < _FEW_CHUNKS
        and len(find_boundaries(size // 2)) < _MOST_CHUNKS
    ):
        size //= 2
    return f"{size}:{build_signature(size)}:{build_signature(2 * size)}"


def _fields(fingerprint: Column) -> tuple[Column, Column, Column]:
    size, fine, coarse = (
        split_part(fingerprint, lit(":"), lit(part_num)) for part_num in (1, 2, 3)
    )
    return size.cast("double"), fine, coarse


def _edit_similarity(left: Column, right: Column) -> Column:
    return 1 - levenshtein(left, right) / greatest(length(left), length(right), lit(1))
