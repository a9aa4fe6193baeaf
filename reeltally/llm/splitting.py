"""Vectorized pre-tokenization: split batches of text into the words that byte-level BPE encodes independently."""

import re
from functools import cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from reeltally.llm.arrays import lengths_to_offsets, strings_to_buffers

_SIGN, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")


class PreTokenizer(NamedTuple):
    """Splits text into ``added`` tokens, contractions, and runs of one character class with any leading space."""

    kinds: np.ndarray
    added: tuple[bytes, ...]

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split valid, non-null UTF-8 texts into words. Concatenating the words reproduces each text."""
        lengths, data = strings_to_buffers(texts)
        offsets = lengths_to_offsets(lengths)
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = self._kinds_of(data)
        # Extract added tokens first, then split the text between consecutive boundaries independently.
        added_spans = self._added_in(data, offsets)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[list(chain.from_iterable(added_spans))] = (
            True
        )

        is_word_start = is_boundary.copy()
        is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
            byte_values[:-1] != ord(" ")
        )
        # Split the last whitespace character before a word off from its whitespace run.
        last_whitespace = np.flatnonzero(
            (char_classes[:-1] == _BLANK)
            & (char_classes[1:] != _BLANK)
            & ~is_boundary[1:-1]
        )
        while (is_continuation := byte_values[last_whitespace] >> 6 == 0b10).any():
            last_whitespace -= is_continuation
        is_word_start[last_whitespace] = True
        _mark_contractions(byte_values, is_boundary, is_word_start)
        for start, end in added_spans:
            is_word_start[start + 1 : end] = False

        word_offsets = np.flatnonzero(is_word_start).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.string(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(word_offsets, offsets.astype(np.int32)).astype(np.int32),
            words,
        )

    def _kinds_of(self, data: bytes) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        byte_values = np.frombuffer(data, np.uint8)
        char_classes = np.frombuffer(
            data.translate(self.kinds[:256].tobytes()), np.uint8
        ).copy()
        non_ascii = np.flatnonzero(byte_values >= 0x80)
        code_points = np.frombuffer(
            byte_values[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_classes[non_ascii] = np.repeat(
            self.kinds[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _added_in(self, data: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        """Return the byte spans of added tokens. The longest match wins, and matches never cross text boundaries."""
        present_tokens = sorted(
            (token for token in self.added if token in data), key=len, reverse=True
        )
        if not present_tokens:
            return []
        pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
        return [
            match.span()
            for start, end in pairwise(offsets)
            for match in pattern.finditer(data, start, end)
        ]


@cache
def character_kinds() -> np.ndarray:
    """Return each code point's character class per the tokenizer, whose Unicode tables may be newer than Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_classes = np.full(0x110000, _SIGN, np.uint8)
    probes = ((_LETTER, "a"), (_NUMBER, "1"), (_BLANK, "\t"))
    # Cover the Unicode planes that contain scripts, minus surrogates. ASCII has special rules, so probe it per character.
    characters = "".join(map(chr, chain(range(0x80, 0xD800), range(0xE000, 0x40000))))
    runs = (
        (ord(characters[start]), ord(characters[end - 1]))
        for _, (start, end) in pre_tokenize(characters)
    )
    for first, last in chain(zip(range(0x80), range(0x80)), runs):
        char_classes[first : last + 1] = next(
            (
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe + chr(first))) == 1
            ),
            _SIGN,
        )
    return char_classes


def _mark_contractions(
    byte_values: np.ndarray, is_boundary: np.ndarray, is_word_start: np.ndarray
) -> None:
    """Update ``is_word_start`` in place so that each contraction at a word-initial apostrophe is exactly one word."""
    apostrophes = np.flatnonzero((byte_values == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset in range(1, len(contraction)):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[byte_values[matches + offset] == contraction[offset]]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
