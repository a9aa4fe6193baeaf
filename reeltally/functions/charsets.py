"""Encode and decode text in UTF-8 or a single-byte code page such as cp1251.

Spark accepts code pages only under a legacy setting, and its text writer ignores them. Latin-1 maps
each byte to one character, so combining it with ``translate`` supports any code page in any session.
"""

import codecs
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    decode,
    encode,
    lit,
    make_valid_utf8,
    regexp_replace,
    translate,
)

DEFAULT_ENCODING = "cp1251"

_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"
_ASCII = bytes(range(128)).decode()
_LATIN1_UPPER_HALF = bytes(range(128, 256)).decode("latin-1")


def decode_bytes(content: Column, encoding: str) -> Column:
    """Decode bytes to text, replacing bytes that are invalid in the encoding with U+FFFD."""
    if _is_utf8(encoding):
        return make_valid_utf8(content.cast("string"))
    return translate(
        decode(content, "ISO-8859-1"), _LATIN1_UPPER_HALF, _decode_upper_half(encoding)
    )


def encode_text(text: Column, encoding: str) -> Column:
    """Encode text to bytes. Every character must be encodable, which ``sanitize_field`` ensures."""
    if _is_utf8(encoding):
        return text.cast("binary")
    return encode(
        translate(text, _decode_upper_half(encoding), _LATIN1_UPPER_HALF), "ISO-8859-1"
    )


def sanitize_field(text: Column | str, encoding: str) -> Column:
    """Sanitize a value for an unquoted ``;``-delimited file.

    Null becomes an empty string. Delimiters, line breaks and unencodable characters become ``?``.
    """
    invalid_pattern = r"[;\r\n]"
    if not _is_utf8(encoding):
        invalid_pattern = _negated_char_class(
            set(_ASCII + _decode_upper_half(encoding))
            - set(";\r\n" + _REPLACEMENT_CHAR)
        )
    return coalesce(regexp_replace(text, invalid_pattern, "?"), lit(""))


def format_delimited_line(values: list[Column | str], encoding: str) -> Column:
    """Sanitize the values and join them into one line, with a ``;`` after each field."""
    return concat_ws(
        ";", *[sanitize_field(value, encoding) for value in values], lit("")
    )


def _negated_char_class(chars: set[str]) -> str:
    """Build a regex that matches any character not in ``chars``.

    Java tests the items of a character class sequentially, so the longest ranges come first.
    """
    runs = groupby(
        enumerate(sorted(map(ord, chars))), key=lambda item: item[1] - item[0]
    )
    ranges = sorted(
        ([code for _, code in run] for _, run in runs), key=len, reverse=True
    )
    range_patterns = [rf"\x{{{codes[0]:X}}}-\x{{{codes[-1]:X}}}" for codes in ranges]
    return f"(?![{''.join(range_patterns[:3])}])[^{''.join(range_patterns)}]"


def _is_utf8(encoding: str) -> bool:
    return codecs.lookup(encoding).name == "utf-8"


def _decode_upper_half(encoding: str) -> str:
    """Return the characters that bytes 128 to 255 decode to."""
    decoder_cls = codecs.getincrementaldecoder(encoding)
    chars = [decoder_cls("replace").decode(bytes([byte])) for byte in range(256)]
    if any(len(char) != 1 for char in chars) or chars[:128] != list(_ASCII):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor a single-byte extension of ASCII"
        )
    return "".join(chars[128:])
