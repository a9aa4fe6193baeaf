"""Column expressions for cleaning and splitting free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    rlike,
    rtrim,
    split,
    substr,
    substring_index,
    translate,
    when,
)

# Unicode whitespace plus the separators U+001C to U+001F. By default, Spark's trim removes only spaces.
WHITESPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

# Characters removed by cleaning: everything except letters, numbers, whitespace other than line feed, and []":.,/
DISALLOWED_CHARS_PATTERN = r'[^\p{L}\p{N}\p{Z}\t\x0B\f\r\x1C-\x1F\x85\[\]":.,/]'

# The two uppercase letters without a fixed single-character lowercase mapping, then all other uppercase letters.
_IRREGULAR_CAPITALS = "İΣ"
_CAPITALS = "".join(
    char
    for char in map(chr, range(0x20000))
    if char != char.lower() and char not in _IRREGULAR_CAPITALS
)

# Russian-to-Latin transliteration tables: letters that map to at most one Latin letter, letters that map to a
# multigraph, and the two letters that map to y but never start a multigraph.
_TRANSLIT_LETTERS = ("абвгдеёзиклмнопрстуфэъь", "abvgdeeziklmnoprstufe")
_TRANSLIT_MULTIGRAPHS = {
    "shch": "щ",
    "zh": "ж",
    "kh": "х",
    "ch": "ч",
    "sh": "ш",
    "ts": "ц",
    "yu": "ю",
    "ya": "я",
}
_TRANSLIT_Y = ("йы", "yy")


def strip(text: Column | str) -> Column:
    return btrim(text, lit(WHITESPACE))


def rstrip(text: Column | str) -> Column:
    return rtrim(text, lit(WHITESPACE))


def lower(text: Column | str) -> Column:
    """Lowercase text with a translation table, falling back to ``F.lower`` for irregular uppercase letters.

    ``F.lower`` depends on each executor's locale, and its first call in a JVM stalls for many seconds.
    """
    has_irregular_capitals = rlike(text, lit(f"[{_IRREGULAR_CAPITALS}]"))
    return when(has_irregular_capitals, F.lower(text)).otherwise(
        translate(text, _CAPITALS, _CAPITALS.lower())
    )


def is_blank(text: Column | str) -> Column:
    return strip(text) == ""


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def normalize_slashes(path: Column | str) -> Column:
    return replace(path, lit("\\"), lit("/"))


def clean_text(text: Column | str) -> Column:
    """Remove emoji, most punctuation and line feeds, without inserting spaces in their place."""
    return regexp_replace(text, DISALLOWED_CHARS_PATTERN, "")


def extract_raw_title(text: Column | str) -> Column:
    """Extract the raw title from a ``[title] description`` text: everything before the first ``]``."""
    return substring_index(text, "]", 1)


def title_of(text: Column | str) -> Column:
    """Extract the cleaned title. The first character is assumed to be ``[`` and is always dropped."""
    return substr(clean_text(extract_raw_title(text)), lit(2))


def description_of(text: Column | str) -> Column:
    """Extract everything after the first ``]``. Return an empty string if the text is null or has no ``]``."""
    return coalesce(get(split(text, r"\]", 2), 1), lit(""))


def words_of(text: Column | str) -> Column:
    """Tokenize text into lowercase words (runs of letters), in order."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def keep_alphanumeric(text: Column | str) -> Column:
    return regexp_replace(text, r"[^\p{L}\p{N}]+", "")


def title_key(title: Column | str) -> Column:
    """Normalize a title into a match key that ignores case, whitespace and punctuation."""
    return keep_alphanumeric(lower(title))


def script_free(text: Column | str) -> Column:
    """Normalize text to one lowercase symbol per sound, so a Russian word matches its Latin transliteration."""
    normalized = translate(lower(text), *_TRANSLIT_LETTERS)
    for multigraph, letter in _TRANSLIT_MULTIGRAPHS.items():
        normalized = replace(normalized, lit(multigraph), lit(letter))
    return translate(normalized, *_TRANSLIT_Y)
