"""Counts that tell prose from junk, in native expressions on each row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from reeltally.llm.documents import WORD_PATTERN, let_bind, words_of

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts over a whole text that is not null.

    - ``n_words``, and ``word_chars``, the code points in them;
    - ``n_symbols``, the characters of ``#*$%&|<>``;
    - ``n_dup_lines``, the lines with a word that equal an earlier line;
    - ``n_repeat_words``, the words in any run of three that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def measures(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_dup_lines": let_bind(
                lines, lambda each: size(each) - size(array_distinct(each))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let_bind(words_of(text), measures)


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers is far cheaper than sorting words, so only windows that share a hash are compared in full."""

    def hash_and_start(_: Column, start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(words[start + word] for word in range(_WINDOW_WORDS))), 32
            )
            + start
        )

    def words_and_start(hashed: Column) -> Column:
        start = hashed.bitwiseAND(0x7FFFFFFF).cast("int")
        window = array_join(F.slice(words, start + 1, _WINDOW_WORDS), " ")
        return struct(window.alias("words"), start.alias("start"))

    hashed = transform(F.slice(words, _WINDOW_WORDS, size(words)), hash_and_start)
    suspects = transform(
        _filter_duplicates_by_key(hashed, lambda each: shiftright(each, 32)),
        words_and_start,
    )
    starts = _filter_duplicates_by_key(suspects, lambda each: each["words"])["start"]
    covered = flatten(
        transform(starts, lambda start: sequence(start, start + _WINDOW_WORDS - 1))
    )
    return size(array_distinct(covered))


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items whose key another has too. Sorting the items must sort their keys."""

    def twins(ordered: Column) -> Column:
        def has_twin(item: Column, place: Column) -> Column:
            return (key(item) == key(get(ordered, place - 1))) | (
                key(item) == key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let_bind(sort_array(items), twins)
