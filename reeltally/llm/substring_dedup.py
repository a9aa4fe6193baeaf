"""Exact substring deduplication: remove passages that already appear in an earlier document."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    flatten,
    inline,
    lit,
    regexp_extract_all,
    rtrim,
    sha2,
    size,
    transform,
    unhex,
    when,
    zip_with,
)

from reeltally.llm.documents import (
    ASCII_WHITESPACE,
    WORD_PATTERN,
    let_bind,
    edited,
    disable_broadcast,
    deduplicate_by_doc_id,
    words_of,
)
from reeltally.llm.stages import materialize, materialize_and_clean_up
from reeltally.llm.suffix_trees import SuffixTreeSearch, find_maximal_repeats
from reeltally.toolkit.keyed import skew_join

# Task memory needed per suffix tree leaf, and per word of original text stored with the leaf.
_LEAF_BYTES = 128
_WORD_BYTES = 32


def find_repeated_spans(
    documents: DataFrame, min_words: int = 13, tree_bytes: int = 128 << 20
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of maximal repeats for each document that has any.

    A span is a zero-based, half-open word range ``[start, end)``. It covers runs of ``min_words`` words that also
    appear in a document with a smaller id; repeats within a single document are ignored. Words are compared
    exactly. ``tree_bytes`` is the target memory for each task's subtrees and does not affect the result.

    The search builds two suffix trees. The first indexes every suffix in the corpus, using a few bytes each. The second
    verifies the candidates found under deep nodes of the first, using the original words of deduplicated passages.
    """
    return _compute_spans(deduplicate_by_doc_id(documents), min_words, tree_bytes)


def drop_repeated_passages(
    documents: DataFrame, min_words: int = 13, tree_bytes: int = 128 << 20
) -> DataFrame:
    """Remove the spans found by ``find_repeated_spans`` and report the number of removed words in ``n_removed``.

    Each word is removed with its trailing whitespace, and modified texts are trimmed. All other texts are unchanged,
    including those that are null, empty or too short to contain a repeat. A document that loses all its words is kept
    with empty text. Null and duplicate ids are handled by ``deduplicate_by_doc_id`` and other columns by ``edited``.
    Empty input returns no rows.
    """
    documents = deduplicate_by_doc_id(documents)
    spans = _compute_spans(documents, min_words, tree_bytes)
    return edited(
        documents, spans.withColumnRenamed("spans", "edit"), _span_removal_columns
    )


def _compute_spans(documents: DataFrame, min_words: int, tree_bytes: int) -> DataFrame:
    if min_words < 2:
        raise ValueError("a passage has at least two words")
    texts = documents.select("doc_id", "text")
    coarse_search = SuffixTreeSearch(
        min_words, max(tree_bytes // _LEAF_BYTES, 1), exact=False
    )
    exact_search = SuffixTreeSearch(
        min_words,
        max(tree_bytes // (_LEAF_BYTES + min_words * _WORD_BYTES), 1),
        exact=True,
    )

    def find_repeats() -> DataFrame:
        candidate_spans = materialize(
            find_maximal_repeats(
                coarse_search.repeats(texts.withColumn("start", lit(0))), min_words
            ),
            "suspects",
        )
        candidate_texts = texts.join(disable_broadcast(candidate_spans), "doc_id")
        passages = candidate_texts.select(
            "doc_id", inline(let_bind(words_of(col("text")), _extract_passages))
        )
        passages = materialize(
            _flag_duplicate_passages(materialize(passages, "passages")), "passages"
        )
        # Every n-gram of a duplicate passage matches the original, so skip the tree and emit just enough to cover it.
        covering_starts_expr = f"explode(array_append(sequence(start, end - {min_words}, {min_words}), end - {min_words}))"
        duplicate_repeats = passages.filter("is_copy").selectExpr(
            "doc_id", covering_starts_expr
        )
        return find_maximal_repeats(
            exact_search.repeats(passages.filter("not is_copy")).union(
                duplicate_repeats
            ),
            min_words,
        )

    return materialize_and_clean_up(documents.sparkSession, "repeats", find_repeats)


def _extract_passages(words: Column) -> Column:
    def add_span_text(span: Column) -> Column:
        return span.withField(
            "text", array_join(_slice_words(words, span["start"], span["end"]), " ")
        )

    return transform("spans", add_span_text)


def _flag_duplicate_passages(passages: DataFrame) -> DataFrame:
    """Set ``is_copy`` and null out the text of each passage that has an exact match in a document with a smaller id."""
    hashed = passages.withColumn("digest", unhex(sha2("text", 256)))
    originals = hashed.groupBy("digest").agg(F.min("doc_id").alias("original"))
    return skew_join(hashed, originals, ["digest"]).selectExpr(
        "doc_id",
        "start",
        "end",
        "doc_id > original as is_copy",
        "if(doc_id > original, null, text) as text",
    )


def _span_removal_columns(spans: Column) -> dict[str, Column]:
    def remove_spans(words: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], size(words))
        remaining_words = flatten(
            zip_with(starts, ends, lambda start, end: _slice_words(words, start, end))
        )
        return rtrim(array_join(remaining_words, ""), lit(ASCII_WHITESPACE))

    words_with_whitespace = regexp_extract_all(
        "text", lit(f"{WORD_PATTERN}[{ASCII_WHITESPACE}]*"), 0
    )
    removed_count = aggregate(
        spans, lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return {
        "n_removed": coalesce(removed_count, lit(0)).cast("long"),
        "text": when(spans.isNull(), col("text")).otherwise(
            let_bind(words_with_whitespace, remove_spans)
        ),
    }


def _slice_words(words: Column, start: Column, end: Column) -> Column:
    return F.slice(words, start + 1, end - start)
