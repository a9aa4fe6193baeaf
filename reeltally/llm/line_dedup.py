"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    left,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
)

from reeltally.llm.documents import (
    ASCII_WHITESPACE,
    let_bind,
    edited,
    deduplicate_by_doc_id,
    text_or_empty,
)
from reeltally.llm.stages import materialize, materialize_and_clean_up
from reeltally.toolkit.keyed import skew_join

# Lines are keyed by two 64-bit hashes. With only one, a corpus of a trillion lines would lose a few to collisions.
_LINE_KEY = ["hash_a", "hash_b"]


def drop_common_lines(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove lines that appear in at least ``min_documents`` documents, and add ``n_lines`` and ``n_dropped``.

    Lines are compared after trimming whitespace and lowercasing A-Z; normalized lines shorter than ``min_length``
    are always kept. Duplicates within a document count once. A null or empty text counts as one empty line and is
    left unchanged, and a document that loses all its lines is kept with an empty text. Null and duplicate ids are
    handled by ``deduplicate_by_doc_id``, and other columns by ``edited``. Empty input returns no rows.
    """
    documents = deduplicate_by_doc_id(documents)

    def find_common_line_positions() -> DataFrame:
        lines = materialize(_hash_lines(documents, min_length), "lines")
        doc_frequencies = lines.groupBy(*_LINE_KEY).agg(
            count_distinct("doc_id").alias("documents")
        )
        common_keys = materialize(
            doc_frequencies.filter(col("documents") >= min_documents).select(
                *_LINE_KEY
            ),
            "common",
        )
        dropped = skew_join(lines, common_keys, _LINE_KEY, "left_semi")
        return dropped.groupBy("doc_id").agg(collect_list("position").alias("edit"))

    return edited(
        documents,
        materialize_and_clean_up(
            documents.sparkSession, "dropped", find_common_line_positions
        ),
        _line_removal_columns,
    )


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    lines = documents.select(
        "doc_id", posexplode(split(text_or_empty(), "\n")).alias("position", "line")
    )
    trimmed = btrim("line", lit(ASCII_WHITESPACE))
    normalized = lines.filter(
        length(left(trimmed, lit(min_length))) == min_length
    ).select(
        "doc_id",
        "position",
        translate(trimmed, ascii_uppercase, ascii_lowercase).alias("key"),
    )
    return normalized.selectExpr(
        "doc_id", "position", "xxhash64(key) as hash_a", "xxhash64(1, key) as hash_b"
    )


def _line_removal_columns(dropped: Column) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        retained_positions = array_except(sequence(lit(0), size(lines) - 1), dropped)
        return array_join(
            transform(sort_array(retained_positions), lambda position: lines[position]),
            "\n",
        )

    return {
        "n_lines": size(split(text_or_empty(), "\n")).cast("long"),
        "n_dropped": coalesce(array_size(dropped), lit(0)).cast("long"),
        "text": when(dropped.isNull(), col("text")).otherwise(
            let_bind(split("text", "\n"), rebuild_text)
        ),
    }
