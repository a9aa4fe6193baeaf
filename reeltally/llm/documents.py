"""Document helpers shared by all operators: word splitting, deduplication by id, and label and edit joins."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    length,
    lit,
    max_by,
    regexp_extract_all,
    struct,
    transform,
)

ASCII_WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = f"[^{ASCII_WHITESPACE}]+"

# A broadcast hash table with this many labelled ids takes about 100 MB.
_MOST_BROADCAST_LABELS = 2_000_000


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def words_of(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, as required by the operators that compare documents.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept, with the other
    columns as tie-breakers. Only the ids are shuffled unless there are duplicates.
    """
    valid_df = documents.filter(col("doc_id").isNotNull())
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    valid_df = valid_df.select("doc_id", "text", struct("*").alias("row"))
    max_row = max_by("row", struct("text", col("row").cast("string"))).alias("row")
    deduplicated_df = (
        valid_df.join(duplicate_ids, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_row)
    )
    return (
        valid_df.join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def join_labels(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner-join the documents with ``labels``, returning ``doc_id``, ``text`` and the label.

    Triggers a count of the labels. Up to two million are broadcast to avoid shuffling the text; larger label sets
    use a shuffle join.
    """
    if labels.count() <= _MOST_BROADCAST_LABELS:
        labels = broadcast(labels)
    return documents.select("doc_id", "text").join(labels, "doc_id")


def to_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return a boolean ``label`` per ``doc_id``. Values other than 0 and 1 are ignored; conflicts resolve to true."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(column).isin(0, 1))
    return valid_labels.groupBy("doc_id").agg((F.max(column) == 1).alias("label"))


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is not broadcast.

    Spark estimates size from the files, but ids and positions take twenty times as much space in memory as on disk.
    """
    return df.hint("merge")


def edited(
    documents: DataFrame,
    edits: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left-join ``edits`` to the documents and add the columns that ``build_columns`` derives from each ``edit``.

    ``edits`` has ``doc_id`` and ``edit`` columns; ``edit`` is null for unmatched documents. New columns overwrite
    existing ones of the same name, all others are kept, and ``n_chars``, if present, is recomputed from the new text.
    """
    existing_columns = {column.lower() for column in documents.columns}
    temp_column = "edit"
    while temp_column in existing_columns:
        temp_column += "_"
    nested_edits = edits.select(struct("doc_id", "edit").alias(temp_column))
    joined = documents.join(
        disable_broadcast(nested_edits),
        col("doc_id") == col(temp_column)["doc_id"],
        "left",
    )
    result = joined.withColumns(build_columns(col(temp_column)["edit"])).drop(
        temp_column
    )
    return (
        result.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in existing_columns
        else result
    )


def let_bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if it is used inside a higher-order array function."""
    return transform(array(value), body)[0]
