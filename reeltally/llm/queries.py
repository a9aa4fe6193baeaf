"""Queries that run each operator with production settings on a folder of ``documents``, ``labels`` and ``pages`` tables.

Each query returns a report with one row per document, page or chunk. Large outputs are replaced by digests so that
runs can be compared cheaply; call the operators directly to get the full texts and tokens.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, length, sha2

from reeltally.llm.bpe import TokenTransform, decode, encode, ids_to_bytes
from reeltally.llm.documents import (
    to_binary_labels,
    join_labels,
    text_or_empty,
    words_of,
)
from reeltally.llm.html_text import with_main_text
from reeltally.llm.kneser_ney import train_trigram_model
from reeltally.llm.line_dedup import drop_common_lines
from reeltally.llm.packing import make_chunk_transform, pack_pieces
from reeltally.llm.perplexity import classify_by_perplexity
from reeltally.llm.quality_rules import filter_by_rules
from reeltally.llm.simhash import find_near_duplicate_groups
from reeltally.llm.substring_dedup import drop_repeated_passages
from reeltally.llm.tokenizer import ByteBpe
from reeltally.llm.toxicity import score_toxicity, train_toxicity_model


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the deterministic 20% of documents held out from model training for evaluation."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return read(spark, folder, "labels").filter(~is_held_out())


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read(spark, folder, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def perplexity_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model of the good documents, and how it ranks within its language."""
    documents = read(spark, folder, "documents")
    good_documents = join_labels(
        documents,
        to_binary_labels(read_training_labels(spark, folder), "quality").filter(
            "label"
        ),
    )
    return classify_by_perplexity(
        documents, train_trigram_model(good_documents)
    ).withColumn("held_out", is_held_out())


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = ByteBpe()
    schema = "doc_id long, ids array<int>, n_tokens long, ids_sha256 string"
    encoded = encode(
        read(spark, folder, "documents"),
        tokenizer,
        then=TokenTransform(_append_digests, schema),
    )
    return (
        decode(encoded, tokenizer)
        .withColumn("decoded_sha256", sha2("text", 256))
        .drop("text")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and the passages that contribute to it."""
    documents = read(spark, folder, "documents")
    scores = score_toxicity(
        documents, train_toxicity_model(documents, read_training_labels(spark, folder))
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "passages",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's metrics and verdict under rules calibrated to keep 95% of good documents per language."""
    verdicts = filter_by_rules(
        read(spark, folder, "documents"), read(spark, folder, "labels")
    ).verdicts
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of lines found in at least 10 documents, and a digest of the remaining text."""
    cleaned = drop_common_lines(
        read(spark, folder, "documents"), min_documents=10, min_length=1
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's count of words in 13-grams seen in earlier documents, and a digest of the other words."""
    cleaned = drop_repeated_passages(read(spark, folder, "documents"), min_words=13)
    return cleaned.select(
        "doc_id", "n_removed", words_of(text_or_empty()).alias("kept")
    ).selectExpr(
        "doc_id",
        "size(kept) + n_removed as n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) as kept_sha256",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = with_main_text(read(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    chunks = encode(
        read(spark, folder, "documents"),
        ByteBpe(),
        then=make_chunk_transform(2048, end_id=0, keep_ids=False),
    )
    return pack_pieces(chunks, capacity=2048)


def _append_digests(encoded: pa.RecordBatch) -> pa.RecordBatch:
    digests = pa.array(
        [hashlib.sha256(ids).hexdigest() for ids in ids_to_bytes(encoded["ids"])],
        pa.string(),
    )
    token_counts = encoded["ids"].value_lengths().cast(pa.int64())
    return encoded.append_column("n_tokens", token_counts).append_column(
        "ids_sha256", digests
    )
