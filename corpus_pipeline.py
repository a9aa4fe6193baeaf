"""Build packed training sequences from raw documents: python corpus_pipeline.py TABLES OUTPUT

Toxicity filtering runs first, while the labels still match the text. Boilerplate is removed before near-duplicate
detection, so that shared menus and licences do not make different documents look similar. Repeated passages are then
removed from the remaining documents, and the result is tokenized and packed.

Every stage processes texts without truncation, ignores columns outside ``DOCUMENT_COLUMNS``, accepts a null language
or source, and returns an empty result for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.bpe import encode
from reeltally.llm.line_dedup import drop_common_lines
from reeltally.llm.packing import make_chunk_transform, pack_pieces, assemble_sequences
from reeltally.llm.queries import read, read_training_labels
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.llm.stages import materialize, materialize_and_clean_up
from reeltally.llm.substring_dedup import drop_repeated_passages
from reeltally.llm.tokenizer import ByteBpe
from reeltally.llm.toxicity import drop_toxic, train_toxicity_model
from reeltally.session import start_session

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags.

    Each row is classified independently, even if its id is null or duplicated. Null and empty texts are kept.
    """
    model = train_toxicity_model(docs, read_training_labels(spark, sf_dir))
    return drop_toxic(docs, model).select(DOCUMENT_COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept. Null and empty texts
    are unchanged.
    """
    return drop_common_lines(docs, min_documents=10, min_length=1).select(
        DOCUMENT_COLUMNS
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near duplicates.

    Null and empty texts form a single cluster. Null and duplicate ids are handled as in ``without_boilerplate``.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=4, max_distance=4
    )


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 13 or more words that also appear in an earlier document.

    A document is kept even if all its words are removed, and null and empty texts are unchanged. Null and duplicate
    ids are handled as in ``without_boilerplate``.
    """
    return drop_repeated_passages(docs, min_words=13).select(DOCUMENT_COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    Every row is packed, even if its id is null or duplicated. A null or empty text produces only the end token.
    """
    return pack_pieces(
        encode(docs, ByteBpe(), then=make_chunk_transform(capacity=2048, end_id=0)),
        capacity=2048,
    )


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_boilerplate),
    ("simhash_near_dedup", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""

    def run_stages() -> DataFrame:
        docs = read(spark, sf_dir, "documents")
        for name, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir), name)
        return STAGES[-1][1](spark, docs, sf_dir)

    return materialize_and_clean_up(spark, STAGES[-1][0], run_stages)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    assemble_sequences(run(start_session(), sys.argv[1])).write.parquet(sys.argv[2])
