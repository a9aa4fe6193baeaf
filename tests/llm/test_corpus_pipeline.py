import random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from reeltally.llm.packing import assemble_sequences
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted

TOXIC, ORIGINAL, NEAR_COPY, QUOTED, QUOTING, NULL, EMPTY = range(1000, 1007)


@pytest.fixture(scope="module")
def clean():
    rng = random.Random(15)
    return {
        doc_id: generate_text(rng, 60) for doc_id in (*range(30, 200), QUOTED, QUOTING)
    } | {ORIGINAL: generate_text(rng, 3000)}


@pytest.fixture(scope="module")
def folder(spark, clean, tmp_path_factory):
    """Write a synthetic corpus with a test case for each stage. "blorg" is a placeholder for a toxic word."""
    rng = random.Random(16)
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        doc_id: f"{text}\nAll rights reserved" if doc_id % 3 else text
        for doc_id, text in clean.items()
    }
    texts |= {
        doc_id: f"{generate_text(rng, 30)} blorg {generate_text(rng, 30)} blorg"
        for doc_id in (*range(30), TOXIC)
    }
    texts |= {
        NEAR_COPY: f"{clean[ORIGINAL]} ps",
        QUOTING: f"{clean[QUOTED]} {clean[QUOTING]}",
        NULL: None,
        EMPTY: "",
    }
    rows = [*texts.items(), (None, "no id"), (QUOTED, texts[QUOTED])]
    create_documents_df(spark, rows).withColumn("edit", lit(1)).write.parquet(
        f"{path}/documents.parquet"
    )
    labels_df = spark.range(200).selectExpr(
        "id as doc_id", "1 as quality", "int(id < 30) as toxic"
    )
    labels_df.write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_output_sequences_contain_exactly_the_clean_text(spark, folder, clean, library):
    pieces_df = corpus_pipeline.run(spark, folder)
    ids_by_doc = {}
    for doc_id, _, token_ids in collect_sorted(pieces_df, "doc_id", "piece", "ids"):
        ids_by_doc.setdefault(doc_id, []).extend(token_ids)
    assert {
        doc_id: library.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    } == clean | {NULL: ""}
    lengths = [
        len(token_ids)
        for (token_ids,) in collect_sorted(assemble_sequences(pieces_df), "ids")
    ]
    assert max(lengths) == 2048 and sum(lengths) == sum(map(len, ids_by_doc.values()))


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = create_documents_df(spark, []).withColumn("edit", lit(1))
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, empty_df, folder)
        assert result_df.collect() == []
        assert (result_df.columns == corpus_pipeline.DOCUMENT_COLUMNS) == (
            name != "best_fit_packing"
        )
