"""Test how each operator handles null and duplicate IDs, column name conflicts and empty input."""

import random

import pytest
from pyspark.sql.functions import lit

from reeltally.llm.bpe import decode, encode
from reeltally.llm.fingerprints import with_fingerprints
from reeltally.llm.kneser_ney import train_trigram_model
from reeltally.llm.line_dedup import drop_common_lines
from reeltally.llm.packing import split_into_pieces, pack_pieces
from reeltally.llm.perplexity import classify_by_perplexity
from reeltally.llm.quality_rules import filter_by_rules
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.llm.substring_dedup import drop_repeated_passages
from reeltally.llm.tokenizer import ByteBpe
from reeltally.llm.toxicity import drop_toxic, train_toxicity_model
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted

CONFLICTING_COLUMNS = (
    "row edit edit_ count position line key hash_a words ids id piece label spans start component_id node block step "
    "steps stratum language score verdict col columns shard packet a.b"
).split()

EVERY_ROW = [None, None, 1, 1, 2, 2, 3, 4]
EVERY_DOCUMENT = [1, 2, 3, 4]


def make_labels(df):
    return df.selectExpr(
        "doc_id", "int(doc_id % 2) as quality", "int(doc_id % 2) as toxic"
    )


# Name -> (operator, expected doc IDs, whether it preserves extra columns).
OPERATORS = {
    "simhash": (drop_near_duplicates, EVERY_DOCUMENT, True),
    "perplexity": (
        lambda df: classify_by_perplexity(df, train_trigram_model(df)),
        EVERY_DOCUMENT,
        False,
    ),
    "bpe": (lambda df: decode(encode(df, ByteBpe()), ByteBpe()), EVERY_ROW, False),
    "toxicity": (
        lambda df: drop_toxic(df, train_toxicity_model(df, make_labels(df)), 2),
        EVERY_ROW,
        True,
    ),
    "rules": (
        lambda df: filter_by_rules(df, make_labels(df)).verdicts,
        EVERY_ROW,
        False,
    ),
    "fingerprints": (with_fingerprints, EVERY_ROW, True),
    "lines": (drop_common_lines, EVERY_DOCUMENT, True),
    "substrings": (drop_repeated_passages, EVERY_DOCUMENT, True),
    "packing": (
        lambda df: pack_pieces(split_into_pieces(encode(df, ByteBpe()))).filter(
            "piece = 0"
        ),
        EVERY_ROW,
        False,
    ),
}


@pytest.fixture(scope="module")
def odd(spark):
    rows = [
        (None, None),
        (None, "no id"),
        (1, "twice", "en"),
        (1, "twice", "en"),
        (2, "one text"),
        (2, "another"),
        (3, None, "de", "web"),
        (4, generate_text(random.Random(14), 150_000)),
    ]
    return create_documents_df(spark, rows, partitions=2).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_edge_case_rows_and_column_name_conflicts(odd, name):
    operator, expected_doc_ids, preserves_columns = OPERATORS[name]
    rows = operator(odd).collect()
    assert (
        sorted((row.doc_id for row in rows), key=lambda doc_id: doc_id or 0)
        == expected_doc_ids
    )
    if preserves_columns:
        assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {
            "mine"
        }


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert collect_sorted(OPERATORS[name][0](create_documents_df(spark, []))) == []
