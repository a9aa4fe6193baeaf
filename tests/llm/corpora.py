"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = ("ka", "lo", "mi", "nu", "re", "sä", "ti", "vo")
VOCABULARY = [
    "".join(parts)
    for length in (1, 2, 3)
    for parts in product(_SYLLABLES, repeat=length)
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two Words",
    "a\tb\x0bc\x0cd\r\ne",
    "no\xa0break\x1c\x85here ÄÖ İ",
    "\x00 nul \x00",
    "🐾 𐐀𐐁 é",
    "it's  they'LL 'tis ''s 12,5 ½ \n x",
    "x" * 3000,
    "same " * 40,
]

_DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate text with roughly Zipfian word frequencies, as in natural language."""
    return " ".join(
        VOCABULARY[int(len(VOCABULARY) ** rng.random()) - 1] for _ in range(num_words)
    )


def create_documents_df(
    spark: SparkSession,
    rows: dict[int, str | None] | Iterable[tuple],
    partitions: int = 3,
) -> DataFrame:
    """Create a documents DataFrame from an ID-to-text mapping, or from tuples of the leading columns."""
    records = [
        dict(zip(_DOCUMENT_SCHEMA.names, row))
        for row in (rows.items() if isinstance(rows, dict) else rows)
    ]
    for record in records:
        record["n_chars"] = None if record["text"] is None else len(record["text"])
    return spark.createDataFrame(
        pa.Table.from_pylist(records, _DOCUMENT_SCHEMA)
    ).repartition(partitions)


def assign_random_ids(texts: list[str | None], seed: int = 0) -> dict[int, str | None]:
    """Key the texts by shuffled IDs, including negative values and the int64 bounds."""
    ids = [-(2**63), 2**63 - 1, *range(-3, 5 * len(texts), 5)][: len(texts)]
    random.Random(seed).shuffle(ids)
    return dict(zip(ids, texts))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    rows = df.select("doc_id", *columns).collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
