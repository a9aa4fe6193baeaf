import random
from statistics import mean
from string import ascii_letters, digits

import pytest
import xxhash
from pyspark.sql.functions import col

from reeltally.llm.fingerprints import (
    fingerprint_similarity,
    piecewise_hash,
    with_fingerprints,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)


def reference_signature(text: bytes, block_size: int) -> str:
    window, chunks = 0, [b""]
    for byte in text:
        window = window >> 8 | byte << 48
        chunks[-1] += bytes([byte])
        if (window + 1) * 0x9E3779B97F4A7C15 % 2**64 < 2**64 // block_size:
            chunks.append(b"")
    alphabet = ascii_letters + digits + "+/"
    return "".join(
        alphabet[xxhash.xxh32(chunk, block_size).intdigest() % 64]
        for chunk in chunks
        if chunk
    )


def compute_similarities(spark, pairs: list[tuple]) -> list[float | None]:
    pairs_df = spark.createDataFrame(
        [(index, *pair) for index, pair in enumerate(pairs)],
        "n long, a string, b string",
    )
    return [
        row[1]
        for row in sorted(
            pairs_df.select("n", fingerprint_similarity(col("a"), col("b"))).collect()
        )
    ]


def test_fingerprints_have_bounded_length_and_match_full_text_rolling_hash(cramped):
    rng = random.Random(10)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "\x00" * 999,
                "ab cd " * 999,
                *(generate_text(rng, 4**n) for n in range(8)),
            ]
        )
    )
    for doc_id, fingerprint in collect_by_id(
        with_fingerprints(create_documents_df(cramped, texts)), "fingerprint"
    ).items():
        (block_size, fine, coarse), text = (
            fingerprint.split(":"),
            (texts[doc_id] or "").encode(),
        )
        assert [fine, coarse] == [
            reference_signature(text, factor * int(block_size)) for factor in (1, 2)
        ]
        assert len(fine) <= 256


def test_signatures_are_compared_only_at_common_block_size(spark):
    cases = {
        ("2::", "2::"): 1,
        ("2::", "2:a:b"): 0,
        ("4:abcd:xy", "4:abed:zz"): 0.75,
        ("4:abcd:xy", "4:efgh:xz"): 0.5,
        ("4:abcd:wxyz", "8:wxy:q"): 0.75,
        ("8:wxy:q", "4:abcd:wxyz"): 0.75,
        ("4:abcd:xy", "16:abcd:xy"): 0,
        ("2::", None): None,
    }
    assert compute_similarities(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("words", [40, 500, 8000])
def test_similarity_decreases_with_fraction_of_text_replaced(spark, words):
    rng = random.Random(words)
    fractions = (0.05, 0.25, 1.0)
    texts = [generate_text(rng, words).encode() for _ in range(11)]
    pairs = [
        (
            piecewise_hash(text),
            piecewise_hash(
                replacement[: int(fraction * len(text))]
                + text[int(fraction * len(text)) :]
            ),
        )
        for text, replacement in zip(texts, texts[1:])
        for fraction in fractions
    ]
    similarities = compute_similarities(spark, pairs)
    small_edit_scores, medium_edit_scores, rewrite_scores = (
        similarities[index :: len(fractions)] for index in range(len(fractions))
    )
    assert mean(small_edit_scores) > 0.85 > mean(medium_edit_scores) > 0.6 and min(
        medium_edit_scores
    ) > 0.4 > max(rewrite_scores)
