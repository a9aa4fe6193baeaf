import hashlib
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from reeltally.llm import queries
from reeltally.llm.bpe import decode, encode
from reeltally.llm.packets import ShuffleRoute
from reeltally.llm.tokenizer import ByteBpe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    assign_random_ids,
)

FRAGMENTS = [
    "<|endoftext|>",
    "<|endoftext",
    "|>",
    "'s",
    "'",
    "'ll",
    " ",
    " ",
    "  ",
    "\n",
    "\t",
    "\x85",
    "\xa0",
    "\x1c",
    "word",
    "Ёж",
    "日本",
    "42",
    "٣",
    "!",
    "🐾",
    "́",
    "᠎",
    "﻿",
    "\U00011f04",
    "\U0001e4f0",
]


def test_encode_matches_reference_tokenizer_and_round_trips(
    cramped, relayed, tokenizer, library
):
    rng = random.Random(4)
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *("".join(rng.choices(FRAGMENTS, k=12)) for _ in range(300))]
    )
    encoded_df = encode(
        create_documents_df(cramped, texts), tokenizer, block_words=200, shard_words=100
    )
    assert collect_by_id(encoded_df, "ids") == {
        doc_id: library.encode(text or "", add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert collect_by_id(decode(encoded_df, tokenizer), "text") == {
        doc_id: text or "" for doc_id, text in texts.items()
    }


def test_pre_tokenization_matches_reference_for_all_code_points(
    spark, tokenizer, library
):
    characters = "".join(
        chr(code_point)
        for code_point in range(0x110000)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = {
        start: characters[start : start + 5001]
        for start in range(0, len(characters), 5000)
    }
    words_df = create_documents_df(spark, texts).withColumn(
        "words", tokenizer.words_of(col("text"))
    )
    assert collect_by_id(words_df, "words") == {
        doc_id: [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        for doc_id, text in texts.items()
    }


def test_batch_pre_tokenization_matches_per_text_reference(tokenizer, library):
    rng = random.Random(6)
    fragments = [
        *FRAGMENTS,
        "'re",
        "'ve",
        "'t",
        "'m",
        "'d",
        "'S",
        "s",
        "l",
        "r",
        "e",
        "\u3000",
        "\u2003",
        "\r",
        "\x00",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)]

    def pre_tokenize(text):
        words = []
        for part in text.split("<|endoftext|>"):
            words += [
                part[start:end]
                for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(part)
            ]
            words.append("<|endoftext|>")
        return words[:-1]

    assert tokenizer.splitter().split(
        pa.array(["skipped", *texts])[1:]
    ).to_pylist() == list(map(pre_tokenize, texts))
    assert tokenizer.splitter().split(pa.array(["", ""])).to_pylist() == [[], []]


def test_packet_count_grows_at_most_linearly_with_fixed_vocabulary(
    cramped, tokenizer, monkeypatch
):
    packet_counts = []
    original_deliver = ShuffleRoute.deliver
    monkeypatch.setattr(
        ShuffleRoute,
        "deliver",
        lambda route, packets_df: packet_counts.append(packets_df.count())
        or original_deliver(route, packets_df),
    )
    text = lit(" ".join(map(str, range(200)))).alias("text")
    for num_rows in (17 * 10, 17 * 40):
        corpus_df = cramped.range(num_rows, numPartitions=1).select(
            col("id").alias("doc_id"), text
        )
        encode(corpus_df, tokenizer, block_words=200, shard_words=100)
    assert 0 < packet_counts[2] <= 4 * packet_counts[0]


def test_decode_matches_reference_on_invalid_utf8_without_explode(
    spark, tokenizer, library, capsys
):
    rng = random.Random(7)
    id_by_piece = {row["piece"]: row["id"] for row in tokenizer.pieces().to_pylist()}
    high_byte_ids = [id_by_piece[bytes([byte])] for byte in range(128, 256)]
    ids_by_doc = dict(
        enumerate(rng.choices(high_byte_ids, k=rng.randrange(30)) for _ in range(3000))
    )
    decoded_df = decode(
        spark.createDataFrame(ids_by_doc.items(), "doc_id long, ids array<long>"),
        tokenizer,
    )
    decoded_df.explain()
    assert "Generate" not in capsys.readouterr().out
    assert collect_by_id(decoded_df, "text") == {
        doc_id: library.decode(ids) for doc_id, ids in ids_by_doc.items()
    }


def test_decode_matches_reference_on_arbitrary_ids_without_shuffle(
    cramped, tokenizer, library, capsys
):
    rng = random.Random(5)
    id_lists = [
        None,
        [],
        [None, 60_000, 0, 50_256],
        *(rng.choices(range(90, 260), k=40) for _ in range(30)),
    ]
    rows = [(doc_id, "old", ids, "kept") for doc_id, ids in enumerate(id_lists)]
    decoded_df = decode(
        cramped.createDataFrame(
            rows, "doc_id long, text string, ids array<int>, piece string"
        ),
        tokenizer,
    )
    decoded_df.explain()
    assert "Exchange hash" not in capsys.readouterr().out
    assert collect_by_id(decoded_df, "text", "piece") == {
        doc_id: (
            library.decode(
                [token_id for token_id in ids or [] if token_id is not None],
                skip_special_tokens=False,
            ),
            "kept",
        )
        for doc_id, ids in enumerate(id_lists)
    }


def test_token_round_trip_query_matches_reference_digests(spark, samples, library):
    expected = {}
    for row in pq.read_table(f"{samples}/documents.parquet").to_pylist():
        ids = library.encode(row["text"], add_special_tokens=False).ids
        hash_inputs = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, skip_special_tokens=False).encode(),
        )
        expected[row["doc_id"]] = len(ids), *(
            hashlib.sha256(data).hexdigest() for data in hash_inputs
        )
    assert (
        collect_by_id(
            queries.token_round_trip(spark, samples),
            "n_tokens",
            "ids_sha256",
            "decoded_sha256",
        )
        == expected
    )


def test_rejects_tokenizer_with_normalizer():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        ByteBpe("word_bpe_49k.json")
