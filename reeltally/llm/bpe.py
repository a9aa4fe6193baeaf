"""BPE encoding via a lookup table of the corpus's distinct words, and decoding via the vocabulary.

Applying BPE merges is the expensive step, and a corpus has far fewer distinct words than total words. Tasks
pre-tokenize the texts and store them in dictionary-encoded *blocks* of a few million words: each block has its own
dictionary of distinct words and, for every position, the *slot* (dictionary index) of its word. Only the dictionaries
are shuffled. The word table is sharded by word hash, so each word is encoded once. Its token ids are joined back to
the requesting slots and then expanded to the original positions.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_list,
    explode,
    make_valid_utf8,
    monotonically_increasing_id,
)
from xxhash import xxh64_intdigest

from reeltally.llm.arrays import (
    build_list_array,
    lengths_to_offsets,
    find_runs,
    strings_to_buffers,
    strings_from_buffers,
)
from reeltally.llm.batches import (
    Batches,
    BroadcastTuple,
    to_bytes_list,
    chunk_by_size,
    map_batches,
    apply_batch_udf,
    release_memory,
)
from reeltally.llm.documents import text_or_empty
from reeltally.llm.packets import (
    PACKET_SCHEMA,
    ShuffleRoute,
    delta_encode,
    pack,
    iter_packets,
    unpack,
)
from reeltally.llm.stages import materialize_bucketed
from reeltally.llm.tokenizer import ByteBpe, make_word_encoder

# Number of words a task encodes, or expands into token ids, per output batch.
_WORDS_PER_BATCH = 100_000

# The size of the word table is estimated by sampling one in this many word hashes.
_COUNT_SAMPLE_INTERVAL = 64


class TokenTransform(NamedTuple):
    """A transformation of record batches with ``doc_id`` and ``ids`` columns, and its output schema."""

    apply: Callable[[pa.RecordBatch], pa.RecordBatch]
    schema: str


_IDENTITY_TRANSFORM = TokenTransform(lambda batch: batch, "doc_id long, ids array<int>")


def encode(
    documents: DataFrame,
    tokenizer: ByteBpe,
    then: TokenTransform = _IDENTITY_TRANSFORM,
    block_words: int = 3_000_000,
    shard_words: int = 500_000,
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, matching the tokenizers library's output.

    No special tokens are added, but any that appear literally in a text are encoded as special tokens. Null and empty
    texts produce an empty list. Each input row produces one output row, even if its id is null or duplicated; other
    columns are ignored. A task holds about ``block_words`` positions or ``shard_words`` distinct words in memory, and
    neither setting affects the result. The ``then`` transform runs in the tasks that assemble the ids, which avoids
    sending all tokens to another Python worker.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    build_blocks = partial(
        _build_blocks,
        splitter=BroadcastTuple(spark, tokenizer.splitter()),
        block_words=block_words,
    )
    blocks = map_batches(
        texts,
        build_blocks,
        "doc_ids array<long>, positions binary, words binary, counted array<long>",
    )
    blocks = materialize_bucketed(
        blocks.withColumn("block", monotonically_increasing_id()), "blocks", "block"
    )

    request_route, response_route = _plan_routes(blocks, shard_words)
    requests = request_route.deliver(
        map_batches(
            blocks.select("block", "words"),
            partial(_emit_word_requests, route=request_route),
            PACKET_SCHEMA,
        )
    )
    requests_by_shard = requests.repartitionById(
        request_route.destinations, col("address").cast("int")
    )
    definition = spark.sparkContext.broadcast(tokenizer.definition)
    encode_requests = partial(
        _encode_word_requests,
        definition=definition,
        route=response_route,
        at_once=shard_words,
    )
    responses = response_route.deliver(
        map_batches(requests_by_shard, encode_requests, PACKET_SCHEMA)
    )

    responses_by_block = responses.groupBy(col("address").alias("block")).agg(
        collect_list("packet").alias("answers")
    )
    joined = blocks.join(responses_by_block, "block", "left")
    return map_batches(
        joined.select("doc_ids", "positions", "answers"),
        partial(_assemble_encoded_batches, then=then),
        then.schema,
    )


def decode(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Replace each row's token ``ids`` with the decoded ``text``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8 bytes become U+FFFD.
    An existing ``text`` column is overwritten and all other columns are kept. The vocabulary has a fixed size, so it
    is broadcast and looked up one batch of ids at a time, which keeps each row's ids together and avoids a shuffle.
    """
    vocabulary = encoded_df.sparkSession.sparkContext.broadcast(tokenizer.pieces())
    return encoded_df.withColumn(
        "text",
        apply_batch_udf(partial(_decode_ids, vocabulary=vocabulary), "string", "ids"),
    ).drop("ids")


def ids_to_bytes(id_lists: pa.ListArray) -> list[memoryview]:
    """Serialize each list of ids as little-endian unsigned 32-bit integers, the format used to compute digests."""
    ids = id_lists.values.to_numpy().astype("<u4")
    return [ids[start:end].data for start, end in pairwise(id_lists.offsets.to_numpy())]


def _build_blocks(
    batches: Batches, splitter: BroadcastTuple, block_words: int
) -> Batches:
    word_batches = (
        batch.select(["doc_id"]).append_column(
            "words", splitter.value.split(batch["text"])
        )
        for batch in batches
    )
    for chunk in chunk_by_size(
        word_batches, lambda batch: len(batch["words"].values), block_words
    ):
        doc_ids = pa.concat_arrays([batch["doc_id"] for batch in chunk])
        word_counts = np.concatenate(
            [batch["words"].value_lengths() for batch in chunk]
        )
        words, indices = _dictionary_encode(
            [batch["words"].flatten() for batch in chunk]
        )
        chunk.clear()
        release_memory()
        # Sort the dictionary by descending frequency to keep most slot numbers small.
        order = np.argsort(-np.bincount(indices), kind="stable")
        hashes = _hash_words(words).view(np.int64)
        yield pa.record_batch(
            {
                "doc_ids": build_list_array([len(doc_ids)], doc_ids),
                "positions": [
                    pack(word_counts, np.argsort(order).astype(np.int32)[indices])
                ],
                "words": [pack(*strings_to_buffers(words.take(order)))],
                "counted": [hashes[hashes % _COUNT_SAMPLE_INTERVAL == 0]],
            }
        )


def _dictionary_encode(words: list[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct words in order of first occurrence, and the dictionary index of every input word."""
    encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
    return encoded.dictionary, encoded.indices.to_numpy()


def _hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxh64_intdigest, to_bytes_list(words)), np.uint64)


def _plan_routes(
    blocks: DataFrame, shard_words: int
) -> tuple[ShuffleRoute, ShuffleRoute]:
    """Plan the shuffle routes for requests (blocks to word table shards) and responses (shards to blocks).

    Every block sends a packet to every shard, so the shard count scales with the corpus's distinct word count. If it
    scaled with the total size of the block dictionaries, the packet count would grow quadratically with the corpus.
    """
    sampled_word_count = (
        blocks.select(explode("counted").alias("hash"))
        .agg(approx_count_distinct("hash"))
        .first()[0]
    )
    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    num_shards = parallelism * max(
        ceil(sampled_word_count * _COUNT_SAMPLE_INTERVAL / shard_words / parallelism), 1
    )
    request_route = ShuffleRoute(
        num_shards,
        lambda requests: _hash_words(requests["word"]) % num_shards,
        _serialize_words,
        _deserialize_words,
    )
    response_route = ShuffleRoute(
        1, lambda answers: answers["block"].to_numpy(), _serialize_ids, _deserialize_ids
    )
    # A response is as large as its request, so it needs relay hops only if relays have merged requests from many blocks.
    return request_route, (
        replace(response_route, destinations=blocks.count())
        if num_shards > request_route.fan_out
        else response_route
    )


def _emit_word_requests(batches: Batches, route: ShuffleRoute) -> Batches:
    for batch in batches:
        for block, columns in zip(
            batch["block"], map(unpack, to_bytes_list(batch["words"]))
        ):
            words = strings_from_buffers(*columns)
            key_columns = {
                "block": pa.repeat(block, len(words)),
                "slot": np.arange(len(words)),
            }
            yield route.send(pa.record_batch(key_columns | {"word": words}))


def _serialize_words(requests: pa.RecordBatch) -> bytes:
    blocks, slots, words = requests.columns
    return pack(
        delta_encode(blocks.to_numpy()),
        delta_encode(slots.to_numpy()),
        *strings_to_buffers(words),
    )


def _deserialize_words(columns: list) -> pa.RecordBatch:
    block_deltas, slot_deltas, *word_buffers = columns
    return pa.record_batch(
        {
            "block": block_deltas.cumsum(),
            "slot": slot_deltas.cumsum(),
            "word": strings_from_buffers(*word_buffers),
        }
    )


def _serialize_ids(answers: pa.RecordBatch) -> bytes:
    blocks, slots, ids = answers.columns
    return pack(
        delta_encode(blocks.to_numpy()),
        delta_encode(slots.to_numpy()),
        *map(np.asarray, (ids.value_lengths(), ids.flatten())),
    )


def _deserialize_ids(columns: list) -> pa.RecordBatch:
    block_deltas, slot_deltas, lengths, values = columns
    ids = build_list_array(lengths, pa.array(values, pa.int32()))
    return pa.record_batch(
        {"block": block_deltas.cumsum(), "slot": slot_deltas.cumsum(), "ids": ids}
    )


def _encode_word_requests(
    batches: Batches, definition: Broadcast, route: ShuffleRoute, at_once: int
) -> Batches:
    """Look up a shard's requests in its part of the word table, and send each block the token ids for its slots.

    Requests are streamed in chunks. Each word is encoded and cached in the table the first time it is requested.
    """
    encode_word = make_word_encoder(definition.value)
    words, ids = pa.array([], pa.binary()), pa.array([], pa.list_(pa.int32()))
    for chunk in chunk_by_size(
        map(_deserialize_words, iter_packets(batches)), len, at_once
    ):
        requests, num_cached = pa.concat_batches(chunk), len(words)
        chunk.clear()
        words, indices = _dictionary_encode([words, requests["word"]])
        new_word_batches = (
            to_bytes_list(words.slice(start, _WORDS_PER_BATCH))
            for start in range(num_cached, len(words), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays(
            [
                ids,
                *(
                    pa.array(map(encode_word, word_batch), ids.type)
                    for word_batch in new_word_batches
                ),
            ]
        )
        yield route.send(
            requests.drop_columns("word").append_column(
                "ids", ids.take(indices[num_cached:])
            )
        )


def _assemble_encoded_batches(batches: Batches, then: TokenTransform) -> Batches:
    for batch in batches:
        for doc_ids, positions, responses in zip(*batch.columns):
            ids_by_slot = _collect_ids_by_slot(responses.as_py() or [])
            yield from map(
                then.apply,
                _assemble_block_documents(
                    doc_ids.values, positions.as_py(), ids_by_slot
                ),
            )


def _collect_ids_by_slot(packets: list[bytes]) -> pa.ListArray:
    if not packets:
        return pa.array([], pa.list_(pa.int32()))
    responses = pa.concat_batches(
        [_deserialize_ids(unpack(packet)) for packet in packets]
    )
    return responses["ids"].take(np.argsort(responses["slot"].to_numpy()))


def _assemble_block_documents(
    doc_ids: pa.Array, positions: bytes, ids_by_slot: pa.ListArray
) -> Batches:
    word_counts, slots = unpack(positions)
    offsets = lengths_to_offsets(word_counts)
    for first_doc, num_docs in zip(*find_runs(offsets[:-1] // _WORDS_PER_BATCH)):
        bounds = offsets[first_doc : first_doc + num_docs + 1]
        ids_by_position = ids_by_slot.take(slots[bounds[0] : bounds[-1]])
        ids = pa.ListArray.from_arrays(
            ids_by_position.offsets.take(bounds - bounds[0]), ids_by_position.values
        )
        yield pa.record_batch(
            {"doc_id": doc_ids.slice(first_doc, num_docs), "ids": ids}
        )


def _decode_ids(ids: pa.ListArray, vocabulary: Broadcast) -> list[str]:
    pieces = (
        vocabulary.value["piece"]
        .combine_chunks()
        .take(pc.index_in(ids.flatten(), vocabulary.value["id"]))
    )
    texts = pc.binary_join(
        build_list_array(
            ids.value_lengths().fill_null(0).to_numpy(), pieces.fill_null(b"")
        ),
        b"",
    )
    return [text.decode(errors="replace") for text in to_bytes_list(texts)]
