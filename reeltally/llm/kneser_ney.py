"""A trigram language model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1998).

N-gram counts grow with the training corpus, so they are stored in a table sharded by each trigram's *middle* word.
This colocates all statistics needed for a bigram or trigram probability (counts, context totals and continuation
counts), so scoring sends each trigram of a document to only one shard. A word too frequent for one shard is salted
by the preceding word across several shards, and its bigrams are replicated to each of them.

Words have A-Z lowercased and are identified by a 64-bit hash, so the vocabulary size is unbounded. Only a bounded set
of *hot* words is broadcast, and these are shuffled as compact ids. Every other word is *rare*: it is shuffled as its
hash, and its unigram count is joined to the shards that contain it. No word or n-gram is pruned. Each text is padded
with two leading boundary tokens and one trailing boundary token.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from reeltally.llm.arrays import lengths_to_offsets, find_runs, mix64, sum_by_key
from reeltally.llm.batches import (
    Batches,
    BroadcastTuple,
    chunk_by_size,
    cogroup_in_arrow,
    map_batches,
)
from reeltally.llm.documents import disable_broadcast
from reeltally.llm.packets import (
    PACKET_SCHEMA,
    ShuffleRoute,
    addressed,
    delta_encode,
    pack,
    iter_packets,
)
from reeltally.llm.stages import materialize
from reeltally.llm.words import WordSpans
from reeltally.toolkit.keyed import skew_join

# A word's code is its id if it is hot, otherwise its hash. An n-gram array has one row of codes for each of these
# columns; bigram arrays omit "before".
_TRIGRAM_COLUMNS = ["middle", "before", "predicted"]
_RARE, _BOUNDARY, _FIRST_WORD = 0, 1, 2

# During serialization, a trigram's ids are bit-packed into one integer. Rare-word hashes are stored separately.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1

# Each shard assigns local indices to its words and contexts, so an n-gram key fits in one integer.
_INDEX_BITS = 32

# Surprisals are summed in fixed point, in units of this many nats, so the result is independent of summation order.
_NATS_PER_UNIT = 2.0**-24

_SCORE_COLUMNS = ["doc_id", "predictions", "units"]

# Number of counts or partial sums a task buffers before aggregating them.
_RECORDS_PER_BATCH = 1 << 20


class Lexicon(NamedTuple):
    """The hot-word vocabulary, with ids and shards assigned in descending order of frequency.

    ``hashes`` is sorted ascending and ``ids`` is aligned with it. All rare words share the shards of id ``_RARE``.
    """

    hashes: np.ndarray
    ids: np.ndarray
    first_shards: np.ndarray
    shard_counts: np.ndarray

    @classmethod
    def of(cls, word_counts: DataFrame, hot_words: int, shard_words: int) -> "Lexicon":
        """Build a lexicon from word hashes (``key``) and frequencies (``amount``). Ties are all hot or all rare."""
        num_texts = (
            word_counts.filter(col("key") == _BOUNDARY).agg(F.sum("amount")).first()[0]
            or 0
        )
        word_counts = word_counts.filter(col("key") != _BOUNDARY)
        distinct_freqs, words_per_freq = _collect_totals(
            word_counts.selectExpr("amount as key", "1L as amount")
        )
        is_rare = words_per_freq[::-1].cumsum()[::-1] > hot_words
        hashes, counts = _collect_totals(
            word_counts.filter(
                col("amount") > int(distinct_freqs[is_rare].max(initial=0))
            )
        )
        order = np.argsort(-counts, kind="stable")
        frequencies = np.concatenate(
            [
                [(distinct_freqs * words_per_freq)[is_rare].sum(), num_texts],
                counts[order],
            ]
        )
        first_shards = lengths_to_offsets(frequencies)[:-1] // shard_words
        shard_counts = frequencies // shard_words
        int32_fields = (
            _FIRST_WORD + np.argsort(order),
            first_shards,
            np.maximum(shard_counts, 1),
        )
        return cls(hashes, *(values.astype(np.int32) for values in int32_fields))

    def trigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the trigrams and their count per text: one for each word, plus one for the end of the text."""
        hashes, word_indices, counts = _hash_distinct_words(texts)
        codes = hashes.copy()
        hot_indices = _lookup_indices(self.hashes, hashes)
        is_hot = hot_indices < len(self.hashes)
        codes[is_hot] = self.ids[hot_indices[is_hot]]
        predicted = np.insert(
            codes[word_indices], lengths_to_offsets(counts)[1:], _BOUNDARY
        )
        middle = np.roll(predicted, 1)
        before = np.where(middle == _BOUNDARY, _BOUNDARY, np.roll(middle, 1))
        return np.stack([middle, before, predicted]), counts + 1

    def ids_of(self, codes: np.ndarray) -> np.ndarray:
        return np.where(codes.view(np.uint64) < len(self.first_shards), codes, _RARE)

    def is_spread(self, codes: np.ndarray) -> np.ndarray:
        ids = self.ids_of(codes)
        return (ids != _RARE) & (self.shard_counts[ids] > 1)

    def shards_of(self, trigrams: pa.RecordBatch) -> np.ndarray:
        middle = trigrams["middle"].to_numpy()
        before = trigrams["before"].to_numpy()
        ids = self.ids_of(middle)
        shards = self.first_shards[ids]
        shard_counts = self.shard_counts[ids]
        multi_shard_rows = np.flatnonzero(shard_counts > 1)
        partition_keys = np.where(
            ids[multi_shard_rows] == _RARE,
            middle[multi_shard_rows],
            before[multi_shard_rows],
        )
        shards[multi_shard_rows] += (mix64(partition_keys) >> 33).astype(
            np.int32
        ) % shard_counts[multi_shard_rows]
        return shards


class SmoothingParams(NamedTuple):
    """Smoothing parameters shared by all shards. Discounts are indexed by count: 0, 1, 2, or 3 and above.

    A word's continuation count is the number of distinct bigrams that end in it. ``even_share`` is the uniform
    probability mass added to every word, including unknown words.
    """

    hot_continuations: np.ndarray
    all_continuations: int
    even_share: float
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    trigram_discounts: np.ndarray

    def unigram_probabilities(self, continuations: np.ndarray) -> np.ndarray:
        discounted_counts = (
            continuations - self.unigram_discounts[np.minimum(continuations, 3)]
        )
        return discounted_counts / max(self.all_continuations, 1) + self.even_share


@dataclass(frozen=True)
class TrigramModel:
    """A trained model. ``counts`` (``shard``, ``order``, n-gram ``packet``) persists until the application ends."""

    counts: DataFrame
    lexicon: BroadcastTuple
    smoothing: BroadcastTuple

    def surprisals(
        self, documents: DataFrame, task_words: int = 4_000_000, passes: int = 3
    ) -> DataFrame:
        """Return ``doc_id``, ``n_predictions`` and total ``surprisal`` in nats. Document ids must be unique.

        A shard that receives more than ``task_words`` trigram lookups is replicated across several tasks. The tasks
        are split into ``passes`` passes, each of which rereads the texts but needs only its share of the shuffle space.
        Neither parameter affects the result.
        """
        spark = documents.sparkSession
        lexicon = self.lexicon
        smoothing = self.smoothing
        texts = documents.select(col("doc_id").cast("long"), "text")
        shards, request_counts = _collect_totals(
            map_batches(
                texts,
                partial(_count_requests_per_shard, lexicon=lexicon),
                "key long, amount long",
            )
        )
        replica_counts = np.zeros(shards.max(initial=0) + 1, np.int64)
        replica_counts[shards] = -(-request_counts // task_words)
        first_tasks = lengths_to_offsets(replica_counts)
        task_ranges = pa.table(
            {
                "shard": shards,
                "first": first_tasks[shards],
                "last": first_tasks[shards + 1] - 1,
            }
        )
        tasks = spark.createDataFrame(task_ranges).selectExpr(
            "shard", "explode(sequence(first, last)) as address"
        )

        task_partitioner = partial(
            _assign_tasks, lexicon=lexicon, first_tasks=first_tasks
        )
        tasks_per_pass = max(-(-int(first_tasks[-1]) // passes), 1)
        request_route = ShuffleRoute(
            tasks_per_pass, task_partitioner, _serialize_requests, _deserialize_requests
        )
        score_route = ShuffleRoute(
            tasks_per_pass,
            partial(_assign_score_partitions, homes=tasks_per_pass),
            _serialize_scores,
            _deserialize_scores,
        )

        def score_group(requests: pa.Table, counts: pa.Table) -> pa.Table:
            return _score_requests(
                requests, counts, lexicon.value, smoothing.value, score_route
            )

        pass_results = []
        for pass_index in range(min(passes, max(first_tasks[-1], 1))):
            emit_requests = partial(
                _emit_score_requests,
                lexicon=lexicon,
                route=request_route,
                turn=pass_index,
                passes=passes,
            )
            counts = self.counts.join(
                tasks.filter(col("address") % passes == pass_index), "shard"
            )
            partial_scores = cogroup_in_arrow(
                request_route.deliver(map_batches(texts, emit_requests, PACKET_SCHEMA)),
                counts,
                "address",
                score_group,
                PACKET_SCHEMA,
            )
            by_partition = score_route.deliver(partial_scores).groupBy("address")
            sums = by_partition.applyInArrow(
                _sum_document_scores, "doc_id long, predictions long, units long"
            )
            pass_results.append(materialize(sums, "surprisals"))
        return (
            reduce(DataFrame.union, pass_results)
            .groupBy("doc_id")
            .agg(
                F.sum("predictions").alias("n_predictions"),
                (F.sum("units") * _NATS_PER_UNIT).alias("surprisal"),
            )
        )


def train_trigram_model(
    corpus: DataFrame, shard_words: int = 500_000, hot_words: int = 1_000_000
) -> TrigramModel:
    """Train on the full ``text`` of every row. Each shard holds the trigrams of about ``shard_words`` words.

    At most ``hot_words`` of the most frequent words are broadcast. Neither parameter affects the probabilities.

    Null and empty texts contribute only an end-of-text trigram, and duplicate rows are counted each time. An empty
    corpus gives a uniform distribution over two outcomes: the unknown word and end of text.
    """
    spark = corpus.sparkSession
    texts = corpus.select("text")
    word_counts = materialize(
        _sum_amounts(map_batches(texts, _count_words, "key long, amount long"), "key"),
        "words",
    )
    lexicon = BroadcastTuple(spark, Lexicon.of(word_counts, hot_words, shard_words))

    num_shards = int((lexicon.value.first_shards + lexicon.value.shard_counts).max())
    route = ShuffleRoute(
        num_shards,
        lambda batch: lexicon.value.shards_of(batch),
        _serialize_counts,
        _deserialize_counts,
    )
    by_shard = route.deliver(
        map_batches(
            texts,
            partial(_emit_trigram_counts, lexicon=lexicon, route=route),
            PACKET_SCHEMA,
        )
    )
    trigrams = materialize(
        by_shard.groupBy("address").applyInArrow(_merged, PACKET_SCHEMA), "trigrams"
    )
    emit_salted_bigrams = partial(_emit_salted_bigrams, lexicon=lexicon)
    salted_bigrams = map_batches(
        trigrams, emit_salted_bigrams, "middle long, key long, amount long"
    )
    salted_bigrams = materialize(
        _sum_amounts(salted_bigrams, "middle", "key"), "bigrams"
    )

    stats = _count_smoothing_stats(trigrams, salted_bigrams, lexicon)
    unigrams = disable_broadcast(
        stats.filter("order = 1").selectExpr("key", "amount as continuations")
    )
    rare_words = map_batches(
        trigrams, partial(_emit_rare_words, lexicon=lexicon), "shard long, key long"
    )

    def pack_unigrams(rows: pa.Table) -> pa.Table:
        codes, continuations = sum_by_key(
            rows["key"].to_numpy(), rows["continuations"].to_numpy()
        )
        return pa.table(
            {
                "shard": rows["shard"][:1],
                "order": [1],
                "packet": [pack(delta_encode(codes), continuations)],
            }
        )

    def pack_salted_bigrams(rows: pa.Table) -> pa.Table:
        codes, *counts = sum_by_key(
            *(rows[name].to_numpy() for name in ("key", "continuations", "amount"))
        )
        word_id = rows["middle"][0].as_py()
        shards = lexicon.value.first_shards[word_id] + np.arange(
            lexicon.value.shard_counts[word_id]
        )
        return pa.table(
            {
                "shards": [shards],
                "packet": [
                    pack(delta_encode(codes), *counts, rows["middle"].to_numpy())
                ],
            }
        )

    rare_words = skew_join(rare_words, unigrams, ["key"]).groupBy("shard")
    rare_words = materialize(
        rare_words.applyInArrow(pack_unigrams, "shard long, order long, packet binary"),
        "unigrams",
    )
    by_word = skew_join(salted_bigrams, unigrams, ["key"]).groupBy("middle")
    bigrams = materialize(
        by_word.applyInArrow(pack_salted_bigrams, "shards array<long>, packet binary"),
        "bigrams",
    )
    replicated_bigrams = bigrams.selectExpr(
        "explode(shards) as shard", "2 as order", "packet"
    )
    counts = rare_words.union(replicated_bigrams).union(
        trigrams.selectExpr("address as shard", "3 as order", "packet")
    )
    return TrigramModel(
        counts,
        lexicon,
        BroadcastTuple(spark, _estimate_smoothing(stats, lexicon.value)),
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate the discounts for one order from the number of n-grams with each count from 1 to 4.

    The input is add-one smoothed and the result is clamped to a valid range, so that a tiny or highly
    repetitive corpus still gives a proper probability distribution.
    """
    smoothed = counts_of_counts + 1.0
    counts = np.arange(1, 4)
    estimates = (
        counts
        - (counts + 1)
        * smoothed[0]
        / (smoothed[0] + 2 * smoothed[1])
        * smoothed[1:]
        / smoothed[:-1]
    )
    return np.concatenate([[0.0], np.maximum(estimates, 0.1 * counts)])


class _NgramTable:
    """A sorted lookup table of discounted probabilities and backoff weights for one n-gram order in a shard."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, discount_by_count: np.ndarray
    ):
        # Append a sentinel that matches no key, so binary search always returns a valid index.
        self._keys = np.append(keys.view(np.uint64), np.iinfo(np.uint64).max)
        counts = np.append(counts, 1)
        starts, sizes = find_runs(self._keys >> _INDEX_BITS)
        totals = np.add.reduceat(counts, starts)
        ngram_discounts = discount_by_count[np.minimum(counts, 3)]
        self._contexts = self._keys[starts] >> _INDEX_BITS
        self._own_shares = (counts - ngram_discounts) / np.repeat(totals, sizes)
        self._lower_shares = np.add.reduceat(ngram_discounts, starts) / totals

    def interpolate(self, keys: np.ndarray, lower_probs: np.ndarray) -> np.ndarray:
        """Return n-gram probabilities interpolated with the next lower order. Unseen contexts back off fully."""
        keys = keys.view(np.uint64)
        key_idx = np.searchsorted(self._keys, keys)
        context_idx = np.searchsorted(self._contexts, keys >> _INDEX_BITS)
        discounted_probs = np.where(
            self._keys[key_idx] == keys, self._own_shares[key_idx], 0.0
        )
        return discounted_probs + lower_probs * np.where(
            self._contexts[context_idx] == keys >> _INDEX_BITS,
            self._lower_shares[context_idx],
            1.0,
        )


class _ModelShard:
    """The unigram, bigram and trigram tables for one shard's middle words, built from each order's stored columns."""

    def __init__(
        self,
        columns_by_order: dict[int, list[np.ndarray]],
        lexicon: Lexicon,
        smoothing: SmoothingParams,
    ):
        empty_columns = np.empty((4, 0), np.int64)
        rare_deltas, rare_continuations = columns_by_order.get(1, empty_columns[:2])
        replica_deltas, replica_continuations, replica_counts, salted_word = (
            columns_by_order.get(2, empty_columns)
        )
        trigrams, counts = _trigrams(columns_by_order.get(3, empty_columns))
        bigrams, bigram_counts = _bigrams(trigrams, lexicon, spread=False)
        bigrams = np.hstack([bigrams, [salted_word, replica_deltas.cumsum()]])

        self._words = np.sort(pc.unique(np.append(trigrams, bigrams)).to_numpy())
        continuations = np.append(
            smoothing.hot_continuations[lexicon.ids_of(self._words)], 0
        )
        continuations[_lookup_indices(self._words, rare_deltas.cumsum())] = (
            rare_continuations
        )
        continuations[_lookup_indices(self._words, replica_deltas.cumsum())] = (
            replica_continuations
        )
        self._unigrams = smoothing.unigram_probabilities(continuations)

        keys = _combine_keys(*_lookup_indices(self._words, bigrams))
        self._bigrams = _NgramTable(
            *sum_by_key(keys, np.append(bigram_counts, replica_counts)),
            smoothing.bigram_discounts,
        )
        middle, before, predicted = _lookup_indices(self._words, trigrams)
        self._contexts, contexts = np.unique(
            _combine_keys(middle, before), return_inverse=True
        )
        self._trigrams = _NgramTable(
            *sum_by_key(_combine_keys(contexts, predicted), counts),
            smoothing.trigram_discounts,
        )

    def units(self, trigrams: np.ndarray) -> np.ndarray:
        """Return each trigram's contribution to its text's surprisal, in fixed-point units.

        A trigram probability is the predicted word's unigram probability times a context factor. If the predicted
        word is missing from this shard, the factor does not depend on its unigram probability. A text's middle words
        are the same as its predicted words, so each unigram term is applied at the middle word, where it is available.
        """
        middle, before, predicted = _lookup_indices(self._words, trigrams)
        contexts = _lookup_indices(self._contexts, _combine_keys(middle, before))
        unigram_probs = self._unigrams[predicted]
        bigram_probs = self._bigrams.interpolate(
            _combine_keys(middle, predicted), unigram_probs
        )
        factors = (
            self._trigrams.interpolate(_combine_keys(contexts, predicted), bigram_probs)
            / unigram_probs
        )
        return np.rint(-np.log(factors * self._unigrams[middle]) / _NATS_PER_UNIT)


def _count_smoothing_stats(
    trigrams: DataFrame, salted_bigrams: DataFrame, lexicon: BroadcastTuple
) -> DataFrame:
    """Compute continuation counts by word ``key`` for ``order`` 1, and counts of counts for the higher orders."""

    def count_shard_stats(batches: Batches) -> Batches:
        for codes, counts in map(_trigrams, iter_packets(batches)):
            bigrams, continuations = _bigrams(codes, lexicon.value, spread=False)
            for order, values in enumerate(
                [bigrams[1], np.minimum(continuations, 5), np.minimum(counts, 5)], 1
            ):
                keys, amounts = np.unique(values, return_counts=True)
                yield pa.record_batch(
                    {"order": np.full(len(keys), order), "key": keys, "amount": amounts}
                )

    salted_stats = salted_bigrams.selectExpr(
        "stack(2, 1L, key, 2L, least(amount, 5))", "1L"
    )
    stats = map_batches(
        trigrams, count_shard_stats, "order long, key long, amount long"
    ).union(salted_stats)
    return materialize(_sum_amounts(stats, "order", "key"), "tallies")


def _estimate_smoothing(stats: DataFrame, lexicon: Lexicon) -> SmoothingParams:
    unigrams = stats.filter("order = 1")
    hot_continuations = np.zeros(len(lexicon.first_shards), np.int64)
    ids, continuations = _collect_totals(
        unigrams.filter(col("key").between(_BOUNDARY, len(hot_continuations) - 1))
    )
    hot_continuations[ids] = continuations

    # For each order, the number of n-grams with a count of 1, 2, 3, 4, or 5 and above.
    counts_of_counts = np.zeros((3, 5), np.int64)
    total = 0
    by_count = stats.groupBy("order", expr("if(order = 1, least(amount, 5), key)"))
    for order, count, num_rows, amount in by_count.agg(
        F.count("*"), F.sum("amount")
    ).collect():
        counts_of_counts[order - 1, count - 1] = num_rows if order == 1 else amount
        total += amount if order == 1 else 0
    discounts_by_order = [discounts(histogram[:4]) for histogram in counts_of_counts]
    backoff_mass = (
        counts_of_counts[0] @ discounts_by_order[0][[1, 2, 3, 3, 3]] / total
        if total
        else 1.0
    )
    # The vocabulary always includes end of text and the unknown word, even if neither was observed.
    return SmoothingParams(
        hot_continuations,
        total,
        backoff_mass / (max(counts_of_counts[0].sum(), 1) + 1),
        *discounts_by_order,
    )


def _sum_amounts(amounts: DataFrame, *keys: str) -> DataFrame:
    return amounts.groupBy(*keys).agg(F.sum("amount").alias("amount"))


def _collect_totals(amounts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect total ``amount`` by sorted ``key``. Keys (hot words, frequencies or shards) fit on the driver."""
    return sum_by_key(*map(np.asarray, _sum_amounts(amounts, "key").toArrow().columns))


def _to_amounts_batch(amounts_by_key: np.ndarray) -> pa.RecordBatch:
    keys = np.flatnonzero(amounts_by_key)
    return pa.record_batch({"key": keys, "amount": amounts_by_key[keys]})


def _lookup_indices(sorted_keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in ``sorted_keys``, or ``len(sorted_keys)`` if it is missing."""
    indices = np.searchsorted(sorted_keys, queries)
    return (
        np.where(
            sorted_keys.take(indices, mode="clip") == queries, indices, len(sorted_keys)
        )
        if len(sorted_keys)
        else indices
    )


def _combine_keys(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high << _INDEX_BITS | low


def _aggregate_ngrams(
    ngrams: np.ndarray, amounts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams and the total amount for each."""
    order = np.lexsort(ngrams[::-1])
    ngrams = ngrams[:, order]
    starts = np.flatnonzero(np.diff(ngrams, prepend=~ngrams[:, :1]).any(axis=0))
    return ngrams[:, starts], np.add.reduceat(amounts[order], starts)


def _to_trigram_batch(
    trigrams: np.ndarray, **extra_columns: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(dict(zip(_TRIGRAM_COLUMNS, trigrams)) | extra_columns)


def _to_trigram_array(records: pa.RecordBatch) -> np.ndarray:
    return np.stack([records[name].to_numpy() for name in _TRIGRAM_COLUMNS])


def _serialize_trigrams(
    trigrams: np.ndarray, values: np.ndarray, *extra_columns: np.ndarray
) -> bytes:
    """Serialize trigrams and one value per trigram into a packet. Extra columns keep their original order."""
    ids = np.where(trigrams.view(np.uint64) <= _ID_MASK, trigrams, _RARE)
    keys = (ids[0] << _ID_BITS | ids[1]) << _ID_BITS | ids[2]
    order = np.argsort(keys)
    keys = keys[order]
    hashes = trigrams.take(order, axis=1)[(ids == _RARE).take(order, axis=1)]
    return pack(
        delta_encode(keys >> _ID_BITS),
        keys & _ID_MASK,
        hashes,
        values[order],
        *extra_columns,
    )


def _trigrams(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    context_deltas, predicted, hashes, *extra_columns = columns
    contexts = context_deltas.cumsum()
    trigrams = np.stack([contexts >> _ID_BITS, contexts & _ID_MASK, predicted])
    trigrams[trigrams == _RARE] = hashes
    return trigrams, *extra_columns


def _serialize_counts(counts: pa.RecordBatch) -> bytes:
    return _serialize_trigrams(
        *_aggregate_ngrams(_to_trigram_array(counts), counts["amount"].to_numpy())
    )


def _deserialize_counts(columns: list[np.ndarray]) -> pa.RecordBatch:
    trigrams, amounts = _trigrams(columns)
    return _to_trigram_batch(trigrams, amount=amounts)


def _serialize_requests(requests: pa.RecordBatch) -> bytes:
    doc_ids, doc_indices = np.unique(requests["doc_id"].to_numpy(), return_inverse=True)
    return _serialize_trigrams(
        _to_trigram_array(requests), doc_indices, delta_encode(doc_ids)
    )


def _deserialize_requests(columns: list[np.ndarray]) -> pa.RecordBatch:
    trigrams, doc_indices, doc_id_deltas = _trigrams(columns)
    return _to_trigram_batch(trigrams, doc_id=doc_id_deltas.cumsum()[doc_indices])


def _serialize_scores(sums: pa.RecordBatch) -> bytes:
    doc_ids, *amounts = sum_by_key(*map(np.asarray, sums.columns))
    return pack(delta_encode(doc_ids), *amounts)


def _deserialize_scores(columns: list[np.ndarray]) -> pa.RecordBatch:
    doc_id_deltas, *amounts = columns
    return pa.record_batch([doc_id_deltas.cumsum(), *amounts], names=_SCORE_COLUMNS)


def _bigrams(
    trigrams: np.ndarray, lexicon: Lexicon, spread: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return bigrams and their continuation counts for salted middle words if ``spread``, else for unsalted ones."""
    bigrams = trigrams[::2, lexicon.is_spread(trigrams[0]) == spread]
    return _aggregate_ngrams(bigrams, np.ones(bigrams.shape[1], np.int64))


def _hash_distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct word hashes, each occurrence's index into them, and the word count of each text."""
    words = WordSpans(pc.ascii_lower(texts))
    encoded = pa.array(words.hashes().view(np.int64)).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy(), words.counts


def _count_words(batches: Batches) -> Batches:
    """Count word occurrences in each batch, plus one boundary token per text."""
    for batch in batches:
        hashes, word_indices, _ = _hash_distinct_words(batch["text"])
        amounts = np.append(np.bincount(word_indices), batch.num_rows)
        yield pa.record_batch({"key": np.append(hashes, _BOUNDARY), "amount": amounts})


def _emit_trigram_counts(
    batches: Batches, lexicon: BroadcastTuple, route: ShuffleRoute
) -> Batches:
    for batch in batches:
        trigrams, counts = lexicon.value.trigrams(batch["text"])
        yield route.send(
            _to_trigram_batch(trigrams, amount=np.ones(counts.sum(), np.int64))
        )


def _merge_partial_sums(
    parts: Iterable[Sequence[np.ndarray | pa.Array]],
) -> tuple[np.ndarray, ...]:
    """Apply ``sum_by_key`` incrementally to one or more parts, buffering only a few in memory at a time."""
    totals = []
    for chunk in chunk_by_size(parts, lambda part: len(part[0]), _RECORDS_PER_BATCH):
        totals = [sum_by_key(*map(np.concatenate, zip(*totals, *chunk)))]
    return totals[0]


def _merged(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
    totals = []
    for chunk in chunk_by_size(
        map(_trigrams, iter_packets(batches)),
        lambda part: len(part[1]),
        _RECORDS_PER_BATCH,
    ):
        totals = [_aggregate_ngrams(*map(np.hstack, zip(*totals, *chunk)))]
    yield addressed([(key[0].as_py(), _serialize_trigrams(*totals[0]))])


def _emit_salted_bigrams(batches: Batches, lexicon: BroadcastTuple) -> Batches:
    for trigrams, _ in map(_trigrams, iter_packets(batches)):
        (middle, predicted), amounts = _bigrams(trigrams, lexicon.value, spread=True)
        yield pa.record_batch({"middle": middle, "key": predicted, "amount": amounts})


def _emit_rare_words(batches: Batches, lexicon: BroadcastTuple) -> Batches:
    """Emit each shard's rare middle and predicted words, whose unigram counts the shard needs."""
    for batch in batches:
        for shard, (trigrams, _) in zip(
            batch["address"].to_pylist(), map(_trigrams, iter_packets([batch]))
        ):
            codes = trigrams[::2].ravel()
            rare_hashes = pc.unique(codes[lexicon.value.ids_of(codes) == _RARE])
            yield pa.record_batch(
                {"shard": np.full(len(rare_hashes), shard), "key": rare_hashes}
            )


def _count_requests_per_shard(batches: Batches, lexicon: BroadcastTuple) -> Batches:
    for batch in batches:
        yield _to_amounts_batch(
            np.bincount(
                lexicon.value.shards_of(
                    _to_trigram_batch(lexicon.value.trigrams(batch["text"])[0])
                )
            )
        )


def _hash_doc_ids(records: pa.RecordBatch) -> np.ndarray:
    """Hash each ``doc_id`` to 31 bits. Nearby ids share a hash, so they stay colocated and compress well."""
    return (mix64(records["doc_id"].to_numpy() >> 8) >> 33).view(np.int64)


def _assign_score_partitions(sums: pa.RecordBatch, homes: int) -> np.ndarray:
    return _hash_doc_ids(sums) * homes >> 31


def _assign_tasks(
    requests: pa.RecordBatch, lexicon: BroadcastTuple, first_tasks: np.ndarray
) -> np.ndarray:
    """Assign each trigram to a replica of its shard, chosen by ``doc_id`` alone so it is stable across passes."""
    shards = lexicon.value.shards_of(requests)
    return first_tasks[shards] + (
        _hash_doc_ids(requests) * np.diff(first_tasks)[shards] >> 31
    )


def _emit_score_requests(
    batches: Batches,
    lexicon: BroadcastTuple,
    route: ShuffleRoute,
    turn: int,
    passes: int,
) -> Batches:
    for batch in batches:
        trigrams, counts = lexicon.value.trigrams(batch["text"])
        requests = _to_trigram_batch(
            trigrams, doc_id=np.repeat(batch["doc_id"].to_numpy(), counts)
        )
        yield route.send(
            requests.filter(route.destination_of(requests) % passes == turn)
        )


def _score_requests(
    requests: pa.Table,
    counts: pa.Table,
    lexicon: Lexicon,
    smoothing: SmoothingParams,
    route: ShuffleRoute,
) -> pa.Table:
    """Score requests against one shard's counts and return packets of partial surprisal sums per document."""
    shard = _ModelShard(
        dict(zip(counts["order"].to_pylist(), iter_packets(counts.to_batches()))),
        lexicon,
        smoothing,
    )

    def score_packet(
        trigrams: np.ndarray, doc_indices: np.ndarray, doc_id_deltas: np.ndarray
    ) -> pa.RecordBatch:
        units = np.bincount(doc_indices, shard.units(trigrams)).astype(np.int64)
        return _deserialize_scores([doc_id_deltas, np.bincount(doc_indices), units])

    sums = (
        score_packet(*_trigrams(columns))
        for columns in iter_packets(requests.to_batches())
    )
    packet_batches = (
        route.send(pa.concat_batches(chunk))
        for chunk in chunk_by_size(sums, len, _RECORDS_PER_BATCH)
    )
    return pa.Table.from_batches([addressed([]), *packet_batches])


def _sum_document_scores(batches: Batches) -> Batches:
    partial_sums = (
        _deserialize_scores(columns).columns for columns in iter_packets(batches)
    )
    yield pa.record_batch(list(_merge_partial_sums(partial_sums)), names=_SCORE_COLUMNS)
