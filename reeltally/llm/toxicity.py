"""Detect toxic passages in documents of any length.

A *term* is a word or stem that is much more frequent in toxic examples than in clean ones. Its score is its log-odds
under a Dirichlet prior (Monroe et al., "Fightin' Words", 2008); all other tokens get a slightly negative background
score. A single scan finds all maximal-scoring segments of a text. An extreme-value distribution fitted on the clean
examples gives each segment a p-value for the text's length, and these are combined into the document score.

Tokens are lowercased runs of letters and numbers. Scores depend only on the text.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import exp, log, tanh

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    desc,
    explode,
    first,
    least,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from reeltally.llm.arrays import lengths_to_offsets, find_runs, mix64
from reeltally.llm.batches import Batches, map_batches, apply_batch_udf
from reeltally.llm.documents import (
    to_binary_labels,
    disable_broadcast,
    join_labels,
    text_or_empty,
)
from reeltally.llm.segments import GumbelTail, Segment, find_maximal_segments
from reeltally.llm.stages import materialize
from reeltally.llm.words import WordSpans
from reeltally.toolkit.keyed import build_bloom_filter, skew_join
from reeltally.toolkit.scratch import short_lived_scratch

# Terms match tokens by prefix. This marker is appended to each token, so a term ending in it matches a whole word.
_END_OF_WORD = " "
_SHORTEST_STEM, _LONGEST_STEM = 3, 10

# Minimum log-likelihood gain for a term, in nats. About one stem in 50,000 reaches it by chance.
_TERM_PENALTY = 9.0

# Weight, in observed segments, of the prior that the tail's decay is 1, its exact value for independent tokens.
_DECAY_PRIOR = 10

# Shingle size in words, and the minimum Jaccard similarity of shingle sets for texts to be near-duplicates.
_SHINGLE_WORDS, _NEAR_COPY = 5, 0.8

# MinHash LSH parameters for candidate generation. About one in 5,000 pairs at the similarity threshold is missed.
_BANDS, _BAND_HASHES = 16, 4

_SEGMENT_FIELDS = "start: int, end: int, score: double"
_SCAN_SCHEMA = f"struct<n: long, all: array<struct<{_SEGMENT_FIELDS}>>>"
_SCORE_SCHEMA = f"struct<score: double, evidence: double, passages: array<struct<{_SEGMENT_FIELDS}, p_value: double>>>"


@dataclass(frozen=True)
class ToxicityModel:
    """Score tokens with ``terms`` and ``background``, and flag a text whose evidence reaches ``threshold`` as toxic."""

    terms: dict[str, float]
    background: float
    tail: GumbelTail = GumbelTail(rate=0.01, decay=1.0)
    threshold: float = log(100)
    significance: float = 0.05

    def verdict(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score``, its ``evidence`` in nats, and its significant ``passages``."""
        return apply_batch_udf(self._verdicts, _SCORE_SCHEMA, make_valid_utf8(text))

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield the token count and all maximal-scoring segments of each text."""
        vocabulary, token_ids, token_counts = _tokenize(texts)
        scores = self._scores(vocabulary)[token_ids]
        hits = np.flatnonzero(scores)
        offsets = lengths_to_offsets(token_counts)
        for offset, count, text_hits in zip(
            offsets,
            token_counts.tolist(),
            np.split(hits, np.searchsorted(hits, offsets[1:-1])),
        ):
            yield count, find_maximal_segments(
                zip((text_hits - offset).tolist(), scores[text_hits].tolist()),
                self.background,
            )

    def _scores(self, words: pa.Array) -> np.ndarray:
        """Return the log-odds of the term that prefixes each word, or 0 if there is none. Terms are prefix-free."""
        terms = pa.array(list(self.terms), pa.string())
        weights = np.array([*self.terms.values(), 0.0])
        stem_lengths = {
            len(term) for term in self.terms if not term.endswith(_END_OF_WORD)
        }
        prefixes = [
            words,
            *(pc.utf8_slice_codeunits(words, 0, length) for length in stem_lengths),
        ]
        return sum(
            weights[pc.index_in(prefix, terms).fill_null(-1).to_numpy()]
            for prefix in prefixes
        )

    def _verdicts(self, texts: pa.Array) -> list[tuple]:
        return [
            self._verdict(length, segments) for length, segments in self.segments(texts)
        ]

    def _verdict(self, length: int, segments: list[Segment]) -> tuple:
        candidates = [
            (*segment, self.tail.p_value(segment.score, length)) for segment in segments
        ]
        passages = [
            passage for passage in candidates if passage[-1] <= self.significance
        ]
        top_scores = sorted((segment.score for segment in segments), reverse=True)[
            : max(len(passages), 1)
        ]
        evidence = self.tail.evidence(top_scores, length)
        return _sigmoid(evidence - self.threshold), evidence, passages


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    prior_tokens: float = 1.0,
    min_log_odds: float = 2.5,
    max_terms: int = 200_000,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``, excluding near-duplicates.

    A document is dropped only if it is a verified near-duplicate of an earlier one with the same label, meaning
    that their five-word shingles have a Jaccard similarity of at least 0.8.

    The prior adds ``prior_tokens`` pseudocounts to each term, split between the classes in proportion to their
    token totals. Terms with log-odds below ``min_log_odds`` are treated as background. Only the ``max_terms``
    candidates with the highest gain are considered, which bounds the model size. If either class has no examples,
    the model has no terms and flags nothing as toxic.
    """
    with short_lived_scratch(documents.sparkSession):
        examples = join_labels(
            documents,
            _deduplicate_examples(documents, to_binary_labels(labels, "toxic")),
        )
        examples = examples.select(make_valid_utf8("text").alias("text"), "label")
        model = _fit_term_weights(examples, prior_tokens, min_log_odds, max_terms)
        return _calibrate(model, examples) if model.terms else model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's ``doc_id``, its probability of being toxic in ``score``, and its significant ``passages``.

    A passage has the token positions ``start`` and ``end``, its summed log-odds in ``score``, and a ``p_value``.
    Null and empty texts score the same as any text with no matching term, which is below 0.5. Each input row
    produces one output row, even if its id is null or duplicated. Other columns are ignored.
    """
    scored = documents.select("doc_id", model.verdict("text").alias("verdict"))
    return scored.select("doc_id", "verdict.score", "verdict.passages")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, max_score: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``max_score``, unchanged and without a shuffle. See ``score_toxicity``."""
    return documents.filter(model.verdict("text")["score"] < max_score)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary with end-of-word markers, each token's index into it, and the token count per text."""
    parts = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM\pN]+")
    is_token = pc.not_equal(parts.flatten(), "")
    encoded = parts.flatten().filter(is_token).dictionary_encode()
    token_counts = np.bincount(
        pc.list_parent_indices(parts).filter(is_token).to_numpy(), minlength=len(texts)
    )
    return (
        pc.binary_join_element_wise(encoded.dictionary, "", _END_OF_WORD),
        encoded.indices.to_numpy(),
        token_counts,
    )


def _deduplicate_examples(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop verified near-duplicates, which would make every rare word in a heavily duplicated text look toxic."""
    examples = join_labels(documents, labels).withColumn(
        "digest", unhex(sha2(text_or_empty(), 256))
    )
    sketches = examples.withColumn(
        "bands", apply_batch_udf(_compute_lsh_bands, "array<long>", "text")
    ).groupBy("label", "digest")
    sketches = materialize(
        sketches.agg(F.min("doc_id").alias("doc_id"), first("bands").alias("bands")),
        "sketches",
    )
    pairs = materialize(_find_duplicate_candidates(sketches), "pairs")

    candidate_digests = pairs.selectExpr("explode(array(digest, original)) as digest")
    texts = examples.filter(build_bloom_filter(candidate_digests, ["digest"])).select(
        "digest", "text"
    )
    texts = disable_broadcast(materialize(texts.dropDuplicates(["digest"]), "texts"))
    pairs = skew_join(
        skew_join(pairs, texts, ["digest"]),
        texts.toDF("original", "original_text"),
        ["original"],
    )
    duplicates = pairs.filter(
        apply_batch_udf(_jaccard_similarities, "double", array("text", "original_text"))
        >= _NEAR_COPY
    )
    deduplicated = sketches.join(duplicates, ["label", "digest"], "left_anti")
    return materialize(deduplicated.select("doc_id", "label").distinct(), "examples")


def _find_duplicate_candidates(sketches: DataFrame) -> DataFrame:
    """Pair each text with the first text (``original``) in each of its LSH buckets, avoiding a quadratic self-join."""
    members = sketches.select(
        "label", struct("doc_id", "digest").alias("own"), explode("bands").alias("band")
    )
    buckets = members.groupBy("label", "band").agg(
        F.min("own").alias("first"), F.count("*").alias("size")
    )
    pairs = skew_join(members, buckets.filter("size > 1"), ["label", "band"]).filter(
        "own != first"
    )
    return pairs.selectExpr(
        "label", "own.digest as digest", "first.digest as original"
    ).distinct()


def _hash_shingles(texts: pa.Array) -> list[np.ndarray]:
    """Return the word shingle hashes of each text. A text shorter than one shingle is treated as a single shingle."""

    def combine_word_hashes(word_hashes: np.ndarray) -> np.ndarray:
        shingles = np.zeros(max(len(word_hashes) - _SHINGLE_WORDS + 1, 1), np.uint64)
        for offset in range(min(len(word_hashes), _SHINGLE_WORDS)):
            shingles = mix64(shingles + word_hashes[offset : offset + len(shingles)])
        return shingles

    words = WordSpans(texts)
    return [
        combine_word_hashes(word_hashes)
        for word_hashes in np.split(
            words.hashes(), lengths_to_offsets(words.counts)[1:]
        )[:-1]
    ]


def _compute_lsh_bands(texts: pa.Array) -> list[list[int]]:
    shingles = _hash_shingles(texts)
    hashes = np.concatenate(shingles)
    starts = lengths_to_offsets([len(text_shingles) for text_shingles in shingles])[:-1]
    multipliers = mix64(np.arange(_BANDS * _BAND_HASHES)) | 1
    signatures = np.stack(
        [
            np.minimum.reduceat(hashes * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return (
        mix64(signatures)
        .reshape(-1, _BANDS, _BAND_HASHES)
        .sum(axis=2)
        .view(np.int64)
        .tolist()
    )


def _jaccard_similarities(pairs: pa.Array) -> list[float]:
    """Return the Jaccard similarity of the full shingle sets for each pair of texts."""
    shingle_sets = [
        sorted_hashes[find_runs(sorted_hashes)[0]]
        for sorted_hashes in map(np.sort, _hash_shingles(pairs.flatten()))
    ]
    overlaps = [
        len(np.intersect1d(left, right, assume_unique=True))
        for left, right in zip(shingle_sets[::2], shingle_sets[1::2])
    ]
    return [
        overlap / (len(left) + len(right) - overlap)
        for overlap, left, right in zip(overlaps, shingle_sets[::2], shingle_sets[1::2])
    ]


def _count_tokens_by_class(batches: Batches) -> Batches:
    """Yield each token's document frequency in the toxic and clean examples of each batch."""
    for batch in batches:
        vocabulary, token_ids, token_counts = _tokenize(batch["text"])
        doc_token_keys = np.sort(
            np.repeat(np.arange(len(token_counts)), token_counts) << 32 | token_ids
        )
        doc_token_keys = doc_token_keys[find_runs(doc_token_keys)[0]]
        is_toxic = np.asarray(batch["label"])[doc_token_keys >> 32]
        toxic_counts, clean_counts = (
            np.bincount(doc_token_keys[mask] & 0xFFFFFFFF, minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            {"term": vocabulary, "toxic": toxic_counts, "clean": clean_counts}
        )


def _fit_term_weights(
    examples: DataFrame, prior_tokens: float, min_log_odds: float, max_terms: int
) -> ToxicityModel:
    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    word_counts = map_batches(
        examples, _count_tokens_by_class, "term string, toxic long, clean long"
    )
    word_counts = materialize(word_counts.groupBy("term").agg(*sum_exprs), "words")
    total_toxic, total_clean = word_counts.agg(*sum_exprs).first()
    if not total_toxic or not total_clean:
        return ToxicityModel({}, 0.0)

    stems = [
        F.left("term", lit(length))
        for length in range(_SHORTEST_STEM, _LONGEST_STEM + 1)
    ]
    terms = (
        word_counts.withColumn("term", explode(array_distinct(array("term", *stems))))
        .groupBy("term")
        .agg(*sum_exprs)
    )
    base_rate = total_toxic / (total_toxic + total_clean)
    toxic_rate = (col("toxic") + prior_tokens * base_rate) / (
        col("toxic") + col("clean") + prior_tokens
    )
    toxic_log_ratio = F.log(toxic_rate / base_rate)
    clean_log_ratio = F.log((1 - toxic_rate) / (1 - base_rate))
    terms = terms.withColumns(
        {
            "log_odds": toxic_log_ratio - clean_log_ratio,
            "gain": col("toxic") * toxic_log_ratio
            + col("clean") * clean_log_ratio
            - _TERM_PENALTY,
        }
    )
    candidates = terms.filter((col("gain") > 0) & (col("log_odds") >= min_log_odds))
    selected = _select_prefix_free_terms(
        candidates.orderBy(desc("gain"), "term").limit(max_terms).collect()
    )

    toxic_background = 1 - sum(row.toxic for row in selected) / (total_toxic + 1)
    clean_background = 1 - sum(row.clean for row in selected) / (total_clean + 1)
    return ToxicityModel(
        {row.term: row.log_odds for row in selected},
        min(log(toxic_background / clean_background), 0.0),
    )


def _select_prefix_free_terms(candidates: list) -> list:
    """Select the prefix-free terms with the highest total gain. A stem must exceed the gain of the terms it replaces."""
    candidate_terms = {candidate.term for candidate in candidates}
    selected_by_prefix = defaultdict(list)
    for candidate in sorted(candidates, key=lambda row: -len(row.term)):
        descendants = selected_by_prefix.pop(candidate.term, [])
        best = (
            [candidate]
            if candidate.gain > sum(row.gain for row in descendants)
            else descendants
        )
        stems = (
            candidate.term[:length]
            for length in range(min(len(candidate.term) - 1, _LONGEST_STEM), 0, -1)
        )
        selected_by_prefix[
            next((stem for stem in stems if stem in candidate_terms), "")
        ] += best
    return selected_by_prefix[""]


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit the Gumbel tail on the clean examples' segments, then fit the threshold on the evidence of both classes."""
    scan = apply_batch_udf(
        lambda texts: list(model.segments(texts)), _SCAN_SCHEMA, "text"
    )
    scans = materialize(examples.select("label", scan.alias("scan")), "segments")

    # Every segment scores at least the minimum term weight, and the excess over it decays exponentially.
    min_weight = min(model.terms.values())
    num_tokens, num_segments, total_excess = (
        scans.filter("not label")
        .selectExpr(
            "sum(scan.n)",
            "sum(size(scan.all))",
            f"double(sum(cast(aggregate(scan.all, 0d, (total, each) -> total + each.score - {min_weight}) as decimal(28, 6))))",
        )
        .first()
    )
    decay = min((num_segments + _DECAY_PRIOR) / (total_excess + _DECAY_PRIOR), 1.0)
    fitted = replace(
        model,
        tail=GumbelTail(
            (num_segments + 1) / num_tokens * exp(decay * min_weight), decay
        ),
    )

    def compute_evidence(scan_batch: pa.Array) -> list[float]:
        return [
            fitted._verdict(row["n"], [Segment(**fields) for fields in row["all"]])[1]
            for row in scan_batch.to_pylist()
        ]

    binned_evidence = F.round(
        least(apply_batch_udf(compute_evidence, "double", "scan"), lit(100.0)), 2
    )
    histogram = (
        scans.select(binned_evidence.alias("evidence"), "label")
        .groupBy("evidence", "label")
        .count()
        .collect()
    )
    return replace(
        fitted, threshold=_fit_threshold(sorted(map(tuple, histogram)), model.threshold)
    )


def _fit_threshold(histogram: list[tuple[float, bool, int]], default: float) -> float:
    """Find the positive maximum-likelihood threshold. One pseudo-example on each side of ``default`` regularizes it."""
    histogram = [*histogram, (0.0, False, 1), (2 * default, True, 1)]
    low, high = 0.1, 100.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        gradient = sum(
            count * (_sigmoid(evidence - mid) - is_toxic)
            for evidence, is_toxic, count in histogram
        )
        low, high = (mid, high) if gradient > 0 else (low, mid)
    return low


def _sigmoid(log_odds: float) -> float:
    return (1 + tanh(log_odds / 2)) / 2
