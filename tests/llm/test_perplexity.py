import random
from collections import Counter, defaultdict
from math import exp, log

import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from reeltally.llm import queries
from reeltally.llm.kneser_ney import train_trigram_model
from reeltally.llm.perplexity import classify_by_perplexity
from reeltally.llm.words import WordSpans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    assign_random_ids,
)

BOUNDARY = b""


def extract_trigrams(text: str | None) -> list[tuple]:
    words = [BOUNDARY, BOUNDARY, *(text or "").encode().lower().split(), BOUNDARY]
    return list(zip(words, words[1:], words[2:]))


class ReferenceModel:
    """Recursive reference implementation of Kneser-Ney smoothing, using dictionaries of unhashed words."""

    def __init__(self, texts):
        self.following = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            trigram for text in texts for trigram in extract_trigrams(text)
        )
        self.words = {trigram[-1] for trigram in counts} | {BOUNDARY, b"<unknown>"}
        for context_length in (2, 1, 0):
            n = Counter([*counts.values(), 1, 2, 3, 4])
            estimates = {
                k: k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                for k in (1, 2, 3)
            }
            self.discounts[context_length] = [
                0,
                *(max(estimates[k], 0.1 * k) for k in estimates),
            ]
            for ngram, count in counts.items():
                self.following[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def probability(self, context: tuple, word: bytes) -> float:
        backoff_prob = (
            self.probability(context[1:], word) if context else 1 / len(self.words)
        )
        if not (counts := self.following.get(context)):
            return backoff_prob
        discounts = {
            next_word: self.discounts[len(context)][min(count, 3)]
            for next_word, count in counts.items()
        }
        return (
            counts.get(word, 0)
            - discounts.get(word, 0)
            + sum(discounts.values()) * backoff_prob
        ) / sum(counts.values())

    def surprisal(self, text: str | None) -> float:
        return -sum(
            log(self.probability(trigram[:2], trigram[2]))
            for trigram in extract_trigrams(text)
        )


@pytest.fixture(scope="module")
def trusted():
    rng = random.Random(2)
    return [
        *(generate_text(rng, rng.randrange(60)) for _ in range(220)),
        None,
        "KA lo mi",
        "KA lo mi",
        "ka " * 300,
    ]


@pytest.fixture(scope="module")
def plain(trusted):
    return ReferenceModel(trusted)


@pytest.fixture(scope="module")
def model(cramped, relayed, trusted):
    return train_trigram_model(
        create_documents_df(cramped, enumerate(trusted)), shard_words=100
    )


@pytest.mark.parametrize(
    "context", [(BOUNDARY, BOUNDARY), (b"ka", b"lo"), (b"new", b"ka"), (b"ka", b"new")]
)
def test_conditional_probabilities_sum_to_one(plain, context):
    assert sum(
        plain.probability(context, word) for word in plain.words
    ) == pytest.approx(1)


def test_sharded_scoring_matches_reference_model(cramped, model, plain, trusted):
    assert (
        model.lexicon.value.shard_counts[1:3].min() > 1
    ), "the boundary and the commonest word are spread"
    rng = random.Random(3)
    texts = assign_random_ids(
        [*EDGE_CASE_TEXTS, *trusted[:5], *(generate_text(rng, 40) for _ in range(60))]
    )
    actual = collect_by_id(
        model.surprisals(create_documents_df(cramped, texts), task_words=50),
        "n_predictions",
        "surprisal",
    )
    assert actual == {
        doc_id: (len(extract_trigrams(text)), pytest.approx(plain.surprisal(text)))
        for doc_id, text in texts.items()
    }


def test_words_with_colliding_short_hashes_keep_separate_counts(spark):
    words = [f"w{i}" for i in range(8000)]
    words_by_bucket = defaultdict(list)
    for word, bucket in zip(words, WordSpans(pa.array(words)).hashes() % (2**21 - 2)):
        words_by_bucket[bucket].append(word)
    (common, rare), (known, unknown), *_ = (
        colliding for colliding in words_by_bucket.values() if len(colliding) == 2
    )
    training_texts = [*[f"ka {common} lo"] * 5, f"mi {rare}", f"ka {known} {known}"]
    texts = dict(enumerate(f"ka {word} lo" for word in (common, rare, known, unknown)))
    model = train_trigram_model(create_documents_df(spark, enumerate(training_texts)))
    reference = ReferenceModel(training_texts)
    actual = collect_by_id(
        model.surprisals(create_documents_df(spark, texts)), "surprisal"
    )
    assert actual == {
        doc_id: pytest.approx(reference.surprisal(text))
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize("hot_words", [0, 20])
def test_non_broadcast_words_are_scored_exactly(cramped, plain, trusted, hot_words):
    model = train_trigram_model(
        create_documents_df(cramped, enumerate(trusted)),
        shard_words=100,
        hot_words=hot_words,
    )
    assert len(model.lexicon.value.hashes) <= hot_words < len(plain.words)
    rng = random.Random(4)
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *trusted[:5],
            *(f"{generate_text(rng, 30)} new ka" for _ in range(30)),
        ]
    )
    actual = collect_by_id(
        model.surprisals(create_documents_df(cramped, texts), task_words=50),
        "surprisal",
    )
    assert actual == {
        doc_id: pytest.approx(plain.surprisal(text)) for doc_id, text in texts.items()
    }


def test_quantiles_are_per_language_and_ties_get_same_classification(
    cramped, model, plain
):
    rows = [
        (0, "ka ka ka", "en"),
        (1, "vo ti sä", "en"),
        (2, "xx yy zz", "en"),
        (3, "", "en"),
        (4, None, "de"),
        (5, "xx yy zz", "de"),
        (6, "xx yy zz", "de"),
        (7, "xx yy zz", None),
        (8, "ka ka ka", None),
    ]
    classified_df = classify_by_perplexity(
        create_documents_df(cramped, rows), model, keep_quantile=0.5
    )
    assert collect_by_id(classified_df, "quantile", "bucket", "kept") == {
        0: (0, "head", True),
        1: (1 / 3, "middle", True),
        2: (2 / 3, "tail", False),
        3: (None, None, False),
        4: (None, None, False),
        5: (0, "head", True),
        6: (0, "head", True),
        7: (0.5, "middle", False),
        8: (0, "head", True),
    }
    assert collect_by_id(classified_df, "perplexity")[1] == pytest.approx(
        exp(plain.surprisal("vo ti sä") / 4)
    )


def test_empty_training_set_gives_uniform_distribution_over_two_tokens(spark):
    model = train_trigram_model(create_documents_df(spark, []))
    assert collect_by_id(
        model.surprisals(create_documents_df(spark, {1: "a b"})), "surprisal"
    ) == {1: pytest.approx(3 * log(2))}


def test_held_out_rejection_rate_is_much_higher_for_low_quality_text(
    spark, sample_data
):
    data_dir = str(sample_data / "sf0.1")
    held_out_df = queries.perplexity_quality(spark, data_dir).filter("held_out")
    by_quality = held_out_df.join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    ).groupBy("quality")
    rejection_rates = dict(by_quality.agg(expr("avg(int(not kept))")).collect())
    assert rejection_rates[1] < 0.06 and rejection_rates[0] > 0.5
