import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.llm import queries
from reeltally.llm.segments import GumbelTail, find_maximal_segments
from reeltally.llm.toxicity import (
    _deduplicate_examples,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
)

# Synthetic insults: a single word, and a set of words that share a stem.
INSULTS = ["Blorg!", "blorg", *(f"zarg{suffix}" for suffix in "abcdefghijkl")]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by brute force: take the top-scoring one (shortest on ties) and recurse on both sides."""
    spans = [
        (sum(scores[a:b]), a - b, a, b)
        for a in range(start, end)
        for b in range(a + 1, end + 1)
    ]
    score, _, a, b = max(spans, default=(0,) * 4)
    return (
        [
            *reference_segments(scores, start, a),
            (a, b, score),
            *reference_segments(scores, b, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_single_pass_finds_all_maximal_segments(scores):
    positive_scores = [
        (position, score) for position, score in enumerate(scores) if score > 0
    ]
    assert find_maximal_segments(positive_scores, background=-2) == reference_segments(
        scores, 0, len(scores)
    )


def test_significance_decreases_with_text_length_and_increases_with_more_segments():
    tail = GumbelTail(rate=0.01, decay=1.0)
    assert tail.p_value(9, 100) < tail.p_value(9, 100_000) < 1
    assert (
        0
        == tail.evidence([], 100)
        < tail.evidence([9], 100)
        < tail.evidence([9, 8], 100)
    )
    assert tail.evidence([5000] * 300, 10**9) > 5000 and tail.p_value(0.1, 10**9) == 1


@pytest.fixture(scope="module")
def model(cramped):
    rng = random.Random(6)

    def generate_toxic_text() -> str:
        return " ".join(
            f"{generate_text(rng, 25)} {insult}" for insult in rng.sample(INSULTS, 3)
        )

    duplicated_text = f"{generate_toxic_text()} harmless"
    examples = [(generate_text(rng, 80), 0) for _ in range(300)] + [
        (generate_toxic_text(), 1) for _ in range(40)
    ]
    examples += [(f"{duplicated_text} {i}", 1) for i in range(30)] + [
        (None, 1),
        ("", 0),
        ("blorg", None),
    ]
    labels = [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)]
    documents_df = create_documents_df(
        cramped, {doc_id: text for doc_id, (text, _) in enumerate(examples)}
    )
    return train_toxicity_model(
        documents_df, cramped.createDataFrame(labels, "doc_id long, toxic int")
    )


def test_model_learns_words_and_stems_but_not_words_from_duplicated_text(model):
    assert set(model.terms) == {"blorg ", "zarg"} and model.background < 0


def test_only_verified_near_duplicates_are_dropped_from_examples(cramped):
    def make_numbered_words(stem: str, length: int) -> str:
        return " ".join(f"{stem}{i}" for i in range(length))

    texts = {
        doc_id: f"{make_numbered_words('licence', 60)} {make_numbered_words(f'own{doc_id}x', 15)}"
        for doc_id in range(20)
    }
    # Documents 21-24 share 80, 79, 100 and 100 of document 20's 100 shingles. Document 24 has a different label.
    texts |= {
        20: make_numbered_words("w", 104),
        21: make_numbered_words("w", 84),
        22: make_numbered_words("w", 83),
        23: make_numbered_words("w", 104),
    }
    texts |= {
        24: make_numbered_words("w", 104),
        25: "ka lo",
        26: "lo ka",
        27: None,
        28: " ",
    }
    labels_df = cramped.createDataFrame(
        [(doc_id, doc_id == 24) for doc_id in texts], "doc_id long, label boolean"
    )
    for excluded_id, duplicate_ids in ((22, {21, 23, 28}), (21, {23, 28})):
        documents_df = create_documents_df(cramped, texts).filter(
            f"doc_id != {excluded_id}"
        )
        assert set(
            collect_by_id(_deduplicate_examples(documents_df, labels_df), "label")
        ) == set(texts) - duplicate_ids - {excluded_id}


def test_finds_all_toxic_passages_in_long_text(cramped, model):
    filler = generate_text(random.Random(7), 20_000)
    texts = {1: f"{filler} BLORG, ka zargz {filler} (zarga zargb)", 2: filler} | dict(
        enumerate(EDGE_CASE_TEXTS, 3)
    )
    documents_df = create_documents_df(cramped, texts)
    scores = collect_by_id(score_toxicity(documents_df, model), "score", "passages")
    assert [passage[:2] for passage in scores[1][1]] == [
        (20_000, 20_003),
        (40_003, 40_005),
    ]
    assert scores.pop(1)[0] > 0.99
    assert all(
        0 < score < 0.5 and passages == [] for score, passages in scores.values()
    )
    assert collect_by_id(drop_toxic(documents_df, model), "text") == {
        doc_id: texts[doc_id] for doc_id in scores
    }


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_model_trained_without_both_classes_drops_nothing(spark, labels):
    documents_df = create_documents_df(spark, {1: "blorg blorg", 2: None})
    model = train_toxicity_model(
        documents_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(documents_df, model).count() == 2


def test_classifies_held_out_documents_accurately(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    # About half of the low-quality documents labelled toxic no longer contain an insult, so measure recall on good text.
    accuracy, recall, false_positive_rate = (
        scores_df.join(queries.read(spark, data_dir, "labels"), "doc_id")
        .selectExpr(
            "avg(int(predicted = toxic))",
            "avg(predicted) filter (where toxic = 1 and quality = 1)",
            "avg(predicted) filter (where toxic = 0)",
        )
        .first()
    )
    assert accuracy > 0.98 and recall > 0.98 and false_positive_rate < 0.01
