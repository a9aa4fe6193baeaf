"""Tests for task retries after executor loss, where the retried task may receive its rows in a different order.

Some shuffle readers will already have consumed the first attempt's output, while the rest read the second's.
"""

import random
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from reeltally.llm.kneser_ney import train_trigram_model
from reeltally.llm.packets import ShuffleRoute
from reeltally.llm.simhash import find_near_duplicate_edges
from reeltally.llm.suffix_trees import SuffixTreeSearch
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def corpus(cramped) -> DataFrame:
    rng = random.Random(15)
    passages = [generate_text(rng, 8) for _ in range(12)]
    texts = {
        300 * i: f"{generate_text(rng, 5)} {rng.choice(passages)}" for i in range(80)
    }
    return create_documents_df(cramped, texts, partitions=1)


def run_with_and_without_retry(
    job: Callable[[DataFrame], DataFrame], input_df: DataFrame
) -> list[list]:
    """Return the job's rows from a normal run and a simulated retry in which only odd addresses get new packets."""
    original_deliver = ShuffleRoute.deliver
    first_attempts = []
    results = []

    def record_and_deliver(route: ShuffleRoute, packets_df: DataFrame) -> DataFrame:
        first_attempts.append(
            packets_df.sparkSession.createDataFrame(packets_df.toArrow())
        )
        return original_deliver(route, first_attempts[-1])

    def deliver_mixed_attempts(route: ShuffleRoute, packets_df: DataFrame) -> DataFrame:
        return original_deliver(
            route,
            first_attempts.pop(0)
            .filter("address % 2 = 0")
            .union(packets_df.filter("address % 2 != 0")),
        )

    for attempt, deliver_fn in enumerate((record_and_deliver, deliver_mixed_attempts)):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(
                DataFrame,
                "delivered_by",
                lambda packets_df, route: deliver_fn(route, packets_df),
                raising=False,
            )
            # The ShuffleRoute class is serialized to tasks, so the patched method must not capture a DataFrame.
            patch.setattr(
                ShuffleRoute,
                "deliver",
                lambda route, packets_df: packets_df.delivered_by(route),
            )
            results.append(
                collect_sorted(
                    job(input_df.sortWithinPartitions(xxhash64("doc_id", lit(attempt))))
                )
            )
    return results


def test_retry_does_not_lose_repeated_passages(corpus, monkeypatch):
    search = SuffixTreeSearch(depth=4, group_leaves=200, exact=True)
    # Groups are computed before any leaves are shuffled, so all attempts share them.
    groups = search.groups(corpus)
    monkeypatch.setattr(SuffixTreeSearch, "groups", lambda *_: groups)
    baseline, retried = run_with_and_without_retry(
        search.repeats, corpus.withColumn("start", lit(0))
    )
    assert baseline and retried == baseline


def test_retry_does_not_lose_or_double_count_surprisals(corpus):
    model = train_trigram_model(corpus, shard_words=200)
    baseline, retried = run_with_and_without_retry(
        lambda df: model.surprisals(df, passes=1), corpus
    )
    assert len(baseline) == 80 and retried == baseline


def test_edges_are_materialized_before_shuffle(cramped):
    fingerprints_df = cramped.range(40).selectExpr("id as node", "id as fingerprint")
    edges_df = find_near_duplicate_edges(fingerprints_df, max_distance=2, block_size=8)
    assert edges_df.count() >= 39 and all(
        "/links-" in path for path in edges_df.inputFiles()
    )
