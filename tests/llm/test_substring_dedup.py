import random
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from reeltally.llm import queries, sql
from reeltally.llm.substring_dedup import drop_repeated_passages, find_repeated_spans
from reeltally.llm.suffix_trees import SuffixTreeSearch, find_maximal_repeats
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    assign_random_ids,
)
from tests.support import assert_same_rows, connect_duckdb


def reference_spans(
    texts: dict[int, str | None], length: int
) -> dict[int, list[tuple]]:
    seen, spans = set(), {}
    for doc_id in sorted(texts):
        words = (texts[doc_id] or "").encode().split()
        windows = [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]
        covered = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(length)
        }
        seen.update(windows)
        runs = [
            list(run)
            for is_covered, run in groupby(range(len(words)), covered.__contains__)
            if is_covered
        ]
        if runs:
            spans[doc_id] = [(run[0], run[-1] + 1) for run in runs]
    return spans


@pytest.mark.parametrize(
    "length, tree_bytes", [(2, 20_000), (5, 10**8), (13, 20_000), (70, 100_000)]
)
def test_suffix_tree_search_matches_brute_force_comparison(
    cramped, relayed, length, tree_bytes
):
    rng = random.Random(length)
    source_words = generate_text(rng, 400).split()

    def generate_text_with_excerpts() -> str:
        starts = rng.sample(range(300), 3)
        excerpts = (
            source_words[start : start + length + rng.choice([-1, 0, 1, 9])]
            for start in starts
        )
        return "\n".join(
            f"{rng.choice([' ', '\t ']).join(words)} {generate_text(rng, rng.randrange(3))}"
            for words in excerpts
        )

    # With a two-word vocabulary, nearly every window differs from some other window in only one position.
    low_entropy_texts = [" ".join(rng.choices(["a", "A"], k=120)) for _ in range(20)]
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *(generate_text_with_excerpts() for _ in range(50)),
            *low_entropy_texts,
            *["same " * 90] * 40,
        ]
    )
    spans_df = find_repeated_spans(
        create_documents_df(cramped, texts), length, tree_bytes
    )
    assert collect_by_id(spans_df, "spans") == reference_spans(texts, length)


def test_keeps_first_occurrence_and_preserves_remaining_whitespace(spark):
    texts = {
        3: " a b c  a b c\n",
        5: "x\ty\na b\nc  z\n\nend",
        7: "b c a b c",
        8: "keep a b c",
        9: None,
    }
    deduplicated_df = drop_repeated_passages(
        create_documents_df(spark, texts), min_words=3
    )
    assert collect_by_id(deduplicated_df, "text", "n_chars", "n_removed") == {
        3: (texts[3], 14, 0),
        5: ("x\ty\nz\n\nend", 10, 3),
        7: ("", 0, 5),
        8: ("keep", 4, 3),
        9: (None, None, 0),
    }


def test_prefixes_are_extended_until_groups_fit_size_limit(spark):
    rng = random.Random(12)
    texts = {
        doc_id: " ".join(str(rng.random()) for _ in range(1012))
        for doc_id in range(100)
    }
    passages_df = create_documents_df(spark, texts).withColumn("start", lit(0))
    # The 100,000 suffixes need more groups than there are prefixes in the first pass.
    assert (
        9000
        < len(
            SuffixTreeSearch(depth=13, group_leaves=10, exact=False)
            .groups(passages_df)
            .bounds
        )
        <= 10_000
    )


def test_groups_stay_small_and_all_repeats_are_found_when_groups_exceed_prefix_limit(
    spark,
):
    rng = random.Random(13)
    shared_passage = generate_text(rng, 30)
    texts = {
        doc_id: f"{generate_text(rng, 200)} {shared_passage} {generate_text(rng, 20)}"
        for doc_id in range(40)
    }
    passages_df = create_documents_df(spark, texts).withColumn("start", lit(0))
    search = SuffixTreeSearch(depth=13, group_leaves=50, exact=True, most_prefixes=4)
    groups = search.groups(passages_df)
    assert len(groups.counts) <= 4
    assert groups.counts.sum() > 40 * 200 / 50
    assert collect_by_id(
        find_maximal_repeats(search.repeats(passages_df), 13), "spans"
    ) == reference_spans(texts, 13)


def test_query_matches_reference_sql(spark, samples):
    expected = connect_duckdb(samples).execute(sql.REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(queries.repeated_passages(spark, samples).collect(), expected)
