import random
import re

import pyarrow.parquet as pq
import pytest
import xxhash

from reeltally.llm import queries
from reeltally.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    assign_random_ids,
)


def plain_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, 1))
        if words
    ]
    bits = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits))
        or "0",
        2,
    )


def reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return reference_components(fingerprints, edges)


def collect_near_links(
    spark, fingerprints: dict[int, int], max_distance: int, block_size: int
) -> list:
    signed_rows = [
        (node, (value + 2**63) % 2**64 - 2**63) for node, value in fingerprints.items()
    ]
    return find_near_duplicate_edges(
        spark.createDataFrame(signed_rows, "node long, fingerprint long"),
        max_distance,
        block_size,
    ).collect()


def test_query_matches_brute_force_comparison(spark, samples):
    documents = pq.read_table(f"{samples}/documents.parquet").to_pydict()
    fingerprints = dict(zip(documents["doc_id"], map(plain_simhash, documents["text"])))
    expected = {
        node: (f"{fingerprints[node]:016x}", component_id)
        for node, component_id in brute_force_components(fingerprints, 4).items()
    }
    assert (
        collect_by_id(
            queries.near_duplicates(spark, samples), "fingerprint", "component_id"
        )
        == expected
    )


def test_groups_edge_cases_and_near_duplicates_and_keeps_one_per_group(cramped):
    rng = random.Random(1)
    original = generate_text(rng, 800)
    texts = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            "TWO\nwords",
            *(f"{original} {generate_text(rng, n)}" for n in range(12)),
        ]
    )
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in texts.items()}
    component_ids = brute_force_components(fingerprints, 4)
    documents_df = create_documents_df(cramped, texts)
    actual = collect_by_id(
        find_near_duplicate_groups(documents_df), "fingerprint", "component_id"
    )
    assert {
        doc_id: (value % 2**64, component_id)
        for doc_id, (value, component_id) in actual.items()
    } == {doc_id: (fingerprints[doc_id], component_ids[doc_id]) for doc_id in texts}
    assert collect_by_id(drop_near_duplicates(documents_df), "text") == {
        doc_id: texts[doc_id] for doc_id in component_ids.values()
    }


@pytest.mark.parametrize("max_distance", [1, 3, 4, 7])
def test_finds_all_components_regardless_of_differing_bit_positions(
    cramped, max_distance
):
    rng, values = random.Random(max_distance), set()
    for _ in range(150):
        value, bit_range = rng.getrandbits(64), rng.choice(
            [range(64), range(10), range(54, 64), range(17, 47)]
        )
        for _ in range(4):
            values.add(value)
            value ^= sum(
                1 << bit
                for bit in rng.sample(bit_range, max_distance + rng.choice([0, 0, 1]))
            )
    fingerprints = dict(enumerate(values))
    edges = collect_near_links(cramped, fingerprints, max_distance, block_size=2)
    assert reference_components(fingerprints, edges) == brute_force_components(
        fingerprints, max_distance
    )


def test_dense_fingerprint_cluster_is_split_and_yields_few_edges(spark):
    fingerprints = {value: value << 3 for value in range(1024)}
    edges = collect_near_links(spark, fingerprints, max_distance=4, block_size=300)
    assert set(reference_components(fingerprints, edges).values()) == {0}
    assert len(edges) < 10 * len(fingerprints), "all near pairs would be about 200,000"
