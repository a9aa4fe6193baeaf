"""Near-duplicate detection using SimHash and deletion-variant signatures.

If two fingerprints within Hamming distance ``k`` are split into ``k // 2 + 1`` segments, at least one segment differs
in at most one bit. Each segment is indexed once per bit, with that bit replaced by a wildcard, so an equi-join on
these variants finds every candidate pair.

Fingerprints that share a segment value are grouped into *blocks* of bounded size. A large cluster of similar documents
therefore becomes block pairs (*tiles*) that are distributed across tasks. Each task verifies the Hamming distances and
emits only enough edges to preserve the connected components, rather than all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
)
from xxhash import xxh64_intdigest

from reeltally.llm.batches import Batches, chunk_by_size, map_batches, apply_text_udf
from reeltally.llm.documents import disable_broadcast, deduplicate_by_doc_id
from reeltally.llm.stages import materialize, materialize_and_clean_up
from reeltally.toolkit.graph import connected_components
from reeltally.toolkit.keyed import skew_join

_SEED = 42

# Number of distances or edges a task holds in memory at once.
_PAIRS_PER_BATCH = 1 << 18


def simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority vote of the shingles' XXH64 hashes as a signed 64-bit integer. Ties give a 0 bit.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words hashes to zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id among transitive near duplicates.

    Null and empty texts have fingerprint zero and are grouped like any other text. Null and duplicate ids are
    handled by ``deduplicate_by_doc_id``, other columns are ignored, and empty input returns no rows.
    """
    return _compute_groups(
        deduplicate_by_doc_id(documents), shingle_words, max_distance, block_size
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 4096,
) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicate_groups`` group, with all its columns."""
    documents = deduplicate_by_doc_id(documents)
    duplicates = _compute_groups(
        documents, shingle_words, max_distance, block_size
    ).filter("doc_id != component_id")
    rows = documents.select("doc_id", struct("*").alias("row"))
    return rows.join(
        disable_broadcast(materialize(duplicates.select("doc_id"), "duplicates")),
        "doc_id",
        "left_anti",
    ).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect all near duplicates among distinct ``node``, ``fingerprint`` rows.

    The edges a task emits depend on its row order, so mixing partial output from two task attempts could break
    connectivity. The edges are therefore materialized, atomically per task, before any shuffle.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63")
    blocks = materialize(
        _build_blocks(fingerprints, max_distance // 2 + 1, block_size), "blocks"
    )
    tiles = _find_candidate_block_pairs(blocks, max_distance)
    for side in ("a", "b"):
        members = blocks.select(
            "low_bit", col("block").alias(side), col("members").alias(f"members_{side}")
        )
        tiles = tiles.join(members, ["low_bit", side])
    verify = partial(_verify_candidates, max_distance=max_distance)
    return materialize(
        map_batches(tiles.select("members_a", "members_b"), verify, "a long, b long"),
        "links",
    )


def _compute_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, block_size: int
) -> DataFrame:
    fingerprint = apply_text_udf(
        partial(simhash, shingle_words=shingle_words), "long", "text"
    )
    fingerprints = materialize(
        documents.select(col("doc_id").cast("long"), fingerprint.alias("fingerprint")),
        "simhashes",
    )

    def compute_components() -> DataFrame:
        nodes = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")),
            "distinct",
        )
        components = connected_components(
            find_near_duplicate_edges(nodes, max_distance, block_size)
        )
        return nodes.join(components, "node", "left").selectExpr(
            "fingerprint", "nvl(component, node) as component_id"
        )

    groups = skew_join(
        fingerprints,
        materialize_and_clean_up(
            documents.sparkSession, "components", compute_components
        ),
        ["fingerprint"],
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def _build_blocks(
    fingerprints: DataFrame, num_segments: int, block_size: int
) -> DataFrame:
    """Group fingerprints by segment ``value`` into blocks of ``members``, with ``common`` and ``varying`` bitmasks."""
    bit_ranges = pairwise(64 * i // num_segments for i in range(num_segments + 1))
    layout = array(
        *(
            struct(lit(low).alias("low_bit"), lit(high - low).alias("width"))
            for low, high in bit_ranges
        )
    )
    segment_value = expr(
        "shiftrightunsigned(shiftleft(fingerprint, 64 - low_bit - width), 64 - width)"
    )
    members = fingerprints.select("node", "fingerprint", inline(layout)).withColumn(
        "value", segment_value
    )
    block_counts = members.groupBy("low_bit", "value").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    return (
        skew_join(
            members, block_counts.filter("blocks > 1"), ["low_bit", "value"], "left"
        )
        .groupBy(
            "low_bit",
            "width",
            "value",
            expr("pmod(xxhash64(fingerprint), nvl(blocks, 1)) as part"),
        )
        .agg(
            F.min("node").alias("block"),
            bit_and("fingerprint").alias("common"),
            expr("bit_and(fingerprint) ^ bit_or(fingerprint) as varying"),
            collect_list(struct("node", "fingerprint")).alias("members"),
        )
    )


def _find_candidate_block_pairs(blocks: DataFrame, max_distance: int) -> DataFrame:
    """Return block pairs ``a``, ``b`` whose segment values differ in at most one bit and that may contain matches."""
    block_metadata = blocks.select(
        "low_bit", "width", "value", "block", "common", "varying"
    )
    variants = block_metadata.withColumn(
        "wildcard", expr("explode(sequence(0, width - 1))")
    )
    variants = variants.withColumn(
        "signature", expr("value & ~shiftleft(1L, wildcard)")
    )

    def join_blocks(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        # Lower bound on the Hamming distance: these bits differ for every pair of members across the two blocks.
        min_distance = expr(
            "bit_count((a.common ^ b.common) & ~(a.varying | b.varying))"
        )
        return (
            left.alias("a")
            .join(right.alias("b"), ["low_bit", *keys])
            .filter(min_distance <= max_distance)
        )

    # Equal segments share all their variants, so join them separately to avoid emitting each pair once per bit.
    is_masked_bit_set = expr("getbit(value, wildcard) = 1")
    one_bit_pairs = join_blocks(
        variants.filter(~is_masked_bit_set),
        variants.filter(is_masked_bit_set),
        "wildcard",
        "signature",
    )
    equal_pairs = join_blocks(block_metadata, block_metadata, "value").filter(
        "a.block < b.block or a.block = b.block and a.varying != 0"
    )
    columns = ("low_bit", "a.block as a", "b.block as b")
    return one_bit_pairs.selectExpr(*columns).union(equal_pairs.selectExpr(*columns))


def _verify_candidates(tiles: Batches, max_distance: int) -> Batches:
    for batch in tiles:
        edges = np.empty((2, 0), np.int64)
        for new_edges in chunk_by_size(
            _iter_near_pairs(batch, max_distance), np.size, _PAIRS_PER_BATCH
        ):
            edges = _to_star_edges(np.hstack([edges, *new_edges]))
        yield pa.record_batch({"a": edges[0], "b": edges[1]})


def _iter_near_pairs(tiles: pa.RecordBatch, max_distance: int) -> Iterator[np.ndarray]:
    for tile in zip(tiles["members_a"], tiles["members_b"]):
        (nodes_a, fingerprints_a), (nodes_b, fingerprints_b) = (
            map(np.asarray, side.values.flatten()) for side in tile
        )
        step = max(1, _PAIRS_PER_BATCH // len(nodes_b))
        for start in range(0, len(nodes_a), step):
            # View as unsigned: for signed integers, NumPy counts the bits of the absolute value.
            differing_bits = (
                fingerprints_a[start : start + step, None] ^ fingerprints_b
            ).view(np.uint64)
            a, b = np.nonzero(np.bitwise_count(differing_bits) <= max_distance)
            yield np.array([nodes_a[start + a], nodes_b[b]])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce each connected component to a star, with one edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return np.array([nodes, nodes[root]])[:, nodes != nodes[root]]
