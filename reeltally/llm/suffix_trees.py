"""Find passages duplicated across documents using a partitioned suffix tree of the corpus.

The tree has one leaf for the suffix starting at each word. It is truncated at ``depth`` words, since all suffixes
under a node at that depth already share a long enough prefix. As in Mansour et al., "ERA" (2011), prefixes are
extended until the suffixes under each fit in memory, adjacent prefixes form a *group*, and each task builds the
subtrees of one group. The leaves under full-depth internal nodes are merged into each document's maximal repeats.

Each word is hashed to a few bits, so a leaf's whole path, its *label*, fits in one integer. Hash collisions can
cause false positives but no false negatives. In an *exact* tree the leaves also store their original words, which
are compared in a final level of branching.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, log2
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array

from reeltally.llm.arrays import (
    lengths_to_offsets,
    segment_local_indices,
    find_runs,
    mix64,
    strings_to_buffers,
    strings_from_buffers,
    sum_by_key,
)
from reeltally.llm.batches import Batches, BroadcastTuple, chunk_by_size, map_batches
from reeltally.llm.packets import (
    PACKET_SCHEMA,
    ShuffleRoute,
    addressed,
    delta_encode,
    pack,
    iter_packets,
)
from reeltally.llm.words import WordSpans

_LABEL_BITS = 62

# Label bits consumed per subtree level. Most branches are pruned after the first level.
_EDGE_BITS = 32

# Baseline number of prefixes that one pass over the corpus may count, even if few groups are needed.
_PREFIXES_PER_PASS = 4096


class PrefixPartitioner(NamedTuple):
    """Range partitioner that maps labels to groups.

    ``bounds`` holds the lower bound of every range except the first, and ``counts`` the number of groups per range.
    A range with several groups is hash-partitioned across them. Equal labels, and so all repeats, stay co-located.
    """

    bounds: np.ndarray
    counts: np.ndarray

    def of(self, labels: np.ndarray) -> np.ndarray:
        range_indices = np.searchsorted(self.bounds, labels, side="right")
        return (
            lengths_to_offsets(self.counts)[range_indices]
            + mix64(labels).view(np.int64) % self.counts[range_indices]
        )


@dataclass(frozen=True)
class SuffixTreeSearch:
    """Search for repeated sequences of ``depth`` words. A task holds up to twice ``group_leaves`` suffixes.

    An ``exact`` search finds sequences that also occur in a document with a smaller id. An approximate search finds
    all that may occur in any other document, including first occurrences, so it can prefilter for an exact search.

    Prefixes are no longer extended once ``most_prefixes`` have been counted. This caps the collected and broadcast
    data at 48 bytes times that number (13 MB by default), regardless of corpus size.
    """

    depth: int
    group_leaves: int
    exact: bool
    most_prefixes: int = 1 << 18

    def repeats(self, passages: DataFrame) -> DataFrame:
        """Return the ``doc_id`` and ``start`` of each repeated leaf, for ``find_maximal_repeats`` to merge into spans.

        ``passages`` must have ``doc_id``, ``text`` and ``start``, the passage's word offset within its document.
        An exact search requires words to be separated by single spaces.
        """
        passages = passages.select(
            col("doc_id").cast("long"), col("start").cast("long"), "text"
        )
        partitioner = BroadcastTuple(passages.sparkSession, self.groups(passages))
        route = ShuffleRoute(
            int(partitioner.value.counts.sum()),
            partial(_assign_groups, groups=partitioner),
            _serialize_leaves,
            _deserialize_leaves,
        )
        # A leaf's destination depends on its batch, so sort to keep batches deterministic across task retries.
        sorted_passages = passages.sortWithinPartitions("doc_id", "start")
        packets = route.deliver(
            map_batches(
                sorted_passages, partial(self._dealt_leaves, route=route), PACKET_SCHEMA
            )
        )

        def search_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            return (
                _read_confirmed_repeats(batches)
                if key[0].as_py() < 0
                else self._repeats_of_group(batches)
            )

        return packets.groupBy("address").applyInArrow(
            search_group, "doc_id long, start int"
        )

    def groups(self, passages: DataFrame) -> PrefixPartitioner:
        """Partition the suffixes into groups that fit in one task. Each pass extends only the oversized prefixes.

        Prefix lengths are measured in label bits, so only a few counts per group are collected to the driver.
        """
        lower_bounds, sizes = [], []
        oversized = np.zeros(1, np.int64)
        length = 0
        prefix_budget = 0
        num_counted = 0
        while len(oversized):
            prefix_budget = min(
                max(prefix_budget, _PREFIXES_PER_PASS), self.most_prefixes
            )
            next_length = min(
                length + ceil(log2(prefix_budget / len(oversized))), self._label_bits
            )
            count_prefixes = partial(
                self._prefix_counts,
                parents=oversized,
                parent_length=length,
                length=next_length,
            )
            partial_counts = map_batches(
                passages.select("text"), count_prefixes, "prefix long, leaves long"
            )
            prefixes, leaf_counts = map(
                np.asarray,
                partial_counts.groupBy("prefix").sum("leaves").toArrow().columns,
            )
            num_counted += len(prefixes)
            is_final = (leaf_counts <= self.group_leaves) | (
                next_length == self._label_bits or num_counted >= self.most_prefixes
            )
            lower_bounds.append(prefixes[is_final] << (self._label_bits - next_length))
            sizes.append(leaf_counts[is_final])
            oversized = prefixes[~is_final]
            length = next_length
            prefix_budget = 2 * leaf_counts[~is_final].sum() / self.group_leaves
        lower_bounds, sizes = sum_by_key(
            np.concatenate(lower_bounds), np.concatenate(sizes)
        )
        # Shrink groups below the memory limit if needed to keep every shuffle partition busy.
        balanced_size = (
            sizes.sum()
            // (2 * int(passages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
            + 1
        )
        offsets = lengths_to_offsets(sizes)
        split_indices = find_runs(
            offsets[:-1] // min(self.group_leaves, balanced_size)
        )[0][1:]
        range_sizes = np.diff(offsets[split_indices], prepend=0, append=offsets[-1])
        return PrefixPartitioner(
            lower_bounds[split_indices], np.maximum(range_sizes // self.group_leaves, 1)
        )

    @property
    def _symbol_bits(self) -> int:
        return min(max(_LABEL_BITS // self.depth, 1), 16)

    @property
    def _label_bits(self) -> int:
        return min(self._symbol_bits * self.depth, _LABEL_BITS)

    def _suffixes(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the label, text index and first word index of every suffix with at least ``depth`` words."""
        suffix_counts = np.maximum(words.counts - self.depth + 1, 0)
        text_indices = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
        word_indices = lengths_to_offsets(words.counts)[
            text_indices
        ] + segment_local_indices(suffix_counts)
        symbols = (words.hashes() >> (64 - self._symbol_bits)).view(np.int64)
        labels = np.zeros(max(len(symbols) - self.depth + 1, 0), np.int64)
        for level in range(self._label_bits // self._symbol_bits):
            labels <<= self._symbol_bits
            labels |= symbols[level : level + len(labels)]
        return labels[word_indices], text_indices, word_indices

    def _prefix_counts(
        self, batches: Batches, parents: np.ndarray, parent_length: int, length: int
    ) -> Batches:
        for batch in batches:
            labels = np.sort(self._suffixes(WordSpans(batch["text"]))[0])
            # Count equal suffixes once, since a batch only shuffles the ones from a single document.
            prefixes = labels[find_runs(labels)[0]] >> (self._label_bits - length)
            starts, leaf_counts = find_runs(prefixes)
            matches_parent = np.isin(
                prefixes[starts] >> (length - parent_length), parents
            )
            yield pa.record_batch(
                {
                    "prefix": prefixes[starts[matches_parent]],
                    "leaves": leaf_counts[matches_parent],
                }
            )

    def _leaves(self, passages: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans(passages["text"])
        labels, text_indices, word_indices = self._suffixes(words)
        doc_offsets = (
            passages["start"].to_numpy() - lengths_to_offsets(words.counts)[:-1]
        )
        leaves = {
            "label": labels,
            "doc_id": passages["doc_id"].to_numpy()[text_indices],
            "start": word_indices + doc_offsets[text_indices],
        }
        if self.exact:
            byte_ranges = zip(
                words.starts[word_indices].tolist(),
                words.ends[word_indices + self.depth - 1].tolist(),
            )
            leaves["path"] = pa.array(
                (words.data[start:end] for start, end in byte_ranges), pa.binary()
            )
        return pa.record_batch(leaves)

    def _dealt_leaves(self, batches: Batches, route: ShuffleRoute) -> Batches:
        """Route each batch's leaves to their groups.

        Each batch is first deduplicated map-side with a local tree. Repeats confirmed there get a negative address
        and bypass the groups. This limits skew: even a very frequent passage reaches its group only once per batch.
        """
        for batch in batches:
            leaves = self._leaves(batch)
            is_repeat, is_unresolved = self._verdicts(leaves)
            yield route.send(leaves.filter(is_unresolved))
            if is_repeat.any():
                doc_ids, starts = (
                    leaves[name].to_numpy()[is_repeat] for name in ("doc_id", "start")
                )
                yield addressed(
                    [
                        (
                            -1 - int(doc_ids[0]) % 2**62,
                            pack(delta_encode(doc_ids), delta_encode(starts)),
                        )
                    ]
                )

    def _repeats_of_group(self, batches: Batches) -> Batches:
        pending = []
        for chunk in chunk_by_size(
            map(_deserialize_leaves, iter_packets(batches)), len, 2 * self.group_leaves
        ):
            leaves = pa.concat_batches(pending + chunk)
            chunk.clear()
            is_repeat, is_unresolved = self._verdicts(leaves)
            yield _to_repeats_batch(
                leaves["doc_id"].to_numpy()[is_repeat],
                leaves["start"].to_numpy()[is_repeat],
            )
            pending = [leaves.filter(is_unresolved)]

    def _verdicts(self, leaves: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return masks for the repeats and for the leaves of each path's first document, within ``leaves`` only."""
        doc_ids = leaves["doc_id"].to_numpy()
        shared_indices, min_doc_ids = self._deep_leaves(leaves)
        is_shared, is_duplicate = np.zeros((2, len(doc_ids)), bool)
        is_shared[shared_indices] = True
        is_duplicate[shared_indices] = doc_ids[shared_indices] > min_doc_ids
        return is_duplicate if self.exact else is_shared, ~is_duplicate

    def _deep_leaves(self, leaves: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the leaves under full-depth internal nodes, and the minimum ``doc_id`` of each one's node.

        The tree is built top-down. At each level, every active node is split by the next edge of its leaves, and
        branches that contain only one document are pruned.
        """
        labels = leaves["label"].to_numpy()
        doc_ids = leaves["doc_id"].to_numpy()
        active_indices, node_ids = np.arange(len(labels)), np.zeros(
            len(labels), np.int64
        )
        shifts = [*range(self._label_bits - _EDGE_BITS, 0, -_EDGE_BITS), 0]
        for level in range(len(shifts) + self.exact):
            if level < len(shifts):
                edges = labels[active_indices] >> shifts[level] & (1 << _EDGE_BITS) - 1
            else:
                edges = (
                    leaves["path"]
                    .take(active_indices)
                    .dictionary_encode()
                    .indices.to_numpy()
                )
            branch_keys = node_ids << _EDGE_BITS | edges
            order = np.argsort(branch_keys)
            active_indices = active_indices[order]
            starts, sizes = find_runs(branch_keys[order])
            min_doc_ids, max_doc_ids = (
                ufunc.reduceat(doc_ids[active_indices], starts)
                for ufunc in (np.minimum, np.maximum)
            )
            is_shared = min_doc_ids != max_doc_ids
            active_indices = active_indices[np.repeat(is_shared, sizes)]
            node_ids = np.repeat(np.arange(is_shared.sum()), sizes[is_shared])
        return active_indices, min_doc_ids[is_shared][node_ids]


def find_maximal_repeats(leaves: DataFrame, depth: int) -> DataFrame:
    """Merge the leaves of each ``doc_id`` into sorted ``spans`` of word offsets, from ``start`` to exclusive ``end``."""
    return (
        leaves.groupBy("doc_id")
        .agg(sort_array(collect_list("start")).alias("starts"))
        .selectExpr(
            "doc_id",
            f"filter(starts, (start, i) -> nvl(start - get(starts, i - 1) > {depth}, true)) as firsts",
            f"filter(starts, (start, i) -> nvl(get(starts, i + 1) - start > {depth}, true)) as lasts",
        )
        .selectExpr(
            "doc_id",
            f"zip_with(firsts, lasts, (a, b) -> struct(a as start, b + {depth} as end)) as spans",
        )
    )


def _assign_groups(
    leaves: pa.RecordBatch, groups: BroadcastTuple[PrefixPartitioner]
) -> np.ndarray:
    return groups.value.of(leaves["label"].to_numpy())


def _serialize_leaves(leaves: pa.RecordBatch) -> bytes:
    labels, doc_ids, starts = map(np.asarray, leaves.columns[:3])
    path_buffers = (
        strings_to_buffers(leaves["path"]) if "path" in leaves.column_names else ()
    )
    return pack(labels, delta_encode(doc_ids), starts, *path_buffers)


def _deserialize_leaves(columns: list) -> pa.RecordBatch:
    labels, doc_id_deltas, starts, *path_buffers = columns
    leaves = pa.record_batch(
        {"label": labels, "doc_id": doc_id_deltas.cumsum(), "start": starts}
    )
    return (
        leaves.append_column("path", strings_from_buffers(*path_buffers))
        if path_buffers
        else leaves
    )


def _read_confirmed_repeats(batches: Batches) -> Batches:
    return (
        _to_repeats_batch(doc_id_deltas.cumsum(), start_deltas.cumsum())
        for doc_id_deltas, start_deltas in iter_packets(batches)
    )


def _to_repeats_batch(doc_ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"doc_id": doc_ids, "start": starts.astype(np.int32)})
