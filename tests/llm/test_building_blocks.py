import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import create_map, lit

from reeltally.llm import documents as documents_module
from reeltally.llm.documents import to_binary_labels, deduplicate_by_doc_id, join_labels
from reeltally.llm.packets import (
    PACKET_SCHEMA,
    ShuffleRoute,
    delta_encode,
    pack,
    unpack,
)
from reeltally.llm.stages import materialize_bucketed
from reeltally.llm.words import WordSpans
from tests.llm.corpora import create_documents_df
from tests.support import collect_sorted


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1)),
    st.lists(st.integers(0, 300)),
    st.binary(),
)
def test_pack_unpack_round_trip(int64_values, small_values, data):
    columns = unpack(
        pack(
            delta_encode(np.array(int64_values, np.int64)),
            data,
            np.array(small_values, np.int32),
        )
    )
    assert (columns[0].cumsum().tolist(), columns[1], columns[2].tolist()) == (
        int64_values,
        data,
        small_values,
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("aaaabbbbé\x00\x1c\xa0 \t\n\x0b\x0c\r", max_size=60),
        min_size=1,
    )
)
def test_word_spans_split_on_ascii_whitespace_and_hash_whole_words(texts):
    words = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [(text or "").encode().split() for text in texts]
    actual = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    assert actual == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    hashes = words.hashes().tolist()
    assert len(set(zip(actual, hashes))) == len(set(actual)) == len(set(hashes))


def test_deduplicate_keeps_max_row_per_doc_id(spark):
    rows = [
        (None, "z"),
        (1, "a", "xx"),
        (1, "b", "de"),
        (1, "b", "en"),
        (1, None),
        (2, None),
        (2, None),
        (3, "c"),
    ]
    documents_df = create_documents_df(spark, rows).withColumn(
        "a map", create_map(lit("k"), "lang")
    )
    assert collect_sorted(
        deduplicate_by_doc_id(documents_df), "doc_id", "text", "lang"
    ) == [(1, "b", "en"), (2, None, None), (3, "c", None)]


def test_join_labels_returns_same_rows_with_and_without_broadcast(
    cramped, monkeypatch, capsys
):
    label_rows = [(1, 0), (1, 1), (2, None), (3, 7), (None, 1), (4, 0), (9, 1)]
    labels_df = to_binary_labels(
        cramped.createDataFrame(label_rows, "doc_id long, toxic int"), "toxic"
    )
    documents_df = create_documents_df(cramped, dict.fromkeys(range(6), "text"))
    for limit, is_broadcast in ((3, True), (2, False)):
        monkeypatch.setattr(documents_module, "_MOST_BROADCAST_LABELS", limit)
        joined_df = join_labels(documents_df, labels_df)
        joined_df.explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast
        assert collect_sorted(joined_df, "doc_id", "label") == [(1, True), (4, False)]


def test_materialize_bucketed_avoids_reshuffle_and_leaves_no_catalog_table(
    cramped, capsys
):
    counts_df = (
        materialize_bucketed(cramped.range(10), "numbers", "id").groupBy("id").count()
    )
    counts_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert counts_df.count() == 10 and cramped.catalog.listTables() == []


def test_relayed_shuffle_delivers_all_records_in_few_packets(spark):
    def get_ids(batch):
        return batch["id"].to_numpy()

    def to_record_batch(columns):
        return pa.record_batch(columns, names=["id"])

    route = ShuffleRoute(
        500,
        lambda batch: get_ids(batch) % 500,
        lambda batch: pack(get_ids(batch)),
        to_record_batch,
        fan_out=10,
    )
    packets_df = spark.range(8000, numPartitions=16).mapInArrow(
        lambda batches: map(route.send, batches), PACKET_SCHEMA
    )
    delivered_packets = route.deliver(packets_df).collect()
    actual = sorted(
        (record_id, row.address)
        for row in delivered_packets
        for record_id in unpack(row.packet)[0].tolist()
    )
    assert actual == [(record_id, record_id % 500) for record_id in range(8000)]
    assert (
        len(delivered_packets) <= 1000
    ), "sent directly, each record would be a packet"


def test_shuffle_route_unpickles_on_executor_without_package_installed():
    unpickle_script = "import pickle, sys; sys.modules['reeltally'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(ShuffleRoute(1, len, pack, unpack)),
        check=True,
    )
