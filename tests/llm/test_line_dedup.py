import random

import pyarrow.parquet as pq

from reeltally.llm import queries, sql
from reeltally.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    assign_random_ids,
)
from tests.support import assert_same_rows, connect_duckdb


def test_drops_common_lines_and_preserves_order_and_formatting(cramped):
    texts = {
        1: "Menu\nfirst\n\n twice\nÄ\nmenu",
        2: "\tMENU \r\n\ntwice\ntwice\ntwice\nä\n",
        3: "menu",
        4: "menu\xa0\n\nä",
        5: None,
        6: "",
    }
    cleaned_df = drop_common_lines(create_documents_df(cramped, texts), min_documents=3)
    assert collect_by_id(cleaned_df, "text", "n_chars", "n_lines", "n_dropped") == {
        1: ("first\n\n twice\nÄ", 15, 6, 2),
        2: ("\ntwice\ntwice\ntwice\nä\n", 21, 7, 1),
        3: ("", 0, 1, 1),
        4: (texts[4], 8, 3, 0),
        5: (None, None, 1, 0),
        6: ("", 0, 1, 0),
    }


def test_keeps_lines_shorter_than_min_length(spark):
    cleaned_df = drop_common_lines(
        create_documents_df(spark, dict.fromkeys(range(2), "🐾🐾\n🐾🐾🐾")),
        min_documents=2,
        min_length=3,
    )
    assert set(collect_by_id(cleaned_df, "text").values()) == {"🐾🐾"}


def test_boilerplate_lines_query_matches_reference_sql(spark, samples, tmp_path):
    rng = random.Random(11)
    lines = [
        rng.choice(["", " ", "\r"])
        + rng.choice([str.upper, str.lower])(generate_text(rng, 1))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 10,
        *(
            "\n".join(rng.choices(lines, k=num_lines))
            for num_lines in (*range(40), 30_000)
        ),
    ]
    pq.write_table(
        create_documents_df(spark, assign_random_ids(texts)).toArrow(),
        tmp_path / "documents.parquet",
    )
    for data_dir in (samples, str(tmp_path)):
        expected = (
            connect_duckdb(data_dir).execute(sql.BOILERPLATE_LINES_SQL).fetchall()
        )
        assert_same_rows(queries.boilerplate_lines(spark, data_dir).collect(), expected)
