import random
import re
from fractions import Fraction
from math import comb

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from reeltally.llm import queries, sql
from reeltally.llm.quality_rules import Rule, binomial_cdf, filter_by_rules
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, create_documents_df
from tests.support import assert_same_rows, connect_duckdb

SYMBOL_RULES = [Rule("symbols", "n_symbols / n_words", 1.0)]


def exact_cdf(successes: int, trials: int) -> float:
    numerator = sum(
        comb(trials, count) * 19 ** (trials - count) for count in range(successes + 1)
    )
    return float(Fraction(numerator, 20**trials))


def make_text_with_symbols(count: int) -> str:
    return " ".join(f"w{i}" for i in range(100)) + "#" * count


def create_labelled_examples(spark, examples: list[tuple[str | None, int, int | None]]):
    """Build documents from (language, symbol count, label) tuples and run the rule filter on them."""
    rows = [
        (doc_id, make_text_with_symbols(count), lang)
        for doc_id, (lang, count, _) in enumerate(examples)
    ]
    labels = [(doc_id, quality) for doc_id, (*_, quality) in enumerate(examples)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    return filter_by_rules(create_documents_df(spark, rows), labels, rules=SYMBOL_RULES)


def test_binomial_cdf_is_exact_when_leading_terms_underflow(spark):
    cases = [(0, 0), (0, 59), (1, 93), (5, 5), (40, 1000), (900, 20_000)]
    cases_df = spark.createDataFrame(cases, "k long, n long")
    actual = cases_df.select("k", "n", binomial_cdf(col("k"), col("n"), 0.05)).collect()
    assert {row[:2]: row[2] for row in actual} == pytest.approx(
        {case: exact_cdf(*case) for case in cases}, rel=1e-9
    )


def test_text_metrics_match_reference_sql(spark, samples, tmp_path):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(["a ", "b ", "é|", "\n", " \n", "a\r\n"], k=n))
            for n in range(150)
        ),
    ]
    pq.write_table(
        create_documents_df(spark, enumerate(texts)).toArrow(),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1]}), tmp_path / "labels.parquet"
    )
    for data_dir in (samples, str(tmp_path)):
        metrics_df = queries.quality_verdicts(spark, data_dir).drop(
            "kept", "failed_rules"
        )
        assert_same_rows(
            metrics_df.collect(),
            connect_duckdb(data_dir).execute(sql.TEXT_METRICS_SQL).fetchall(),
        )


def test_each_stratum_gets_strictest_cutoff_validated_on_holdout(cramped):
    # Low-quality text overlaps and outnumbers good text, so only the false-rejection bound prevents stricter cutoffs.
    rng = random.Random(9)
    widths = {"en": 100, None: 300}
    examples = [
        (lang, rng.randrange(width), 1)
        for lang, width in widths.items()
        for _ in range(1500)
    ]
    examples += [
        (lang, rng.randrange(width // 2, 2 * width), 0)
        for lang, width in widths.items()
        for _ in range(4000)
    ]
    verdicts_df, cutoffs_df = create_labelled_examples(cramped, examples)
    kept_by_id = collect_by_id(verdicts_df, "kept")
    cutoffs_by_stratum = {row.stratum: row for row in cutoffs_df.collect()}
    for lang, width in widths.items():
        row = cutoffs_by_stratum[lang]
        assert (
            row.p_value == pytest.approx(exact_cdf(row.rejected, row.good))
            and row.p_value <= 0.05 / 2
        )
        assert 0.95 * width <= 100 * row.cutoffs["symbols"] + 1 <= 1.1 * width
    assert kept_by_id == {
        doc_id: count <= 100 * cutoffs_by_stratum[lang].cutoffs["symbols"]
        for doc_id, (lang, count, _) in enumerate(examples)
    }


def test_small_strata_are_pooled_and_unlabelled_strata_reject_nothing(spark):
    examples = [
        (lang, 0, 1)
        for lang, count in (("en", 200), ("de", 70), ("fr", 70))
        for _ in range(count)
    ]
    verdicts_df, cutoffs_df = create_labelled_examples(
        spark, [*((lang, 900, None) for lang in ("en", "de", "es")), *examples]
    )
    assert dict(cutoffs_df.select("stratum", "pooled").collect()) == {
        "en": False,
        "de": True,
        "fr": True,
    }
    assert collect_by_id(verdicts_df.where("not kept"), "failed_rules") == {
        0: ["symbols"],
        1: ["symbols"],
    }


def test_insufficient_labels_produce_no_cutoffs_or_rejections(spark):
    verdicts_df, cutoffs_df = create_labelled_examples(
        spark, [("en", 0, 1)] * 50 + [("en", 900, 0)] * 50
    )
    assert cutoffs_df.isEmpty() and verdicts_df.where("not kept").isEmpty()


def test_query_uses_no_python_udfs_and_separates_quality_classes(
    spark, sample_data, capsys
):
    data_dir = str(sample_data / "sf0.1")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)
    labelled_df = verdicts_df.where("not base_failed").join(
        queries.read(spark, data_dir, "labels"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.97 and keep_rates[0] < 0.02
