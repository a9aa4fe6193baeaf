"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reeltally.models import classifier, decay, discovery, forecast, removal, segments
from reeltally.queries import models
from reeltally.schemas import CHANNEL_REELS, CHANNELS, REEL_STATS, REELS, VOCABULARY
from reeltally.sources.tables import read_tables
from tests.generated import STORED_DATES
from tests.naive import match_projects
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    march_date,
    collect_sorted,
)


@pytest.mark.parametrize("scale, required", [("sf0.01", 0.3), ("sf0.1", 0.5)])
def test_classifier_meets_accuracy_threshold_on_held_out_reels(
    spark, sample_data, scale, required
):
    predictions = models.project_classifier(spark, str(sample_data / scale)).toPandas()
    held_out = predictions[predictions.split == "test"]
    assert (held_out.predicted == held_out.cartoon).mean() >= required
    assert predictions.reel_id.is_unique and predictions.confidence.between(0, 1).all()


def test_classifier_ignores_titles_and_held_out_labels(spark):
    examples = [("A", "ёжик")] * 3 + [("B", "лиса")] * 2
    training_rows = [
        (f"t{i}", None, None, label, "none", "u", f"[{label}] {word}")
        for i, (label, word) in enumerate(examples)
    ]
    non_training_rows = [
        ("latin", march_date(5), "A", "C", "none", "u", "[ёжик] Lisa"),
        ("leak", march_date(10), None, "C", "none", "u", "[x] secret"),
        ("blank", None, None, "none", "none", "u", None),
        ("mixed", None, None, "сборник", "A|B", "u", "[x] лиса"),
    ]

    def predict(rows):
        return collect_sorted(
            classifier.predict_projects(
                classifier.split_descriptions(create_df(spark, REELS, rows))
            )
        )

    predictions = predict(training_rows + non_training_rows * 2)
    assert [row[:4] for row in predictions] == [
        ("blank", "unlabelled", "none", "A"),
        ("latin", "test", "C", "B"),
        ("leak", "test", "C", "A"),
    ]
    assert {row[3:] for row in predict(non_training_rows)} == {(None, None)}


@pytest.mark.parametrize("scale, allowed", [("sf0.01", 0.45), ("sf0.1", 0.33)])
def test_forecast_error_is_within_tolerance_on_latest_run(
    spark, sample_data, scale, allowed
):
    forecasts = models.gain_forecast(spark, str(sample_data / scale)).toPandas()
    assert (
        np.log1p(forecasts.predicted_gain) - np.log1p(forecasts.actual_gain)
    ).abs().mean() <= allowed


def test_forecast_is_finite_and_has_no_target_leakage(spark, dirty_folder):
    stats_df, reels_df = read_tables(spark, dirty_folder, REEL_STATS, REELS)
    target_date = STORED_DATES[-1]
    factor = when(col("data_date") == target_date, 50).otherwise(1)
    inflated_df = stats_df.withColumns(
        {name: col(name) * factor for name in ("views", "views_delta")}
    )
    baseline, perturbed = (
        collect_sorted(
            forecast.forecast_gains(df, reels_df, target_date),
            "reel_id",
            "predicted_gain",
        )
        for df in (stats_df, inflated_df)
    )
    assert baseline and all(0 <= gain < math.inf for _, gain in baseline)
    assert_same_rows(perturbed, baseline)


def test_forecast_falls_back_to_mean_rate_for_short_history(spark):
    gaps = {1: 0, 3: 2, 4: 1, 9: 5}
    rows = [
        ("r", march_date(day), None, None, None, None, 0, 1000 * gap, gap, 0)
        for day, gap in gaps.items()
    ]
    (row,) = forecast.forecast_gains(
        create_df(spark, REEL_STATS, rows), REELS.empty(spark), march_date(9)
    ).collect()
    assert row.predicted_gain == pytest.approx(5000, rel=0.01)


@pytest.mark.parametrize("reels, least, most", [(1, 75, 400), (1000, 450, 550)])
def test_mean_rate_correction_grows_with_sample_size(spark, reels, least, most):
    """Each reel's daily gain alternates between 10 and 500, and is 500 on the forecast date."""
    gains = {2: 500, 3: 10, 4: 500, 5: 10, 6: 500, 7: 10, 8: 500}
    rows = [
        (f"r{n}", march_date(day), None, None, None, None, 0, gains[day], 1, 0)
        for day in gains
        for n in range(reels)
    ]
    forecasts_df = forecast.forecast_gains(
        create_df(spark, REEL_STATS, rows), REELS.empty(spark), march_date(8)
    )
    assert least < forecasts_df.first().predicted_gain < most


def test_removal_risk_ranks_closed_memberships_higher(spark, sample_data):
    risks_df = models.removal_risk(spark, str(sample_data / "sf0.1"))
    scored = risks_df.toPandas()
    closed_risks, open_risks = (
        scored.risk[scored.closed_later == outcome].to_numpy()
        for outcome in (True, False)
    )
    auc = (np.sign(closed_risks[:, None] - open_risks).mean() + 1) / 2
    assert auc >= 0.6 and scored.risk.between(0, 1).all()
    assert removal.area_under_roc(risks_df) == pytest.approx(auc)


def test_removal_risk_has_no_lookahead_bias(spark, dirty, dirty_folder):
    memberships_df, channels_df = read_tables(
        spark, dirty_folder, CHANNEL_REELS, CHANNELS
    )
    cutoff_date = STORED_DATES[7]
    point_in_time_rows = [
        (*key, added, removed if removed and removed <= cutoff_date else None)
        for *key, added, removed in dirty.rows["channel_reels"]
        if added <= cutoff_date
    ]
    full_history_risks, point_in_time_risks = (
        collect_sorted(
            removal.predict_removal_risks(df, channels_df, cutoff_date, 21),
            "reel_id",
            "channel_id",
            "risk",
        )
        for df in (memberships_df, create_df(spark, CHANNEL_REELS, point_in_time_rows))
    )
    assert [row[:2] for row in point_in_time_risks] == sorted(
        {row[:2] for row in point_in_time_rows if not row[3]}
    )
    assert_same_rows(full_history_risks, point_in_time_risks)


def test_segments_explain_variance_between_channels(spark, sample_data):
    folder = str(sample_data / "sf0.1")
    counts = (
        connect_duckdb(folder)
        .execute("""
        SELECT channel_id, cartoon, count(DISTINCT reel_id) AS reels FROM channel_reels JOIN reels USING (reel_id)
        WHERE cartoon NOT IN ('none', 'сборник') GROUP BY ALL
    """)
        .fetchdf()
        .pivot(index="channel_id", columns="cartoon", values="reels")
        .fillna(0)
    )
    totals = counts.sum(axis=1)
    shares = counts.div(totals, axis=0)[totals >= 5].sort_index()

    result = (
        models.channel_segments(spark, folder)
        .toPandas()
        .set_index("channel_id")
        .sort_index()
    )
    assert result.labelled_reels.to_dict() == totals[totals >= 5].to_dict()
    assert set(result.segment) == set(range(8))
    assert np.allclose(
        result.distance,
        np.linalg.norm(
            shares - shares.groupby(result.segment).transform("mean"), axis=1
        ),
    )
    assert (result.distance**2).sum() <= 0.85 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


def test_each_distinct_vector_gets_own_segment_when_fewer_vectors_than_segments(spark):
    reels_df = create_df(
        spark,
        REELS,
        [("a", None, None, "A"), ("b", None, None, "B"), ("c", None, None, "none")],
    )
    memberships_df = create_df(
        spark,
        CHANNEL_REELS,
        [("a", "1"), ("a", "2"), ("a", "2"), ("b", "3"), ("c", "3"), ("c", "4")],
    )
    segments_df = segments.segment_channels(memberships_df, reels_df, min_reels=1)
    channel_1, channel_2, channel_3 = collect_sorted(
        segments_df, "channel_id", "segment", "distance"
    )
    assert (
        channel_1[1] == channel_2[1] != channel_3[1]
        and channel_1[2] == channel_3[2] == 0
    )

    single_segment_df = segments.segment_channels(
        memberships_df.where("reel_id = 'a'"), reels_df, min_reels=1
    )
    assert collect_sorted(single_segment_df, "segment", "distance") == [(0, 0.0)] * 2


def test_decay_fit_recovers_exact_power_law(spark):
    publish_date = date(2024, 1, 1)
    stats_rows = [
        (
            reel_id,
            publish_date + timedelta(age),
            1,
            1,
            1,
            0.0,
            0,
            initial_gain // age,
            1,
            0,
        )
        for reel_id, initial_gain in [("small", 720), ("large", 720_000)]
        for age in range(1, 7)
    ]
    reels_df = create_df(
        spark,
        REELS,
        [(reel_id, publish_date, None, "A") for reel_id in ("small", "large")],
    )
    assert_same_rows(
        decay.fit_view_decay(
            create_df(spark, REEL_STATS, stats_rows), reels_df
        ).collect(),
        [("A", 12, 2, -1.0, 0.0)],
    )


SERIES_TITLES = {
    "лунный экспресс": [
        "Лунный экспресс. Новая серия",
        "ЛУННЫЙ ЭКСПРЕСС зимой",
        "Лунный Экспресс: сказка",
        "Lunnyy ekspress 4",
        "Лунный эксресс летом",
        "лунныйэкспресс 6",
        "Сказка про лунный экспресс",
    ],
    "барбоски": [
        "Барбоски зимой",
        "Барбоски. Сказка",
        "Барбоски, новая серия",
        "Barboski letom",
        "Барбосски 2",
    ],
}
KNOWN_TITLES = {
    "ezhiki": "Ezhiki zimoy",
    "ёжжики": "Ёжжики летом",
    "ежики": "Ежики. Сказка",
}
OTHER_TITLES = [
    "Ёжики зимой, новая сказка",
    "Сказка зимой",
    "Сказка летом",
    "Сказка 3",
    *["Один перезалив"] * 4,
    "",
    None,
]


@pytest.fixture
def catalogue(spark):
    titles = [*sum(SERIES_TITLES.values(), []), *KNOWN_TITLES.values(), *OTHER_TITLES]
    return create_df(
        spark,
        REELS,
        [(f"r{i}", None, title, "none") for i, title in enumerate(titles)] * 2,
    )


def test_discovers_new_series_across_scripts_and_spellings(spark, catalogue):
    vocabulary_df = create_df(spark, VOCABULARY, [(7, "ёжики", "Ёжики")])
    memberships_df = create_df(
        spark, CHANNEL_REELS, [("r0", "A"), ("r1", "A"), ("r1", "B")]
    )
    members = discovery.discover_new_series(
        catalogue, vocabulary_df, memberships_df
    ).collect()

    titles_by_project = defaultdict(set)
    for member in members:
        titles_by_project[member.project].add(member.reel_name)
    assert titles_by_project == {
        project: set(titles) for project, titles in SERIES_TITLES.items()
    }
    assert Counter((row.series_reels, row.series_channels) for row in members) == {
        (7, 2): 7,
        (5, 0): 5,
    }

    draft_rules = sorted({(row.rule_no, row.keyword, row.project) for row in members})
    assert [rule[0] for rule in draft_rules] == list(range(8, 8 + len(draft_rules)))
    assert all(
        match_projects(row.reel_name, [rule[1:] for rule in draft_rules])
        == [row.project]
        for row in members
    )


def test_drafts_rules_for_spelling_variants_of_known_project(spark, catalogue):
    draft_rules_df = discovery.find_missing_spellings(
        catalogue, create_df(spark, VOCABULARY, [(7, "ёжики", "Ёжики")])
    )
    assert collect_sorted(draft_rules_df, "keyword", "project", "reels") == sorted(
        (keyword, "Ёжики", 1) for keyword in KNOWN_TITLES
    )


@pytest.mark.parametrize(
    "name", ["три весёлых кота", "очень" * 14, "сказки старого леса на ночь"]
)
def test_long_series_names_are_not_truncated(spark, name):
    titles = [
        f"{name.title()} {suffix}"
        for suffix in ("зимой", "летом", "летом снова", "4", "и друзья")
    ]
    reels_df = create_df(
        spark, REELS, [(title, None, title, "none") for title in titles]
    )
    members_df = discovery.discover_new_series(
        reels_df, VOCABULARY.empty(spark), CHANNEL_REELS.empty(spark)
    )
    assert collect_sorted(members_df, "project", "keyword") == [(name, name)] * len(
        titles
    )
