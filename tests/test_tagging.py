import pytest

from reeltally.operators.tagging import apply_rules, with_labels
from reeltally.schemas import TEXT, VOCABULARY, Table, build_schema
from tests.support import create_df, collect_sorted

TITLES = Table("titles", build_schema(reel_name=TEXT, channel_name=TEXT))
RULES = [
    (1, "red widget", "Red Widget", "any"),
    (2, "widget", "Widget", "any"),
    (3, "cold", "Cold", None),
    (4, "old", "Old", "any"),
    (5, "gear", "Gears", "any"),
    (6, "gizmo", "Gears", "Канал 1"),
    (7, "blue", "Blue", "any"),
    (8, "blue bolt", "Blue Bolt", "any"),
    (9, "", "Everything", "any"),
    (10, "Anvil", "Anvil", "any"),
]
EXPECTED_LABELS = {
    "RED WIDGET": ("Red Widget", "none"),
    "cold ring": ("Cold", "none"),
    "old cold": ("сборник", "Cold|Old"),
    "gear gizmo": ("Gears", "none"),
    "blue bolt": ("Blue", "none"),
    "Anvil": ("none", "none"),
    "gecoldar": ("сборник", "Cold|Gears"),
    "golden": ("Old", "none"),
    "ogearld": ("Gears", "none"),
    "x" * 50_000 + "widget": ("Widget", "none"),
    "": ("none", "none"),
    None: ("none", "none"),
}


@pytest.fixture
def titles(spark):
    return create_df(spark, TITLES, [(title,) for title in EXPECTED_LABELS])


@pytest.fixture
def vocabulary(spark):
    return create_df(spark, VOCABULARY, reversed(RULES))


def test_rules_apply_in_order_and_remove_matched_text(titles, vocabulary):
    labelled_rows = with_labels(titles, vocabulary).collect()
    assert {
        row.reel_name: (row.cartoon, row.cartoon_collection) for row in labelled_rows
    } == EXPECTED_LABELS


@pytest.mark.parametrize("rules_per_pass", [3, 4])
def test_multi_pass_tagging_matches_single_pass(titles, vocabulary, rules_per_pass):
    multi_pass_df = apply_rules(titles, vocabulary, rules_per_pass=rules_per_pass)
    assert collect_sorted(multi_pass_df) == collect_sorted(
        apply_rules(titles, vocabulary)
    )


def test_empty_vocabulary_assigns_no_labels(spark, titles):
    assert set(
        collect_sorted(with_labels(titles, VOCABULARY.empty(spark)), "cartoon")
    ) == {("none",)}


def test_rule_channel_scope_is_enforced_when_channel_column_is_given(spark, vocabulary):
    titles = create_df(
        spark, TITLES, [("gizmo", " КАНАЛ 1\t"), ("gizmo", "other"), ("gizmo", None)]
    )
    fired_by_channel = dict(
        apply_rules(titles, vocabulary, "channel_name")
        .select("channel_name", "fired.rule_no")
        .collect()
    )
    assert fired_by_channel == {" КАНАЛ 1\t": [6], "other": [], None: []}
