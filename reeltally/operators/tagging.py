"""Tag titles using an ordered vocabulary of keyword rules.

A rule matches when its keyword, exactly as written, occurs in the lowercased title. The keyword is
then removed before the next rule is evaluated, so an earlier rule can shadow a later one and a removal
can create a new match. Tagging is therefore a fold over the rules rather than a join.
"""

import json
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bitwise_not,
    col,
    concat,
    expr,
    from_json,
    lit,
    nullif,
    replace,
    sort_array,
    struct,
    when,
)

from reeltally.functions.evaluation import with_optimizer_barrier
from reeltally.functions.labels import format_project_collection, project_label
from reeltally.functions.text import lower, strip
from reeltally.toolkit.scratch import materialize

# Rules are embedded in the query plan as a literal, so larger vocabularies are applied in multiple passes.
RULES_PER_PASS = 10_000

# Wildcard for a rule's channel column. Like null, it matches every channel.
ANY_CHANNEL = "any"

_RULES_SCHEMA = "array<struct<rule_no: bigint, keyword: string, project: string, channel: string, letters: bigint>>"


def apply_rules(
    titles_df: DataFrame,
    vocabulary: DataFrame,
    channel_name: str | None = None,
    rules_per_pass: int = RULES_PER_PASS,
) -> DataFrame:
    """Apply the vocabulary rules to ``reel_name`` without a shuffle, adding three columns.

    ``fired`` holds the matched rules, in order; ``rest`` the remaining title text; ``contained`` the
    rules whose keyword occurs in the title before any removal. A rule's channel is ignored unless
    ``channel_name`` names a column to compare it with, ignoring case and surrounding whitespace.
    """

    def is_candidate(rule: Column) -> Column:
        # Removing text never adds characters, so this single bitmask check safely prunes most rules.
        has_required_chars = rule["letters"].bitwiseAND(col("_lacking")) == 0
        if channel_name is None:
            return has_required_chars
        return has_required_chars & (
            rule["channel"].isNull()
            | (rule["channel"] == _normalize_channel_name(channel_name))
        )

    empty_rules = array().cast(_RULES_SCHEMA)
    tagged_df = (
        titles_df.withColumn("_title", with_optimizer_barrier(lower("reel_name")))
        .withColumn(
            "_lacking", with_optimizer_barrier(bitwise_not(_char_bitmask("_title")))
        )
        .withColumn(
            "_state", struct(col("_title").alias("rest"), empty_rules.alias("fired"))
        )
        .withColumn("contained", empty_rules)
    )
    for batch_index, rule_batch in enumerate(
        _iter_rule_batches(vocabulary, rules_per_pass)
    ):
        if batch_index:
            tagged_df = materialize(tagged_df, "tagging")
        contained_rules = expr(
            "concat(contained, filter(_candidates, rule -> contains(_title, rule.keyword)))"
        )
        tagged_df = (
            tagged_df.withColumn(
                "_candidates",
                with_optimizer_barrier(F.filter(rule_batch, is_candidate)),
            )
            .withColumn(
                "_state",
                with_optimizer_barrier(aggregate("_candidates", "_state", _apply_rule)),
            )
            .withColumn("contained", contained_rules)
            .drop("_candidates")
        )
    return tagged_df.select(
        *titles_df.columns, "_state.rest", "_state.fired", "contained"
    )


def matched_projects() -> Column:
    """Return the sorted, distinct projects of the rules in ``fired``."""
    return sort_array(array_distinct("fired.project"))


def with_labels(titles_df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Derive the ``cartoon`` and ``cartoon_collection`` columns from ``reel_name``."""
    projects = matched_projects()
    label_columns = {
        "cartoon": project_label(projects),
        "cartoon_collection": format_project_collection(projects),
    }
    return (
        apply_rules(titles_df, vocabulary)
        .withColumns(label_columns)
        .drop("fired", "rest", "contained")
    )


def _apply_rule(state: Column, rule: Column) -> Column:
    matched_state = struct(
        replace(state["rest"], rule["keyword"]).alias("rest"),
        concat(state["fired"], array(rule)).alias("fired"),
    )
    return when(state["rest"].contains(rule["keyword"]), matched_state).otherwise(state)


def _char_bitmask(column_name: str) -> Column:
    """Hash the characters of a string column into a 64-bit mask. Different characters may collide."""
    return expr(
        f"aggregate(split({column_name}, ''), 0L, (bits, letter) -> bits | shiftleft(1L, ascii(letter) % 61))"
    )


def _normalize_channel_name(channel_name: Column | str) -> Column:
    return strip(lower(channel_name))


def _iter_rule_batches(vocabulary: DataFrame, batch_size: int) -> Iterator[Column]:
    """Yield the rules with a non-empty keyword, in order, as array literals of at most ``batch_size`` rules."""
    rules_df = remaining_df = vocabulary.filter("keyword != ''").select(
        "rule_no",
        "keyword",
        "project",
        _normalize_channel_name(nullif("channel", lit(ANY_CHANNEL))).alias("channel"),
        _char_bitmask("keyword").alias("letters"),
    )
    while batch := remaining_df.orderBy("rule_no").take(batch_size):
        yield from_json(
            lit(json.dumps([rule.asDict() for rule in batch], ensure_ascii=False)),
            _RULES_SCHEMA,
        )
        if len(batch) < batch_size:
            return
        remaining_df = rules_df.filter(col("rule_no") > batch[-1].rule_no)
