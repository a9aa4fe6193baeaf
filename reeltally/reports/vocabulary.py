"""Diagnostics for maintaining the vocabulary: rule matches and coverage gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    size,
    translate,
    when,
)

from reeltally.functions.labels import NO_LABEL, project_label
from reeltally.functions.text import DISALLOWED_CHARS_PATTERN, lower, words_of
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.memberships import MEMBERSHIP_KEY
from reeltally.operators.tagging import apply_rules, matched_projects, with_labels
from reeltally.toolkit.keyed import min_row_by_key, skew_join
from reeltally.toolkit.ordering import number_rows
from reeltally.toolkit.spelling import with_edit_patterns


def explain_tags(reels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return each reel's matched keywords, their projects, and the unmatched remainder of its title."""
    return apply_rules(select_distinct_reels(reels, "reel_name"), vocabulary).select(
        "reel_id",
        array_join("fired.keyword", "|").alias("keywords"),
        array_join(matched_projects(), "|").alias("projects"),
        size(matched_projects()).cast("long").alias("project_count"),
        "rest",
    )


def compute_labels_by_channel(
    reels: DataFrame, memberships: DataFrame, channels: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Label each reel once per channel that listed it, applying channel-specific rules only to their own channel."""
    channel_names = channels.select("channel_id", "channel_name")
    reel_channels = skew_join(
        memberships.select(*MEMBERSHIP_KEY).distinct(),
        channel_names,
        ["channel_id"],
        "left",
    )
    titles = skew_join(
        reel_channels, select_distinct_reels(reels, "reel_name"), ["reel_id"]
    )
    return apply_rules(titles, vocabulary, channel_name="channel_name").select(
        *MEMBERSHIP_KEY,
        project_label(matched_projects()).alias("cartoon"),
        size(array_compact("fired.channel")).cast("long").alias("channel_rules"),
    )


def rule_usage(reels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Count the reels for which each rule fired, was shadowed by an earlier rule, or fired only on spliced text.

    Spliced text is formed when an earlier rule's keyword is removed from the title.
    A rule is ``dead`` if its keyword can never occur in a cleaned, lower-cased title.
    """
    tagged_reels = apply_rules(select_distinct_reels(reels, "reel_name"), vocabulary)
    rule_matches = tagged_reels.selectExpr(
        "fired.rule_no as fired_nos",
        "contained.rule_no as contained_nos",
        "explode(array_union(fired.rule_no, contained.rule_no)) as rule_no",
    )
    match_counts = rule_matches.groupBy("rule_no").agg(
        expr("count_if(array_contains(fired_nos, rule_no)) as fired"),
        expr("count_if(not array_contains(fired_nos, rule_no)) as hidden"),
        expr("count_if(not array_contains(contained_nos, rule_no)) as spliced"),
    )
    has_disallowed_chars = translate("keyword", "\n", " ").rlike(
        DISALLOWED_CHARS_PATTERN
    )
    rule_status = (
        when(expr("fired > 0"), "used")
        .when(expr("hidden > 0"), "hidden")
        .when(
            expr("keyword = ''")
            | (col("keyword") != lower("keyword"))
            | has_disallowed_chars,
            "dead",
        )
        .otherwise("unused")
    )
    rules = vocabulary.select("rule_no", "keyword", "project")
    rule_usage = rules.join(match_counts, "rule_no", "left").fillna(
        0, ["fired", "hidden", "spliced"]
    )
    return rule_usage.withColumn("verdict", rule_status)


def label_distinct_titles(reels: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return the distinct titles with their number of ``reels`` and their ``current_label`` under the vocabulary."""
    titles = (
        select_distinct_reels(reels, "reel_name")
        .groupBy("reel_name")
        .agg(count("*").alias("reels"))
    )
    return with_labels(titles, vocabulary).selectExpr(
        "reel_name", "reels", "cartoon as current_label"
    )


def compute_draft_impact(titles: DataFrame, draft_vocabulary: DataFrame) -> DataFrame:
    """Count reels by current label and label under a draft vocabulary, given the output of ``label_distinct_titles``."""
    relabelled = with_labels(titles, draft_vocabulary).withColumnRenamed(
        "cartoon", "draft_label"
    )
    return relabelled.groupBy("current_label", "draft_label").agg(
        F.sum("reels").alias("reels")
    )


def untagged_terms(
    reels: DataFrame, min_length: int = 4, min_reels: int = 2, min_ratio: int = 4
) -> DataFrame:
    """Find title words that are common among unlabelled reels and rare among labelled ones, ranked by frequency."""
    words = select_distinct_reels(reels, "reel_name", "cartoon").select(
        "reel_id",
        (col("cartoon") == NO_LABEL).alias("untagged"),
        explode(array_distinct(words_of("reel_name"))).alias("word"),
    )
    terms = (
        words.filter(length("word") >= min_length)
        .groupBy("word")
        .agg(
            expr("count_if(untagged) as untagged_reels"),
            expr("count_if(not untagged) as tagged_reels"),
            expr("min(if(untagged, reel_id, null)) as example_reel_id"),
        )
        .filter(
            col("untagged_reels")
            >= greatest(lit(min_reels), min_ratio * col("tagged_reels"))
        )
    )
    return number_rows(terms, [desc("untagged_reels"), "word"], "position")


def misspelt_keywords(
    reels: DataFrame, vocabulary: DataFrame, min_length: int = 5
) -> DataFrame:
    """Find words in unlabelled titles at edit distance 1 from a single-word keyword, with the first matching rule."""
    keywords = vocabulary.filter(
        col("keyword").rlike(r"^\p{L}+\z") & (length("keyword") >= min_length)
    )
    max_keyword_length = keywords.select(F.max(length("keyword"))).scalar()
    words = (
        select_distinct_reels(reels.filter(col("cartoon") == NO_LABEL), "reel_name")
        .select("reel_id", explode(array_distinct(words_of("reel_name"))).alias("word"))
        .filter(length("word").between(min_length - 1, max_keyword_length + 1))
    )
    fuzzy_matches = (
        with_edit_patterns(words.select("word").distinct(), "word")
        .join(with_edit_patterns(keywords, "keyword"), "pattern")
        .filter("not contains(word, keyword)")
    )
    return skew_join(
        words,
        min_row_by_key(fuzzy_matches, ["word"], ["rule_no", "keyword", "project"]),
        ["word"],
    )
