"""Discover series and alternative spellings that are missing from the vocabulary.

Titles start with the name of their series, while ordinary words can appear at any position. A candidate
*name* is therefore a one- or two-word phrase that mostly occurs at the start of a title. Phrases are compared
by a *key* normalized for script, case and spacing, and a key within edit distance 1 of a higher-ranked one is
treated as a misspelling of it. A name that fuzzy-matches a keyword is assigned to that keyword's project. Other
names with enough titles become new series, and are extended while most of their titles share the next word.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    col,
    concat,
    concat_ws,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    length,
    lit,
    posexplode,
    position,
    regexp_extract,
    regexp_extract_all,
    size,
    substr,
    substring_index,
    when,
    xxhash64,
)

from reeltally.functions.labels import NO_LABEL
from reeltally.functions.text import keep_alphanumeric, lower, script_free
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.operators.tagging import ANY_CHANNEL, apply_rules
from reeltally.toolkit.keyed import max_row_by_key, skew_join
from reeltally.toolkit.ordering import number_rows
from reeltally.toolkit.scratch import materialize
from reeltally.toolkit.spelling import with_edit_patterns

# Unigrams, and bigrams separated by a single space. The second pattern matches overlapping bigrams.
_PHRASE_PATTERNS = (r"(\p{L}+)", r"(?<!\p{L})(?=(\p{L}++ \p{L}+))")


@dataclass(frozen=True)
class NameRules:
    """Thresholds for accepting a phrase as a series name."""

    min_letters: int = 5
    # Minimum fraction of the titles containing the phrase that must start with it.
    min_leading_share: float = 0.6
    # Minimum number of distinct unlabelled titles for a new series. Re-uploads of one title count once.
    min_titles: int = 3


DEFAULT_RULES = NameRules()


def find_series_members(
    reels: DataFrame, vocabulary: DataFrame, rules: NameRules = DEFAULT_RULES
) -> DataFrame:
    """Return the unlabelled reels that match no rule but whose title contains a series name.

    ``keyword`` is that name as spelled in the title, ``project`` is its series, and ``known`` indicates whether
    the project is already in the vocabulary. A new series is named after its most common spelling.
    """
    phrases = materialize(_extract_phrases(reels, vocabulary, rules), "phrases")
    series = _assign_names_to_series(
        materialize(_find_candidate_names(phrases, rules), "names"), vocabulary, rules
    )
    matches = skew_join(
        phrases.filter("unlabelled"), series, ["key"]
    ).withColumnRenamed("phrase", "keyword")
    ranking_cols = [
        "leads",
        length("keyword").alias("letters"),
        "keyword",
        "project",
        "known",
        "reel_name",
    ]
    members = max_row_by_key(matches, ["reel_id"], [*ranking_cols, "title_hash"]).drop(
        "leads", "letters"
    )
    return _expand_to_full_names(materialize(members, "members"), rules)


def draft_rules(members: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Draft one rule per spelling, numbered after the vocabulary's, longest keyword first to avoid shadowing."""
    spellings = members.groupBy("keyword", "project").agg(count("*").alias("reels"))
    max_rule_no = vocabulary.select(expr("coalesce(max(rule_no), 0)")).scalar()
    numbered = number_rows(spellings, [length("keyword").desc(), "keyword"], "rule_no")
    return numbered.select(
        (col("rule_no") + max_rule_no).alias("rule_no"), "keyword", "project", "reels"
    )


def discover_new_series(
    reels: DataFrame,
    vocabulary: DataFrame,
    memberships: DataFrame,
    rules: NameRules = DEFAULT_RULES,
) -> DataFrame:
    """Return one row per reel of a series missing from the vocabulary, with the draft rule that would label it.

    ``series_reels`` and ``series_channels`` count the reels and channels that support each series.
    """
    members = materialize(
        find_series_members(reels, vocabulary, rules).filter("not known"), "members"
    )
    reel_channels = memberships.select("reel_id", "channel_id").distinct()
    project_channels = (
        skew_join(reel_channels, members, ["reel_id"])
        .select("project", "channel_id")
        .distinct()
    )
    series_sizes = (
        members.select("project", "reel_id")
        .unionByName(project_channels, allowMissingColumns=True)
        .groupBy("project")
        .agg(
            count("reel_id").alias("series_reels"),
            count("channel_id").alias("series_channels"),
        )
        .filter(col("series_reels") >= rules.min_titles)
    )
    new_series = materialize(skew_join(members, series_sizes, ["project"]), "series")
    return skew_join(
        new_series, draft_rules(new_series, vocabulary), ["keyword", "project"]
    ).select(
        "reel_id",
        "reel_name",
        "project",
        "rule_no",
        "keyword",
        "series_reels",
        "series_channels",
    )


def find_missing_spellings(
    reels: DataFrame, vocabulary: DataFrame, rules: NameRules = DEFAULT_RULES
) -> DataFrame:
    """Draft rules for the scripts and spellings of known projects that the vocabulary does not match."""
    return draft_rules(
        find_series_members(reels, vocabulary, rules).filter("known"), vocabulary
    )


def extend_vocabulary(
    reels: DataFrame, vocabulary: DataFrame, rules: NameRules = DEFAULT_RULES
) -> DataFrame:
    """Append draft rules for both new series and missing spellings to the vocabulary."""
    drafted = draft_rules(find_series_members(reels, vocabulary, rules), vocabulary)
    return vocabulary.unionByName(
        drafted.drop("reels").withColumn("channel", lit(ANY_CHANNEL))
    )


def _phrase_key(phrase: Column | str) -> Column:
    return keep_alphanumeric(script_free(phrase))


def _extract_phrases(
    reels: DataFrame, vocabulary: DataFrame, rules: NameRules
) -> DataFrame:
    """Extract phrases from the title text that no rule matched, each with its key and a ``leads`` flag.

    A phrase right after a known name may be a second name or an ordinary word, so it is not used as evidence.
    """
    all_phrases = concat(
        *[regexp_extract_all("rest", lit(pattern)) for pattern in _PHRASE_PATTERNS]
    )
    leading_phrases = array(
        *[
            regexp_extract("rest", rf"^\P{{L}}*+{pattern}", 1)
            for pattern in _PHRASE_PATTERNS
        ]
    )
    return (
        apply_rules(select_distinct_reels(reels, "reel_name", "cartoon"), vocabulary)
        .withColumns(
            {
                "unlabelled": (col("cartoon") == NO_LABEL) & (size("fired") == 0),
                "title_hash": xxhash64(keep_alphanumeric("rest")),
                "opening": leading_phrases,
            }
        )
        .withColumn("phrase", explode(array_distinct(all_phrases)))
        .withColumns(
            {
                "key": _phrase_key("phrase"),
                "leads": expr("array_contains(opening, phrase)"),
            }
        )
        .filter(
            expr("unlabelled or not leads") & (length("phrase") >= rules.min_letters)
        )
        .select(
            "reel_id", "reel_name", "unlabelled", "title_hash", "phrase", "key", "leads"
        )
    )


def _find_candidate_names(phrases: DataFrame, rules: NameRules) -> DataFrame:
    """Return the keys that qualify as names, with the number of ``titles`` they start and their top ``spelling``.

    A bigram is flagged as the ``whole`` name if it accounts for most titles that start with its first word.
    Otherwise that word is flagged.
    """
    candidates = (
        phrases.select("key", "phrase", "title_hash", "leads")
        .distinct()
        .groupBy("key", "phrase")
        .agg(count("*").alias("holding"), count_if("leads").alias("leading"))
        .groupBy("key")
        .agg(
            F.sum("leading").alias("titles"),
            expr("sum(leading) / sum(holding) as leading_share"),
            expr("max(struct(leading, phrase)).phrase as spelling"),
        )
        .filter(
            (col("leading_share") >= rules.min_leading_share)
            & (length("key") >= rules.min_letters)
        )
        .withColumn("first_word", _phrase_key(substring_index("spelling", " ", 1)))
    )
    first_word_counts = candidates.groupBy("first_word").agg(
        expr("max(if(key = first_word, titles, 0)) as word_titles"),
        expr("max(if(key = first_word, 0, titles)) as pair_titles"),
    )
    is_full_name = "if(key = first_word, 2 * pair_titles <= titles, 2 * titles > word_titles) as whole"
    return skew_join(candidates, first_word_counts, ["first_word"]).selectExpr(
        "key", "titles", "spelling", "first_word", is_full_name
    )


def _assign_names_to_series(
    names: DataFrame, vocabulary: DataFrame, rules: NameRules
) -> DataFrame:
    """Assign a ``project`` to every name within edit distance 1 of a keyword or of a new series' canonical name."""
    keywords = vocabulary.select(
        _phrase_key("keyword").alias("key"), "project", expr("-rule_no as strength")
    )
    known_matches = materialize(_fuzzy_match_anchors(names, keywords), "known-names")

    # A known name followed by another word is not a new series.
    unmatched = names.join(known_matches, "key", "left_anti")
    new_names = skew_join(
        unmatched,
        known_matches.selectExpr("key as first_word"),
        ["first_word"],
        "left_anti",
    )
    new_names = materialize(new_names, "new-names")
    candidates = new_names.filter(
        col("whole") & (col("titles") >= rules.min_titles)
    ).selectExpr("key", "spelling as project", "titles as strength")
    best_matches = _fuzzy_match_anchors(candidates, candidates, exact_first=False)
    canonical_names = materialize(
        candidates.join(best_matches, ["key", "project"], "left_semi"), "founders"
    )
    # A new name followed by a one-letter word is not a misspelling of that name.
    excluded_bigrams = canonical_names.selectExpr(
        "key as first_word", "true as is_pair"
    )
    spellings = new_names.withColumn("is_pair", expr("key != first_word"))
    new_matches = _fuzzy_match_anchors(
        skew_join(spellings, excluded_bigrams, excluded_bigrams.columns, "left_anti"),
        canonical_names,
    )
    return known_matches.selectExpr("*", "true as known").union(
        new_matches.selectExpr("*", "false as known")
    )


def _expand_to_full_names(members: DataFrame, rules: NameRules) -> DataFrame:
    """Extend the names of new series, and their members' keywords, with the following words that most titles share."""
    after_keyword = substr(
        lower("reel_name"), position("keyword", lower("reel_name")) + length("keyword")
    )
    next_words = regexp_extract_all(after_keyword, lit(r"\G (\p{L}+)"))
    members = members.withColumn(
        "sequel", when(expr("not known and contains(keyword, ' ')"), next_words)
    )
    # Represent each word prefix by a running hash to keep rows small for long titles.
    prefix_hash = bit_xor(xxhash64("pos", _phrase_key("col"))).over(
        Window.partitionBy("reel_id").orderBy("pos")
    )
    prefixes = members.select(
        "reel_id", "project", "title_hash", posexplode("sequel")
    ).withColumn("so_far", prefix_hash)
    series_sizes = members.groupBy("project").agg(
        countDistinct("title_hash").alias("all_titles")
    )
    prefix_counts = prefixes.groupBy("project", "so_far").agg(
        countDistinct("title_hash").alias("titles")
    )
    common_prefixes = skew_join(prefix_counts, series_sizes, ["project"]).filter(
        f"titles >= {rules.min_titles} and 2 * titles > all_titles"
    )
    prefix_lengths = (
        skew_join(prefixes, common_prefixes, ["project", "so_far"], "left_semi")
        .groupBy("reel_id")
        .count()
    )
    full_keyword = concat_ws(" ", "keyword", F.slice("sequel", 1, col("count")))
    expanded = materialize(
        members.join(prefix_lengths, "reel_id", "left").withColumn(
            "keyword", full_keyword
        ),
        "whole-names",
    )

    spellings = (
        expanded.filter("count > 0")
        .groupBy("project", "count", "keyword")
        .agg(count("*").alias("reels"))
    )
    names = max_row_by_key(
        spellings, ["project"], ["count", "reels", col("keyword").alias("name")]
    )
    return skew_join(
        expanded, names.select("project", "name"), ["project"], "left"
    ).selectExpr(
        "reel_id", "keyword", "coalesce(name, project) as project", "known", "reel_name"
    )


def _fuzzy_match_anchors(
    names: DataFrame, anchors: DataFrame, exact_first: bool = True
) -> DataFrame:
    """Map each key to the ``project`` of the highest-ranked anchor within edit distance 1.

    Anchors that share an edit pattern differ in one letter, so the alphabet size bounds the join fan-out.
    """
    distinct_anchors = max_row_by_key(
        anchors.withColumnRenamed("key", "anchor"), ["anchor"], ["strength", "project"]
    )
    # A key has twice as many patterns as letters, so join on pattern hashes to keep rows small.
    hashed_pattern = {"pattern": xxhash64("pattern")}
    anchor_patterns = with_edit_patterns(distinct_anchors, "anchor").withColumns(
        hashed_pattern
    )
    matches = (
        with_edit_patterns(names.select("key"), "key")
        .withColumns(hashed_pattern)
        .join(anchor_patterns, "pattern")
    )
    is_exact = (lit(exact_first) & expr("key = anchor")).alias("exact")
    return max_row_by_key(matches, ["key"], [is_exact, "strength", "project"]).select(
        "key", "project"
    )
