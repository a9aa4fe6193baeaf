"""Queries on titles, labels and the tagging vocabulary."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from reeltally.queries.inputs import read_all_sightings
from reeltally.reports import titles, vocabulary
from reeltally.schemas import (
    CHANNEL_REELS,
    CHANNELS,
    LONG,
    REELS,
    TEXT,
    VOCABULARY,
    VOCABULARY_FILES,
    Table,
    build_schema,
)
from reeltally.sources.lines import read_archive_lines
from reeltally.sources.tables import read_table, read_tables
from reeltally.sources.vocabulary import ENCODING, parse_vocabulary, get_complete_rules
from reeltally.toolkit.scratch import materialize

_DRAFT_IMPACT = Table(
    "draft_impact",
    build_schema(path=TEXT, current_label=TEXT, draft_label=TEXT, reels=LONG),
)


def tag_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Tag every title in the catalogue and show which rules matched."""
    return vocabulary.explain_tags(*read_tables(spark, folder, REELS, VOCABULARY))


def tag_titles_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Label reels per channel, applying the rules' channel column, which the loader ignores."""
    return vocabulary.compute_labels_by_channel(
        *read_tables(spark, folder, REELS, CHANNEL_REELS, CHANNELS, VOCABULARY)
    )


def rule_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Count matches per rule and identify rules that are unused or shadowed by earlier ones."""
    return vocabulary.rule_usage(*read_tables(spark, folder, REELS, VOCABULARY))


def vocabulary_draft_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reels that each vocabulary draft would relabel, by current and draft label."""
    reels, current_rules, drafts = read_tables(
        spark, folder, REELS, VOCABULARY, VOCABULARY_FILES
    )
    labelled_titles = materialize(
        vocabulary.label_distinct_titles(reels, current_rules), "titles"
    )
    draft_rules = get_complete_rules(
        parse_vocabulary(read_archive_lines(drafts, ENCODING))
    )
    impact = _DRAFT_IMPACT.empty(spark)
    # There are only a few hand-written drafts, so loop on the driver with one pass over the titles per draft.
    for (path,) in drafts.select("path").collect():
        label_changes = vocabulary.compute_draft_impact(
            labelled_titles, draft_rules.filter(col("path") == path)
        )
        impact = impact.unionByName(label_changes.withColumn("path", lit(path)))
    return impact


def untagged_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms characteristic of unlabelled titles, as candidates for new keywords."""
    return vocabulary.untagged_terms(read_table(spark, folder, REELS))


def misspelt_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest projects for unlabelled reels whose titles contain a fuzzy match for a keyword."""
    return vocabulary.misspelt_keywords(*read_tables(spark, folder, REELS, VOCABULARY))


def title_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Build the title history of renamed reels, which the catalogue does not retain."""
    return titles.build_title_history(read_all_sightings(spark, folder))


def project_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Find pairs of projects that co-occur in compilations."""
    return titles.project_pairs(read_table(spark, folder, REELS))


def reupload_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find reels that duplicate an earlier reel's title on other channels."""
    return titles.reupload_candidates(*read_tables(spark, folder, REELS, CHANNEL_REELS))
