"""Predict a reel's project from its description, for reels whose title matches no keyword.

Descriptions mix a project's character names with many uninformative words. Each word therefore votes
only for its most frequent label, weighted by how far that label's frequency exceeds its prior. The model
is a table with one row per word, so inference is a single join that does not fan out by label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    dayofmonth,
    desc,
    explode,
    expr,
    lit,
    struct,
    when,
)

from reeltally.functions.labels import COMPILATION, NO_LABEL
from reeltally.functions.text import description_of, script_free, words_of
from reeltally.operators.catalogue import select_distinct_reels
from reeltally.toolkit.keyed import skew_join

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

# Pseudocount of occurrences with other labels, added to each word to down-weight rare words.
_PRIOR_REELS = 2
# Added to a reel's total vote weight so that weak evidence does not produce a high confidence.
_CONFIDENCE_SMOOTHING = 0.1


def split_descriptions(reels: DataFrame) -> DataFrame:
    """Return each reel's description ``words`` and dataset ``split``.

    Labelled reels published on a day of the month divisible by five are held out for testing.
    """
    split = (
        when(col("cartoon") == NO_LABEL, UNLABELLED)
        .when(dayofmonth("publish_date") % 5 == 0, TEST)
        .otherwise(TRAIN)
    )
    words = array_distinct(words_of(script_free(description_of("text"))))
    non_compilations = select_distinct_reels(
        reels.filter(col("cartoon") != COMPILATION), "cartoon", "publish_date", "text"
    )
    return non_compilations.select(
        "reel_id", split.alias("split"), "cartoon", words.alias("words")
    )


def predict_projects(descriptions: DataFrame) -> DataFrame:
    """Fit on the training split and return a ``predicted`` label and ``confidence`` for every other reel.

    A reel with no informative words falls back to the majority label, with that label's prior as its confidence.
    """
    training = descriptions.filter(col("split") == TRAIN)
    to_predict = descriptions.filter(col("split") != TRAIN)
    priors = training.groupBy("cartoon").agg(
        (count("*") / training.count()).alias("prior")
    )
    majority_label, majority_prior = priors.orderBy(
        desc("prior"), "cartoon"
    ).first() or (None, None)

    words = to_predict.select("reel_id", explode("words").alias("word"))
    reel_votes = (
        skew_join(words, _compute_word_weights(training, priors), ["word"])
        .groupBy("reel_id", "cartoon")
        .agg(F.round(F.sum("weight"), 12).alias("votes"))
        .groupBy("reel_id")
        .agg(
            F.max(struct("votes", "cartoon")).alias("winner"),
            F.sum("votes").alias("all_votes"),
        )
    )
    return to_predict.join(reel_votes, "reel_id", "left").select(
        "reel_id",
        "split",
        "cartoon",
        coalesce("winner.cartoon", lit(majority_label)).alias("predicted"),
        coalesce(
            col("winner.votes") / (col("all_votes") + _CONFIDENCE_SMOOTHING),
            lit(majority_prior),
        ).alias("confidence"),
    )


def held_out_accuracy(predictions: DataFrame) -> float | None:
    """Return the prediction accuracy on the test split, or None if it is empty."""
    return (
        predictions.filter(col("split") == TEST)
        .agg(expr("avg(int(predicted <=> cartoon))"))
        .first()[0]
    )


def _compute_word_weights(training: DataFrame, priors: DataFrame) -> DataFrame:
    top_labels = (
        training.select("cartoon", explode("words").alias("word"))
        .groupBy("word", "cartoon")
        .count()
        .groupBy("word")
        .agg(
            F.max(struct("count", "cartoon")).alias("top"),
            F.sum("count").alias("reels"),
        )
        .select(
            "word",
            "top.cartoon",
            (col("top.count") / (col("reels") + _PRIOR_REELS)).alias("share"),
        )
    )
    informative_words = skew_join(top_labels, priors, ["cartoon"]).filter(
        "share > prior"
    )
    return informative_words.selectExpr(
        "word", "cartoon", "pow(share - prior, 2) as weight"
    )
