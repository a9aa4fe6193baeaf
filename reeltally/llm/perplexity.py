"""Score document quality by perplexity under a language model trained on a trusted reference corpus.

Based on Wenzek et al., "CCNet" (2020). Perplexity varies across languages, so documents are ranked per language.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, floor, lit, log

from reeltally.llm.documents import deduplicate_by_doc_id
from reeltally.llm.kneser_ney import TrigramModel
from reeltally.llm.stages import materialize_and_clean_up
from reeltally.toolkit.keyed import skew_join

# Perplexities within about 0.1% of each other share a histogram bin, which bounds the number of rows per language.
_STEPS_PER_NAT = 1000


def classify_by_perplexity(
    documents: DataFrame,
    model: TrigramModel,
    keep_quantile: float = 0.9,
    language_col: str = "lang",
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``n_words``, ``perplexity``, ``quantile``, ``bucket`` and ``kept`` per document.

    ``quantile`` is the fraction of documents in the same language with a lower perplexity, computed without sampling.
    Its terciles define the ``head``, ``middle`` and ``tail`` buckets, and ``kept`` is true when it is below
    ``keep_quantile``. Ties get the same result. Documents from the model's training set are biased toward ``head``.

    A text with no words has a null perplexity, quantile and bucket, and is not kept. Null languages form their own
    group. Null and duplicate ids are handled by ``deduplicate_by_doc_id``, and other columns are ignored. Empty input
    returns no rows.
    """
    documents = deduplicate_by_doc_id(documents)

    def compute_perplexities() -> DataFrame:
        languages = documents.select("doc_id", col(language_col).alias("language"))
        return languages.join(model.surprisals(documents), "doc_id").selectExpr(
            "doc_id",
            "language",
            "n_predictions - 1 as n_words",
            "if(n_predictions > 1, exp(surprisal / n_predictions), null) as perplexity",
        )

    scored = materialize_and_clean_up(
        documents.sparkSession, "perplexities", compute_perplexities
    )
    scored = scored.withColumn("step", floor(log("perplexity") * _STEPS_PER_NAT))
    histogram = scored.filter("step is not null").groupBy("language", "step").count()
    language_window = Window.partitionBy("language")
    count_below = F.sum("count").over(language_window.orderBy("step")) - col("count")
    quantiles = histogram.select(
        "language",
        "step",
        (count_below / F.sum("count").over(language_window)).alias("quantile"),
    )
    return (
        skew_join(scored, quantiles, ["language", "step"], "left")
        .drop("step")
        .withColumns(
            {
                "bucket": expr(
                    "get(array('head', 'middle', 'tail'), int(3 * quantile))"
                ),
                "kept": coalesce(col("quantile") < keep_quantile, lit(False)),
            }
        )
    )
