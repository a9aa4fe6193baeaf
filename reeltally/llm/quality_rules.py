"""Rule-based quality filtering with a provable bound on the false rejection rate, using native DataFrame operations.

Based on Angelopoulos et al., "Learn then Test" (2021). A rule rejects a document whose signal exceeds a cutoff.
Candidate cutoffs lie on a geometric grid around a conventional default, and the labelled documents are split in two:

1. The *tuning* set selects each rule's best grid step. This fixes how strict the rules are relative to each other.
2. The *holdout* set tests every common shift of those steps, per stratum. A shift passes if an exact binomial test
   rejects the null hypothesis that the combined rules reject too many good documents.

The error level is divided among the strata (Bonferroni correction). Within a stratum, looser shifts reject fewer
documents, so fixed-sequence testing needs no further correction. The passing shift with the fewest errors is selected.
"""

from collections.abc import Sequence
from math import ceil, log, log1p
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    map_from_arrays,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reeltally.functions.evaluation import with_optimizer_barrier
from reeltally.llm.documents import to_binary_labels, text_or_empty
from reeltally.llm.stages import materialize
from reeltally.llm.text_measures import compute_text_metrics
from reeltally.toolkit.keyed import skew_join


class Rule(NamedTuple):
    """A quality rule. ``signal`` is a SQL expression over ``compute_text_metrics`` counts; higher is worse."""

    name: str
    signal: str
    customary_cutoff: float


RULES = (
    Rule("symbols", "n_symbols / n_words", 0.1),
    Rule("duplicate_lines", "n_dup_lines / n_words", 0.03),
    Rule("repeated_words", "n_repeat_words / n_words", 0.3),
    Rule("long_words", "word_chars / n_words", 10.0),
    Rule("short_words", "n_words / word_chars", 1 / 3),
)

# Documents matching this predicate are always rejected and are excluded from the false rejection guarantee.
BASELINE_RULE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"

_STEPS_PER_DOUBLING = 8
_MAX_STEP = 32
_TUNING_FRACTION = 0.2


class QualityFilterResult(NamedTuple):
    """Per-document verdicts and the calibrated cutoffs that produced them."""

    verdicts: DataFrame
    cutoffs: DataFrame


def filter_by_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
    rules: Sequence[Rule] = RULES,
) -> QualityFilterResult:
    """Evaluate all documents against cutoffs calibrated on those whose ``quality`` in ``labels`` is 1 (good) or 0.

    With probability at least ``1 - error_level``, the rules reject at most ``max_false_rejection`` of the good
    documents in all strata simultaneously. Strata with too few good documents to ever pass the test are ``pooled``,
    and the guarantee applies to the pool as a whole. Where no cutoffs pass, or there are no labels, no rule applies.

    ``verdicts`` contains ``doc_id``, ``stratum``, the text metrics, ``base_failed``, ``failed_rules`` and ``kept``.
    ``cutoffs`` contains a ``cutoffs`` map for each stratum that passed, with the test's counts and ``p_value``.

    Null and empty texts fail the baseline rule. Null is treated as its own stratum, and a signal equal to its cutoff
    passes. Every row gets a verdict, even with a null or duplicate id, but duplicate rows count as one example.
    Other columns are ignored, and empty input returns no rows.
    """
    metrics = documents.select(
        "doc_id",
        col(stratum).alias("stratum"),
        with_optimizer_barrier(compute_text_metrics(text_or_empty())),
    )
    metrics = materialize(metrics.select("doc_id", "stratum", "col.*"), "measures")
    metrics = metrics.withColumns(
        {
            "base_failed": expr(BASELINE_RULE),
            "steps": array(*map(_min_passing_step, rules)),
        }
    )

    examples = (
        metrics.filter("not base_failed")
        .select("doc_id", "stratum", "steps")
        .distinct()
    )
    examples = materialize(
        examples.join(to_binary_labels(labels, "quality"), "doc_id"), "examples"
    )
    is_tuning = pmod(xxhash64("doc_id"), lit(1000)) < 1000 * _TUNING_FRACTION
    tuned_steps = _tune_steps(examples.filter(is_tuning), len(rules))

    excess_steps = [col("steps")[i] - step for i, step in enumerate(tuned_steps)]
    holdout = examples.filter(~is_tuning).select(
        "stratum", "label", array_max(array(*excess_steps)).alias("step")
    )
    shifts = materialize(
        _calibrate_shifts(holdout, max_false_rejection, error_level), "shifts"
    )

    failed_rules = array_compact(
        array(
            *(
                when(excess > col("shift"), rule.name)
                for rule, excess in zip(rules, excess_steps)
            )
        )
    )
    verdicts = skew_join(
        metrics, shifts.select("stratum", "shift"), ["stratum"], "left"
    )
    verdicts = verdicts.withColumns(
        {
            "failed_rules": failed_rules,
            "kept": ~col("base_failed") & (size(failed_rules) == 0),
        }
    )
    rule_names = array(*(lit(rule.name) for rule in rules))
    cutoff_values = array(
        *(
            _cutoff_at_step(rule, col("shift") + step)
            for rule, step in zip(rules, tuned_steps)
        )
    )
    cutoffs = shifts.withColumn("cutoffs", map_from_arrays(rule_names, cutoff_values))
    return QualityFilterResult(verdicts.drop("steps", "shift"), cutoffs.drop("shift"))


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial probability ``P(X <= successes)``, summed in log space to avoid underflow."""

    def add_term(acc: Column, k: Column) -> Column:
        log_term = (
            acc["term"]
            + F.log((trials - k + 1) / k)
            + log(probability / (1 - probability))
        )
        log_total = greatest(log_term, acc["total"]) + F.log1p(
            exp(-F.abs(log_term - acc["total"]))
        )
        return when(k == 0, acc).otherwise(
            struct(log_term.alias("term"), log_total.alias("total"))
        )

    log_p_zero = trials * log1p(-probability)
    initial = struct(log_p_zero.alias("term"), log_p_zero.alias("total"))
    return least(
        exp(aggregate(sequence(lit(0), successes), initial, add_term)["total"]),
        lit(1.0),
    )


def _min_passing_step(rule: Rule) -> Column:
    """Return the lowest step whose cutoff the signal does not exceed. A zero signal passes at every step."""
    log_ratio = log2(
        when(col("n_words") > 0, expr(rule.signal)) / rule.customary_cutoff
    )
    return coalesce(F.ceil(log_ratio * _STEPS_PER_DOUBLING), lit(-2 * _MAX_STEP))


def _cutoff_at_step(rule: Rule, step: Column) -> Column:
    return rule.customary_cutoff * F.pow(2.0, step / _STEPS_PER_DOUBLING)


def _compute_error_curves(examples: DataFrame, keys: list[str]) -> DataFrame:
    """Count ``good`` examples, false rejections (``rejected``) and total ``errors`` per key and ``step``."""
    clamped_step = greatest(least("step", lit(_MAX_STEP + 1)), lit(-_MAX_STEP)).alias(
        "step"
    )
    histogram = examples.groupBy(*keys, "label", clamped_step).count()
    bins = histogram.groupBy(*keys).agg(
        collect_list(struct("label", "step", "count")).alias("bars")
    )
    grid = bins.withColumn("step", explode(sequence(lit(-_MAX_STEP), lit(_MAX_STEP))))
    conditions = {
        "good": "bar.label",
        "rejected": "bar.label and bar.step > step",
        "errors": "bar.label = (bar.step > step)",
    }
    return grid.select(
        *keys,
        "step",
        *(
            expr(
                f"aggregate(bars, 0L, (total, bar) -> total + if({condition}, bar.count, 0))"
            ).alias(name)
            for name, condition in conditions.items()
        ),
    )


def _select_best_steps(error_curves: DataFrame, keys: list[str]) -> DataFrame:
    """Select the step with the fewest errors per key. Ties go to the step nearest 0, then to the looser one."""
    rank = row_number().over(
        Window.partitionBy(*keys).orderBy("errors", F.abs("step"), desc("step"))
    )
    return error_curves.withColumn("rank", rank).filter("rank = 1").drop("rank")


def _tune_steps(examples: DataFrame, rule_count: int) -> list[int]:
    by_rule = examples.select("label", posexplode("steps").alias("rule", "step"))
    best_steps = dict(
        _select_best_steps(_compute_error_curves(by_rule, ["rule"]), ["rule"])
        .select("rule", "step")
        .collect()
    )
    return [best_steps.get(rule, 0) for rule in range(rule_count)]


def _calibrate_shifts(
    holdout: DataFrame, max_false_rejection: float, error_level: float
) -> DataFrame:
    good_counts = holdout.groupBy("stratum").agg(count_if("label").alias("good"))
    alpha = error_level / max(good_counts.count(), 1)
    # Below this many good documents, the test cannot reach significance even with zero false rejections.
    is_too_small = col("good") < ceil(log(alpha) / log1p(-max_false_rejection))
    strata = good_counts.select(
        "stratum",
        is_too_small.alias("pooled"),
        when(~is_too_small, col("stratum")).alias("tested_as"),
    )

    keys = ["pooled", "tested_as"]
    error_curves = _compute_error_curves(skew_join(holdout, strata, ["stratum"]), keys)
    candidates = error_curves.filter(
        col("rejected") <= col("good") * max_false_rejection
    )
    tested = candidates.withColumn(
        "p_value", binomial_cdf(col("rejected"), col("good"), max_false_rejection)
    )
    selected = skew_join(
        strata, _select_best_steps(tested.filter(col("p_value") <= alpha), keys), keys
    )
    return selected.selectExpr(
        "stratum", "pooled", "step as shift", "good", "rejected", "p_value"
    )
