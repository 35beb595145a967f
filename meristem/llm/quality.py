"""Quality filters that drop documents that are too short, too repetitive, or perplexity outliers.

High perplexity usually indicates garbled text, and low perplexity usually indicates templated
text. Typical perplexity varies by language, so each language gets its own bounds.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.columns import first_matching_label
from meristem.llm.copies import (
    compute_duplicate_weights,
    text_key,
    with_duplicate_weights,
)
from meristem.llm.kneser_ney import (
    NgramModel,
    language_key,
    perplexities,
    train_ngram_model,
)
from meristem.llm.rows import with_row_identity, identity, unpack_row
from meristem.llm.text_measures import MEASURES, text_measures
from meristem.operators.skew import broadcast_or_salted_join
from meristem.sources.folders import materialize

# Bin width of the histogram used to estimate log-perplexity quartiles.
_BIN_WIDTH = 1e-3
# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds, and the allowed deviation from a language's median log-perplexity.

    The spread is a standard deviation estimated from the IQR, floored at ``min_spread``. It is
    widened for shorter-than-average texts, whose perplexity has higher sampling variance.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    spreads_below: float = 3.0
    spreads_above: float = 3.0
    min_spread: float = 0.02


def assess_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Evaluate the quality rules for each row, using its full ``text`` and its ``lang``.

    The result has ``doc_id``, the :func:`text_measures`, ``base_failed``, ``kept``, the rejection
    ``reason``, ``perplexity``, ``min_perplexity``, ``max_perplexity`` and the row's ``identity``.
    The model is trained on the input documents unless one is given. The bounds are inclusive and
    computed from all documents that pass the base rules. Exact and near duplicates share the
    weight of one text, so their count biases neither the model nor the bounds.

    A null or empty text has no words and fails. A null ``lang`` counts as a separate language.
    Languages missing from a supplied model are checked against the base rules only. Duplicate
    texts, duplicate rows and rows without an id each get a result. Other columns are ignored, and
    empty input produces empty output.
    """
    duplicate_weights = compute_duplicate_weights(documents)
    scored = perplexities(
        documents,
        model or train_ngram_model(documents, copies=duplicate_weights),
        identity(documents),
        language_key(),
        text_key(),
        text_measures(documents.sparkSession).alias("measures"),
    )
    scored = materialize(scored, "perplexities").select("*", "measures.*")
    too_short = F.col("n_words") < rules.min_words
    repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = too_short | repetitive
    perplexity = F.col("perplexity")
    base_passed = scored.where(~base_failed & perplexity.isNotNull()).select(
        "text_key", "language", "perplexity", "n_predicted"
    )
    language_stats = _compute_perplexity_stats(
        with_duplicate_weights(base_passed, duplicate_weights)
    )

    length_factor = F.sqrt(
        F.greatest(F.col("typical_length") / F.col("n_predicted"), F.lit(1))
    )
    spread = F.greatest("spread", F.lit(rules.min_spread)) * length_factor
    lower_bound = F.exp(F.col("median") - rules.spreads_below * spread)
    upper_bound = F.exp(F.col("median") + rules.spreads_above * spread)
    reason = first_matching_label(
        {
            "too_short": too_short,
            "repetitive": repetitive,
            "low_perplexity": perplexity < lower_bound,
            "high_perplexity": perplexity > upper_bound,
        }
    )
    return broadcast_or_salted_join(
        scored, language_stats, ["language"], "left"
    ).select(
        "identity.doc_id",
        *MEASURES,
        base_failed.alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "perplexity",
        lower_bound.alias("min_perplexity"),
        upper_bound.alias("max_perplexity"),
        "identity",
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    model: NgramModel | None = None,
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    rejected = (
        assess_quality(documents, rules, model).where(~F.col("kept")).select("identity")
    )
    return unpack_row(
        with_row_identity(documents).join(rejected, "identity", "left_anti")
    )


def _compute_perplexity_stats(scored: DataFrame) -> DataFrame:
    """Compute the log-perplexity ``median`` and ``spread`` and the mean length per language."""
    window = Window.partitionBy("language")
    cdf = F.sum("count").over(window.orderBy("bin")) / F.sum("count").over(window)
    q1, median, q3 = (
        F.min(F.when(F.col("reached") >= quantile, F.col("bin"))) * _BIN_WIDTH
        for quantile in (0.25, 0.5, 0.75)
    )
    weighted_length = F.sum(F.col("share").cast("decimal(10,0)") * F.col("n_predicted"))
    return (
        scored.groupBy(
            "language", F.rint(F.log("perplexity") / _BIN_WIDTH).alias("bin")
        )
        .agg(F.sum("share").alias("count"), weighted_length.alias("predicted"))
        .withColumn("reached", cdf)
        .groupBy("language")
        .agg(
            median.alias("median"),
            ((q3 - q1) / _IQR_PER_STDDEV).alias("spread"),
            (F.sum("predicted").cast("double") / F.sum("count")).alias(
                "typical_length"
            ),
        )
    )
