"""Vocabulary of answerable questions and out-of-vocabulary detection.

A linear model ignores unseen words and would classify "revenue by region" as "revenue". A question
is therefore answered only if all of its words are in the vocabulary, allowing for typos.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.metrics.glossary import NEUTRAL_WORDS
from meristem.operators.skew import broadcast_or_salted_join

# This share of a word's questions must be answerable, so one bad label cannot admit the word.
_MIN_ANSWERABLE_SHARE = 0.1
# In shorter words, a typo often produces another valid word. Longer tokens are not real words.
_TYPO_LENGTHS = (7, 40)


def familiar_spellings(examples: DataFrame) -> DataFrame:
    """Return each accepted ``spelling``: known words, one-letter deletions and unspaced bigrams.

    ``examples`` must have ``wording``, ``weight`` and ``is_answerable`` columns. Neutral words are
    added without variants.
    """

    def build_vocabulary(words: Column) -> DataFrame:
        share = F.sum(F.when(F.col("is_answerable"), F.col("weight"))) / F.sum("weight")
        tokens = examples.withColumn("word", F.explode(F.array_distinct(words)))
        shares = tokens.groupBy("word").agg(share.alias("share"))
        return shares.where(F.col("share") >= _MIN_ANSWERABLE_SHARE).select("word")

    bigrams = F.regexp_extract_all("wording", F.lit(" (?=([^ ]+ [^ ]+))"), 1)
    concatenated = build_vocabulary(
        F.transform(bigrams, lambda pair: F.replace(pair, F.lit(" ")))
    )
    neutral = examples.sparkSession.range(1).select(F.explode(F.lit(NEUTRAL_WORDS)))
    variants = build_vocabulary(_words()).select(_spelling_variants(shortest=2))
    return variants.union(concatenated).union(neutral).distinct()


def find_out_of_vocabulary_questions(
    questions: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each ``wording`` with a word not in the vocabulary, even after deleting one letter."""
    tokens = questions.select(
        "wording", F.explode(F.array_distinct(_words())).alias("word")
    )
    words = tokens.select("word").distinct()
    matched = words.select("word", _spelling_variants(_TYPO_LENGTHS[0])).join(
        vocabulary, "spelling"
    )
    unknown = words.join(matched, "word", "left_anti")
    return (
        broadcast_or_salted_join(tokens, unknown, ["word"]).select("wording").distinct()
    )


def _words() -> Column:
    return F.regexp_extract_all("wording", F.lit("[^ ]+"), 0)


def _spelling_variants(shortest: int) -> Column:
    """Explode ``word`` into itself and its one-letter deletions.

    The first letter is never deleted, since typos rarely occur there.
    """
    word, length = F.col("word"), F.length("word")
    positions = F.when(
        length.between(shortest, _TYPO_LENGTHS[1]), F.sequence(F.lit(2), length)
    )
    deletions = F.transform(positions, lambda pos: F.overlay(word, F.lit(""), pos, 1))
    return F.explode(F.array_append(F.coalesce(deletions, F.array()), word)).alias(
        "spelling"
    )
