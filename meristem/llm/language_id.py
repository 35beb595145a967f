"""Two-stage language identification: predict the family, then the language within it.

Each family has a one-vs-rest linear support vector machine (SVM). Closely related languages are
hard to separate, so each pair within a family has a one-vs-one SVM, and the language with the most
votes is chosen. The SVMs are fitted in parallel tasks, each on a bounded sample.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.llm.letter_features import DIMENSIONS, LetterFeatures
from meristem.llm.linear_svm import fit_svm
from meristem.llm.rows import document_text, unpack_row, pack_row
from meristem.llm.tasks import make_arrow_udf, map_batches, runs, split_batches

UNDETERMINED = "und"

# Closely related languages by ISO 639-1 code. Any other label forms its own family.
LANGUAGE_FAMILIES = {
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "indo_aryan": ("bn", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
}

# The model and sample quotas are broadcast. This many SVMs take 256 MiB, for over 1,000 languages.
MAX_BINARY_CLASSIFIERS = 2_048
# Text hashes are bucketed on a log scale, in steps of about 6%, to find the smallest hashes
# without sorting all texts of a language.
_LEVELS_PER_NAT = 16

Family = tuple[str, ...]
# The languages in the positive and negative classes of a binary classifier.
ClassSplit = tuple[Family, Family]


class LanguageClassifier(NamedTuple):
    """The trained languages grouped by family, and the weights of each SVM."""

    families: list[Family]
    machines: dict[ClassSplit, np.ndarray]

    def predict(self, texts: pa.Array) -> dict:
        """Return ``lang_pred`` and ``score`` for a sub-batch of non-null texts."""
        features = LetterFeatures.of(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        margins = np.full(len(texts), -1.0)
        if self.families:
            splits = _build_one_vs_rest_splits(self.families)
            family_margins = [features.times(self.machines[split]) for split in splits]
            family_margins = np.array(family_margins or [np.ones(len(texts))])
            family_ids = np.where(
                np.diff(features.offsets) > 0, family_margins.argmax(axis=0), -1
            )
            for family_id in np.unique(family_ids[family_ids >= 0]):
                mask = family_ids == family_id
                languages[mask], min_margins = self._duel(
                    self.families[family_id], features.where(mask)
                )
                margins[mask] = np.minimum(family_margins[family_id, mask], min_margins)
        # Under the squared hinge loss, a margin of m estimates a probability of (1 + m) / 2.
        return {"lang_pred": languages, "score": np.clip((1 + margins) / 2, 0, 1)}

    def _duel(
        self, family: Family, features: LetterFeatures
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's one-vs-one winner and its minimum margin, which also breaks ties."""
        rows = np.arange(len(features.offsets) - 1)
        margins = np.ones((len(family), len(family), len(rows)))
        for i, j in combinations(range(len(family)), 2):
            margins[i, j] = features.times(self.machines[(family[i],), (family[j],)])
            margins[j, i] = -margins[i, j]
        min_margins = margins.min(axis=1)
        winners = np.lexsort([-min_margins, -(margins > 0).sum(axis=1)], axis=0)[0]
        return np.array(family, object)[winners], min_margins[winners, rows]


def train_language_classifier(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
    examples_per_language: int = 1_000,
    cost: float = 1.0,
) -> LanguageClassifier:
    """Train a classifier on up to ``examples_per_language`` distinct full texts per ``lang``.

    Sampling takes the texts with the smallest hashes, so it is deterministic. Rows with a null
    ``lang`` or no letters are ignored. A class with several languages samples equally from each.
    """
    spark = labelled.sparkSession
    valid_texts = labelled.select(F.col("lang").cast("string"), document_text())
    valid_texts = valid_texts.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    valid_texts = valid_texts.withColumns(
        {"lot": text_hash, "level": F.floor(F.log1p(text_hash) * _LEVELS_PER_NAT)}
    )
    level_counts = dict(
        _count_texts_by_level(valid_texts).take(MAX_BINARY_CLASSIFIERS + 1)
    )
    observed_families = _group_by_family(sorted(level_counts), families)
    pairwise_splits = [
        ((pos,), (neg,))
        for family in observed_families
        for pos, neg in combinations(family, 2)
    ]
    splits = _build_one_vs_rest_splits(observed_families) + pairwise_splits
    if len(splits) > MAX_BINARY_CLASSIFIERS:
        raise ValueError(
            f"these languages would need more than {MAX_BINARY_CLASSIFIERS} machines"
        )
    if not splits:
        return LanguageClassifier(observed_families, {})

    quotas = [
        {"machine": svm_id, "sign": sign, "lang": language}
        | _compute_sample_quota(
            level_counts[language], -(-examples_per_language // len(class_languages))
        )
        for svm_id, split in enumerate(splits)
        for sign, class_languages in zip((1, -1), split)
        for language in class_languages
    ]
    examples = (
        valid_texts.join(
            F.broadcast(spark.createDataFrame(pa.Table.from_pylist(quotas))), "lang"
        )
        .where(F.col("level") <= F.col("last_level"))
        .distinct()
        .repartitionById(len(splits), F.col("machine").cast("int"))
        .sortWithinPartitions("lot", "lang")
    )

    def fit_partition(batches):
        for svm_id, svm_batches in runs(batches, "machine"):
            rows, signs, language_counts = [], [], Counter()
            for sub_batch in split_batches(svm_batches):
                labels = sub_batch.select(["lang", "quota", "sign"]).to_pylist()
                for row, label in zip(
                    LetterFeatures.of(sub_batch["text"]).rows(), labels
                ):
                    language_counts[label["lang"]] += 1
                    if language_counts[label["lang"]] <= label["quota"]:
                        rows.append(row)
                        signs.append(label["sign"])
            weights = fit_svm(rows, signs, DIMENSIONS, cost).astype("<f4")
            yield {"machine": [svm_id], "weights": [weights.tobytes()]}

    fitted = map_batches(
        examples, fit_partition, "machine long, weights binary"
    ).collect()
    weights_by_split = {
        splits[svm_id]: np.frombuffer(weights, "<f4") for svm_id, weights in fitted
    }
    return LanguageClassifier(observed_families, weights_by_split)


def identify_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` from 0 to 1, based only on the full ``text``.

    A score of 0.5 means no evidence either way. Null texts and texts without letters get ``und``
    with score 0, as do all texts if the classifier has no languages. Ties break alphabetically.
    All rows, including duplicates, and all other columns are preserved. Existing ``lang_pred``
    and ``score`` columns are overwritten.
    """
    predictions = _predict_languages(documents, classifier)
    return unpack_row(
        predictions, {name: F.col(name) for name in ("lang_pred", "score")}
    )


def drop_unidentified(
    documents: DataFrame, classifier: LanguageClassifier, min_score: float = 0.52
) -> DataFrame:
    """Keep rows whose :func:`identify_languages` score is at least ``min_score``.

    A null ``lang`` is filled with the predicted language.
    """
    confident = _predict_languages(documents, classifier).where(
        F.col("score") >= min_score
    )
    row_with_lang = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return unpack_row(confident.select(row_with_lang.alias("row")))


def _predict_languages(
    documents: DataFrame, classifier: LanguageClassifier
) -> DataFrame:
    spark = documents.sparkSession
    broadcast_classifier = spark.sparkContext.broadcast(classifier)
    predict_udf = make_arrow_udf(
        spark,
        lambda texts: broadcast_classifier.value.predict(texts),
        "lang_pred string, score double",
    )
    predictions = documents.select(
        pack_row(documents), predict_udf(document_text()).alias("prediction")
    )
    return predictions.select("row", "prediction.*")


def _count_texts_by_level(texts: DataFrame) -> DataFrame:
    """Return each language's distinct text counts per hash level, in ascending level order."""
    counts = texts.groupBy("lang", "level").agg(F.count_distinct("lot").alias("texts"))
    return counts.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("level", "texts")))
    )


def _compute_sample_quota(
    level_counts: list[tuple[int, int]], sample_size: int
) -> dict[str, int]:
    """Return the sample quota and the highest hash level needed to fill it."""
    levels, counts = zip(*level_counts)
    sufficient_levels = (
        level
        for level, total in zip(levels, accumulate(counts))
        if total >= sample_size
    )
    return {"quota": sample_size, "last_level": next(sufficient_levels, levels[-1])}


def _group_by_family(
    languages: list[str], families: Mapping[str, Sequence[str]]
) -> list[Family]:
    family_by_language = {
        language: name for name, members in families.items() for language in members
    }
    grouped: dict[object, list[str]] = {}
    for language in languages:
        grouped.setdefault(family_by_language.get(language, (language,)), []).append(
            language
        )
    return list(map(tuple, grouped.values()))


def _build_one_vs_rest_splits(families: list[Family]) -> list[ClassSplit]:
    """Return a one-vs-rest split for each family, or no splits if there is only one family."""
    negative_classes = (
        sum(families[:i] + families[i + 1 :], ()) for i in range(len(families))
    )
    return [(family, rest) for family, rest in zip(families, negative_classes) if rest]
