"""Tests for language identification, validated by held-out accuracy."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from meristem.llm import queries
from meristem.llm.language_id import identify_languages, train_language_classifier
from meristem.llm.letter_features import LetterFeatures
from meristem.llm.linear_svm import fit_svm
from tests.comparing import rows
from tests.llm.building import EDGE_CASE_RECORDS, SYLLABLES, documents, generate_text


def make_labelled_records(seeds: range, num_words: int) -> list[tuple]:
    return [
        (seed, generate_text(seed, num_words, lang), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_language_classifier(
        documents(spark, make_labelled_records(range(30), 40))
    )


def test_trains_pairwise_classifiers_only_within_language_families(classifier):
    assert classifier.families == [("de", "en", "nl"), ("es", "fr"), ("ko",)]
    language_pairs = {
        left + right for left, right in classifier.machines if len(left + right) == 2
    }
    assert language_pairs == {("de", "en"), ("de", "nl"), ("en", "nl"), ("es", "fr")}


def test_identifies_unseen_short_texts_and_scores_unknown_script_low(classifier):
    _, texts, languages = zip(*make_labelled_records(range(100, 150), 8))
    predicted = classifier.predict(pa.array([*texts, "Съешь ещё этих мягких булок"]))
    assert np.mean(predicted["lang_pred"][:-1] == languages) >= 0.99
    assert np.median(predicted["score"]) > 0.7 > 0.55 > predicted["score"][-1]


def test_long_text_is_not_truncated(classifier):
    text = f"{generate_text(1, 2_000, 'de')} {generate_text(2, 20_000, 'es')}"
    assert classifier.predict(pa.array([text]))["lang_pred"].tolist() == ["es"]


def test_features_are_per_word_letter_ngrams():
    first, no_letters, second = LetterFeatures.of(
        pa.array(["İ, ab 1 AB", "1 ́", "ab i ab"])
    ).rows()
    # With word boundaries, "ab" has 2 unigrams, 3 bigrams, 2 trigrams, one 4-gram; "i" has 1, 2, 1.
    assert sorted((first[1] ** 2 * 20).round()) == [1] * 4 + [2] * 8
    assert len(no_letters[0]) == 0 and np.array_equal(first, second)


def test_fitted_svm_minimizes_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 4)) / 2
    labels = np.sign(points[:, 0] + rng.normal(size=60) / 4)
    weights = fit_svm([(np.arange(4), point) for point in points], labels, 4, cost=1)

    def loss(w):
        return w @ w / 2 + (np.maximum(0, 1 - labels * (points @ w)) ** 2).sum()

    assert all(
        loss(weights) < loss(weights + step) for step in rng.normal(size=(50, 4)) / 10
    )


def test_training_sample_is_bounded_and_ignores_duplicates_and_partitioning(spark):
    records = make_labelled_records(range(12), 20)
    sampled_model = train_language_classifier(
        documents(spark, records), examples_per_language=4
    )
    duplicated_df = documents(spark, records + records[:7] * 20).repartition(5)
    duplicated_model = train_language_classifier(duplicated_df, examples_per_language=4)
    full_model = train_language_classifier(duplicated_df)
    for class_pair, weights in sampled_model.machines.items():
        assert np.array_equal(weights, duplicated_model.machines[class_pair])
        assert np.count_nonzero(weights) < np.count_nonzero(
            full_model.machines[class_pair]
        )


def test_preserves_columns_and_marks_texts_without_letters_undetermined(odd_documents):
    result_df = identify_languages(
        odd_documents, train_language_classifier(odd_documents)
    )
    assert sorted(result_df.columns) == sorted(odd_documents.columns)
    actual = rows(result_df, "doc_id", "lang_pred", "score", "row")
    assert Counter(row[0] for row in actual) == Counter(
        record[0] for record in EDGE_CASE_RECORDS
    )
    assert {row[0] for row in actual if row[1:3] == ("und", 0)} == {
        None,
        40,
        41,
        42,
        43,
    }
    assert {row[1] for row in actual if row[0] in (44, 46, -48)} == {"en"}
    assert all(0 <= row[2] <= 1 and row[3] == "extra" for row in actual)


def test_handles_single_language_or_empty_training_set(spark, no_documents):
    single_lang_df = documents(spark, [(1, "hello", "en"), (2, "", "de")])
    for train_df, expected in (
        (single_lang_df, ("en", 1.0)),
        (no_documents, ("und", 0.0)),
    ):
        classifier = train_language_classifier(train_df)
        assert (
            rows(identify_languages(single_lang_df, classifier), "lang_pred", "score")[
                0
            ]
            == expected
        )
        assert identify_languages(no_documents, classifier).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, sample_dir, sample_documents):
    result = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in result
    )
    is_correct = [
        row.lang_pred == sample_documents[row.doc_id]["lang"]
        for row in result
        if row.held_out
    ]
    assert len(result) == len(sample_documents) and np.mean(is_correct) >= 0.98
