"""Tests for quality rules, checked against SQL, a reference Kneser-Ney model and reviewed labels."""

import math
import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meristem.llm import kneser_ney, queries
from meristem.llm.copies import (
    FULL_WEIGHT,
    compute_duplicate_weights,
    text_key,
    with_duplicate_weights,
)
from meristem.llm.kneser_ney import BEGIN, END, perplexities, train_ngram_model
from meristem.llm.quality import assess_quality
from meristem.llm.text_measures import MEASURES, text_measures
from meristem.sources.folders import save
from tests.comparing import assert_matches_sql, rows, sorted_rows
from tests.llm.building import EDGE_CASE_RECORDS, SYLLABLES, documents, generate_text


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney, implemented recursively with plain dictionaries."""

    def __init__(self, texts: list[str], order: int, min_count: int):
        self.order, self.min_count = order, min_count
        self.counts = Counter(
            ngram[start:]
            for text in texts
            for ngram in self.grams(text)
            for start in range(order)
        )
        adjusted_counts = Counter(ngram[1:] for ngram in self.counts if len(ngram) > 1)
        adjusted_counts.update(
            {ngram: n for ngram, n in self.counts.items() if len(ngram) == order}
        )
        self.seen = Counter((len(ngram), n) for ngram, n in adjusted_counts.items())
        self.after = defaultdict(dict)
        for ngram, n in adjusted_counts.items():
            self.after[ngram[:-1]][ngram] = n

    def grams(self, text: str) -> list[bytes]:
        data = bytes([BEGIN] * (self.order - 1)) + text.encode() + bytes([END])
        return [
            data[start : start + self.order]
            for start in range(len(data) - self.order + 1)
        ]

    def discount(self, length: int, count: int) -> float:
        k = min(count, 3)
        n = [self.seen[length, frequency] for frequency in range(5)]
        if n[k] and n[1] + n[2]:
            estimate = k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
            if 0 < estimate < k:
                return estimate
        return kneser_ney.FALLBACK_DISCOUNTS[k - 1]

    def probability(self, ngram: bytes) -> float:
        if not ngram:
            return 1 / kneser_ney.VOCAB_SIZE
        successors = self.after[ngram[:-1]]
        discounted_probs = {
            successor: (n - self.discount(len(ngram), n)) / sum(successors.values())
            for successor, n in successors.items()
            if self.counts[successor] >= self.min_count
        }
        return discounted_probs.get(ngram, 0) + (
            1 - sum(discounted_probs.values())
        ) * self.probability(ngram[1:])

    def perplexity(self, text: str) -> float:
        log_probs = [math.log(self.probability(ngram)) for ngram in self.grams(text)]
        return math.exp(-sum(log_probs) / len(log_probs))


@pytest.mark.parametrize(
    ("order", "min_count", "array_length"), [(5, 2, 300), (2, 1, 2**19)]
)
def test_perplexities_match_reference_model(spark, order, min_count, array_length):
    corpus = {
        "en": [generate_text(n, 40) for n in range(8)] + [""],
        None: [generate_text(1, 90, "fr"), "é"],
    }
    train_records = [
        (0, text, lang) for lang, texts in corpus.items() for text in texts
    ]
    eval_records = train_records + [
        (0, text, lang) for lang in corpus for text in (generate_text(99, 20), "zq 中")
    ]
    model = train_ngram_model(
        documents(spark, train_records), order, min_count, array_length
    )
    assert len(model.frequent.value["keys"]) <= array_length
    assert model.shards.count() > 1

    scored_df = perplexities(
        documents(spark, [*eval_records, (0, "ja", "de")]), model, "lang", "text"
    )
    reference_models = {
        lang: ReferenceKneserNeyModel(texts, order, min_count)
        for lang, texts in corpus.items()
    }
    assert {(lang, text): value for lang, text, _, value in rows(scored_df)} == {
        (lang, text): pytest.approx(reference_models[lang].perplexity(text), rel=1e-5)
        for _, text, lang in eval_records
    } | {("de", "ja"): None}
    outcomes = (
        b"g an"[: order - 1] + bytes([byte]) for byte in range(kneser_ney.VOCAB_SIZE)
    )
    assert sum(map(reference_models["en"].probability, outcomes)) == pytest.approx(1)


def test_text_measures_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n\n": (0, 0, 0, 0, 0),
        "é\U0001f600\xa0x\v<#>": (2, 7, 3, 0, 0),
        "a\na\na \na\r\na": (5, 5, 0, 2, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e X a b c d\ne Y a b c d": (16, 16, 0, 0, 10),
    }
    measures_df = documents(spark, enumerate(expected)).select(
        "text", text_measures(spark)
    )
    assert {text: tuple(measures) for text, measures in rows(measures_df)} == expected


def test_perplexity_bounds_are_computed_per_language(spark):
    rng = random.Random(0)
    garbled = " ".join("".join(rng.choices("qzxjkv0179#", k=6)) for _ in range(150))
    text_by_reason = {
        "high_perplexity": garbled,
        "low_perplexity": " ".join(
            f"inging{rng.choice(SYLLABLES['en'])}ing" for _ in range(150)
        ),
        "repetitive": generate_text(7, 20) * 5,
        "too_short": generate_text(8, 9),
    }
    clean = [
        (n, generate_text(n, 150, lang), lang)
        for n in range(100)
        for lang in ("en", "ko")
    ]
    low_quality = [(-1 - n, text) for n, text in enumerate(text_by_reason.values())]
    results = (
        assess_quality(documents(spark, clean + low_quality))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.reason, row.kept) for row in results[3::-1]] == [
        (reason, False) for reason in text_by_reason
    ]
    assert sum(row.kept for row in results[4:]) >= 197
    assert min(row.max_perplexity for row in results) < max(
        row.min_perplexity for row in results
    )


def test_exact_duplicates_count_once_per_language_model(spark):
    texts = [generate_text(n, 40) for n in range(8)]
    distinct = [
        (n, text, lang) for n, text in enumerate(texts) for lang in ("en", None)
    ]
    corpus_df = documents(
        spark, distinct + [(n // 2, texts[0], "en") for n in range(30)]
    )
    scored = perplexities(corpus_df, train_ngram_model(corpus_df), "text").collect()
    reference_model = ReferenceKneserNeyModel(texts, order=5, min_count=2)
    expected = [reference_model.perplexity(row.text) for row in scored]
    assert [row.perplexity for row in scored] == pytest.approx(expected, rel=1e-5)


def test_each_near_duplicate_contributes_weighted_counts(spark):
    # The suffixes are synthetic. Each appears in exactly one text.
    suffixes = [word * 40 for word in (" zq", " xj", " kv")]
    corpus_df = documents(
        spark, enumerate(generate_text(1, 150) + suffix for suffix in suffixes)
    )
    eval_df = documents(spark, enumerate([*suffixes, " bf" * 40]))
    scores = dict(
        rows(
            perplexities(eval_df, train_ngram_model(corpus_df), "text").drop(
                "n_predicted"
            )
        )
    )
    assert [scores[suffix] for suffix in suffixes] == pytest.approx(
        [scores[suffixes[0]]] * 3
    )
    assert scores[suffixes[0]] < 2 < 20 < scores[" bf" * 40]


def test_texts_sharing_only_a_passage_keep_full_weight(spark):
    texts = [f"{generate_text(n, 150)} {generate_text(999, 30)}" for n in range(200)]
    assert compute_duplicate_weights(documents(spark, enumerate(texts))).isEmpty()


def test_unique_texts_are_weighted_without_a_shuffle(spark, tmp_path):
    records = enumerate(generate_text(n, 40) for n in [*range(40), 0, 0])
    corpus_df = save(documents(spark, records).repartition(4), str(tmp_path / "corpus"))
    tagged_df = corpus_df.select(
        "text", text_key(), F.spark_partition_id().alias("origin")
    )
    weighted_df = with_duplicate_weights(
        tagged_df, compute_duplicate_weights(corpus_df)
    )
    expected = sorted((generate_text(n, 40), FULL_WEIGHT) for n in range(40))
    assert sorted_rows(weighted_df, "text", "share") == expected
    partition_offsets = rows(
        weighted_df.select("text", F.spark_partition_id() - F.col("origin"))
    )
    assert (
        len(
            {
                offset
                for text, offset in partition_offsets
                if text != generate_text(0, 40)
            }
        )
        == 1
    )


@pytest.mark.parametrize("changed_words", [0, 8])
@pytest.mark.parametrize("share", [1 / 10, 1 / 3, 9 / 10])
def test_duplicate_group_does_not_skew_perplexity_bounds(spark, share, changed_words):
    # The garbled texts and the near duplicates are synthetic.
    rng = random.Random(0)

    def mutate_words(text: str, count: int, transform) -> str:
        words = text.split()
        for position in rng.sample(range(len(words)), count):
            words[position] = transform(words[position])
        return " ".join(words)

    clean = [
        (generate_text(n, 150, lang), lang)
        for n in range(100)
        for lang in ("en", "de", "fr", "ko")
    ]
    garbled = [
        (mutate_words(generate_text(200 + n, 150), 30, lambda word: word[::-1]), "en")
        for n in range(4)
    ]
    duplicates = [
        (
            mutate_words(
                generate_text(300, 150),
                changed_words,
                lambda _: generate_text(rng.getrandbits(32), 1),
            ),
            "en",
        )
        for _ in range(round(len(clean + garbled) * share / (1 - share)))
    ]
    records = [(n, *record) for n, record in enumerate(clean + garbled + duplicates)]
    results = assess_quality(documents(spark, records)).orderBy("doc_id").collect()
    assert [row.doc_id for row in results] == list(range(len(records)))
    assert sum(row.kept for row in results[:400:4]) >= 97
    assert [row.reason for row in results[400:404]] == ["high_perplexity"] * 4
    assert sum(row.kept for row in results[404:]) >= 0.97 * len(duplicates)


def test_query_matches_sql_measures_and_keeps_documents_labelled_good(
    spark, sample_dir
):
    quality_df = queries.document_quality(spark, sample_dir)
    measures_df = quality_df.select("doc_id", *MEASURES, "base_failed")
    assert_matches_sql(measures_df, "text_measures", sample_dir)
    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    good_doc_ids = {label["doc_id"] for label in labels if label["quality"]}
    kept_flags = [
        row.kept
        for row in quality_df.collect()
        if row.doc_id in good_doc_ids and not row.base_failed
    ]
    assert sum(kept_flags) >= 0.97 * len(kept_flags)
    assert quality_df.where("kept AND base_failed").isEmpty()


def test_assesses_every_edge_case_row(odd_documents):
    results = sorted_rows(
        assess_quality(odd_documents), "doc_id", "reason", "perplexity"
    )
    assert Counter(row[0] for row in results) == Counter(
        record[0] for record in EDGE_CASE_RECORDS
    )
    assert {row[0] for row in results if row[1] == "too_short"} == {
        None,
        40,
        41,
        42,
        43,
        45,
        47,
    }
    assert len({row for row in results if row[0] == 50}) == 1
    assert all(row[2] >= 1 for row in results)


def test_empty_input_returns_no_rows(no_documents):
    assert assess_quality(no_documents).isEmpty()
