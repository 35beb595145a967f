"""Test metric requests and question answering. The questions in this module are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from meristem.metrics import queries, questions
from meristem.metrics.answers import MetricLayer
from meristem.metrics.intent import IntentClassifier
from meristem.metrics.requests import (
    METRICS,
    REQUEST_COLUMNS,
    MetricRequest,
    UnsupportedRequest,
)
from meristem.sources.tables import read_table
from tests.building import staged, write_data_folder
from tests.comparing import rows, select, sorted_rows


@pytest.fixture(scope="module")
def layer(spark):
    data = staged(
        spark,
        customers=[
            ("ann", "2024-02-01", "organic"),
            ("bob", "2024-01-01", "referral"),
            ("cy", "2024-01-01", "referral"),
            ("dee", None, None),
        ],
        orders=[
            (None, cid, None, "completed", "10")
            for cid in ("bob", "bob", "ann", "dee", "x")
        ],
        events=[
            (None, cid, None, "activation", "email")
            for cid in ("bob", "bob", "dee", "x")
        ],
    )
    return MetricLayer(data)


@pytest.fixture(scope="module")
def glossary_classifier(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    return questions.train_classifier(spark)


@pytest.mark.parametrize(
    ("asked", "answer"),
    [
        (
            ("revenue_by_channel", "acquisition_channel"),
            [("referral", 20, 10), ("organic", 10, 10)],
        ),
        (("revenue_by_channel", "overall"), [(30, 10)]),
        (("revenue_by_channel", "overall", "paid_social"), [(0, None)]),
        (("revenue_by_channel", "acquisition_channel", "paid_social"), []),
        (
            ("customers_by_channel", "acquisition_channel"),
            [("referral", 2), ("organic", 1)],
        ),
        (("customers_by_channel", "overall"), [(4,)]),
        (("customers_by_channel", "overall", "referral"), [(2,)]),
        (
            ("activation_rate", "acquisition_channel"),
            [("organic", 1, 0, 0), ("referral", 2, 1, 0.5)],
        ),
        (("activation_rate", "overall"), [(3, 1, 1 / 3)]),
        (("repeat_purchase_rate", "overall"), [(3, 1, 1 / 3)]),
        (
            ("repeat_purchase_rate", "signup_month"),
            [
                ("2024-01", 2, 1, 1, 0.5, 1),
                ("2024-02", 1, 1, 0, 1, 0),
                (None, 1, 1, 0, 1, 0),
            ],
        ),
    ],
)
def test_request_returns_expected_rows_in_order(layer, asked, answer):
    assert rows(layer.answer(MetricRequest(*asked))) == answer


def test_metric_reads_only_required_sources(spark, tmp_path):
    (tmp_path / "customers.csv").write_text(
        "customer_id,signup_date,acquisition_channel,country,plan\nann,,referral,,\n"
    )
    request = MetricRequest("customers_by_channel", "overall", "referral")
    assert rows(queries.metric_for_channel(spark, str(tmp_path), request)) == [(1,)]


@pytest.mark.parametrize(
    ("asked", "reason"),
    [
        (("profit", "country", "email"), "unsupported_metric"),
        ((None, "overall"), "unsupported_metric"),
        (("revenue_by_channel", "signup_month", "email"), "unsupported_grouping"),
        (("activation_rate", "overall", "Organic"), "unsupported_channel"),
        (("activation_rate", "overall", "all' OR 1=1 --"), "unsupported_channel"),
    ],
)
def test_request_validation_reports_first_unsupported_field(asked, reason):
    with pytest.raises(UnsupportedRequest) as exc_info:
        MetricRequest(*asked)
    assert exc_info.value.reason == reason


@pytest.mark.parametrize(
    ("question", "meaning"),
    [
        (
            "Which channel earns us the most revenue?",
            ("revenue_by_channel", "acquisition_channel"),
        ),
        (
            "how many custmers did referrals bring",
            ("customers_by_channel", "overall", "referral"),
        ),
        (
            "ACTIVATION RATE FOR PAID SEARCH",
            ("activation_rate", "overall", "paid_search"),
        ),
        (
            "Repeat purchases per signup month, please",
            ("repeat_purchase_rate", "signup_month"),
        ),
        (
            "Which channel generated most sales?",
            ("revenue_by_channel", "acquisition_channel"),
        ),
        (
            "Show the activation rate for each channel",
            ("activation_rate", "acquisition_channel"),
        ),
        (
            "Compare the repeat-purchase rate by cohort",
            ("repeat_purchase_rate", "signup_month"),
        ),
    ],
)
def test_parses_common_questions_without_labels(
    spark, glossary_classifier, question, meaning
):
    assert questions.parse_question(
        spark, glossary_classifier, question
    ) == MetricRequest(*meaning)


@pytest.mark.parametrize(
    "question", ["", " \t", "???", "is the kitchen open on Friday"]
)
def test_rejects_empty_and_off_topic_questions(spark, glossary_classifier, question):
    with pytest.raises(questions.QuestionNotUnderstood):
        questions.parse_question(spark, glossary_classifier, question)


UNSUPPORTED_QUESTIONS = {
    "revenue by signup month": "unsupported_grouping",
    "repeat purchase rate by channel": "unsupported_grouping",
    "revenue by country": "unsupported_grouping",
    "revenue from email": "unsupported_channel",
    "revenue last week": "unsupported_filter",
    "revenue excluding organic": "unsupported_filter",
    "how many customers churned": "unsupported_metric",
}
UNKNOWN_TERM_QUESTIONS = [
    "sales by region",
    "how many customers came from billboards",
    "revenue in the third quarter",
    "activation rate other than referral",
    "how many customers unsubscribed",
    "average revenue",
]


@pytest.mark.parametrize("learns_labels", [False, True])
def test_unsupported_questions_return_rejection_status_and_null_values(
    spark, glossary_classifier, sample_dir, layer, learns_labels
):
    classifier = (
        questions.load_or_train_classifier(spark, sample_dir)
        if learns_labels
        else glossary_classifier
    )
    texts = [*UNSUPPORTED_QUESTIONS, *UNKNOWN_TERM_QUESTIONS]
    questions_df = spark.createDataFrame(
        [(text, text) for text in texts], ["text", "question"]
    )
    answers = {
        row.text: row
        for row in questions.answer_questions(questions_df, classifier, layer).collect()
    }
    assert {
        text: answers[text].status for text in UNSUPPORTED_QUESTIONS
    } == UNSUPPORTED_QUESTIONS
    assert all(answers[text].status != "ok" for text in UNKNOWN_TERM_QUESTIONS)
    assert {(row.metric, row.measure_value) for row in answers.values()} == {
        (None, None)
    }


def test_triage_matches_holdout_labels(spark, sample_dir):
    labelled = read_table(spark, sample_dir, "triaged_questions").dropna(
        subset="label_status"
    )
    holdout = queries.question_triage(spark, sample_dir).where("NOT is_training")
    answer_rate = F.avg((F.col("status") == "ok").cast("int"))
    by_answerable = holdout.join(labelled, "question_id").groupBy(
        F.col("label_status") == "ok"
    )
    answer_rates = dict(rows(by_answerable.agg(answer_rate)))
    assert answer_rates[False] < 0.04 and answer_rates[True] > 0.75


def test_classifier_is_accurate_on_holdout_without_label_leakage(
    spark, sample_dir, tmp_path
):
    questions_df = read_table(spark, sample_dir, "metric_questions")
    predicted = queries.question_intent_classifier(spark, sample_dir)
    holdout = (
        predicted.join(questions_df, "question_id").where("NOT is_training").dropna()
    )
    is_correct = "metric = label_metric AND group_by = label_group_by AND channel = label_channel"
    assert holdout.where(is_correct).count() / holdout.count() > 0.9

    relabelled = [
        (
            row | {"label_channel": "organic"}
            if row["asked_at"] >= datetime(2025, 7, 1)
            else row
        )
        for row in questions_df.toArrow().to_pylist()
    ]
    relabelled_dir = write_data_folder(tmp_path, {"metric_questions": relabelled})
    rerun = queries.question_intent_classifier(spark, relabelled_dir)
    assert sorted_rows(rerun) == sorted_rows(predicted)


@pytest.mark.parametrize("metric", ["revenue_by_channel", "repeat_purchase_rate"])
def test_single_training_example_yields_valid_predictions(spark, tmp_path, metric):
    request = (metric, METRICS[metric].breakdown, "all")
    labels = dict(zip(("label_metric", "label_group_by", "label_channel"), request))
    question_rows = [
        {"question": "Maße?", **labels},
        {"question": " MASSE?\xa0"},
        {"question": "wrongly labelled", **labels, "label_channel": "fax"},
        {"question": "\xa0", **labels},
        {"question": None},
    ]
    before_cutoff = datetime(2025, 1, 1)
    records = [
        row | {"question_id": n, "asked_at": before_cutoff}
        for n, row in enumerate(question_rows)
    ]
    data_dir = write_data_folder(tmp_path, {"metric_questions": records})
    assert sorted_rows(queries.question_intent_classifier(spark, data_dir)) == [
        (0, True, *request),
        (1, False, *request),
        (2, True, *request),
        (3, False, None, None, None),
        (4, False, None, None, None),
    ]


def test_punctuation_only_examples_yield_supported_requests(spark):
    examples = spark.createDataFrame(
        [("?", "activation_rate", "overall", "all")] * 2
        + [("!", "revenue_by_channel", "acquisition_channel", "organic")],
        ["question", "metric", "group_by", "channel"],
    )
    classified = IntentClassifier.learn(examples).classify(examples.select("question"))
    assert set(rows(classified, *REQUEST_COLUMNS)) == {
        ("activation_rate", "overall", "all")
    }


def test_every_question_is_answered_with_reference_values_or_rejected(
    spark, sample_dir
):
    questions_df = read_table(spark, sample_dir, "metric_questions")
    answers = (
        queries.question_answering(spark, sample_dir)
        .join(questions_df, "question_id")
        .collect()
    )
    assert len({row.question_id for row in answers}) == questions_df.count()

    key_columns = ("metric", "group_by", "channel", "group_value", "measure")
    reference = {
        tuple(record[name] for name in key_columns): record["measure_value"]
        for record in select("SELECT * FROM metric_figures", sample_dir)
    }
    for row in answers:
        expected = (
            reference[tuple(row[name] for name in key_columns)]
            if row.status == "ok"
            else None
        )
        assert row.measure_value == pytest.approx(expected)
        assert (row.status == "empty_question") == (not (row.question or "").strip())
    off_topic = [row for row in answers if "offsite" in (row.question or "")]
    assert {row.status for row in off_topic} == {"not_understood"}
    label_matches = {
        a.question_id: a.metric == a.label_metric for a in answers if a.label_metric
    }
    assert sum(label_matches.values()) / len(label_matches) > 0.95


def test_triage_reads_input_once(spark, glossary_classifier):
    read_count = spark.sparkContext.accumulator(0)

    def record_read(question):
        read_count.add(1)
        return (question,)

    source = spark.sparkContext.parallelize(["revenue by channel"], 1).map(record_read)
    triaged = glossary_classifier.triage(
        spark.createDataFrame(source, "question STRING")
    )
    assert read_count.value == 1
    assert rows(triaged, "status", "metric") == [("ok", "revenue_by_channel")]
