"""Queries for the approved metrics over a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.metrics import requests
from meristem.metrics.answers import MetricLayer
from meristem.metrics.intent import (
    IntentClassifier,
    is_labelled,
    labelled_examples,
    reviewed_examples,
)
from meristem.metrics.questions import (
    answer_questions,
    load_or_train_classifier,
    train_classifier,
)
from meristem.metrics.requests import REQUEST_COLUMNS, MetricRequest
from meristem.models.warehouse import Warehouse
from meristem.sources.tables import read_table

_ANSWER_COLUMNS = ("group_value", "measure", "measure_value")


def metric_for_channel(
    spark: SparkSession,
    data_dir: str,
    request: MetricRequest = MetricRequest(
        "repeat_purchase_rate", "signup_month", "referral"
    ),
) -> DataFrame:
    """Evaluate one metric request; defaults to the referral repeat purchase rate by cohort.

    Revenue and customer counts are sorted by descending value; rates are sorted by group.
    """
    return _build_metric_layer(spark, data_dir).answer(request)


def metric_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue by acquisition channel and overall, for every approved channel filter.

    Covers all ten revenue requests, keyed by ``channel``, ``group_by`` and ``group_value``.
    The overall value is the sum of the channels, so it excludes unknown customers and those without
    a channel, and can be lower than the daily mart's total.
    """
    return _build_metric_layer(spark, data_dir).all_answers(requests.REVENUE)


def metric_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers by acquisition channel and overall, for every approved channel filter.

    Unlike the revenue metric, the overall value includes customers without a channel, so it can
    exceed the sum of the channels.
    """
    return _build_metric_layer(spark, data_dir).all_answers(requests.CUSTOMER_COUNT)


def metric_activation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of customers who ever activated, for every approved grouping and channel.

    This is a lifetime rate between 0 and 1, unlike the same-day ratio in the daily mart.
    ``signups`` counts customers in the dimension that have a channel, not signup events.
    """
    return _build_metric_layer(spark, data_dir).all_answers(requests.ACTIVATION_RATE)


def metric_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat purchase rates by signup month and overall, for every approved channel filter.

    Uses the customer dimension, so duplicate customer rows count once. Overall rows contain only
    purchasers, repeat purchasers and their ratio.
    """
    return _build_metric_layer(spark, data_dir).all_answers(
        requests.REPEAT_PURCHASE_RATE
    )


def metric_request_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result or rejection reason for each row of ``metric_requests``.

    Result schemas differ by metric, so the output is in long format:
    ``group_value, measure, measure_value``. Sources are read once for all requests.
    """
    answers = _build_metric_layer(spark, data_dir).answer_each(
        read_table(spark, data_dir, "metric_requests")
    )
    return answers.select("request_id", "status", *_ANSWER_COLUMNS)


def question_intent_classifier(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the metric request for each row of ``metric_questions``, training on earlier labels.

    Questions asked on or after ``learn_before`` are held out for evaluation. A prediction is
    always an approved request, or null for a blank question.
    """
    questions = read_table(spark, data_dir, "metric_questions")
    is_training = is_labelled() & (F.col("asked_at").cast("date") < learn_before)
    classifier = IntentClassifier.learn(labelled_examples(questions.where(is_training)))
    return classifier.classify(questions).select(
        "question_id", is_training.alias("is_training"), *REQUEST_COLUMNS
    )


def question_triage(
    spark: SparkSession, data_dir: str, learn_before: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the metric request or rejection reason for each row of ``triaged_questions``.

    Trains on the glossary and on reviewed questions asked before ``learn_before``. Later questions
    are held out for evaluation.
    """
    questions = read_table(spark, data_dir, "triaged_questions")
    is_training = F.isnotnull("label_status") & (
        F.col("asked_at").cast("date") < learn_before
    )
    classifier = train_classifier(
        spark, reviewed_examples(questions.where(is_training))
    )
    return classifier.triage(questions).select(
        "question_id", is_training.alias("is_training"), "status", *REQUEST_COLUMNS
    )


def question_answering(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Map each row of ``metric_questions`` to a metric request and answer or reject it.

    Returns one row per question and measure value, including the predicted request so the user can
    verify it. A question that is blank, ambiguous, or uses an unsupported metric, grouping, channel
    or filter gets a single row with the reason in ``status``. If ``model_dir`` is given, the
    classifier is trained once and persisted there.
    """
    questions = read_table(spark, data_dir, "metric_questions").select(
        "question_id", "question"
    )
    classifier = load_or_train_classifier(spark, data_dir, model_dir)
    answers = answer_questions(
        questions, classifier, _build_metric_layer(spark, data_dir)
    )
    return answers.select("question_id", "status", *REQUEST_COLUMNS, *_ANSWER_COLUMNS)


def _build_metric_layer(spark: SparkSession, data_dir: str) -> MetricLayer:
    return MetricLayer(Warehouse(spark, data_dir))
