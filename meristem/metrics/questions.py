"""Natural-language question answering. The model selects a request; it never computes a metric."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.metrics.answers import MetricLayer
from meristem.metrics.glossary import glossary_examples
from meristem.metrics.intent import (
    IntentClassifier,
    labelled_examples,
    reviewed_examples,
)
from meristem.metrics.requests import OK, REQUEST_COLUMNS, MetricRequest
from meristem.operators.rows import union_all
from meristem.sources import folders
from meristem.sources.tables import has_table, read_table

# Tables of user questions in a data directory that supply training examples.
_EXAMPLE_BUILDERS = {
    "metric_questions": labelled_examples,
    "triaged_questions": reviewed_examples,
}


class QuestionNotUnderstood(ValueError):
    """Raised when a question maps to no clear approved request. ``reason`` is its triage status."""

    def __init__(self, question: str, reason: str):
        super().__init__(
            f"{reason}: {question!r} does not plainly ask for revenue, customers, activation or "
            "repeat purchases, with an approved grouping and channel and over all time"
        )
        self.reason = reason


def train_classifier(
    spark: SparkSession, *examples: DataFrame, model_dir: str | None = None
) -> IntentClassifier:
    """Train a classifier on the glossary and any additional examples."""
    return IntentClassifier.learn(
        union_all([glossary_examples(spark), *examples]), model_dir
    )


def load_or_train_classifier(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> IntentClassifier:
    """Load the classifier from ``model_dir`` if present, else train on labels in ``data_dir``."""
    if model_dir and folders.list_folder(spark, model_dir):
        return IntentClassifier.load(spark, model_dir)
    table_names = (
        name for name in _EXAMPLE_BUILDERS if has_table(spark, data_dir, name)
    )
    examples = (
        _EXAMPLE_BUILDERS[name](read_table(spark, data_dir, name))
        for name in table_names
    )
    return train_classifier(spark, *examples, model_dir=model_dir)


def parse_question(
    spark: SparkSession, classifier: IntentClassifier, question: str
) -> MetricRequest:
    """Parse a single question into an approved metric request."""
    question_df = spark.range(1, numPartitions=1).select(
        F.lit(question).alias("question")
    )
    status, *request = (
        classifier.triage(question_df).select("status", *REQUEST_COLUMNS).first()
    )
    if status != OK:
        raise QuestionNotUnderstood(question, status)
    return MetricRequest(*request)


def answer_questions(
    questions: DataFrame, classifier: IntentClassifier, layer: MetricLayer
) -> DataFrame:
    """Return each question's predicted request and answer, with one row per measure value.

    ``status`` comes from :meth:`IntentClassifier.triage`. Rejected questions have no values.
    """
    requests = (
        classifier.triage(questions)
        .withColumnRenamed("status", "verdict")
        .drop("question")
    )
    return (
        layer.answer_each(requests)
        .drop("status")
        .withColumnRenamed("verdict", "status")
    )
