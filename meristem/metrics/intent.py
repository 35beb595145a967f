"""Intent classification for natural-language questions, using models trained on examples.

Four small classifiers predict the metric, the grouping, the channel, and whether there is a filter.
Each can also predict that the question asks for something unsupported. Predictions are validated
like any other request, so no input text can produce an unapproved request.
"""

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.actions import run_concurrently, persisted, get_shuffle_partitions
from meristem.functions.columns import first_matching_label
from meristem.functions.text import fold_case, strip
from meristem.metrics.glossary import LABEL_CLASSES, NONE, UNSUPPORTED
from meristem.metrics.requests import (
    OK,
    OVERALL,
    REQUEST_COLUMNS,
    get_metric_breakdown,
    request_status,
)
from meristem.metrics.vocabulary import (
    familiar_spellings,
    find_out_of_vocabulary_questions,
)
from meristem.operators.skew import broadcast_or_salted_join
from meristem.sources.folders import materialize, scratch_folder, write_new

log = logging.getLogger(__name__)

EMPTY_QUESTION = "empty_question"
NOT_UNDERSTOOD = "not_understood"
# Reject a question if any prediction is below this confidence, rather than risk a wrong answer.
MIN_CONFIDENCE = 0.6

_VOCABULARY_TABLE = "familiar_spellings"
_NUM_FEATURES = 2**14
_TOLERANCE, _MAX_ITERATIONS = 1e-2, 1_000
# Each task sends a full gradient per iteration, so a few large tasks outperform many small ones.
_EXAMPLES_PER_TASK = 50_000


def is_usable(question: Column) -> Column:
    """Return whether the question is neither null nor blank."""
    return F.coalesce(strip(question) != "", F.lit(False))


def is_labelled() -> Column:
    """Return whether a row has a non-blank question and all three labels."""
    label_checks = (F.isnotnull(f"label_{name}") for name in REQUEST_COLUMNS)
    return F.least(is_usable(F.col("question")), *label_checks)


def labelled_examples(questions: DataFrame) -> DataFrame:
    """Build training examples from the questions labelled with an approved request.

    Each row has a ``question`` and a label for every target in ``LABEL_CLASSES``.
    """
    labels = (F.col(f"label_{name}").alias(name) for name in REQUEST_COLUMNS)
    examples = questions.where(is_labelled()).select("question", *labels)
    return examples.where(request_status() == OK).withColumn("filter", F.lit(NONE))


def reviewed_examples(triaged: DataFrame) -> DataFrame:
    """Return :func:`labelled_examples` plus rejected questions, labelled from ``label_status``.

    A rejection status identifies only the invalid part of a question, so unknown labels stay null.
    """
    label_status = F.col("label_status")
    metric_conditions = {
        NONE: label_status.isin("off_topic", "unclear"),
        UNSUPPORTED: label_status.endswith("metric"),
    }
    rejected = triaged.where(
        is_usable(F.col("question")) & (label_status != OK)
    ).select(
        "question",
        first_matching_label(metric_conditions).alias("metric"),
        F.when(label_status == "unsupported_channel", UNSUPPORTED).alias("channel"),
        F.when(label_status == "unsupported_filter", UNSUPPORTED)
        .otherwise(NONE)
        .alias("filter"),
    )
    return labelled_examples(triaged).unionByName(rejected, allowMissingColumns=True)


@dataclass(frozen=True)
class IntentClassifier:
    """One fitted model per target, plus the vocabulary. Both are None without training data."""

    model: PipelineModel | None
    familiar: DataFrame | None = None

    @classmethod
    def learn(
        cls, examples: DataFrame, model_dir: str | None = None
    ) -> "IntentClassifier":
        """Train on rows with a ``question`` and the ``LABEL_CLASSES`` columns (null if unknown).

        Duplicate examples are collapsed into sample weights. The models are saved to ``model_dir``
        for :meth:`load`, or to a scratch directory by default.
        """
        spark = examples.sparkSession
        model_dir = model_dir or scratch_folder(spark, "intent_models")
        with persisted(_training_rows(examples)) as training_data:
            num_examples = training_data.count()
            if not num_examples:
                return cls(None)
            _fit_and_save(
                training_data.coalesce(num_examples // _EXAMPLES_PER_TASK + 1),
                model_dir,
            )
        # A newly fitted model serializes its training summary, including the session, into every
        # task. That fails once the session has used an Observation. Reloading drops the summary.
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "IntentClassifier":
        """Load a classifier that :meth:`learn` saved to ``model_dir``."""
        paths = [f"{model_dir}/{target}" for target in LABEL_CLASSES]
        models = run_concurrently(spark, LogisticRegressionModel.load, paths)
        vocabulary = spark.read.schema("spelling STRING").parquet(
            f"{model_dir}/{_VOCABULARY_TABLE}"
        )
        return cls(PipelineModel(models), vocabulary)

    def classify(self, questions: DataFrame) -> DataFrame:
        """Add the closest approved request as ``metric, group_by, channel``, ignoring confidence.

        They are null if the question is null, blank or names no metric, or if there is no model.
        """
        if self.model is None:
            return questions.withColumns(
                dict.fromkeys(REQUEST_COLUMNS, F.lit(None).cast("string"))
            )
        is_overall = vector_to_array(F.col("group_by_chances"))[0] > 0.5
        group_by = F.when(is_overall, OVERALL).otherwise(
            get_metric_breakdown(F.col("metric"))
        )
        predictions = self._decide(
            _distinct_normalized_questions(questions)
        ).withColumn("group_by", group_by)
        request_cols = (
            F.when(request_status() == OK, F.col(n)).alias(n) for n in REQUEST_COLUMNS
        )
        return _join_predictions(
            predictions.select("wording", *request_cols), questions
        )

    def triage(self, questions: DataFrame) -> DataFrame:
        """Add a ``status`` and the predicted request, which is null unless the status is ``ok``.

        The other statuses are ``empty_question``, ``not_understood``, and ``unsupported_`` followed
        by ``metric``, ``grouping``, ``channel`` or ``filter``.
        """
        normalized = _distinct_normalized_questions(questions)
        oov_questions = find_out_of_vocabulary_questions(
            normalized, self.familiar
        ).withColumn("strange", F.lit(True))
        confidences = (
            F.array_max(vector_to_array(F.col(f"{name}_chances")))
            for name in LABEL_CLASSES
        )
        status = F.coalesce(
            F.when(F.col("metric") == NONE, NOT_UNDERSTOOD),
            F.nullif(request_status(), F.lit(OK)),
            F.when(F.col("filter") == UNSUPPORTED, "unsupported_filter"),
            F.when(
                F.col("strange") | (F.least(*confidences) < MIN_CONFIDENCE),
                NOT_UNDERSTOOD,
            ),
            F.lit(OK),
        )
        request_cols = (
            F.when(F.col("status") == OK, F.col(n)).alias(n) for n in REQUEST_COLUMNS
        )
        predictions = self._decide(normalized).join(oov_questions, "wording", "left")
        predictions = predictions.withColumn("status", status).select(
            "wording", "status", *request_cols
        )
        return _join_predictions(predictions, questions).fillna(
            {"status": EMPTY_QUESTION}
        )

    def _decide(self, normalized: DataFrame) -> DataFrame:
        """Predict all targets, repartitioning first because rows are small but costly to score."""
        normalized = normalized.repartition(
            get_shuffle_partitions(normalized.sparkSession), "wording"
        )
        predicted_labels = {
            name: F.get(F.lit(classes), F.col(f"{name}_position").cast("int"))
            for name, classes in LABEL_CLASSES.items()
        }
        return self.model.transform(_with_features(normalized)).withColumns(
            predicted_labels
        )


def _normalize_question() -> Column:
    """Normalize ``question`` to case-folded words separated and padded by single spaces.

    The text is not truncated. Null or blank questions yield null.
    """
    case_folded = fold_case(F.concat(F.lit(" "), "question", F.lit(" ")))
    normalized = F.regexp_replace(case_folded, r"[^\p{L}\p{N}]+", " ")
    return F.when(is_usable(F.col("question")), normalized).alias("wording")


def _distinct_normalized_questions(questions: DataFrame) -> DataFrame:
    """Materialize the distinct normalized questions so downstream steps do not recompute them."""
    return materialize(
        questions.select(_normalize_question()).distinct(), "wordings"
    ).dropna()


def _join_predictions(predictions: DataFrame, questions: DataFrame) -> DataFrame:
    """Join predictions back to the questions on their normalized text."""
    return broadcast_or_salted_join(
        questions.select("*", _normalize_question()), predictions, ["wording"], "left"
    ).drop("wording")


def _with_features(df: DataFrame) -> DataFrame:
    """Hash character 4-grams (robust to typos) and word bigrams of ``wording`` into features."""
    char_ngrams = F.regexp_extract_all("wording", F.lit("(?=(.{4}))"), 1)
    word_bigrams = F.regexp_extract_all("wording", F.lit(" (?=([^ ]+ [^ ]+))"), 1)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    tokenized = df.withColumn("terms", F.concat(char_ngrams, word_bigrams))
    return hashing_tf.setBinary(True).transform(tokenized).drop("terms")


def _training_rows(examples: DataFrame) -> DataFrame:
    """Return one row per distinct example, with ``features``, ``weight`` and label indices."""
    if "filter" not in examples.columns:
        examples = examples.withColumn("filter", F.lit(NONE))
    label_indices = [
        (F.array_position(F.lit(classes), F.col(name)) - 1).alias(name)
        for name, classes in LABEL_CLASSES.items()
    ]
    is_supported = F.forall(F.array(*LABEL_CLASSES), lambda label: label != UNSUPPORTED)
    is_answerable = is_supported & (F.col("metric") != NONE)
    return _with_features(
        examples.groupBy(_normalize_question(), *LABEL_CLASSES)
        .agg(F.count("*").alias("weight"))
        .select(
            "wording", "weight", is_answerable.alias("is_answerable"), *label_indices
        )
    )


def _fit_and_save(training_data: DataFrame, model_dir: str) -> None:
    def build_and_save(artifact: str) -> None:
        if artifact == _VOCABULARY_TABLE:
            write_new(familiar_spellings(training_data), f"{model_dir}/{artifact}")
            return
        model = _build_estimator(artifact).fit(training_data.dropna(subset=artifact))
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            log.warning("the model of a question's %s has not converged", artifact)
        model.save(f"{model_dir}/{artifact}")

    run_concurrently(
        training_data.sparkSession, build_and_save, [*LABEL_CLASSES, _VOCABULARY_TABLE]
    )


def _build_estimator(target: str) -> LogisticRegression:
    return LogisticRegression(
        labelCol=target,
        weightCol="weight",
        predictionCol=f"{target}_position",
        probabilityCol=f"{target}_chances",
        rawPredictionCol=f"{target}_margins",
        family="multinomial",
        regParam=1e-3,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=_TOLERANCE,
    )
