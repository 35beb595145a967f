"""Phrases for supported and unsupported requests, for training without labelled questions."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meristem.metrics.requests import OVERALL

# Labels for a part of a question that is absent, or that the metric layer does not support.
NONE, UNSUPPORTED = "none", "unsupported"

# Phrases for each metric, grouping, channel and filter. An empty string omits that part.
METRIC_PHRASES = {
    "revenue_by_channel": (
        "revenue",
        "the most revenue",
        "revenue per customer",
        "sales",
        "how much money came in",
        "how much did we earn",
    ),
    "customers_by_channel": (
        "how many customers",
        "how many customers came",
        "the most customers",
        "the number of customers",
        "the customer count",
        "how many people signed up",
    ),
    "activation_rate": (
        "the activation rate",
        "activation",
        "activations",
        "how many customers activated",
        "the share of signups who activate",
        "completed onboarding",
    ),
    "repeat_purchase_rate": (
        "the repeat purchase rate",
        "repeat purchases",
        "repeat buyers",
        "how many customers buy again",
        "the share with a second order",
        "returning customers",
    ),
    NONE: ("", "it", "how do I", "who is", "will it", "this one", "my report"),
    UNSUPPORTED: (
        "how many customers churned",
        "how many customers cancelled",
        "the churn rate",
        "the refund rate",
        "profit",
        "the cost per customer",
        "the revenue forecast",
    ),
}
GROUPING_PHRASES = {
    OVERALL: ("", "overall", "", "in total", "", "altogether"),
    "acquisition_channel": (
        "by channel",
        "by acquisition channel",
        "for each channel",
        "per source",
        "which acquisition channel",
        "which channel",
    ),
    "signup_month": (
        "by signup month",
        "for each signup month",
        "per month",
        "per cohort",
        "which cohort",
        "monthly",
    ),
    UNSUPPORTED: ("by country", "per plan", "for each campaign", "by day", "weekly"),
}
CHANNEL_PHRASES = {
    "all": ("", "", "", "", "for everyone"),
    "organic": ("organic", "from organic", "organically"),
    "paid_search": ("paid search", "from paid search", "via search ads"),
    "paid_social": ("paid social", "from paid social", "via social media ads"),
    "referral": ("referral", "from referrals", "referred by friends"),
    UNSUPPORTED: ("from email", "via affiliates", "from radio ads"),
}
FILTER_PHRASES = {
    NONE: ("",) * 24,
    UNSUPPORTED: (
        "last week",
        "last month",
        "this month",
        "this year",
        "since March",
        "in 2024",
        "excluding",
        "without",
        "not",
        "except",
        "on the pro plan",
        "above 100",
    ),
}
QUESTION_PREFIXES = (
    "",
    "what is",
    "show me",
    "tell me",
    "what was",
    "can you find",
    "please give me",
)

# Words that can appear in a question without changing its intent.
NEUTRAL_WORDS = """
    a about acquired across all an are at be been best biggest break breakdown bring brings broken
    brought channels cohorts come comes compare could do does down earned earns every far generate
    generated generates get got had has have hello hi highest i know largest least like list lowest
    made make makes months need our percentage rates s see so sources split thank thanks that there
    through to top us want were would
""".split()

# The classification targets for a question, each mapped to its class labels.
LABEL_CLASSES = {
    "metric": list(METRIC_PHRASES),
    "group_by": list(GROUPING_PHRASES),
    "channel": list(CHANNEL_PHRASES),
    "filter": list(FILTER_PHRASES),
}


def glossary_examples(spark: SparkSession) -> DataFrame:
    """Generate two synthetic training examples for each pair of metric and channel phrases.

    Each row has a ``question`` and a label for every target in ``LABEL_CLASSES``.
    """
    rng, examples = random.Random(0), []
    for metric, channel, _ in product(
        _label_phrase_pairs(METRIC_PHRASES),
        _label_phrase_pairs(CHANNEL_PHRASES),
        range(2),
    ):
        grouping = rng.choice(_label_phrase_pairs(GROUPING_PHRASES))
        condition = rng.choice(_label_phrase_pairs(FILTER_PHRASES))
        parts = {
            "metric": metric,
            "filter": condition,
            "channel": channel,
            "group_by": grouping,
        }
        question = " ".join(
            [rng.choice(QUESTION_PREFIXES), *(phrase for _, phrase in parts.values())]
        )
        labels = {target: label for target, (label, _) in parts.items()}
        examples.append({"question": question} | labels)
    return spark.createDataFrame(pa.Table.from_pylist(examples))


def _label_phrase_pairs(
    phrases_by_label: dict[str, tuple[str, ...]],
) -> list[tuple[str, str]]:
    return [
        (label, phrase)
        for label, phrases in phrases_by_label.items()
        for phrase in phrases
    ]
