"""Generalized linear models that are fitted by Spark ML and applied as a column expression."""

from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.actions import persisted

CUSTOMER_CATEGORIES = ("acquisition_channel", "country", "plan")

# Hash buckets per categorical column. Feature hashing keeps three columns within the Spark
# solver's limit of 4,096 features, regardless of their cardinality.
_TERMS_PER_CATEGORY = 1_301
# The ridge penalty is equivalent to a prior of this many rows, so it only affects small datasets.
_PRIOR_ROWS = 10
# Each iteration scans all rows. Convergence is quadratic, so after an update this small the next
# would be roughly its square.
_CONVERGENCE_TOLERANCE = 1e-3


def fit_chance(
    training: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    categories: Sequence[str] = CUSTOMER_CATEGORIES,
) -> Column:
    """Fit a logistic regression and return an expression for the probability of ``outcome``.

    The expression applies to any DataFrame with the same schema as ``training``.
    """
    return _fit(training, outcome, terms, categories, "binomial")


def fit_amount(
    training: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    categories: Sequence[str] = CUSTOMER_CATEGORIES,
) -> Column:
    """Fit a Poisson regression and return an expression for the expected value of ``outcome``.

    Negative outcomes are clipped to 0. Predictions are non-negative, and on the training set their
    sum matches the sum of the outcomes.
    """
    return _fit(training, F.greatest(outcome, F.lit(0)), terms, categories, "poisson")


def _fit(
    training: DataFrame,
    outcome: Column,
    terms: Mapping[str, Column],
    categories: Sequence[str],
    family: str,
) -> Column:
    """Fit a GLM on the non-constant features and return its prediction expression.

    Falls back to the mean outcome if the label or all features are constant.
    """
    label = outcome.cast("double")
    variation_checks = [
        F.min(value) < F.max(value) for value in (label, *terms.values())
    ]
    summary = training.agg(F.count("*"), F.avg(label), *variation_checks).first()
    row_count, label_mean, label_varies, *term_varies = summary
    features = [
        term.cast("double")
        for term, varies in zip(terms.values(), term_varies)
        if varies
    ]
    levels = _get_category_levels(training, categories)
    if not label_varies or not (features or levels):
        return F.lit(label_mean or 0.0)

    # Scale amounts by their mean so that regularization strength is independent of the currency.
    label_scale = label_mean if family == "poisson" else 1.0
    feature_array = F.concat(
        F.array(*features).cast("array<double>"), *map(_one_hot_encode, levels.items())
    )
    examples = training.select(
        array_to_vector(feature_array), label / label_scale
    ).toDF("features", "label")
    penalty = _PRIOR_ROWS / row_count
    estimator = GeneralizedLinearRegression(
        family=family, regParam=penalty, tol=_CONVERGENCE_TOLERANCE
    )
    with persisted(examples):
        model = estimator.fit(examples)
    coefficients = iter(model.coefficients.toArray().tolist())
    linear_predictor = sum(x * next(coefficients) for x in features) + F.lit(
        model.intercept
    )
    for category, buckets in levels.items():
        bucket_coefficients = F.map_from_arrays(
            F.lit(buckets), F.lit([next(coefficients) for _ in buckets])
        )
        linear_predictor += F.zeroifnull(bucket_coefficients[_bucket(category)])
    return (
        F.exp(linear_predictor) * label_scale
        if family == "poisson"
        else 1 / (1 + F.exp(-linear_predictor))
    )


def _bucket(category: str) -> Column:
    return F.pmod(F.hash(category), _TERMS_PER_CATEGORY)


def _get_category_levels(
    training: DataFrame, categories: Sequence[str]
) -> dict[str, list[int]]:
    """Return the observed hash buckets for each categorical column that has more than one."""
    observed_buckets = training.agg(
        F.array(*(F.collect_set(_bucket(name)) for name in categories))
    ).first()[0]
    return {
        name: sorted(buckets)
        for name, buckets in zip(categories, observed_buckets)
        if len(buckets) > 1
    }


def _one_hot_encode(level: tuple[str, list[int]]) -> Column:
    category, buckets = level
    position = F.array_position(F.lit(buckets), _bucket(category)).cast("int")
    return F.array_insert(F.array_repeat(F.lit(0.0), len(buckets) - 1), position, 1.0)
