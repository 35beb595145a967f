"""The treatment effect of first-week activation on later conversion and revenue.

Customers who activate already differ from those who do not, so the unadjusted difference
overstates the effect. This estimator is doubly robust (Robins, Rotnitzky and Zhao, 1994): it is
consistent if either the propensity model or the outcome model is correctly specified. It cannot
adjust for unobserved confounders, and is no substitute for an experiment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.actions import run_concurrently
from meristem.definitions import ACTIVATION, ENGAGEMENT_TYPES
from meristem.functions.measures import sum_money
from meristem.learning.features import (
    PURCHASE,
    build_daily_activity,
    has_activity,
    materialize_activity_summaries,
)
from meristem.learning.predictions import FIRST_WEEK_DAYS
from meristem.learning.regression import CUSTOMER_CATEGORIES, fit_amount, fit_chance
from meristem.models.activity import cohort_members, dated_purchases

# Clip propensity scores this far from 0 and 1, so that no single customer's weight dominates.
_MIN_PROPENSITY = 0.02
_Z_95 = 1.96


def estimate_activation_effects(
    customer_dim: DataFrame,
    orders: DataFrame,
    events: DataFrame,
    horizon_days: int = 90,
) -> DataFrame:
    """Estimate the average treatment effect per ``outcome``, overall and by acquisition channel.

    Outcomes are measured from the end of the first week to ``horizon_days`` after signup, for
    customers observed for that full period. ``raw_difference`` is the unadjusted comparison;
    ``uplift`` is adjusted and comes with its standard error and 95% confidence interval.
    """
    sources = (customer_dim, orders, events)
    population = materialize_activity_summaries(
        _build_study_population(*sources, horizon_days), *sources
    )
    activated = F.col("activated")
    pre_signup_features = {
        event_type: F.log1p(f"{event_type}_days") for event_type in ENGAGEMENT_TYPES
    }
    outcome_fitters = {"conversion": fit_chance, "revenue": fit_amount}
    model_specs = {"activation": (fit_chance, population, activated)}
    for name, fit in outcome_fitters.items():
        model_specs[f"{name}_with"] = (fit, population.where(activated), F.col(name))
        model_specs[f"{name}_without"] = (
            fit,
            population.where(~activated),
            F.col(name),
        )

    def fit_model(model_name: str) -> Column:
        fit, training, outcome = model_specs[model_name]
        return fit(training, outcome, pre_signup_features).alias(
            f"expected_{model_name}"
        )

    predictions = run_concurrently(population.sparkSession, fit_model, model_specs)
    effects = F.inline(F.array(*map(_doubly_robust_effect, outcome_fitters)))
    return _summarize_effects(
        population.select("*", *predictions).select(
            "acquisition_channel", "activated", effects
        )
    )


def _build_study_population(
    customer_dim: DataFrame, orders: DataFrame, events: DataFrame, horizon_days: int
) -> DataFrame:
    last_purchase_date = dated_purchases(orders).select(F.max("order_date")).scalar()
    eligible_customers = cohort_members(customer_dim).where(
        F.date_add("signup_date", horizon_days) <= last_purchase_date
    )
    tenure_days = F.datediff("day", "signup_date")
    in_first_week = tenure_days.between(0, FIRST_WEEK_DAYS - 1)
    in_outcome_window = tenure_days.between(FIRST_WEEK_DAYS, horizon_days)
    return (
        eligible_customers.join(
            build_daily_activity(orders, events), "customer_id", "left"
        )
        .groupBy("customer_id", *CUSTOMER_CATEGORIES)
        .agg(
            *(
                F.count_if((tenure_days < 0) & has_activity(event_type)).alias(
                    f"{event_type}_days"
                )
                for event_type in ENGAGEMENT_TYPES
            ),
            (F.count_if(in_first_week & has_activity(ACTIVATION)) > 0).alias(
                "activated"
            ),
            (F.count_if(in_outcome_window & has_activity(PURCHASE)) > 0).alias(
                "conversion"
            ),
            sum_money(F.when(in_outcome_window, F.col("revenue"))).alias("revenue"),
        )
    )


def _doubly_robust_effect(outcome: str) -> Column:
    """Compute a customer's predicted effect with an inverse-propensity-weighted correction."""
    observed = F.col(outcome).cast("double")
    expected_treated = F.col(f"expected_{outcome}_with")
    expected_control = F.col(f"expected_{outcome}_without")
    propensity = F.least(
        F.greatest("expected_activation", F.lit(_MIN_PROPENSITY)),
        F.lit(1 - _MIN_PROPENSITY),
    )
    correction = F.when(
        F.col("activated"), (observed - expected_treated) / propensity
    ).otherwise((expected_control - observed) / (1 - propensity))
    return F.struct(
        F.lit(outcome).alias("outcome"),
        observed.alias("observed"),
        (expected_treated - expected_control + correction).alias("effect"),
    )


def _summarize_effects(effects: DataFrame) -> DataFrame:
    activated = F.col("activated")
    observed = F.col("observed")
    raw_difference = F.avg(F.when(activated, observed)) - F.avg(
        F.when(~activated, observed)
    )
    has_treated_and_control = raw_difference.isNotNull()
    standard_error = F.stddev_samp("effect") / F.sqrt(F.count("*"))
    is_overall = F.grouping("acquisition_channel") == 1
    return (
        effects.groupingSets(
            [["outcome"], ["outcome", "acquisition_channel"]],
            "outcome",
            "acquisition_channel",
        )
        .agg(
            F.when(is_overall, "overall")
            .otherwise("acquisition_channel")
            .alias("group_by"),
            F.count("*").alias("customers"),
            F.count_if(activated).alias("activated_customers"),
            raw_difference.alias("raw_difference"),
            F.when(has_treated_and_control, F.avg("effect")).alias("uplift"),
            F.when(has_treated_and_control, standard_error).alias("standard_error"),
        )
        .withColumn("uplift_low", F.col("uplift") - _Z_95 * F.col("standard_error"))
        .withColumn("uplift_high", F.col("uplift") + _Z_95 * F.col("standard_error"))
    )
