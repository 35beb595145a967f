"""Analytics queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meristem.analytics import (
    attribution,
    billing,
    cohorts,
    customers,
    markov,
    plan_changes,
    retention,
    sketches,
    trends,
)
from meristem.marts.growth import daily_growth
from meristem.models.warehouse import Warehouse
from meristem.sources.folders import scratch_folder


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retention triangle: the share of each signup cohort that buys in each later month.

    One row per signup month and ``month_offset``, up to the month of the latest purchase, with 0
    for months without purchases. Compare cohorts at one offset to see if retention is improving.
    """
    warehouse = Warehouse(spark, data_dir)
    return cohorts.compute_cohort_retention(warehouse.dimension, warehouse.orders)


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer in the first 30, 90, 180 and 365 days, by channel and cohort.

    Indicates how much acquisition spend a channel justifies per customer. Non-buyers are included,
    and a customer counts toward a horizon only once it has fully elapsed.
    """
    warehouse = Warehouse(spark, data_dir)
    return cohorts.compute_lifetime_value(warehouse.dimension, warehouse.orders)


def activation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer counts at each funnel step from signup to repeat purchase, by channel and cohort.

    Steps must occur in order: activation on or after the signup date, a purchase on or after the
    activation date, and another on a later date. Counts therefore never increase, and each drop-off
    is attributable to one step.
    """
    warehouse = Warehouse(spark, data_dir)
    return cohorts.build_conversion_funnel(
        warehouse.dimension, warehouse.orders, warehouse.events
    )


def time_to_convert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from signup to activation and to the first purchase, by channel.

    Reports the mean, exact median and exact 90th percentile over customers who reached each step,
    to help schedule onboarding messages. Rows dated before signup are ignored.
    """
    warehouse = Warehouse(spark, data_dir)
    return cohorts.compute_time_to_conversion(
        warehouse.dimension, warehouse.orders, warehouse.events
    )


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly counts of active, new, retained, resurrected and churned customers.

    Shows whether acquisition outpaces churn: each week's active count equals the previous week's,
    plus new and resurrected customers, minus churned customers.
    """
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_weekly_growth_accounting(
        warehouse.orders, warehouse.events
    )


def engagement_stickiness(
    spark: SparkSession, data_dir: str, regular_days: int = 4
) -> DataFrame:
    """Monthly stickiness (DAU/MAU) and active days per customer.

    Monthly active counts do not distinguish a single visit from daily use, so this also counts the
    customers active on exactly one day and on at least ``regular_days`` days.
    """
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_monthly_stickiness(
        warehouse.orders, warehouse.events, regular_days
    )


def revenue_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month revenue bridge.

    Each customer's change in monthly spend is classified as new, reactivation, expansion,
    contraction or churn. All five are unsigned and reconcile ``opening`` to ``closing`` exactly.
    """
    return retention.build_revenue_bridge(Warehouse(spark, data_dir).orders)


def net_revenue_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year net and gross revenue retention, by channel.

    Net retention above 1 means that the channel's revenue would grow without new customers.
    """
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_revenue_retention(warehouse.dimension, warehouse.orders)


def repurchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repurchase rate and days to the next purchase, by purchase number.

    One row per ``purchase_no``; same-day orders count as one purchase. The lowest
    ``continuation_rate`` marks the steepest subscriber drop-off.
    """
    return retention.compute_repurchase_rates(Warehouse(spark, data_dir).orders)


def paying_spells(
    spark: SparkSession, data_dir: str, max_gap_days: int = 45
) -> DataFrame:
    """Continuous subscription periods for each customer.

    Orders do not record subscription starts or cancellations, so a gap of more than
    ``max_gap_days`` between two purchases ends one period and starts the next.
    """
    return retention.build_subscription_periods(
        Warehouse(spark, data_dir).orders, max_gap_days
    )


def churn_survival(
    spark: SparkSession, data_dir: str, quiet_days: int = 60
) -> DataFrame:
    """Buyer survival curves by channel, treating still-active buyers as right-censored.

    Uses the Kaplan-Meier estimator over days since the first purchase. Averaging over churned
    buyers alone would underestimate tenure.
    """
    warehouse = Warehouse(spark, data_dir)
    return retention.compute_survival_curves(
        warehouse.dimension, warehouse.orders, quiet_days
    )


def deferred_revenue_schedule(
    spark: SparkSession, data_dir: str, service_days: int = 30
) -> DataFrame:
    """Billed, recognized and deferred revenue by month.

    The marts book revenue on the order date. Accrual accounting recognizes it over the
    ``service_days`` the order covers and carries the remainder as a liability.
    """
    return billing.build_revenue_schedule(
        Warehouse(spark, data_dir).orders, service_days
    )


def failed_payment_recovery(
    spark: SparkSession, data_dir: str, within_days: int = 45
) -> DataFrame:
    """Failed payments recovered by a subsequent purchase, and time to recovery, by month.

    Unrecovered failures represent involuntary churn.
    """
    return billing.compute_payment_recovery(
        Warehouse(spark, data_dir).orders, within_days
    )


def customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per customer, with order and marketing activity.

    A base table for ad hoc analysis. Orders and events are counted by distinct ID, and
    ``main_channel`` is the channel with the most event rows. Customers with no activity get zeros.
    """
    warehouse = Warehouse(spark, data_dir)
    return customers.build_customer_profiles(
        warehouse.dimension, warehouse.orders, warehouse.events
    )


def top_customers_by_channel(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Top customers by revenue for each acquisition channel and month (ten by default).

    ``revenue_share`` is the customer's share of the channel's monthly revenue. Ties are broken by
    ascending customer ID.
    """
    warehouse = Warehouse(spark, data_dir)
    return customers.get_top_customers(warehouse.dimension, warehouse.orders, places)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of revenue from the top 1%, 2% and so on of buyers.

    One row per buyer percentile, highest revenue first, with the cumulative revenue share.
    """
    return customers.compute_revenue_concentration(Warehouse(spark, data_dir).orders)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer.

    Useful for targeting retention campaigns. A score of 5 means that at least 80% of buyers rank
    strictly lower, so tied values always get the same score.
    """
    return customers.compute_rfm_scores(Warehouse(spark, data_dir).orders)


def customer_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's plans with their validity periods.

    A type 2 slowly changing dimension ordered by arrival. A new version starts only when the plan
    changes, and is valid until the start of the next (exclusive).
    """
    return plan_changes.build_plan_history(Warehouse(spark, data_dir).customers)


def plan_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrades, downgrades and other plan changes, by month.

    One row per month, old plan and new plan, based on when the change record arrived.
    """
    return plan_changes.count_plan_transitions(customer_plan_history(spark, data_dir))


def revenue_by_plan_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue by the customer's plan as of the order date.

    The dimension stores only a customer's first plan, so using it would attribute post-upgrade
    revenue to that plan. Unknown buyers are excluded.
    """
    warehouse = Warehouse(spark, data_dir)
    return plan_changes.compute_revenue_by_plan(warehouse.customers, warehouse.orders)


def channel_revenue_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue per acquisition channel with rolling totals and week-over-week growth.

    Missing dates are filled for every channel, so the 7-day, 28-day, month-to-date and running
    totals can be charted directly. ``weekly_growth`` compares two consecutive 7-day totals.
    """
    warehouse = Warehouse(spark, data_dir)
    return trends.compute_revenue_trends(warehouse.dimension, warehouse.orders)


def revenue_change_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue change per channel, split into buyer, frequency and order value effects.

    The three effects sum to the month-over-month ``change``.
    """
    warehouse = Warehouse(spark, data_dir)
    return trends.decompose_revenue_change(warehouse.dimension, warehouse.orders)


def daily_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalies in the daily growth measures, relative to a rolling four-week baseline.

    A day is flagged ``high`` or ``low`` if it is more than three standard deviations from the mean
    of the preceding 28 days, for example after a campaign or an outage.
    """
    return trends.detect_anomalies(daily_growth(Warehouse(spark, data_dir).staged))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase with its latest marketing touch in a 30-day lookback window.

    Credits the channel that closed the sale, whereas the channel mart credits the acquisition
    channel. Purchases without a touch are kept, with null touch columns.
    """
    warehouse = Warehouse(spark, data_dir)
    return attribution.attribute_last_touch(warehouse.orders, warehouse.events)


def linear_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders and revenue attributed equally across prior touches, by month and channel.

    Credits assisting channels that last-touch attribution ignores. Purchases with no touch in the
    30-day lookback window go to the null channel, so monthly totals reconcile with sales.
    """
    warehouse = Warehouse(spark, data_dir)
    return attribution.attribute_multi_touch(warehouse.orders, warehouse.events)


def time_decay_attribution(
    spark: SparkSession, data_dir: str, half_life_days: float = 7
) -> DataFrame:
    """Orders and revenue attributed across prior touches, weighted by recency.

    A compromise between linear and last-touch attribution: a touch's weight halves for every
    ``half_life_days`` between it and the purchase.
    """
    warehouse = Warehouse(spark, data_dir)
    return attribution.attribute_multi_touch(
        warehouse.orders, warehouse.events, half_life_days
    )


def conversion_paths(
    spark: SparkSession, data_dir: str, lookback_days: int = attribution.LOOKBACK_DAYS
) -> DataFrame:
    """The sequences of marketing channels that lead to a first purchase.

    One row per path, such as ``paid_search > email``. Unlike attribution totals, paths show which
    channels start a conversion and which close it.
    """
    warehouse = Warehouse(spark, data_dir)
    return attribution.compute_conversion_paths(
        warehouse.orders, warehouse.events, lookback_days
    )


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markov removal effects: the drop in first-purchase probability without each channel.

    Attribution is derived from observed paths rather than a fixed rule, and includes the paths of
    customers who never converted.
    """
    warehouse = Warehouse(spark, data_dir)
    return markov.removal_effects(warehouse.orders, warehouse.events)


def approx_active_customers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Store daily sketches and use them to estimate daily, weekly and monthly active customers.

    Sketches can be merged over any period without rescanning the sources. The standard error is
    about 1%; use ``rolling_active_customers`` for exact counts.
    """
    warehouse = Warehouse(spark, data_dir)
    daily_sketches = sketches.build_daily_activity_sketches(
        warehouse.orders, warehouse.events
    )
    stored_sketches = sketches.upsert_sketches(
        daily_sketches, store_dir or scratch_folder(spark, "sketches")
    )
    return sketches.estimate_active_customers(stored_sketches)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and upper percentiles of order value, by channel and month.

    Reports p50, p90 and p99, each with a rank error within one percentage point. Unlike average
    order value, these are robust to a few large orders.
    """
    warehouse = Warehouse(spark, data_dir)
    return sketches.estimate_order_value_quantiles(
        warehouse.dimension, warehouse.orders
    )


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy hitters: accounts that generate a disproportionate share of marketing events.

    Accounts with at least 0.2% of event rows are usually bots or test accounts, and distort all
    event counts.
    """
    return sketches.find_heavy_hitters(Warehouse(spark, data_dir).events)


def approx_channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate combined reach and audience overlap for each pair of marketing channels.

    A large overlap means that two budgets target the same customers. Each pair appears once, in
    alphabetical order.
    """
    return sketches.estimate_channel_overlap(Warehouse(spark, data_dir).events)
