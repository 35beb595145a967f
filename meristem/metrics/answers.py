"""Compute the results of metric requests.

Every approved metric derives from sums over customers. The data is therefore pre-aggregated once by
acquisition channel and signup month, and all requests are served from that small table.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.definitions import ALL_CHANNELS, APPROVED_CHANNELS
from meristem.functions.measures import to_money, coalesce_zero, safe_divide
from meristem.metrics.requests import (
    CHANNELS,
    METRICS,
    OVERALL,
    Metric,
    MetricRequest,
    request_status,
)
from meristem.models.activity import activations, buyer_totals
from meristem.models.channels import channel_customers
from meristem.models.warehouse import StagedTables, Warehouse
from meristem.operators.skew import broadcast_or_salted_join

_ROW_KEY = ("channel", "group_by", "group_value")
_SEGMENT = ("acquisition_channel", "signup_month")


class MetricLayer:
    """Compute approved metrics from a warehouse or staged tables, reading only required sources."""

    def __init__(self, data: Warehouse | StagedTables):
        self.data = data

    def answer(self, request: MetricRequest) -> DataFrame:
        """Return a request's result: one row for ``overall``, otherwise sorted rows per group."""
        metric = METRICS[request.metric]
        measures = metric.measures_for(request.group_by)
        results = self._answer_rows(measures, request.channel).where(
            (F.col("channel") == request.channel)
            & (F.col("group_by") == request.group_by)
        )
        if request.group_by == OVERALL:
            return results.select(*measures)
        sort_cols = [F.desc(metric.ranked_by)] if metric.ranked_by else []
        groups = results.select(F.col("group_value").alias(metric.breakdown), *measures)
        return groups.orderBy(*sort_cols, F.asc_nulls_last(metric.breakdown))

    def all_answers(self, metric: Metric) -> DataFrame:
        """Return the results of all requests for a metric, keyed by channel, grouping and group."""
        is_breakdown = F.col("group_by") == metric.breakdown
        breakdown_only_cols = {
            name: F.when(is_breakdown, F.col(name)) for name in metric.breakdown_only
        }
        return (
            self._answer_rows(metric.measures)
            .where(F.col("group_by").isin(*metric.groupings))
            .withColumns(breakdown_only_cols)
        )

    def all_figures(self) -> DataFrame:
        """Unpivot all approved results into ``measure`` and ``measure_value``, dropping nulls."""
        measure_structs = [
            F.struct(
                F.lit(metric.name).alias("metric"),
                F.lit(name).alias("measure"),
                F.when(F.col("group_by") == group_by, F.col(name).cast("double")).alias(
                    "measure_value"
                ),
            )
            for metric in METRICS.values()
            for group_by in metric.groupings
            for name in metric.measures_for(group_by)
        ]
        measures = dict.fromkeys(
            name for metric in METRICS.values() for name in metric.measures
        )
        unpivoted = self._answer_rows(measures).select(
            *_ROW_KEY, F.inline(F.array(*measure_structs))
        )
        return unpivoted.where("measure_value IS NOT NULL")

    def answer_each(self, requests: DataFrame) -> DataFrame:
        """Validate and answer a table of ``metric, group_by, channel``; a null channel means all.

        Adds ``status`` and ``group_value, measure, measure_value``, with one row per result value.
        A rejected request or an empty result yields one row with the last three columns null.
        """
        scope = F.coalesce("channel", F.lit(ALL_CHANNELS))
        validated = requests.withColumns({"status": request_status(), "scope": scope})
        measure_values = self.all_figures().withColumnRenamed("channel", "scope")
        return broadcast_or_salted_join(
            validated, measure_values, ["metric", "group_by", "scope"], "left"
        ).drop("scope")

    def _answer_rows(
        self, measures: Collection[str], channel: str = ALL_CHANNELS
    ) -> DataFrame:
        derived = {
            "revenue": to_money("revenue"),
            "revenue_per_customer": safe_divide("revenue", "signups"),
            "activation_rate": safe_divide("activations", "signups"),
            "purchase_rate": safe_divide("purchasers", "customers"),
            "repeat_purchase_rate": safe_divide("repeat_purchasers", "purchasers"),
        }
        measure_cols = (derived.get(name, F.col(name)).alias(name) for name in measures)
        return _roll_up(self._segment_totals(measures, channel)).select(
            *_ROW_KEY, *measure_cols
        )

    def _segment_totals(self, measures: Collection[str], channel: str) -> DataFrame:
        customers = channel_customers(self.data.dimension, channel)
        # Revenue and activation are channel metrics, so they exclude customers without a channel.
        has_channel = F.col("acquisition_channel").isNotNull()
        aggs = {
            "customers": F.count("customer_id"),
            "signups": F.when(has_channel, F.count("customer_id")),
        }
        if "revenue" in measures or "purchasers" in measures:
            customers = customers.join(
                buyer_totals(self.data.orders), "customer_id", "left"
            )
            aggs["revenue"] = F.when(has_channel, F.sum("revenue"))
            aggs["purchasers"] = F.count("purchases")
            aggs["repeat_purchasers"] = F.count_if(F.col("purchases") > 1)
        if "activations" in measures:
            activated_ids = (
                activations(self.data.events).select("customer_id").distinct()
            )
            activation_flags = activated_ids.withColumn("is_activated", F.lit(True))
            customers = customers.join(activation_flags, "customer_id", "left")
            aggs["activations"] = F.when(has_channel, F.count("is_activated"))
        agg_cols = (expr.alias(name) for name, expr in aggs.items())
        return customers.groupBy(*_SEGMENT).agg(*agg_cols)


def _roll_up(segments: DataFrame) -> DataFrame:
    """Roll up segment totals to every channel and grouping that includes them."""
    measure_cols = [name for name in segments.columns if name not in _SEGMENT]
    segment_channel = F.col("acquisition_channel")
    channels = F.array(
        F.lit(ALL_CHANNELS),
        F.when(segment_channel.isin(*APPROVED_CHANNELS), segment_channel),
    )
    groups = F.create_map(
        *(F.lit("acquisition_channel"), segment_channel),
        *(F.lit("signup_month"), F.col("signup_month")),
        *(F.lit(OVERALL), F.lit(None)),
    )
    exploded = (
        segments.withColumn("channel", F.explode(F.array_compact(channels)))
        .select(
            "channel", F.explode(groups).alias("group_by", "group_value"), *measure_cols
        )
        .where("group_by != 'acquisition_channel' OR group_value IS NOT NULL")
    )
    # Ensure every channel has an overall row, even if it has no customers.
    overall_rows = segments.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CHANNELS))).alias("channel"),
        F.lit(OVERALL).alias("group_by"),
    )
    return (
        exploded.unionByName(overall_rows, allowMissingColumns=True)
        .groupBy(*_ROW_KEY)
        .agg(*(coalesce_zero(F.sum(name)).alias(name) for name in measure_cols))
    )
