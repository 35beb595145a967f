"""Streaming jobs that consume orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meristem.actions import persisted
from meristem.analytics.trends import compute_daily_channel_revenue
from meristem.functions.columns import first_matching_label
from meristem.functions.measures import sum_money
from meristem.models import staging
from meristem.models.activity import (
    activations,
    dated_events,
    dated_purchases,
    filter_identified_rows,
    purchases,
)
from meristem.operators.calendar import on_days
from meristem.operators.rows import union_all
from meristem.operators.skew import salted_join
from meristem.sources.datasets import EVENTS, ORDERS
from meristem.sources.folders import materialize
from meristem.sources.stored import AppendTable, KeyedTable
from meristem.streaming.history import append_new_rows, days_around
from meristem.streaming.job import AggregatingJob, StreamJob

ACCEPTED = "accepted"


class ChannelRevenue(StreamJob):
    """Aggregates daily purchases and revenue by acquisition channel. Additive, so stateless."""

    def __init__(self, spark: SparkSession, folder: str, dimension: DataFrame):
        super().__init__(spark, folder)
        self.dimension = materialize(
            dimension.select("customer_id", "acquisition_channel"), "ids"
        )
        keys = ["order_date", "acquisition_channel"]
        self.revenue = KeyedTable(spark, f"{folder}/channel_revenue", keys)

    def prepare(self, raw_orders: DataFrame) -> DataFrame:
        orders = staging.stage(raw_orders, ORDERS)
        return orders.select("customer_id", "order_date", "order_status", "amount")

    def store(self, batch_df: DataFrame, label: str) -> None:
        self.revenue.accumulate(
            compute_daily_channel_revenue(self.dimension, batch_df), label
        )

    def read(self) -> DataFrame:
        return self.revenue.read()


class CustomerPurchases(AggregatingJob):
    """Tracks each customer's purchase count, revenue and first, second and last purchase date.

    Per-customer state holds distinct purchase dates, so it is bounded by the number of days.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(spark, f"{folder}/customer_purchases", ["customer_id"])

    def prepare(self, raw_orders: DataFrame) -> DataFrame:
        def min_on_first_day(value):
            pair = F.when(
                F.isnotnull("order_date"), F.struct("order_date", value.alias("value"))
            )
            return F.min(pair)["value"]

        # The first day has multiple purchases if and only if its min and max row_no differ.
        row_no = F.col("row_no")
        return (
            filter_identified_rows(purchases(staging.stage(raw_orders, ORDERS)))
            .groupBy("customer_id")
            .agg(
                F.count("*").alias("completed_order_count"),
                sum_money("amount").alias("revenue"),
                F.sort_array(F.collect_set("order_date")).alias("days"),
                (min_on_first_day(row_no) != -min_on_first_day(-row_no)).alias(
                    "twice_on_first_day"
                ),
            )
        )

    def store(self, batch_df: DataFrame, label: str) -> None:
        second_order_index = F.when(F.col("twice_on_first_day"), 0).otherwise(1)
        updates_df = batch_df.select(
            "customer_id",
            "completed_order_count",
            (F.col("completed_order_count") > 1).alias("is_repeat_purchaser"),
            "revenue",
            F.array_min("days").alias("first_order_date"),
            F.get("days", second_order_index).alias("second_order_date"),
            F.array_max("days").alias("last_order_date"),
        )
        self.table.upsert(updates_df, label)

    def read(self) -> DataFrame:
        return self.table.read()


class OrdersAfterActivation(StreamJob):
    """Joins orders and events to find purchases made up to ``within_days`` after an activation.

    Either side may arrive first. A match is emitted in the micro-batch where its later side
    arrives: new purchases join all activations, and new activations join previous purchases.
    """

    _PURCHASE = ("row_no", "order_id", "customer_id", "order_date", "amount")

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 7):
        super().__init__(spark, folder)
        self.within_days = within_days
        self.purchases = AppendTable(spark, f"{folder}/purchases")
        self.activations = AppendTable(spark, f"{folder}/activation_days")
        self.matches = AppendTable(spark, f"{folder}/orders_after_activation")

    def prepare(self, raw_orders: DataFrame, raw_events: DataFrame) -> DataFrame:
        purchases_df = dated_purchases(staging.stage(raw_orders, ORDERS))
        activations_df = dated_events(activations(staging.stage(raw_events, EVENTS)))
        days_df = activations_df.select(
            "customer_id", F.col("event_date").alias("activation_date")
        )
        return union_all([purchases_df.select(*self._PURCHASE), days_df])

    def store(self, batch_df: DataFrame, label: str) -> None:
        with persisted(batch_df):
            days_df = batch_df.select("customer_id", "activation_date").dropna()
            append_new_rows(self.activations, days_df, "activation_date", label)
            purchases_df = batch_df.where("order_date IS NOT NULL").select(
                *self._PURCHASE
            )
            self.purchases.append(
                purchases_df.sortWithinPartitions("order_date"), label
            )

        new_purchases = self.purchases.added(label)
        new_days = self.activations.added(label)
        lookback = days_around(new_purchases, "order_date", before=self.within_days)
        lookahead = days_around(new_days, "activation_date", after=self.within_days)
        all_days = self.activations.read().where(on_days("activation_date", lookback))
        prior_df = self.purchases.before(label, purchases_df).where(
            on_days("order_date", lookahead)
        )
        matches = self._match(new_purchases, all_days).union(
            self._match(prior_df, new_days)
        )
        self.matches.append(matches, label)

    def read(self) -> DataFrame:
        return self.matches.read()

    def _match(self, orders: DataFrame, activation_days: DataFrame) -> DataFrame:
        """Explode each activation window into dates to run the range join as an equi-join."""
        exploded = activation_days.withColumn(
            "days_after", F.explode(F.sequence(F.lit(0), F.lit(self.within_days)))
        ).withColumn("order_date", F.date_add("activation_date", F.col("days_after")))
        matches = salted_join(
            orders, exploded, ["customer_id", "order_date"], salt_by=["row_no"]
        )
        return matches.select(
            "row_no", "activation_date", *self._PURCHASE[1:], "days_after"
        )


class OrderQualityMonitor(StreamJob):
    """Routes each order row to the accepted table or to quarantine, and counts the outcomes."""

    def __init__(self, spark: SparkSession, folder: str, customers: DataFrame):
        super().__init__(spark, folder)
        customer_ids = materialize(customers.select("customer_id").distinct(), "ids")
        self.known = customer_ids.withColumn("is_known", F.lit(True))
        self.accepted = AppendTable(spark, f"{folder}/accepted_orders")
        self.quarantine = AppendTable(spark, f"{folder}/quarantine_orders")
        self.outcomes = KeyedTable(
            spark, f"{folder}/outcomes", ["received_day", "outcome"]
        )

    def prepare(self, raw_orders: DataFrame) -> DataFrame:
        ORDERS.require_columns(raw_orders.columns)
        quarantine_rules = {
            "unreadable": staging.first_staging_error(raw_orders, ORDERS).isNotNull(),
            "missing_value": F.greatest(*map(F.isnull, ORDERS.required)),
            "negative_amount": staging.conversions(ORDERS)["amount"] < 0,
        }
        return raw_orders.withColumn("outcome", first_matching_label(quarantine_rules))

    def store(self, batch_df: DataFrame, label: str) -> None:
        lookup_outcome = F.when(F.col("is_known"), ACCEPTED).otherwise(
            "unknown_customer"
        )
        classified_df = (
            salted_join(
                batch_df, self.known, ["customer_id"], "left", salt_by=["row_no"]
            )
            .withColumn("outcome", F.coalesce("outcome", lookup_outcome))
            .select(*batch_df.columns)
        )
        is_accepted = F.col("outcome") == ACCEPTED
        received_day = F.col("received_at").cast("date").alias("received_day")
        with persisted(classified_df):
            accepted_df = classified_df.where(is_accepted).drop("outcome")
            self.accepted.append(staging.cast_and_normalize(accepted_df, ORDERS), label)
            self.quarantine.append(classified_df.where(~is_accepted), label)
            counts = classified_df.groupBy(received_day, "outcome").agg(
                F.count("*").alias("row_count")
            )
            self.outcomes.accumulate(counts, label)

    def read(self) -> DataFrame:
        return self.outcomes.read()
