"""Customer plan history (SCD Type 2), derived from successive records in the customer source."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.functions.dates import month_label
from meristem.functions.measures import sum_money, coalesce_zero
from meristem.models.activity import daily_spend, filter_identified_rows
from meristem.operators.rows import union_all
from meristem.sources.datasets import require_delivery_columns
from meristem.sources.folders import materialize

_ARRIVAL_ORDER = ("received_at", "row_no")


def build_plan_history(customers: DataFrame) -> DataFrame:
    """Build one version per customer and run of same-plan records, valid until the next run starts.

    A skewed customer may have too many rows for one task, so rows are range-partitioned into
    evenly sized slices. Runs are detected per slice and then merged across slice boundaries. The
    slices are materialized first so that both steps see the same boundaries.
    """
    num_slices = int(customers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned = _select_plan_records(customers).repartitionByRange(
        num_slices, "customer_id", *_ARRIVAL_ORDER
    )
    sliced_records = materialize(
        partitioned.withColumn("slice", F.spark_partition_id()), "plan_rows"
    )
    runs = _find_runs_per_slice(sliced_records)
    valid_to = F.coalesce("next_run_from", "next_slice_from")
    # At most two customers cross each slice's boundaries, which bounds the broadcast size.
    return (
        runs.join(
            F.broadcast(_resolve_slice_boundaries(runs)),
            ["customer_id", "slice"],
            "left",
        )
        .where(F.col("run_no") > coalesce_zero("continues"))
        .select(
            "customer_id",
            (F.col("run_no") + coalesce_zero("offset")).cast("int").alias("version_no"),
            "plan",
            F.col("received_at").alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def count_plan_transitions(history: DataFrame) -> DataFrame:
    """Count monthly plan-to-plan transitions in the output of :func:`build_plan_history`."""
    previous_versions = history.where("NOT is_current").selectExpr(
        "customer_id", "version_no + 1 AS version_no", "plan AS from_plan"
    )
    return (
        history.where("version_no > 1")
        .join(previous_versions, ["customer_id", "version_no"])
        .withColumnRenamed("plan", "to_plan")
        .groupBy(
            month_label("valid_from").alias("change_month"), "from_plan", "to_plan"
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def compute_revenue_by_plan(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly revenue by each buyer's plan as of the end of the order date.

    Purchases that predate the customer's first record use that record's plan. The as-of lookup
    uses a per-customer window over the union of plan days and purchase days to avoid a range join.
    """
    # The struct distinguishes a null plan from a day with no customer record.
    plan = F.struct("plan")
    arrival_order = F.struct(*_ARRIVAL_ORDER)
    plan_days = (
        _select_plan_records(customers)
        .groupBy("customer_id", F.col("received_at").cast("date").alias("day"))
        .agg(
            F.min_by(plan, arrival_order).alias("opening"),
            F.max_by(plan, arrival_order).alias("closing"),
        )
    )
    purchase_days = daily_spend(orders).withColumnRenamed("order_date", "day")
    timeline_window = Window.partitionBy("customer_id").orderBy("day")
    full_window = timeline_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    effective_plan = F.coalesce(
        F.last("closing", ignorenulls=True).over(timeline_window),
        F.first("opening", ignorenulls=True).over(full_window),
    )
    return (
        union_all([plan_days, purchase_days])
        .withColumn("held", effective_plan)
        .where("purchases IS NOT NULL AND held IS NOT NULL")
        .groupBy(month_label("day").alias("order_month"), "held.plan")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.count_distinct("customer_id").alias("customers"),
            sum_money("revenue").alias("revenue"),
        )
    )


def _select_plan_records(customers: DataFrame) -> DataFrame:
    require_delivery_columns(customers.columns, *_ARRIVAL_ORDER)
    return filter_identified_rows(customers).select(
        "customer_id", "plan", *_ARRIVAL_ORDER
    )


def _find_runs_per_slice(sliced_records: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("customer_id", "slice").orderBy(*_ARRIVAL_ORDER)
    is_same_plan = F.struct("plan").eqNullSafe(
        F.lag(F.struct("plan")).over(slice_window)
    )
    return (
        sliced_records.withColumn("same_plan", is_same_plan)
        .where("NOT same_plan")
        .withColumn("run_no", F.row_number().over(slice_window))
        .withColumn("next_run_from", F.lead("received_at").over(slice_window))
    )


def _resolve_slice_boundaries(runs: DataFrame) -> DataFrame:
    """Compute per-slice adjustments for merging the runs of customers who span multiple slices."""
    slice_summaries = runs.groupBy("customer_id", "slice").agg(
        F.count("*").alias("runs"),
        F.min_by(F.struct("plan"), "run_no").alias("first_plan"),
        F.max_by(F.struct("plan"), "run_no").alias("last_plan"),
        F.min("received_at").alias("first_run_from"),
        F.min("next_run_from").alias("second_run_from"),
    )
    customer_window = Window.partitionBy("customer_id")
    ordered_window = customer_window.orderBy("slice")
    later_slices_window = customer_window.orderBy(F.desc("slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    continues_run = (
        F.col("first_plan")
        .eqNullSafe(F.lag("last_plan").over(ordered_window))
        .cast("int")
    )
    num_versions = F.col("runs") - F.col("continues")
    first_version_from = F.expr("IF(continues = 1, second_run_from, first_run_from)")
    return (
        slice_summaries.withColumn("slices", F.count("*").over(customer_window))
        .where("slices > 1")
        .withColumn("continues", continues_run)
        .select(
            "customer_id",
            "slice",
            "continues",
            (F.sum(num_versions).over(ordered_window) - F.col("runs")).alias("offset"),
            F.min(first_version_from)
            .over(later_slices_window)
            .alias("next_slice_from"),
        )
    )
