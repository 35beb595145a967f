"""Join facts to their customer's acquisition channel. Null join keys never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.definitions import ALL_CHANNELS
from meristem.models.warehouse import StagedTables
from meristem.operators.skew import salted_join
from meristem.quality.checks import require_unique
from meristem.sources.folders import materialize


def scope_to_channel(staged: StagedTables, channel: str) -> StagedTables:
    """Filter to one channel's customers (``all`` keeps everyone) and their orders and events."""
    customers = channel_customers(staged.customers, channel)
    ids = customers.select("customer_id").distinct()
    return StagedTables(
        customers,
        salted_join(
            staged.orders, ids, ["customer_id"], "left_semi", salt_by=["order_id"]
        ),
        salted_join(
            staged.events, ids, ["customer_id"], "left_semi", salt_by=["event_id"]
        ),
    )


def channel_customers(customers: DataFrame, channel: str) -> DataFrame:
    """Filter customers by acquisition channel; ``all`` applies no filter."""
    if channel == ALL_CHANNELS:
        return customers
    return customers.where(F.col("acquisition_channel") == channel)


def with_acquisition_channel(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``acquisition_channel`` to each fact row; null if the id is unknown.

    A customer table in which any id repeats would multiply facts, and is refused.
    """
    channels = materialize(
        customers.select("customer_id", "acquisition_channel"), "channels"
    )
    require_unique(channels, "customer_id")
    return salted_join(facts, channels, ["customer_id"], "left", salt_by=facts.columns)
