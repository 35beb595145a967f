"""Allowlist and validation for metric requests. Request text is only compared, never executed."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from meristem.definitions import ALL_CHANNELS, APPROVED_CHANNELS
from meristem.functions.columns import first_matching_label

OK = "ok"
OVERALL = "overall"
REQUEST_COLUMNS = ("metric", "group_by", "channel")
CHANNELS = (ALL_CHANNELS, *APPROVED_CHANNELS)


@dataclass(frozen=True)
class Metric:
    """An approved metric, with its breakdown dimension and output measures."""

    name: str
    breakdown: str
    measures: tuple[str, ...]
    breakdown_only: tuple[str, ...] = ()
    ranked_by: str | None = None

    @property
    def groupings(self) -> tuple[str, str]:
        """The approved values of ``group_by``."""
        return (self.breakdown, OVERALL)

    def measures_for(self, group_by: str) -> list[str]:
        """Return the measures reported for the given grouping."""
        omitted = self.breakdown_only if group_by == OVERALL else ()
        return [name for name in self.measures if name not in omitted]


REVENUE = Metric(
    "revenue_by_channel",
    breakdown="acquisition_channel",
    measures=("revenue", "revenue_per_customer"),
    ranked_by="revenue",
)
CUSTOMER_COUNT = Metric(
    "customers_by_channel",
    breakdown="acquisition_channel",
    measures=("customers",),
    ranked_by="customers",
)
ACTIVATION_RATE = Metric(
    "activation_rate",
    breakdown="acquisition_channel",
    measures=("signups", "activations", "activation_rate"),
)
REPEAT_PURCHASE_RATE = Metric(
    "repeat_purchase_rate",
    breakdown="signup_month",
    measures=(
        "customers",
        "purchasers",
        "repeat_purchasers",
        "purchase_rate",
        "repeat_purchase_rate",
    ),
    breakdown_only=("customers", "purchase_rate"),
)
METRICS = {
    m.name: m for m in (REVENUE, CUSTOMER_COUNT, ACTIVATION_RATE, REPEAT_PURCHASE_RATE)
}


class UnsupportedRequest(ValueError):
    """Raised for a request outside the allowlist. ``reason`` matches :func:`request_status`."""

    def __init__(self, reason: str, value: object, allowed):
        super().__init__(f"{reason}: {value!r} is not one of {', '.join(allowed)}")
        self.reason = reason


@dataclass(frozen=True)
class MetricRequest:
    """A metric request, validated on construction by exact match against the allowlist."""

    metric: str
    group_by: str
    channel: str = ALL_CHANNELS

    def __post_init__(self):
        _require_one_of(METRICS, self.metric, "unsupported_metric")
        _require_one_of(
            METRICS[self.metric].groupings, self.group_by, "unsupported_grouping"
        )
        _require_one_of(CHANNELS, self.channel, "unsupported_channel")


def request_status() -> Column:
    """Validate ``metric, group_by, channel`` and return ``ok`` or the first rejection reason."""
    breakdown = get_metric_breakdown(F.col("metric"))
    group_by = F.col("group_by")
    error_conditions = {
        "unsupported_metric": breakdown.isNull(),
        "unsupported_grouping": ~(
            group_by.eqNullSafe(OVERALL) | group_by.eqNullSafe(breakdown)
        ),
        "unsupported_channel": ~F.col("channel").isin(*CHANNELS),
    }
    return first_matching_label(error_conditions, OK)


def get_metric_breakdown(metric: Column) -> Column:
    """Return the metric's allowed grouping besides ``overall``, or null for an unknown metric."""
    return F.coalesce(
        *(F.when(metric == m.name, m.breakdown) for m in METRICS.values())
    )


def _require_one_of(allowed, value: object, reason: str) -> None:
    if value not in allowed:
        raise UnsupportedRequest(reason, value, allowed)
