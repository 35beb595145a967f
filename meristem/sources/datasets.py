"""Schema definitions for the three source datasets."""

from collections.abc import Iterable
from dataclasses import dataclass

# Optional ingestion metadata added by a loader: source row number and arrival time.
DELIVERY_COLUMNS = {"row_no": "bigint", "received_at": "timestamp_ntz"}


class MissingColumnsError(ValueError):
    """Raised when a source is missing required columns."""


def require_delivery_columns(columns: Iterable[str], *required: str) -> None:
    """Raise if the source is missing the row order or arrival time columns that a job requires."""
    missing = sorted(set(required).difference(columns))
    if missing:
        raise MissingColumnsError(
            f"this job needs sources with {' and '.join(missing)}"
        )


@dataclass(frozen=True)
class Dataset:
    """A source dataset's required columns and their roles in staging.

    ``kind`` is the categorical column that reports most often filter on.
    """

    name: str
    required: tuple[str, ...]
    key: str
    date: str
    kind: str
    raw_schema: str
    amounts: tuple[str, ...] = ()
    lower_case: tuple[str, ...] = ()
    upper_case: tuple[str, ...] = ()

    @property
    def raw_table(self) -> str:
        """The name of the Parquet table that holds the raw source data."""
        return f"raw_{self.name}"

    @property
    def staged_table(self) -> str:
        """The name of the staging table, used both in storage and in SQL."""
        return f"stg_{self.name}"

    def require_columns(self, columns: Iterable[str]) -> None:
        """Raise an error listing any missing required columns. Names must match exactly."""
        missing = sorted(set(self.required).difference(columns))
        if missing:
            raise MissingColumnsError(
                f"source {self.name} lacks the columns {', '.join(missing)}"
            )


CUSTOMERS = Dataset(
    name="customers",
    required=("customer_id", "signup_date", "acquisition_channel", "country", "plan"),
    key="customer_id",
    date="signup_date",
    kind="acquisition_channel",
    lower_case=("acquisition_channel", "plan"),
    upper_case=("country",),
    raw_schema=(
        "row_no BIGINT, customer_id STRING, signup_date STRING, acquisition_channel STRING, "
        "country STRING, plan STRING, received_at TIMESTAMP_NTZ"
    ),
)
ORDERS = Dataset(
    name="orders",
    required=("order_id", "customer_id", "order_date", "order_status", "amount"),
    key="order_id",
    date="order_date",
    kind="order_status",
    amounts=("amount",),
    lower_case=("order_status",),
    raw_schema=(
        "row_no BIGINT, order_id STRING, customer_id STRING, order_date STRING, "
        "order_status STRING, amount STRING, note STRING, received_at TIMESTAMP_NTZ"
    ),
)
EVENTS = Dataset(
    name="marketing_events",
    required=("event_id", "customer_id", "event_date", "event_type", "channel"),
    key="event_id",
    date="event_date",
    kind="event_type",
    lower_case=("event_type", "channel"),
    raw_schema=(
        "event_id STRING, customer_id STRING, event_date STRING, event_type STRING, "
        "channel STRING, received_at TIMESTAMP_NTZ"
    ),
)

DATASETS = (CUSTOMERS, ORDERS, EVENTS)
DATASET_BY_NAME = {dataset.name: dataset for dataset in DATASETS}
