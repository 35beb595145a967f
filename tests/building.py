"""Builders for small test source tables. All rows are synthetic, including corrupted values."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from meristem.models.staging import stage
from meristem.models.warehouse import StagedTables
from meristem.sources.datasets import CUSTOMERS, DATASETS, EVENTS, ORDERS, Dataset

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BIGINT": pa.int64(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
RAW_SCHEMAS = {dataset.raw_table: dataset.raw_schema for dataset in DATASETS} | {
    "landing_files": "file_id BIGINT, dataset STRING, csv_text STRING, received_at TIMESTAMP_NTZ",
    "metric_requests": (
        "request_id BIGINT, metric STRING, group_by STRING, channel STRING, "
        "requested_at TIMESTAMP_NTZ"
    ),
    "metric_questions": (
        "question_id BIGINT, question STRING, label_metric STRING, label_group_by STRING, "
        "label_channel STRING, asked_at TIMESTAMP_NTZ"
    ),
}
RAW_SCHEMAS["triaged_questions"] = (
    f"{RAW_SCHEMAS['metric_questions']}, label_status STRING"
)
ARRIVAL = datetime(2025, 6, 1, 12)


def arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table with the named raw table's schema; missing values are null."""
    fields = (field.split() for field in RAW_SCHEMAS[name].split(", "))
    return pa.Table.from_pylist(
        rows, pa.schema({field: _ARROW_TYPES[dtype] for field, dtype in fields})
    )


def raw_rows(dataset: Dataset, records: Sequence[tuple]) -> list[dict]:
    """Build numbered raw rows from tuples of the required columns and an optional arrival time."""
    columns = (*dataset.required, "received_at")
    return [
        {"row_no": row_no, "received_at": ARRIVAL} | dict(zip(columns, record))
        for row_no, record in enumerate(records, start=1)
    ]


def raw(spark: SparkSession, dataset: Dataset, records: Sequence[tuple]) -> DataFrame:
    """Build a raw source DataFrame; see :func:`raw_rows`."""
    return spark.createDataFrame(
        arrow_table(dataset.raw_table, raw_rows(dataset, records))
    )


def staged(spark: SparkSession, customers=(), orders=(), events=()) -> StagedTables:
    """Build the staged customer, order and event tables."""
    sources = zip(DATASETS, (customers, orders, events))
    return StagedTables(
        *(stage(raw(spark, dataset, records), dataset) for dataset, records in sources)
    )


def write_data_folder(data_dir: Path, tables: dict[str, Sequence[dict]]) -> str:
    """Write every raw table as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_edge_case_tables(seed: int, scale: int = 1) -> dict[str, list[dict]]:
    """Generate dense tables with nulls, ties, duplicates, bad values and a hot key (1/3 of rows)."""
    rng = random.Random(seed)
    ids = [f"c{n}" for n in range(60 * scale)] + [
        "",
        " c1",
        "C1",
        "é",
        "\U0001f600",
        "\ufffd",
    ]
    channels = ["organic", "paid_search", "referral", "café", "email"]
    bad_dates = [
        "",
        "2025-02-30",
        " 2025-10-02",
        "2025-10-02\n",
        "2025-10-02 24:00:00",
        "2025-1-2",
    ]
    bad_amounts = ["", "1e3", "12,50", "+5", "1.234", ".5", "٣", "1" * 17]
    cutoffs = [
        datetime(2025, 10, 1),
        datetime(2025, 10, 1, 12),
        datetime(2025, 11, 1, 12),
    ]

    def perturb(value, edge_cases=(None,), probability=0.06):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def pick_category(values):
        value = rng.choice(values)
        return perturb(
            value, [None, "", " \t", value.upper(), f"\xa0{value.title()} "], 0.2
        )

    def pick_customer_id(pool_size=len(ids)):
        return perturb(
            "whale" if rng.random() < 1 / 3 else rng.choice(ids[-pool_size:])
        )

    def pick_date_and_arrival():
        day = date(2025, 12, 20) - timedelta(
            days=perturb(rng.randrange(130), [200, 420], 0.02)
        )
        text = perturb(
            f"{day}", [f"{day} 12:00:00", f"{day}T23:59:59", f"{day} 00:00:00"], 0.2
        )
        lag = timedelta(days=perturb(0, [-1, 3, 4, 40], 0.3), hours=rng.choice([0, 12]))
        arrival = datetime(day.year, day.month, day.day) + lag
        return perturb(text, [None, None, *bad_dates]), perturb(arrival, cutoffs)

    def make_customer_row():
        day, arrival = pick_date_and_arrival()
        attributes = (
            pick_category(channels),
            pick_category(["us", "österreich"]),
            pick_category(["pro", "basic"]),
        )
        return pick_customer_id(pool_size=len(ids) - 5), day, *attributes, arrival

    def make_order_row():
        day, arrival = pick_date_and_arrival()
        status = pick_category(["completed"] * 5 + ["refunded", "failed"])
        amount = perturb(
            rng.choice(["10", "10.0", "19.99", "250.5"]), [None, "0", "-35.25"], 0.2
        )
        order_id = perturb(f"o{rng.randrange(900 * scale)}")
        return (
            order_id,
            pick_customer_id(),
            day,
            status,
            perturb(amount, bad_amounts, 0.03),
            arrival,
        )

    def make_event_row():
        day, arrival = pick_date_and_arrival()
        event_type = pick_category(
            ["signup", "activation", "activation", "ad_view", "email_open"]
        )
        event_id = perturb(f"e{rng.randrange(3000 * scale)}")
        return (
            event_id,
            pick_customer_id(),
            day,
            event_type,
            pick_category(channels),
            arrival,
        )

    def generate_with_duplicates(make_row, count):
        records = [make_row() for _ in range(count * scale)]
        duplicates = rng.choices(records, k=len(records) // 8)
        records += [
            (*values, ts + timedelta(days=rng.choice([0, 45])))
            for *values, ts in duplicates
        ]
        rng.shuffle(records)
        return records

    metrics = ["revenue_by_channel", "customers_by_channel", "activation_rate"]
    requests = [
        {
            "metric": metric,
            "group_by": group_by,
            "channel": channel,
            "requested_at": ARRIVAL,
        }
        for metric in [*metrics, "repeat_purchase_rate", "Activation_Rate", None]
        for group_by in [
            "overall",
            "acquisition_channel",
            "signup_month",
            " overall",
            None,
        ]
        for channel in [
            "all",
            "organic",
            "paid_search",
            "paid_social",
            "referral",
            "café",
            None,
        ]
    ]
    headers = [
        "",
        "\n\r\n",
        ",".join(ORDERS.required),
        "\ufeff\r\n"
        + ",".join(f'"{name}"' for name in reversed(ORDERS.required))
        + "\r\n1,2\r\n",
        "order_id, customer_id,AMOUNT,order_date,order_status,extra\n",
    ]
    files = [
        {"dataset": dataset, "csv_text": text, "received_at": ARRIVAL}
        for dataset in ("orders", "customers", "Orders", "orders")
        for text in headers
    ]
    return {
        "raw_customers": raw_rows(
            CUSTOMERS, generate_with_duplicates(make_customer_row, 150)
        ),
        "raw_orders": raw_rows(ORDERS, generate_with_duplicates(make_order_row, 450)),
        "raw_marketing_events": raw_rows(
            EVENTS, generate_with_duplicates(make_event_row, 800)
        ),
        "metric_requests": [{"request_id": n} | row for n, row in enumerate(requests)],
        "landing_files": [{"file_id": n} | row for n, row in enumerate(files)],
    }
