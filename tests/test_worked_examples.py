"""Tests of report queries on small synthetic edge cases with hand-computed expected results."""

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from meristem.catalog import discover_queries
from meristem.sources.datasets import DATASETS
from tests.building import ARRIVAL, raw_rows, write_data_folder
from tests.comparing import sorted_rows
from tests.running import run_cases_concurrently

QUERIES = discover_queries()


class QueryExample(NamedTuple):
    """Source rows and sorted expected rows. Expected dates are ISO strings; amounts are numbers."""

    expected: Sequence[tuple]
    customers: Sequence[tuple] = ()
    orders: Sequence[tuple] = ()
    events: Sequence[tuple] = ()


def make_order(
    customer_id,
    order_date,
    amount="10",
    order_id="o",
    status="completed",
    received=ARRIVAL,
) -> tuple:
    return order_id, customer_id, order_date, status, amount, received


def make_event(
    customer_id, event_date, event_type="ad_view", channel=None, event_id="e"
) -> tuple:
    return event_id, customer_id, event_date, event_type, channel


INCOMPLETE_SOURCE_ROWS = {
    "customers": [
        ("a", "2024-02-28"),
        ("a", "2024-02-28"),
        (None, "2024-03-01"),
        ("b", None),
    ],
    "orders": [
        *[make_order("a", "2024-03-01")] * 2,
        make_order("a", "2024-03-02", status="failed"),
    ],
    "events": [
        make_event("a", day, "activation") for day in ("2024-02-28", "2024-03-01") * 2
    ],
}
MALFORMED_SOURCE_ROWS = {
    "customers": [("a", None), ("b", "2024-02-29 23:59:59")],
    "orders": [
        *[
            make_order("a", "2023-02-29", "1.005"),
            make_order("a", "2023-02-29", "-3", status=" Completed"),
        ],
        *[make_order("a", "", "7", status="failed"), make_order("a", None, None)],
    ],
    "events": [make_event("a", " 2024-01-01")],
}

EXAMPLES = {
    "cohort_retention": QueryExample(
        [("2024-01", 0, 2, 1, 0.5), ("2024-01", 1, 2, 1, 0.5), ("2024-01", 2, 2, 0, 0)],
        customers=[("a", "2024-01-31"), ("b", "2024-01-01"), ("later", "2024-04-01")],
        orders=[
            *(
                make_order("a", day)
                for day in ("2023-12-31", "2024-02-01", "2024-02-01")
            ),
            *(make_order("b", "2024-01-01"), make_order("stranger", "2024-03-01")),
        ],
    ),
    "cohort_lifetime_value": QueryExample(
        [(None, "2024-01", 30, 1, 10, 10)],
        customers=[("just_mature", "2024-01-01"), ("b", "2024-01-02")],
        orders=[
            *(make_order("just_mature", day) for day in ("2023-12-31", "2024-01-30")),
            make_order("b", "2024-01-02"),
        ],
    ),
    "activation_funnel": QueryExample(
        [("organic", "2024-01", 4, 3, 2, 1)],
        customers=[(cid, "2024-01-10", "organic") for cid in "abcd"],
        orders=[
            make_order(cid, f"2024-01-{n}")
            for cid, n in zip("aabcdd", (10, 11, 11, 20, 10, 10))
        ],
        events=[
            make_event(cid, f"2024-01-{n:02}", "activation")
            for cid, n in zip("abcd", (10, 12, 9, 10))
        ],
    ),
    "time_to_convert": QueryExample(
        [(None, "activation", 2, 2.5, 0, 5)],
        customers=[("a", "2024-01-10"), ("b", "2024-01-10")],
        orders=[make_order("a", "2024-01-09")],
        events=[
            make_event(cid, f"2024-01-{n:02}", "activation")
            for cid, n in zip("aab", (9, 10, 15))
        ],
    ),
    "growth_accounting": QueryExample(
        [
            ("2024-01-01", 2, 2, 0, 0, 0),
            ("2024-01-08", 1, 0, 1, 0, 1),
            ("2024-01-15", 0, 0, 0, 0, 1),
            ("2024-01-22", 1, 0, 0, 1, 0),
        ],
        orders=[
            make_order("b", "2024-01-01"),
            make_order("b", "2024-01-15", status="failed"),
        ],
        events=[
            make_event("a", day) for day in ("2024-01-07", "2024-01-08", "2024-01-22")
        ],
    ),
    "revenue_movements": QueryExample(
        [
            ("2024-01", 0, 30, 0, 0, 0, 0, 30),
            ("2024-02", 30, 4, 0, 5, 12, 0, 27),
            ("2024-03", 27, 0, 0, 0, 0, 27, 0),
            ("2024-04", 0, 0, 3, 0, 0, 0, 3),
        ],
        orders=[
            make_order(cid, f"2024-{month:02}-01", f"{amount}")
            for cid, amounts in {
                "a": (10, 15, -5, 3),
                "b": (20, 8),
                "c": (-1, 4),
            }.items()
            for month, amount in enumerate(amounts, start=1)
        ],
    ),
    "repurchase_intervals": QueryExample(
        [(1, 3, 2, 2 / 3, 6, 2), (2, 2, 0, 0, None, None)],
        orders=[
            make_order(cid, f"2024-01-{n:02}")
            for cid, n in zip("aaabbc", (1, 1, 3, 1, 11, 1))
        ],
    ),
    "churn_survival": QueryExample(
        [(None, 0, 3, 0, 1, 1), (None, 60, 2, 1, 1, 0.5)],
        customers=[("a",), ("b",), ("c",)],
        orders=[
            make_order(cid, f"2024-{d}")
            for cid, d in zip("abbc", ("01-01", "01-01", "01-02", "03-01"))
        ],
    ),
    "customer_profile": QueryExample(
        [
            (
                "a",
                None,
                "organic",
                "pro",
                1,
                1,
                20,
                "2024-01-02",
                2,
                None,
                "2024-01-07",
                "email",
            ),
            ("b", "2024-01-01", None, None, 0, 0, 0, None, 0, None, None, None),
        ],
        customers=[("a", None, "organic", "se", "pro"), ("b", "2024-01-01"), (None,)],
        orders=[
            *[make_order("a", "2024-01-02")] * 2,
            *(
                make_order("a", "2024-01-09", status="refunded"),
                make_order("a", None, None, None),
            ),
        ],
        events=[
            *(
                make_event("a", None, "activation", "referral"),
                make_event("a", None, None, "email", "e2"),
            ),
            *[make_event("a", "2024-01-07", event_id=None)] * 2,
        ],
    ),
    "top_customers_by_channel": QueryExample(
        [
            ("organic", "2024-01", 1, "k", 20, 1 / 6),
            *(
                ("organic", "2024-01", rank, cid, 10, 1 / 12)
                for rank, cid in enumerate("Zabcdefgh", 2)
            ),
        ],
        customers=[(cid, None, "organic") for cid in "abcdefghiZk"],
        orders=[make_order(cid, "2024-01-01") for cid in "abcdefghiZkk?"],
    ),
    "revenue_concentration": QueryExample(
        [(1, 1, 30, 0.6), (34, 1, 10, 0.8), (67, 1, 10, 1)],
        orders=[make_order(cid, None) for cid in (*"aaabc", None)],
    ),
    "rfm_scores": QueryExample(
        [("a", 0, 2, 20, 2, 4, 2), ("b", 0, 1, 20, 2, 2, 2), ("c", 5, 0, 5, 1, 1, 1)],
        orders=[
            *(
                make_order("a", "2024-01-10"),
                make_order("a", "2024-01-01", order_id="other"),
            ),
            *(
                make_order("b", "2024-01-10", "20"),
                make_order("c", "2024-01-05", "5", None),
            ),
        ],
    ),
    "revenue_by_plan_at_order": QueryExample(
        [("2024-01", "basic", 2, 1, 20), ("2024-01", "pro", 1, 1, 10)],
        customers=[
            ("a", None, None, None, "basic", datetime(2024, 1, 10)),
            ("a", None, None, None, "pro", datetime(2024, 1, 20, 23)),
        ],
        orders=[
            make_order(cid, f"2024-01-{n:02}")
            for cid, n in zip("aaa?", (5, 19, 20, 20))
        ],
    ),
    "channel_revenue_trends": QueryExample(
        [
            ("organic", "2024-01-28", 10, 10, 10, 10, 10, None),
            *(
                ("organic", f"2024-01-{n}", 0, 10, 10, 10, 10, None)
                for n in (29, 30, 31)
            ),
            *(("organic", f"2024-02-0{n}", 0, 10, 10, 0, 10, None) for n in (1, 2, 3)),
            ("organic", "2024-02-04", 30, 30, 40, 30, 40, 2),
        ],
        customers=[("a", None, "organic")],
        orders=[
            make_order("a", "2024-01-28"),
            make_order("a", "2024-02-04", "30"),
            make_order("?", "2024-03-01"),
        ],
    ),
    "segment_cube": QueryExample(
        [
            (0, "organic", None, None, 1, 0, 0, 0, 0),
            (0, "organic", None, "pro", 1, 1, 10, 1, 10),
            (1, "organic", None, None, 2, 1, 10, 0.5, 5),
            (2, "organic", None, None, 1, 0, 0, 0, 0),
            (2, "organic", None, "pro", 1, 1, 10, 1, 10),
            (3, "organic", None, None, 2, 1, 10, 0.5, 5),
            (4, None, None, None, 1, 0, 0, 0, 0),
            (4, None, None, "pro", 1, 1, 10, 1, 10),
            (5, None, None, None, 2, 1, 10, 0.5, 5),
            (6, None, None, None, 1, 0, 0, 0, 0),
            (6, None, None, "pro", 1, 1, 10, 1, 10),
            (7, None, None, None, 2, 1, 10, 0.5, 5),
        ],
        customers=[
            ("a", None, "organic", None, "pro"),
            ("b", None, "organic"),
            (None, None, "x"),
        ],
        orders=[make_order("a", None)],
    ),
    "daily_mart_restatements": QueryExample(
        [
            ("2025-09-01", "new_customers", 0, 1, 1),
            ("2025-09-30", "gross_revenue", 10, 20, 10),
        ],
        customers=[("a", "2025-09-01", None, None, None, datetime(2025, 10, 1))],
        orders=[
            make_order("a", "2025-09-30", received=datetime(2025, 9, 30, 23, 59, 59)),
            make_order("a", "2025-09-30", received=datetime(2025, 10, 1)),
            make_order("a", "2025-10-01", received=datetime(2025, 10, 1)),
        ],
    ),
    "customer_purchase_behavior": QueryExample(
        [
            (1, "a", "2024-02-01", "2024-01-01", 2, "2024-02", True, True),
            (2, "a", None, "2024-01-01", 2, None, True, True),
            (3, "b", None, None, 1, None, True, False),
            (4, None, None, None, 0, None, False, False),
        ],
        customers=[("a", "2024-02-01"), ("a",), ("b",), (None,)],
        orders=[
            make_order("a", "2024-01-01"),
            make_order("a", None),
            make_order("b", None),
            make_order(None, None),
        ],
    ),
    "events_by_type": QueryExample(
        [(None, 0), ("", 1), ("signup", 1)],
        events=[
            *(
                make_event("a", None, event_type)
                for event_type in ("signup", " SIGNUP", " ")
            ),
            (None,),
        ],
    ),
    "orders_by_status": QueryExample(
        [(None, 0, 0), ("completed", 1, 7), ("refunded", 1, 10)],
        orders=[
            make_order("a", None),
            make_order("a", None, "-3"),
            make_order("a", None, status="Refunded"),
            (None,),
        ],
    ),
    "revenue_status_policies": QueryExample(
        [("booked", None, 2, 7, 1, -3), ("charged", None, 2, 10, 1, 0)]
        + [("standard", None, 1, 10, 1, 0)],
        orders=[
            *(make_order("a", None), make_order("a", None, "-3", status=" Pending")),
            *(
                make_order("a", None, None, status="refunded"),
                make_order("a", None, status=None),
            ),
        ],
    ),
    "check_readable": QueryExample(
        [
            ("marketing_events", "event_date", " 2024-01-01", 1),
            ("orders", "amount", "1.005", 1),
            ("orders", "order_date", "", 1),
            ("orders", "order_date", "2023-02-29", 2),
        ],
        **MALFORMED_SOURCE_ROWS,
    ),
    "staging_loss_report": QueryExample(
        [
            ("customers", 2, 2, 0, 1, None, True),
            ("marketing_events", 1, 0, 1, 0, None, False),
            ("orders", 4, 1, 3, 1, -3, False),
        ],
        **MALFORMED_SOURCE_ROWS,
    ),
    "signup_reconciliation": QueryExample(
        [
            ("b", "channel_differs", "organic"),
            ("b", "date_differs", "organic"),
            ("c", "no_signup_event", "organic"),
            ("c", "order_before_signup", "organic"),
        ],
        customers=[(cid, "2024-01-10", "organic") for cid in "abc"],
        orders=[
            make_order("a", "2024-01-10"),
            make_order("c", "2024-01-09", status="failed"),
        ],
        events=[
            *(
                make_event("a", None, "signup"),
                make_event("b", "2024-01-10", "signup", " Organic"),
            ),
            make_event("b", "2024-01-11", "signup", "email"),
        ],
    ),
    "late_arrival_profile": QueryExample(
        [("orders", -1, 1, 0.25), ("orders", 0, 2, 0.75), ("orders", 90, 1, 1)],
        orders=[
            make_order("a", day)
            for day in (
                "2025-06-02",
                "2025-06-01",
                "2025-06-01 23:00:00",
                "2025-03-03",
                None,
            )
        ],
    ),
    "net_revenue_retention": QueryExample(
        [(None, "2025-01", 2, 1, 20, 1.5, 0.5)],
        orders=[
            *(make_order("grew", "2024-01-31"), make_order("grew", "2025-01-01", "30")),
            *(
                make_order("left", "2024-01-01"),
                make_order("new", "2025-01-01"),
                make_order("too_recent", "2024-02-01"),
            ),
        ],
    ),
    "revenue_change_breakdown": QueryExample(
        [(None, "2024-01", 10, 10, 10, 0, 0), (None, "2024-02", 80, 70, 10, 20, 40)],
        orders=[
            make_order("a", "2024-01-01"),
            *(make_order(cid, "2024-02-01", "20") for cid in "aaab"),
        ],
    ),
    "time_decay_attribution": QueryExample(
        [("2024-01", None, 1, 10), ("2024-01", "a_week_before", 1 / 3, 10)]
        + [("2024-01", "same_day", 2 / 3, 20)],
        orders=[
            make_order("a", "2024-01-31", "30"),
            make_order("untouched", "2024-01-31"),
        ],
        events=[
            make_event("a", "2024-01-31", channel="same_day"),
            make_event("a", "2024-01-24", channel="a_week_before"),
            make_event("a", "2023-12-31", channel="a_day_too_early"),
        ],
    ),
    "plan_migrations": QueryExample(
        [("2025-06", "basic", "pro", 2, 1), ("2025-06", "pro", "basic", 1, 1)],
        customers=[
            ("a", None, None, None, p)
            for p in ("basic", " BASIC", "pro", "basic", "pro")
        ],
    ),
    "engagement_stickiness": QueryExample(
        [("2024-02", 3, 1, 1, 8 / 3, 8 / 29 / 3)],
        events=[
            make_event(cid, f"2024-02-0{n}") for cid, n in zip("aaaabbccc", "123411123")
        ],
    ),
    "order_corrections": QueryExample(
        [
            ("completed", "completed", 1, 2, 0, 20),
            ("completed", "refunded", 1, 1, 2, 10),
        ],
        orders=[
            *(
                make_order("a", None),
                make_order("a", None, status="refunded", received=datetime(2025, 6, 3)),
            ),
            *(
                make_order("a", None, order_id=order_id)
                for order_id in (*"xxxy", None, None)
            ),
        ],
    ),
    "channel_reconciliation": QueryExample(
        [("organic", None, 1, 0.5), ("organic", "email", 1, 0.5)],
        customers=[(cid, "2024-01-10", "organic") for cid in "ab"],
        events=[
            *(
                make_event("a", "2024-01-10", channel=channel)
                for channel in ("referral", "email")
            ),
            make_event("b", "2024-01-11", channel="organic"),
        ],
    ),
    "watermark_backfill": QueryExample(
        [
            (2, "o", 2, "late", True, "2025-09-30", 10),
            (4, "o", 2, "undated", True, None, 10),
            (5, "o", 2, "unreadable", False, None, None),
        ],
        orders=[
            make_order("a", "2025-09-30"),
            *(
                make_order("a", day, received=datetime(2025, 10, 1, 12))
                for day in ("2025-09-30", "2025-09-30 00:00:01", None, "soon")
            ),
        ],
    ),
    "daily_new_customers": QueryExample(
        [("2024-02-28", 1), ("2024-03-01", 0)], **INCOMPLETE_SOURCE_ROWS
    ),
    "daily_activations": QueryExample(
        [("2024-02-28", 1), ("2024-03-01", 1)], **INCOMPLETE_SOURCE_ROWS
    ),
    "daily_revenue": QueryExample([("2024-03-01", 1, 20)], **INCOMPLETE_SOURCE_ROWS),
    "calendar_dense": QueryExample(
        [("2024-02-28",), ("2024-02-29",), ("2024-03-01",), ("2024-03-02",)],
        **INCOMPLETE_SOURCE_ROWS,
    ),
    "calendar_observed": QueryExample(
        [(None,), ("2024-02-28",), ("2024-03-01",), ("2024-03-02",)],
        **INCOMPLETE_SOURCE_ROWS,
    ),
}


def as_written(value):
    if isinstance(value, date):
        return value.isoformat()
    return pytest.approx(float(value)) if isinstance(value, float | Decimal) else value


@pytest.fixture(scope="module")
def result(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_query(session, name):
        _, *sources = EXAMPLES[name]
        tables = {
            d.raw_table: raw_rows(d, records) for d, records in zip(DATASETS, sources)
        }
        return sorted_rows(
            QUERIES[name](session, write_data_folder(base_dir / name, tables))
        )

    return run_cases_concurrently(request, spark, run_query)


@pytest.mark.parametrize("name", EXAMPLES)
def test_report_returns_expected_rows(result, name):
    assert [tuple(map(as_written, row)) for row in result(name)] == EXAMPLES[
        name
    ].expected


def test_resent_files_breaks_arrival_time_ties_by_lowest_file_id(spark, tmp_path):
    arrivals = [
        ("orders", "a", 2),
        ("orders", "a", 1),
        ("orders", "a", 1),
        ("customers", "a", 1),
    ]
    files = [
        {
            "file_id": n,
            "dataset": dataset,
            "csv_text": text,
            "received_at": datetime(2024, 1, day),
        }
        for n, (dataset, text, day) in enumerate([*arrivals, ("orders", "a\n", 3)])
    ]
    resent_df = QUERIES["resent_files"](
        spark, write_data_folder(tmp_path, {"landing_files": files})
    )
    assert sorted_rows(resent_df, "file_id", "original_file_id") == [(0, 1), (2, 1)]
