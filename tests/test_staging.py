"""Tests for staging and the star schema. All malformed values are synthetic."""

import re
from datetime import date
from decimal import Decimal
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meristem.functions.dates import month_label
from meristem.functions.parsing import is_parseable_date
from meristem.models import channels, queries, staging, star
from meristem.quality.checks import DataQualityError
from meristem.sources.datasets import CUSTOMERS, ORDERS, MissingColumnsError
from meristem.sources.tables import read_source
from tests.building import raw, staged
from tests.comparing import rows, sorted_rows

VALID_DATES = {
    "2024-02-29": date(2024, 2, 29),
    "2024-02-29 23:59:59": date(2024, 2, 29),
    "2024-02-29T00:00:00": date(2024, 2, 29),
    "0001-01-01": date.min,
    "9999-12-31": date.max,
    None: None,
}
INVALID_DATES = [
    *(
        "",
        " 2024-01-01",
        "2024-01-01 ",
        "2024-01-01\n",
        "2024-01-01 junk",
        "2024-1-1",
        "2024",
    ),
    *(
        "2023-02-29",
        "2024-13-01",
        "0000-01-01",
        "２０２４-01-01",
        "2024-01-01t10:00:00",
    ),
    *(
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01 10:00",
        "2024-01-01T10:00:00Z",
    ),
]
VALID_AMOUNTS = ["0", "-0.5", "007.10", "9" * 16 + ".99"]
INVALID_AMOUNTS = [
    "",
    " 1",
    "1\n",
    "+1",
    "1.",
    ".5",
    "1.005",
    "1e3",
    "12,50",
    "NaN",
    "9" * 17,
]


def test_staging_accepts_only_valid_iso_dates(spark):
    raw_df = raw(
        spark, CUSTOMERS, [("c", text) for text in [*VALID_DATES, *INVALID_DATES]]
    )
    valid_df = staging.stage(raw_df, CUSTOMERS).orderBy("row_no")
    rejected_df = staging.unreadable_rows(raw_df, CUSTOMERS).orderBy("row_no")
    assert rows(valid_df, "signup_date") == [(day,) for day in VALID_DATES.values()]
    assert rows(rejected_df, "signup_date", "reason") == [
        (text, "unreadable_signup_date") for text in INVALID_DATES
    ]


def is_plain_day(text: str) -> bool:
    try:
        return bool(
            re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            and date.fromisoformat(text)
        )
    except ValueError:
        return False


def test_date_validation_matches_reference_on_two_character_mutations(spark):
    replacements = ["", "00", *"019-+ T:\t\x00\x7f\xa0a٣"]
    mutations = {
        day[:i] + first + day[i + 1 : j] + second + day[j + 1 :]
        for day in ("2024-02-19", "1000-11-01")
        for i, j in combinations(range(len(day) + 2), 2)
        for first, second in product(replacements, repeat=2)
    }
    df = spark.createDataFrame(pa.table({"text": list(mutations)}))
    parseable = {
        row.text for row in df.where(is_parseable_date(F.col("text"))).collect()
    }
    assert parseable == set(filter(is_plain_day, mutations))


def test_month_label_formats_min_and_max_dates_as_yyyy_mm(spark):
    df = spark.sql(
        "SELECT explode(array(DATE '0001-01-01', DATE '9999-12-31', NULL)) AS day"
    )
    assert rows(df.select(month_label("day"))) == [("0001-01",), ("9999-12",), (None,)]


def test_staging_accepts_only_valid_decimal_amounts(spark):
    amounts = VALID_AMOUNTS + INVALID_AMOUNTS
    raw_df = raw(spark, ORDERS, [("o", "c", None, None, amount) for amount in amounts])
    valid_df = staging.stage(raw_df, ORDERS).orderBy("row_no")
    assert rows(valid_df, "amount") == [(Decimal(amount),) for amount in VALID_AMOUNTS]
    assert staging.unreadable_rows(raw_df, ORDERS).count() == len(INVALID_AMOUNTS)


def test_unicode_whitespace_is_trimmed_from_categories_but_not_ids(spark):
    spaces = [character for character in map(chr, range(0x3001)) if character.isspace()]
    texts = [f"{s}Café{s}B{s}{s}" for s in spaces] + [
        "".join(spaces),
        "",
        "É",
        "straße",
        "\u200bx",
    ]
    customers_df = staged(
        spark, customers=[(text, None, text, text) for text in texts]
    ).customers
    assert rows(
        customers_df.orderBy("row_no"), "customer_id", "acquisition_channel", "country"
    ) == [(text, text.strip().lower(), text.strip().upper()) for text in texts]


def test_case_normalization_ignores_jvm_locale(spark):
    locale = spark._jvm.java.util.Locale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr", "TR"))
    try:
        customers_df = staged(
            spark, customers=[("c", None, "AFFILIÉ", "österreich")]
        ).customers
        assert rows(customers_df, "acquisition_channel", "country") == [
            ("affilié", "ÖSTERREICH")
        ]
    finally:
        locale.setDefault(original_locale)


def test_staging_is_idempotent(spark, awkward_dir):
    staged_df = staging.stage(read_source(spark, awkward_dir, ORDERS), ORDERS)
    assert sorted_rows(staging.stage(staged_df, ORDERS)) == sorted_rows(staged_df)


def test_missing_columns_are_reported_in_sorted_order(spark):
    raw_df = (
        raw(spark, ORDERS, []).drop("order_id").withColumnRenamed("amount", "AMOUNT")
    )
    with pytest.raises(
        MissingColumnsError, match="orders lacks the columns amount, order_id"
    ):
        staging.stage(raw_df, ORDERS)


def test_strict_staging_fails_even_if_invalid_column_is_not_selected(spark):
    raw_df = raw(
        spark,
        ORDERS,
        [("o1", "c", "2024-01-01", "x", "1"), ("o2", "c", None, "x", "?")],
    )
    with pytest.raises(SparkRuntimeException, match="orders row o2: unreadable_amount"):
        staging.stage_strict(raw_df, ORDERS).select("order_id").collect()


def test_every_row_is_staged_or_quarantined(spark, awkward_dir, tmp_path):
    valid_df = queries.stg_orders(spark, awkward_dir, str(tmp_path)).select("row_no")
    quarantined_df = spark.read.parquet(str(tmp_path / "orders"))
    raw_df = read_source(spark, awkward_dir, ORDERS)
    assert sorted_rows(valid_df.union(quarantined_df.select("row_no"))) == sorted_rows(
        raw_df, "row_no"
    )
    assert quarantined_df.drop("reason", "run").exceptAll(raw_df).isEmpty()
    assert not quarantined_df.isEmpty()


def test_customer_deduplication_keeps_first_row_including_nulls(spark):
    records = [
        ("a", None, None, "us", None),
        ("a", "2024-01-01", "organic", "de", "pro"),
    ]
    records += [(None, "2024-03-09", None, None, "PRO"), (None,)]
    customers_df = staged(spark, customers=records).customers
    assert sorted_rows(star.customer_dimension(customers_df.repartition(4))) == [
        (None, date(2024, 3, 9), None, None, "pro", "2024-03", True),
        ("a", None, None, "US", None, None, False),
    ]


def test_customer_deduplication_is_deterministic_without_ordering_column(spark):
    records = [("a", "2024-02-01"), ("a", "2024-01-01")]
    customers_df = staged(spark, customers=records).customers.drop("row_no")
    assert rows(star.customer_dimension(customers_df), "signup_month") == [("2024-01",)]


def test_revenue_is_recognized_only_for_completed_orders(spark):
    cases = [(" Completed", "5"), ("completed", None), ("refunded", "5"), (None, "5")]
    orders_df = staged(spark, orders=[("o", "c", None, *case) for case in cases]).orders
    fact_df = star.order_fact(orders_df).orderBy("row_no")
    assert rows(fact_df, "recognized_revenue", "is_completed") == [
        (5, True),
        (None, True),
        (0, False),
        (0, False),
    ]


def test_extra_columns_pass_through_to_fact_table(spark):
    raw_df = raw(spark, ORDERS, [("o",)]).withColumn("utm.source", F.lit("mail"))
    assert (
        star.order_fact(staging.stage(raw_df, ORDERS)).first()["utm.source"] == "mail"
    )


def test_scoping_to_all_channels_still_drops_orphans(spark):
    data = staged(
        spark, customers=[("a",), ("a",)], orders=[("o1", "a"), ("o2", "b"), ("o3",)]
    )
    scoped_data = channels.scope_to_channel(data, "all")
    assert scoped_data.customers.count() == 2
    assert rows(scoped_data.orders, "order_id") == [("o1",)]


def test_attribution_rejects_duplicate_customer_id_even_if_unreferenced(spark):
    data = staged(spark, customers=[("a",), ("b",), ("b",)], orders=[("o1", "a")])
    with pytest.raises(DataQualityError, match="customer_id"):
        channels.with_acquisition_channel(data.orders, data.customers)
