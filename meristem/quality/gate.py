"""The quality gate: ordered checks that modelled tables must pass before publishing."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meristem.functions.measures import coalesce_zero
from meristem.operators.calendar import global_window_agg
from meristem.operators.rows import union_all
from meristem.quality.checks import DataQualityError
from meristem.sources.datasets import CUSTOMERS, DATASETS, EVENTS, ORDERS, Dataset


class Check(NamedTuple):
    """A table constraint. ``offends`` matches violating rows; if None, the key must be unique."""

    name: str
    dataset: Dataset
    offends: Column | None = None


class GateFailure(DataQualityError):
    """Raised for the first failed check of a quality gate."""

    def __init__(self, check: str, violations: int):
        super().__init__(f"check {check} failed for {violations} rows")
        self.check = check
        self.violations = violations


def publishing_checks() -> list[Check]:
    """Return the checks that the dimension and fact tables must pass, in priority order."""
    return [
        *(Check(f"{dataset.key}_unique", dataset) for dataset in DATASETS),
        Check("customer_id_not_null", CUSTOMERS, F.col("customer_id").isNull()),
        Check("signup_date_not_null", CUSTOMERS, F.col("signup_date").isNull()),
        Check("amount_non_negative", ORDERS, F.col("amount").try_cast("double") < 0),
    ]


def publishing_report(
    dimension: DataFrame, orders: DataFrame, events: DataFrame
) -> DataFrame:
    """Return the results of :func:`publishing_checks` on the dimension and both fact tables."""
    return run_checks(
        publishing_checks(), {CUSTOMERS: dimension, ORDERS: orders, EVENTS: events}
    )


def run_checks(
    checks: Sequence[Check], tables: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """Return one row per check: ``check_no, check_name, violations, passed, stops_run``.

    Each table is scanned once, regardless of how many checks it has.
    """
    checks_by_number = dict(enumerate(checks, start=1))
    violation_counts = union_all(
        _count_violations(
            tables[dataset],
            dataset.key,
            {
                number: check
                for number, check in checks_by_number.items()
                if check.dataset == dataset
            },
        )
        for dataset in dict.fromkeys(check.dataset for check in checks)
    )
    passed = F.col("violations") == 0
    first_failure = global_window_agg(F.min(F.when(~passed, F.col("check_no"))))
    status_cols = {
        "passed": passed,
        "stops_run": F.col("check_no").eqNullSafe(first_failure),
    }
    return violation_counts.withColumns(status_cols).orderBy("check_no")


def enforce(report: DataFrame) -> None:
    """Raise :class:`GateFailure` for the first failed check in a report."""
    for failure in report.where("stops_run").collect():
        raise GateFailure(failure.check_name, failure.violations)


def _count_violations(
    df: DataFrame, key: str, checks: Mapping[int, Check]
) -> DataFrame:
    per_key_aggs = [
        (
            F.count("*") - 1 if check.offends is None else F.count_if(check.offends)
        ).alias(check.name)
        for check in checks.values()
    ]
    total_aggs = [
        F.struct(
            F.lit(number).alias("check_no"),
            F.lit(check.name).alias("check_name"),
            coalesce_zero(F.sum(check.name)).alias("violations"),
        )
        for number, check in checks.items()
    ]
    totals_df = (
        df.groupBy(key).agg(*per_key_aggs).agg(F.array(*total_aggs).alias("totals"))
    )
    return totals_df.select(F.inline("totals"))
