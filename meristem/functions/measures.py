"""Money, counts and ratios. Money is decimal, so that sums do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meristem.functions.columns import as_column

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def to_money(value: Column | str) -> Column:
    """Cast to the decimal type used for monetary totals, replacing null with 0."""
    return coalesce_zero(value).cast(MONEY_TOTAL)


def sum_money(amount: Column | str) -> Column:
    """Aggregate: sum the amounts, returning 0 if there are none."""
    return to_money(F.sum(amount))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide in double precision, returning null when the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentile_days(days_col: str, quantile: float) -> Column:
    """Aggregate: return the discrete percentile of ``days_col`` at ``quantile`` (0 to 1)."""
    return F.expr(
        f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY `{days_col}`)"
    ).cast("int")
