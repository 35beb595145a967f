"""The shifted beta-geometric retention model (Fader and Hardie, 2007), fitted per channel.

Each buyer has a constant monthly churn probability drawn from Beta(alpha, beta). The likelihood
depends only on the number of ended and right-censored streaks of each length, so Spark aggregates
the orders to those counts and each channel is fitted on at most two rows per month.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meristem.functions.dates import month_number
from meristem.models.activity import dated_purchases
from meristem.operators.calendar import global_window_agg
from meristem.sources.library import ship_library

_PARAMETER_BOUNDS = (0.01, 1000.0)
_FIT_SCHEMA = (
    "acquisition_channel STRING, buyers BIGINT, ended BIGINT, alpha DOUBLE, beta DOUBLE, "
    "log_likelihood DOUBLE, retained_12 DOUBLE"
)


def fit_retention_curves(customer_dim: DataFrame, orders: DataFrame) -> DataFrame:
    """Estimate maximum-likelihood ``alpha``, ``beta`` and 12-month retention per channel."""
    ship_library(orders.sparkSession)
    streak_counts = count_first_purchase_streaks(customer_dim, orders)
    return streak_counts.groupBy("acquisition_channel").applyInPandas(
        _fit_channel, _FIT_SCHEMA
    )


def count_first_purchase_streaks(
    customer_dim: DataFrame, orders: DataFrame
) -> DataFrame:
    """Count ``buyers`` by channel, first monthly purchase streak ``length`` and ``ended`` flag."""
    months = F.col("months")
    streak_length = F.array_size(
        F.filter(months, lambda month, index: month - months[0] == index)
    )
    known_customers = customer_dim.select(
        "customer_id", "acquisition_channel", F.lit(True).alias("is_known")
    )
    return (
        dated_purchases(orders)
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set(month_number("order_date"))).alias("months"))
        .join(known_customers, "customer_id", "left")
        .withColumns({"first": months[0], "length": streak_length})
        .groupBy("is_known", "acquisition_channel", "first", "length")
        .agg(F.count("*").alias("buyers"), F.max(F.array_max(months)).alias("last"))
        .withColumn(
            "ended",
            F.col("first") + F.col("length") <= global_window_agg(F.max("last")),
        )
        .where("is_known")
        .groupBy("acquisition_channel", "length", "ended")
        .agg(F.sum("buyers").alias("buyers"))
    )


def _fit_channel(runs: pd.DataFrame) -> pd.DataFrame:
    streak_length, has_ended, buyer_counts = (
        runs[name].to_numpy() for name in ("length", "ended", "buyers")
    )

    def log_likelihood(alpha: np.ndarray, beta: np.ndarray) -> np.ndarray:
        alpha, beta = alpha[..., None], beta[..., None]
        log_survival = _log_survival(alpha, beta, streak_length.max())[
            ..., streak_length - 1
        ]
        log_hazard = np.log(alpha / (alpha + beta + streak_length - 1))
        return (log_survival + has_ended * log_hazard) @ buyer_counts

    def optimize_beta(alpha: np.ndarray) -> np.ndarray:
        return _maximize(
            lambda beta: log_likelihood(alpha[..., None], beta), alpha.shape
        )

    alpha = _maximize(lambda alpha: log_likelihood(alpha, optimize_beta(alpha)), (1,))
    beta = optimize_beta(alpha)
    return pd.DataFrame(
        {
            "acquisition_channel": [runs["acquisition_channel"].iloc[0]],
            "buyers": buyer_counts.sum(),
            "ended": buyer_counts[has_ended].sum(),
            "alpha": alpha,
            "beta": beta,
            "log_likelihood": log_likelihood(alpha, beta),
            "retained_12": np.exp(_log_survival(alpha, beta, 12)[12]),
        }
    )


def _log_survival(alpha: np.ndarray, beta: np.ndarray, months: int) -> np.ndarray:
    """Return log survival probabilities for 0 to ``months`` renewals, along the last axis."""
    log_renewal_probs = np.log1p(-alpha / (alpha + beta + np.arange(months)))
    return np.insert(np.cumsum(log_renewal_probs, axis=-1), 0, 0.0, axis=-1)


def _maximize(objective, shape: tuple[int, ...]) -> np.ndarray:
    """Find the argmax of unimodal objectives within the bounds by refining a log-spaced grid."""
    low = np.full(shape, _PARAMETER_BOUNDS[0])
    high = np.full(shape, _PARAMETER_BOUNDS[1])
    for _ in range(8):
        grid = np.geomspace(low, high, 13, axis=-1)
        best_index = objective(grid).argmax(axis=-1)[..., None]
        low, optimum, high = (
            np.take_along_axis(grid, np.clip(best_index + offset, 0, 12), -1)[..., 0]
            for offset in (-1, 0, 1)
        )
    return optimum
