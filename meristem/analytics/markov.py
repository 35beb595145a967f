"""Channel attribution by removal effect in a first-order Markov chain of customer paths.

Spark builds the paths and counts their transitions. The transition matrix has one row per channel,
regardless of customer count, and a single inversion yields the removal effect of every channel.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meristem.analytics.attribution import first_purchase_day, build_customer_timelines
from meristem.functions.measures import safe_divide
from meristem.operators.matrices import fundamental_matrix
from meristem.sources.folders import materialize

_CHANNELS_PER_TILE = 768


def removal_effects(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the relative drop in first-purchase probability when each channel is removed.

    Paths that reach a removed channel do not convert, so the absolute drop is the probability of
    ever reaching the channel times the probability of converting from it.
    """
    transition_counts = materialize(count_transitions(orders, events), "steps")
    channel_totals = transition_counts.groupBy("channel").agg(
        F.sum("steps").alias("touches"), F.sum("conversions").alias("conversions")
    )
    path_starts = F.sum(F.when(F.isnull("previous"), F.col("steps")))
    summary = transition_counts.agg(
        F.count_distinct("channel"), path_starts, F.sum("conversions")
    )
    num_channels, num_paths, num_conversions = summary.first()
    num_tiles = num_channels // _CHANNELS_PER_TILE + 1
    index_in_tile = (
        F.row_number().over(Window.partitionBy("tile").orderBy("channel")) - 1
    )
    channels = materialize(
        channel_totals.withColumn(
            "tile", F.pmod(F.hash("channel"), num_tiles)
        ).withColumn("place", index_in_tile),
        "channels",
    ).select(
        "channel", "touches", "conversions", F.struct("tile", "place").alias("state")
    )
    [max_index] = channels.agg(F.max("state.place")).first()

    origins = channels.selectExpr("channel AS previous", "touches", "state AS origin")
    targets = channels.selectExpr(
        "channel", "conversions / touches AS converts", "state AS target"
    )
    transitions = transition_counts.join(origins, "previous").join(targets, "channel")
    transition_probs = transitions.select(
        "origin", "target", safe_divide("steps", "touches").alias("value")
    )
    expected_visits = F.col("value")
    baseline_prob = F.lit(num_conversions / num_paths if num_channels else 0.0)
    reach_prob = F.col("touches") / F.lit(num_paths) / F.col("own_visits")
    prob_without_channel = F.greatest(
        baseline_prob - reach_prob * F.col("converts_from"), F.lit(0.0)
    )
    return (
        fundamental_matrix(transition_probs, num_tiles, (max_index or 0) + 1)
        .join(targets, "target")
        .groupBy("origin")
        .agg(
            F.max(F.when(F.col("origin") == F.col("target"), expected_visits)).alias(
                "own_visits"
            ),
            F.sum(expected_visits * F.col("converts")).alias("converts_from"),
        )
        .join(origins, "origin")
        .select(
            F.col("previous").alias("channel"),
            "touches",
            baseline_prob.alias("conversion_probability"),
            prob_without_channel.alias("probability_without"),
            (1 - safe_divide(prob_without_channel, baseline_prob)).alias(
                "removal_effect"
            ),
        )
        .transform(materialize, "removal_effects")
    )


def count_transitions(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Count channel transitions across all customer paths, up to each customer's first purchase.

    Returns ``previous, channel, steps, conversions``. ``previous`` is null at the start of a path,
    and ``conversions`` counts the transitions that immediately preceded a purchase.
    """
    path_window = Window.partitionBy("customer_id").orderBy("day", "channel")
    is_conversion = (
        F.lead("channel").over(path_window).isNull() & F.col("converted_on").isNotNull()
    )
    return (
        build_customer_timelines(orders, events)
        .withColumn("converted_on", first_purchase_day())
        .where("converted_on IS NULL OR day <= converted_on")
        .withColumn("channel", F.explode("channels"))
        .withColumns(
            {"previous": F.lag("channel").over(path_window), "converts": is_conversion}
        )
        .groupBy("previous", "channel")
        .agg(F.count("*").alias("steps"), F.count_if("converts").alias("conversions"))
    )
