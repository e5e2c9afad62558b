"""Aggregation helpers for totals, exact medians and time series gap filling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_sub,
    lead,
    posexplode,
    sequence,
    struct,
    when,
)

from downrange.functions.times import period_length
from downrange.operators.joins import join_null_safe
from downrange.session import materialize


def with_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to every row."""
    df = materialize(df)
    overall = df.agg(
        struct(*(total.alias(name) for name, total in totals.items()))
    ).scalar()
    return df.withColumn("_totals", overall).select(*df.columns, "_totals.*")


def with_period_totals(df: DataFrame, *period: str, **totals: Column) -> DataFrame:
    """Add per-period aggregates to every row, treating a null period as its own group.

    The number of calendar periods is bounded, so the totals are broadcast to avoid shuffling rows.
    """
    df = materialize(df)
    per_period = df.groupBy(*period).agg(
        *(total.alias(name) for name, total in totals.items())
    )
    return join_null_safe(df, broadcast(per_period), period)


def summarize_histogram(
    histogram: DataFrame,
    keys: Sequence[str],
    value: str,
    weight: str,
    *aggregates: Column
) -> DataFrame:
    """Compute the exact `median` and other aggregates per key, with `weight` as the frequency.

    Spark's built-in exact median holds a group's values in memory. Pre-aggregating counts limits
    the window to distinct values, which suits day counts and other bounded domains.
    """
    window = Window.partitionBy(*keys)
    running_window = window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    midpoint_offset = F.sum(weight).over(running_window) * 2 - F.sum(weight).over(
        window
    )
    observed_value = when(col(weight) > 0, col(value))
    lower_median = F.min(when(col("_beyond_half") >= 0, observed_value))
    upper_median = F.min(when(col("_beyond_half") > 0, observed_value))
    return (
        histogram.withColumn("_beyond_half", midpoint_offset)
        .groupBy(*keys)
        .agg(((lower_median + upper_median) / 2).alias("median"), *aggregates)
    )


def fill_missing_periods(
    counts: DataFrame, keys: Sequence[str], period: str, count: str, grain: str
) -> DataFrame:
    """Fill gaps between each key's first and last period with zero counts.

    `counts` has one row per key and period, so window size is bounded by the number of periods.
    """
    next_period = lead(period).over(Window.partitionBy(*keys).orderBy(period))
    spans = counts.withColumn("_until", coalesce(date_sub(next_period, 1), period))
    periods = sequence(period, "_until", period_length(grain))
    return spans.select(
        *keys, count, posexplode(periods).alias("_idle", period)
    ).select(
        *keys, period, when(col("_idle") == 0, col(count)).otherwise(0).alias(count)
    )
