"""Survival analysis for subjects with a `duration` and an `observed` flag (false if censored).

Durations are trial counts, and d distinct durations require at least d(d-1)/2 trials. The windows
below process one row per duration, so they stay small: 1.5 million rows for 10^12 trials.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, product

from downrange.session import materialize


def at_risk_sum(value: Column | str) -> Column:
    """Sum `value` over the current and all longer durations. Expects one row per duration."""
    descending_window = Window.orderBy(desc("duration"))
    return F.sum(value).over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )


def risk_table(subjects: DataFrame) -> DataFrame:
    """Return the `at_risk`, `events` and `censored` counts at each duration."""
    exit_counts = subjects.groupBy("duration").agg(
        count_if("observed").alias("events"),
        count_if(~col("observed")).alias("censored"),
    )
    at_risk = at_risk_sum(col("events") + col("censored"))
    return exit_counts.select(
        "duration", at_risk.alias("at_risk"), "events", "censored"
    )


def kaplan_meier(subjects: DataFrame) -> DataFrame:
    """Return the `risk_table` with product-limit `survival` (Kaplan and Meier, JASA 53, 1958)."""
    conditional_survival = 1 - col("events") / col("at_risk")
    return risk_table(subjects).withColumn(
        "survival", product(conditional_survival).over(Window.orderBy("duration"))
    )


def log_rank(subjects: DataFrame, group: str) -> DataFrame:
    """Compute subject counts and observed and expected events per group for the log-rank test.

    Expected events assume no difference between groups. Each subject contributes the pooled
    cumulative hazard at its duration, which avoids a cross join of groups and durations.
    """
    subjects = materialize(subjects.select(group, "duration", "observed"))
    cumulative_hazard = F.sum(col("events") / col("at_risk")).over(
        Window.orderBy("duration")
    )
    hazards = risk_table(subjects).select("duration", cumulative_hazard.alias("hazard"))
    group_counts = subjects.groupBy(group, "duration").agg(
        count("*").alias("subjects"), count_if("observed").alias("events")
    )
    return (
        group_counts.join(hazards, "duration")
        .groupBy(group)
        .agg(
            F.sum("subjects").alias("subjects"),
            F.sum("events").alias("observed_events"),
            F.sum(col("subjects") * col("hazard")).alias("expected_events"),
        )
    )
