"""Expressions that map launch statuses to outcomes.

Two statuses map to success. Partial failure is a separate outcome because the source does not
say whether the vehicle was at fault. Pending statuses are scheduling states.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, lit, try_divide, when

# Outcome -> source status ids.
STATUS_IDS = {
    "success": (3, 9),
    "failure": (4,),
    "partial_failure": (7,),
    "pending": (1, 2, 5, 6, 8),
}
KNOWN_OUTCOMES = ("success", "partial_failure", "failure")

# Count column name -> the outcome it counts.
_OUTCOME_BY_COUNT_COLUMN = {
    "successes": "success",
    "partial_failures": "partial_failure",
    "failures": "failure",
    "pending": "pending",
    "unknown_status": "unknown",
}
KNOWN_COUNT_COLUMNS = ("successes", "partial_failures", "failures")
_RATE_COLUMNS = ("success_rate", "partial_rate", "failure_rate")


def outcome_of(status_id: Column) -> Column:
    """Return the outcome label for a status id, or `unknown` if it is null or unmapped."""
    labels = (
        when(status_id.isin(*ids), outcome) for outcome, ids in STATUS_IDS.items()
    )
    return coalesce(*labels, lit("unknown"))


def is_outcome_known(status_id: Column) -> Column:
    """Return whether the launch has flown and has a known outcome. Never null."""
    known_ids = [status for outcome in KNOWN_OUTCOMES for status in STATUS_IDS[outcome]]
    return coalesce(status_id.isin(known_ids), lit(False))


def outcome_flags(*count_cols: str) -> dict[str, Column]:
    """Return an indicator for each count column: 1 where `outcome` matches, 0 where it differs."""
    return {
        name: (col("outcome") == _OUTCOME_BY_COUNT_COLUMN[name]).cast("bigint")
        for name in count_cols
    }


def outcome_counts(*count_cols: str) -> list[Column]:
    """Return an aggregate over `outcome` for each count column."""
    return [
        count_if(col("outcome") == _OUTCOME_BY_COUNT_COLUMN[name]).alias(name)
        for name in count_cols
    ]


def outcome_rates(total_col: str) -> dict[str, Column]:
    """Return the three known-outcome counts divided by `total_col`, or null where it is zero."""
    return {
        rate: try_divide(count, total_col)
        for rate, count in zip(_RATE_COLUMNS, KNOWN_COUNT_COLUMNS)
    }
