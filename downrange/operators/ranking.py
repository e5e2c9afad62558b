"""Top-k selection and ranking within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, first


def sort_by_count(
    df: DataFrame, count_col: str, *tiebreakers: Column | str
) -> DataFrame:
    """Sort by descending count; `tiebreakers` make the order deterministic."""
    return df.orderBy(desc(count_col), *tiebreakers)


def top_k_rows(
    df: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the first `k` rows in sort order, numbered from 1. Each task emits only `k` rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def dense_rank_scores(df: DataFrame, group_col: str, score_col: str) -> DataFrame:
    """Return each group's distinct scores with their descending dense rank (`place`) and `top_score`.

    Scores must be counts. A group with d distinct counts totals at least d(d-1)/2, so window
    partitions stay small regardless of ties. Join the result back on group and score.
    """
    window = Window.partitionBy(group_col).orderBy(desc(score_col))
    return (
        df.select(group_col, score_col)
        .distinct()
        .withColumns(
            {
                "place": F.row_number().over(window).cast("bigint"),
                "top_score": first(score_col).over(window),
            }
        )
    )
