"""Data profiling: row counts, null rates and cardinalities of any table."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from downrange.operators.joins import union_all

# 2^14 registers keep a HyperLogLog sketch at 8 KB and its standard error under 1%.
_SKETCH_BITS = 14


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty input."""
    return coalesce(F.sum(value), lit(0))


def profile_key_uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Return a one-row summary comparing the row count with the exact number of distinct keys."""
    row_count = col("count")
    has_key = col(key).isNotNull()
    return (
        df.groupBy(key)
        .count()
        .agg(
            sum_or_zero(row_count).alias("total_rows"),
            sum_or_zero(when(~has_key, row_count)).alias("null_keys"),
            count(key).alias("distinct_keys"),
            sum_or_zero(when(has_key, row_count - 1)).alias("surplus_rows"),
        )
        .withColumn("key_is_unique", col("total_rows") == col("distinct_keys"))
    )


def row_counts(dfs: Mapping[str, DataFrame], key: str, label_col: str) -> DataFrame:
    """Run `profile_key_uniqueness` on each DataFrame, with its name in `label_col`."""
    return union_all(
        *(
            profile_key_uniqueness(df, key).select(lit(name).alias(label_col), "*")
            for name, df in dfs.items()
        )
    )


def null_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `null_count` and `total_rows` for each column in a single pass."""
    return _aggregate_per_column(df, columns)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return the `null_profile` of all columns, with an approximate distinct count for each.

    Each task sends one fixed-size sketch per column, so no values are shuffled.
    """

    def estimate_distinct(value: Column) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        sketch = hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _SKETCH_BITS)
        return least(hll_sketch_estimate(sketch), count(value))

    return _aggregate_per_column(df, df.columns, approx_distinct=estimate_distinct)


def sample_bias(
    sample: DataFrame, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compare null counts and null rates per `field` between a sample and the full history."""

    def get_null_stats(df: DataFrame, prefix: str) -> DataFrame:
        return null_profile(df, columns).select(
            col("column_name").alias("field"),
            col("null_count").alias(f"{prefix}_nulls"),
            try_divide("null_count", "total_rows").alias(f"{prefix}_rate"),
        )

    return (
        get_null_stats(sample, "sample")
        .join(get_null_stats(history, "history"), "field")
        .select("field", "sample_nulls", "history_nulls", "sample_rate", "history_rate")
    )


def filter_null(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Select the `keep` columns from rows where `column` is null."""
    return df.where(col(column).isNull()).select(*keep)


def filter_zero(df: DataFrame, column: str, keep: Sequence[str]) -> DataFrame:
    """Select the `keep` columns from rows where `column` is exactly zero. Nulls are excluded."""
    return df.where(col(column) == 0).select(*keep)


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **aggregates: Callable[[Column], Column]
) -> DataFrame:
    profiles = (
        struct(
            lit(column).alias("column_name"),
            count("*").alias("total_rows"),
            count_if(col(column).isNull()).alias("null_count"),
            *(
                aggregate(col(column)).alias(name)
                for name, aggregate in aggregates.items()
            ),
        )
        for column in columns
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
