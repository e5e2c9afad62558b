"""Deduplication operators that select one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc_nulls_last,
    lit,
    row_number,
    xxhash64,
)

from downrange.operators.metrics import materialize_with_metrics
from downrange.operators.ordered import with_running_columns

# As 64-bit hashes, this many keys make a broadcast of roughly 150 MB.
MAX_BROADCAST_KEYS = 4_000_000

_MAX_GROUP_LIMIT = 1000


def nth_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the entire n-th row of each key that has at least `n` rows.

    For `n` up to 1000, Spark plans the filter as a window group limit before the shuffle, so each
    task shuffles at most `n` rows per key regardless of skew. For a larger `n`, rows are numbered
    in balanced slices, and `order_by` must meet the requirements of `with_running_columns`.
    """
    if n > _MAX_GROUP_LIMIT:
        ranked = with_running_columns(df, keys, order_by, number="_place")
    else:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        ranked = df.withColumn("_place", row_number().over(window))
    return ranked.where(f"_place = {n:d}").drop("_place")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each key in the given order."""
    return nth_per_key(df, keys, order_by, 1)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version: Column | str,
    tiebreakers: Sequence[Column | str] = (),
) -> DataFrame:
    """Return the latest row per key, by descending `version` (nulls last), then `tiebreakers`."""
    return first_per_key(df, keys, [desc_nulls_last(version), *tiebreakers])


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a table with few duplicate keys into known-unique rows and duplicate candidates.

    A first pass shuffles only key hashes. If few of them are duplicated, those are broadcast, so
    the unique rows are never shuffled and still benefit from predicate pushdown and column
    pruning. If there are too many to broadcast, all rows are returned as candidates.
    """
    key_hash = xxhash64(key)
    counts = df.groupBy(key_hash.alias("_repeated")).count()
    duplicate_hashes, metrics = materialize_with_metrics(
        counts.where(col("count") > 1).drop("count"), keys=F.count("*")
    )
    if metrics["keys"] == 0:
        return df, df.limit(0)
    if metrics["keys"] > MAX_BROADCAST_KEYS:
        return df.limit(0), df
    duplicate_hashes = broadcast(duplicate_hashes)
    join_cond = key_hash == col("_repeated")
    return df.join(duplicate_hashes, join_cond, "anti"), df.join(
        duplicate_hashes, join_cond, "semi"
    )


def diff_rows(before: DataFrame, after: DataFrame, count: str) -> DataFrame:
    """Return the distinct rows whose occurrence count changed, with the signed change in `count`.

    Unlike `exceptAll`, this covers both directions in one shuffle and never expands duplicates.
    """
    signed = before.withColumn(count, lit(-1)).unionByName(
        after.withColumn(count, lit(1))
    )
    return (
        signed.groupBy(*before.columns)
        .agg(F.sum(count).alias(count))
        .where(col(count) != 0)
    )
