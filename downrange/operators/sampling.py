"""Deterministic stratified sampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, lit, pmod, row_number, xxhash64

from downrange.operators.joins import join_null_safe
from downrange.session import materialize

_NUM_BUCKETS = 16_384


def stratified_sample(
    df: DataFrame, stratum: str, key: str, one_in: int, seed: int = 0
) -> DataFrame:
    """Uniformly sample exactly ceil(n / one_in) rows from each stratum of n rows.

    Rows are bucketed by a seeded hash of the unique `key`, and buckets are selected in order until
    the sample size is reached. The sample is therefore independent of storage layout, and only
    selected buckets are shuffled. The bucket list is broadcast, so the number of strata must be
    bounded (e.g. calendar periods).

    Adds `draw_no`, `stratum_rows` and `weight`, the number of rows each sampled row represents.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    key_hash = xxhash64(lit(seed), key)
    bucketed = materialize(df.withColumn("_lot", pmod(key_hash, lit(_NUM_BUCKETS))))
    window = Window.partitionBy(stratum)
    sample_size = ceil(col("stratum_rows") / one_in)
    selected_buckets = (
        bucketed.groupBy(stratum, "_lot")
        .count()
        .select(
            stratum,
            "_lot",
            F.sum("count").over(window).alias("stratum_rows"),
            (F.sum("count").over(window.orderBy("_lot")) - col("count")).alias(
                "_drawn_before"
            ),
        )
        .where(col("_drawn_before") < sample_size)
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy(stratum, "_lot").orderBy(key_hash, key)
    )
    return (
        join_null_safe(bucketed, broadcast(selected_buckets), [stratum, "_lot"])
        .withColumn("draw_no", col("_drawn_before") + rank_in_bucket)
        .where(col("draw_no") <= sample_size)
        .withColumn("weight", col("stratum_rows") / sample_size)
        .drop("_lot", "_drawn_before")
    )
