"""Bridge tables for many-to-many relationships stored as array columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline


def build_bridge_table(
    df: DataFrame, key: str, array_col: str, prefix: str
) -> DataFrame:
    """Explode an array of (id, name) structs into one row per key and distinct non-null id.

    The columns are the key, `<prefix>_id`, `<prefix>_name` (the minimum name listed for the id)
    and `<prefix>_count`, the number of links for the key. Divide a measure by that count to
    allocate it across the links without double counting. `df` must have one row per key, so no
    window partition is larger than a single array.
    """
    bridge_df = (
        df.select(key, inline(array_col))
        .where(col("id").isNotNull())
        .repartition(key)
        .groupBy(key, col("id").alias(f"{prefix}_id"))
        .agg(F.min("name").alias(f"{prefix}_name"))
    )
    return bridge_df.withColumn(
        f"{prefix}_count", count("*").over(Window.partitionBy(key))
    )
