"""Conditional upsert: insert new keys and update rows only when the source is strictly newer.

It runs in two steps. `classify_changes` needs only the key and version of the target table.
`apply_changes` can then be limited to the affected part of the table.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    lit,
    octet_length,
    struct,
    when,
)

from downrange.operators.joins import join_lookup
from downrange.operators.metrics import materialize_with_metrics

ACTION = "_action"
MAX_BROADCAST_BYTES = 64 * 2**20


class SizedFrame(NamedTuple):
    """A materialized DataFrame with flags for whether it is empty and small enough to broadcast."""

    rows: DataFrame
    is_empty: bool
    is_small: bool

    @property
    def lookup(self) -> DataFrame:
        """The rows as the lookup side of a join: broadcast if small enough, otherwise shuffled."""
        return F.broadcast(self.rows) if self.is_small else self.rows


def size_up(rows: DataFrame) -> SizedFrame:
    """Materialize a flat DataFrame before a join, estimating its size in the same pass."""
    row_bytes = octet_length(concat_ws("", *rows.columns)) + 16 * len(rows.columns)
    rows, metrics = materialize_with_metrics(rows, size=F.sum(row_bytes))
    size_bytes = metrics["size"] or 0
    return SizedFrame(rows, size_bytes == 0, size_bytes <= MAX_BROADCAST_BYTES)


def classify_changes(
    stored: DataFrame, offered: DataFrame, key: str, version: Column
) -> DataFrame:
    """Return source rows that would change the target, tagged `insert` or `update` in `_action`.

    `offered` must have one row per non-null key. `version` is evaluated on both sides, and a null
    on either prevents the update. `stored` may contain duplicate keys.
    """
    oldest = stored.groupBy(key).agg(
        F.min(version).alias("_oldest"), lit(True).alias("_stored")
    )
    action = when(col("_stored").isNull(), "insert").when(
        version > col("_oldest"), "update"
    )
    return (
        offered.join(oldest, key, "left")
        .select(*offered.columns, action.alias(ACTION))
        .where(col(ACTION).isNotNull())
    )


def apply_changes(
    stored: DataFrame,
    changes: DataFrame,
    key: str,
    version: Column,
    *,
    broadcast: bool = False
) -> DataFrame:
    """Merge `changes` into `stored`, leaving `_action` null on unchanged rows.

    Each stored row is compared independently and replaced in full, including nulls. The result
    has the columns of both inputs, with missing columns filled with null. Set `broadcast` only
    when `size_up` reports that the changes are small enough.
    """
    stored = _add_missing_columns(stored, changes)
    changes = _add_missing_columns(changes, stored).select(*stored.columns)
    updates = changes.where(col(ACTION) == "update").select(
        key, version.alias("_offered"), struct("*").alias("_replacement")
    )
    is_outdated = col("_offered") > version
    merged_row = when(is_outdated, col("_replacement")).otherwise(
        struct(*stored.columns)
    )
    joined = join_lookup(
        stored, F.broadcast(updates) if broadcast else updates, [key], "left"
    )
    inserts = changes.where(col(ACTION) == "insert")
    return joined.select(merged_row.alias("_row")).select("_row.*").union(inserts)


def upsert_metrics() -> dict[str, Column]:
    """Return aggregate expressions that count inserted and updated rows in a merged table."""
    return {
        "rows_inserted": count_if(col(ACTION) == "insert"),
        "rows_updated": count_if(col(ACTION) == "update"),
    }


def _add_missing_columns(df: DataFrame, reference: DataFrame) -> DataFrame:
    missing = [field for field in reference.schema if field.name not in df.columns]
    return df.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in missing}
    )
