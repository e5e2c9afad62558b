"""Skew-resistant row numbers, running sums and lag/lead values.

A window partitioned by key sorts all of a key's rows in one task. Here the rows are first
range-partitioned by key and sort order into slices of similar size, so a hot key spans many
slices. Windows run within a slice, and a small table carries each key's state across boundaries.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    collect_list,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    to_json,
    try_element_at,
    when,
)

from downrange.operators.joins import join_null_safe
from downrange.operators.metrics import materialize_with_metrics

SLICE = "_slice"
_SAMPLES_PER_SLICE, _MAX_SAMPLES = 100, 1_000_000

Values = Mapping[str, Column]


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    *,
    number: str | None = None,
    sums: Values | None = None,
    previous: Values | None = None,
    following: Values | None = None,
) -> DataFrame:
    """Add row number, running sum, lag and lead columns, computed per key.

    `order_by` sorts ascending with nulls first and must be unique within each key. Without `keys`,
    the whole table is treated as one sequence.

    number: name of the 1-based row number column.
    sums: new column -> non-null value to sum up to and including the current row.
    previous, following: new column -> value from the previous or next row, or null if none exists.
    """
    slices = Slices.cut(df, keys, order_by)
    return slices.scan(
        number=number, sums=sums, previous=previous, following=following
    ).result()


def count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count elements <= `value` in an ascending array of length `size`, using binary search.

    Return 0 for null input.
    """
    strides = lit([1 << power for power in reversed(range(max(size, 1).bit_length()))])

    def advance(acc: Column, stride: Column) -> Column:
        can_advance = try_element_at(sorted_array, acc + stride) <= value
        return when(can_advance, acc + stride).otherwise(acc)

    return aggregate(strides, lit(0), advance)


@dataclass(frozen=True)
class Slices:
    """Rows tagged with a slice (range partition) id, reusable across scans in the same order."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]
    count: int

    @classmethod
    def cut(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> "Slices":
        """Materialize `df` once and assign slice ids, with one slice per shuffle partition.

        The range boundaries are sampled and embedded in the plan as a literal, so assigning ids
        needs no shuffle and is deterministic across task retries. The boundaries affect only load
        balance, never the results.
        """
        rows, metrics = materialize_with_metrics(df, rows=F.count("*"))
        n_slices = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        sort_cols = (
            F.col(col) if isinstance(col, str) else col for col in (*keys, *order_by)
        )
        sort_key = struct(*(col.alias(f"part{i}") for i, col in enumerate(sort_cols)))
        sample_size = min(_SAMPLES_PER_SLICE * n_slices, _MAX_SAMPLES)
        sample = rows.sample(sample_size / max(metrics["rows"], sample_size), seed=0)
        sampled_keys = sample.agg(sort_array(collect_list(sort_key)).alias("drawn"))
        bound_expr = f"get(drawn, int(n * size(drawn) / {n_slices}))"
        bounds_df = sampled_keys.selectExpr(
            f"transform(sequence(1L, {n_slices - 1}), n -> {bound_expr}) as cuts"
        )
        bounds_json = bounds_df.select(to_json("cuts")).first()[0]
        bounds = sort_array(
            from_json(lit(bounds_json), bounds_df.schema["cuts"].dataType)
        )
        slice_id = count_at_most(bounds, n_slices - 1, sort_key)
        return cls(rows.withColumn(SLICE, slice_id), keys, order_by, n_slices)

    def where(self, condition: Column) -> "Slices":
        """Filter the rows by a condition."""
        return replace(self, rows=self.rows.where(condition))

    def result(self) -> DataFrame:
        """Return the rows without the slice id column."""
        return self.rows.drop(SLICE)

    def scan(
        self,
        *,
        number: str | None = None,
        sums: Values | None = None,
        previous: Values | None = None,
        following: Values | None = None,
    ) -> "Slices":
        """Add the columns described in `with_running_columns`."""
        sums = {**({number: lit(1)} if number else {}), **(sums or {})}
        previous = previous or {}
        following = following or {}
        # Only a slice's first and last key can span slices, so this has at most two rows per slice.
        carry_df = broadcast(self._carried_over(sums, previous, following))
        repartitioned = self.rows.repartitionById(self.count, SLICE)
        rows = join_null_safe(repartitioned, carry_df, [SLICE, *self.keys], "left")

        slice_window = Window.partitionBy(SLICE, *self.keys).orderBy(*self.order)
        running_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carry = F.col("_carried")
        columns = {
            name: F.sum(value).over(running_window) + coalesce(carry[name], lit(0))
            for name, value in sums.items()
        }
        for offset_fn, values in ((lag, previous), (lead, following)):
            for name, value in values.items():
                at_boundary = offset_fn(SLICE).over(slice_window).isNull()
                in_slice_value = offset_fn(value).over(slice_window)
                columns[name] = when(at_boundary, carry[name]).otherwise(in_slice_value)
        return replace(self, rows=rows.withColumns(columns).drop("_carried"))

    def _carried_over(
        self, sums: Values, previous: Values, following: Values
    ) -> DataFrame:
        """Compute per-slice prefix sums and boundary values for keys that span multiple slices."""
        sort_key = struct(*self.order)
        slice_summaries = self.rows.groupBy(SLICE, *self.keys).agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(max_by(value, sort_key).alias(name) for name, value in previous.items()),
            *(min_by(value, sort_key).alias(name) for name, value in following.items()),
        )
        key_window = Window.partitionBy(*self.keys)
        ordered_window = key_window.orderBy(SLICE)
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        carry = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in sums),
            *(lag(name).over(ordered_window).alias(name) for name in previous),
            *(lead(name).over(ordered_window).alias(name) for name in following),
        )
        spans_slices = F.count("*").over(key_window) > 1
        return (
            slice_summaries.select(
                SLICE,
                *self.keys,
                carry.alias("_carried"),
                spans_slices.alias("_is_cut"),
            )
            .where("_is_cut")
            .drop("_is_cut")
        )
