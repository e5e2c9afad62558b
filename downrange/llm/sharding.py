"""Shard along a Hilbert curve to enable data skipping on several columns at once.

Each dimension is quantised into order-preserving cells with similar row counts. The curve visits
every cell so that neighbours on the curve are neighbours in every dimension. A contiguous range of
the curve therefore spans a narrow range of each column, which lets Parquet statistics prune files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from downrange.llm.frames import unpack
from downrange.operators.joins import union_all
from downrange.operators.ordered import count_at_most, with_running_columns


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    *,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add `hilbert_index`, `shard`, and `slot`, the row's zero-based position in its shard.

    Shards are contiguous ranges of the curve whose row counts differ by at most one. Given a
    `weight`, such as text size, they are instead balanced by total weight to within one row's
    weight; a null weight or one below 1 counts as 1.

    Nulls sort first in each dimension. Rows within a cell are ordered by `doc_id`, nulls first, so
    even a heavily skewed cell is split. Duplicate rows get distinct slots. With fewer rows than
    shards, some shards stay empty. Empty input gives an empty result.

    bits: each dimension is split into up to 2 ** bits cells. At most 16 per dimension, 62 in total.
    """
    if shards < 1 or not dimensions or not 1 <= bits <= min(16, 62 // len(dimensions)):
        raise ValueError(
            "need a shard, a dimension, and 1 to 16 bits with at most 62 in all"
        )
    row_weight = lit(1) if weight is None else greatest(weight.cast("long"), lit(1))
    num_rows, total_weight = docs.agg(
        count("*"), coalesce(F.sum(row_weight), lit(1))
    ).first()
    boundaries = _compute_cell_boundaries(docs, dimensions, num_rows, bits)
    cells = {
        f"x{axis}": _lookup_cell(docs[name], *boundaries[axis])
        for axis, name in enumerate(dimensions)
    }
    rows = docs.select(
        struct("*").alias("row"),
        row_weight.alias("load"),
        *(cell.alias(name) for name, cell in cells.items()),
    )
    indexed = with_hilbert_index(rows, list(cells), bits).drop(*cells)
    row_hash = xxhash64(F.col("row").cast("string"))
    indexed = indexed.withColumns(
        {"content": row_hash, "copy": monotonically_increasing_id()}
    )
    sort_keys = ["hilbert_index", F.col("row.doc_id"), "content", "copy"]
    ordered = with_running_columns(
        indexed, [], sort_keys, number="number", sums={"so_far": F.col("load")}
    )

    # Assign each row to the shard containing the midpoint of its cumulative weight interval.
    shard = F.expr(
        f"cast(2 * so_far - load as decimal(24)) * {shards} div {2 * total_weight}"
    )
    sharded_df = ordered.withColumn("shard", shard.cast("int"))
    shard_starts = sharded_df.groupBy("shard").agg(F.min("number").alias("first"))
    result = struct(
        "hilbert_index", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
    return unpack(
        sharded_df.join(broadcast(shard_starts), "shard").select(
            "row", result.alias("result")
        )
    )


def write_shards(
    sharded_df: DataFrame, path: str, *, rows_per_file: int = 100_000
) -> None:
    """Write `assign_shards` output to a new directory, one contiguous curve range per file."""
    sorted_df = sharded_df.sortWithinPartitions("shard", "slot")
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def with_hilbert_index(df: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add the `hilbert_index` of the integer coordinate columns `axes`, which are overwritten.

    This is Skilling's method (AIP Conference Proceedings 707, 2004): from the highest bit down,
    reflect or swap the lower bits, then interleave the axes and decode the Gray code.
    """
    first_axis = axes[0]
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = f"getbit({axis}, {bit}) = 1"
            diff = f"({first_axis} ^ {axis}) & {low_mask}"
            updates = {
                axis: F.expr(f"{axis} ^ if({is_set}, 0, {diff})"),
                first_axis: F.expr(f"{first_axis} ^ if({is_set}, {low_mask}, {diff})"),
            }
            df = df.withColumns(updates)
    bit_exprs = [
        f"getbit({axis}, {bit})" for bit in range(bits) for axis in reversed(axes)
    ]
    gray = " | ".join(
        f"shiftleft(bigint({expr}), {shift})" for shift, expr in enumerate(bit_exprs)
    )
    df = df.withColumn("hilbert_index", F.expr(gray))
    for step in range(len(bit_exprs).bit_length()):
        decoded = f"hilbert_index ^ shiftright(hilbert_index, {1 << step})"
        df = df.withColumn("hilbert_index", F.expr(decoded))
    return df


def _compute_cell_boundaries(
    docs: DataFrame, dimensions: Sequence[str], num_rows: int, bits: int
) -> list[tuple[list, list[int]]]:
    """Return the lower bounds and ids of each dimension's non-empty cells (at most 2 ** bits).

    A value's cell is determined by the percentile rank of its middle row, using exact counts.
    """
    value_cols = [f"value{axis}" for axis in range(len(dimensions))]
    value_counts = union_all(
        *(
            docs.groupBy(docs[name].alias(col)).count().withColumn("axis", lit(axis))
            for axis, (name, col) in enumerate(zip(dimensions, value_cols))
        )
    )
    ranked = with_running_columns(
        value_counts, ["axis"], value_cols, sums={"so_far": F.col("count")}
    )
    cell = F.expr(
        f"(2 * so_far - count) * {1 << bits} div {2 * max(num_rows, 1)}"
    ).alias("cell")
    lower_bounds = ranked.groupBy("axis", cell).agg(
        *(F.min(col).alias(col) for col in value_cols)
    )
    cell_rows = sorted(lower_bounds.collect(), key=lambda row: row["cell"])
    rows_by_axis = [
        [row for row in cell_rows if row[col] is not None] for col in value_cols
    ]
    return [
        ([row[col] for row in rows], [row["cell"] for row in rows])
        for col, rows in zip(value_cols, rows_by_axis)
    ]


def _lookup_cell(value: Column, lower_bounds: list, cells: list[int]) -> Column:
    """Return the last cell whose lower bound is at most `value`, or cell 0 if there is none."""
    if not lower_bounds:
        return lit(0)
    return lit([0, *cells])[count_at_most(lit(lower_bounds), len(lower_bounds), value)]
