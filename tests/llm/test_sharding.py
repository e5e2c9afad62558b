from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, col, expr, length, lit

from downrange.llm.queries import hilbert_shards
from downrange.llm.sharding import assign_shards, with_hilbert_index, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sort_rows, with_clashing_columns
from tests.support import get_physical_plan, collect_sorted_rows


def shard_sizes(sharded_df) -> Counter:
    """Return row counts per shard, asserting that slots are contiguous and in Hilbert order."""
    sizes, indexes = Counter(), []
    for shard, slot, index in collect_sorted_rows(
        sharded_df, "shard", "slot", "hilbert_index"
    ):
        assert slot == sizes[shard]
        sizes[shard] += 1
        indexes.append(index)
    assert indexes == sorted(indexes)
    return sizes


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    axes = {
        f"x{axis}": expr(f"id >> {bits * axis} & {2**bits - 1}")
        for axis in range(dimensions)
    }
    cells = spark.range(2 ** (bits * dimensions)).withColumns(axes)
    indexed_df = with_hilbert_index(
        cells.withColumn("cell", array(*axes)), list(axes), bits
    )
    indexes, path = zip(*collect_sorted_rows(indexed_df, "hilbert_index", "cell"))
    assert indexes == tuple(range(len(path)))
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_shards_sample_evenly_without_python_udfs(spark, sample_dir, like_a_cluster):
    sharded_df = hilbert_shards(spark, sample_dir)
    assert shard_sizes(sharded_df) == dict.fromkeys(range(8), 125)
    assert not any(
        keyword in get_physical_plan(sharded_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_edge_case_rows_get_unique_slots_regardless_of_partitioning(
    spark, like_a_cluster
):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS)).withColumns(
        {"size": length("text"), "nothing": lit(None).cast("string")}
    )
    dimensions = ["size", "nothing", "count"]
    columns = ("doc_id", "text", "shard", "slot")
    sharded_df = assign_shards(docs, dimensions, 4)
    assert sorted(shard_sizes(sharded_df).values()) == [5, 5, 5, 6]
    assert collect_sorted_rows(sharded_df, "doc_id", "text") == sort_rows(
        EDGE_CASE_ROWS
    )
    resharded_df = assign_shards(docs.coalesce(1), dimensions, 4)
    assert collect_sorted_rows(resharded_df, *columns) == collect_sorted_rows(
        sharded_df, *columns
    )


def test_hot_key_is_split_across_shards(spark, like_a_cluster):
    docs = spark.range(1000).selectExpr("1 as doc_id", "'hot' as source")
    assert sorted(shard_sizes(assign_shards(docs, ["source"], 3)).values()) == [
        333,
        333,
        334,
    ]


def test_shard_weights_are_balanced_within_max_row_weight(spark):
    docs = spark.range(2000).selectExpr(
        "id as doc_id", "nullif(id * id % 500, 1) as size"
    )
    sharded_df = assign_shards(docs, ["size"], 7, weight=col("size"))
    shard_weights = defaultdict(int)
    for shard, size in collect_sorted_rows(sharded_df, "shard", "size"):
        shard_weights[shard] += size or 1
    assert shard_sizes(sharded_df).total() == 2000
    assert all(
        abs(weight - sum(shard_weights.values()) / 7) <= 500
        for weight in shard_weights.values()
    )


def test_written_files_support_data_skipping_on_either_dimension(spark, tmp_path):
    docs = spark.range(6400).selectExpr(
        "id as doc_id", "exp(id % 80) as a", "id div 80 as b"
    )
    write_shards(
        assign_shards(docs, ["a", "b"], 4), str(tmp_path / "out"), rows_per_file=100
    )
    files = [pq.read_table(path) for path in tmp_path.glob("out/shard=*/*.parquet")]
    assert sum(map(len, files)) == 6400
    for column, filter_value in (("a", np.exp(30.0)), ("b", 55)):
        values_per_file = [file[column].to_numpy() for file in files]
        assert (
            sum(
                values.min() <= filter_value <= values.max()
                for values in values_per_file
            )
            < len(files) / 4
        )


def test_handles_small_and_empty_inputs_and_rejects_too_many_dimensions(spark):
    sharded_df = assign_shards(documents(spark, EDGE_CASE_ROWS[:2]), ["text"], 8)
    assert list(shard_sizes(sharded_df).values()) == [1, 1]
    assert assign_shards(documents(spark, []), ["text"], 8).isEmpty()
    with pytest.raises(ValueError, match="bits"):
        assign_shards(documents(spark, []), ["text"] * 8, 8)
