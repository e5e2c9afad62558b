from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import coalesce, lit, raise_error

from downrange.session import new_workspace, shared_folder
from downrange.sources.tables import Table, read_wide_rows
from tests.support import make_df, collect_sorted_rows

SCHEMA = "year int, name string"


def with_failing_column(df):
    return df.withColumn("name", coalesce(raise_error("made to fail"), "name"))


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("things")
    table.replace(make_df(spark, [(1, "old")], SCHEMA), note={"by": "first"})
    with pytest.raises(Exception, match="made to fail"):
        table.replace(with_failing_column(table.read()), note={"by": "second"})
    assert (collect_sorted_rows(table.read()), table.note()) == (
        [(1, "old")],
        {"by": "first"},
    )

    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("name", lit("new")))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(1, "old")],
        [(1, "new")],
    )


def test_uncommitted_first_write_is_not_readable(spark, warehouse):
    warehouse.table("things").write(make_df(spark, [(1, "half")], SCHEMA))
    with pytest.raises(FileNotFoundError):
        warehouse.read("things")


def test_only_listed_partitions_are_replaced_or_emptied(spark, tmp_path):
    table = Table(spark, str(tmp_path / "by year"), partition_by="year")
    table.replace(make_df(spark, [(1, "a"), (2, "b"), (None, "c")], SCHEMA))
    affected, unaffected = table.marker().split([2, None])
    assert collect_sorted_rows(table.read(affected)) == [(None, "c"), (2, "b")]
    table.replace(make_df(spark, [(None, "d"), (3, "e")], SCHEMA), keep=unaffected)
    assert collect_sorted_rows(table.read()) == [(None, "d"), (1, "a"), (3, "e")]
    assert table.marker().split([1])[0].folders == unaffected


def test_replace_preserves_unrelated_files_in_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for _ in range(2):
        Table(spark, str(tmp_path)).replace(make_df(spark, [(1, "a")], SCHEMA))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


@pytest.mark.parametrize("partition_by", [None, "year"])
def test_direct_parquet_read_fails_instead_of_returning_stale_rows(
    spark, tmp_path, partition_by
):
    for name in ("old", "new"):
        Table(spark, str(tmp_path), partition_by).replace(
            make_df(spark, [(1, name)], SCHEMA)
        )
    with pytest.raises(AnalysisException):
        spark.read.parquet(str(tmp_path))


def test_replace_works_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./in", tmp_path.as_uri()
    )
    table = Table(spark, "viewfs://store/in/things")
    for name in ("old", "new"):
        table.replace(make_df(spark, [(1, name)], SCHEMA))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_only_scans_of_wide_rows_use_small_batches(spark, tmp_path):
    def count_input_batches(df) -> int:
        df.collect()
        plan_node = df._jdf.queryExecution().executedPlan()
        while plan_node.nodeName() != "ColumnarToRow":
            plan_node = plan_node.children().head()
        return plan_node.metrics().apply("numInputBatches").value()

    spark.range(2048, numPartitions=1).write.parquet(path := str(tmp_path / "rows"))
    wide_df = read_wide_rows(spark, path, "id bigint")
    assert wide_df.sparkSession is spark
    assert (
        count_input_batches(wide_df),
        count_input_batches(spark.read.parquet(path)),
    ) == (4, 1)


def test_append_once_is_atomic_and_idempotent(spark, warehouse):
    log = warehouse.log("events")
    df = make_df(spark, [(1, "a")], SCHEMA)
    with pytest.raises(Exception, match="made to fail"):
        log.append_once(with_failing_column(df.repartition(1)), "first")
    assert collect_sorted_rows(log.read(SCHEMA)) == []
    for entry_id in ("first", "first", "second"):
        log.append_once(df, entry_id)
    assert collect_sorted_rows(warehouse.read("events")) == [(1, "a"), (1, "a")]


def test_workspace_is_under_checkpoint_directory(spark):
    assert Path(new_workspace(spark)).parent == Path(
        spark.sparkContext.getCheckpointDir()
    )


def test_shared_folder_requires_checkpoint_directory_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(spark)
