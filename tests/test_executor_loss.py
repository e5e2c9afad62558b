"""Verify that results and row counts stay correct when shuffle output is lost (executor loss)."""

import pytest

from downrange.jobs.load import bootstrap_bronze, audited_load
from downrange.plans import named_queries
from downrange.plans.dataset import Dataset
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    "name", ["cadence_ramp", "launch_version_history", "archive_raw_pages"]
)
def test_query_results_are_correct_after_executor_loss(
    spark, odd_dir, losing_executors, name
):
    assert_same_rows(named_queries()[name](spark, odd_dir), run_sql(name, odd_dir))


def test_load_counts_each_row_once_after_executor_loss(
    spark, odd_dir, warehouse, losing_executors
):
    dataset = Dataset(spark, odd_dir)
    bootstrap_bronze(dataset.bronze, warehouse)
    report = audited_load(dataset.staged, warehouse)
    preview = run_sql("merge_preview", odd_dir).to_pandas()
    assert report["rows_inserted"] == (preview.action == "insert").sum()
    assert report["rows_updated"] == preview.rows_replaced.sum()
    assert_same_rows(
        warehouse.bronze.read(), run_sql("load_staging_to_bronze", odd_dir)
    )
