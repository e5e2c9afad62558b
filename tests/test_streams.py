"""Test recovery by crashing each stream between two writes and restarting from its checkpoint."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from downrange.plans import streams
from downrange.plans.dataset import Dataset
from downrange.sources.archive import Archive
from downrange.sources.tables import AppendOnlyTable, Table
from downrange.streaming import batches, ingest, monitors
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_launch,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def crash_after(monkeypatch):
    """Inject one crash right after the given write to a table, then restart the stream."""
    original_catch_up, errors = batches.catch_up, []

    def catch_up_with_restart(writer):
        try:
            original_catch_up(writer)
        except StreamingQueryException as error:
            errors.append(error)
            original_catch_up(writer)

    def inject_crash(target_cls, method_name: str, table_name: str, write_no: int):
        original_write = getattr(target_cls, method_name)
        write_counts = Counter()

        def write_and_crash(self, *args, **kwargs):
            result = original_write(self, *args, **kwargs)
            write_counts[self.path] += 1
            if self.path.endswith(table_name) and write_counts[self.path] == write_no:
                raise OSError("made to crash")
            return result

        monkeypatch.setattr(target_cls, method_name, write_and_crash)

    monkeypatch.setattr(batches, "catch_up", catch_up_with_restart)
    yield inject_crash
    assert ["made to crash" in str(error) for error in errors] == [True]


@pytest.mark.parametrize(
    ("name", "crash"),
    [
        ("stream_page_ingest", (AppendOnlyTable, "append_once", "flat_records", 2)),
        ("stream_page_ingest", (Archive, "store", "archive", 2)),
        ("stream_provider_scoreboard", (Table, "replace", "provider_scoreboard", 2)),
        ("stream_provider_scoreboard", (Table, "replace", "scoreboard_launches", 2)),
        ("stream_run_progress", (Table, "replace", "run_progress", 2)),
        ("stream_load_health", (Table, "replace", "load_health", 2)),
    ],
)
def test_batch_replay_is_idempotent(spark, odd_dir, crash_after, name, crash):
    crash_after(*crash)
    assert_same_rows(getattr(streams, name)(spark, odd_dir), run_sql(name, odd_dir))


def assert_latest_staged_rows(bronze_df, data_dir):
    staged_rows = collect_sorted_rows(run_sql("staged_text", data_dir))
    latest_versions = {}
    for row in staged_rows:
        if row[0] is not None and row[5] is not None:
            latest_versions[row[0]] = max(latest_versions.get(row[0], ""), row[5])
    assert collect_sorted_rows(bronze_df, "launch_id", "last_updated") == sorted(
        latest_versions.items()
    )
    assert set(collect_sorted_rows(bronze_df)) <= set(staged_rows)


def test_upsert_keeps_latest_version_per_launch(spark, sample_dir):
    assert_latest_staged_rows(
        streams.stream_bronze_upsert(spark, sample_dir), sample_dir
    )


@pytest.mark.parametrize(
    "crash",
    [
        (AppendOnlyTable, "append_once", "rejected_rows", 2),
        (Table, "write", "bronze_launches", 2),
        (Table, "publish", "bronze_launches", 3),
        (AppendOnlyTable, "append", "load_audit", 2),
    ],
)
def test_upsert_audits_each_batch_exactly_once(
    spark, odd_dir, warehouse, crash_after, crash
):
    crash_after(*crash)
    staged_df = Dataset(spark, odd_dir).staged
    batches.replay(
        staged_df,
        batches.split_by_hash(staged_df, 2),
        warehouse.path("inbox"),
        lambda stream: ingest.incremental_upsert(stream, warehouse),
    )
    bronze_df = warehouse.bronze.read()
    assert_latest_staged_rows(bronze_df, odd_dir)
    audit_df = warehouse.audit.read()
    totals_df = audit_df.selectExpr(
        "count(*)", "sum(rows_in_source)", "sum(rows_inserted)"
    )
    assert collect_sorted_rows(totals_df) == [(2, staged_df.count(), bronze_df.count())]
    invalid_df = staged_df.where("launch_id is null or last_updated is null")
    assert warehouse.rejected.read().count() == invalid_df.count()


def test_each_unclassified_vehicle_raises_one_alert(spark, odd_dir, crash_after):
    crash_after(AppendOnlyTable, "append_once", "unclassified_alerts", 1)
    alerts_df = streams.stream_unclassified_alerts(spark, odd_dir)
    expected = run_sql("vehicles_without_class_row", odd_dir)
    assert_same_rows(alerts_df.select(*expected.schema.names), expected)
    lineage_cols = ("config_id", "launch_id", "source_file")
    staged = run_sql("staged_text", odd_dir)
    assert set(collect_sorted_rows(alerts_df, *lineage_cols)) <= set(
        collect_sorted_rows(staged, *lineage_cols)
    )


def test_scoreboard_reflects_latest_launch_version_across_batches(
    spark, odd_dir, warehouse
):
    classes_df = Dataset(spark, odd_dir).classes

    def process_update(version, **fields):
        batch_df = make_bronze_df(
            spark, make_launch("a", version, config_id="1", **fields)
        )
        batches.replay(
            batch_df,
            batches.split_by_hash(batch_df, 1),
            warehouse.path("inbox"),
            lambda stream: monitors.provider_scoreboard(stream, warehouse, classes_df),
        )
        return collect_sorted_rows(
            warehouse.read("provider_scoreboard"), "provider_id", "successes", "pending"
        )

    assert process_update("t2", provider_id="1", status_id="1") == [(1, 0, 1)]
    assert process_update("t3", provider_id="2", status_id="3") == [(2, 1, 0)]
    assert process_update("t1", provider_id="3", status_id="4") == [(2, 1, 0)]
    assert (
        process_update("t4", provider_id="2", status_id="3", orbit_name="Suborbital")
        == []
    )
