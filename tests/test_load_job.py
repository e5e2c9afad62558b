import json
import uuid

import pytest
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from downrange import schemas
from downrange.functions.times import parse_instant
from downrange.jobs.load import (
    LoadFailed,
    bootstrap_bronze,
    audited_load,
    load_by_ingest_date,
)
from downrange.jobs.repair import repair_bronze, with_verdicts
from downrange.layers.bronze import to_bronze
from downrange.operators import upsert
from downrange.sources import filesystem
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_df,
    make_landing,
    landings,
    make_launch,
    generate_launches,
    make_page_body,
    collect_sorted_rows,
)


def counts(report: dict) -> tuple:
    return report["rows_in_source"], report["rows_inserted"], report["rows_updated"]


@pytest.mark.parametrize("broadcast_limit", [0, upsert.MAX_BROADCAST_BYTES])
def test_load_upserts_only_new_keys_and_newer_versions(
    spark, warehouse, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_BYTES", broadcast_limit)
    existing_versions = {
        "a": "t1",
        "b": "t2",
        "c": "t2",
        "e": "t1",
        "f": None,
        "g": "t1",
        "h": "t1",
    }
    bootstrap_bronze(
        make_bronze_df(
            spark, *(make_launch(*row, name="old") for row in existing_versions.items())
        ),
        warehouse,
    )
    incoming_versions = [
        ("b", "t2"),
        ("c", "t1"),
        ("d", "t1"),
        ("f", "t2"),
        ("g", None),
        ("h", "t2"),
    ]
    source_df = make_bronze_df(
        spark,
        make_launch("a", "t2", name=None),
        *(
            make_launch(*row, name="new")
            for row in [*incoming_versions, ("h", "t3"), (None, "t1")]
        ),
    )

    assert counts(audited_load(source_df, warehouse)) == (9, 1, 2)
    assert collect_sorted_rows(
        warehouse.bronze.read(), "launch_id", "last_updated", "name"
    ) == [
        ("a", "t2", None),
        ("b", "t2", "old"),
        ("c", "t2", "old"),
        ("d", "t1", "new"),
        ("e", "t1", "old"),
        ("f", None, "old"),
        ("g", "t1", "old"),
        ("h", "t3", "new"),
    ]
    assert json.loads(warehouse.rejected.read().first().row_json)["name"] == "new"

    marker_after_load = warehouse.bronze.marker()
    assert counts(audited_load(source_df, warehouse)) == (9, 0, 0)
    assert (
        warehouse.bronze.marker()._replace(note=marker_after_load.note)
        == marker_after_load
    )


def test_load_rewrites_only_affected_year_partitions(spark, warehouse):
    def load_and_list_partitions(version: str, **years: int) -> set[str]:
        rows = (
            make_launch(key, version, net=f"{year}-06-01T00:00:00Z")
            for key, year in years.items()
        )
        audited_load(make_bronze_df(spark, *rows), warehouse)
        return set(warehouse.bronze.marker().folders)

    before = load_and_list_partitions("t1", old=1999, slips=2020, stays=2020)
    after = load_and_list_partitions("t2", slips=2021)
    assert [partition_dir.rpartition("=")[2] for partition_dir in before & after] == [
        "1999"
    ]
    versions = collect_sorted_rows(warehouse.bronze.read(), "launch_id", "last_updated")
    assert versions == [("old", "t1"), ("slips", "t2"), ("stays", "t1")]


@pytest.mark.parametrize("broadcast_limit", [0, upsert.MAX_BROADCAST_BYTES])
def test_load_does_not_shuffle_unchanged_rows(
    spark, warehouse, like_a_cluster, shuffled_by, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(upsert, "MAX_BROADCAST_BYTES", broadcast_limit)
    existing_df = generate_launches(spark, 20_000)
    source_df = make_bronze_df(
        spark, make_launch("0", "t2"), make_launch("1", "t2"), make_launch("new")
    )
    bootstrap_bronze(existing_df, warehouse)
    assert 0 < shuffled_by(lambda: audited_load(source_df, warehouse))["rows"] < 500
    unchanged_df = existing_df.where("launch_id not in ('0', '1')")
    assert_same_rows(warehouse.bronze.read(), unchanged_df.union(source_df))


def test_incremental_loads_do_not_accumulate_small_files(spark, warehouse):
    bootstrap_bronze(generate_launches(spark, 20_000), warehouse)
    for key in "abc":
        audited_load(
            make_bronze_df(spark, make_launch(key, net="2020-06-01T00:00:00Z")),
            warehouse,
        )
    bronze_df = warehouse.bronze.read()
    assert (bronze_df.count(), len(bronze_df.inputFiles())) == (20_003, 3)


def test_path_lookups_do_not_grow_across_loads(spark, warehouse, monkeypatch):
    original_locate = filesystem._locate
    original_find = filesystem.find
    accessed_paths = []
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda *args: accessed_paths.append(args[1]) or original_locate(*args),
    )
    monkeypatch.setattr(
        filesystem,
        "find",
        lambda *args: accessed_paths.extend(matches := original_find(*args)) or matches,
    )

    def load_and_count_paths(version: str) -> int:
        accessed_paths.clear()
        audited_load(make_bronze_df(spark, make_launch("a", version)), warehouse)
        return len(accessed_paths)

    _, second_count, third_count = map(load_and_count_paths, ("t1", "t2", "t3"))
    assert second_count == third_count
    assert spark.read.parquet(warehouse.audit.path).count() == 3


def test_failed_load_raises_is_audited_and_leaves_bronze_unchanged(
    spark, tmp_path, warehouse
):
    audited_load(make_bronze_df(spark, make_launch("a", "t1")), warehouse)
    missing_version_path = str(tmp_path / "versionless.parquet")
    make_bronze_df(spark, make_launch("a"), make_launch("b")).drop(
        "last_updated"
    ).write.parquet(missing_version_path)
    for source_path in (missing_version_path, str(tmp_path / "absent.parquet")):
        with pytest.raises(LoadFailed) as exc_info:
            audited_load(source_path, warehouse)
        assert exc_info.value.__cause__ is not None

    audit_df = warehouse.audit.read()
    assert audit_df.schema == StructType.fromDDL(schemas.LOAD_AUDIT_SCHEMA)
    assert collect_sorted_rows(
        audit_df, "source_file", "status", "rows_in_source", "rows_inserted"
    ) == [
        ("absent.parquet", "failed", 0, 0),
        ("staged rows", "success", 1, 1),
        ("versionless.parquet", "failed", 2, 0),
    ]
    for run_id, started_at, seconds in collect_sorted_rows(
        audit_df, "run_id", "run_timestamp", "duration_seconds"
    ):
        assert (
            uuid.UUID(run_id)
            and started_at.microsecond == 0
            and 0 <= seconds == round(seconds, 2)
        )
    assert collect_sorted_rows(
        warehouse.bronze.read(), "launch_id", "last_updated"
    ) == [("a", "t1")]


def test_merge_failure_during_write_leaves_bronze_unchanged(
    spark, warehouse, monkeypatch
):
    def apply_changes_with_failure(*args, **kwargs):
        injected_error = when(col("launch_id") == "7", raise_error("made to fail"))
        merged_df = upsert.apply_changes(*args, **kwargs)
        return merged_df.withColumn("name", injected_error.otherwise(col("name")))

    existing_df, source_df = (
        make_bronze_df(spark, *(make_launch(str(n), version) for n in range(20)))
        for version in ("t1", "t2")
    )
    bootstrap_bronze(existing_df, warehouse)
    with monkeypatch.context() as patch, pytest.raises(
        LoadFailed, match="made to fail"
    ):
        patch.setattr("downrange.jobs.load.apply_changes", apply_changes_with_failure)
        audited_load(source_df, warehouse)
    assert collect_sorted_rows(warehouse.bronze.read()) == collect_sorted_rows(
        existing_df
    )
    assert counts(audited_load(source_df, warehouse)) == (20, 0, 20)


def test_load_fails_on_concurrent_write_instead_of_duplicating_key(
    spark, warehouse, monkeypatch
):
    def inject_concurrent_load(changes_df):
        monkeypatch.undo()
        audited_load(make_bronze_df(spark, make_launch("a", "t2")), warehouse)
        return upsert.size_up(changes_df)

    monkeypatch.setattr("downrange.jobs.load.size_up", inject_concurrent_load)
    with pytest.raises(LoadFailed, match="another writer"):
        audited_load(make_bronze_df(spark, make_launch("a", "t1")), warehouse)
    assert collect_sorted_rows(
        warehouse.bronze.read(), "launch_id", "last_updated"
    ) == [("a", "t2")]


def test_load_accepts_original_schema_after_schema_evolution(spark, warehouse):
    def load(*rows, **extra_columns):
        source_df = make_bronze_df(spark, *rows).withColumns(
            {name: lit(extra_columns[name]) for name in extra_columns}
        )
        audited_load(source_df, warehouse)

    load(make_launch("a", "t1"), make_launch("b", "t1"), make_launch("c", "t1"))
    load(make_launch("a", "t1"), celestial_body="Earth")
    assert warehouse.bronze.read().dtypes[-1] == ("celestial_body", "string")
    load(make_launch("b", "t2"), make_launch("c", "t2"), celestial_body="Earth")
    load(make_launch("c", "t3"), make_launch("d", "t1"))
    celestial_bodies = dict(
        collect_sorted_rows(warehouse.bronze.read(), "launch_id", "celestial_body")
    )
    assert celestial_bodies == {"a": None, "b": "Earth", "c": None, "d": None}


def test_versions_can_be_compared_as_timestamps(spark, warehouse):
    audited_load(
        make_bronze_df(spark, make_launch("a", "2026-01-01T00:00:00Z")), warehouse
    )
    newer_df = make_bronze_df(spark, make_launch("a", "2026-01-01T00:00:00.5Z"))
    assert counts(audited_load(newer_df, warehouse)) == (1, 0, 0)
    version_timestamp = parse_instant(col("last_updated"))
    assert counts(audited_load(newer_df, warehouse, version=version_timestamp)) == (
        1,
        0,
        1,
    )


def test_loads_batches_in_ingest_date_order(spark, warehouse):
    staged_df = make_bronze_df(
        spark, make_launch("a", "t2", ingest_date="20260202"), make_launch("a", "t1")
    )
    reports = load_by_ingest_date(staged_df, warehouse, "staging")
    assert list(map(counts, reports)) == [(1, 1, 0), (1, 0, 1)]


def test_converts_float_ids_to_integer_strings(spark):
    staged_df = make_df(
        spark, [(17.0, 3), (25_000_000.0, None)], "mission_id double, pad_id bigint"
    )
    assert collect_sorted_rows(to_bronze(staged_df)) == [
        ("17", "3"),
        ("25000000", None),
    ]


def test_bootstrap_does_not_overwrite_existing_bronze_table(spark, warehouse):
    bootstrap_bronze(make_bronze_df(spark, make_launch("a")), warehouse)
    with pytest.raises(FileExistsError):
        bootstrap_bronze(make_bronze_df(spark), warehouse)


def test_repair_restores_values_and_quarantines_invalid_rows_once(
    spark, warehouse, monkeypatch
):
    raw_record = {
        "id": "a",
        "last_updated": "t1",
        "net": "2020-01-01T00:00:00Z",
        "pad": {"id": 17},
    }
    pages_df = landings(spark, make_landing(1, make_page_body(raw_record)))
    stale_row = make_launch("a", "t0")
    corrupt_row = make_launch("a", "t2", name="stray", pad_id="17.0")
    existing_df = make_bronze_df(
        spark,
        corrupt_row,
        stale_row,
        stale_row,
        make_launch(None),
        make_launch("b", "t1"),
    )
    bootstrap_bronze(existing_df, warehouse)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "write_text", lambda *_: 1 / 0)
        repair_bronze(pages_df, warehouse)
    assert warehouse.bronze.read().count() == 5

    assert collect_sorted_rows(repair_bronze(pages_df, warehouse)) == [
        ("a", "differs"),
        ("b", "record_not_found"),
    ]
    assert collect_sorted_rows(
        warehouse.bronze.read(), "last_updated", "net", "name", "pad_id"
    ) == [
        ("t1", None, None, None),
        ("t1", raw_record["net"], None, "17.0"),
    ]
    marker_after_repair = warehouse.bronze.marker()
    assert collect_sorted_rows(repair_bronze(pages_df, warehouse)) == [
        ("a", "match"),
        ("b", "record_not_found"),
    ]
    assert warehouse.bronze.marker() == marker_after_repair
    quarantined_rows = collect_sorted_rows(
        warehouse.read("set_aside_rows"), "reason", "copies"
    )
    assert quarantined_rows == [("no_launch_id", 1), ("repaired", 1), ("surplus", 2)]


def test_repair_does_not_shuffle_unchanged_rows(
    spark, warehouse, like_a_cluster, shuffled_by
):
    def run_repair():
        verdicts_df = repair_bronze(
            landings(spark, make_landing(2, make_page_body({"id": "a"}))), warehouse
        )
        warehouse.save("judged", with_verdicts(warehouse.bronze.read(), verdicts_df))

    early_launch_df = make_bronze_df(
        spark, make_launch("b", net="1999-06-01T00:00:00Z")
    )
    valid_df = generate_launches(spark, 20_000).union(early_launch_df)
    original_row = make_launch(
        "a", None, source_file=make_landing(2, "")["source_file"]
    )
    # Inject synthetic corruption: an altered value, duplicate keys and a null key.
    corrupt_df = make_bronze_df(
        spark,
        original_row | {"name": "stray"},
        make_launch("0", "1"),
        make_launch("b", "1"),
    )
    null_key_df = make_bronze_df(spark, make_launch(None, net="2021-06-01T00:00:00Z"))
    full_load_metrics = shuffled_by(
        lambda: bootstrap_bronze(
            valid_df.union(corrupt_df).union(null_key_df), warehouse
        )
    )
    assert shuffled_by(run_repair)["bytes"] < full_load_metrics["bytes"] / 5
    unverified_df = valid_df.withColumn("verdict", lit("page_not_archived"))
    restored_df = make_bronze_df(spark, original_row).withColumn(
        "verdict", lit("differs")
    )
    assert_same_rows(warehouse.read("judged"), unverified_df.union(restored_df))


def test_repair_deduplicates_when_broadcast_limit_is_exceeded(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("downrange.operators.dedupe.MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr("downrange.sources.tables.SMALL_FILE_BYTES", 0)
    bootstrap_bronze(
        make_bronze_df(spark, make_launch("a"), make_launch("a"), make_launch("b")),
        warehouse,
    )
    repair_bronze(landings(spark), warehouse)
    assert collect_sorted_rows(warehouse.bronze.read(), "launch_id") == [("a",), ("b",)]
