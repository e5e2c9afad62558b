import json

import pytest
from pyspark.sql.functions import sha2

from downrange import schemas
from downrange.analysis.quality import unmatched_keys
from downrange.jobs import build, load, refresh
from downrange.layers import gold
from downrange.layers.scope import market_launches, market_scope, with_class_conflicts
from downrange.layers.silver import apply_precision_filter, silver_launches
from downrange.plans.dataset import Dataset
from downrange.sources import filesystem
from downrange.sources.tables import Table
from downrange.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_bronze_df,
    make_df,
    make_launch,
    generate_launches,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture
def classes(spark):
    rows = [
        {"config_id": str(config_id), "vehicle_class": vehicle_class}
        for config_id, vehicle_class in enumerate(
            ["orbital", "suborbital", "Orbital"], start=1
        )
    ]
    return make_df(spark, rows, schemas.CLASSIFICATION_SCHEMA)


def make_launch_in_year(year, launch_id):
    return make_launch(
        launch_id, net=f"{year}-06-01T00:00:00Z" if year else None, config_id="1"
    )


def test_silver_flags_cast_errors_and_quarantines_null_keys(spark, warehouse):
    bronze = make_bronze_df(
        spark,
        make_launch("a", net="soon", pad_id="", orbit_id="8.0"),
        make_launch(None),
    )
    silver = build.build_silver(bronze, warehouse)
    assert collect_sorted_rows(silver, "net", "orbit_id", "cast_errors") == [
        (None, 8, ["net", "pad_id"])
    ]
    assert_same_rows(spark.sql("SELECT * FROM stg_launches"), silver)
    assert collect_sorted_rows(warehouse.read("keyless_rows"), "launch_id") == [(None,)]


def test_orbit_override_only_excludes_launches_from_scope(spark, classes):
    cases = [
        (None, "Polar", False, "unclassified"),
        ("1", None, True, "orbital"),
        ("1", "Suborbital", False, "suborbital_override"),
        ("1", "Unknown", True, "orbital"),
        ("2", "Polar", False, "suborbital"),
        ("3", "Polar", False, "unclassified"),
    ]
    rows = (
        make_launch(str(case), config_id=case[0], orbit_name=case[1]) for case in cases
    )
    scoped_df = market_scope(make_bronze_df(spark, *rows), classes)
    assert (
        collect_sorted_rows(
            scoped_df, "config_id", "orbit_name", "in_scope", "scope_reason"
        )
        == cases
    )


def test_pad_override_only_excludes_launches_from_scope(spark, classes):
    cases = [
        ("1", None, "orbital", False),
        ("1", "Earth", "orbital", False),
        ("1", "Moon", "non_earth_pad", True),
        ("2", "Earth", "suborbital", False),
        ("3", "Moon", "non_earth_pad", False),
    ]
    rows = [case[:2] for case in cases]
    launches = make_df(
        spark, rows, "config_id string, celestial_body string, orbit_name string"
    )
    scoped_df = with_class_conflicts(market_scope(launches, classes))
    assert (
        collect_sorted_rows(
            scoped_df, "config_id", "celestial_body", "scope_reason", "class_conflict"
        )
        == cases
    )
    assert collect_sorted_rows(
        market_launches(launches, classes), "celestial_body"
    ) == [(None,), ("Earth",)]


def test_precision_filter_requires_explicit_include_coarse(spark):
    for kwargs in ({}, {"include_coarse": None}):
        with pytest.raises(TypeError, match="include_coarse"):
            apply_precision_filter(make_bronze_df(spark), "month", **kwargs)


def test_joining_all_dimensions_preserves_fact_row_count(spark, odd_dir, warehouse):
    dataset = Dataset(spark, odd_dir)
    launches = build.build_silver(dataset.bronze, warehouse)
    joined_df = build.build_gold(
        launches, dataset.classes, dataset.configs, dataset.lookups, warehouse
    )
    for name, key in gold.DIMENSION_KEYS.items():
        dimension = warehouse.read(f"dim_{name}").selectExpr(key, f"true as has_{name}")
        joined_df = joined_df.join(dimension, key, "left").where(
            f"{key} is null or has_{name}"
        )
    assert joined_df.count() == run_sql("silver_launches", odd_dir).num_rows


def test_detects_missing_and_duplicate_dimension_keys(spark):
    fact = make_df(spark, [(1,), (2,), (3,), (None,)], "pad_id bigint")
    pads = make_df(spark, [(1,), (2,), (2,), (9,), (9,)], "pad_id bigint")
    actual = collect_sorted_rows(
        unmatched_keys(fact, {"pad": pads}), "key", "dimension_rows"
    )
    assert actual == [("2", 2), ("3", 0)]


def test_fact_refresh_matches_rebuild_and_recovers_from_failure(
    spark, classes, warehouse, monkeypatch
):
    def build_fact(bronze):
        return gold.launch_fact(silver_launches(bronze), classes)

    unchanged_row = make_launch_in_year(2019, "steady")
    before_df = make_bronze_df(
        spark,
        unchanged_row,
        make_launch_in_year(2020, "slips"),
        make_launch_in_year(None, "dated"),
    )
    after_df = make_bronze_df(
        spark,
        unchanged_row,
        make_launch_in_year(2021, "slips"),
        make_launch_in_year(2021, "dated"),
    )
    warehouse.fact.replace(build_fact(before_df))
    unchanged_partition, _ = warehouse.fact.marker().split([2019])

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(filesystem, "write_text", lambda *_: 1 / 0)
        refresh.refresh_fact(after_df, classes, warehouse)
    assert_same_rows(warehouse.fact.read(), build_fact(before_df))

    assert collect_sorted_rows(refresh.refresh_fact(after_df, classes, warehouse)) == [
        (None, 1, 0, 1, 0, True),
        (2019, 1, 1, 0, 0, False),
        (2020, 1, 0, 1, 0, True),
        (2021, 0, 2, 0, 2, True),
    ]
    assert_same_rows(warehouse.fact.read(), build_fact(after_df))
    assert warehouse.fact.marker().split([2019])[0] == unchanged_partition
    assert (
        refresh.refresh_fact(after_df, classes, warehouse).where("rewritten").isEmpty()
    )


def test_fact_refresh_shuffles_only_checksums_for_unchanged_launches(
    spark, classes, warehouse, shuffled_by
):
    def build_fact(bronze):
        return gold.launch_fact(silver_launches(bronze), classes)

    before_df = generate_launches(spark, 20_000).withColumn(
        "launch_id", sha2("launch_id", 512)
    )
    after_df = before_df.union(
        make_bronze_df(
            spark, make_launch_in_year(2020, "a"), make_launch_in_year(2021, "b")
        )
    )
    full_shuffle_bytes = shuffled_by(
        lambda: warehouse.fact.replace(build_fact(before_df))
    )["bytes"]
    assert (
        shuffled_by(lambda: refresh.refresh_fact(after_df, classes, warehouse))["bytes"]
        < full_shuffle_bytes
    )
    assert_same_rows(warehouse.fact.read(), build_fact(after_df))


def test_warehouse_refresh_is_all_or_nothing(
    spark, odd_dir, tmp_path, classes, warehouse, monkeypatch
):
    dataset = Dataset(spark, odd_dir)
    rebuilt_warehouse = Warehouse(spark, str(tmp_path / "rebuilt"))
    table_names = [
        "silver_launches",
        "fact_launches",
        *(f"dim_{name}" for name in gold.DIMENSION_KEYS),
    ]
    reclassified_df = classes.replace("orbital", "suborbital")

    def build_all(target, classes):
        launches = build.build_silver(warehouse.bronze.read(), target, built_from=0)
        build.build_gold(launches, classes, dataset.configs, dataset.lookups, target)

    def run_refresh():
        return refresh.refresh_warehouse(
            reclassified_df, dataset.configs, dataset.lookups, warehouse
        )

    initial_rows = [
        make_launch_in_year(2019, "steady"),
        make_launch_in_year(2020, "moves") | {"pad_id": "1"},
    ]
    load.bootstrap_bronze(make_bronze_df(spark, *initial_rows), warehouse)
    build_all(warehouse, classes)
    initial_markers = [warehouse.table(name).marker() for name in table_names]
    updated_row = make_launch_in_year(2020, "moves") | {
        "pad_id": "2",
        "last_updated": "2026-02-01T00:00:00Z",
    }
    load.audited_load(make_bronze_df(spark, updated_row), warehouse)
    new_launch_df = make_bronze_df(
        spark, make_launch("new", net="2020-06-02T00:00:00Z", provider_id="7")
    )
    load.audited_load(
        new_launch_df.selectExpr("*", "'Earth' as celestial_body"), warehouse
    )

    original_date_dimension = gold.date_dimension
    original_publish = Table.publish
    with monkeypatch.context() as patch, pytest.raises(build.ReferentialIntegrityError):
        patch.setattr(
            gold,
            "date_dimension",
            lambda launches: original_date_dimension(launches).limit(0),
        )
        run_refresh()
    assert [warehouse.table(name).marker() for name in table_names] == initial_markers

    def fail_on_fact_publish(table, marker):
        if table.path == warehouse.fact.path:
            raise InterruptedError
        original_publish(table, marker)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "publish", fail_on_fact_publish)
        run_refresh()
    assert collect_sorted_rows(run_refresh()) == [
        ("fact", "moves", "changed"),
        ("fact", "new", "added"),
        ("fact", "steady", "changed"),
        ("silver", "moves", "changed"),
        ("silver", "new", "added"),
    ]
    build_all(rebuilt_warehouse, reclassified_df)
    for name in table_names:
        assert_same_rows(warehouse.read(name), rebuilt_warehouse.read(name))
    assert run_refresh().isEmpty()
    plan = get_physical_plan(Dataset(spark, warehouse.root).launches.select("pad_id"))
    assert "Exchange" not in plan and "ReadSchema: struct<pad_id:bigint>" in plan


def test_silver_build_and_refresh_avoid_shuffling_unchanged_launches(
    spark, empty_dir, classes, warehouse, shuffled_by
):
    dataset = Dataset(spark, empty_dir)
    reference_data = (classes, dataset.configs, dataset.lookups)
    initial_df = generate_launches(spark, 20_000)
    full_shuffle_bytes = shuffled_by(
        lambda: load.bootstrap_bronze(initial_df, warehouse)
    )["bytes"]
    build_metrics = shuffled_by(
        lambda: build.build_silver(warehouse.bronze.read(), warehouse, 0)
    )
    build.build_gold(warehouse.silver.read(), *reference_data, warehouse)
    load.audited_load(
        make_bronze_df(spark, make_launch("0", "t2"), make_launch("1", "t2")), warehouse
    )
    refresh_metrics = shuffled_by(
        lambda: refresh.refresh_warehouse(*reference_data, warehouse)
    )
    assert (
        build_metrics["bytes"] < full_shuffle_bytes / 5
        and refresh_metrics["bytes"] < full_shuffle_bytes / 2
    )
    assert_same_rows(warehouse.silver.read(), silver_launches(warehouse.bronze.read()))


def test_rule_violations_are_persisted(spark, odd_dir, classes, warehouse):
    dataset = Dataset(spark, odd_dir)
    older_row = make_launch("a", "2025-01-01T00:00:00Z", name="older")
    bronze = make_bronze_df(
        spark, make_launch("a", net="soon", provider_id="1"), older_row, older_row
    )
    build.run_checks(bronze, classes, dataset.configs, dataset.lookups, warehouse)
    violations = warehouse.read("rule_violations")
    assert collect_sorted_rows(violations, "rule_name", "row_key", "copies") == [
        ("casts_ok", "a", 1),
        ("class_accepted", "3", 1),
        ("config_id_not_null", "a", 1),
        ("launch_id_unique", "a", 2),
        ("net_not_null", "a", 1),
    ]
    duplicate_violation = violations.where("rule_name = 'launch_id_unique'").first()
    assert json.loads(duplicate_violation.row_json)["name"] == "older"
