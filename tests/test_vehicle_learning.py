"""Evaluate class suggestions and merge proposals against held-out ground truth."""

from datetime import date

from pyspark.sql.functions import col, translate, upper, when, xxhash64

from downrange import schemas
from downrange.analysis.class_suggestions import suggest_classes
from downrange.analysis.identity import merge_proposals
from downrange.jobs.curation import write_class_suggestions
from downrange.layers.scope import VEHICLE_CLASSES
from downrange.layers.silver import silver_launches
from downrange.plans import vehicles
from downrange.plans.dataset import Dataset
from tests.support import (
    make_bronze_df,
    make_df,
    make_launch,
    collect_sorted_rows,
    run_sql,
)


def test_mean_holdout_recall_meets_threshold(spark, data_root, warehouse):
    dataset = Dataset(spark, data_root / "sf0.1")
    recall = write_class_suggestions(
        dataset.launches, dataset.configs, dataset.classes, warehouse
    )
    assert (recall["orbital"] + recall["suborbital"]) / 2 >= 0.8


def test_suggestions_ignore_holdout_labels_and_partitioning(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    is_orbital_holdout = col("config_id").rlike("[05]$") & (
        col("vehicle_class") == "orbital"
    )
    relabelled_df = dataset.classes.withColumn(
        "vehicle_class",
        when(is_orbital_holdout, "suborbital").otherwise(col("vehicle_class")),
    )
    assert collect_sorted_rows(
        suggest_classes(dataset.launches, dataset.configs, dataset.classes)
    ) == collect_sorted_rows(
        suggest_classes(dataset.launches.repartition(5), dataset.configs, relabelled_df)
    )


def test_every_launched_vehicle_gets_a_suggestion(spark, odd_dir):
    launched_ids = set(run_sql("silver_launches", odd_dir)["config_id"].to_pylist()) - {
        None
    }
    suggestions = collect_sorted_rows(
        vehicles.vehicle_class_suggestions(spark, odd_dir)
    )
    assert [row[0] for row in suggestions] == sorted(launched_ids)
    for config_id, split, suggested_class, confidence, needs_review in suggestions:
        assert split in ("unlabelled", "holdout" if config_id[-1] in "05" else "train")
        assert suggested_class in VEHICLE_CLASSES and 0 <= confidence <= 1
        assert needs_review == (confidence < 0.8)


def test_all_suggestions_need_review_without_labels(spark, odd_dir):
    dataset = Dataset(spark, odd_dir)
    suggestions_df = suggest_classes(
        dataset.launches, dataset.configs, dataset.classes.limit(0)
    )
    assert set(collect_sorted_rows(suggestions_df, "data_split", "needs_review")) == {
        ("unlabelled", True)
    }


def test_merge_proposals_distinguish_duplicates_from_name_collisions(spark):
    catalog = [
        (1, "Heron X", 10, 7000.0, 1980),
        (2, "héron-x", 10, 7050.0, 1981),
        (3, "HERONX", None, 0.0, 1982),
        (4, "Heron X", 10, 300.0, 2020),
        (5, "Heron X", 10, None, None),
        (6, "Heron X", 99, 7000.0, 2001),
        (7, "Heron X+", 10, 7000.0, 1984),
        (8, None, 10, 7000.0, 1985),
        (9, "Project 61", 10, 7000.0, 1980),
    ]
    configs = [
        {
            "arrival_no": config_id,
            "id": config_id,
            "name": name,
            "families": [{"id": family_id}],
            "leo_capacity": capacity,
            "maiden_flight": year and date(year, 1, 1),
        }
        for config_id, name, family_id, capacity, year in catalog
    ]
    config_provider_pairs = [
        ("1", "5"),
        ("2", "5"),
        ("2", "5"),
        ("3", "5"),
        ("4", "6"),
        ("6", "7"),
    ]
    bronze_rows = (
        make_launch(str(i), config_id=config_id, provider_id=provider_id)
        for i, (config_id, provider_id) in enumerate(config_provider_pairs)
    )
    proposals_df = merge_proposals(
        make_df(spark, configs, schemas.INPUT_TABLES["vehicle_configs"]),
        silver_launches(make_bronze_df(spark, *bronze_rows)),
    )
    assert collect_sorted_rows(
        proposals_df, "config_id", "merge_into", "proposal", "conflicts"
    ) == [
        ("1", "2", "merge", []),
        ("3", "2", "merge", []),
        ("4", "2", "keep_apart", ["leo_capacity", "provider", "service_period"]),
        ("5", "2", "review", []),
        ("9", "2", "merge", []),
    ]


def test_duplicates_match_when_same_name_vehicles_have_more_launches(spark):
    capacities = {1: 50_000.0, 2: 700.0, 3: 710.0, 4: 7000.0}
    common_fields = {
        "name": "Heron",
        "families": [{"id": 10}],
        "maiden_flight": date(1980, 1, 1),
    }
    configs = [
        {
            "arrival_no": key,
            "id": key,
            "leo_capacity": kg,
            "launch_mass": kg / 9,
            **common_fields,
        }
        for key, kg in capacities.items()
    ]
    bronze_rows = (
        make_launch(str(i), config_id=config_id) for i, config_id in enumerate("111442")
    )
    proposals_df = merge_proposals(
        make_df(spark, configs, schemas.INPUT_TABLES["vehicle_configs"]),
        silver_launches(make_bronze_df(spark, *bronze_rows)),
    )
    assert collect_sorted_rows(proposals_df, "config_id", "merge_into", "proposal") == [
        ("3", "2", "merge")
    ]


def test_merge_proposals_detect_synthetic_duplicates(spark, sample_dir):
    # Add a synthetic duplicate of every launched vehicle and reassign about half its launches.
    dataset = Dataset(spark, sample_dir)
    id_offset = 1_000_000
    is_reassigned = xxhash64("launch_id") % 2 == 0
    duplicate_id_col = (col("config_id").cast("bigint") + id_offset).cast("string")
    config_id_col = when(is_reassigned, duplicate_id_col).otherwise(col("config_id"))
    launches_df = dataset.launches.withColumn("config_id", config_id_col)
    duplicates_df = dataset.configs.withColumns(
        {
            "arrival_no": col("arrival_no") + id_offset,
            "id": col("id") + id_offset,
            "name": upper(translate("name", " ", "-")),
            "leo_capacity": col("leo_capacity") * 1.1,
        }
    ).drop("full_name", "maiden_flight")
    duplicates_df = duplicates_df.join(
        launches_df, duplicates_df.id == launches_df.config_id, "semi"
    )
    proposals_df = merge_proposals(
        dataset.configs.unionByName(duplicates_df, True), launches_df
    )

    merge_targets = dict(
        collect_sorted_rows(
            proposals_df.where("proposal != 'keep_apart'"), "config_id", "merge_into"
        )
    )
    pairs = [
        (str(dup_id), str(dup_id - id_offset))
        for (dup_id,) in set(collect_sorted_rows(duplicates_df, "id"))
    ]
    match_count = sum(
        merge_targets.get(dup_id, dup_id) == merge_targets.get(orig_id, orig_id)
        for dup_id, orig_id in pairs
    )
    assert match_count / len(pairs) > 0.95
    name_pairs = collect_sorted_rows(
        proposals_df.where("proposal = 'merge'").dropna(), "name", "merge_into_name"
    )
    assert all(
        normalize_name(name) == normalize_name(target_name)
        for name, target_name in name_pairs
    )


def normalize_name(name: str) -> str:
    return "".join(filter(str.isalnum, name.lower()))


def test_merges_never_form_chains(spark, odd_dir):
    proposals_df = vehicles.vehicle_identity_resolution(spark, odd_dir)
    source_ids, target_ids = zip(
        *collect_sorted_rows(proposals_df, "config_id", "merge_into")
    )
    assert len(set(source_ids)) == len(source_ids) and not set(source_ids) & set(
        target_ids
    )
