"""Jobs for reference data: lookup tables, the vehicle catalog and vehicle classification."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count

from downrange.analysis.class_suggestions import holdout_recall, suggest_classes
from downrange.layers.catalog import current_catalog, lookup_entries
from downrange.layers.classification import (
    apply_class_changes,
    class_changes,
    parse_review_sheets,
)
from downrange.layers.pages import parse_pages
from downrange.operators.profiling import profile_key_uniqueness
from downrange.schemas import CATALOG_FIELDS, CLASSIFICATION_FIELDS
from downrange.session import materialize, run_concurrently
from downrange.sources.sheets import load_seed
from downrange.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_lookups(lookup_pages: DataFrame, warehouse: Warehouse) -> dict:
    """Atomically overwrite the status and orbit tables in `lookups`, and record invalid pages."""
    lookups = warehouse.table("lookups", partition_by="lookup_name")
    invalid_pages = (
        parse_pages(lookup_pages)
        .where("defect is not null")
        .select("source_file", "defect")
    )
    lookup_metrics, invalid_metrics = run_concurrently(
        warehouse.spark,
        lambda: lookups.replace(
            lookup_entries(lookup_pages), metrics={"entries": count("*")}
        ),
        lambda: warehouse.table("broken_lookup_pages").replace(
            invalid_pages, metrics={"broken_pages": count("*")}
        ),
    )
    if invalid_metrics["broken_pages"]:
        log.warning(
            "%d lookup pages are broken; see broken_lookup_pages",
            invalid_metrics["broken_pages"],
        )
    return lookup_metrics | invalid_metrics


def load_catalog(configs: DataFrame, warehouse: Warehouse) -> dict:
    """Overwrite `vehicle_catalog` with each vehicle's current record."""
    metrics = warehouse.table("vehicle_catalog").replace(
        current_catalog(configs).select(*CATALOG_FIELDS),
        metrics={
            "vehicles": count("*"),
            "with_capacity": count(coalesce("leo_capacity", "gto_capacity")),
        },
    )
    if metrics["vehicles"] and not metrics["with_capacity"]:
        log.warning(
            "no vehicle has a capacity; was the catalog downloaded without details?"
        )
    return metrics


def seed_classes(path: str, warehouse: Warehouse) -> dict:
    """Overwrite `vehicle_classes` from a curated CSV file, which must have one row per vehicle."""
    seed = load_seed(warehouse.spark, path)
    key_stats = profile_key_uniqueness(seed, "config_id").first()
    if not key_stats.key_is_unique:
        raise ValueError(
            f"{path} has {key_stats.null_keys} blank and {key_stats.surplus_rows} repeated ids"
        )
    return warehouse.table("vehicle_classes").replace(
        seed, metrics={"vehicles": count("*")}
    )


def load_review_sheets(sheets: DataFrame, warehouse: Warehouse) -> dict:
    """Write valid review records to `class_reviews` and invalid ones to `rejected_reviews`."""
    records = materialize(parse_review_sheets(sheets))
    valid_df = records.where("defect is null").select(
        "sheet_file", "returned_at", "record_no", *CLASSIFICATION_FIELDS
    )
    invalid_df = records.where("defect is not null").select(
        "sheet_file", "record_no", "defect", "record_text"
    )
    valid_metrics, invalid_metrics = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table("class_reviews").replace(
            valid_df, metrics={"valid": count("*")}
        ),
        lambda: warehouse.table("rejected_reviews").replace(
            invalid_df, metrics={"invalid": count("*")}
        ),
    )
    log.info("review records: %s", valid_metrics | invalid_metrics)
    return valid_metrics | invalid_metrics


def apply_reviews(
    reviews: DataFrame, classes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Write `vehicle_classes` with the reviewed classes applied, and return the changes."""
    changes = materialize(class_changes(reviews, classes))
    warehouse.table("vehicle_classes").replace(apply_class_changes(classes, changes))
    return changes


def write_class_suggestions(
    launches: DataFrame, configs: DataFrame, classes: DataFrame, warehouse: Warehouse
) -> dict:
    """Write `class_suggestions` separately from the curated classes and return recall per class."""
    suggestions = warehouse.save(
        "class_suggestions", suggest_classes(launches, configs, classes)
    )
    recall = dict(
        holdout_recall(suggestions, classes).select("vehicle_class", "recall").collect()
    )
    log.info("holdout recall: %s", recall)
    return recall
