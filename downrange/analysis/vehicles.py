"""Coverage and consistency checks for the vehicle catalog and classification.

Launches are aggregated per vehicle before any join, so frequently flown vehicles cause no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    sort_array,
    when,
)

from downrange.functions.text import normalize_name
from downrange.layers.catalog import current_catalog
from downrange.layers.classification import launches_per_config
from downrange.layers.scope import accepted_class, flew_suborbital, flew_to_orbit
from downrange.operators.joins import join_lookup
from downrange.operators.profiling import filter_null, filter_zero
from downrange.operators.ranking import top_k_rows
from downrange.operators.summaries import with_totals
from downrange.session import materialize


def capacity_profile(configs: DataFrame) -> DataFrame:
    """Return one row of capacity, apogee and placeholder counts for the raw catalog records."""
    return configs.agg(
        count("*").alias("fetched"),
        *_capacity_counts(lit(True)),
        count_if(col("apogee") > 0).alias("apogee_positive"),
        count_if("is_placeholder").alias("placeholders"),
    )


def capacity_gaps(configs: DataFrame) -> DataFrame:
    """Return catalog records with a null or zero LEO capacity, distinguished by `gap`."""
    id_cols = ["arrival_no", "id", "name"]
    detail_cols = ["apogee", "total_launch_count"]
    nulls, zeros = (
        filter_fn(configs, "leo_capacity", id_cols + detail_cols).withColumn(
            "gap", lit(gap)
        )
        for gap, filter_fn in (("null", filter_null), ("zero", filter_zero))
    )
    return nulls.union(zeros).select(*id_cols, "gap", *detail_cols)


def flown_without_capacity(staged: DataFrame, configs: DataFrame) -> DataFrame:
    """Return vehicles that have launches and a null catalog LEO capacity, with a total count."""
    launched_ids = staged.select("config_id").distinct()
    null_capacity_ids = (
        filter_null(configs, "leo_capacity", ["id"]).toDF("config_id").distinct()
    )
    join_key = col("config_id").cast("string")
    affected = null_capacity_ids.select(join_key).join(
        launched_ids.select(join_key), "config_id"
    )
    return with_totals(affected, vehicles_affected=count("*"))


def top_configs(staged: DataFrame, k: int) -> DataFrame:
    """Return the top `k` (vehicle id, name) pairs by row count."""
    order_by = [
        desc("launch_count"),
        col("config_id").try_cast("bigint"),
        "config_name",
    ]
    return top_k_rows(launches_per_config(staged), order_by, k, "place")


def unclassified_configs(launches: DataFrame, classes: DataFrame) -> DataFrame:
    """Return vehicles excluded from the market because their class is missing or invalid."""
    vehicles = launches.groupBy("config_id").agg(
        F.min("config_name").alias("config_name"),
        count("*").alias("launches"),
        F.min("net").alias("first_net"),
        F.max("net").alias("last_net"),
    )
    class_lookup = classes.select(
        "config_id", "vehicle_class", lit("bad_class").alias("reason")
    )
    return (
        vehicles.where("config_id is not null")
        .join(class_lookup, "config_id", "left")
        .where(accepted_class().isNull())
        .fillna({"reason": "no_row"})
        .select(
            "config_id", "reason", "config_name", "launches", "first_net", "last_net"
        )
    )


def orbit_evidence_counts() -> list[Column]:
    """Return aggregates that count launches recorded as orbital, suborbital or neither."""
    return [
        count_if(flew_to_orbit()).alias("orbital_launches"),
        count_if(flew_suborbital()).alias("suborbital_launches"),
        count_if(~flew_to_orbit() & ~flew_suborbital()).alias("unrecorded_launches"),
    ]


def class_orbit_conflicts(launches: DataFrame, classes: DataFrame) -> DataFrame:
    """Report vehicles whose recorded orbits conflict with their class, without correcting them."""
    classified = classes.where(col("vehicle_class").isin("orbital", "suborbital"))
    vehicles = classified.select("config_id", "vehicle_class").join(
        launches.groupBy("config_id").agg(*orbit_evidence_counts()), "config_id"
    )
    orbital = col("orbital_launches")
    suborbital = col("suborbital_launches")
    matching_count = when(col("vehicle_class") == "orbital", orbital).otherwise(
        suborbital
    )
    finding = when(matching_count == 0, "contradicted").otherwise("mixed")
    return vehicles.where(orbital + suborbital > matching_count).withColumn(
        "finding", finding
    )


def class_summary(launches: DataFrame, classes: DataFrame) -> DataFrame:
    """Count vehicles, launches, and null, zero and positive capacities per class."""
    vehicles = launches.groupBy("config_id").count().join(classes, "config_id", "left")
    vehicle_class = coalesce(accepted_class(), lit("unclassified")).alias(
        "vehicle_class"
    )
    return vehicles.groupBy(vehicle_class).agg(
        count("config_id").alias("configs"),
        F.sum("count").alias("launches"),
        *_capacity_counts(col("config_id").isNotNull()),
    )


def configs_with_duplicate_names(configs: DataFrame) -> DataFrame:
    """Return each vehicle that shares a normalized name, with its group's size and minimum id."""
    normalized = materialize(_with_normalized_names(configs))
    name_groups = normalized.groupBy("normalized_name").agg(
        count("*").alias("id_count"), F.min("id").alias("first_id")
    )
    return join_lookup(
        normalized, name_groups.where("id_count > 1"), ["normalized_name"]
    )


def duplicate_config_names(configs: DataFrame) -> DataFrame:
    """Return names shared by multiple vehicles after normalizing case and separators.

    All ids for a name are collected into one array. If a single name may have millions of ids,
    use `configs_with_duplicate_names`, which keeps one row per vehicle.
    """
    return (
        _with_normalized_names(configs)
        .groupBy("normalized_name")
        .agg(
            sort_array(collect_list("id")).alias("ids"),
            count("*").alias("id_count"),
            count_distinct("name").alias("spellings"),
        )
        .where("id_count > 1")
    )


def catalog_count_reconciliation(launches: DataFrame, configs: DataFrame) -> DataFrame:
    """Reconcile each vehicle's catalog launch count with its loaded launches of known outcome."""
    expected = current_catalog(configs).selectExpr(
        "config_id", "id", "total_launch_count as claimed"
    )
    flown = launches.where("is_outcome_known and config_id is not null")
    actual = flown.groupBy("config_id").agg(count("*").alias("loaded"))
    difference = col("loaded") - col("claimed")
    finding = (
        when(col("id").isNull(), "not_in_catalog")
        .when(col("claimed").isNull(), "no_claim")
        .when(difference < 0, "fewer_loaded")
        .when(difference > 0, "more_loaded")
        .otherwise("equal")
    )
    return (
        expected.join(actual, "config_id", "full")
        .fillna({"loaded": 0})
        .withColumns({"difference": difference, "finding": finding})
        .drop("id")
    )


def _with_normalized_names(configs: DataFrame) -> DataFrame:
    normalized = normalize_name(col("name")).alias("normalized_name")
    return (
        current_catalog(configs)
        .select("id", "name", normalized)
        .where("normalized_name != ''")
    )


def _capacity_counts(row_filter: Column) -> list[Column]:
    capacity = col("leo_capacity")
    conditions = {
        "null": capacity.isNull(),
        "zero": capacity == 0,
        "positive": capacity > 0,
    }
    return [
        count_if(row_filter & cond).alias(f"capacity_{kind}")
        for kind, cond in conditions.items()
    ]
