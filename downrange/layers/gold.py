"""Gold layer: a star schema with one fact row per launch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    dayofmonth,
    explode,
    inline,
    lit,
    min_by,
    month,
    quarter,
    sequence,
    struct,
    unix_micros,
    weekday,
    when,
)

from downrange.functions.text import normalize_name
from downrange.functions.times import utc_date, utc_year
from downrange.layers.catalog import ORBIT_LOOKUP, STATUS_LOOKUP, current_catalog
from downrange.layers.scope import market_scope
from downrange.operators.bridge import build_bridge_table

NAMED_DIMENSIONS = ("provider", "pad", "orbit", "status")

# Dimension -> its foreign key column in the fact table.
DIMENSION_KEYS = {
    "vehicle": "config_id",
    **{name: f"{name}_id" for name in NAMED_DIMENSIONS},
    "date": "launch_date",
}


def launch_fact(launches: DataFrame, classes: DataFrame) -> DataFrame:
    """Build the fact table with each launch's dimension keys, outcome, scope and date precision."""
    return market_scope(launches, classes).select(
        "launch_id",
        "net",
        utc_date("net").alias("launch_date"),
        utc_year("net").alias("launch_year"),
        "net_precision_name",
        "config_id",
        "provider_id",
        "pad_id",
        "orbit_id",
        "status_id",
        "outcome",
        "is_outcome_known",
        "in_scope",
    )


def vehicle_dimension(
    launches: DataFrame, configs: DataFrame, classes: DataFrame
) -> DataFrame:
    """Build a dimension with one row per vehicle that is in the catalog or has launches."""
    catalog = current_catalog(configs).select(
        "config_id", "id", "name", "leo_capacity", "reusable"
    )
    launched_at = when(col("is_outcome_known"), col("net"))
    launch_history = (
        launches.groupBy("config_id")
        .agg(
            F.min("config_name").alias("config_name"),
            F.min(launched_at).alias("first_launch"),
            F.max(launched_at).alias("last_launch"),
        )
        .where("config_id is not null")
    )
    name = coalesce("name", "config_name")
    return (
        catalog.join(launch_history, "config_id", "full")
        .join(classes.select("config_id", "vehicle_class"), "config_id", "left")
        .select(
            "config_id",
            col("id").isNotNull().alias("in_catalog"),
            name.alias("name"),
            normalize_name(name).alias("normalized_name"),
            "leo_capacity",
            "reusable",
            "vehicle_class",
            "first_launch",
            "last_launch",
        )
    )


def named_dimensions(launches: DataFrame, lookups: DataFrame) -> DataFrame:
    """Build the provider, pad, orbit and status dimensions, with one name per `dimension` and `id`.

    The lookup name takes precedence, falling back to the name on the most recently updated launch
    that has one. All four dimensions are computed in a single pass over the launches.
    """
    dimension_refs = array(
        *(
            struct(
                lit(name).alias("dimension"),
                col(f"{name}_id").alias("id"),
                col(f"{name}_name").alias("spelling"),
            )
            for name in NAMED_DIMENSIONS
        )
    )
    name_variants = (
        launches.select("last_updated", inline(dimension_refs))
        .where("id is not null")
        .groupBy("dimension", "id", "spelling")
        .agg(count("*").alias("launches"), F.max("last_updated").alias("last_used"))
    )
    sort_key = struct(
        col("spelling").isNull(),
        col("last_used").isNull(),
        -unix_micros("last_used"),
        "spelling",
    )
    observed_names = name_variants.groupBy("dimension", "id").agg(
        min_by("spelling", sort_key).alias("spelling"),
        count("spelling").alias("spellings"),
        F.sum("launches").alias("launches"),
    )
    lookup_names = lookups.where(
        col("lookup_name").isin(ORBIT_LOOKUP, STATUS_LOOKUP)
    ).select(
        when(col("lookup_name") == ORBIT_LOOKUP, "orbit")
        .otherwise("status")
        .alias("dimension"),
        "id",
        "name",
    )
    return (
        observed_names.join(lookup_names, ["dimension", "id"], "full")
        .withColumn("name", coalesce("name", "spelling"))
        .select("dimension", "id", "name", "spellings", "launches")
        .fillna(0, ["spellings", "launches"])
    )


def date_dimension(launches: DataFrame) -> DataFrame:
    """Build a dimension with one row per day from the first launch date to the last."""
    date_range = launches.agg(
        utc_date(F.min("net")).alias("first"), utc_date(F.max("net")).alias("last")
    )
    year = F.year("launch_date")
    return date_range.select(
        explode(sequence("first", "last")).alias("launch_date")
    ).select(
        "launch_date",
        (year - year % 10).alias("decade"),
        year.alias("year"),
        quarter("launch_date").alias("quarter"),
        month("launch_date").alias("month"),
        dayofmonth("launch_date").alias("day"),
        (weekday("launch_date") + 1).alias("iso_weekday"),
    )


def program_bridge(details: DataFrame, launches: DataFrame) -> DataFrame:
    """Build a bridge table with one row per loaded launch and program it belongs to."""
    bridge = build_bridge_table(details, "launch_id", "program", "program")
    return bridge.join(launches.select("launch_id").distinct(), "launch_id")
