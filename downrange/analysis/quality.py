"""Warehouse data quality checks: keys, casts, accepted values and foreign keys."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    size,
)

from downrange.layers.bronze import get_current_rows, get_latest_rows
from downrange.layers.catalog import ORBIT_LOOKUP, STATUS_LOOKUP
from downrange.layers.gold import DIMENSION_KEYS
from downrange.layers.scope import VEHICLE_CLASSES
from downrange.layers.silver import TYPED_COLUMNS, to_silver, cast_silver_columns
from downrange.operators.dedupe import diff_rows, split_duplicate_candidates
from downrange.operators.joins import union_all
from downrange.operators.profiling import sum_or_zero
from downrange.operators.rules import Checks


class ValidationResult(NamedTuple):
    """`rules` holds `rows_checked` per `rule_name`; `violations` holds the failing rows."""

    rules: DataFrame
    violations: DataFrame


def validate_tables(
    bronze: DataFrame,
    vehicle_classes: DataFrame,
    configs: DataFrame,
    lookups: DataFrame,
) -> ValidationResult:
    """Run all checks on bronze, the silver rows derived from it, and the vehicle classification."""

    def get_lookup_ids(lookup_name: str) -> DataFrame:
        return lookups.where(col("lookup_name") == lookup_name).select("id")

    unique_rows, duplicate_candidates = split_duplicate_candidates(
        bronze.where("launch_id is not null"), "launch_id"
    )
    latest_rows = get_latest_rows(duplicate_candidates)
    bronze_checks = Checks(bronze, "launch_id").not_null("launch_id")
    silver_checks = (
        Checks(to_silver(unique_rows.union(latest_rows)), "launch_id")
        .forbid("casts_ok", size("cast_errors") > 0)
        .not_null("net")
        .not_null("config_id")
        .not_null("provider_id")
        .foreign_key("status_in_lookup", "status_id", get_lookup_ids(STATUS_LOOKUP))
        .foreign_key("orbit_in_lookup", "orbit_id", get_lookup_ids(ORBIT_LOOKUP))
        .foreign_key(
            "config_in_catalog", "config_id", configs.select(col("id").cast("string"))
        )
        .foreign_key(
            "config_classified", "config_id", vehicle_classes.select("config_id")
        )
    )
    class_checks = Checks(vehicle_classes, "config_id").accepted(
        "class_accepted", "vehicle_class", VEHICLE_CLASSES
    )
    dropped_duplicates = diff_rows(latest_rows, duplicate_candidates, "_copies")
    uniqueness_checks = Checks(dropped_duplicates, "launch_id").forbid(
        "launch_id_unique", col("_copies") > 0
    )
    launch_ids = bronze.select("launch_id").dropna().distinct()

    def count_checked_rows(df: DataFrame, *rule_names: str) -> DataFrame:
        row_count = df.agg(count("*").alias("rows_checked"))
        return row_count.select(
            explode(lit(list(rule_names))).alias("rule_name"), "rows_checked"
        )

    return ValidationResult(
        union_all(
            count_checked_rows(bronze, *bronze_checks.rules, *uniqueness_checks.rules),
            count_checked_rows(launch_ids, *silver_checks.rules),
            count_checked_rows(vehicle_classes, *class_checks.rules),
        ),
        union_all(
            *(
                checks.violations()
                for checks in (bronze_checks, silver_checks, class_checks)
            ),
            uniqueness_checks.violations(col("_copies")),
        ),
    )


def rule_summary(result: ValidationResult) -> DataFrame:
    """Return one summary row per rule, including rules with no violations."""
    return (
        union_all(result.rules, result.violations.select("rule_name", "copies"))
        .groupBy("rule_name")
        .agg(
            F.max("rows_checked").alias("rows_checked"),
            sum_or_zero("copies").alias("violations"),
        )
        .withColumn("passed", col("violations") == 0)
    )


def malformed_values(bronze: DataFrame) -> DataFrame:
    """Return raw values that fail silver casts, per column, with a launch count and example id."""
    current_rows = get_current_rows(bronze)
    raw_values = create_map(
        *(expr for name in TYPED_COLUMNS for expr in (lit(name), name))
    )
    return (
        cast_silver_columns(current_rows.withColumn("as_written", raw_values))
        .withColumn("column_name", explode("cast_errors"))
        .groupBy("column_name", col("as_written")[col("column_name")].alias("value"))
        .agg(
            count("*").alias("launches"), F.min("launch_id").alias("example_launch_id")
        )
    )


def unmatched_keys(fact: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Return the non-null fact keys that do not match exactly one dimension row."""
    key_columns = [DIMENSION_KEYS[name] for name in dimensions]
    fact_keys = (
        fact.select(*(col(column).cast("string") for column in key_columns))
        .unpivot([], key_columns, "key_column", "key")
        .withColumn("in_fact", lit(True))
    )
    dimension_keys = (
        dim_df.select(
            lit(column).alias("key_column"), col(column).cast("string").alias("key")
        )
        for column, dim_df in zip(key_columns, dimensions.values())
    )
    return (
        union_all(fact_keys, *dimension_keys)
        .groupBy("key_column", "key")
        .agg(
            count("in_fact").alias("fact_rows"),
            count_if(isnull("in_fact")).alias("dimension_rows"),
        )
        .where("key is not null and fact_rows > 0 and dimension_rows != 1")
    )
