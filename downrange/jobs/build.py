"""Jobs that build silver and gold from bronze and run data quality checks."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from downrange.analysis.quality import validate_tables, rule_summary, unmatched_keys
from downrange.layers import gold
from downrange.layers.bronze import KEY, get_latest_rows
from downrange.layers.silver import to_silver
from downrange.operators.dedupe import split_duplicate_candidates
from downrange.session import materialize, run_concurrently
from downrange.sources.tables import Marker
from downrange.sources.warehouse import Warehouse


class ReferentialIntegrityError(RuntimeError):
    """Raised when a fact table foreign key does not match exactly one dimension row."""


def register_staging_views(**dataframes: DataFrame) -> None:
    """Register each DataFrame as a temporary view named `stg_<name>`."""
    for name, df in dataframes.items():
        df.createOrReplaceTempView(f"stg_{name}")


def build_silver(
    bronze: DataFrame, warehouse: Warehouse, built_from: int | None = None
) -> DataFrame:
    """Write `silver_launches` and return it; rows without a launch id go to `keyless_rows`.

    `built_from` is the revision of the warehouse's own bronze table. While that revision is
    current, queries read the stored silver table, with column pruning, instead of recomputing it.
    That bronze table is already partitioned by year, so only duplicate launches are shuffled.
    """
    unique, duplicate_candidates = split_duplicate_candidates(
        bronze.where(col(KEY).isNotNull()), KEY
    )
    deduplicated = get_latest_rows(duplicate_candidates)
    silver_df, in_place = to_silver(unique.union(deduplicated)), None
    register_staging_views(launches=silver_df)
    if built_from is not None:
        silver_df, in_place = to_silver(deduplicated), to_silver(unique)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.silver.replace(
            silver_df, in_place=in_place, note={"built_from": built_from}
        ),
        lambda: warehouse.table("keyless_rows").replace(
            bronze.where("launch_id is null")
        ),
    )
    return warehouse.silver.read()


def split_named_dimensions(dimensions_df: DataFrame) -> dict[str, DataFrame]:
    """Split `gold.named_dimensions` by dimension, renaming `id` to the fact table's foreign key."""
    return {
        name: dimensions_df.where(col("dimension") == name)
        .drop("dimension")
        .withColumnRenamed("id", gold.DIMENSION_KEYS[name])
        for name in gold.NAMED_DIMENSIONS
    }


def write_dimensions(
    dimensions: dict[str, DataFrame], warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite each `dim_<name>` table and return the tables read back from storage."""
    writes = (
        partial(warehouse.save, f"dim_{name}", df) for name, df in dimensions.items()
    )
    return dict(zip(dimensions, run_concurrently(warehouse.spark, *writes)))


def draft_dimensions(
    launches: DataFrame,
    classes: DataFrame,
    configs: DataFrame,
    lookups: DataFrame,
    warehouse: Warehouse,
) -> dict[str, Marker]:
    """Write all six dimensions from stored silver rows, without publishing them."""

    def write_drafts(dimensions: dict[str, DataFrame]) -> dict[str, Marker]:
        writes = (
            partial(warehouse.dimension(name).write, dimensions[name])
            for name in dimensions
        )
        return dict(zip(dimensions, run_concurrently(warehouse.spark, *writes)))

    def write_named_drafts() -> dict[str, Marker]:
        return write_drafts(
            split_named_dimensions(
                materialize(gold.named_dimensions(launches, lookups))
            )
        )

    other_dims = {
        "vehicle": gold.vehicle_dimension(launches, configs, classes),
        "date": gold.date_dimension(launches),
    }
    named_dims, other_dims = run_concurrently(
        warehouse.spark, write_named_drafts, partial(write_drafts, other_dims)
    )
    return named_dims | other_dims


def publish_star(
    fact_marker: Marker, dim_markers: dict[str, Marker], warehouse: Warehouse
) -> DataFrame:
    """Publish drafts if each fact key matches exactly one dimension row; return the fact table."""
    fact_df = warehouse.fact.read(fact_marker)
    dim_dfs = {
        name: warehouse.dimension(name).read(marker)
        for name, marker in dim_markers.items()
    }
    if unmatched := unmatched_keys(fact_df, dim_dfs).first():
        raise ReferentialIntegrityError(
            f"a fact key has no single dimension row: {unmatched.asDict()}"
        )
    for name, marker in dim_markers.items():
        warehouse.dimension(name).publish(marker)
    warehouse.fact.publish(fact_marker)
    return fact_df


def build_gold(
    launches: DataFrame,
    classes: DataFrame,
    configs: DataFrame,
    lookups: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Rebuild the fact table and six dimensions from stored silver rows; return the fact table."""
    fact_marker, dim_markers = run_concurrently(
        warehouse.spark,
        partial(warehouse.fact.write, gold.launch_fact(launches, classes)),
        partial(draft_dimensions, launches, classes, configs, lookups, warehouse),
    )
    return publish_star(fact_marker, dim_markers, warehouse)


def run_checks(
    bronze: DataFrame,
    classes: DataFrame,
    configs: DataFrame,
    lookups: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write data quality violations to `rule_violations` and return the counts per rule."""
    validation = validate_tables(bronze, classes, configs, lookups)
    saved_violations = warehouse.save("rule_violations", validation.violations)
    return rule_summary(validation._replace(violations=saved_violations))
