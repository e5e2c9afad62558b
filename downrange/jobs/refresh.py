"""Incrementally refresh silver and gold from bronze, rewriting only changed launch-year partitions.

All writes finish before anything is published, so an interrupted refresh is safe to rerun.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    when,
    xxhash64,
)

from downrange.jobs.build import draft_dimensions, publish_star
from downrange.jobs.load import get_revision
from downrange.layers import gold
from downrange.layers.bronze import KEY, get_latest_rows
from downrange.layers.silver import silver_launches, to_silver
from downrange.operators.dedupe import diff_rows
from downrange.operators.joins import join_lookup, split_by_keys, union_all
from downrange.operators.profiling import sum_or_zero
from downrange.operators.upsert import size_up
from downrange.session import materialize, materialize_as_table, run_concurrently
from downrange.sources.tables import Marker, Table, empty_frame
from downrange.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_CHANGE, _KEY_HASH = "_change", "_key_hash"


def refresh_warehouse(
    classes: DataFrame, configs: DataFrame, lookups: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Refresh the silver, fact and dimension tables to match a full build from the current bronze.

    Returns each `table_name` and `row_key` that differs, with its `change_type`: `added`, `removed`
    or `changed`. If a foreign key in the fact table has no dimension row, no table changes.
    """
    silver_draft, silver_changes = _write_silver_draft(warehouse)
    launches = warehouse.silver.read(silver_draft)
    (fact_draft, fact_changes), dimension_drafts = run_concurrently(
        warehouse.spark,
        partial(_write_fact_draft, gold.launch_fact(launches, classes), warehouse.fact),
        partial(draft_dimensions, launches, classes, configs, lookups, warehouse),
    )
    reports = [
        _get_changed_keys("silver", silver_changes),
        _get_changed_keys("fact", fact_changes),
    ]
    for name, draft in dimension_drafts.items():
        table = warehouse.dimension(name)
        changes = diff_rows(table.read(), table.read(draft), _CHANGE)
        reports.append(_get_changed_keys(name, changes, gold.DIMENSION_KEYS[name]))
    publish_star(fact_draft, dimension_drafts, warehouse)
    warehouse.silver.publish(silver_draft)
    return union_all(*reports)


def refresh_fact(
    bronze: DataFrame, classes: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Refresh a standalone fact table (no dimensions) and return its row counts per year."""
    existing = warehouse.fact.read()
    change = col(_CHANGE)
    fresh = gold.launch_fact(silver_launches(bronze), classes)
    draft, changes = _write_fact_draft(fresh, warehouse.fact)
    warehouse.fact.publish(draft)
    return (
        union_all(existing.select("launch_year"), changes.select("launch_year", change))
        .groupBy("launch_year")
        .agg(
            count_if(change.isNull()).alias("rows_before"),
            sum_or_zero(coalesce(change, lit(1))).alias("rows_after"),
            count_if(change < 0).alias("rows_removed"),
            count_if(change > 0).alias("rows_added"),
            (count(change) > 0).alias("rewritten"),
        )
    )


def _write_silver_draft(warehouse: Warehouse) -> tuple[Marker, DataFrame]:
    """Recompute launches changed since silver was built, or all if the changes are unknown."""
    bronze_snapshot = warehouse.bronze.marker()
    silver_snapshot = warehouse.silver.marker()
    bronze, silver = warehouse.bronze.read(bronze_snapshot), warehouse.silver.read(
        silver_snapshot
    )
    revised_ids = _read_revised_ids(
        warehouse, silver_snapshot.note.get("built_from"), get_revision(bronze_snapshot)
    )
    if revised_ids is not None:
        id_lookup = size_up(revised_ids.distinct()).lookup
        candidates = (split_by_keys(df, revised_ids, KEY)[1] for df in (bronze, silver))
        bronze, silver = (
            join_lookup(df, id_lookup, [KEY], "semi") for df in candidates
        )
    recomputed = to_silver(get_latest_rows(bronze))
    aligned_silver = union_all(empty_frame(warehouse.spark, recomputed.schema), silver)
    changes = materialize(diff_rows(aligned_silver, recomputed, _CHANGE))
    draft = _rewrite_year_partitions(warehouse.silver, silver_snapshot, changes)
    return draft._replace(note={"built_from": get_revision(bronze_snapshot)}), changes


def _read_revised_ids(
    warehouse: Warehouse, old_revision: int | None, new_revision: int
) -> DataFrame | None:
    if old_revision is None or old_revision > new_revision:
        return None
    change_logs = [
        warehouse.revised(revision)
        for revision in range(old_revision + 1, new_revision + 1)
    ]
    if not all(table.exists() for table in change_logs):
        return None
    return warehouse.spark.read.schema(f"{KEY} string").parquet(
        *(table.path for table in change_logs)
    )


def _write_fact_draft(fresh: DataFrame, fact: Table) -> tuple[Marker, DataFrame]:
    """Write a fact draft, comparing checksums by year and launch to shuffle only changed rows."""
    snapshot, fresh = fact.marker(), materialize_as_table(fresh)
    row_hash = xxhash64(*fresh.columns, *map(isnull, fresh.columns))
    checksums = (
        union_all(fact.read(snapshot), fresh)
        .groupBy("launch_year")
        .agg(bit_xor(row_hash))
    )
    changed_years = [
        year for year, checksum_diff in checksums.collect() if checksum_diff
    ]
    affected, _ = snapshot.split(changed_years)
    old, new = (
        df.withColumn(_KEY_HASH, xxhash64(KEY))
        for df in (fact.read(affected), fact.within(fresh, changed_years))
    )
    key_checksums = (
        union_all(old, new)
        .groupBy(_KEY_HASH)
        .agg(bit_xor(row_hash).alias("difference"))
    )
    changed_keys = materialize(key_checksums.where("difference != 0").select(_KEY_HASH))
    old, new = (
        split_by_keys(df, changed_keys, _KEY_HASH)[1].drop(_KEY_HASH)
        for df in (old, new)
    )
    changes = materialize(diff_rows(old, new, _CHANGE))
    return _rewrite_year_partitions(fact, snapshot, changes), changes


def _rewrite_year_partitions(
    table: Table, snapshot: Marker, changes: DataFrame
) -> Marker:
    """Apply `diff_rows` output to the affected year partitions and return the unpublished draft."""
    years = table.partitions_of(changes)
    affected, unaffected = snapshot.split(years)
    changed_ids = size_up(changes.select(KEY))
    unchanged, candidates = table.split_rows(affected, changed_ids.rows, KEY)
    retained = candidates.join(changed_ids.lookup, KEY, "anti")
    added = changes.where(col(_CHANGE) > 0).drop(_CHANGE)
    log.info("rewriting %d launch years of %s", len(years), table.path)
    return table.write(union_all(added, retained), in_place=unchanged, keep=unaffected)


def _get_changed_keys(table_name: str, changes: DataFrame, key: str = KEY) -> DataFrame:
    change_type = when(F.min(_CHANGE) > 0, "added").when(F.max(_CHANGE) < 0, "removed")
    grouped = changes.groupBy(
        lit(table_name).alias("table_name"), col(key).cast("string").alias("row_key")
    )
    return grouped.agg(change_type.otherwise("changed").alias("change_type"))
