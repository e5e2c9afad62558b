"""Repair bronze rows that were corrupted after download.

A reload cannot fix them: the raw record has the same version as the corrupted row and is skipped.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnull,
    lit,
    mode,
    struct,
    to_json,
    when,
)

from downrange.analysis.loads import with_raw_records
from downrange.jobs.load import publish_bronze
from downrange.layers.bronze import KEY, get_latest_rows
from downrange.operators.dedupe import diff_rows, split_duplicate_candidates
from downrange.operators.joins import split_by_keys, union_all
from downrange.session import materialize_as_table
from downrange.sources.warehouse import Warehouse


def repair_bronze(landings: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate bronze by launch and restore values that differ from the raw record.

    Upstream errors and rows with no archived record are left as is. Rows with a null key,
    duplicates and the originals of repaired rows are quarantined in `set_aside_rows`, with their
    `reason` and number of `copies`. Only the affected launch-year partitions are rewritten.

    Returns the pre-repair `verdict` for each `launch_id`.
    """
    bronze = warehouse.bronze
    snapshot = warehouse.bronze.marker()
    existing = bronze.read(snapshot)
    unique, duplicate_candidates = split_duplicate_candidates(
        existing.where(col(KEY).isNotNull()), KEY
    )
    deduplicated = materialize_as_table(get_latest_rows(duplicate_candidates))
    is_corrupted = col("verdict") == "differs"
    reconciled = with_raw_records(unique.union(deduplicated), landings)
    corrupted_row = when(is_corrupted, struct(*reconciled.columns)).alias("evidence")
    reconciled = materialize_as_table(reconciled.select(KEY, "verdict", corrupted_row))
    corrupted = reconciled.where(is_corrupted).select("evidence.*")

    one_copy = lit(1).cast("bigint").alias("copies")
    rows_by_reason = {
        "no_launch_id": existing.where(isnull(KEY)).select("*", one_copy),
        "surplus": diff_rows(deduplicated, duplicate_candidates, "copies"),
        "repaired": corrupted.select(*existing.columns, one_copy),
    }
    quarantined = materialize_as_table(
        union_all(
            *(
                df.withColumn("reason", lit(reason))
                for reason, df in rows_by_reason.items()
            )
        )
    )
    if years := bronze.partitions_of(
        union_all(quarantined, _restore_raw_values(corrupted))
    ):
        affected, unaffected = snapshot.split(years)
        replaced_ids = deduplicated.select(KEY).union(corrupted.select(KEY))
        unchanged, candidates = bronze.split_rows(affected, replaced_ids, KEY)
        repaired = union_all(
            candidates.dropna(subset=KEY).join(replaced_ids, KEY, "anti"),
            # The row retained for a duplicated launch may be in a partition that is not rewritten.
            bronze.within(deduplicated, years).join(corrupted.select(KEY), KEY, "anti"),
            _restore_raw_values(corrupted),
        ).select(*existing.columns)
        draft = bronze.write(
            repaired,
            in_place=unchanged.dropna(subset=KEY),
            keep=unaffected,
            note=snapshot.note,
        )
        # Derive the batch id from the snapshot so that a retry does not quarantine rows twice.
        batch_id = uuid.uuid5(uuid.NAMESPACE_URL, " ".join(snapshot.folders))
        row_json = to_json(struct(*existing.columns)).alias("row_json")
        records = quarantined.select(KEY, "reason", "copies", row_json)
        warehouse.log("set_aside_rows").append_once(records, str(batch_id))
        publish_bronze(warehouse, snapshot, draft, quarantined.dropna(subset=KEY))
    return reconciled.select(KEY, "verdict")


def with_verdicts(repaired: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add the verdicts returned by `repair_bronze` to the rows of the repaired table.

    Most launches share one verdict, so only the others are joined.
    """
    most_common = lit(verdicts.agg(mode("verdict")).first()[0])
    other_verdicts = verdicts.where(col("verdict") != most_common)
    unmatched, candidates = split_by_keys(repaired, other_verdicts, KEY)
    combined = union_all(unmatched, candidates.join(other_verdicts, KEY, "left"))
    return combined.withColumn("verdict", coalesce("verdict", most_common))


def _restore_raw_values(reconciled: DataFrame) -> DataFrame:
    restored_columns = {
        name: expr(
            f"if(array_contains(differing_columns, '{name}'), raw.{name}, {name})"
        )
        for name in reconciled.schema["raw"].dataType.names
        if name in reconciled.columns
    }
    return reconciled.withColumns(restored_columns)
