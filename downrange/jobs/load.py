"""Load staged rows into bronze and record each run in the audit table.

Loads are idempotent, which the audit table makes verifiable: a replay shows zero inserts and
zero updates.
"""

import logging
import posixpath
import time
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    col,
    collect_set,
    floor,
    isnull,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    to_json,
    when,
)

from downrange import schemas
from downrange.layers.bronze import KEY, VERSION, get_latest_rows, to_bronze
from downrange.operators.joins import join_lookup, split_by_keys, union_all
from downrange.operators.upsert import (
    ACTION,
    SizedFrame,
    classify_changes,
    apply_changes,
    size_up,
    upsert_metrics,
)
from downrange.session import run_concurrently
from downrange.sources.tables import AppendOnlyTable, Marker, Table, read_table
from downrange.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_AUDIT_COUNT_COLUMNS = ("rows_in_source", "rows_inserted", "rows_updated")


class LoadFailed(RuntimeError):
    """A load failed and left bronze unchanged. It is audited under `run_id`; see `__cause__`."""

    def __init__(self, run_id: str, error: Exception):
        super().__init__(f"load {run_id} failed: {error}")
        self.run_id = run_id


def create_tables(warehouse: Warehouse) -> None:
    """Create the bronze and audit tables if they do not exist."""
    warehouse.bronze.create(schemas.BRONZE_SCHEMA)
    warehouse.audit.create(schemas.LOAD_AUDIT_SCHEMA)


def bootstrap_bronze(df: DataFrame, warehouse: Warehouse) -> dict:
    """Initialize a warehouse from an external bronze table, importing its rows as is."""
    if warehouse.bronze.exists():
        raise FileExistsError(f"{warehouse.root} already has a bronze table")
    return warehouse.bronze.replace(to_bronze(df), metrics={"rows": F.count("*")})


def audited_load(
    source: DataFrame | str,
    warehouse: Warehouse,
    *,
    source_name: str = "staged rows",
    version: Column | None = None,
) -> dict:
    """Merge a staging DataFrame or path into bronze, auditing the run on success or failure.

    Returns the run's id and counts, or raises `LoadFailed`.
    """
    run_id = str(uuid.uuid4())
    start_time = time.time()
    create_tables(warehouse)
    try:
        if isinstance(source, str):
            source_name = posixpath.basename(source.rstrip("/"))
            source = read_table(warehouse.spark, source)
        counts = merge_into_bronze(source, warehouse, run_id, version=version)
    except Exception as error:
        counts = {
            **dict.fromkeys(_AUDIT_COUNT_COLUMNS, 0),
            "rows_in_source": _count_if_readable(source),
        }
        append_audit(warehouse, run_id, start_time, source_name, counts, "failed")
        raise LoadFailed(run_id, error) from error
    append_audit(warehouse, run_id, start_time, source_name, counts, "success")
    return {"run_id": run_id, **counts}


def load_by_ingest_date(
    staged: DataFrame, warehouse: Warehouse, source_name: str
) -> Iterator[dict]:
    """Load staged rows one ingest date at a time, oldest first, yielding each load's result."""
    for date in staged.agg(sort_array(collect_set("ingest_date"))).first()[0]:
        batch = staged.where(col("ingest_date") == date)
        yield audited_load(batch, warehouse, source_name=source_name)


def merge_into_bronze(
    source: DataFrame,
    warehouse: Warehouse,
    run_id: str,
    *,
    required: Sequence[str] = (KEY,),
    version: Column | None = None,
) -> dict:
    """Upsert each launch's latest source row and quarantine rows with a null `required` column.

    Versions are compared as strings unless `version` provides another expression. Change detection
    scans only bronze's key and version columns, and only the affected launch-year partitions are
    rewritten. Launches absent from the source are not shuffled. The source is read more than once,
    so it must be deterministic.

    Calling again with the `run_id` of the last merge returns that merge's counts.
    """
    if missing_columns := {KEY, VERSION, "source_file"} - set(source.columns):
        raise ValueError(
            f"cannot merge a source without {', '.join(sorted(missing_columns))}"
        )
    bronze = warehouse.bronze
    incoming = to_bronze(source)
    version = col(VERSION) if version is None else version
    snapshot = bronze.marker()
    metadata = snapshot.note
    if metadata.get("run_id") != run_id:
        existing = bronze.read(snapshot)
        latest = get_latest_rows(
            incoming.dropna(subset=list(required)), version=version
        )
        _, candidates = split_by_keys(existing, incoming, KEY)
        row_count, changes = run_concurrently(
            warehouse.spark,
            lambda: _count_and_reject(incoming, required, warehouse.rejected, run_id),
            lambda: size_up(classify_changes(candidates, latest, KEY, version)),
        )
        metadata = {
            **dict.fromkeys(_AUDIT_COUNT_COLUMNS, 0),
            "rows_in_source": row_count,
            "run_id": run_id,
        }
        draft = _write_changes(bronze, snapshot, existing, changes, version, metadata)
        publish_bronze(warehouse, snapshot, draft, changes.rows)
        metadata = draft.note
    return {name: metadata[name] for name in _AUDIT_COUNT_COLUMNS}


def get_revision(snapshot: Marker) -> int:
    """Return how many times bronze's content has changed since it was created or bootstrapped."""
    return snapshot.note.get("revision", 0)


def publish_bronze(
    warehouse: Warehouse, snapshot: Marker, draft: Marker, changes: DataFrame
) -> None:
    """Publish a draft derived from `snapshot` and record the changed launch ids for the refresh."""
    revision = get_revision(snapshot)
    if (draft.schema, draft.folders) != (snapshot.schema, snapshot.folders):
        revision += 1
        warehouse.revised(revision).append(changes.select(KEY))
    if get_revision(warehouse.bronze.marker()) != get_revision(snapshot):
        raise RuntimeError(f"another writer changed {warehouse.bronze.path}")
    warehouse.bronze.publish(draft._replace(note={**draft.note, "revision": revision}))


def run_metadata_columns(
    run_id: str, start_time: float, end_time: float
) -> dict[str, Column]:
    """Return columns for the run id, start time (whole seconds) and duration (two decimals)."""
    return {
        "run_id": lit(run_id),
        "run_timestamp": timestamp_seconds(floor(lit(start_time))),
        "duration_seconds": bround(lit(max(end_time - start_time, 0.0)), 2),
    }


def append_audit(
    warehouse: Warehouse,
    run_id: str,
    start_time: float,
    source_name: str,
    counts: dict,
    status: str,
) -> None:
    """Append an audit record for a run, using the current time as its end time."""
    columns = {
        **run_metadata_columns(run_id, start_time, time.time()),
        **{name: lit(count).cast("bigint") for name, count in counts.items()},
        "source_file": lit(source_name),
        "status": lit(status),
    }
    audit_row = warehouse.spark.range(1, numPartitions=1).withColumns(columns)
    warehouse.audit.append(audit_row.select(*schemas.LOAD_AUDIT_FIELDS))
    log.info("load %s of %s: %s %s", run_id, source_name, status, counts)


def _count_and_reject(
    df: DataFrame, required: Sequence[str], quarantine: AppendOnlyTable, run_id: str
) -> int:
    reason = coalesce(*(when(isnull(name), f"no_{name}") for name in required))
    row_count, rejected_count = df.agg(F.count("*"), F.count(reason)).first()
    if rejected_count:
        rejected_rows = df.where(reason.isNotNull()).select(
            lit(run_id).alias("run_id"),
            reason.alias("reason"),
            "source_file",
            to_json(struct("*")).alias("row_json"),
        )
        quarantine.append_once(rejected_rows, run_id)
    return row_count


def _write_changes(
    bronze: Table,
    snapshot: Marker,
    existing: DataFrame,
    changes: SizedFrame,
    version: Column,
    metadata: dict,
) -> Marker:
    if changes.is_empty:
        merged_schema = union_all(existing, changes.rows.drop(ACTION)).schema
        return Marker(
            merged_schema.toNullable().jsonValue(), snapshot.folders, metadata
        )
    _, candidates = split_by_keys(existing, changes.rows, KEY)
    outdated = join_lookup(candidates, changes.lookup.select(KEY), [KEY], "semi")
    affected, unaffected = snapshot.split(
        bronze.partitions_of(union_all(outdated, changes.rows))
    )
    unchanged, merge_target = bronze.split_rows(affected, changes.rows, KEY)
    merged = apply_changes(
        merge_target, changes.rows, KEY, version, broadcast=changes.is_small
    )
    return bronze.write(
        merged,
        in_place=unchanged,
        keep=unaffected,
        note=metadata,
        metrics=upsert_metrics(),
    )


def _count_if_readable(source: DataFrame | str) -> int:
    try:
        return 0 if isinstance(source, str) else source.count()
    except Exception:
        log.exception("the source of the failed load cannot be counted either")
        return 0
