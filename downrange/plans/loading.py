"""Queries that run and audit the ingestion pipeline from landed pages to bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_format, sha2

from downrange.analysis import loads
from downrange.functions.page_names import extract_ingest_date, parse_page_name
from downrange.functions.times import utc_date
from downrange.jobs import ingest, load, repair
from downrange.layers.pages import archived_pages
from downrange.layers.staging import (
    flatten_archived_pages,
    get_latest_records,
    get_record_paths,
)
from downrange.operators.profiling import column_cardinality, row_counts
from downrange.plans.dataset import Dataset
from downrange.schemas import FLAT_COLUMNS, RECORD_PATHS_WITH_BODY
from downrange.session import run_concurrently
from downrange.sources.page_files import write_page_files


def archive_raw_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the landed pages and list the stored pages with a checksum of each body."""
    data = Dataset(spark, data_dir)
    ingest.archive_pages(data.landings, data.workspace.archive)
    return (
        data.workspace.archive.pages()
        .withColumns(parse_page_name())
        .withColumn("body_sha256", sha2("body", 256))
        .select(
            "source_file", *parse_page_name(), "landed_at", "records", "body_sha256"
        )
    )


def flatten_pages_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the archived pages as JSON files and flatten them into the staging table."""
    data = Dataset(spark, data_dir)
    pages_dir = data.workspace.path("page_files")
    staging = data.workspace.table("staged_launches")
    write_page_files(archived_pages(data.landings), pages_dir)
    ingest.flatten_to_staging(spark, pages_dir, staging)
    return staging.read()


def load_staging_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an audited load of the staged rows into a copy of bronze."""
    data = Dataset(spark, data_dir)
    load.bootstrap_bronze(data.bronze, data.workspace)
    load.audited_load(data.tables.locate("staged_launches"), data.workspace)
    return data.workspace.bronze.read()


def backfill_archive_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill bronze from scratch by archiving, flattening and loading the landed pages."""
    data = Dataset(spark, data_dir)
    ingest.backfill(data.tables.locate("launch_pages"), data.workspace)
    return data.workspace.bronze.read()


def catch_up_late_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill on-time pages, then all pages, and return bronze with the second run's actions.

    `action` is `inserted`, `updated`, `ignored` or `not_offered` (absent from late-arriving pages).
    """
    data = Dataset(spark, data_dir)
    warehouse = data.workspace
    landed_on = date_format(utc_date("landed_at"), "yyyyMMdd")
    ingest.backfill(
        data.landings.where(landed_on <= extract_ingest_date("source_file")), warehouse
    )
    bronze_before = warehouse.bronze.read()
    ingest.backfill(data.landings, warehouse)
    actions = loads.merge_actions(warehouse.read("staged_launches"), bronze_before)
    bronze_after = warehouse.bronze.read()
    return bronze_after.join(actions, "launch_id", "left").fillna(
        {"action": "not_offered"}
    )


def reflatten_earth_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Earth launches using only the archive, including each pad's celestial body."""
    data = Dataset(spark, data_dir)
    archive = data.workspace.archive
    table = data.workspace.table("earth_launches")
    ingest.archive_pages(data.landings, archive)
    ingest.reflatten_earth_only(spark, archive.path, table)
    return table.read()


def widen_bronze_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived records into a copy of bronze, evolving its schema to add `celestial_body`."""
    data = Dataset(spark, data_dir)
    records = get_latest_records(data.landings, RECORD_PATHS_WITH_BODY)
    staging = data.workspace.table("staged_launches")
    run_concurrently(
        spark,
        lambda: staging.replace(records.select(*FLAT_COLUMNS, "celestial_body")),
        lambda: load.bootstrap_bronze(data.bronze, data.workspace),
    )
    load.audited_load(staging.path, data.workspace)
    return data.workspace.bronze.read()


def load_launch_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each launch's programs, boosters and payloads from the archive. Null means unknown."""
    data = Dataset(spark, data_dir)
    archive = data.workspace.archive
    table = data.workspace.table("launch_details")
    ingest.archive_pages(data.landings, archive)
    ingest.load_details(spark, archive.path, table)
    return table.read()


def repair_bronze_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of bronze by launch and restore corrupted values from the raw records.

    `verdict` is the result of the launch's lineage check before the repair.
    """
    data = Dataset(spark, data_dir)
    load.bootstrap_bronze(data.bronze, data.workspace)
    lineage_results = repair.repair_bronze(data.landings, data.workspace)
    return repair.with_verdicts(data.workspace.bronze.read(), lineage_results)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and distinct launch IDs in the archive, staging and bronze layers."""
    data = Dataset(spark, data_dir)
    records = flatten_archived_pages(data.landings, get_record_paths("launch_id"))
    layers = {"archive": records, "staging": data.staged, "bronze": data.bronze}
    return row_counts(layers, "launch_id", "layer")


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null and approximate distinct counts for each bronze column in a single scan."""
    return column_cardinality(Dataset(spark, data_dir).bronze)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List audited loads in order, showing bronze growth and flagging no-op loads."""
    return loads.load_history(Dataset(spark, data_dir).tables.read("load_audit"))


def merge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the merge action for each staged launch without writing anything."""
    data = Dataset(spark, data_dir)
    return loads.merge_preview(data.staged, data.bronze)


def version_order_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find launches where lexicographic ordering does not select the latest version."""
    data = Dataset(spark, data_dir)
    return loads.version_order_conflicts(loads.union_versions(data.staged, data.bronze))


def launch_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each launch's schedule and status history with validity intervals (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    history = loads.launch_version_history(
        loads.union_versions(data.staged, data.bronze)
    )
    return data.workspace.save("launch_version_history", history)


def provider_counts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return provider counts as of each download date, to help explain later changes."""
    data = Dataset(spark, data_dir)
    return loads.provider_counts_as_of(data.staged, data.bronze, data.classes)


def trace_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each bronze launch with its raw record to show where errors were introduced."""
    data = Dataset(spark, data_dir)
    return loads.trace_lineage(data.bronze, data.landings)
