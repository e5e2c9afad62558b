"""Ingest raw pages into staging. Each step is a separate job and can be rerun independently."""

import logging
from collections.abc import Callable
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from downrange.jobs.load import audited_load
from downrange.layers.details import launch_details
from downrange.layers.pages import parse_sound_pages
from downrange.layers.staging import flatten_pages, deduplicate_records, to_staging_rows
from downrange.operators.metrics import observe_metrics
from downrange.operators.upsert import size_up
from downrange.schemas import DETAIL_LISTS, FLAT_COLUMNS, RECORD_PATHS_WITH_BODY
from downrange.sources import filesystem
from downrange.sources.archive import Archive, filter_by_ingest_dates
from downrange.sources.inputs import open_landings
from downrange.sources.page_files import scan_pages
from downrange.sources.tables import Table
from downrange.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def archive_pages(landings: DataFrame, archive: Archive) -> dict:
    """Archive new pages and quarantine new malformed landings."""
    report = archive.store(archive.unseen(landings))
    log.info("archive %s: %s", archive.path, report)
    return report


def flatten_to_staging(
    spark: SparkSession, folder: str, staging: Table, *, with_body: bool = False
) -> dict:
    """Overwrite the staging table with records from an archive or a folder of JSON page files.

    `with_body` adds each pad's celestial body. A malformed page fails the job and leaves the
    previous staging data in place.
    """
    return _write_staging(*_read_pages(spark, folder), staging, with_body)


def reflatten_earth_only(spark: SparkSession, folder: str, table: Table) -> dict:
    """Rebuild launches from raw pages with each pad's celestial body, keeping only Earth launches.

    A full rebuild is needed because a merge would skip rows whose version has not changed. Records
    are deduplicated before filtering, so a stale Earth record never replaces the latest version.
    """
    pages, count_files = _read_pages(spark, folder)
    records = flatten_pages(pages, RECORD_PATHS_WITH_BODY)
    celestial_body = col("celestial_body")
    launches, get_metrics = observe_metrics(
        deduplicate_records(records).select(*FLAT_COLUMNS, celestial_body),
        from_earth=count_if(celestial_body == "Earth"),
        from_another_body=count_if(celestial_body != "Earth"),
        from_an_unknown_body=count_if(celestial_body.isNull()),
    )
    _replace(table, launches.where(celestial_body == "Earth"), count_files)
    report = get_metrics()
    log.info("launches in %s: %s", table.path, report)
    return report


def load_details(spark: SparkSession, folder: str, table: Table) -> dict:
    """Overwrite the table with each launch's programs, boosters and payloads from raw pages.

    Returns, for each array column, the number of launches where it is null, empty or non-empty.
    """
    pages, count_files = _read_pages(spark, folder)
    size_conditions = {"unknown": "is null", "empty": "= 0", "filled": "> 0"}
    count_exprs = {
        f"{name}_{state}": count_if(expr(f"array_size({name}) {condition}"))
        for name in DETAIL_LISTS
        for state, condition in size_conditions.items()
    }
    details, get_metrics = observe_metrics(launch_details(pages), **count_exprs)
    _replace(table, details, count_files)
    report = get_metrics()
    log.info("details in %s: %s", table.path, report)
    return report


def backfill(
    landings: DataFrame | str, warehouse: Warehouse, *, with_body: bool = False
) -> dict:
    """Archive the landings, then flatten and load every archived page that is not loaded yet.

    There is no cutoff on the date in a page's name, because pages may arrive days late. A page is
    recorded in `loaded_pages` only after its merge succeeds, so after an interrupted run it is
    reprocessed, never skipped. On completion, staging contains only this run's rows.
    """
    spark = warehouse.spark
    archive = warehouse.archive
    staging = warehouse.table("staged_launches")
    if isinstance(landings, str):
        validate_paths(
            spark, landings, archive.path, staging.path, warehouse.bronze.path
        )
        landings = open_landings(spark, landings)
    report = archive_pages(landings, archive)

    pages = archive.pages()
    load_log = warehouse.log("loaded_pages")
    page_keys = pages.select("source_file", "ingest_date")
    if load_log.exists():
        pending = size_up(
            page_keys.join(load_log.read(page_keys.schema), page_keys.columns, "anti")
        )
        page_keys = pending.rows
        pages = filter_by_ingest_dates(pages, page_keys).join(
            pending.lookup, "source_file", "semi"
        )
    report |= _write_staging(
        parse_sound_pages(pages), page_keys.count, staging, with_body
    )
    report |= audited_load(staging.path, warehouse)
    load_log.append(page_keys.hint("rebalance"))
    return report


def validate_paths(spark: SparkSession, source: str, *outputs: str) -> None:
    """Reject empty paths, a missing source and overlapping paths before anything is written."""
    if not all(path and path.strip() for path in (source, *outputs)):
        raise ValueError("locations must not be empty")
    if not filesystem.exists(spark, source):
        raise FileNotFoundError(f"no input at {source}")
    folders = [
        filesystem.qualify_path(spark, path).rstrip("/") + "/"
        for path in (source, *outputs)
    ]
    for parent, child in permutations(folders, 2):
        if child.startswith(parent):
            raise ValueError(f"{child} must not lie in {parent}")


def _write_staging(
    pages: DataFrame, count_files: Callable[[], int], staging: Table, with_body: bool
) -> dict:
    file_count = _replace(
        staging, to_staging_rows(pages, with_body=with_body), count_files
    )
    counts = staging.read().agg(
        count("*").alias("rows"), count_distinct("launch_id").alias("distinct_launches")
    )
    report = {"files": file_count, **counts.first().asDict()}
    log.info("staging %s: %s", staging.path, report)
    return report


def _replace(table: Table, rows: DataFrame, count_files: Callable[[], int]) -> int:
    """Overwrite the table with `rows`, unless `count_files` raises on a malformed page."""
    draft = table.write(rows)
    file_count = count_files()
    table.publish(draft)
    return file_count


def _read_pages(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the parsed pages of an archive or page folder, and a function that counts them."""
    archive = Archive(spark, folder)
    if not archive.exists():
        return scan_pages(spark, folder)
    pages = archive.pages()
    return parse_sound_pages(pages), pages.count
