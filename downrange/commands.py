"""Entry points for jobs and reports, taking paths and settings instead of DataFrames."""

import inspect
from collections.abc import Callable
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from downrange.analysis import market, maturation
from downrange.functions.times import GRAINS, parse_instant
from downrange.jobs import build as build_jobs
from downrange.jobs import curation, ingest
from downrange.jobs import load as load_jobs
from downrange.jobs.refresh import refresh_warehouse
from downrange.jobs.repair import repair_bronze
from downrange.layers import classification
from downrange.plans import named_queries
from downrange.plans.dataset import Dataset
from downrange.session import WIDE_ROW_SETTINGS, session_settings, set_defaults
from downrange.sources import inputs, views
from downrange.sources.archive import Archive
from downrange.sources.page_files import write_page_files
from downrange.sources.sheets import write_worksheet
from downrange.sources.tables import Table, read_table
from downrange.sources.warehouse import Warehouse
from downrange.streaming import ingest as ingest_streams
from downrange.streaming import monitors
from downrange.streaming.batches import catch_up

# Stream name -> (source table, job function, required static tables).
_STREAMS = {
    "pages": ("launch_pages", ingest_streams.resumable_ingest, ()),
    "bronze": ("staged_launches", ingest_streams.incremental_upsert, ()),
    "progress": ("launch_pages", monitors.run_progress, ()),
    "health": ("load_audit", monitors.load_health, ()),
    "scoreboard": (
        "staged_launches",
        monitors.provider_scoreboard,
        ("vehicle_classes",),
    ),
    "alerts": (
        "staged_launches",
        monitors.unclassified_alerts,
        ("vehicle_classes", "vehicle_configs"),
    ),
}


class ChecksFailed(RuntimeError):
    """Raised when at least one data quality check has violations."""


def all_commands() -> dict[str, Callable]:
    """Return this module's command functions, keyed by name."""
    return {
        name: command
        for name, command in globals().items()
        if inspect.isfunction(command)
        and command.__module__ == __name__
        and command is not all_commands
    }


def overview(spark: SparkSession, data: str) -> DataFrame:
    """Compute each provider's yearly market share and reliability from raw pages."""
    report = query(spark, "market_overview_from_pages", data)
    return report.orderBy(desc("launch_year"), desc("share"), "provider_id")


def audit(spark: SparkSession, data: str) -> DataFrame:
    """Report data gaps in the source's latest launch records and catalog."""
    return query(spark, "source_audit_report", data).orderBy(
        "section", desc("n"), "item"
    )


def archive(spark: SparkSession, landings: str, archive: str) -> dict:
    """Archive new pages and quarantine invalid landing files."""
    ingest.validate_paths(spark, landings, archive)
    return ingest.archive_pages(
        inputs.open_landings(spark, landings), Archive(spark, archive)
    )


def unpack(spark: SparkSession, archive: str, output: str) -> dict:
    """Export archived pages as their original JSON files."""
    ingest.validate_paths(spark, archive, output)
    page_archive = Archive(spark, archive)
    if not page_archive.exists():
        raise FileNotFoundError(f"no archive at {archive}")
    return {"pages": write_page_files(page_archive.pages(), output)}


def flatten(
    spark: SparkSession, archive: str, staging: str, with_body: bool = False
) -> dict:
    """Overwrite the staging table from an archive or a directory of JSON page files.

    With --with-body, each row also includes its pad's celestial body.
    """
    ingest.validate_paths(spark, archive, staging)
    return ingest.flatten_to_staging(
        spark, archive, Table(spark, staging), with_body=with_body
    )


def reflatten(spark: SparkSession, archive: str, output: str) -> dict:
    """Rebuild Earth-based launches from the archive, including their celestial body."""
    ingest.validate_paths(spark, archive, output)
    return ingest.reflatten_earth_only(spark, archive, Table(spark, output))


def details(spark: SparkSession, archive: str, output: str) -> dict:
    """Overwrite the table of programs, boosters and payloads from the archive."""
    ingest.validate_paths(spark, archive, output)
    return ingest.load_details(spark, archive, Table(spark, output))


def adopt(spark: SparkSession, source: str, warehouse: str) -> dict:
    """Bootstrap a warehouse from an existing bronze table."""
    return load_jobs.bootstrap_bronze(
        read_table(spark, source), Warehouse(spark, warehouse)
    )


def load(
    spark: SparkSession,
    source: str,
    warehouse: str,
    compare_versions_as: Literal["text", "time"] = "text",
) -> dict:
    """Merge staging data into bronze and audit the run."""
    version = (
        parse_instant(col("last_updated")) if compare_versions_as == "time" else None
    )
    return load_jobs.audited_load(source, Warehouse(spark, warehouse), version=version)


def backfill(
    spark: SparkSession, landings: str, warehouse: str, with_body: bool = False
) -> dict:
    """Archive new pages, then flatten and load every page that is not loaded yet.

    With --with-body, each row includes its pad's celestial body, which the market scope then uses.
    """
    return ingest.backfill(landings, Warehouse(spark, warehouse), with_body=with_body)


def repair(spark: SparkSession, archive: str, warehouse: str) -> dict:
    """Restore corrupted bronze values from their raw records and deduplicate by launch."""
    target = Warehouse(spark, warehouse)
    ingest.validate_paths(spark, archive, target.bronze.path)
    repair_results = repair_bronze(inputs.open_landings(spark, archive), target)
    return dict(repair_results.groupBy("verdict").count().collect())


def lookups(spark: SparkSession, pages: str, warehouse: str) -> dict:
    """Overwrite the status and orbit lookup tables from downloaded pages."""
    lookup_pages = inputs.open_lookup_pages(spark, pages)
    return curation.load_lookups(lookup_pages, Warehouse(spark, warehouse))


def catalog(spark: SparkSession, source: str, warehouse: str) -> dict:
    """Overwrite the raw vehicle records and the current catalog."""
    target = Warehouse(spark, warehouse)
    configs = target.save("vehicle_configs", inputs.open_configs(spark, source))
    return curation.load_catalog(configs, target)


def worksheet(spark: SparkSession, data: str, output: str) -> dict:
    """Export a CSV worksheet for classifying the vehicles of all loaded launches."""
    dataset = Dataset(spark, data)
    write_worksheet(
        classification.seed_worksheet(dataset.launches, dataset.configs), output
    )
    return {"worksheet": output}


def seed(spark: SparkSession, csv: str, warehouse: str) -> dict:
    """Overwrite the vehicle classification from a curated CSV file."""
    return curation.seed_classes(csv, Warehouse(spark, warehouse))


def reviews(
    spark: SparkSession, sheets: str, warehouse: str, data: str | None = None
) -> DataFrame:
    """Validate and apply reviewed worksheets, and report their market impact."""
    dataset = Dataset(spark, data or warehouse)
    target = Warehouse(spark, warehouse)
    curation.load_review_sheets(inputs.open_sheets(spark, sheets), target)
    changes = curation.apply_reviews(
        target.read("class_reviews"), dataset.classes, target
    )
    return classification.market_impact(changes, dataset.launches)


def suggest(spark: SparkSession, warehouse: str, data: str | None = None) -> dict:
    """Write suggested vehicle classes, and report their recall on held-out vehicles."""
    dataset = Dataset(spark, data or warehouse)
    target = Warehouse(spark, warehouse)
    return curation.write_class_suggestions(
        dataset.launches, dataset.configs, dataset.classes, target
    )


def build(spark: SparkSession, warehouse: str, data: str | None = None) -> dict:
    """Rebuild silver, then the gold star schema."""
    dataset = Dataset(spark, data or warehouse)
    target = Warehouse(spark, warehouse)
    uses_target_bronze = data is None and target.bronze.exists()
    revision = (
        load_jobs.get_revision(target.bronze.marker()) if uses_target_bronze else None
    )
    launches = build_jobs.build_silver(dataset.bronze, target, revision)
    fact = build_jobs.build_gold(
        launches, dataset.classes, dataset.configs, dataset.lookups, target
    )
    return {"launches": fact.count()}


def refresh(spark: SparkSession, warehouse: str) -> DataFrame:
    """Refresh the silver, fact and dimension tables, and list the changed keys."""
    dataset = Dataset(spark, warehouse)
    return refresh_warehouse(
        dataset.classes, dataset.configs, dataset.lookups, dataset.tables
    )


def check(spark: SparkSession, warehouse: str, data: str | None = None) -> dict:
    """Run the data quality checks and write the violations; exit with 1 if there are any."""
    dataset = Dataset(spark, data or warehouse)
    target = Warehouse(spark, warehouse)
    summary = build_jobs.run_checks(
        dataset.bronze, dataset.classes, dataset.configs, dataset.lookups, target
    )
    violations = {rule.rule_name: rule.violations for rule in summary.collect()}
    if failed := [
        f"{name} ({count})" for name, count in sorted(violations.items()) if count
    ]:
        raise ChecksFailed(f"failed rules: {', '.join(failed)}")
    return violations


def cadence(
    spark: SparkSession,
    data: str,
    coarse_dates: Literal["include", "exclude"],
    grain: Literal[GRAINS] = "month",
    by: Literal["provider_id", "config_id", "pad_id"] = "provider_id",
    trailing: int = 12,
) -> DataFrame:
    """Count flights per period. You must specify whether to count dates coarser than the grain."""
    flights = Dataset(spark, data).flights
    include_coarse = coarse_dates == "include"
    return market.launch_cadence(
        flights, [by], grain, include_coarse=include_coarse, trailing=trailing
    )


def shares(
    spark: SparkSession,
    data: str,
    coarse_dates: Literal["include", "exclude"],
    of: Literal["flights", "mass", "reuse"] = "flights",
    grain: Literal[GRAINS] = "year",
    by: Literal["provider_id", "config_id", "pad_id"] = "provider_id",
) -> DataFrame:
    """Compute flight share, mass share or reuse rate per period."""
    dataset = Dataset(spark, data)
    include_coarse = coarse_dates == "include"
    if of == "flights":
        return market.market_share(
            dataset.flights, [by], grain, include_coarse=include_coarse
        )
    metric_fn = market.mass_share if of == "mass" else market.reuse_rate
    return metric_fn(
        dataset.flights, dataset.details, [by], grain, include_coarse=include_coarse
    )


def survival(spark: SparkSession, data: str, successes: int = 1) -> DataFrame:
    """Estimate how many flights vehicles need to reach the given number of successes."""
    dataset = Dataset(spark, data)
    cohort = maturation.survival_cohort(
        dataset.launches, dataset.classes, dataset.configs
    )
    return maturation.survival_curve(dataset.flights, cohort, successes).orderBy(
        "duration"
    )


def focus(spark: SparkSession, data: str, config_id: str | None = None) -> DataFrame:
    """Rank one vehicle against all others at each of its flight numbers."""
    return maturation.focus_vs_field(Dataset(spark, data).flights, config_id).orderBy(
        "flight_no"
    )


def query(
    spark: SparkSession, name: Literal[tuple(named_queries())], data: str
) -> DataFrame:
    """Run a named query."""
    return named_queries()[name](spark, data)


def sql(spark: SparkSession, statement: str, data: str) -> DataFrame:
    """Run a Spark SQL query over the stored tables, such as fact_launches, dim_pad or load_audit.

    The stg_launches view exposes the typed launches, whether or not silver has been built.
    """
    dataset = Dataset(spark, data)
    if views.may_reference_table(statement, "stg_launches"):
        build_jobs.register_staging_views(launches=dataset.launches)
    return views.answer(dataset.tables, statement)


def stream(
    spark: SparkSession,
    job: Literal[tuple(_STREAMS)],
    inbox: str,
    warehouse: str,
    data: str | None = None,
    files_per_batch: int = 1000,
    follow: bool = False,
) -> dict:
    """Process files added to a directory since the last run, or run continuously with --follow."""
    # Every micro-batch opens every state partition, so Spark's default of 200 suits few clusters.
    set_defaults(
        spark, {"spark.sql.shuffle.partitions": spark.sparkContext.defaultParallelism}
    )
    source_table, build_writer, static_tables = _STREAMS[job]
    writer = build_writer(
        inputs.open_stream(spark, inbox, source_table, files_per_batch),
        Warehouse(spark, warehouse),
        *map(Warehouse(spark, data or warehouse).read, static_tables),
    )
    with session_settings(
        spark, WIDE_ROW_SETTINGS if source_table == "launch_pages" else {}
    ):
        if follow:
            writer.start().awaitTermination()
        else:
            catch_up(writer)
    return {"stream": job}
