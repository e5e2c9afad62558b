"""Queries that build the silver and gold layers and check their data quality."""

from pyspark.sql import DataFrame, SparkSession

from downrange.analysis import coverage, quality
from downrange.jobs import build, curation, ingest, load, refresh
from downrange.layers import catalog, gold, scope
from downrange.plans.dataset import Dataset
from downrange.plans.source import SAMPLE_SIZE
from downrange.session import materialize, run_concurrently
from downrange.sources import views

LAUNCHES_PER_STATUS = """
    WITH statuses AS (
        SELECT status_id, outcome, is_outcome_known, count(*) AS launches
        FROM stg_launches
        GROUP BY ALL
    )
    SELECT status_id, name AS status_name, outcome, is_outcome_known, launches
    FROM statuses
    LEFT JOIN stg_lookups ON lookup_name = 'launch_statuses' AND id = status_id
"""

# Pre-aggregate the fact table by vehicle and provider so high-volume pads do not skew the joins.
LAUNCHES_PER_PAD = """
    WITH cells AS (
        SELECT pad_id, config_id, provider_id, count(*) AS launches,
            count_if(in_scope) AS market_launches,
            min(launch_date) AS first_date, max(launch_date) AS last_date
        FROM fact_launches
        WHERE is_outcome_known
        GROUP BY ALL
    ),
    classed AS (
        SELECT cells.*, vehicle_class FROM cells LEFT JOIN vehicle_classes USING (config_id)
    ),
    pads AS (
        SELECT pad_id, vehicle_class, sum(launches) AS launches,
            sum(market_launches) AS market_launches, count(DISTINCT config_id) AS vehicles,
            min(first_date) AS first_date, max(last_date) AS last_date
        FROM classed
        GROUP BY ALL
    ),
    providers AS (
        SELECT pad_id, vehicle_class, provider_id, sum(launches) AS launches
        FROM classed
        WHERE provider_id IS NOT NULL
        GROUP BY ALL
    ),
    leaders AS (
        SELECT pad_id, vehicle_class,
            max_by(provider_id, struct(launches, -provider_id)) AS top_provider_id
        FROM providers
        GROUP BY ALL
    )
    SELECT pads.pad_id, pads.vehicle_class, dim_pad.name AS pad_name, pads.launches,
        market_launches, vehicles, first_date, last_date,
        top_provider_id, dim_provider.name AS top_provider_name,
        (SELECT max(run_timestamp) FROM load_audit WHERE status = 'success') AS loaded_at
    FROM pads
    LEFT JOIN leaders
        ON leaders.pad_id <=> pads.pad_id AND leaders.vehicle_class <=> pads.vehicle_class
    LEFT JOIN dim_pad ON dim_pad.pad_id = pads.pad_id
    LEFT JOIN dim_provider ON dim_provider.provider_id = top_provider_id
"""


def load_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statuses and orbits from the downloaded lookup pages."""
    data = Dataset(spark, data_dir)
    curation.load_lookups(data.tables.read("lookup_pages"), data.workspace)
    return data.workspace.read("lookups")


def silver_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one typed row per launch, labeling its outcome and any malformed values."""
    data = Dataset(spark, data_dir)
    return build.build_silver(data.bronze, data.workspace)


def market_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each launch is in the Earth orbital market, with the reason."""
    data = Dataset(spark, data_dir)
    return scope.market_scope(data.launches, data.classes).select(
        "launch_id", "config_id", "vehicle_class", "in_scope", "scope_reason"
    )


def earth_market_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load launches with their pad's celestial body, assign scope and flag class conflicts."""
    data = Dataset(spark, data_dir)
    ingest.backfill(data.landings, data.workspace, with_body=True)
    scoped = scope.market_scope(
        Dataset(spark, data.workspace.root).launches, data.classes
    )
    return scope.with_class_conflicts(
        scoped.select(
            "launch_id",
            "config_id",
            "celestial_body",
            "vehicle_class",
            "in_scope",
            "scope_reason",
        )
    )


def gold_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver, then the star schema, and return its fact table."""
    data = Dataset(spark, data_dir)
    launches = build.build_silver(data.bronze, data.workspace)
    return build.build_gold(
        launches, data.classes, data.configs, data.lookups, data.workspace
    )


def gold_vehicle_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vehicle dimension, including unflown and uncatalogued vehicles."""
    data = Dataset(spark, data_dir)
    vehicles = gold.vehicle_dimension(data.launches, data.configs, data.classes)
    return data.workspace.save("dim_vehicle", vehicles)


def gold_named_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the provider, pad, orbit and status dimensions, with one current name per ID."""
    data = Dataset(spark, data_dir)
    dimensions = materialize(gold.named_dimensions(data.launches, data.lookups))
    build.write_dimensions(build.split_named_dimensions(dimensions), data.workspace)
    return dimensions


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table, load the staged rows and overwrite only the changed year partitions."""
    data = Dataset(spark, data_dir)
    warehouse = data.workspace
    initial_fact = gold.launch_fact(data.launches, data.classes)
    run_concurrently(
        spark,
        lambda: warehouse.fact.replace(initial_fact),
        lambda: load.bootstrap_bronze(data.bronze, warehouse),
    )
    load.audited_load(data.tables.locate("staged_launches"), warehouse)
    return refresh.refresh_fact(warehouse.bronze.read(), data.classes, warehouse)


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver and gold, load the staged rows and return the keys changed by the refresh."""
    data = Dataset(spark, data_dir)
    warehouse = data.workspace
    reference_tables = (data.classes, data.configs, data.lookups)
    load.bootstrap_bronze(data.bronze, warehouse)
    revision = load.get_revision(warehouse.bronze.marker())
    launches = build.build_silver(warehouse.bronze.read(), warehouse, revision)
    build.build_gold(launches, *reference_tables, warehouse)
    load.audited_load(data.tables.locate("staged_launches"), warehouse)
    return refresh.refresh_warehouse(*reference_tables, warehouse)


def config_family_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table between vehicles and their families."""
    data = Dataset(spark, data_dir)
    return data.workspace.save(
        "bridge_vehicle_family", catalog.family_bridge(data.configs)
    )


def launch_program_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bridge table between loaded launches and their programs."""
    data = Dataset(spark, data_dir)
    bridge = gold.program_bridge(data.details, data.bronze)
    return data.workspace.save("bridge_launch_program", bridge)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the data quality checks, write the failing rows and count violations per rule."""
    data = Dataset(spark, data_dir)
    return build.run_checks(
        data.bronze, data.classes, data.configs, data.lookups, data.workspace
    )


def precision_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches per day, month, quarter and year, with and without the precision filter."""
    return coverage.precision_counts(Dataset(spark, data_dir).launches)


def sample_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare null rates in the 100 most recent launches with those in the full history."""
    return coverage.recent_sample_bias(Dataset(spark, data_dir).launches, SAMPLE_SIZE)


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 5% sample of launches, stratified by decade."""
    return coverage.audit_sample(Dataset(spark, data_dir).launches, one_in=20)


def missing_orbit_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches with a missing mission or orbit per decade."""
    return coverage.missing_by_decade(Dataset(spark, data_dir).launches)


def missing_orbit_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each provider's missing orbit rate with other providers in the same decade."""
    return coverage.missing_by_provider(Dataset(spark, data_dir).launches)


def malformed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List bronze values that cannot be cast to silver types, with affected launch counts."""
    return quality.malformed_values(Dataset(spark, data_dir).bronze)


def gold_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension, with every day from the first launch to the last."""
    data = Dataset(spark, data_dir)
    return data.workspace.save("dim_date", gold.date_dimension(data.launches))


def status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches by status and mapped outcome, using SQL over the staging views."""
    data = Dataset(spark, data_dir)
    build.register_staging_views(launches=data.launches, lookups=data.lookups)
    return spark.sql(LAUNCHES_PER_STATUS)


def warehouse_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize launches by pad and vehicle class, using SQL over the stored warehouse tables."""
    data = Dataset(spark, data_dir)
    warehouse = data.workspace
    launches, *_ = run_concurrently(
        spark,
        lambda: build.build_silver(data.bronze, warehouse),
        lambda: warehouse.table("vehicle_classes").replace(data.classes),
        lambda: warehouse.audit.append(data.tables.read("load_audit")),
    )
    build.build_gold(launches, data.classes, data.configs, data.lookups, warehouse)
    return views.answer(warehouse, LAUNCHES_PER_PAD)
