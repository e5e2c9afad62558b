"""Queries that replay a stored table through a streaming job and return its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from downrange.plans.dataset import Dataset
from downrange.streaming import batches, ingest, monitors

DELIVERIES = 3


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pages in arrival order and return the flattened records."""
    data = Dataset(spark, data_dir)
    _replay(data, data.landings, ingest.resumable_ingest, in_order_of="landed_at")
    return data.workspace.read("flat_records")


def stream_bronze_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of staged rows into bronze, handling late and duplicate records."""
    data = Dataset(spark, data_dir)
    _replay(data, data.staged, ingest.incremental_upsert)
    return data.workspace.bronze.read()


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running counts of pages, launches and invalid landed pages per download run."""
    data = Dataset(spark, data_dir)
    _replay(data, data.landings, monitors.run_progress)
    return data.workspace.read("run_progress")


def stream_provider_scoreboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track running outcome counts per provider, using only the latest version of each launch."""
    data = Dataset(spark, data_dir)
    _replay(data, data.staged, monitors.provider_scoreboard, data.classes)
    return data.workspace.read("provider_scoreboard")


def stream_unclassified_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each unclassified vehicle in the staged rows."""
    data = Dataset(spark, data_dir)
    _replay(data, data.staged, monitors.unclassified_alerts, data.classes, data.configs)
    return data.workspace.read("unclassified_alerts")


def stream_load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track daily load metrics: failed and no-op loads, rows loaded and the slowest load."""
    data = Dataset(spark, data_dir)
    _replay(data, data.tables.read("load_audit"), monitors.load_health)
    return data.workspace.read("load_health")


def _replay(
    data: Dataset,
    rows: DataFrame,
    job: Callable[..., DataStreamWriter],
    *static_tables: DataFrame,
    in_order_of: str | None = None,
) -> None:
    if in_order_of:
        batch_splits = batches.split_by_time(rows, in_order_of, DELIVERIES)
    else:
        batch_splits = batches.split_by_hash(rows, DELIVERIES)
    warehouse = data.workspace
    batches.replay(
        rows,
        batch_splits,
        warehouse.path("inbox"),
        lambda stream: job(stream, warehouse, *static_tables),
    )
