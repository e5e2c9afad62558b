"""Input tables and derived layers for the named queries."""

import logging
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from downrange.jobs.load import get_revision
from downrange.layers.catalog import lookup_entries
from downrange.layers.scope import filter_flown, market_launches
from downrange.layers.silver import silver_launches
from downrange.session import new_workspace
from downrange.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class Dataset:
    """Read-only access to a directory of Parquet tables or a warehouse built by the jobs."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.tables = Warehouse(spark, str(data_dir))

    @cached_property
    def workspace(self) -> Warehouse:
        """A new, empty warehouse in the shared directory for query output."""
        workspace_dir = new_workspace(self.tables.spark)
        log.info("writing to %s", workspace_dir)
        return Warehouse(self.tables.spark, workspace_dir)

    @cached_property
    def landings(self) -> DataFrame:
        """Landed launch pages, with one row per delivery."""
        return self.tables.read("launch_pages")

    @cached_property
    def staged(self) -> DataFrame:
        """Flattened rows staged for loading."""
        return self.tables.read("staged_launches")

    @cached_property
    def bronze(self) -> DataFrame:
        """Bronze launches, with values stored as strings."""
        return self.tables.read("bronze_launches")

    @cached_property
    def details(self) -> DataFrame:
        """Programs, boosters and payloads per launch."""
        return self.tables.read("launch_details")

    @cached_property
    def configs(self) -> DataFrame:
        """Raw vehicle configuration records."""
        return self.tables.read("vehicle_configs")

    @cached_property
    def classes(self) -> DataFrame:
        """Curated vehicle classifications."""
        return self.tables.read("vehicle_classes")

    @cached_property
    def lookups(self) -> DataFrame:
        """Status and orbit lookups, parsed from the raw pages if the table does not exist."""
        lookup_table = self.tables.table("lookups")
        if lookup_table.exists():
            return lookup_table.read()
        return lookup_entries(self.tables.read("lookup_pages"))

    @cached_property
    def launches(self) -> DataFrame:
        """Silver launches, recomputed unless the table matches the current bronze revision."""
        silver = self.tables.silver
        bronze = self.tables.bronze
        if bronze.exists() and silver.note().get("built_from") == get_revision(
            bronze.marker()
        ):
            return silver.read()
        return silver_launches(self.bronze)

    @cached_property
    def market(self) -> DataFrame:
        """Launches in the Earth orbital market."""
        return market_launches(self.launches, self.classes)

    @cached_property
    def flights(self) -> DataFrame:
        """Market launches with a known outcome and a launch time."""
        return filter_flown(self.market)
