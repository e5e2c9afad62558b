"""Access to tables by name within a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from downrange import schemas
from downrange.functions.times import parse_instant, utc_year
from downrange.session import configure
from downrange.sources import filesystem
from downrange.sources.archive import Archive
from downrange.sources.tables import AppendOnlyTable, Table, read_table, read_wide_rows


class Warehouse:
    """The root directory of the tables that jobs read and write."""

    def __init__(self, spark: SparkSession, root: str):
        if not root.strip():
            raise ValueError("the warehouse location must not be empty")
        self.spark = configure(spark)
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of a table or directory."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: str | None = None) -> Table:
        """Return a table that supports full or per-partition replacement."""
        return Table(self.spark, self.path(name), partition_by)

    def log(self, name: str) -> AppendOnlyTable:
        """Return an append-only table."""
        return AppendOnlyTable(self.spark, self.path(name))

    def launch_table(self, name: str) -> Table:
        """Return a string-typed launch table, partitioned by year as most updates hit recent years."""
        launch_year = utc_year(parse_instant(col("net")))
        return Table(self.spark, self.path(name), "launch_year", launch_year)

    @property
    def archive(self) -> Archive:
        """The raw page archive."""
        return Archive(self.spark, self.path("archive"))

    @property
    def bronze(self) -> Table:
        """The bronze table of ingested launches."""
        return self.launch_table("bronze_launches")

    @property
    def audit(self) -> AppendOnlyTable:
        """The audit log, with one row per load."""
        return self.log("load_audit")

    @property
    def rejected(self) -> AppendOnlyTable:
        """The table of rows rejected during loads."""
        return self.log("rejected_rows")

    def revised(self, revision: int) -> AppendOnlyTable:
        """Return the log of launch ids inserted or updated in a bronze revision."""
        return self.log(f"revised_launches/revision={revision}")

    @property
    def silver(self) -> Table:
        """The silver table of typed launches, partitioned by launch year."""
        return Table(
            self.spark, self.path("silver_launches"), "launch_year", utc_year("net")
        )

    @property
    def fact(self) -> Table:
        """The gold fact table, partitioned by launch year."""
        return self.table("fact_launches", partition_by="launch_year")

    def dimension(self, name: str) -> Table:
        """Return the dimension table `dim_<name>`."""
        return self.table(f"dim_{name}")

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a table with `df` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def locate(self, name: str) -> str:
        """Return a table's job-managed directory if it exists, otherwise `<name>.parquet`."""
        table_dir = self.archive.path if name == "launch_pages" else self.path(name)
        return (
            table_dir
            if filesystem.exists(self.spark, table_dir)
            else self.path(f"{name}.parquet")
        )

    def has(self, name: str) -> bool:
        """Return whether a table's path exists."""
        return filesystem.exists(self.spark, self.locate(name))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        path = self.locate(name)
        if path == self.archive.path:
            return self.archive.landings()
        if name == "launch_pages" and self.has(name):
            return read_wide_rows(self.spark, path, schemas.LANDINGS_SCHEMA)
        return read_table(self.spark, path, schemas.INPUT_TABLES.get(name))
