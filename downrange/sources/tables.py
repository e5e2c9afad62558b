"""Parquet tables that failed or interrupted jobs cannot corrupt.

A job cannot overwrite the data it is reading, and partial writes must never be visible. Rows are
therefore written to a new directory and committed by listing it in the table's single marker file.
Data is never deleted or overwritten. Each table supports one writer at a time.
"""

import json
from collections.abc import Collection, Mapping
from datetime import datetime, timezone
from secrets import randbits, token_hex
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from downrange.operators.joins import split_by_keys, union_all
from downrange.operators.metrics import observe_metrics
from downrange.session import (
    IN_PLACE_SETTINGS,
    WIDE_ROW_SETTINGS,
    session_defaults,
    set_defaults,
)
from downrange.sources import filesystem

# Spark ignores these underscore-prefixed names, so reading the table path directly finds no stale rows.
_MARKER, _ROWS = "_current.json", "_rows"
_BATCH = "_batch"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

SMALL_FILE_BYTES = 512 * 2**10


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from a plan."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0).select(lit(None).cast(struct_type).alias("row")).select("row.*")
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a path as a `Table`, or as plain Parquet with an explicit or inferred schema."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"no table at {path}")
    if any(filesystem.exists(spark, f"{path}/{name}") for name in (_MARKER, _ROWS)):
        return Table(spark, path).read()
    return (
        (spark.read.schema(schema) if schema else spark.read).parquet(path).drop(_BATCH)
    )


def read_wide_rows(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet data with large strings, such as page bodies, in small batches."""
    # A scan uses the batch size of the session that created it, so cloning isolates the setting.
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    set_defaults(scan_session, WIDE_ROW_SETTINGS)
    df = (scan_session.read.schema(schema) if schema else scan_session.read).parquet(
        path
    )
    return empty_frame(spark, df.schema).where(lit(False)).union(df)


class Marker(NamedTuple):
    """Snapshot manifest: the table's schema, data directories and commit metadata (`note`)."""

    schema: dict
    folders: list[str]
    note: dict

    def split(self, partitions: Collection[int | None]) -> tuple["Marker", list[str]]:
        """Return a marker for the given integer partition values, and the remaining directories."""
        values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        selected = [
            folder for folder in self.folders if folder.rpartition("=")[2] in values
        ]
        return self._replace(folders=selected), sorted(
            set(self.folders) - set(selected)
        )


class Table:
    """A table that supports full or per-partition replacement.

    `partition_value` derives the `partition_by` column when the rows do not include it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        partition_value: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._derived = (
            {} if partition_value is None else {partition_by: partition_value}
        )

    def exists(self) -> bool:
        """Return whether any write has been published."""
        return filesystem.exists(self.spark, f"{self.path}/{_MARKER}")

    def marker(self) -> Marker:
        """Read the currently published marker."""
        if not self.exists():
            raise FileNotFoundError(f"no table at {self.path}")
        return Marker(
            **json.loads(filesystem.read_text(self.spark, f"{self.path}/{_MARKER}"))
        )

    def note(self) -> dict:
        """Return the last commit's metadata and metrics, or `{}` if the table does not exist."""
        return self.marker().note if self.exists() else {}

    def read(self, marker: Marker | None = None) -> DataFrame:
        """Read the current snapshot, or the one for `marker`. Later writes do not affect it."""
        marker = marker or self.marker()
        schema = StructType.fromJson(marker.schema)
        root = f"{self.path}/{_ROWS}"
        if not marker.folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", root)
        return reader.parquet(*(f"{root}/{name}" for name in marker.folders)).select(
            *schema.names
        )

    def split_rows(
        self, marker: Marker, changes: DataFrame, key: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split a snapshot into rows that can be written `in_place` and rows to shuffle.

        The second DataFrame includes every row whose key is in `changes`. It also includes rows
        from small files, so that rewrites compact them and they do not accumulate.
        """
        df = self.read(marker)
        if not marker.folders:
            return df, df
        in_small_file = col("_metadata.file_size") < SMALL_FILE_BYTES
        unaffected, affected = split_by_keys(df.where(~in_small_file), changes, key)
        return unaffected, affected.union(df.where(in_small_file))

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values in `rows`."""
        values = rows.withColumns(self._derived).select(self.partition_by).distinct()
        return [value for (value,) in values.collect()]

    def within(self, rows: DataFrame, partitions: Collection) -> DataFrame:
        """Filter `rows` to the given partitions."""
        partition_col = self._derived.get(self.partition_by, col(self.partition_by))
        is_selected = partition_col.isin(set(partitions) - {None})
        return rows.where(
            is_selected | partition_col.isNull() if None in partitions else is_selected
        )

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.publish(Marker(StructType.fromDDL(schema).jsonValue(), [], {}))

    def write(
        self,
        rows: DataFrame,
        *,
        in_place: DataFrame | None = None,
        keep: Collection[str] = (),
        note: Mapping | None = None,
        metrics: Mapping[str, Column] | None = None,
    ) -> Marker:
        """Write a new directory and return an unpublished marker listing it and those in `keep`.

        `rows` are shuffled by partition. `in_place` holds additional rows that need no shuffle
        because they are scanned directly from a table with the same partitioning.

        `metrics` are aggregates observed during the write and added to the marker's `note`. They
        may reference underscore-prefixed helper columns, which are not stored.
        """
        combined = rows if in_place is None else union_all(rows, in_place)
        helper_cols = [name for name in combined.columns if name.startswith("_")]
        schema = combined.drop(*helper_cols).schema.toNullable().jsonValue()
        if self.partition_by:
            rows = rows.withColumns(self._derived).hint("rebalance", self.partition_by)
        if in_place is not None:
            rows = union_all(rows, in_place.withColumns(self._derived))
        rows, get_metrics = observe_metrics(rows, **(metrics or {}))
        root = f"{self.path}/{_ROWS}"
        folders = [f"write={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{token_hex(8)}"]
        codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
        writer = rows.drop(*helper_cols).write.option("compression", codec)
        with session_defaults(
            self.spark, {} if in_place is None else IN_PLACE_SETTINGS
        ):
            writer.parquet(f"{root}/{folders[0]}", partitionBy=self.partition_by)
        if self.partition_by:
            folders = filesystem.find(
                self.spark, root, f"{folders[0]}/{self.partition_by}=*"
            )
        return Marker(
            schema, sorted([*keep, *folders]), {**(note or {}), **get_metrics()}
        )

    def publish(self, marker: Marker) -> None:
        """Atomically commit `marker` as the table's current snapshot."""
        filesystem.write_text(
            self.spark, f"{self.path}/{_MARKER}", json.dumps(marker._asdict())
        )

    def replace(self, rows: DataFrame, **options) -> dict:
        """Write and publish `rows`, and return the commit metadata."""
        marker = self.write(rows, **options)
        self.publish(marker)
        return marker.note


class AppendOnlyTable:
    """A plain append-only Parquet table, written with either `append` or `append_once`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether the table exists."""
        return filesystem.exists(self.spark, self.path)

    def create(self, schema: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self.append(empty_frame(self.spark, schema))

    def append(self, rows: DataFrame, *partition_by: str) -> None:
        """Append rows. Each file appears atomically, but an interrupted job may commit only some."""
        # Reusing an attempt id would also commit files left behind by a killed run.
        writer = rows.write.option("mapreduce.job.application.attempt.id", randbits(31))
        writer.parquet(self.path, mode="append", partitionBy=list(partition_by) or None)

    def append_once(self, rows: DataFrame, batch_id: str) -> None:
        """Append a batch atomically, skipping it if `batch_id` is already committed."""
        batch_dir = f"{self.path}/{_BATCH}={batch_id}"
        temp_dir = f"{self.path}/_draft-{token_hex(8)}"
        if not filesystem.exists(self.spark, batch_dir):
            rows.write.parquet(temp_dir)
            filesystem.rename(self.spark, temp_dir, batch_dir)

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all rows. If `schema` is given, a table with no data files is read as empty."""
        return read_table(self.spark, self.path, schema)
