"""Test data builders and result comparison helpers."""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from downrange import schemas
from downrange.layers.scope import filter_flown
from downrange.layers.silver import silver_launches
from downrange.plans.sql import statement

START = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Keep small data in many partitions, disable auto broadcast joins, and use a non-UTC time zone.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Auckland",
}


def make_arrow_table(rows: list[dict], schema: str) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark, rows: list, schema: str) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Missing dict keys become nulls."""
    columns = StructType.fromDDL(schema).names
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_launch(launch_id, last_updated="2026-01-01T00:00:00Z", **values) -> dict:
    """Build a flattened launch row with default lineage columns."""
    lineage = {
        "source_file": "launches_20260101_page001.json",
        "ingest_date": "20260101",
    }
    return {"launch_id": launch_id, "last_updated": last_updated, **lineage, **values}


def make_bronze_df(spark, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.BRONZE_SCHEMA)


def generate_launches(spark, count: int) -> DataFrame:
    """Generate synthetic launches that compress poorly.

    IDs start at 0. Even IDs launch in 2020 and odd IDs in 2021.
    """
    values = {
        **{
            name: lit(make_launch(None).get(name)).cast("string")
            for name in schemas.FLAT_COLUMNS
        },
        "launch_id": expr("string(id)"),
        "name": expr("sha2(string(id), 512)"),
        "slug": expr("sha2(string(-id), 512)"),
        "net": expr("concat(2020 + id % 2, '-06-01T00:00:00Z')"),
    }
    return spark.range(count).withColumns(values).drop("id")


def make_page_body(*records, **envelope) -> str:
    return json.dumps(
        {"count": len(records), "next": None, "results": records, **envelope}
    )


def make_landing(
    page_no: int, body: str, minute: int = 0, date: str = "20260101"
) -> dict:
    return {
        "source_file": f"launches_{date}_page{page_no:03d}.json",
        "landed_at": START + timedelta(minutes=minute),
        "body": body,
    }


def landings(spark, *rows: dict) -> DataFrame:
    return make_df(spark, list(rows), schemas.LANDINGS_SCHEMA)


def create_flights_df(spark, statuses_by_vehicle: dict[str, list[int]]) -> DataFrame:
    """Create flights on consecutive days from each vehicle's list of status IDs."""
    rows = [
        make_launch(
            f"{config_id}-{day}",
            config_id=config_id,
            status_id=str(status),
            net=f"{START + timedelta(days=day):%Y-%m-%dT%H:%M:%SZ}",
            net_precision_name="Second",
        )
        for config_id, statuses in statuses_by_vehicle.items()
        for day, status in enumerate(statuses)
    ]
    return filter_flown(silver_launches(make_bronze_df(spark, *rows)))


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    table = table.select(columns) if columns else table
    rows = [tuple(map(_normalize_value, row.values())) for row in table.to_pylist()]
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats to nine digits."""
    assert actual.schema.names == expected.schema.names
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            assert actual_row == tuple(map(_approx_if_float, expected_row))
    assert len(actual_rows) == len(expected_rows)


def run_sql(query_name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB reference query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table in schemas.INPUT_TABLES:
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(statement(query_name)).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action on `df`, this is the final AQE plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _sort_key(value) -> tuple:
    return (
        value is not None,
        float(f"{value:.6g}") if isinstance(value, float) else value,
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-12) if isinstance(value, float) else value
    )
