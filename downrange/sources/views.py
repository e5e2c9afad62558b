"""SQL queries over warehouse tables, exposed by name as temporary views."""

import re

from pyspark.sql import DataFrame

from downrange.sources.warehouse import Warehouse

TABLES = (
    "bronze_launches",
    "silver_launches",
    "fact_launches",
    *(
        f"dim_{name}"
        for name in ("vehicle", "provider", "pad", "orbit", "status", "date")
    ),
    "launch_details",
    "vehicle_catalog",
    "vehicle_classes",
    "lookups",
    "load_audit",
)


def may_reference_table(statement: str, table_name: str) -> bool:
    """Return whether a statement may reference a table, to avoid listing unused tables' files."""
    return re.search(rf"\b{table_name}\b", statement, re.IGNORECASE) is not None


def answer(warehouse: Warehouse, query: str) -> DataFrame:
    """Run a query with `TABLES` available as temporary views. Write statements are rejected."""
    for table_name in TABLES:
        if may_reference_table(query, table_name) and warehouse.has(table_name):
            warehouse.read(table_name).createOrReplaceTempView(table_name)
    # Only queries parse inside parentheses, so this rejects DDL and DML.
    return warehouse.spark.sql(f"({query.strip().removesuffix(';')}\n)")
