import duckdb
import pytest

from downrange.llm import queries
from downrange.llm.sql import get_query_sql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "name", ["exact_copies", "benchmark_overlap", "near_copies", "repeated_passages"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(get_query_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
