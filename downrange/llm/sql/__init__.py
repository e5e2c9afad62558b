"""Brute-force DuckDB SQL reference implementations used to test some of the corpus queries."""

from importlib.resources import files


def get_query_sql(name: str) -> str:
    """Return the named query's SQL, written against the `documents` and `benchmark` views."""
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
