"""DuckDB SQL reference implementations of the named queries, used to verify results in tests.

The SQL favors clarity over scalability. A `{{name}}` placeholder expands to the contents of
`name.sql` as a subquery.
"""

import re
from importlib.resources import files


def has_statement(name: str) -> bool:
    """Return whether the query has a SQL reference implementation."""
    return (files(__name__) / f"{name}.sql").is_file()


def statement(name: str) -> str:
    """Load the query's SQL and expand it into a self-contained SELECT over the input tables."""
    template = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
