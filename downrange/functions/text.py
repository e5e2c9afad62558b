"""String expressions for ids and names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    lower,
    regexp_replace,
    substring_index,
    trim,
    when,
)


def id_as_text(value: Column) -> Column:
    """Cast an id to string, stripping any trailing `.0` left by a floating-point conversion."""
    return regexp_replace(value.cast("string"), r"\.0\z", "")


def id_digits(text: Column) -> Column:
    """Extract the digits of a valid id (1 to 18 digits and an optional `.0`), else null."""
    return when(text.rlike(r"^[0-9]{1,18}(\.0)?\z"), substring_index(text, ".", 1))


def normalize_name(name: Column) -> Column:
    """Normalize case and separators, so that `Heron X` matches `heron-x` but not `Heron X+`.

    Vehicle names are not unique, so use this to find candidates, never as a join key for launches.
    """
    return trim(regexp_replace(lower(name), "[-_ ]+", " "))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return a sorted array of the names whose condition is true."""
    # Unlike array_compact, array_remove keeps the enclosing projection in whole-stage codegen.
    names = (when(conditions[name], name).otherwise("") for name in sorted(conditions))
    return array_remove(array(*names), "")
