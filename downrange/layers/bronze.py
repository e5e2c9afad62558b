"""Bronze layer: raw launches stored as strings, so that malformed values cannot fail a load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from downrange.functions.text import id_as_text
from downrange.operators.dedupe import latest_per_key, split_duplicate_candidates
from downrange.schemas import ID_COLUMNS

KEY = "launch_id"
VERSION = "last_updated"


def to_bronze(df: DataFrame) -> DataFrame:
    """Cast every column to string, preserving nulls. Numeric ids are formatted as plain digits."""
    casts = {}
    for name, data_type in df.dtypes:
        if name in ID_COLUMNS and data_type in ("float", "double"):
            # DataFrame libraries upcast integer columns that contain nulls to floating point.
            casts[name] = id_as_text(col(name).try_cast("decimal(38, 1)"))
        elif data_type != "string":
            casts[name] = col(name).cast("string")
    return df.withColumns(casts)


def get_latest_rows(
    df: DataFrame, *, within: Sequence[str] = (), version: Column | str = VERSION
) -> DataFrame:
    """Return the row with the highest version per launch, optionally also grouped by `within`.

    Ties are broken by the earliest page, matching sequential loads, and then by the smallest
    values in column order, so the result is independent of physical row order. Rows with a null
    launch id are dropped.
    """
    keys = [KEY, *within]
    value_columns = [name for name in df.columns if name not in (*keys, "source_file")]
    valid_rows = df.where(col(KEY).isNotNull())
    return latest_per_key(valid_rows, keys, version, ["source_file", *value_columns])


def get_current_rows(bronze: DataFrame) -> DataFrame:
    """Deduplicate bronze like `get_latest_rows`, optimized for a table with few duplicate keys."""
    unique, duplicate_candidates = split_duplicate_candidates(
        bronze.where(col(KEY).isNotNull()), KEY
    )
    return unique.union(get_latest_rows(duplicate_candidates))
