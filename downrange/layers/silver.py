"""Silver layer: one typed row per launch. Rows with malformed values are flagged, never dropped."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from downrange.functions.outcomes import is_outcome_known, outcome_of
from downrange.functions.text import id_digits, names_where
from downrange.functions.times import is_coarse, parse_compact_date, parse_instant
from downrange.layers.bronze import get_current_rows
from downrange.schemas import ID_COLUMNS

# Column name -> parser. The vehicle id stays a string to match the curated classification.
_PARSERS = {
    **dict.fromkeys(ID_COLUMNS, lambda column: id_digits(column).cast("bigint")),
    "config_id": id_digits,
    "net": parse_instant,
    "last_updated": parse_instant,
    "ingest_date": parse_compact_date,
}
TYPED_COLUMNS = tuple(_PARSERS)


def cast_silver_columns(df: DataFrame) -> DataFrame:
    """Cast the id and time columns present in `df`, listing failed casts in `cast_errors`."""
    names = [name for name in TYPED_COLUMNS if name in df.columns]
    casts = {name: _PARSERS[name](col(name)) for name in names}
    cast_failed = {
        name: expr(f"_texts.{name} is not null and {name} is null") for name in names
    }
    parsed = df.withColumns({**casts, "_texts": struct(*names)})
    return parsed.withColumn("cast_errors", names_where(cast_failed)).drop("_texts")


def classify_outcome(launches: DataFrame) -> DataFrame:
    """Add `outcome` and `is_outcome_known` so downstream steps do not depend on status ids."""
    status_id = col("status_id")
    return launches.withColumns(
        {
            "outcome": outcome_of(status_id),
            "is_outcome_known": is_outcome_known(status_id),
        }
    )


def to_silver(df: DataFrame) -> DataFrame:
    """Cast flattened rows to the silver types and add the outcome columns."""
    launches = classify_outcome(cast_silver_columns(df))
    return launches.select(*df.columns, "outcome", "is_outcome_known", "cast_errors")


def silver_launches(bronze: DataFrame) -> DataFrame:
    """Convert the latest bronze row for each launch to the silver schema."""
    return to_silver(get_current_rows(bronze))


def apply_precision_filter(
    launches: DataFrame, grain: str, *, include_coarse: bool
) -> DataFrame:
    """Flag launches with dates less precise than `grain` as `is_coarse`, and keep or drop them.

    `include_coarse` is required because a launch with only year precision would otherwise be
    silently counted on January 1.
    """
    if not isinstance(include_coarse, bool):
        raise TypeError("include_coarse must be True or False")
    flagged = launches.withColumn(
        "is_coarse", is_coarse(col("net_precision_name"), grain)
    )
    return flagged if include_coarse else flagged.where("not is_coarse")
