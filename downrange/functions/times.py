"""Launch time expressions. Calendar values are in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
    year,
)

SECONDS_PER_DAY = 86_400

# Launch time precisions, ordered from finest to coarsest.
PRECISIONS = ("Second", "Minute", "Hour", "Day", "Month", "Quarter", "Year")
GRAINS = ("day", "month", "quarter", "year")

_ISO_INSTANT = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)\z"
_COMPACT_DATE = r"^(?!0000)\d{8}\z"


def parse_instant(text: Column) -> Column:
    """Parse a valid ISO 8601 timestamp with seconds and a time zone; otherwise return null.

    A cast alone would also accept bare years and timestamps without a time zone.
    """
    return when(text.rlike(_ISO_INSTANT), text.try_cast("timestamp"))


def parse_compact_date(text: Column) -> Column:
    """Parse a valid yyyyMMdd date; otherwise return null."""
    iso_date = concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return when(text.rlike(_COMPACT_DATE), iso_date.try_cast("date"))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor(unix_seconds(timestamp) / SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))


def utc_year(timestamp: Column | str) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp))


def utc_decade(timestamp: Column | str) -> Column:
    """Return the first year of a timestamp's UTC decade."""
    return (floor(utc_year(timestamp) / 10) * 10).cast("int")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of days from the UTC date of `start` to the UTC date of `end`."""
    return datediff(utc_date(end), utc_date(start)).cast("bigint")


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp to the start date of its day, month, quarter or year."""
    _validate_grain(grain)
    return utc_date(timestamp) if grain == "day" else trunc(utc_date(timestamp), grain)


def period_length(grain: str) -> Column:
    """Return the length of one period as an interval."""
    _validate_grain(grain)
    return expr("interval 3 month" if grain == "quarter" else f"interval 1 {grain}")


def is_coarse(precision: Column, grain: str) -> Column:
    """Return whether a precision is coarser than `grain`. True for null and unknown precisions."""
    _validate_grain(grain)
    allowed_precisions = PRECISIONS[: PRECISIONS.index(grain.capitalize()) + 1]
    return ~coalesce(precision.isin(*allowed_precisions), lit(False))


def _validate_grain(grain: str) -> None:
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {', '.join(GRAINS)}, not {grain!r}")
