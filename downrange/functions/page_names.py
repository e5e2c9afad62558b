"""Format and parse page file names of the form `<feed>_<yyyyMMdd>_page<N>.json`.

A download run is keyed by feed and ingest date. The file name alone determines a page's run, even
if the page arrives days later.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    lit,
    regexp_extract,
    split_part,
    substring_index,
)

RUN_KEY_COLUMNS = ("feed", "ingest_date")


def format_page_name(feed: Column, ingest_date: Column, page_no: Column) -> Column:
    """Build the canonical file name, zero-padding the page number to at least three digits."""
    return format_string("%s_%s_page%03d.json", feed, ingest_date, page_no)


def extract_feed(source_file: Column | str) -> Column:
    """Extract the feed, the first token of the file name."""
    return substring_index(source_file, "_", 1)


def extract_ingest_date(source_file: Column | str) -> Column:
    """Extract the ingest date, the second token of the file name, as a string."""
    return split_part(source_file, lit("_"), lit(2))


def extract_page_no(source_file: Column | str) -> Column:
    """Extract the page number from the end of the file name."""
    return regexp_extract(source_file, r"_page([0-9]+)\.json\z", 1).try_cast("bigint")


def parse_page_name(source_file: Column | str = "source_file") -> dict[str, Column]:
    """Return the feed, ingest date and page number expressions for use with `withColumns`."""
    return {
        "feed": extract_feed(source_file),
        "ingest_date": extract_ingest_date(source_file),
        "page_no": extract_page_no(source_file),
    }
