"""Raw pages: validate landings and select the ones to archive.

A landing is one arrival of a downloaded file: `source_file`, `landed_at` and `body`. It is valid
("sound") if the body is a JSON object with a `results` array. The archive keeps the earliest valid
landing for each file name.
"""

from secrets import token_hex

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    format_string,
    get,
    lit,
    raise_error,
    try_parse_json,
    when,
)

from downrange import schemas
from downrange.functions.documents import cast_variant, json_integer
from downrange.functions.page_names import parse_page_name
from downrange.operators.dedupe import first_per_key

# Random sentinel that will not occur in a page body.
_SEAL = token_hex(16)


def parse_pages(landings: DataFrame) -> DataFrame:
    """Parse each `body` using the declared page schema.

    Adds the page's `declared_total`, `next_url`, `results`, `records` (the result count) and
    `defect`: null for a valid body, otherwise `not_json` or `no_results`.
    """
    # Spark's parser stops after the first JSON value. Wrap the body in an array, followed by the
    # sentinel, to detect trailing content.
    wrapped = try_parse_json(concat(lit("["), "body", lit(f',{{"next":"{_SEAL}"}}]')))
    is_json = get("_values", 1)["next"].eqNullSafe(_SEAL)
    page = when(is_json, get("_values", 0))
    page_columns = {
        "declared_total": json_integer(page["count"]),
        "next_url": page["next"],
        "results": page["results"],
        "records": array_size(page["results"]).cast("bigint"),
        "defect": when(~is_json, "not_json").when(
            page["results"].isNull(), "no_results"
        ),
    }
    return (
        landings.withColumn(
            "_values", cast_variant(wrapped, f"array<struct<{schemas.PAGE_SCHEMA}>>")
        )
        .withColumns(page_columns)
        .drop("_values")
    )


def parse_sound_pages(landings: DataFrame) -> DataFrame:
    """Parse pages, raising an error that names a malformed page instead of losing its launches."""
    error_message = format_string("broken page %s: %s", "source_file", "defect")
    results = coalesce("results", raise_error(error_message))
    return parse_pages(landings).withColumn("results", results)


def first_sound_landings(parsed: DataFrame) -> DataFrame:
    """Return the earliest valid parsed landing for each file name.

    Malformed landings sort last and are dropped after deduplication: an earlier filter would be
    pushed down below the parser and make it run twice.
    """
    order_by = [col("defect").isNotNull(), "landed_at"]
    return (
        first_per_key(parsed, ["source_file"], order_by)
        .where("defect is null")
        .drop("defect")
    )


def archived_pages(landings: DataFrame) -> DataFrame:
    """Return each archived page with its run and page number. Select only the columns you need."""
    return first_sound_landings(parse_pages(landings)).withColumns(parse_page_name())
