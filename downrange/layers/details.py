"""Extract the program, booster and payload arrays from detailed launch records."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform, try_variant_get, when

from downrange.functions.documents import json_scalar
from downrange.layers.staging import (
    flatten_pages,
    deduplicate_records,
    get_record_paths,
)
from downrange.schemas import DETAIL_LISTS


def launch_details(pages: DataFrame) -> DataFrame:
    """Return the detail arrays and source file of each launch's latest record in parsed pages.

    A missing array is null, meaning unknown, and is never backfilled from an older record.
    Elements that are not objects and fields with the wrong JSON type also become null.
    """
    extractors = {
        name: partial(_extract_typed_array, *spec)
        for name, spec in DETAIL_LISTS.items()
    }
    records = flatten_pages(
        pages, get_record_paths("launch_id", "last_updated"), **extractors
    )
    return deduplicate_records(records).select("launch_id", *extractors, "source_file")


def _extract_typed_array(path: str, fields: dict[str, str], record: Column) -> Column:
    def cast_entry(entry: Column) -> Column:
        values = (
            json_scalar(entry[name], data_type).alias(name)
            for name, data_type in fields.items()
        )
        return when(entry.isNotNull(), struct(*values))

    fields_ddl = ", ".join(f"{name}: variant" for name in fields)
    return transform(
        try_variant_get(record, f"$.{path}", f"array<struct<{fields_ddl}>>"), cast_entry
    )
