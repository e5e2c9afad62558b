"""Curated vehicle classification: generate review worksheets and apply the completed sheets.

Classes are assigned manually because the catalog is unreliable: capacity is often null, and zero
may mean "not entered".
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    desc,
    exists,
    get,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    substr,
    transform,
    when,
)

from downrange.layers.catalog import enrich_configs
from downrange.layers.scope import VEHICLE_CLASSES, eligible_launches
from downrange.operators.dedupe import first_per_key
from downrange.schemas import CLASSIFICATION_FIELDS

# Spark's CSV reader cannot be used on sheets: it rewrites line breaks inside quotes, parses "NaN"
# as a number, and lets one unclosed quote consume all subsequent records.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?>{_QUOTED}(?=,|\r?\n|\z)|(?:[^,\r\n]++|\r(?!\n))*+)"
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# Declared data type -> regex that its values must match.
_WELL_FORMED = {
    "int": r"^[+-]?\d+\z",
    "double": r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z",
    "boolean": r"^(?i)(true|false)\z",
}


def launches_per_config(staged: DataFrame) -> DataFrame:
    """Count rows per vehicle id and name, excluding rows where either is null."""
    group_keys = ["config_id", "config_name"]
    valid_rows = staged.where("config_id is not null and config_name is not null")
    return valid_rows.groupBy(*group_keys).agg(count("*").alias("launch_count"))


def seed_worksheet(staged: DataFrame, configs: DataFrame) -> DataFrame:
    """List vehicles that have launches, with catalog attributes and a blank class and notes."""
    counts = launches_per_config(staged).withColumn(
        "config_id", col("config_id").cast("string")
    )
    blank_columns = {"vehicle_class": lit(""), "notes": lit("")}
    enriched = enrich_configs(
        counts, configs, "leo_capacity", "apogee", "is_placeholder"
    )
    return enriched.withColumns(blank_columns)


def parse_review_sheets(sheets: DataFrame) -> DataFrame:
    """Parse each `csv_text` into typed records, skipping the header. `defect` flags invalid ones.

    `record_no` is the record's 1-based position in its sheet, and `record_text` is its raw text.
    """
    raw_records = regexp_extract_all("csv_text", lit(_RECORD))
    raw_fields = regexp_extract_all(
        concat("record_text", lit(",")), lit(f"({_FIELD}),")
    )
    records = (
        sheets.select(
            "sheet_file",
            "returned_at",
            posexplode(raw_records).alias("record_no", "record_text"),
        )
        .where("record_no > 0 and record_text != ''")
        .withColumn("written", raw_fields)
        .withColumn("fields", transform("written", _unquote))
    )
    text = {
        name: get("fields", index) for index, name in enumerate(CLASSIFICATION_FIELDS)
    }
    parsed = {
        name: _parse(text[name], data_type)
        for name, data_type in CLASSIFICATION_FIELDS.items()
    }
    checks = {
        "unclosed_quote": exists(
            "written", lambda field: field.rlike(rf'^(?!{_QUOTED}\z)"')
        ),
        "wrong_field_count": size("fields") != len(CLASSIFICATION_FIELDS),
        "no_config_id": text["config_id"].isNull(),
        "class_not_accepted": ~coalesce(text["vehicle_class"], lit("")).isin(
            *VEHICLE_CLASSES
        ),
        **{
            f"malformed_{name}": text[name].isNotNull() & parsed[name].isNull()
            for name, data_type in CLASSIFICATION_FIELDS.items()
            if data_type in _WELL_FORMED
        },
    }
    first_defect = coalesce(
        *(when(condition, defect) for defect, condition in checks.items())
    )
    return records.withColumns({**parsed, "defect": first_defect}).drop(
        "written", "fields"
    )


def class_changes(reviews: DataFrame, classes: DataFrame) -> DataFrame:
    """Deduplicate valid review records by vehicle and return those that change its class.

    The latest sheet wins, and conflicts within it resolve to the class that sorts first. Adds
    `old_class` and `action`: `insert` for a vehicle with no existing row, otherwise `update`.
    """
    order_by = [
        desc("returned_at"),
        desc("sheet_file"),
        "vehicle_class",
        desc("record_no"),
    ]
    latest_reviews = first_per_key(reviews, ["config_id"], order_by)
    existing = classes.select(
        "config_id",
        col("vehicle_class").alias("old_class"),
        lit("update").alias("action"),
    )
    return (
        latest_reviews.join(existing, "config_id", "left")
        .where(~col("vehicle_class").eqNullSafe(col("old_class")))
        .fillna({"action": "insert"})
    )


def apply_class_changes(classes: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the changed records into the classification by `config_id`."""
    unchanged = classes.join(changes, "config_id", "anti")
    return unchanged.unionByName(changes.select(*CLASSIFICATION_FIELDS))


def market_impact(changes: DataFrame, launches: DataFrame) -> DataFrame:
    """Count the launches each class change moves into (positive) or out of (negative) the market."""
    eligible_counts = eligible_launches(launches).groupBy("config_id").count()
    sign = (
        when(col("vehicle_class") == "orbital", 1)
        .when(col("old_class") == "orbital", -1)
        .otherwise(0)
    )
    return changes.join(eligible_counts, "config_id", "left").select(
        "config_id",
        "old_class",
        col("vehicle_class").alias("new_class"),
        "sheet_file",
        "action",
        (sign * coalesce("count", lit(0))).alias("market_change"),
    )


def _unquote(field: Column) -> Column:
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )


def _parse(text: Column, data_type: str) -> Column:
    if data_type not in _WELL_FORMED:
        return text
    value = when(text.rlike(_WELL_FORMED[data_type]), text.try_cast(data_type))
    return when(F.abs(value) < math.inf, value) if data_type == "double" else value
