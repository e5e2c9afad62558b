"""The vehicle catalog and the status and orbit lookups, downloaded separately from launches.

Vehicles are keyed by configuration id. Names are not unique across ids, and a rocket id identifies
a single flight.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, posexplode

from downrange import schemas
from downrange.functions.documents import cast_variant, json_integer
from downrange.functions.page_names import parse_page_name
from downrange.layers.pages import parse_pages
from downrange.layers.staging import flatten_archived_pages
from downrange.operators.bridge import build_bridge_table
from downrange.operators.dedupe import first_per_key, latest_per_key
from downrange.operators.ordered import with_running_columns

STATUS_LOOKUP = "launch_statuses"
ORBIT_LOOKUP = "orbits"

_LOOKUP_ENTRY = "struct<id: variant, name: string, abbrev: string, description: string>"


def project_configs(landings: DataFrame) -> DataFrame:
    """Extract typed vehicle records from catalog pages, numbered in arrival order.

    Missing fields and fields of the wrong type become null. Records without an id are dropped.
    """
    records = flatten_archived_pages(
        landings,
        {},
        vehicle=lambda record: cast_variant(record, schemas.VEHICLE_RECORD_SCHEMA),
    )
    valid_records = records.where("vehicle.id is not null").withColumns(
        parse_page_name()
    )
    order_by = ["ingest_date", "feed", "page_no", "pos"]
    return with_running_columns(
        valid_records, [], order_by, number="arrival_no"
    ).select("arrival_no", "vehicle.*")


def current_catalog(configs: DataFrame) -> DataFrame:
    """Return each vehicle's last received record in full, with its id as a string `config_id`."""
    latest = latest_per_key(configs, ["id"], "arrival_no")
    return latest.withColumn("config_id", col("id").cast("string"))


def enrich_configs(df: DataFrame, configs: DataFrame, *fields: str) -> DataFrame:
    """Left join catalog fields on string `config_id` without fan-out. Unmatched rows get nulls."""
    return df.join(
        current_catalog(configs).select("config_id", *fields), "config_id", "left"
    )


def family_bridge(configs: DataFrame) -> DataFrame:
    """Build a bridge table with one row per vehicle and family listed in its current record."""
    return build_bridge_table(
        current_catalog(configs), "config_id", "families", "family"
    )


def lookup_entries(lookup_pages: DataFrame) -> DataFrame:
    """Return one row per lookup and integer id, taking all fields from the last listed entry."""
    elements = parse_pages(lookup_pages).select(
        "lookup_name",
        "page_no",
        "source_file",
        posexplode("results").alias("pos", "element"),
    )
    entries = (
        elements.withColumn("entry", cast_variant(col("element"), _LOOKUP_ENTRY))
        .select("lookup_name", "page_no", "source_file", "pos", "entry.*")
        .withColumn("id", json_integer(col("id")))
        .where("id is not null")
    )
    order_by = [desc("page_no"), desc("source_file"), desc("pos")]
    return first_per_key(entries, ["lookup_name", "id"], order_by).select(
        "lookup_name", "id", "name", "abbrev", "description"
    )
