"""Column names and types of the tables that the library reads and writes."""


def _to_ddl(fields: dict[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in fields.items())


# Flattened column name -> nested field path in the source launch record.
RECORD_PATHS = {
    "launch_id": "id",
    "name": "name",
    "slug": "slug",
    "net": "net",
    "net_precision_name": "net_precision.name",
    "last_updated": "last_updated",
    "status_id": "status.id",
    "status_name": "status.name",
    "provider_id": "launch_service_provider.id",
    "provider_name": "launch_service_provider.name",
    "config_id": "rocket.configuration.id",
    "config_name": "rocket.configuration.name",
    "mission_id": "mission.id",
    "mission_name": "mission.name",
    "orbit_id": "mission.orbit.id",
    "orbit_name": "mission.orbit.name",
    "pad_id": "pad.id",
    "pad_name": "pad.name",
}
RECORD_PATHS_WITH_BODY = {**RECORD_PATHS, "celestial_body": "pad.celestial_body"}

LINEAGE_COLUMNS = ("source_file", "ingest_date")
FLAT_COLUMNS = (*RECORD_PATHS, *LINEAGE_COLUMNS)
ID_COLUMNS = (
    "status_id",
    "provider_id",
    "config_id",
    "mission_id",
    "orbit_id",
    "pad_id",
)

# Page envelope. Records stay as variants so that one malformed value cannot fail the whole page.
PAGE_SCHEMA = "count variant, next string, results array<variant>"

LANDINGS_SCHEMA = "source_file string, landed_at timestamp, body string"

BRONZE_SCHEMA = _to_ddl(dict.fromkeys(FLAT_COLUMNS, "string"))

STAGED_SCHEMA = _to_ddl(
    {name: "bigint" if name in ID_COLUMNS else "string" for name in FLAT_COLUMNS}
)

# Columns of the load audit table.
LOAD_AUDIT_FIELDS = {
    "run_id": "string",
    "run_timestamp": "timestamp",
    "source_file": "string",
    "rows_in_source": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "duration_seconds": "double",
    "status": "string",
}
LOAD_AUDIT_SCHEMA = _to_ddl(LOAD_AUDIT_FIELDS)

# Array column name -> (field path in the detailed launch record, element fields).
DETAIL_LISTS = {
    "program": ("program", {"id": "bigint", "name": "string"}),
    "launcher_stage": (
        "rocket.launcher_stage",
        {"launcher_id": "bigint", "role": "string", "reused": "boolean"},
    ),
    "payloads": (
        "rocket.payloads",
        {"id": "bigint", "kind": "string", "mass": "double"},
    ),
}
LAUNCH_DETAILS_SCHEMA = _to_ddl(
    {"launch_id": "string"}
    | {
        name: f"array<struct<{_to_ddl(fields)}>>"
        for name, (_, fields) in DETAIL_LISTS.items()
    }
)

# Vehicle record fields retained in the catalog.
CATALOG_FIELDS = {
    "id": "bigint",
    "name": "string",
    "full_name": "string",
    "variant": "string",
    "active": "boolean",
    "is_placeholder": "boolean",
    "reusable": "boolean",
    "leo_capacity": "double",
    "gto_capacity": "double",
    "launch_mass": "double",
    "apogee": "double",
    "maiden_flight": "date",
    "total_launch_count": "bigint",
    "successful_launches": "bigint",
    "failed_launches": "bigint",
}
VEHICLE_RECORD_SCHEMA = _to_ddl(
    {
        **CATALOG_FIELDS,
        "families": "array<struct<id: bigint, name: string>>",
        "description": "string",
    }
)

# Columns of the curated classification and its source worksheets.
CLASSIFICATION_FIELDS = {
    "config_id": "string",
    "config_name": "string",
    "launch_count": "int",
    "leo_capacity": "double",
    "apogee": "double",
    "is_placeholder": "boolean",
    "vehicle_class": "string",
    "notes": "string",
}
CLASSIFICATION_SCHEMA = _to_ddl(CLASSIFICATION_FIELDS)

INPUT_TABLES = {
    "launch_pages": LANDINGS_SCHEMA,
    "staged_launches": STAGED_SCHEMA,
    "bronze_launches": BRONZE_SCHEMA,
    "launch_details": LAUNCH_DETAILS_SCHEMA,
    "vehicle_configs": f"arrival_no bigint, {VEHICLE_RECORD_SCHEMA}",
    "vehicle_classes": CLASSIFICATION_SCHEMA,
    "review_sheets": "sheet_file string, returned_at timestamp, csv_text string",
    "load_audit": LOAD_AUDIT_SCHEMA,
    "lookup_pages": "source_file string, lookup_name string, page_no int, body string",
}
