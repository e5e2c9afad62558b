"""Staging layer: flatten pages of nested records into string columns with lineage."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, posexplode_outer, struct, transform

from downrange.functions.documents import cast_variant, nested_path, text_schema
from downrange.functions.page_names import extract_ingest_date
from downrange.layers.pages import first_sound_landings, parse_pages
from downrange.operators.dedupe import latest_per_key
from downrange.schemas import FLAT_COLUMNS, RECORD_PATHS, RECORD_PATHS_WITH_BODY

Derivation = Callable[[Column], Column]

ARRIVAL_ORDER = ("source_file", "pos")


def get_record_paths(*columns: str) -> dict[str, str]:
    """Map the given flat columns to their nested record paths."""
    return {column: RECORD_PATHS[column] for column in columns}


def project_results(
    pages: DataFrame, paths: Mapping[str, str], **derived: Derivation
) -> DataFrame:
    """Project each record in `results` to the given paths and derived values."""

    def project_record(record: Column) -> Column:
        fields = (
            [cast_variant(record, text_schema(paths.values())).alias("record")]
            if paths
            else []
        )
        return struct(
            *fields, *(derive(record).alias(name) for name, derive in derived.items())
        )

    return pages.withColumn("results", transform("results", project_record))


def explode_results(pages: DataFrame) -> DataFrame:
    """Explode projected records into rows with a zero-based `pos`. Empty pages yield no rows."""
    # With a plain explode, Spark pushes down an inferred size filter and parses each page 3 times.
    exploded = pages.select(
        "source_file", posexplode_outer("results").alias("pos", "element")
    )
    return exploded.where("pos is not null").selectExpr(
        "element.*", "source_file", "bigint(pos)"
    )


def flatten_records(records: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    """Replace the nested `record` struct with one column per path."""
    flat_columns = (
        nested_path(col("record"), *path.split(".")).alias(name)
        for name, path in paths.items()
    )
    return records.select(
        *flat_columns, *(name for name in records.columns if name != "record")
    )


def add_lineage(df: DataFrame) -> DataFrame:
    """Add `ingest_date`, derived from the source file name rather than the system clock."""
    return df.withColumn("ingest_date", extract_ingest_date("source_file"))


def flatten_pages(
    pages: DataFrame, paths: Mapping[str, str] = RECORD_PATHS, **derived: Derivation
) -> DataFrame:
    """Flatten parsed pages to one row per record with lineage and `pos`, without a shuffle."""
    records = explode_results(project_results(pages, paths, **derived))
    return add_lineage(flatten_records(records, paths))


def to_staging_rows(pages: DataFrame, *, with_body: bool = False) -> DataFrame:
    """Flatten pages to the staging columns, appending the pad's `celestial_body` if requested."""
    if with_body:
        return flatten_pages(pages, RECORD_PATHS_WITH_BODY).select(
            *FLAT_COLUMNS, "celestial_body"
        )
    return flatten_pages(pages).select(*FLAT_COLUMNS)


def flatten_archived_pages(
    landings: DataFrame, paths: Mapping[str, str] = RECORD_PATHS, **derived: Derivation
) -> DataFrame:
    """Select the archived pages from `landings` and flatten them as `flatten_pages` does.

    `derived` maps extra column names to functions of the full variant record. Each page body is
    parsed once, and only the requested values are shuffled when selecting the pages.
    """
    pages = first_sound_landings(
        project_results(parse_pages(landings), paths, **derived)
    )
    return add_lineage(flatten_records(explode_results(pages), paths))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the latest record per non-null `launch_id`, breaking ties by earliest arrival."""
    records_with_id = records.where("launch_id is not null")
    return latest_per_key(records_with_id, ["launch_id"], "last_updated", ARRIVAL_ORDER)


def get_latest_records(
    landings: DataFrame, paths: Mapping[str, str] = RECORD_PATHS, **derived: Derivation
) -> DataFrame:
    """Return the latest record for each launch from `flatten_archived_pages`."""
    paths = {**paths, **get_record_paths("launch_id", "last_updated")}
    return deduplicate_records(flatten_archived_pages(landings, paths, **derived))
