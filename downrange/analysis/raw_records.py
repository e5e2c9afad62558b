"""Profiling of raw source records, before any casting or cleaning.

Functions that take landings read the records from the archived pages among them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    posexplode_outer,
    when,
)

from downrange.analysis.vehicles import capacity_profile
from downrange.functions.documents import (
    is_missing,
    json_subtree,
    json_type,
    member_nulls,
    member_types,
    unescape_numbers,
    escape_numbers,
)
from downrange.functions.outcomes import is_outcome_known
from downrange.functions.page_names import extract_feed
from downrange.layers.silver import cast_silver_columns
from downrange.layers.staging import (
    ARRIVAL_ORDER,
    flatten_archived_pages,
    get_latest_records,
    get_record_paths,
)
from downrange.operators.joins import union_all
from downrange.operators.ordered import with_running_columns
from downrange.operators.profiling import filter_null
from downrange.operators.ranking import top_k_rows
from downrange.operators.summaries import with_totals
from downrange.session import materialize


def record_null_profile(landings: DataFrame) -> DataFrame:
    """Count null or absent values for each top-level key found in any record."""
    return _count_null_fields(flatten_archived_pages(landings, {}, nulls=member_nulls))


def record_field_types(landings: DataFrame) -> DataFrame:
    """Return the record count and first and last ingest dates per top-level key and JSON type."""
    field_types = flatten_archived_pages(
        _with_escaped_numbers(landings), {}, types=member_types
    ).select("ingest_date", explode("types").alias("field", "variant_type"))
    return (
        field_types.groupBy("field", "variant_type", "ingest_date")
        .count()
        .groupBy("field", json_type(col("variant_type")).alias("json_type"))
        .agg(
            F.sum("count").alias("records"),
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
        )
    )


def rocket_subtrees(landings: DataFrame) -> DataFrame:
    """Extract each record's full `rocket` field as JSON, with its launch, rocket and config ids."""
    paths = {**get_record_paths("launch_id", "config_id"), "rocket_id": "rocket.id"}
    records = flatten_archived_pages(
        _with_escaped_numbers(landings),
        paths,
        rocket_json=lambda record: json_subtree(record, "rocket"),
    )
    column_names = ("launch_id", "rocket_id", "config_id", "rocket_json")
    unescaped_columns = (
        unescape_numbers(col(name)).alias(name) for name in column_names
    )
    return records.select(*ARRIVAL_ORDER, *unescaped_columns)


def mission_coverage(landings: DataFrame) -> DataFrame:
    """Count records per run with no mission, with a mission but no orbit, and with an orbit."""
    records = flatten_archived_pages(landings, {}, gap=_mission_gap)
    return records.groupBy(
        extract_feed("source_file").alias("feed"), "ingest_date"
    ).agg(
        count("*").alias("records"),
        count_if(col("gap") == "no_mission").alias("no_mission"),
        count_if(col("gap") == "no_orbit").alias("mission_without_orbit"),
        count_if(col("gap").isNull()).alias("with_orbit"),
    )


def orbit_frequency(landings: DataFrame) -> DataFrame:
    """Rank orbit names by descending launch count, using the latest record for each launch."""
    records = get_latest_records(
        landings, get_record_paths("orbit_name"), gap=_mission_gap
    )
    counts = (
        records.where("gap is null")
        .groupBy("orbit_name")
        .agg(count("*").alias("launches"))
    )
    sort_keys = [-col("launches"), col("orbit_name").isNull(), "orbit_name"]
    return with_running_columns(counts, [], sort_keys, number="place")


def launches_without_attempt_count(landings: DataFrame) -> DataFrame:
    """Return launches whose latest record has no orbital attempt count."""
    paths = {
        **get_record_paths("name", "orbit_name"),
        "attempts": "orbital_launch_attempt_count",
    }
    output_columns = ["launch_id", "name", "orbit_name"]
    return filter_null(get_latest_records(landings, paths), "attempts", output_columns)


def first_records(landings: DataFrame, n: int) -> DataFrame:
    """Return the first `n` records in arrival order."""
    paths = get_record_paths("launch_id", "name", "net")
    records = flatten_archived_pages(landings, paths).select(*ARRIVAL_ORDER, *paths)
    return top_k_rows(records, ARRIVAL_ORDER, n, "row_no")


def recent_sample(launches: DataFrame, n: int) -> DataFrame:
    """Return the `n` most recently flown of the typed launches, ranked latest first in `place`."""
    flights = launches.where(
        is_outcome_known(col("status_id")) & col("net").isNotNull()
    )
    return top_k_rows(flights, [desc("net"), "launch_id"], n, "place")


def recent_launches(landings: DataFrame, n: int) -> DataFrame:
    """Apply `recent_sample` to the latest records, keeping each one's source page and position."""
    launches = cast_silver_columns(
        get_latest_records(landings, get_record_paths("name", "net", "status_id"))
    )
    return recent_sample(launches, n).select(
        "launch_id", "place", "name", "net", "status_id", *ARRIVAL_ORDER
    )


def source_audit_report(
    landings: DataFrame, configs: DataFrame, sample_size: int
) -> DataFrame:
    """Profile null fields, mission gaps and orbits of recent launches, plus catalog capacities.

    Each row reports `n` out of `total` for one `item` of a `section`. Only pages containing a
    sampled record are re-parsed in full.
    """
    # Small enough to broadcast: at most `sample_size` rows.
    sample_keys = broadcast(
        materialize(recent_launches(landings, sample_size).select(*ARRIVAL_ORDER))
    )
    records = flatten_archived_pages(
        landings.join(sample_keys, "source_file", "semi"),
        get_record_paths("orbit_name"),
        nulls=member_nulls,
        gap=_mission_gap,
    )
    sample = with_totals(
        records.join(sample_keys, list(ARRIVAL_ORDER), "semi"), total=count("*")
    )
    gap_counts = sample.agg(
        count("*").alias("total"),
        *(count_if(col("gap") == gap).alias(gap) for gap in ("no_mission", "no_orbit")),
    )
    capacity_counts = capacity_profile(configs).select(
        col("fetched").alias("total"),
        *(col(f"capacity_{kind}").alias(kind) for kind in ("null", "zero", "positive")),
    )
    sections = {
        "null_field": _count_null_fields(sample).withColumnsRenamed(
            {"field": "item", "null_count": "n"}
        ),
        "mission_gap": gap_counts.unpivot("total", None, "item", "n"),
        "orbit": sample.where("gap is null")
        .groupBy(col("orbit_name").alias("item"), "total")
        .agg(count("*").alias("n")),
        "leo_capacity": capacity_counts.unpivot("total", None, "item", "n"),
    }
    return union_all(
        *(
            section_df.select(lit(name).alias("section"), "item", "n", "total")
            for name, section_df in sections.items()
        )
    )


def _with_escaped_numbers(landings: DataFrame) -> DataFrame:
    return landings.withColumn("body", escape_numbers(col("body")))


def _mission_gap(record: Column) -> Column:
    gap_type = when(is_missing(record, "mission"), "no_mission").otherwise("no_orbit")
    return when(is_missing(record, "mission.orbit"), gap_type)


def _count_null_fields(records: DataFrame) -> DataFrame:
    # Count each record once in the total: at its first key, or at a null key if it has none.
    exploded = records.select(
        posexplode_outer("nulls").alias("key_no", "field", "is_null")
    )
    field_counts = exploded.groupBy("field").agg(
        count_if(coalesce("key_no", lit(0)) == 0).alias("opens"),
        count("*").alias("present"),
        count_if(~col("is_null")).alias("filled"),
    )
    return (
        with_totals(field_counts, total=F.sum("opens"))
        .where("field is not null")
        .selectExpr(
            "field",
            "total - filled as null_count",
            "total - present as absent_count",
            "total",
        )
    )
