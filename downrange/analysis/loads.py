"""Load history, merge previews, launch version history and data lineage reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc_nulls_last,
    explode,
    expr,
    lead,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from downrange.functions.outcomes import outcome_flags
from downrange.functions.text import id_as_text, names_where
from downrange.functions.times import parse_instant
from downrange.layers.bronze import get_current_rows, get_latest_rows, to_bronze
from downrange.layers.pages import first_sound_landings, parse_pages
from downrange.layers.scope import market_launches
from downrange.layers.silver import to_silver, cast_silver_columns
from downrange.layers.staging import explode_results, flatten_records, project_results
from downrange.operators.dedupe import first_per_key
from downrange.operators.joins import join_lookup, split_by_keys, union_all
from downrange.operators.ordered import Slices, with_running_columns
from downrange.operators.profiling import sum_or_zero
from downrange.operators.upsert import size_up
from downrange.schemas import FLAT_COLUMNS, ID_COLUMNS, RECORD_PATHS
from downrange.session import materialize


def union_versions(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Union staged and bronze rows as strings, dropping rows with a null launch id."""
    inputs = [to_bronze(df.select(*FLAT_COLUMNS)) for df in (staged, bronze)]
    return inputs[0].union(inputs[1]).where("launch_id is not null")


def load_history(audit: DataFrame) -> DataFrame:
    """Number loads chronologically and add a running total of inserts and a no-op flag."""
    succeeded = col("status") == "success"
    count_columns = ["rows_in_source", "rows_inserted", "rows_updated"]
    numbered = with_running_columns(
        audit.select("run_id", "run_timestamp", "status", *count_columns),
        [],
        ["run_timestamp", "run_id"],
        number="run_no",
        sums={"total_inserted": when(succeeded, col("rows_inserted")).otherwise(0)},
    )
    is_noop = is_noop_load().alias("changed_nothing")
    return numbered.select(
        "run_id", "run_no", "status", *count_columns, "total_inserted", is_noop
    )


def is_noop_load() -> Column:
    """Return whether an audit row records a successful load with no inserts or updates."""
    return expr("status = 'success' and rows_inserted = 0 and rows_updated = 0")


def merge_preview(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Preview the merge action for each staged launch, with the versions and counts behind it."""
    source_stats = (
        staged.where("launch_id is not null")
        .groupBy("launch_id")
        .agg(
            count("*").alias("staged_rows"),
            F.max("last_updated").alias("offered_version"),
        )
    )
    version_counts = bronze.groupBy("launch_id", "last_updated").count()
    outdated_count = when(col("last_updated") < col("offered_version"), col("count"))
    target_stats = (
        join_lookup(version_counts, source_stats, ["launch_id"])
        .groupBy("launch_id")
        .agg(
            F.sum("count").alias("stored_rows"),
            F.max("last_updated").alias("stored_version"),
            F.sum(outdated_count).alias("rows_replaced"),
        )
    )
    action = (
        when(col("stored_rows") == 0, "insert")
        .when(col("rows_replaced") > 0, "update")
        .when(col("offered_version") == col("stored_version"), "same")
        .when(col("offered_version") < col("stored_version"), "stale")
        .otherwise("no_version")
    )
    return (
        source_stats.join(target_stats, "launch_id", "left")
        .fillna(0, ["stored_rows", "rows_replaced"])
        .select(
            "launch_id",
            "staged_rows",
            "stored_rows",
            "offered_version",
            "stored_version",
            "rows_replaced",
            action.alias("action"),
        )
    )


def merge_actions(staged: DataFrame, target: DataFrame) -> DataFrame:
    """Label staged launches `inserted`, `updated` or `ignored`, given the pre-merge `target`."""
    action = col("action")
    outcome = when(action == "insert", "inserted").when(action == "update", "updated")
    preview = merge_preview(staged, target)
    return preview.select("launch_id", outcome.otherwise("ignored").alias("action"))


def version_order_conflicts(versions: DataFrame) -> DataFrame:
    """Find launches whose lexicographically greatest version is not the chronologically latest.

    Malformed values, UTC offsets and fractional seconds can all break the string comparison used
    in the merge condition.
    """
    version_stats = (
        versions.where("last_updated is not null")
        .select("launch_id", "last_updated")
        .distinct()
        .groupBy("launch_id")
        .agg(
            F.max("last_updated").alias("text_winner"),
            F.max(parse_instant(col("last_updated"))).alias("latest_instant"),
            count("*").alias("versions"),
        )
    )
    text_max_ts = parse_instant(col("text_winner"))
    reason = when(text_max_ts.isNull(), "malformed_wins").otherwise("older_wins")
    has_conflict = col("latest_instant").isNotNull() & ~text_max_ts.eqNullSafe(
        col("latest_instant")
    )
    return version_stats.where(has_conflict).withColumn("reason", reason)


def launch_version_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each launch's time and status, without gaps or overlaps."""
    typed = cast_silver_columns(
        versions.select("launch_id", "last_updated", "source_file", "net", "status_id")
    )
    keys, order_by = ["launch_id"], ["last_updated"]
    timeline = first_per_key(
        typed.where("last_updated is not null"),
        keys + order_by,
        ["source_file", "net", "status_id"],
    ).select("launch_id", "last_updated", struct("net", "status_id").alias("state"))
    periods = (
        Slices.cut(timeline, keys, order_by)
        .scan(previous={"before": col("state")})
        .where(~col("state").eqNullSafe(col("before")))
        .scan(number="period_no", following={"valid_to": col("last_updated")})
        .result()
    )
    return periods.selectExpr(
        "launch_id",
        "period_no",
        "state.*",
        "before.status_id as previous_status_id",
        "last_updated as valid_from",
        "valid_to",
    )


def provider_counts_as_of(
    staged: DataFrame, bronze: DataFrame, classes: DataFrame
) -> DataFrame:
    """Compute point-in-time market metrics per provider as of each staged ingest date.

    Instead of replaying all rows for each date, each version gets a validity interval during which
    it was the latest. It contributes a positive delta at the start and a negative delta at the end.
    The broadcast tables and ordered window partitions hold at most one row per ingest date.
    """
    ingest_dates = _number_ingest_dates(staged, bronze)
    versions = union_versions(staged, bronze)
    numbered = versions.join(broadcast(ingest_dates), "ingest_date")
    latest_per_download = get_latest_rows(
        numbered.select(*FLAT_COLUMNS, "since"), within=["since"]
    )
    higher_priority_window = (
        Window.partitionBy("launch_id")
        .orderBy(desc_nulls_last("last_updated"), "source_file", *FLAT_COLUMNS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    validity_intervals = (
        latest_per_download.withColumn(
            "until", F.min("since").over(higher_priority_window)
        )
        .where("until is null or since < until")
        .select("provider_id", "config_id", "orbit_name", "status_id", "since", "until")
    )
    metrics = {
        "launches": lit(1),
        "flown": col("is_outcome_known").cast("int"),
        **outcome_flags("successes", "pending"),
    }
    deltas = (
        market_launches(to_silver(validity_intervals), classes)
        .selectExpr("*", "stack(2, since, 1, until, -1) as (download_no, sign)")
        .where("download_no is not null")
        .groupBy("provider_id", "download_no")
        .agg(
            *(F.sum(col("sign") * value).alias(name) for name, value in metrics.items())
        )
    )
    provider_window = Window.partitionBy("provider_id").orderBy("download_no")
    last_download_no = ingest_dates.agg(
        sum_or_zero(col("is_staged").cast("int"))
    ).scalar()
    valid_through = coalesce(
        lead("download_no").over(provider_window) - 1, last_download_no
    )
    return (
        deltas.withColumns(
            {name: F.sum(name).over(provider_window) for name in metrics}
        )
        .withColumn("holds_until", valid_through)
        .where("launches > 0")
        .withColumn("since", explode(sequence("download_no", "holds_until")))
        .join(broadcast(ingest_dates.where("is_staged")), "since")
        .select(col("ingest_date").alias("as_of"), "provider_id", *metrics)
    )


def trace_lineage(bronze: DataFrame, landings: DataFrame) -> DataFrame:
    """Reconcile each current bronze launch with the raw record in its source page.

    A match means any incorrect value came from the source; a mismatch arose after the download.
    """
    reconciled = with_raw_records(get_current_rows(bronze), landings)
    return reconciled.select("launch_id", "source_file", "verdict", "differing_columns")


def with_raw_records(df: DataFrame, landings: DataFrame) -> DataFrame:
    """Add the closest `raw` record in each row's source page, `differing_columns` and a `verdict`.

    Rows whose page is not archived have no record to compare against and bypass the shuffles.
    """
    fields = [name for name in RECORD_PATHS if name != "launch_id"]
    stored_struct = struct(
        *(
            id_as_text(col(name)).alias(name) if name in ID_COLUMNS else name
            for name in fields
        )
    )
    pages = first_sound_landings(project_results(parse_pages(landings), RECORD_PATHS))
    pages = materialize(pages.select("source_file", "results"))
    records = flatten_records(explode_results(pages), RECORD_PATHS)
    # A page has at most 100 records, which bounds the size of the collected list.
    candidates = records.groupBy("launch_id", "source_file").agg(
        collect_list(struct("pos", *fields)).alias("candidates")
    )

    def diff_record(raw: Column) -> Column:
        def differs(name: str) -> Column:
            value = id_as_text(raw[name]) if name in ID_COLUMNS else raw[name]
            return ~value.eqNullSafe(col("stored")[name])

        mismatches = names_where({name: differs(name) for name in fields})
        return struct(
            size(mismatches), raw.alias("raw"), mismatches.alias("differing_columns")
        )

    archived_files = size_up(pages.select("source_file", lit(True).alias("archived")))
    unmatched_rows, matched_rows = split_by_keys(df, archived_files.rows, "source_file")
    match_status = (
        when(col("archived").isNull(), "page_not_archived")
        .when(col("closest.differing_columns").isNull(), "record_not_found")
        .when(size("closest.differing_columns") == 0, "match")
        .otherwise("differs")
    )
    reconciled = (
        matched_rows.join(candidates, ["launch_id", "source_file"], "left")
        .withColumn("stored", when(col("candidates").isNotNull(), stored_struct))
        .select(
            *df.columns,
            array_min(transform("candidates", diff_record)).alias("closest")
        )
        .transform(join_lookup, archived_files.lookup, ["source_file"], "left")
        .select(
            *df.columns,
            match_status.alias("verdict"),
            "closest.differing_columns",
            "closest.raw"
        )
    )
    return union_all(
        reconciled, unmatched_rows.withColumn("verdict", lit("page_not_archived"))
    )


def _number_ingest_dates(staged: DataFrame, bronze: DataFrame) -> DataFrame:
    """Map each ingest date to `since`, the ordinal of the first staged date on or after it."""
    dates = (
        staged.select("ingest_date", lit(True).alias("is_staged"))
        .union(bronze.select("ingest_date", lit(False)))
        .groupBy("ingest_date")
        .agg(bool_or("is_staged").alias("is_staged"))
    )
    date_window = Window.orderBy("ingest_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = date_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = dates.withColumns(
        {
            "since": count_if("is_staged").over(preceding_window) + 1,
            "downloads": count_if("is_staged").over(full_window),
        }
    )
    return materialize(numbered.where("since <= downloads").drop("downloads"))
