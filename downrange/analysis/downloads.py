"""Completeness checks for download runs.

The source uses offset pagination over changing data, so a run can skip launches and still show
plausible row counts. These reports detect gaps that row counts alone would miss.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    explode_outer,
    grouping,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    octet_length,
    sequence,
    stack,
    when,
)

from downrange.functions.page_names import (
    RUN_KEY_COLUMNS,
    parse_page_name,
    format_page_name,
)
from downrange.layers.pages import archived_pages, first_sound_landings, parse_pages
from downrange.layers.staging import project_results, get_record_paths
from downrange.operators.joins import join_lookup, union_all
from downrange.operators.profiling import sum_or_zero
from downrange.session import materialize

_PAGES_PER_BLOCK = 10_000


def page_manifest(landings: DataFrame) -> DataFrame:
    """Roll up archived page and record counts by page, run and overall, with declared totals."""
    pages = archived_pages(landings).select(
        *RUN_KEY_COLUMNS, "page_no", "records", "declared_total"
    )
    # A rollup of empty input has no grand total row, so add a placeholder that is not counted.
    placeholder_row = landings.sparkSession.range(1, numPartitions=1).select()
    row_level = (
        when(grouping("page_no") == 0, "page")
        .when(grouping("ingest_date") == 0, "run")
        .otherwise("all")
    )
    return (
        union_all(pages, placeholder_row)
        .groupingSets(
            [[*RUN_KEY_COLUMNS, "page_no"], RUN_KEY_COLUMNS, []],
            *RUN_KEY_COLUMNS,
            "page_no",
        )
        .agg(
            row_level.alias("row_level"),
            count("records").alias("pages"),
            sum_or_zero("records").alias("records"),
            when(row_level != "all", F.max("declared_total")).alias("declared_total"),
        )
        .where("pages > 0 or row_level = 'all'")
        .select(
            "row_level",
            *RUN_KEY_COLUMNS,
            "page_no",
            "pages",
            "records",
            "declared_total",
        )
    )


def run_completeness(landings: DataFrame) -> DataFrame:
    """Check each run for missing pages or launches, a changed declared total, and truncation."""
    pages = _parse_archived_pages(landings, "launch_id")
    run_stats = pages.groupBy(*RUN_KEY_COLUMNS).agg(
        F.sum("records").alias("records"),
        F.min("declared_total").alias("declared_min"),
        F.max("declared_total").alias("declared_max"),
        (F.max("page_no") - count("page_no")).alias("missing_pages"),
        max_by(col("next_url").isNull(), "page_no").alias("reached_end"),
    )
    launch_counts = (
        pages.select(
            *RUN_KEY_COLUMNS, explode_outer("results.record.id").alias("launch_id")
        )
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(count_distinct("launch_id").alias("distinct_ids"))
    )
    shortfall = col("declared_max") - col("distinct_ids")
    is_stable = col("declared_min") == col("declared_max")
    is_complete = (
        col("reached_end") & (col("missing_pages") == 0) & (shortfall == 0) & is_stable
    )
    return run_stats.join(launch_counts, list(RUN_KEY_COLUMNS)).select(
        *RUN_KEY_COLUMNS,
        "records",
        "distinct_ids",
        "declared_min",
        "declared_max",
        shortfall.alias("shortfall"),
        "missing_pages",
        "reached_end",
        coalesce(is_complete, lit(False)).alias("is_complete"),
    )


def pages_to_refetch(landings: DataFrame) -> DataFrame:
    """List each run's missing pages with their target file names and resume URLs."""
    valid_landed_at = when(col("defect").isNull(), col("landed_at"))
    landed_pages = materialize(
        parse_pages(landings)
        .withColumns(parse_page_name())
        .groupBy(*RUN_KEY_COLUMNS, "page_no")
        .agg(
            (count(valid_landed_at) > 0).alias("archived"),
            min_by("next_url", valid_landed_at).alias("next_url"),
        )
    )
    archived_no = when(col("archived"), col("page_no"))
    run_bounds = landed_pages.groupBy(*RUN_KEY_COLUMNS).agg(
        coalesce(F.max(archived_no), lit(0)).alias("highest"),
        coalesce(
            max_by(archived_no + col("next_url").isNotNull().cast("int"), archived_no),
            lit(1),
        ).alias("last_due"),
    )
    # A single run may be huge, so repartition blocks of page numbers before exploding them.
    block_starts = sequence(lit(1), "last_due", lit(_PAGES_PER_BLOCK))
    block_end = least("last_due", col("block") + _PAGES_PER_BLOCK - 1)
    expected_pages = (
        run_bounds.withColumn("block", explode(block_starts))
        .repartition(
            landings.sparkSession.sparkContext.defaultParallelism,
            *RUN_KEY_COLUMNS,
            "block",
        )
        .select(
            *RUN_KEY_COLUMNS,
            "highest",
            explode(sequence("block", block_end)).alias("page_no"),
        )
    )
    page_keys = [*RUN_KEY_COLUMNS, "page_no"]
    resume_urls = landed_pages.selectExpr(
        *RUN_KEY_COLUMNS, "page_no + 1 as page_no", "next_url as resume_url"
    )
    reason = when(col("page_no") > col("highest"), "unfinished").otherwise("gap")
    return (
        expected_pages.join(landed_pages, page_keys, "left")
        .where("archived is not true")
        .join(resume_urls, page_keys, "left")
        .select(
            format_page_name(*map(col, page_keys)).alias("source_file"),
            *page_keys,
            reason.alias("reason"),
            "resume_url",
            col("archived").isNotNull().alias("landed_broken"),
        )
    )


def quarantined_landings(landings: DataFrame) -> DataFrame:
    """List invalid landed files with their defect and when a valid copy first landed, if ever."""
    size_bytes = octet_length("body").cast("bigint").alias("bytes")
    parsed = materialize(
        parse_pages(landings).select("source_file", "landed_at", "defect", size_bytes)
    )
    invalid_pages = parsed.where("defect is not null").distinct()
    valid_pages = first_sound_landings(parsed).selectExpr(
        "source_file", "landed_at as archived_at"
    )
    return join_lookup(invalid_pages, valid_pages, ["source_file"], "left")


def run_to_run_changes(landings: DataFrame) -> DataFrame:
    """Classify launch changes between consecutive runs: added, returned, revised, skipped or gone.

    A missing launch that reappears in a later run was skipped by pagination rather than deleted.
    Each window partition has at most one row per ingest date.
    """
    pages = _parse_archived_pages(landings, "launch_id", "last_updated")
    feed_window = Window.partitionBy("feed").orderBy("ingest_date")
    runs = (
        pages.select(*RUN_KEY_COLUMNS)
        .distinct()
        .withColumns(
            {
                "run_before": lag("ingest_date").over(feed_window),
                "run_after": lead("ingest_date").over(feed_window),
            }
        )
    )
    launch_window = Window.partitionBy("feed", "launch_id").orderBy("ingest_date")
    launch_snapshots = (
        pages.select(*RUN_KEY_COLUMNS, inline("results.record"))
        .where("id is not null")
        .groupBy(*RUN_KEY_COLUMNS, col("id").alias("launch_id"))
        .agg(F.max("last_updated").alias("version"))
        .withColumns(
            {
                "held_before": lag("ingest_date").over(launch_window),
                "held_after": lead("ingest_date").over(launch_window),
                "version_before": lag("version").over(launch_window),
            }
        )
    )
    # Each row can emit a change for its own run, and one for the next run if that lacks the launch.
    current_change = (
        when(col("run_before").isNull(), None)
        .when(col("held_before").isNull(), "added")
        .when(col("held_before") != col("run_before"), "returned")
        .when(~col("version").eqNullSafe(col("version_before")), "revised")
    )
    next_change = (
        when(col("run_after").isNull(), None)
        .when(col("held_after").isNull(), "gone")
        .when(col("held_after") != col("run_after"), "skipped")
    )
    changes = stack(lit(2), "ingest_date", current_change, "run_after", next_change)
    return (
        join_lookup(launch_snapshots, runs, RUN_KEY_COLUMNS)
        .select("feed", "launch_id", changes.alias("changed_on", "change_type"))
        .where("change_type is not null")
        .selectExpr("feed", "changed_on as ingest_date", "launch_id", "change_type")
    )


def _parse_archived_pages(landings: DataFrame, *columns: str) -> DataFrame:
    """Parse and materialize archived pages, projecting records to the given flat columns."""
    pages = first_sound_landings(
        project_results(parse_pages(landings), get_record_paths(*columns))
    )
    return materialize(pages.drop("body")).withColumns(parse_page_name())
