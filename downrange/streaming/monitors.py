"""Streaming jobs that monitor the pipeline. Late rows always count, so none has a watermark."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    format_string,
    inline,
    lit,
    struct,
    transform,
    unix_micros,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from downrange import schemas
from downrange.analysis.loads import is_noop_load
from downrange.functions.documents import cast_variant
from downrange.functions.outcomes import KNOWN_COUNT_COLUMNS, outcome_flags
from downrange.functions.page_names import RUN_KEY_COLUMNS, parse_page_name
from downrange.functions.times import utc_date
from downrange.layers.bronze import get_latest_rows, to_bronze
from downrange.layers.catalog import enrich_configs
from downrange.layers.pages import parse_pages
from downrange.layers.scope import market_launches
from downrange.layers.silver import to_silver
from downrange.operators.profiling import sum_or_zero
from downrange.operators.upsert import size_up
from downrange.session import materialize
from downrange.sources.warehouse import Warehouse
from downrange.streaming.batches import for_each_batch, build_snapshot_writer


def run_progress(landings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `run_progress`: received counts and the source's declared total per download run.

    Streaming aggregations do not support exact distinct counts, so each landing is exploded into
    entities (the landing, its page and its launches), which are deduplicated via the state store.
    """

    def entity(kind: str, name: Column) -> Column:
        return struct(lit(kind).alias("kind"), name.alias("name"))

    is_valid = col("defect").isNull()
    ids = transform(
        "results", lambda record: cast_variant(record, "struct<id: string>")["id"]
    )
    entities = concat(
        array(
            entity(
                "landing",
                format_string("%s@%d", "source_file", unix_micros("landed_at")),
            ),
            entity("page", when(is_valid, col("source_file"))),
        ),
        coalesce(
            transform(array_distinct(ids), lambda id_: entity("launch", id_)), array()
        ),
    )
    kind = col("kind")
    progress = (
        parse_pages(landings)
        .withColumns(parse_page_name())
        .select(
            *RUN_KEY_COLUMNS, "landed_at", "defect", "declared_total", inline(entities)
        )
        .where("name is not null")
        .dropDuplicates([*RUN_KEY_COLUMNS, "kind", "name"])
        .groupBy(*RUN_KEY_COLUMNS)
        .agg(
            count_if(kind == "landing").alias("landings"),
            count("defect").alias("broken_landings"),
            count_if(kind == "page").alias("pages"),
            count_if(kind == "launch").alias("distinct_ids"),
            F.max(when(is_valid, col("declared_total"))).alias("declared_total"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )
    return build_snapshot_writer(progress, warehouse, "run_progress")


def load_health(audit: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain `load_health`: daily failed and no-op loads, row counts and maximum duration."""
    succeeded = col("status") == "success"
    daily_stats = audit.groupBy(utc_date("run_timestamp").alias("load_date")).agg(
        count("*").alias("loads"),
        count_if(col("status") == "failed").alias("failed_loads"),
        count_if(is_noop_load()).alias("idle_loads"),
        sum_or_zero(when(succeeded, col("rows_inserted"))).alias("rows_inserted"),
        sum_or_zero(when(succeeded, col("rows_updated"))).alias("rows_updated"),
        F.max("duration_seconds").alias("max_duration_seconds"),
    )
    return build_snapshot_writer(daily_stats, warehouse, "load_health")


def unclassified_alerts(
    staged: DataFrame, warehouse: Warehouse, classes: DataFrame, configs: DataFrame
) -> DataStreamWriter:
    """Append to `unclassified_alerts` once per vehicle that has no classification row.

    The state store tracks the reported vehicles, so no batch has to read earlier alerts.
    """
    launches = to_bronze(staged.select("config_id", "launch_id", "source_file"))
    unclassified = launches.where("config_id is not null").join(
        classes, "config_id", "anti"
    )

    def write_alerts(vehicles: DataFrame, batch_key: str) -> None:
        # State is saved only if the batch is computed, so materialize it even if its alerts exist.
        enriched = enrich_configs(
            materialize(vehicles), configs, "id", "name", "leo_capacity"
        )
        alerts = enriched.selectExpr(
            "config_id",
            "id is not null as in_catalog",
            "name as catalog_name",
            "leo_capacity",
            "launch_id",
            "source_file",
        )
        warehouse.log("unclassified_alerts").append_once(alerts, batch_key)

    first_seen = unclassified.dropDuplicates(["config_id"])
    return for_each_batch(first_seen, warehouse, "unclassified_alerts", write_alerts)


def provider_scoreboard(
    staged: DataFrame, warehouse: Warehouse, classes: DataFrame
) -> DataStreamWriter:
    """Maintain `provider_scoreboard`: outcome counts per provider, from each launch's latest row.

    Counts are updated incrementally: for the launches in a batch, the previous rows are subtracted
    and the latest rows are added. The scoreboard is written before the latest rows, so a retried
    batch finds either its own batch key on the scoreboard or the same previous rows. Rebuild the
    scoreboard when the classification changes.
    """
    scoreboard = warehouse.table("provider_scoreboard")
    launch_table = warehouse.launch_table("scoreboard_launches")
    launch_table.create(schemas.BRONZE_SCHEMA)

    def update_scoreboard(batch_df: DataFrame, batch_key: str) -> None:
        marker = launch_table.marker()
        metadata = {"batch": batch_key}
        if marker.note == metadata:
            return
        incoming = size_up(
            get_latest_rows(to_bronze(batch_df.select(*schemas.FLAT_COLUMNS)))
        )
        existing = materialize(
            launch_table.read(marker).join(incoming.lookup, "launch_id", "semi")
        )
        latest = materialize(get_latest_rows(existing.union(incoming.rows)))
        if scoreboard.note() != metadata:
            deltas = _compute_count_deltas(latest, existing, classes)
            if scoreboard.exists():
                deltas = deltas.union(scoreboard.read())
            scoreboard.replace(_sum_deltas_by_provider(deltas), note=metadata)
        affected, unaffected = marker.split(
            launch_table.partitions_of(existing.union(latest))
        )
        unmatched = launch_table.read(affected).join(
            incoming.lookup, "launch_id", "anti"
        )
        launch_table.replace(unmatched.union(latest), keep=unaffected, note=metadata)

    return for_each_batch(staged, warehouse, "provider_scoreboard", update_scoreboard)


def _compute_count_deltas(
    added: DataFrame, removed: DataFrame, classes: DataFrame
) -> DataFrame:
    """Return the signed change in provider counts for each added or removed row."""
    signed = added.withColumn("sign", lit(1)).union(removed.withColumn("sign", lit(-1)))
    flags = {
        "launches": lit(1).cast("bigint"),
        **outcome_flags(*KNOWN_COUNT_COLUMNS, "pending"),
    }
    return market_launches(to_silver(signed), classes).select(
        "provider_id",
        *((flag * col("sign")).alias(name) for name, flag in flags.items())
    )


def _sum_deltas_by_provider(deltas: DataFrame) -> DataFrame:
    totals = (
        F.sum(name).alias(name) for name in deltas.columns if name != "provider_id"
    )
    return deltas.groupBy("provider_id").agg(*totals).where("launches > 0")
