"""Helpers for idempotent micro-batch processing and for replaying stored rows as a stream."""

import uuid
from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx, pmod, unix_micros, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from downrange.session import WIDE_ROW_SETTINGS, session_settings
from downrange.sources.warehouse import Warehouse


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    job: str,
    handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Build a writer that calls `handler` with each micro-batch and a deterministic UUID.

    Spark commits progress only after the handler returns, so a batch may be retried but is never
    skipped. A retry has the same UUID, which the handler can use as an idempotency key to get
    exactly-once results. A new checkpoint produces new UUIDs.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, str(uuid.uuid5(uuid.UUID(query_id), str(batch_id))))

    writer = stream.writeStream.option(
        "checkpointLocation", warehouse.path(f"checkpoints/{job}")
    )
    return writer.foreachBatch(handle_batch)


def build_snapshot_writer(
    agg_df: DataFrame, warehouse: Warehouse, name: str
) -> DataStreamWriter:
    """Build a writer that overwrites a table with a small streaming aggregate after each batch."""

    def write_snapshot(snapshot_df: DataFrame, _: str) -> None:
        warehouse.table(name).replace(snapshot_df)

    return for_each_batch(agg_df, warehouse, name, write_snapshot).outputMode(
        "complete"
    )


def catch_up(writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def replay(
    rows: DataFrame,
    batch_filters: Sequence[Column],
    inbox: str,
    job: Callable[[DataFrame], DataStreamWriter],
) -> None:
    """Backfill a new stream by replaying stored rows through its streaming job.

    The rows matching each filter are appended to `inbox` in turn. The job stops after each batch
    and restarts from its checkpoint for the next, as it does when it runs on a schedule.
    """
    spark = rows.sparkSession
    for batch_filter in batch_filters:
        rows.where(batch_filter).write.parquet(inbox, mode="append")
        with session_settings(
            spark, WIDE_ROW_SETTINGS if "body" in rows.columns else {}
        ):
            catch_up(job(spark.readStream.schema(rows.schema).parquet(inbox)))


def split_by_hash(rows: DataFrame, count: int) -> list[Column]:
    """Return filters that split the rows evenly into hash buckets, ignoring time and key order."""
    bucket = pmod(xxhash64(*rows.columns), lit(count))
    return [bucket == i for i in range(count)]


def split_by_time(rows: DataFrame, time_col: str, count: int) -> list[Column]:
    """Return filters for consecutive, similarly sized ranges of a non-null timestamp column."""
    micros = unix_micros(time_col)
    quantiles = [i / count for i in range(1, count + 1)]
    bounds = rows.agg(percentile_approx(micros, quantiles)).first()[0] or [0]
    return [
        micros <= bounds[0],
        *(micros.between(low + 1, high) for low, high in pairwise(bounds)),
    ]
