"""Streaming ingestion jobs: flatten landed pages and upsert staged rows into bronze.

Neither has a watermark, because a page can be redelivered and a launch can be updated at any time.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from downrange.jobs.load import append_audit, create_tables, merge_into_bronze
from downrange.layers.bronze import KEY, VERSION
from downrange.layers.pages import parse_pages
from downrange.layers.staging import flatten_pages
from downrange.schemas import FLAT_COLUMNS
from downrange.session import materialize
from downrange.sources.warehouse import Warehouse
from downrange.streaming.batches import for_each_batch


def resumable_ingest(landings: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Archive pages as they land, and append the records of each new page to `flat_records`.

    The archive tracks processed file names and holds quarantined pages. It is written last, so a
    retried batch still treats its pages as new if their records have not been stored yet.
    """

    def ingest_batch(batch_df: DataFrame, batch_key: str) -> None:
        new_pages = materialize(warehouse.archive.unseen(batch_df))
        records = flatten_pages(parse_pages(new_pages.where("defect is null")))
        warehouse.log("flat_records").append_once(
            records.select(*FLAT_COLUMNS, "pos"), batch_key
        )
        warehouse.archive.store(new_pages)

    return for_each_batch(landings, warehouse, "page_ingest", ingest_batch)


def incremental_upsert(staged: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Merge each batch of staged rows into bronze, with exactly one audit row per batch.

    Rows with a null version are also rejected: once stored they could never be updated, so the
    table would depend on arrival order. A failed batch stops the stream and is not audited until
    it succeeds.
    """
    create_tables(warehouse)

    def upsert_batch(batch_df: DataFrame, batch_key: str) -> None:
        # Only a batch retried after its merge can have an audit row, so others skip the lookup.
        was_merged = warehouse.bronze.note().get("run_id") == batch_key
        if (
            was_merged
            and warehouse.audit.read().where(col("run_id") == batch_key).first()
        ):
            return
        start_time = time.time()
        counts = merge_into_bronze(
            batch_df, warehouse, batch_key, required=(KEY, VERSION)
        )
        append_audit(
            warehouse, batch_key, start_time, "staged stream", counts, "success"
        )

    return for_each_batch(staged, warehouse, "bronze_upsert", upsert_batch)
