"""Raw archive with one unmodified copy of each page, partitioned by ingest date.

The archive lets incorrect values be traced to the source or the code, and new columns be backfilled
without re-downloading. Pages are stored in Parquet because one file per page would mean a billion
files at 100 TB.
"""

import math
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    count_if,
    create_map,
    lit,
    pmod,
    unix_micros,
    when,
    xxhash64,
)

from downrange import schemas
from downrange.functions.page_names import extract_ingest_date
from downrange.layers.pages import parse_pages
from downrange.operators.dedupe import first_per_key
from downrange.operators.metrics import observe_metrics
from downrange.operators.upsert import size_up
from downrange.sources import filesystem
from downrange.sources.tables import AppendOnlyTable, empty_frame, read_wide_rows

# About 200 MB of JSON.
PAGES_PER_FILE = 2000

_SCHEMA = f"{schemas.LANDINGS_SCHEMA}, records bigint, defect string, shelf string, ingest_date string"
_LANDING_KEY = ["source_file", "landed_at"]


class Archive:
    """Append-only store partitioned by `shelf`: `pages`, or `quarantine` for invalid landings."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        """Return whether the archive contains any data."""
        return bool(filesystem.find(self.spark, self.path, "shelf=*"))

    def landings(self) -> DataFrame:
        """Return all stored landings, including quarantined ones."""
        return self._read().select(*_LANDING_KEY, "body")

    def pages(self) -> DataFrame:
        """Return the valid pages with their `records` count."""
        return self._read().where("shelf = 'pages'").drop("shelf", "defect")

    def quarantine(self) -> DataFrame:
        """Return the quarantined landings with their `defect`."""
        return self._read().where("shelf = 'quarantine'").drop("shelf", "records")

    def unseen(self, landings: DataFrame) -> DataFrame:
        """Return the earliest valid landing of each new page, plus any new invalid landings.

        Stored landings are identified by file name and timestamp and are never parsed. The rest
        are parsed once and shuffled once, into buckets that become each date's output files.
        """
        landings = landings.select(*_LANDING_KEY, "body", lit(False).alias("has_page"))
        landings = landings.withColumn(
            "ingest_date", extract_ingest_date("source_file")
        )
        if self.exists():
            landings = self._not_stored(landings.drop("has_page"))
        name_counts = landings.groupBy("ingest_date", "source_file").count()
        date_stats = (
            name_counts.groupBy("ingest_date")
            .agg(F.sum("count"), F.max("count"))
            .collect()
        )

        # Deduplicate valid pages by file name, and invalid landings by file name and timestamp.
        key_suffix = when(
            col("defect").isNotNull(), unix_micros("landed_at").cast("string")
        )
        dedupe_key = concat_ws("@", "source_file", key_suffix).alias("slot")
        parsed = parse_pages(landings).where("not has_page or defect is not null")
        parsed = parsed.select(
            *_LANDING_KEY, "body", "records", "defect", "ingest_date", dedupe_key
        )
        if any(max_per_name > PAGES_PER_FILE for _, _, max_per_name in date_stats):
            # A skewed file name would overload its bucket without map-side deduplication.
            parsed = first_per_key(parsed, ["slot"], ["landed_at"])
        file_counts = {
            date: math.ceil(count / PAGES_PER_FILE) for date, count, _ in date_stats
        } or {"": 1}
        num_files = create_map(*map(lit, chain(*file_counts.items())))[
            col("ingest_date")
        ]
        bucketed = parsed.withColumn("file", pmod(xxhash64("slot"), num_files))
        bucketed = bucketed.repartition("ingest_date", "file")
        deduplicated = first_per_key(
            bucketed, ["ingest_date", "file", "slot"], ["landed_at"]
        )
        return deduplicated.drop("file", "slot")

    def store(self, new_landings: DataFrame) -> dict:
        """Append the output of `unseen`. After a partial append, the next run adds the rest."""
        is_valid = col("defect").isNull()
        observed, get_metrics = observe_metrics(
            new_landings.withColumn(
                "shelf", when(is_valid, "pages").otherwise("quarantine")
            ),
            pages_archived=count_if(is_valid),
            landings_quarantined=F.count("defect"),
        )
        AppendOnlyTable(self.spark, self.path).append(observed, "shelf", "ingest_date")
        return get_metrics()

    def _not_stored(self, landings: DataFrame) -> DataFrame:
        """Return unarchived landings. `has_page` flags file names with a valid archived page."""
        stored = filter_by_ingest_dates(self._read(), landings)
        pages = stored.where("shelf = 'pages'").select(
            "source_file", lit(True).alias("has_page")
        )
        new_keys = (
            landings.select(*_LANDING_KEY).distinct().join(stored, _LANDING_KEY, "anti")
        )
        sized_keys = size_up(
            new_keys.join(pages, "source_file", "left").fillna({"has_page": False})
        )
        return filter_by_ingest_dates(landings, sized_keys.rows).join(
            sized_keys.lookup, _LANDING_KEY
        )

    def _read(self) -> DataFrame:
        if not self.exists():
            return empty_frame(self.spark, _SCHEMA)
        return read_wide_rows(self.spark, self.path, _SCHEMA)


def filter_by_ingest_dates(pages: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter pages to the ingest dates in `reference_df.source_file`, enabling partition pruning."""
    dates = reference_df.agg(collect_set(extract_ingest_date("source_file"))).first()[0]
    return pages.where(col("ingest_date").isin(dates))
