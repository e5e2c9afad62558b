"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from downrange.operators.dedupe import first_per_key, split_duplicate_candidates
from downrange.operators.metrics import observe_metrics
from downrange.session import materialize_as_table, session_settings

MAX_LOOKUP_BYTES = 64 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_GROUPS_PER_TASK = 64


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def row_key() -> Column:
    """Build a document join key (id and text hash) that tolerates null and duplicate ids."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def total_text_bytes(docs: DataFrame, per_row: int = 0) -> int:
    """Return the total UTF-8 size of all texts, plus `per_row` bytes of overhead per row."""
    return (
        docs.agg(F.sum(octet_length(text_or_empty()).cast("long") + per_row)).first()[0]
        or 0
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_group(df: DataFrame, column: str, count: int) -> GroupedData:
    """Group by an id column, spreading its `count` similar-sized groups evenly over partitions."""
    num_partitions = max(
        min(get_shuffle_partitions(df), count), count // _GROUPS_PER_TASK
    )
    keyed_df = df.withColumn(column, col(column).cast("int"))
    return keyed_df.repartitionById(num_partitions, column).groupBy(column)


def stored(df: DataFrame) -> DataFrame:
    """Materialize `df` to shared storage and let Spark clean up its upstream shuffle files."""
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_as_table(df)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `df` with `stored` and also return the metrics observed during the write."""
    observed_df, get_metrics = observe_metrics(df, **metrics)
    return stored(observed_df), get_metrics()


def materialize_lookup(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Materialize the lookup side of a join with texts, measuring its size during the write.

    A lookup of at most `MAX_LOOKUP_BYTES` is broadcast to avoid shuffling the texts. With a larger
    one, the join shuffles them once.
    """
    lookup_df, metrics = materialize_with_metrics(df, size=F.sum(row_bytes))
    return (
        broadcast(lookup_df)
        if (metrics["size"] or 0) <= MAX_LOOKUP_BYTES
        else lookup_df
    )


def with_struct_fields(df: DataFrame, result: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing existing columns with the same names."""
    return unpack(df.select(struct("*").alias("row"), result.alias("result")))


def unpack(df: DataFrame) -> DataFrame:
    """Flatten the `row` and `result` structs; `result` takes precedence on name conflicts."""
    result_cols = {name.lower() for name in df.schema["result"].dataType.names}
    row_cols = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in row_cols), "result.*")


def select_rows_by_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `row_key` in the `key` column of `keys`.

    Only rows with duplicate ids can share a key. These are deduplicated within each task before
    the shuffle, using their other columns as a tiebreaker.
    """
    lookup_df = materialize_lookup(keys.select("key"), row_bytes=lit(48))
    unique_df, candidates_df = (
        df.select(row_key().alias("key"), struct("*").alias("row"))
        for df in split_duplicate_candidates(docs, "doc_id")
    )
    deduped_df = first_per_key(
        candidates_df, ["key"], [col("row").dropFields("text").cast("string")]
    )
    return (
        unique_df.union(deduped_df).join(lookup_df, "key", "left_semi").select("row.*")
    )
