"""Queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query takes a Spark session and the folder. It returns digests instead of texts and token ids,
so that two runs can be compared without storing another copy of the corpus.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from downrange.llm.decontamination import find_contamination
from downrange.llm.exact_dedup import find_exact_duplicates
from downrange.llm.frames import text_or_empty
from downrange.llm.jaccard_join import find_near_duplicates
from downrange.llm.language_id import identify_languages, train_language_model
from downrange.llm.packing import pack_documents
from downrange.llm.sharding import assign_shards
from downrange.llm.substring_dedup import remove_repeats
from downrange.llm.token_counts import count_tokens, read_vocabulary
from downrange.session import configure, set_defaults
from downrange.sources.tables import read_wide_rows


def configure_text_batching(spark: SparkSession) -> SparkSession:
    """Limit Arrow batches to about one block of text, unless the session already sets a limit.

    The JVM and Python each hold several copies of a batch, and larger batches bring no benefit.
    """
    set_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(4_000_000)})
    return configure(spark)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet` with batch sizes tuned for long texts."""
    return read_wide_rows(configure_text_batching(spark), f"{folder}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in `tokenizer_dir`, defaulting to `$TOKENIZER_DIR`."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and add a checksum to each piece."""
    tokenizer_path = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(docs, tokenizer_path, end_id=1, capacity=2048, by_word=True)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_training_pieces(read_table(spark, folder, "documents")).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with 20% `held_out` from training to measure accuracy."""
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    model = train_language_model(docs.where(~is_held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, marking the largest id as kept."""
    docs = read_table(spark, folder, "documents")
    digest = sha2(text_or_empty(), 256).alias("text_sha256")
    duplicate_groups = find_exact_duplicates(docs.select("doc_id", "text", digest))
    return duplicate_groups.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    contamination_df = find_contamination(
        docs, read_table(spark, folder, "benchmark"), window=10
    )
    item_ids = array_compact(col("matches.item_id").cast("array<string>"))
    distinct_item_ids = sort_array(array_distinct(item_ids))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(distinct_item_ids).cast("long").alias("n_items"),
        sha2(array_join(distinct_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard similarity >= 0.8, 5-word shingles)."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), width=5, percent=80
    )


def hilbert_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 8 shards of equal row count, clustered by language, source and size."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        "lang",
        "source",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
    )
    return assign_shards(docs, ["lang", "source", "size"], shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hilbert_index",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages that occur in earlier documents and summarize the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    digest = sha2(_normalize_whitespace(text_or_empty()), 256).alias("kept_sha256")
    return remove_repeats(docs, window=50).select(
        "doc_id", "n_words", "n_removed", digest
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's tokens using greedy word-piece matching with a 32k vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(
        docs, read_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    ).drop("text")


def _normalize_whitespace(text: Column) -> Column:
    return trim(
        regexp_replace(text, r"[\x09-\x0D][\x20\x09-\x0D]*| [\x20\x09-\x0D]+", " ")
    )
