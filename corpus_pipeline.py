"""From raw documents to packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the
last return a subset of the input rows unchanged, preserving any extra columns. An empty input
passes through all stages and produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from downrange.llm.decontamination import drop_contaminated
from downrange.llm.exact_dedup import drop_exact_duplicates
from downrange.llm.frames import stored
from downrange.llm.jaccard_join import drop_near_duplicates
from downrange.llm.language_id import filter_by_language, train_language_model
from downrange.llm.queries import (
    configure_text_batching,
    read_table,
    build_training_pieces,
)
from downrange.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on labelled rows and drop documents matching no known language.

    Null or empty texts and texts without letters are dropped. Rows without a label or an id are
    filtered by the same rules as other rows.
    """
    configure_text_batching(spark)
    return filter_by_language(docs, train_language_model(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping one row with the largest id. Null is treated as empty."""
    configure_text_batching(spark)
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each cluster.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Texts without words match
    nothing and are kept. Rows with the same id and text are deduplicated.
    """
    configure_text_batching(spark)
    return drop_near_duplicates(docs, width=5, percent=80)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a word 10-gram from a benchmark item, or an entire shorter item.

    Documents without words are kept, and benchmark items without words match nothing.
    """
    configure_text_batching(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"), window=10)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of length 2048. A text without tokens yields one EOS token."""
    configure_text_batching(spark)
    return build_training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, persisting each result to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args(argv)
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
