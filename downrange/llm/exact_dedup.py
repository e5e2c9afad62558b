"""Exact deduplication using content-defined chunking.

A rolling hash over the bytes determines chunk boundaries. Distinct chunks are shuffled once to
check for chunk id collisions. Each text is then represented by a fingerprint (the `recipe` column):
the ordered list of its chunk ids, which is about 1% of the size of the text.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    monotonically_increasing_id,
    struct,
)

from downrange.llm.arrays import iter_blocks, mix64, lengths_to_offsets, to_utf8_bytes
from downrange.llm.frames import select_rows_by_key, row_key, stored, unpack
from downrange.operators.joins import join_lookup

_BLOCK_BYTES = 256 << 10
_HASH_WINDOW_BYTES = 16
_DIGEST_BYTES = 32


def find_exact_duplicates(
    docs: DataFrame, *, chunk_bytes: int = 2048, id_bytes: int = 16
) -> DataFrame:
    """Group rows whose texts are byte-for-byte identical.

    Returns every row without `text`, adding `keep_id` (the largest `doc_id` in its group),
    `group_size` and `kept`. Exactly one row per group is kept, even among fully identical rows.
    Null and empty texts form one group. A null `doc_id` ranks lowest. Empty input yields no rows.

    chunk_bytes: the target chunk size; must be at least 64.
    id_bytes: the width of a chunk id. It is doubled whenever a collision is detected.
    """
    if chunk_bytes < 4 * _HASH_WINDOW_BYTES:
        raise ValueError(f"chunk_bytes must be at least {4 * _HASH_WINDOW_BYTES}")
    while not _chunk_ids_are_unique(docs, chunk_bytes, id_bytes):
        if id_bytes >= _DIGEST_BYTES:
            raise ValueError("two different chunks have the same SHA-256")
        id_bytes *= 2
    fingerprints = stored(
        docs.select(
            struct("*").dropFields("text").alias("row"),
            _chunk_fingerprint(chunk_bytes, id_bytes).alias("recipe"),
        ).withColumn("serial", monotonically_increasing_id())
    )
    groups = fingerprints.groupBy("recipe").agg(
        F.max(struct("row.doc_id", "serial")).alias("keeper"),
        count("*").alias("group_size"),
    )
    result = struct(
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
    )
    return unpack(
        join_lookup(fingerprints, groups, ["recipe"]).select(
            "row", result.alias("result")
        )
    )


def drop_exact_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their original columns."""
    flagged = find_exact_duplicates(
        docs.select("doc_id", "text", row_key().alias("key")), **options
    )
    return select_rows_by_key(docs, flagged.where("kept"))


def distinct_chunks(
    docs: DataFrame, *, chunk_bytes: int = 2048, id_bytes: int = 16
) -> DataFrame:
    """Return one row per distinct `chunk` in the texts, with its `chunk_id`."""

    def extract_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, _BLOCK_BYTES):
            chunks = list(set().union(*split_into_chunks(block["text"], chunk_bytes)))
            ids = [_hash_chunk(chunk, id_bytes) for chunk in chunks]
            yield pa.record_batch(
                {
                    "chunk_id": pa.array(ids, pa.binary()),
                    "chunk": pa.array(chunks, pa.binary()),
                }
            )

    return (
        docs.select("text")
        .mapInArrow(extract_chunks, "chunk_id binary, chunk binary")
        .distinct()
    )


def split_into_chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[list[bytes]]:
    """Split each text into chunks of 0.25 to 4 times `chunk_bytes`. The last may be shorter.

    A boundary depends only on the bytes just before it, so an edit leaves later chunks unchanged.
    """
    encoded = to_utf8_bytes(texts)
    data = b"".join(encoded)
    offsets = lengths_to_offsets([len(text) for text in encoded]).tolist()
    min_size = chunk_bytes // 4
    max_size = chunk_bytes * 4
    is_boundary = _gear_hashes(data) < 2**32 // (chunk_bytes - min_size)
    boundaries = [*(np.flatnonzero(is_boundary) + 1).tolist(), len(data) + min_size]
    for start, end in zip(offsets, offsets[1:]):
        chunks = []
        while start < end:
            stop = min(
                boundaries[bisect_left(boundaries, start + min_size)],
                start + max_size,
                end,
            )
            chunks.append(data[start:stop])
            start = stop
        yield chunks


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the Gear rolling hash at each byte offset, shifting two bits per byte."""
    hashes = mix64(np.arange(256)).astype(np.uint32).take(np.frombuffer(data, np.uint8))
    width = 1
    while width < _HASH_WINDOW_BYTES:
        hashes[width:] += hashes[:-width] << np.uint32(2 * width)
        width *= 2
    return hashes


def _hash_chunk(chunk: bytes, id_bytes: int) -> bytes:
    return hashlib.sha256(chunk).digest()[:id_bytes]


def _chunk_ids_are_unique(docs: DataFrame, chunk_bytes: int, id_bytes: int) -> bool:
    chunks = distinct_chunks(docs, chunk_bytes=chunk_bytes, id_bytes=id_bytes)
    return stored(chunks.groupBy("chunk_id").count().where("count > 1")).isEmpty()


def _chunk_fingerprint(chunk_bytes: int, id_bytes: int) -> Column:
    @arrow_udf("binary")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches, _BLOCK_BYTES):
            fingerprints = [
                b"".join(_hash_chunk(chunk, id_bytes) for chunk in chunks)
                for chunks in split_into_chunks(texts, chunk_bytes)
            ]
            yield pa.array(fingerprints, pa.binary())

    return compute_fingerprints("text")
