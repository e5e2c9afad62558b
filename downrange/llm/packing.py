"""Pack documents into training sequences with first-fit decreasing bin packing.

A document is split only if it exceeds the sequence length. Pieces are randomly assigned to groups
of bounded size that are packed independently, so a task only ever holds one group at a time.
"""

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from downrange.llm.arrays import (
    to_binary_array,
    iter_blocks,
    lengths_to_indices,
    mix64,
    lengths_to_offsets,
)
from downrange.llm.frames import repartition_and_group, total_text_bytes
from downrange.llm.tokenizing import TextEncoder, WordEncoder

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_BLOCK_BYTES, _ROW_BYTES = 5 << 20, 128
_TASK_BYTES = 256 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    end_id: int,
    capacity: int = 2048,
    by_word: bool = False,
    group_bytes: int = 4 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize each row, append `end_id`, and pack the ids into sequences of `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`,
    `ids` as little-endian uint32 values, `sequence_id`, and the `offset` within that sequence.

    A null or empty text yields only `end_id`. All rows are packed, including duplicates and rows
    with null ids. Pieces of equal length are ordered by their random `draw`. Empty input produces
    empty output.

    by_word: encode each distinct word once; only valid for tokenizers that discard whitespace.
    group_bytes: average bytes of text per group. Larger groups need less padding.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    total_bytes = total_text_bytes(docs, per_row=_ROW_BYTES)
    num_groups = max(1, math.ceil(total_bytes / group_bytes))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = (WordEncoder if by_word else TextEncoder)(tokenizer_json)
        draw_counts = Counter()
        for block in iter_blocks(batches, _BLOCK_BYTES, _ROW_BYTES):
            draws = _resample_duplicate_draws(block["draw"].to_numpy(), draw_counts)
            yield _split_into_pieces(
                block["doc_id"], encoder.encode(block["text"]), draws, end_id, capacity
            )

    def pack_group(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by("draw")
        bins, offsets = first_fit_decreasing(
            pieces["length"].to_numpy().tolist(), capacity
        )
        sequence_ids = np.array(bins) * num_groups + pieces["group"].to_numpy()
        packed = pieces.drop_columns(["draw", "group"]).append_column(
            "sequence_id", [sequence_ids]
        )
        return packed.append_column("offset", [offsets]).take(
            np.lexsort((offsets, bins))
        )

    draw = xxhash64(lit(seed), "doc_id", "text")
    input_df = docs.select(col("doc_id").cast("long"), "text", draw.alias("draw"))
    if by_word:
        # Coalesce small partitions, where most words would miss the per-task word cache.
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        input_df = input_df.coalesce(
            max(parallelism, math.ceil(total_bytes / _TASK_BYTES))
        )
    pieces = input_df.mapInArrow(tokenize_and_split, f"{_PIECE_SCHEMA}, draw long")
    grouped = repartition_and_group(
        pieces.withColumn("group", pmod("draw", lit(num_groups))), "group", num_groups
    )
    return grouped.applyInArrow(
        pack_group, f"{_PIECE_SCHEMA}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, *, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence, with `ids` padded to `capacity` and its piece `lengths`."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").cast("int").alias("filled")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padding = repeat(lit(pad_id.to_bytes(4, "little").hex()), capacity - col("filled"))
    return sequences.select(
        "sequence_id",
        concat(ids, unhex(padding)).alias("ids"),
        col("pieces.length").alias("lengths"),
    )


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign items, largest first, to the first bin that fits, and return their bins and offsets.

    Remaining bin capacities are the leaves of a tournament tree whose internal nodes hold the
    maximum of their children. A top-down search finds the bin; a bottom-up pass updates the tree.
    """
    num_leaves = 1 << max(len(sizes) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < sizes[item])
        bins[item], offsets[item] = node - num_leaves, capacity - free_space[node]
        free_space[node] -= sizes[item]
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _resample_duplicate_draws(draws: np.ndarray, draw_counts: Counter) -> np.ndarray:
    """Rehash each draw, salted by its occurrence number, so duplicate rows do not skew a group."""
    salts = np.empty(len(draws), np.int64)
    for i, draw in enumerate(draws.tolist()):
        salts[i] = draw_counts[draw]
        draw_counts[draw] += 1
    return mix64(draws + salts)


def _split_into_pieces(
    doc_ids: pa.Array,
    token_ids: pa.LargeListArray,
    draws: np.ndarray,
    end_id: int,
    capacity: int,
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy()
    tokens = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    doc_tokens = np.diff(offsets) + 1
    doc_idx, piece_idx = lengths_to_indices(-(-doc_tokens // capacity))
    piece_lengths = np.minimum(doc_tokens[doc_idx] - piece_idx * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": piece_idx * capacity,
            "length": piece_lengths,
            "doc_tokens": doc_tokens[doc_idx],
            "ids": to_binary_array(tokens, lengths_to_offsets(piece_lengths)),
            "draw": mix64(draws[doc_idx] + piece_idx.astype(np.uint64)).view(np.int64),
        }
    )
