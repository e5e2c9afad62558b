"""Detect benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is then looked up by binary search. Documents are never shuffled,
and words are compared by value rather than by hash.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    concat,
    greatest,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from downrange.llm.arrays import (
    to_list_array,
    to_struct_array,
    iter_blocks,
    lengths_to_indices,
    find_run_starts,
)
from downrange.llm.frames import stored, total_text_bytes, unpack
from downrange.llm.suffix_array import SENTINEL, SuffixArray
from downrange.llm.words import NOT_ALPHANUMERIC, Words

SHARD_BYTES = 6 << 20
PART_BYTES = 8 << 20

_OCCURRENCE_BATCH_SIZE = 1 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate each row with the passages it shares with `benchmark` items (`item_id`, `text`).

    A match needs at least `window` words; shorter items must match in full. Added columns:

    matches: each maximal match, as `start`, `length`, `item_id` and `item_start`.
        Positions are zero-based word offsets.
    n_words, n_hit: the total word count, and the number of words covered by any match.
    contaminated: whether the row has any match.

    Null and empty texts in either table have no words and never match. Items are deduplicated,
    and those with a null id are matched normally. An empty benchmark flags no rows.

    part_bytes: how much of the benchmark to broadcast at once. Larger ones are searched in parts.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    parts = _iter_benchmark_parts(benchmark, part_bytes)
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    search_exprs = (
        _find_matching_passages(part, id_type, window, shard_bytes) for part in parts
    )
    df = docs.select(struct("*").alias("row"))
    df = df.select("row", next(search_exprs).alias("found")).select("row", "found.*")
    for search_expr in search_exprs:
        df = stored(df).withColumn("matches", concat("matches", search_expr["matches"]))
    matches = sort_array("matches")
    result = struct(
        matches.alias("matches"),
        "n_words",
        _count_covered_words(matches).alias("n_hit"),
        (F.size("matches") > 0).alias("contaminated"),
    )
    return unpack(df.select("row", result.alias("result")))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    df = docs.select("text", struct("*").alias("document"))
    return (
        find_contamination(df, benchmark, **options)
        .where("n_hit = 0")
        .select("document.*")
    )


def find_longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Find each benchmark item's longest match in any document, with no minimum length.

    Returns `item_id`, `length`, `item_start`, and the `doc_id` and `start` of one occurrence.
    Ties are broken by the lowest `item_start`. Items with no matching word are omitted.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, length long, item_start long, doc_id long, start long"
    texts = docs.select(col("doc_id").cast("long"), "text")

    def search_part(items: _TokenizedBenchmark) -> DataFrame:
        def search_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in iter_blocks(batches, shard_bytes):
                yield _Shard(block["text"], items).longest(block["doc_id"])

        return stored(_longest_match_per_item(texts.mapInArrow(search_shards, schema)))

    part_matches = map(search_part, _iter_benchmark_parts(benchmark, part_bytes))
    return _longest_match_per_item(reduce(DataFrame.union, part_matches))


class _TokenizedBenchmark:
    """Benchmark items as dictionary-encoded token ids. Suffix `i` starts at `tokens[i]`."""

    def __init__(self, items: pa.Table):
        words = Words.split(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        encoded = words.values().dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.tokens = encoded.indices.to_numpy() + 1
        self.lengths = words.counts


class _Shard:
    """A suffix array over documents. Out-of-vocabulary words map to `SENTINEL`, ending a match."""

    def __init__(self, texts: pa.Array, items: _TokenizedBenchmark):
        words = Words.split(texts, NOT_ALPHANUMERIC, lower=True)
        tokens = (
            pc.index_in(words.values(), items.vocabulary)
            .fill_null(SENTINEL - 1)
            .to_numpy()
            + 1
        )
        self.items = items
        self.n_words = words.counts
        self.origins = words.offsets[:-1] + np.arange(len(texts))
        self.index = SuffixArray(np.insert(tokens, words.offsets[1:], SENTINEL))

    def passages(self, window: int) -> pa.ListArray:
        """Return the list of matches for each document."""
        item, item_start = lengths_to_indices(self.items.lengths)
        min_lengths = np.minimum(self.items.lengths[item], window)
        remaining = self.items.lengths[item] - item_start
        # Windows that are consecutive in both the item and the document merge into one match.
        # Keep only its first and last window, since repetitive text produces many in between.
        first_windows = [np.empty((2, 0), np.int64)]
        last_windows = [np.empty((2, 0), np.int64)]
        for suffix, position in self._occurrences(min_lengths, remaining):
            alignments = np.stack((suffix, position - suffix))
            size = min_lengths[suffix]
            is_first = (item_start[suffix] == 0) | self._differ(
                suffix - 1, position - 1
            )
            is_last = (remaining[suffix] == size) | self._differ(
                suffix + size, position + size
            )
            first_windows.append(alignments[:, is_first])
            last_windows.append(alignments[:, is_last])
        first, last = (
            ends[:, np.lexsort(ends)]
            for ends in map(np.hstack, (first_windows, last_windows))
        )
        order = np.argsort(first.sum(axis=0))
        suffix = first[0, order]
        position = first.sum(axis=0)[order]
        length = last[0, order] - suffix + min_lengths[suffix]
        doc_index, start = self._locate(position)
        matches = to_struct_array(
            start=start,
            length=length,
            item_id=self.items.ids.take(item[suffix]),
            item_start=item_start[suffix],
        )
        return to_list_array(matches, doc_index, len(self.origins))

    def longest(self, doc_ids: pa.Array) -> pa.RecordBatch:
        """Return the longest match in this shard for each benchmark item."""
        item, item_start = lengths_to_indices(self.items.lengths)
        suffixes = np.arange(len(item))
        length = np.zeros_like(suffixes)
        position = np.zeros_like(suffixes)
        remaining = self.items.lengths[item] - item_start
        for n_matched, active, low, _ in self.index.search(
            self.items.tokens, suffixes, remaining
        ):
            length[active], position[active] = n_matched, self.index.suffixes[low]
        best = np.lexsort((-length, item))[find_run_starts(item)]
        best = best[length[best] > 0]
        doc_index, start = self._locate(position[best])
        return pa.record_batch(
            {
                "item_id": self.items.ids.take(item[best]),
                "length": length[best],
                "item_start": item_start[best],
                "doc_id": doc_ids.take(doc_index),
                "start": start,
            }
        )

    def _occurrences(
        self, min_lengths: np.ndarray, remaining: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (item suffix, shard position) pairs matching on `min_lengths` words."""
        starts = np.arange(len(min_lengths))
        limits = np.minimum(min_lengths, remaining)
        for n_matched, active, low, high in self.index.search(
            self.items.tokens, starts, limits
        ):
            full_matches = np.flatnonzero(min_lengths[active] == n_matched)
            batch_ids = (
                np.cumsum(high[full_matches] - low[full_matches])
                // _OCCURRENCE_BATCH_SIZE
            )
            for batch in np.split(full_matches, find_run_starts(batch_ids)[1:]):
                indices, offsets = lengths_to_indices(high[batch] - low[batch])
                yield active[batch][indices], self.index.suffixes[
                    low[batch][indices] + offsets
                ]

    def _differ(self, item_pos: np.ndarray, shard_pos: np.ndarray) -> np.ndarray:
        return (
            self.items.tokens.take(item_pos, mode="clip")
            != self.index.tokens[shard_pos]
        )

    def _locate(self, position: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        doc_index = np.searchsorted(self.origins, position, "right") - 1
        return doc_index, position - self.origins[doc_index]


def _iter_benchmark_parts(
    benchmark: DataFrame, part_bytes: int
) -> Iterator[_TokenizedBenchmark]:
    """Hash-partition the distinct items into one or more parts, collecting one at a time."""
    items = benchmark.select("item_id", "text")
    n_parts = max(1, math.ceil(total_text_bytes(items, per_row=16) / part_bytes))
    for part in range(n_parts):
        part_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_parts)) == part
        )
        yield _TokenizedBenchmark(part_items.distinct().toArrow())


def _find_matching_passages(
    items: _TokenizedBenchmark, id_type: str, window: int, shard_bytes: int
) -> Column:
    match_type = (
        f"struct<start: long, length: long, item_id: {id_type}, item_start: long>"
    )

    @arrow_udf(f"n_words long, matches array<{match_type}>")
    def find_passages(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_blocks(batches, shard_bytes):
            shard = _Shard(texts, items)
            yield to_struct_array(n_words=shard.n_words, matches=shard.passages(window))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in filters on its result.
    return find_passages.asNondeterministic()("row.text")


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by `start`."""

    def make_state(covered: Column, end: Column) -> Column:
        return struct(covered.alias("covered"), end.alias("reach"))

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            acc["covered"] + end - greatest(acc["reach"], match["start"]), end
        )

    zero = lit(0).cast("long")
    return aggregate(matches, make_state(zero, zero), merge_match)["covered"]


def _longest_match_per_item(matches: DataFrame) -> DataFrame:
    location_cols = ["item_start", "doc_id", "start"]
    best = min_by(
        struct("length", *location_cols), struct(-col("length"), *location_cols)
    )
    return (
        matches.groupBy("item_id").agg(best.alias("best")).select("item_id", "best.*")
    )
