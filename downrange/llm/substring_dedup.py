"""Find and remove duplicate substrings by iteratively doubling the window length.

A long window can repeat only if all the shorter windows inside it do. Each level therefore finds
the repeated windows of one length, and only the text segments they cover are rechecked with windows
twice as long. The first level scans the whole corpus, and each later one a shrinking subset.

Words are split on ASCII whitespace and compared without normalization. Intermediate levels are
prefilters that use short hashes. Levels that produce output compare windows on 128 bits, keeping
the probability of any collision below one in a hundred billion even among 10^13 windows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_set,
    lit,
    size,
    sort_array,
    struct,
)

from downrange.llm.arrays import (
    to_list_array,
    to_struct_array,
    iter_blocks,
    lengths_to_indices,
    list_sums,
    find_run_starts,
    to_utf8_bytes,
    window_hashes,
)
from downrange.llm.frames import (
    row_key,
    stored,
    materialize_lookup,
    materialize_with_metrics,
    total_text_bytes,
    unpack,
)
from downrange.llm.repeats import BLOCK_BYTES, Fingerprints, RepeatStats, find_repeats
from downrange.llm.words import Words

_BYTES_PER_WORD = 6
_SPANS = "array<struct<start: long, stop: long>>"


def remove_repeats(
    docs: DataFrame,
    *,
    window: int = 50,
    first_length: int = 13,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of `window` words that also occurs under a smaller `doc_id`.

    The length doubles from `first_length` until no candidates remain or `window` is reached; longer
    windows would cover no additional words. All windows are matched against the original input.

    Returns every row with its remaining `text`, the original `n_words`, `n_removed`, and the
    `removed` spans as word offsets [`start`, `stop`). Remaining whitespace is preserved, and a null
    text stays null. Repeats within one id are ignored, so rows with the same id are not
    deduplicated against each other. Rows with a null id are left unchanged and excluded from
    matching. Empty input gives an empty result.

    block_bytes: bytes of text that a task processes at once; see `repeats` for tuning guidance.
    """
    if min(window, first_length) < 1:
        raise ValueError("window and first_length must be at least 1")
    segments, total_words = _build_initial_segments(docs)
    length = first_length
    while length < window and total_words:
        spans = _find_repeated_spans(segments, total_words, length, block_bytes)
        segments, total_words = _extract_candidate_segments(segments, spans, window)
        length *= 2
    spans = _find_repeated_spans(
        segments, total_words, window, block_bytes, checked=True, later_only=True
    )
    spans_by_doc = _collect_spans(_to_document_offsets(spans), col("span"), "key")
    rows = docs.select(row_key().alias("key"), struct("*").alias("row"))
    result = _remove_spans(col("row.text"), sort_array("spans"))
    return unpack(
        rows.join(spans_by_doc, "key", "left").select("row", result.alias("result"))
    )


def profile_repeat_lengths(
    docs: DataFrame, *, first_length: int = 16, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Profile the repeat lengths in a corpus by doubling the window until nothing repeats.

    Returns `doc_id`, the window `length`, and each span of words [`start`, `stop`) in which every
    window of that length occurs again, in the same text or another. Null ids are excluded.
    """
    if first_length < 1:
        raise ValueError("first_length must be at least 1")
    segments, total_words = _build_initial_segments(docs)
    length, levels = first_length, []
    while total_words or not levels:
        spans = stored(
            _find_repeated_spans(
                segments, total_words, length, block_bytes, checked=True
            )
        )
        length_col = lit(length).cast("long").alias("length")
        levels.append(
            _to_document_offsets(spans)
            .select("key.doc_id", length_col, "span.*")
            .distinct()
        )
        length *= 2
        segments, total_words = _extract_candidate_segments(segments, spans, length)
    return reduce(DataFrame.union, levels)


def _build_initial_segments(docs: DataFrame) -> tuple[DataFrame, float]:
    """Return the initial segments and estimated word count. `origin` is a segment's word offset."""
    segments = docs.where(col("doc_id").isNotNull()).select(
        row_key().alias("key"),
        lit(0).cast("long").alias("origin"),
        col("text").cast("binary"),
    )
    return segments, total_text_bytes(docs) / _BYTES_PER_WORD


def _find_repeated_spans(
    segments: DataFrame,
    total_words: float,
    length: int,
    block_bytes: int,
    *,
    checked: bool = False,
    later_only: bool = False,
) -> DataFrame:
    """Run one level: find the spans of each segment covered by consecutive repeated windows.

    later_only: count a window only if it also occurs under a smaller id.
    """

    def enumerate_windows(n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return lengths_to_indices(np.maximum(n_words - length + 1, 0))

    def fingerprint_windows(block: pa.RecordBatch) -> Fingerprints:
        words = Words.split(block["text"])
        row_idx, start = enumerate_windows(words.counts)
        start += words.offsets[row_idx]
        return Fingerprints(
            block.drop_columns("text").append_column("n_words", words.counts),
            *(
                window_hashes(words.hashes(seed), length)[start]
                for seed in range(1 + checked)
            ),
            values=block["doc_id"].to_numpy()[row_idx, None] if later_only else None,
        )

    def build_spans(stats: RepeatStats) -> pa.RecordBatch:
        row_idx, start = enumerate_windows(stats.owners["n_words"].to_numpy())
        is_match = stats.is_repeated
        if later_only:
            is_match = is_match & (
                stats.totals[:, 0] < stats.owners["doc_id"].to_numpy()[row_idx]
            )
        row_idx = row_idx[is_match]
        start = start[is_match]
        run_starts = find_run_starts(row_idx, start - np.arange(len(start)))
        stop = start[run_starts] + np.diff(run_starts, append=len(start)) + length - 1
        spans = stats.owners.drop_columns("n_words").take(row_idx[run_starts])
        return spans.append_column("start", start[run_starts]).append_column(
            "stop", stop
        )

    spans = find_repeats(
        segments.select("key.*", "origin", "text"),
        fingerprint_windows,
        build_spans,
        "doc_id long, text_hash long, origin long, start long, stop long",
        entries=total_words,
        checked=checked,
        value_count=int(later_only),
        combine=np.minimum,
        block_bytes=block_bytes,
        weight=1 + checked,
    )
    return spans.select(
        struct("doc_id", "text_hash").alias("key"), "origin", "start", "stop"
    )


def _extract_candidate_segments(
    segments: DataFrame, spans: DataFrame, min_words: int
) -> tuple[DataFrame, int]:
    """Extract spans of at least `min_words` words as the next segments, and count their words."""

    def slice_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, BLOCK_BYTES):
            words = Words.split(block["text"])
            row_idx, start, stop = _flatten_spans(block["spans"])
            byte_starts = words.starts[words.offsets[row_idx] + start]
            byte_stops = words.stops[words.offsets[row_idx] + stop - 1]
            texts = [
                words.data[low:high].tobytes()
                for low, high in zip(byte_starts, byte_stops)
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(row_idx),
                    "text_hash": block["text_hash"].take(row_idx),
                    "origin": block["origin"].to_numpy()[row_idx] + start,
                    "text": pa.array(texts, pa.binary()),
                    "n_words": stop - start,
                }
            )

    long_spans = spans.where(col("stop") - col("start") >= min_words)
    spans_by_segment = _collect_spans(
        long_spans, struct("start", "stop"), "key", "origin"
    )
    matched = segments.join(spans_by_segment, ["key", "origin"]).select(
        "key.*", "origin", "text", "spans"
    )
    schema = "doc_id long, text_hash long, origin long, text binary, n_words long"
    candidates, metrics = materialize_with_metrics(
        matched.mapInArrow(slice_segments, schema), words=F.sum("n_words")
    )
    key = struct("doc_id", "text_hash").alias("key")
    return candidates.select(key, "origin", "text"), metrics["words"] or 0


def _collect_spans(spans: DataFrame, span: Column, *key_cols: str) -> DataFrame:
    """Collect each text's `spans` into one row, whose size is bounded by the text length."""
    grouped = spans.groupBy(*key_cols).agg(collect_set(span).alias("spans"))
    return materialize_lookup(grouped, row_bytes=96 + 32 * size("spans"))


def _to_document_offsets(spans: DataFrame) -> DataFrame:
    """Convert spans from segment-relative to document-relative word offsets."""
    endpoints = ((col("origin") + col(name)).alias(name) for name in ("start", "stop"))
    return spans.select("key", struct(*endpoints).alias("span"))


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    row_idx, _ = lengths_to_indices(spans.value_lengths().fill_null(0).to_numpy())
    return row_idx, *(
        spans.flatten().field(name).to_numpy() for name in ("start", "stop")
    )


def _remove_spans(text: Column, sorted_spans: Column) -> Column:
    @arrow_udf(f"text string, n_words long, n_removed long, removed {_SPANS}")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        records = (
            pa.record_batch(list(batch), names=["text", "spans"]) for batch in batches
        )
        for block in iter_blocks(records, BLOCK_BYTES):
            yield _remove_spans_batch(block["text"], block["spans"])

    return remove_spans_udf(text, sorted_spans)


def _remove_spans_batch(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    words = Words.split(texts)
    row_idx, start, stop = _merge_spans(*_flatten_spans(spans))
    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    # Removal extends to the next word. If that is in a later text, it lies past this text's end.
    word_starts = np.append(words.starts, len(words.data))
    byte_starts, byte_stops = (
        word_starts[words.offsets[row_idx] + np.stack((start, stop))]
        - words.origins[row_idx]
    )
    remaining = to_utf8_bytes(texts)
    for row in np.unique(row_idx):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        keep_ranges = zip([0, *byte_stops[row_spans]], [*byte_starts[row_spans], None])
        remaining[row] = b"".join(
            remaining[row][begin:end] for begin, end in keep_ranges
        )
    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    return to_struct_array(
        text=pa.array(remaining, pa.binary(), mask=is_null).view(pa.string()),
        n_words=words.counts,
        n_removed=list_sums(stop - start, span_offsets),
        removed=to_list_array(
            to_struct_array(start=start, stop=stop), row_idx, len(texts)
        ),
    )


def _merge_spans(
    row_idx: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge adjacent or overlapping spans within each text. Starts and stops must be sorted."""
    is_first = np.ones(len(row_idx), bool)
    is_first[1:] = (row_idx[1:] != row_idx[:-1]) | (start[1:] > stop[:-1])
    return row_idx[is_first], start[is_first], stop[np.roll(is_first, -1)]
