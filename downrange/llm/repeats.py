"""Detect duplicate fingerprints across a corpus and aggregate their values.

This is `sum(value) over (partition by fingerprint)` for inputs with about one fingerprint per word,
where a row per fingerprint would be several times the size of the corpus. Fingerprints are shuffled
in packed binary columns instead:

1. Each block of rows pre-aggregates its fingerprints, so a hot key is emitted only once per block,
   and hash-partitions them into buckets, one packet per bucket.
2. Each bucket finds the fingerprints that occur more than once and returns results only for those.
3. The responses are regrouped by block. The block state that the caller needs is split across the
   packets (the `baggage` column) and reassembled here.

Blocks and buckets are bounded in size, and their number grows with the input. One setting sizes
both: a packet holds about `block_bytes ** 2 / (3 * corpus bytes)` entries. The default suits a few
hundred gigabytes; 256 MB, with correspondingly larger tasks, suits a hundred terabytes.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from downrange.llm.arrays import (
    to_binary_array,
    iter_blocks,
    lengths_to_offsets,
    find_run_starts,
    to_utf8_bytes,
)
from downrange.llm.frames import repartition_and_group, get_shuffle_partitions

BLOCK_BYTES = 6 << 20

_BLOCK_BYTES_PER_BUCKET_ENTRY = 3
_RESPONSE_SCHEMA = (
    "block long, bucket int, baggage binary, places binary, values binary"
)


@dataclass(frozen=True)
class Fingerprints:
    """The fingerprints computed from one block of rows.

    owners: source rows, passed through and returned with the results.
    hashes: one well-mixed unsigned 64-bit hash per entry.
    checks: a second, independent hash. If given, entries are compared on all 128 bits. Otherwise
        only 32 bits plus the bucket are shuffled, and about one entry in 2000 collides with
        another. That suits filters that tolerate false positives but not false negatives.
    values: 64-bit integers to aggregate over equal entries, one row per entry.
    """

    owners: pa.RecordBatch
    hashes: np.ndarray
    checks: np.ndarray | None = None
    values: np.ndarray | None = None


@dataclass(frozen=True)
class RepeatStats:
    """Per-entry results for a block. `totals` include the entry, and are 0 for unique entries."""

    owners: pa.RecordBatch
    is_repeated: np.ndarray
    totals: np.ndarray


def find_repeats(
    df: DataFrame,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    result_fn: Callable[[RepeatStats], pa.RecordBatch],
    schema: str,
    *,
    entries: float,
    checked: bool = False,
    value_count: int = 0,
    combine: np.ufunc = np.add,
    block_bytes: int = BLOCK_BYTES,
    weight: float = 1,
) -> DataFrame:
    """Run `fingerprint_fn` on each block of `df` and map its stats to `schema` with `result_fn`.

    `df` needs a `text` column, whose size bounds a block. `entries` is the estimated total number
    of fingerprints; `checked` and `value_count` declare their optional fields. `weight` is the
    memory used per byte of text, relative to one plain fingerprint per word.
    """
    num_partitions = get_shuffle_partitions(df)
    min_buckets = entries * _BLOCK_BYTES_PER_BUCKET_ENTRY / block_bytes
    num_buckets = num_partitions * max(1, math.ceil(min_buckets / num_partitions))
    exchange = _PacketExchange(num_buckets, checked, value_count, combine)

    def emit_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_blocks(batches, int(block_bytes / weight)), first_id
        ):
            yield exchange.send(block_id, fingerprint_fn(block))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        return exchange.answer(bucket)

    def finalize_block(block: pa.Table) -> pa.Table:
        return pa.Table.from_batches([result_fn(exchange.receive(block))])

    # Entry positions are relative to their block, so a retried task must rebuild identical blocks.
    sorted_df = df.sortWithinPartitions(xxhash64(*df.columns))
    packets = sorted_df.mapInArrow(emit_packets, f"{_RESPONSE_SCHEMA}, keys binary")
    responses = repartition_and_group(packets, "bucket", num_buckets).applyInArrow(
        aggregate_bucket, _RESPONSE_SCHEMA
    )
    # Responses are small but expensive to process, so AQE must not coalesce their partitions.
    by_block = responses.repartition(max(num_partitions, num_buckets // 32), "block")
    return by_block.groupBy("block").applyInArrow(finalize_block, schema)


@dataclass(frozen=True)
class _PacketExchange:
    """The three stages of the exchange.

    `places` encodes each position as twice the entry index, plus one if it has in-block duplicates.
    """

    buckets: int
    checked: bool
    value_count: int
    combine: np.ufunc

    def send(self, block_id: int, fingerprints: Fingerprints) -> pa.RecordBatch:
        keys = np.column_stack(
            (fingerprints.checks, fingerprints.hashes)
            if self.checked
            else (fingerprints.hashes,)
        )
        values = (
            fingerprints.values
            if self.value_count
            else np.empty((len(keys), 0), np.int64)
        )
        order, run_starts, sizes = _sort_and_group(keys)
        leaders = order[run_starts]
        entry_leaders = np.repeat(leaders, sizes)
        is_merged = order != entry_leaders
        state = _serialize_block_state(
            fingerprints.owners, len(keys), order[is_merged], entry_leaders[is_merged]
        )

        high_bits = fingerprints.hashes[leaders] >> np.uint64(32)
        bucket = (high_bits * np.uint64(self.buckets) >> np.uint64(32)).astype(np.int32)
        # A block with no entries still emits one packet to carry its state.
        used_buckets = np.union1d(
            bucket[find_run_starts(bucket)], np.int32((block_id >> 32) % self.buckets)
        )
        offsets = np.append(np.searchsorted(bucket, used_buckets), len(bucket))
        return pa.record_batch(
            {
                "block": np.full(len(used_buckets), block_id),
                "bucket": used_buckets,
                "baggage": to_binary_array(
                    state,
                    np.arange(len(used_buckets) + 1) * len(state) // len(used_buckets),
                ),
                "places": to_binary_array(
                    (2 * leaders + (sizes > 1)).astype(np.uint32), offsets
                ),
                "values": to_binary_array(
                    self.combine.reduceat(values[order], run_starts), offsets
                ),
                "keys": to_binary_array(keys[leaders].astype(self._key_type), offsets),
            }
        )

    def answer(self, packets: pa.Table) -> pa.Table:
        positions, values = self._entries(packets)
        keys = _concat_binary_column(packets["keys"], self._key_type).reshape(
            len(positions), 1 + self.checked
        )
        order, run_starts, sizes = _sort_and_group(keys)
        totals = np.empty_like(values)
        totals[order] = np.repeat(
            self.combine.reduceat(values[order], run_starts), sizes, axis=0
        )
        is_repeated = positions & 1 == 1
        is_repeated[order[np.repeat(sizes > 1, sizes)]] = True
        repeated = np.flatnonzero(is_repeated)
        entry_counts = [
            len(packet) // positions.itemsize
            for packet in to_utf8_bytes(packets["places"])
        ]
        offsets = np.searchsorted(repeated, lengths_to_offsets(entry_counts))
        return (
            packets.select(["block", "bucket", "baggage"])
            .append_column("places", to_binary_array(positions[repeated], offsets))
            .append_column("values", to_binary_array(totals[repeated], offsets))
        )

    def receive(self, packets: pa.Table) -> RepeatStats:
        packets = packets.sort_by("bucket")
        owners, count, merged, leaders = _deserialize_block_state(
            _concat_binary_column(packets["baggage"], np.uint8)
        )
        positions, values = self._entries(packets)
        is_repeated = np.zeros(count, bool)
        totals = np.zeros((count, self.value_count), np.int64)
        is_repeated[positions >> 1], totals[positions >> 1] = True, values
        is_repeated[merged], totals[merged] = True, totals[leaders]
        return RepeatStats(owners, is_repeated, totals)

    @property
    def _key_type(self) -> type:
        return np.uint64 if self.checked else np.uint32

    def _entries(self, packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        positions = _concat_binary_column(packets["places"], np.uint32)
        return positions, _concat_binary_column(packets["values"], np.int64).reshape(
            len(positions), self.value_count
        )


def _sort_and_group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order (last column first) and the start and size of each equal-key run."""
    order = np.argsort(keys[:, 0]) if keys.shape[1] == 1 else np.lexsort(keys.T)
    run_starts = find_run_starts(*(column[order] for column in keys.T))
    return order, run_starts, np.diff(run_starts, append=len(order))


def _concat_binary_column(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(to_utf8_bytes(column)), dtype)


def _serialize_block_state(
    owners: pa.RecordBatch, count: int, merged: np.ndarray, leaders: np.ndarray
) -> np.ndarray:
    """Serialize the source rows, entry count and merged-entry-to-leader mapping as Arrow IPC."""
    arrays = {
        "owners": owners.to_struct_array(),
        "merged": merged.astype(np.uint32),
        "leader": leaders.astype(np.uint32),
    }
    row = {
        name: pa.ListArray.from_arrays([0, len(items)], items)
        for name, items in arrays.items()
    }
    state = pa.record_batch({**row, "count": [count]})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, state.schema) as stream:
        stream.write_batch(state)
    return np.frombuffer(sink.getvalue(), np.uint8)


def _deserialize_block_state(
    data: np.ndarray,
) -> tuple[pa.RecordBatch, int, np.ndarray, np.ndarray]:
    state = pa.ipc.open_stream(pa.py_buffer(data)).read_next_batch()
    return (
        pa.RecordBatch.from_struct_array(state["owners"].values),
        state["count"][0].as_py(),
        state["merged"].values.to_numpy(),
        state["leader"].values.to_numpy(),
    )
