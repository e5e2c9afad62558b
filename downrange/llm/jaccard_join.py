"""An exact Jaccard self-join on word shingles, returning connected components of documents.

1. Prefilter: count each text's segment subsets across the corpus. Most texts have too many unique
   subsets to have a near duplicate, and are pruned.
2. Index: deduplicate the remaining candidates and index them by their subsets and one-deletion
   neighbourhoods. Each candidate uses the posting list lengths to pick the cheapest lists to probe.
3. Verify: compare texts that share a posting list word by word, unless they are already connected
   or an upper bound on their overlap rules out a match.

See `segments` for why there are no false negatives, and `linking` for how large clusters scale.
"""

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    expr,
    isnull,
    least,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    unhex,
    when,
)

from downrange.llm.arrays import (
    to_list_array,
    lengths_to_indices,
    list_sums,
    to_utf8_bytes,
)
from downrange.llm.frames import (
    select_rows_by_key,
    row_key,
    stored,
    materialize_with_metrics,
    total_text_bytes,
    text_or_empty,
)
from downrange.llm.linking import cluster_items, with_pair_values
from downrange.llm.repeats import BLOCK_BYTES, Fingerprints, RepeatStats, find_repeats
from downrange.llm.segments import PARITY_WORDS, BandAssignments, Sets
from downrange.operators.joins import join_lookup

_BYTES_PER_WORD = 6
_SUBSET, _DELETION = range(2)


def find_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster texts whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    Texts are split on ASCII whitespace, with A-Z lowercased, and a shingle is `width` words. A
    shorter text is a single shingle. A text that is null or has no words matches nothing.

    Returns each row's `doc_id`, `n_shingles`, `component_id` (the smallest id in its connected
    component) and `kept` (true for the row with that id). Null ids sort last. Rows that share an
    id are matched on their own texts, with the text hash as the tiebreaker for `kept`. Rows with
    the same id and text get identical results. Empty input produces empty output.

    block_bytes: bytes of text that a task processes at once; see `repeats` for tuning advice.
    """
    return _groups_by_key(docs, width, percent, block_bytes).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    *,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep one row, with all its columns, from each `find_near_duplicates` component."""
    return select_rows_by_key(
        docs, _groups_by_key(docs, width, percent, block_bytes).where("kept")
    )


def _groups_by_key(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError("width must be at least 1, and percent from 1 to 100")
    flagged_df, metrics = materialize_with_metrics(
        _prefilter_candidates(docs, width, percent, block_bytes),
        shingles=F.sum(when(col("is_suspect"), col("n_shingles"))),
    )
    candidates = stored(_deduplicate_candidates(docs, flagged_df))
    index = stored(
        _build_inverted_index(
            candidates, metrics["shingles"] or 0, width, percent, block_bytes
        )
    )

    def may_link(left: Column, right: Column) -> Column:
        total_size = left["size"] + right["size"]
        parity_diff = (
            left["parity"][i].bitwiseXOR(right["parity"][i])
            for i in range(PARITY_WORDS)
        )
        parity_bound = shiftright(total_size - sum(map(bit_count, parity_diff)), 1)
        max_overlap = least(left["shared"], right["shared"], parity_bound)
        return max_overlap * (100 + percent) >= total_size * percent

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        text_pairs = with_pair_values(pairs, candidates.select("id", "text"))
        return text_pairs.where(_are_similar(width, percent)).select("id", "other")

    items = index.select(
        "id",
        "probes",
        "listed",
        struct("size", "shared", "parity").alias("summary"),
        "size",
        expr(f"shared * {100 + percent} div {percent} - size").alias("reach"),
        (1 - col("shared") / col("size")).alias("oddness"),
    )
    representatives = _get_group_representatives(
        candidates, cluster_items(items, may_link, verify_pairs)
    )
    representative_key = coalesce("leader", "key")
    return join_lookup(flagged_df, representatives, ["digest"], "left").select(
        "key.doc_id",
        "n_shingles",
        representative_key["doc_id"].alias("component_id"),
        (representative_key == col("key")).alias("kept"),
        "key",
    )


def _segments_per_shingle(percent: int) -> float:
    """Estimate the segments per shingle across a set's home and guest band assignments."""
    return 2.2 * (100 - percent) / percent


def _prefilter_candidates(
    docs: DataFrame, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Count each row's distinct shingles and flag rows whose subsets allow a near duplicate."""

    def compute_fingerprints(block: pa.RecordBatch) -> Fingerprints:
        sets = Sets.of_shingles(block["text"], width)
        owners = block.drop_columns("text").append_column("n_shingles", sets.sizes)
        return Fingerprints(owners, BandAssignments(sets.sizes, percent).subsets(sets))

    def flag_candidates(stats: RepeatStats) -> pa.RecordBatch:
        assignments = BandAssignments(stats.owners["n_shingles"].to_numpy(), percent)
        is_candidate = np.zeros(len(stats.owners), bool)
        is_candidate[
            assignments.owner[assignments.may_have_partner(stats.is_repeated)]
        ] = True
        return stats.owners.append_column("is_suspect", is_candidate)

    keyed_df = docs.select(
        row_key().alias("key"), _text_digest().alias("digest"), "text"
    )
    flagged_df = find_repeats(
        keyed_df.select("key.*", "digest", "text"),
        compute_fingerprints,
        flag_candidates,
        "doc_id long, text_hash long, digest binary, n_shingles long, is_suspect boolean",
        entries=total_text_bytes(docs)
        / _BYTES_PER_WORD
        * _segments_per_shingle(percent),
        block_bytes=block_bytes,
        weight=1 + _segments_per_shingle(percent),
    )
    key = struct("doc_id", "text_hash").alias("key")
    return flagged_df.select(key, "digest", "n_shingles", "is_suspect")


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256))


def _min_key() -> Column:
    """Aggregate to the key with the smallest id, ordering nulls last."""
    return F.min(struct(isnull("key.doc_id"), "key"))["key"]


def _deduplicate_candidates(docs: DataFrame, flagged_df: DataFrame) -> DataFrame:
    """Return one row per distinct candidate text, with its smallest key and a new unique `id`."""
    min_keys = (
        flagged_df.where("is_suspect").groupBy("digest").agg(_min_key().alias("key"))
    )
    return select_rows_by_key(docs.select("doc_id", "text"), min_keys).select(
        monotonically_increasing_id().alias("id"),
        row_key().alias("key"),
        _text_digest().alias("digest"),
        "text",
    )


def _build_inverted_index(
    candidates: DataFrame, num_shingles: int, width: int, percent: int, block_bytes: int
) -> DataFrame:
    """Compute each text's probe keys, index keys and count of shingles shared with other texts."""

    def compute_fingerprints(block: pa.RecordBatch) -> Fingerprints:
        sets = Sets.of_shingles(block["text"], width)
        subsets, deletions, _ = BandAssignments(sets.sizes, percent).neighbourhoods(
            sets
        )
        hash_arrays = (subsets, deletions, sets.hashes)
        counters = np.repeat(
            [[1, 0], [0, 1], [0, 0]], [len(arr) for arr in hash_arrays], axis=0
        )
        return Fingerprints(block, np.concatenate(hash_arrays), values=counters)

    entries_per_shingle = 2.5 + _segments_per_shingle(percent)
    return find_repeats(
        candidates.select("id", "text"),
        compute_fingerprints,
        lambda stats: _choose_posting_lists(stats, width, percent),
        "id long, size long, shared long, parity array<long>, "
        "probes array<long>, listed array<long>",
        entries=num_shingles * entries_per_shingle,
        value_count=2,
        block_bytes=block_bytes,
        weight=2 * entries_per_shingle,
    )


def _choose_posting_lists(
    stats: RepeatStats, width: int, percent: int
) -> pa.RecordBatch:
    """Allocate each text's probe units by cost and select its posting lists, skipping singletons.

    A subset's list is keyed by its signature, and a deletion's by the bitwise NOT of its signature.
    """
    sets = Sets.of_shingles(stats.owners["text"], width)
    assignments = BandAssignments(sets.sizes, percent)
    subsets, deletions, segment_idx = assignments.neighbourhoods(sets)
    subset_totals, deletion_totals, _ = np.split(
        stats.totals, np.cumsum([len(subsets), len(deletions)])
    )
    exact_hits = np.maximum(subset_totals[:, _SUBSET] - 1, 0)
    insertion_hits = subset_totals[:, _DELETION]
    deletion_hits = deletion_totals[:, _SUBSET]
    units = assignments.allocate(
        exact_hits,
        insertion_hits + np.bincount(segment_idx, deletion_hits, len(subsets)),
    )

    # Shingles unique to one text cannot overlap. The smaller set needs the higher shared fraction.
    num_shared = list_sums(
        stats.is_repeated[len(subsets) + len(deletions) :], sets.offsets
    )
    can_be_larger = num_shared * 100 >= sets.sizes * percent
    can_be_smaller = num_shared * (100 + percent) >= 2 * sets.sizes * percent
    assignment_idx, _ = lengths_to_indices(assignments.segments)
    row_idx = assignments.owner[assignment_idx]
    is_indexed = assignments.is_home[assignment_idx] & can_be_smaller[row_idx]

    def collect_keys(
        *selections: tuple[np.ndarray, np.ndarray, np.ndarray]
    ) -> pa.ListArray:
        list_keys = np.concatenate([keys[mask] for keys, _, mask in selections]).view(
            np.int64
        )
        key_rows = np.concatenate([rows[mask] for _, rows, mask in selections])
        order = np.argsort(key_rows, kind="stable")
        return to_list_array(list_keys[order], key_rows[order], len(stats.owners))

    probe_keys = collect_keys(
        (subsets, row_idx, (units > 0) & (exact_hits > 0)),
        (~subsets, row_idx, (units > 1) & (insertion_hits > 0)),
        (
            deletions,
            row_idx[segment_idx],
            (units[segment_idx] > 1) & (deletion_hits > 0),
        ),
    )
    index_keys = collect_keys(
        (subsets, row_idx, is_indexed & (exact_hits + insertion_hits > 0)),
        (
            ~deletions,
            row_idx[segment_idx],
            is_indexed[segment_idx] & (deletion_hits > 0),
        ),
    )
    summary = {"size": sets.sizes, "shared": num_shared, "parity": sets.parities()}
    columns = {
        "id": stats.owners["id"],
        **summary,
        "probes": probe_keys,
        "listed": index_keys,
    }
    return pa.record_batch(columns).filter(can_be_larger)


def _are_similar(width: int, percent: int) -> Column:
    """Check whether texts `one` and `two` meet the threshold, comparing words instead of hashes."""

    @arrow_udf("boolean")
    def are_similar(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[offset:] for offset in range(min(width, len(words)))))
            )

        def meets_threshold(left_text: bytes, right_text: bytes) -> bool:
            left_set = get_shingles(left_text)
            right_set = get_shingles(right_text)
            overlap = len(left_set & right_set)
            return 100 * overlap >= percent * (len(left_set) + len(right_set) - overlap)

        for left, right in batches:
            yield pa.array(
                map(meets_threshold, to_utf8_bytes(left), to_utf8_bytes(right)),
                pa.bool_(),
            )

    return are_similar("one", "two")


def _get_group_representatives(candidates: DataFrame, groups: DataFrame) -> DataFrame:
    """Map each candidate's digest to the smallest key in its group."""
    members = candidates.join(groups, "id", "left").withColumn(
        "group", coalesce("group_id", "id")
    )
    representatives = members.groupBy("group").agg(_min_key().alias("leader"))
    return join_lookup(members, representatives, ["group"]).select("digest", "leader")
