from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from downrange.llm.arrays import mix64, lengths_to_offsets
from downrange.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from downrange.llm.linking import cluster_items
from downrange.llm.segments import BandAssignments, Sets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    sort_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id")


def extract_shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(rows: list[tuple], width: int = 5, percent: int = 80) -> list[tuple]:
    sets = [extract_shingles(text, width) for _, text in rows]
    labels = np.arange(len(rows))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= percent * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            labels[labels == labels[i]] = labels[j]
    min_ids = {}
    for doc_id, component in sorted(
        (row[0], label) for row, label in zip(rows, labels) if row[0] is not None
    ):
        min_ids.setdefault(component, doc_id)
    return sort_rows(
        (row[0], len(shingles), min_ids.get(label))
        for row, shingles, label in zip(rows, sets, labels)
    )


@settings(max_examples=1000)
@given(st.integers(1, 150), st.sampled_from([30, 50, 80, 95, 100]), st.randoms())
def test_any_allocation_finds_pair_at_similarity_threshold(overlap, percent, rng):
    max_difference = overlap * (100 - percent) // percent
    elements = mix64(np.arange(overlap + max_difference) + rng.randrange(2**40))
    num_smaller_only = rng.randint(0, max_difference // 2)
    smaller = np.sort(elements[: overlap + num_smaller_only])
    larger = np.sort(elements[num_smaller_only:])
    sets = Sets(
        np.concatenate((smaller, larger)),
        lengths_to_offsets([len(smaller), len(larger)]),
    )
    assignments = BandAssignments(sets.sizes, percent)
    subsets, deletions, segment = assignments.neighbourhoods(sets)
    set_index = np.repeat(assignments.owner, assignments.segments)

    is_shared = np.isin(
        subsets, np.intersect1d(subsets[set_index == 0], subsets[set_index == 1])
    )
    assert set(assignments.owner[assignments.may_have_partner(is_shared)]) == {0, 1}

    costs = np.random.default_rng(rng.randrange(99)).integers(0, 3, (2, len(subsets)))
    units = assignments.allocate(*costs) * (set_index == 1)
    first_band_end = assignments.bounds[1]
    assert (
        np.isin(subsets[units > 0], subsets[:first_band_end]).any()
        or np.isin(subsets[units > 1], deletions[segment < first_band_end]).any()
        or np.isin(deletions[units[segment] > 1], subsets[:first_band_end]).any()
    )


@settings(max_examples=200)
@given(st.lists(st.sets(st.integers(0, 3000)), min_size=2, max_size=2))
def test_parity_distance_is_lower_bound_on_symmetric_difference(set_pair):
    elements = [np.sort(mix64(np.array(list(values), np.int64))) for values in set_pair]
    left, right = Sets(
        np.concatenate(elements), lengths_to_offsets(list(map(len, set_pair)))
    ).parities()
    differing_bits = np.bitwise_count(
        (left.values.to_numpy() ^ right.values.to_numpy()).view(np.uint64)
    )
    difference = len(set_pair[0] ^ set_pair[1])
    assert (
        differing_bits.sum() <= difference
        and differing_bits.sum() % 2 == difference % 2
    )


def test_allocation_avoids_costly_segments():
    assignments = BandAssignments(np.array([60]), 80)
    costs = np.where(np.arange(assignments.bounds[-1]) < 8, 0, 1000)
    units = assignments.allocate(costs, costs)
    assert units.sum() == 14 and units[8:].sum() == 0


def test_edge_cases_match_brute_force(spark, like_a_cluster):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    assert collect_sorted_rows(
        find_near_duplicates(docs), *RESULT_COLUMNS
    ) == brute_force(EDGE_CASE_ROWS)
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    expected_ids = [None, None, -(2**62), 1, 2, 3, 4, 5, 7, 8, 10, 11, 13, 14]
    assert collect_sorted_rows(deduped, "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 60)])
def test_clusters_near_threshold_match_brute_force(spark, width, percent):
    texts = [
        apply_random_edits(
            make_text(cluster, 6 + 9 * cluster),
            100 * cluster + variant,
            variant * cluster // (6 * width),
        )
        for cluster in range(25)
        for variant in range(14)
    ]
    texts += [f"{make_text(77, 44)} {make_text(1000 + i, i % 14)}" for i in range(60)]
    texts += [
        " ".join(make_text(78, 400).split()[start : start + 60])
        for start in range(0, 330, 6)
    ]
    rows = [(doc_id * 7919 % 1000, text) for doc_id, text in enumerate(texts)]
    docs = documents(spark, rows)
    clusters = find_near_duplicates(
        docs, width=width, percent=percent, block_bytes=90_000
    )
    assert collect_sorted_rows(clusters, *RESULT_COLUMNS) == brute_force(
        rows, width, percent
    )


def test_small_vocabulary_matches_brute_force(spark):
    rows = [
        (doc_id, make_text(doc_id, 2 + doc_id % 13, vocabulary=16))
        for doc_id in range(300)
    ]
    clusters = find_near_duplicates(documents(spark, rows), width=1)
    assert collect_sorted_rows(clusters, *RESULT_COLUMNS) == brute_force(rows, width=1)


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, make_text(1, 104)),
        (2, make_text(1, 84)),
        (3, make_text(2, 104)),
        (4, make_text(2, 83)),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, rows)), "doc_id", "component_id"
    ) == [
        (1, 1),
        (2, 1),
        (3, 3),
        (4, 4),
    ]


def make_single_posting_list(spark, reach: str):
    shared_columns = (
        "array(7L) as probes",
        "probes as listed",
        "0 as summary",
        "9 as size",
    )
    return spark.range(3000).selectExpr(
        "id", *shared_columns, f"{reach} as reach", "sign(id) as oddness"
    )


def test_large_cluster_needs_linear_comparisons_despite_non_matching_hub(spark):
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs.where("other != 0")

    clusters = cluster_items(
        make_single_posting_list(spark, reach="9"), lambda *_: lit(True), verify
    )
    assert collect_sorted_rows(clusters.groupBy("group_id").count()) == [(1, 2998)]
    assert sum(pair_counts) < 4 * 3000


def test_near_misses_are_not_compared_with_every_cluster_member(spark):
    pair_counts = []

    def verify(pairs):
        pair_counts.append(pairs.count())
        return pairs.where("id < 1500")

    items = make_single_posting_list(spark, reach="if(id < 1500, 9, 8)")
    clusters = cluster_items(items, lambda *_: lit(True), verify)
    assert collect_sorted_rows(clusters.groupBy("group_id").count()) == [(0, 1499)]
    assert pair_counts == [2999]


def test_empty_table_and_invalid_percent(spark):
    assert (
        collect_sorted_rows(find_near_duplicates(documents(spark, [])), *RESULT_COLUMNS)
        == []
    )
    with pytest.raises(ValueError, match="percent"):
        find_near_duplicates(documents(spark, []), percent=0)
