import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from downrange.llm import decontamination
from downrange.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_longest_matches,
)
from downrange.llm.suffix_array import SENTINEL, SuffixArray
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "..."),
    (3, "ONE!"),
    (4, LONG_TEXT[-200:]),
    (4, LONG_TEXT[-200:]),
    (5, "again, " * 12),
    (None, make_text(2, 20)),
    (6, make_text(3, 9) + " other"),
    (7, "Ünï cödé 漢字"),
    (8, "ünï cödé"),
]


def items(spark, rows):
    return make_df(spark, rows, "item_id long, text string")


def extract_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_maximal_matches(words: list[bytes], item_words: list[bytes]):
    for start in (pos for pos, word in enumerate(words) if word in item_words):
        for item_start in range(len(item_words)):
            if start and item_start and words[start - 1] == item_words[item_start - 1]:
                continue
            is_match = [
                a == b
                for a, b in zip(
                    words[start : start + len(item_words)], item_words[item_start:]
                )
            ]
            if length := [*is_match, False].index(False):
                yield start, length, item_start


def brute_force(rows: list[tuple], benchmark: list[tuple], window: int) -> list[tuple]:
    results = []
    for doc_id, text in rows:
        words = extract_words(text)
        matches = sort_rows(
            (start, length, item_id, item_start)
            for item_id, item_text in set(benchmark)
            for start, length, item_start in find_maximal_matches(
                words, extract_words(item_text)
            )
            if length >= min(window, len(extract_words(item_text)))
        )
        hit_positions = {
            start + offset for start, length, *_ in matches for offset in range(length)
        }
        results.append(
            (doc_id, len(words), len(hit_positions), bool(hit_positions), str(matches))
        )
    return sort_rows(results)


def collect_results(result_df) -> list[tuple]:
    return sort_rows(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            row.contaminated,
            str(sort_rows(row.matches)),
        )
        for row in result_df.collect()
    )


@settings(max_examples=200)
@given(st.lists(st.integers(0, 3), max_size=40))
def test_suffixes_are_sorted_up_to_sentinel(tokens):
    tokens = [*tokens, SENTINEL]
    suffixes = SuffixArray(np.array(tokens)).suffixes.tolist()
    suffix_tokens = [
        tokens[start : tokens.index(SENTINEL, start)] for start in suffixes
    ]
    assert suffix_tokens == sorted(suffix_tokens)
    assert sorted(suffixes) == [
        start for start, token in enumerate(tokens) if token != SENTINEL
    ]


def test_edge_cases_match_brute_force(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    result = find_contamination(
        docs, with_clashing_columns(items(spark, EDGE_CASE_ITEMS))
    )
    assert collect_results(result) == brute_force(EDGE_CASE_ROWS, EDGE_CASE_ITEMS, 10)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "part_bytes": 150}])
def test_dense_repeats_match_brute_force_across_shard_and_part_sizes(spark, sizes):
    rows = [(doc_id, make_text(doc_id, doc_id, vocabulary=3)) for doc_id in range(60)]
    benchmark = [
        (item_id, make_text(100 + item_id, item_id, vocabulary=3))
        for item_id in range(2, 14)
    ]
    result = find_contamination(
        documents(spark, rows), items(spark, benchmark), window=5, **sizes
    )
    assert collect_results(result) == brute_force(rows, benchmark, 5)

    longest = find_longest_matches(
        documents(spark, rows), items(spark, benchmark), **sizes
    )
    assert longest.count() == len(benchmark)
    for item_id, length, item_start, doc_id, start in collect_sorted_rows(longest):
        item_words, words = extract_words(dict(benchmark)[item_id]), extract_words(
            dict(rows)[doc_id]
        )
        assert item_words[item_start:][:length] == words[start:][:length]
        matches = (
            match
            for _, text in rows
            for match in find_maximal_matches(extract_words(text), item_words)
        )
        assert length == max(match[1] for match in matches)


def test_repetitive_text_and_item_use_bounded_memory():
    # This input has twelve million pairs of equal windows, which merge into far fewer matches.
    benchmark = decontamination._TokenizedBenchmark(
        pa.table({"item_id": [1], "text": ["again " * 309]})
    )
    tracemalloc.start()
    (matches,) = decontamination._Shard(
        pa.array(["again " * 40_009]), benchmark
    ).passages(10)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(matches) == 40_000 + 300 - 1 and peak_bytes < 200 << 20


def test_matches_do_not_cross_document_boundaries(spark):
    docs = make_df(
        spark, [(1, "a b"), (2, "c d")], "doc_id long, text string"
    ).coalesce(1)
    assert drop_contaminated(docs, items(spark, [(1, "a b c d")])).count() == 2


def test_clean_rows_are_preserved_without_shuffle(spark):
    docs = with_clashing_columns(
        make_df(spark, EDGE_CASE_ROWS, "doc_id long, text string")
    )
    clean = drop_contaminated(docs, items(spark, EDGE_CASE_ITEMS))
    assert clean.columns == docs.columns
    assert get_physical_plan(clean).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(clean)
    expected = [
        row[:1]
        for row in brute_force(EDGE_CASE_ROWS, EDGE_CASE_ITEMS, 10)
        if not row[3]
    ]
    assert collect_sorted_rows(clean, "doc_id") == expected


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), items(spark, EDGE_CASE_ITEMS)
    ).isEmpty()
    assert drop_contaminated(
        documents(spark, EDGE_CASE_ROWS), items(spark, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_longest_matches(
        documents(spark, EDGE_CASE_ROWS), items(spark, [])
    ).isEmpty()
