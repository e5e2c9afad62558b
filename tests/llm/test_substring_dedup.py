from collections import Counter

import pytest

from downrange.llm import frames
from downrange.llm.substring_dedup import remove_repeats, profile_repeat_lengths
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows


def extract_windows(text: str | None, length: int) -> list[tuple]:
    words = (text or "").encode().split()
    return [tuple(words[pos : pos + length]) for pos in range(len(words) - length + 1)]


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    first_doc_by_ngram, results = {}, []
    for doc_id, text in sort_rows(rows):
        words, removed_positions = (text or "").encode().split(), set()
        for pos, ngram in enumerate(extract_windows(text, window)):
            if (
                doc_id is not None
                and first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id
            ):
                removed_positions.update(range(pos, pos + window))
        remaining_words = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(results)


def collect_results(result) -> list[tuple]:
    rows = collect_sorted_rows(result, "doc_id", "n_words", "n_removed", "text")
    return sort_rows((*row[:3], (row[3] or "").encode().split()) for row in rows)


@pytest.mark.parametrize("lookup_bytes", [0, frames.MAX_LOOKUP_BYTES])
def test_edge_cases_match_brute_force(spark, like_a_cluster, monkeypatch, lookup_bytes):
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", lookup_bytes)
    result = remove_repeats(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))
    assert collect_results(result) == brute_force(EDGE_CASE_ROWS, 50)
    assert collect_sorted_rows(result.where("text is null"), "doc_id", "spans") == [
        (None, "mine"),
        (1, "mine"),
    ]


@pytest.mark.parametrize("window, first_length", [(9, 2), (8, 4), (3, 13)])
def test_dense_repeats_match_brute_force(spark, window, first_length):
    rows = [
        (doc_id, make_text(doc_id, doc_id % 50, vocabulary=3)) for doc_id in range(150)
    ]
    options = {"window": window, "first_length": first_length, "block_bytes": 2000}
    result = remove_repeats(documents(spark, rows), **options)
    assert collect_results(result) == brute_force(rows, window)


def test_dedup_requires_fifty_words_and_preserves_remaining_whitespace(spark):
    rows = [
        (1, make_text(1, 60)),
        (2, f"a\t{make_text(1, 49)} b"),
        (3, f" é\n\n{make_text(1, 50)}  b\n"),
    ]
    result = remove_repeats(documents(spark, rows))
    assert collect_sorted_rows(result, "doc_id", "text") == [
        *rows[:2],
        (3, " é\n\nb\n"),
    ]
    assert result.where("doc_id = 3").first().removed == [(1, 51)]


def test_common_passage_is_kept_only_in_first_document(spark):
    rows = [
        (doc_id, f"own{doc_id} {make_text(1, 55)} end{doc_id}")
        for doc_id in range(1500)
    ]
    result = remove_repeats(documents(spark, rows), block_bytes=50_000)
    assert collect_results(result) == brute_force(rows, 50)


def test_profile_doubles_window_length_until_no_repeats_remain(spark):
    rows = [
        (1, make_text(1, 40)),
        (2, f"a {make_text(1, 35)} b"),
        (3, f"{make_text(2, 9)} c {make_text(2, 9)}"),
    ]
    expected = set()
    for length in (4, 8, 16, 32, 64):
        counts = Counter(
            ngram for _, text in rows for ngram in extract_windows(text, length)
        )
        for doc_id, text in rows:
            for pos, ngram in enumerate(extract_windows(text, length)):
                expected |= {(doc_id, length, pos)} if counts[ngram] > 1 else set()
    spans = collect_sorted_rows(
        profile_repeat_lengths(documents(spark, rows), first_length=4)
    )
    actual = {
        (key, n, pos)
        for key, n, start, stop in spans
        for pos in range(start, stop - n + 1)
    }
    assert actual == expected
    assert max(length for _, length, _, _ in spans) == 32


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
    assert profile_repeat_lengths(documents(spark, [])).isEmpty()
