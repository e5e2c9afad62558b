from collections import defaultdict

import pyarrow as pa
import pytest

from downrange.llm import frames
from downrange.llm.exact_dedup import (
    split_into_chunks,
    distinct_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    make_text,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in sort_rows(rows):
        ids_by_text[text or ""].append(doc_id)
    return sort_rows(
        (doc_id, ids[-1], len(ids), rank == len(ids))
        for ids in ids_by_text.values()
        for rank, doc_id in enumerate(ids, 1)
    )


def test_edge_cases_match_brute_force(spark, like_a_cluster):
    result = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == brute_force(EDGE_CASE_ROWS)
    assert set(collect_sorted_rows(result, "recipe", "odd.name")) == {("mine", "mine")}
    assert "text" not in get_physical_plan(result)


def test_chunking_is_lossless_and_shift_resistant():
    original, shifted, empty = split_into_chunks(
        pa.array([LONG_TEXT, f"a new start {LONG_TEXT}", None]), 512
    )
    assert b"".join(original) == LONG_TEXT.encode() and empty == []
    assert all(128 <= len(chunk) <= 2048 for chunk in original[:-1])
    assert len(set(original) - set(shifted)) <= 2 < len(original)
    assert (
        next(split_into_chunks(pa.array([f"a new start {LONG_TEXT}"]), 512)) == shifted
    )


def test_documents_with_reordered_chunks_are_not_duplicates(spark):
    first, second, *_ = (
        chunk.decode() for chunk in next(split_into_chunks(pa.array([LONG_TEXT]), 2048))
    )
    docs = documents(spark, [(1, first + second), (2, second + first)])
    assert distinct_chunks(docs).count() == 2
    assert collect_sorted_rows(find_exact_duplicates(docs), "group_size") == [
        (1,),
        (1,),
    ]


def test_hash_collisions_are_resolved(spark):
    rows = [(doc_id, make_text(doc_id % 600, 3)) for doc_id in range(900)]
    assert collect_sorted_rows(
        find_exact_duplicates(documents(spark, rows), id_bytes=1), *RESULT_COLUMNS
    ) == brute_force(rows)


@pytest.mark.parametrize(
    ("lookup_bytes", "shuffles"), [(0, 1), (frames.MAX_LOOKUP_BYTES, 0)]
)
def test_texts_are_shuffled_at_most_once(
    spark, like_a_cluster, monkeypatch, lookup_bytes, shuffles
):
    monkeypatch.setattr(frames, "MAX_LOOKUP_BYTES", lookup_bytes)
    deduped = drop_exact_duplicates(
        frames.stored(documents(spark, [(1, "a"), (2, "a"), (3, "b")]))
    )
    text_side_plan = get_physical_plan(deduped).partition("FileScan")[0]
    assert text_side_plan.count("Exchange") == shuffles
    assert collect_sorted_rows(deduped) == [(2, "a"), (3, "b")]


def test_keeps_one_unmodified_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, EDGE_CASE_ROWS + [(20, "twice")] * 2))
    deduped = drop_exact_duplicates(docs)
    assert deduped.columns == docs.columns and deduped.exceptAll(docs).isEmpty()
    expected = [
        row[:1] for row in brute_force([*EDGE_CASE_ROWS, (20, "twice")]) if row[-1]
    ]
    assert collect_sorted_rows(deduped, "doc_id") == expected


def test_empty_table_and_invalid_chunk_bytes(spark):
    assert (
        collect_sorted_rows(
            find_exact_duplicates(documents(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
    with pytest.raises(ValueError, match="chunk_bytes"):
        find_exact_duplicates(documents(spark, []), chunk_bytes=8)
